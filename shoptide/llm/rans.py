"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` belongs to lane ``i % num_lanes``. Each lane has a 63-bit state, and all lanes emit 32-bit
words to a shared stream, so one step across all lanes takes only a few NumPy operations.
"""

from functools import cached_property

import numpy as np

from shoptide.llm.arrays import lengths_to_offsets

_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = 32
# Enough symbols to amortize the eight-byte overhead of each lane's final state.
_SYMBOLS_PER_LANE = 512
# Allocate 2 ** _SPARE_BITS times more slots than symbols, so rare symbols barely reduce frequent symbols' share.
_SPARE_BITS = 6


class FrequencyTable:
    """Symbol frequencies quantized to a total of ``2 ** precision`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self._starts = lengths_to_offsets(self.frequencies)
        self._precision = int(self._starts[-1]).bit_length() - 1

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table with slots proportional to ``counts`` and at least one slot per observed symbol."""
        num_observed = int(np.count_nonzero(counts))
        num_slots = 1 << (num_observed.bit_length() + _SPARE_BITS)
        frequencies = (counts > 0) + counts * (num_slots - num_observed) // counts.sum()
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the final lane states, which initialize the decoder, and the word stream."""
        num_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.int64)
        word_chunks = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            batch = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self.frequencies[batch]
            renorm_lanes = np.flatnonzero(state >> (63 - self._precision) >= frequency)
            word_chunks.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._precision) + remainder + self._starts[batch]
        return states, np.concatenate(word_chunks[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the output of ``encode``."""
        states = states.astype(np.int64)
        symbols = np.empty(count, np.uint32)
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & ((1 << self._precision) - 1)
            symbols[start : start + len(state)] = batch = self._owners[slot].astype(
                np.intp
            )
            state[:] = (
                self.frequencies[batch] * (state >> self._precision)
                + slot
                - self._starts[batch]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the words were not encoded with this frequency table")
        return symbols

    @cached_property
    def _owners(self) -> np.ndarray:
        """Slot-to-symbol lookup table."""
        alphabet_size = len(self.frequencies)
        return np.repeat(
            np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
            self.frequencies,
        )
