"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element hashes to an exponentially distributed value per register. A register encodes the minimum
over the set's elements, quantized to an integer power of ``base``. The registers of a union are therefore
the element-wise maxima of the input registers, and the probability that two sets collide in a register
is at least their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np

from shoptide.llm.arrays import GOLDEN_GAMMA, lengths_to_row_indices, mix64

REGISTER_DTYPE = np.dtype("<u2")
_SETS_PER_BATCH = 256
_SLOT_BITS = np.uint64(24)
_BISECTION_STEPS = 12


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters. With the default ``base``, disjoint sets collide in one of 8,000 registers."""

    size: int
    base: float = 1.0005
    rate: float = 20.0

    def registers(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. Empty sets get all-zero registers."""
        batches = [np.zeros((0, self.size), REGISTER_DTYPE)]
        for start in range(0, len(offsets) - 1, _SETS_PER_BATCH):
            batch_offsets = offsets[start : start + _SETS_PER_BATCH + 1]
            minima = self._minima(
                hashes[batch_offsets[0] : batch_offsets[-1]], np.diff(batch_offsets)
            )
            levels = np.floor(
                1 - np.log(minima / (self.rate * self.size)) / np.log(self.base)
            )
            batches.append(
                levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)
            )
        return np.concatenate(batches)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(left, right)

    def _minima(self, hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Compute the per-register minima of each set.

        Each element samples increasing, exponentially spaced values for random registers until it can no
        longer lower any minimum.
        """
        minima = np.full((len(set_sizes), self.size), np.inf)
        set_idx = lengths_to_row_indices(set_sizes)
        last_values = np.zeros(len(hashes))
        num_draws = 0
        while len(hashes):
            draws = np.arange(
                num_draws + 1, num_draws + num_draws // 4 + 2, dtype=np.uint64
            )
            bits = mix64(hashes + (draws * GOLDEN_GAMMA)[:, None])
            values = -np.log(
                ((bits >> _SLOT_BITS).view(np.int64) + 0.5)
                * 2.0 ** (int(_SLOT_BITS) - 64)
            )
            values[0] += last_values
            np.cumsum(values, axis=0, out=values)
            slots = (bits & ((1 << _SLOT_BITS) - 1)) * np.uint64(
                self.size
            ) >> _SLOT_BITS
            np.minimum.at(
                minima.reshape(-1),
                (slots.view(np.int64) + set_idx * self.size).ravel(),
                values.ravel(),
            )
            active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_idx])
            hashes = hashes[active]
            set_idx = set_idx[active]
            last_values = values[-1][active]
            num_draws = num_draws + len(draws)
        return minima


class JointLikelihood:
    """Joint likelihood of sketch pairs as a function of Jaccard similarity, given exact set cardinalities."""

    def __init__(
        self,
        sketch: SetSketch,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._base = sketch.base
        self._greater = np.count_nonzero(left > right, axis=1)
        self._less = np.count_nonzero(left < right, axis=1)
        self._equal = sketch.size - self._greater - self._less
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair at the given similarity."""
        left = self._left_share
        right = 1 - self._left_share
        p_greater = self._chance(left - right * similarity)
        p_less = self._chance(right - left * similarity)
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + self._equal * np.log(1 - p_greater - p_less)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's Jaccard similarity.

        The log-likelihood is concave, so the maximum is found by bisection on its slope.
        """
        low = np.zeros(len(self._equal))
        width = self._highest
        for _ in range(_BISECTION_STEPS):
            width = width / 2
            low = low + width * (
                self.log_at(low + 1.01 * width) > self.log_at(low + width)
            )
        return low + width / 2

    def _chance(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        """Return the probability that a set has the larger register, given the fraction of the union unique to it."""
        return np.maximum(
            -np.log1p(-exclusive_fraction * (1 - 1 / self._base)) / np.log(self._base),
            1e-300,
        )
