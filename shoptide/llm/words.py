"""Word tokenization and shingling. A word is a run of characters other than ASCII whitespace."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shoptide.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask, mix64


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so expensive operations run once per distinct word."""

    vocabulary: pa.Array
    # All words in order, as indices into the vocabulary.
    codes: np.ndarray
    # Offsets into codes: text i has codes[bounds[i]:bounds[i + 1]].
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words, treating null texts as empty."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(strings))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each window of ``ngram_size`` word hashes, along with per-text offsets.

    A shorter text produces a single n-gram of all its words, and a text without words produces none.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= ngram_size, lengths - ngram_size + 1, lengths > 0)
    starts = offsets[:-1] + np.arange(len(lengths)) * ngram_size
    size = len(hashes) + len(lengths) * ngram_size
    padded = np.zeros(size + ngram_size, np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes
    combined = padded[:size]
    for shift in range(1, ngram_size):
        combined = mix64(combined) + padded[shift : shift + size]
    return combined[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def build_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each ASCII-lowercased text, along with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    shingles, offsets = hash_ngrams(
        hash_strings(words.vocabulary)[words.codes], words.bounds, ngram_size
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[offsets < len(shingles)]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
