"""Extract sparse text feature vectors from hashed word n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptide.llm.arrays import lengths_to_row_indices, run_start_mask, mix64
from shoptide.llm.tasks import from_binary_column
from shoptide.llm.words import hash_strings, hash_ngrams, split_words

NGRAM_WIDTHS = (1, 2)
# Most words are rare and can overfit noisy labels; downweight them so they do not dominate the shape features.
_WORD_SCALE = 0.25
_NON_ASCII = bytes(range(128, 256))
_CHARACTER_CLASSES = np.frombuffer(
    bytes.maketrans(
        f"{string.ascii_uppercase}{string.digits}{string.ascii_lowercase}".encode()
        + _NON_ASCII,
        b"A" * 26 + b"9" * 10 + b"a" * (26 + len(_NON_ASCII)),
    ),
    np.uint8,
)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries in no particular order."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def extract_ngram_features(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Return one sparse row of ``2 ** hash_bits`` features per text, without truncating the text.

    N-grams are built from lowercased words and from word shapes such as "Aa." or "A!!", which generalize
    to unseen words. Each value is the square root of the n-gram's relative frequency, which normalizes
    for text length. Three additional features encode the bias, the word count and the fraction of
    distinct n-grams; null or empty text has only those three.
    """
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    shapes = _encode_word_shapes(words.vocabulary)
    feature_groups = []
    for hashes, scale in (shapes[words.codes], 1.0), (
        word_hashes[words.codes],
        _WORD_SCALE,
    ):
        for width in NGRAM_WIDTHS:
            feature_groups.append(
                _hashed_term_frequencies(
                    *hash_ngrams(hashes, words.bounds, width),
                    len(feature_groups),
                    hash_bits,
                    scale,
                )
            )
    word_counts = np.diff(words.bounds)
    unit_offsets = np.arange(len(texts) + 1)
    distinct_ratio = (
        np.bincount(feature_groups[-1].rows, minlength=len(texts)) + 1
    ) / np.maximum(word_counts, 1)
    for buckets in (
        np.zeros(len(texts)),
        np.log2(word_counts + 1).clip(max=8),
        np.minimum(distinct_ratio * 5, 4),
    ):
        feature_groups.append(
            _hashed_term_frequencies(
                buckets.astype(np.uint64),
                unit_offsets,
                len(feature_groups),
                hash_bits,
                1.0,
            )
        )
    return SparseRows(*map(np.concatenate, zip(*feature_groups)))


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Pack the character classes of each word's first byte and last two bytes into an integer."""
    data, offsets = from_binary_column(words, np.uint8)
    first, last = offsets[:-1], offsets[1:] - 1
    classes = _CHARACTER_CLASSES[
        data[np.stack([first, np.maximum(first, last - 1), last])]
    ].astype(np.uint64)
    return classes[0] << 16 | classes[1] << 8 | classes[2]


def _hashed_term_frequencies(
    hashes: np.ndarray, offsets: np.ndarray, group_id: int, hash_bits: int, scale: float
) -> SparseRows:
    lengths = np.diff(offsets)
    features = mix64(hashes ^ np.uint64(group_id + 1 << 56)) >> np.uint64(
        64 - hash_bits
    )
    entries = np.sort(
        lengths_to_row_indices(lengths) << hash_bits | features.view(np.int64)
    )
    run_starts = np.flatnonzero(run_start_mask(entries))
    rows = entries[run_starts] >> hash_bits
    counts = np.diff(run_starts, append=len(entries))
    values = scale * np.sqrt(counts / lengths[rows])
    return SparseRows(
        rows,
        (entries[run_starts] & (1 << hash_bits) - 1).astype(np.int32),
        values.astype(np.float32),
    )
