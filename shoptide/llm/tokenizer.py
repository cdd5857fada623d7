"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptide.llm.arrays import lengths_to_offsets
from shoptide.llm.tasks import to_binary_column, from_binary_column

TOKEN = np.dtype("<u4")
# Each worker caches the first words it sees, since frequent words tend to appear early. The cache is
# reset after many more misses, in case the input language has changed.
REMEMBERED_WORDS = 340_000
_MISSES_PER_MEMORY = 10 * REMEMBERED_WORDS

_OTHER, _SPACE, _MARK, _SMALL, _CAPITAL = range(5)
_PROBE = f" One two,  THREE's\tfour.\n\nCafé\r\nsix\x0b7\x0c8 \u0301e unheardofword{string.punctuation}x "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token ID. ``path`` must be readable from every executor."""

    path: str
    end_id: int

    @classmethod
    def named(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Create a vocabulary from the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets, with ``end_id`` appended to each text.

        Texts are not truncated, and nulls are treated as empty strings.
        """
        ids, offsets = _get_encoder(self.path).encode(texts.fill_null(""))
        return np.insert(ids, offsets[1:], self.end_id).astype(
            TOKEN, copy=False
        ), offsets + np.arange(len(offsets))


class _TextEncoder:
    """Encoder that runs the tokenizer on each full text."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets(
            np.array([len(encoding) for encoding in encodings])
        )


class _CachingWordEncoder:
    """Encoder that caches token IDs per word and runs the tokenizer only on cache misses.

    This is several times faster than ``_TextEncoder``. It produces the same IDs provided the tokenizer
    discards whitespace, is case-insensitive, and splits letters from trailing punctuation. The cache is
    stored as two Arrow arrays, which use far less memory than Python objects.
    """

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[str]):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._forget()
        punctuation = set(string.punctuation).difference(*special_tokens)
        class_table = np.full(256, _OTHER, np.uint8)
        chars_by_class = {
            _SPACE: string.whitespace,
            _MARK: punctuation,
            _SMALL: string.ascii_lowercase,
        }
        for char_class, characters in (
            chars_by_class | {_CAPITAL: string.ascii_uppercase}
        ).items():
            class_table[list(map(ord, characters))] = char_class
        self._kinds = class_table.tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = self._split(texts)
        encoded = words.dictionary_encode()
        ids, word_offsets = from_binary_column(
            self._ids_of(encoded.dictionary).take(encoded.indices), np.uint32
        )
        return ids, word_offsets[text_offsets]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs for each word. ``words`` must be distinct."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(
            map(self._tokenize, new_words.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids = pa.concat_arrays([self._ids.filter(match_indices.is_valid()), new_ids])
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            ids = [token.id for token in self._model.tokenize(word.decode())]
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        self._misses += len(words)
        if self._misses >= _MISSES_PER_MEMORY:
            self._forget()
        if free_slots := REMEMBERED_WORDS - len(self._words):
            self._words = pa.concat_arrays([self._words, words[:free_slots]])
            self._ids = pa.concat_arrays([self._ids, ids[:free_slots]])

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())
        self._misses = 0

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return words and per-text offsets, lowercasing initial capitals and splitting off trailing punctuation."""
        text_bytes, offsets = from_binary_column(texts, np.uint8)
        char_classes = np.frombuffer(
            b"".join([b" ", text_bytes, b" "]).translate(self._kinds), np.uint8
        )
        prev_class = char_classes[:-2]
        char_class = char_classes[1:-1]
        next_class = char_classes[2:]
        is_word_start = (prev_class == _SPACE) | (
            (prev_class >= _SMALL) & (char_class == _MARK)
        )
        is_word_start[offsets[offsets < len(text_bytes)]] = True
        is_non_space = char_class != _SPACE
        is_word_start &= is_non_space
        is_initial_capital = (
            is_word_start & (char_class == _CAPITAL) & (next_class != _OTHER)
        )
        word_bytes = (text_bytes + is_initial_capital * np.uint8(ord("a") - ord("A")))[
            is_non_space
        ]
        words = to_binary_column(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_non_space]), len(word_bytes)),
        )
        return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


@lru_cache(maxsize=2)
def _get_encoder(path: str) -> _TextEncoder | _CachingWordEncoder:
    """Return the encoder for ``path``, cached per worker process so that its word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text_encoder = _TextEncoder(tokenizer)
    word_encoder = _CachingWordEncoder(tokenizer, special_tokens)
    probes = pa.array([_PROBE, *special_tokens])
    return (
        word_encoder
        if np.array_equal(
            word_encoder.encode(probes)[0], text_encoder.encode(probes)[0]
        )
        else text_encoder
    )
