"""Tests for tokenization, sequence packing and token files, checked against the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptide.llm import tokenizer
from shoptide.llm.differencing import pack_windows, partition_evenly
from shoptide.llm.packing import split_into_pieces, pack_pieces, build_padded_sequences
from shoptide.llm.queries import END_ID, WINDOW, packed_pieces, token_file_contents
from shoptide.llm.rans import FrequencyTable
from shoptide.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records_of,
    read_sample_table,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import frame

FRAGMENTS = [
    *"aZ's.,!#<|>1 \t\n\x0b\x1f\x85\u00a0\u2028\u030cÉΣİ😀",
    "J",
    "'S",
    "'ll",
    "<|endoftext|>",
    "<|Endoftext|>",
]


def reference_token_ids(
    texts: list[str | None], path: str | None = None
) -> list[bytes]:
    encodings = Tokenizer.from_file(path or vocabulary().path).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, END_ID], "<u4").tobytes() for encoding in encodings
    ]


def assert_contiguous(pieces: list[dict], window_size: int) -> list[int]:
    """Assert that each sequence's pieces are contiguous from offset 0 and fit the window; return sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= window_size
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_on_edge_cases(name):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    ids, bounds = vocabulary(name).encode(pa.array(["skipped", *texts])[1:])
    assert [
        ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])
    ] == reference_token_ids(texts, vocabulary(name).path)


def test_token_ids_match_reference_across_word_cache_evictions(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 120)
    monkeypatch.setattr(tokenizer, "_MISSES_PER_MEMORY", 400)
    tokenizer._get_encoder.cache_clear()
    texts = [
        f"{generate_prose(seed % 3, 40)} {generate_prose(seed, 40)}"
        for seed in range(30)
    ]
    assert [
        vocabulary().encode(pa.array([text]))[0].tobytes() for text in texts
    ] == reference_token_ids(texts)


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_null_or_blank_texts_encode_to_end_id_only(texts):
    assert vocabulary().encode(pa.array(texts, pa.string()))[0].tolist() == [
        END_ID
    ] * len(texts)


def test_differencing_matches_naive_implementation():
    rng = random.Random(2)
    for num_windows in (1, 2, 3, 7, 40):
        lengths = [rng.randrange(1, 10**9) for _ in range(30)]
        partials = [[0] * (num_windows - 1) + [length] for length in lengths]
        while len(partials) > 1:
            *partials, second, first = sorted(
                partials, key=lambda loads: loads[-1] - loads[0]
            )
            partials.append(sorted(a + b for a, b in zip(first, reversed(second))))
        assert sorted(load for load, _ in partition_evenly(lengths, num_windows)) == [
            load for load in partials[0] if load
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_packs_each_item_once_within_window_capacity(lengths):
    windows = pack_windows(np.array(lengths, int), 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[item] for item in window) <= 50 for window in windows)


def test_packs_long_items_with_little_padding():
    lengths = np.random.default_rng(0).lognormal(6.4, 0.9, 2048).astype(int) % 2047 + 1
    assert lengths.sum() > 0.985 * 2048 * len(pack_windows(lengths, 2048))


def test_window_count_increases_when_even_split_exceeds_capacity():
    assert len(pack_windows(np.array([4] * 5), 10)) == 3
    with pytest.raises(ValueError):
        pack_windows(np.array([11]), 10)


def test_packed_sequences_preserve_all_documents(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(0, 3000), "a " * 63, "a " * 31]
        )
    ]
    rows += [(None, "no id", None), *[(50, generate_prose(1, 9), None)] * 40]
    pieces = split_into_pieces(
        with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows)), vocabulary(), 64
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces), 64, pool_size=16)
    sequences = {
        row["sequence_id"]: row
        for row in records_of(build_padded_sequences(packed_df, 64, 7))
    }
    assert_contiguous(pieces := records_of(packed_df), 64)
    actual, expected = Counter(), Counter()
    for piece in pieces:
        ids_from_offset = sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :]
        actual[
            piece["doc_id"], piece["start"], ids_from_offset[: 4 * piece["length"]]
        ] += 1
    for row, ids in zip(rows, reference_token_ids([text for _, text, _ in rows])):
        expected.update(
            (row[0], offset // 4, ids[offset : offset + 256])
            for offset in range(0, len(ids), 256)
        )
    assert actual == expected
    for sequence in sequences.values():
        padding = np.frombuffer(sequence["ids"], "<u4")[sequence["length"] :].tolist()
        assert padding == (
            []
            if sequence["length"].bit_count() == 1
            else [7] * (64 - sequence["length"])
        )


def test_packs_sample_corpus_with_little_padding(spark, samples):
    documents = read_sample_table(samples / "sf0.001", "documents")
    ids = dict(
        zip(
            (row["doc_id"] for row in documents),
            reference_token_ids([row["text"] for row in documents]),
        )
    )
    pieces = records_of(packed_pieces(spark, str(samples / "sf0.001")))
    lengths = assert_contiguous(pieces, WINDOW)
    assert 4 * sum(lengths) == sum(map(len, ids.values())) and sum(
        lengths
    ) > 0.97 * WINDOW * len(lengths)
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["doc_id"]][4 * piece["start"] :][: 4 * piece["length"]]
        )
        assert 4 * piece["doc_tokens"] == len(ids[piece["doc_id"]])


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("highest", [0, 3, 200_000])
def test_rans_round_trips_and_compresses_near_entropy(count, highest):
    symbols = np.random.default_rng(count).zipf(1.3, count) % (highest + 1)
    counts = np.bincount(symbols)
    table = FrequencyTable.of_counts(counts)
    states, words = table.encode(symbols)
    assert np.array_equal(table.decode(states, words, count), symbols)
    assert 32 * len(words) <= 1.01 * -np.log2(counts[symbols] / count).sum() + 32


def test_token_files_round_trip_in_order(spark, tmp_path):
    rows = [
        (9 - i, text, None)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(3, 60_000), generate_prose(4, 50)]
        )
    ]
    rows += [(None, "no id", None), (-5, "twice", None), (-5, "twice", None)]
    output_dir = str(tmp_path / "with blank")
    write_token_files(
        with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows)),
        output_dir,
        vocabulary(),
        tokens_per_file=100,
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    encoded_docs = reference_token_ids([text for _, text, _ in rows])
    starts = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids) // 4, ids)
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert [
        tuple(row.values())
        for row in records_of(read_token_files(spark, output_dir).orderBy("start"))
    ] == expected
    assert sorted(
        row["doc_id"]
        for row in records_of(read_token_files(spark, output_dir, between=(2, 4)))
    ) == [2, 3, 4]
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), output_dir, vocabulary())


def test_rejects_corrupt_block(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [generate_prose(5, 200)]),
        str(tmp_path),
        vocabulary(),
    )
    (file,) = tmp_path.glob("*.rans")
    content = bytearray(file.read_bytes())
    content[-3] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="wrong checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_corpus_round_trips_across_multiple_files(
    strained_spark, samples, tmp_path
):
    documents = sorted(
        read_sample_table(samples / "sf0.001", "documents"),
        key=lambda row: row["doc_id"],
    )
    encoded_docs = reference_token_ids([row["text"] for row in documents])
    starts = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    expected = [
        (row["doc_id"], start, len(ids) // 4, zlib.crc32(ids))
        for row, start, ids in zip(documents, starts, encoded_docs)
    ]
    result_df = token_file_contents(
        strained_spark, str(samples / "sf0.001"), str(tmp_path)
    )
    assert sorted(tuple(row.values()) for row in records_of(result_df)) == expected
    assert len(list(tmp_path.glob("*.rans"))) > 1


def test_empty_input_returns_no_pieces_or_tokens(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    assert pack_pieces(split_into_pieces(empty_df, vocabulary(), 8), 8).isEmpty()
    write_token_files(empty_df, str(tmp_path), vocabulary())
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_invalid_utf8_is_tokenized_as_replacement_character(spark):
    # The bytes are intentionally invalid UTF-8.
    documents_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert [
        split_into_pieces(documents_df, vocabulary(), 64).first().ids
    ] == reference_token_ids(["a\ufffdb"])
