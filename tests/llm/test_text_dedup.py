"""Tests for near-duplicate document detection, checked against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shoptide.llm import text_dedup
from shoptide.llm.queries import near_duplicate_documents
from shoptide.llm.setsketch import JointLikelihood, SetSketch
from shoptide.llm.text_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records_of,
    read_sample_table,
    reference_component_labels,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, collect_sorted_rows


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    tokenized = [
        split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    edges = [
        (a, b)
        for a, b, shared in pairs
        if shared
        and 100 * shared >= 75 * (len(shingles[a]) + len(shingles[b]) - shared)
    ]
    labels = reference_component_labels(len(texts), edges)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_merged_registers_match_union_registers():
    elements = np.random.default_rng(0).integers(2**63, size=3000).astype(np.uint64)
    sketch = SetSketch(64)
    (union,), (first, empty, rest) = (
        sketch.registers(elements, np.array(bounds))
        for bounds in ([0, 3000], [0, 1, 1, 3000])
    )
    assert (
        np.array_equal(sketch.merge(first, rest), union)
        and first.all()
        and not empty.any()
    )


@pytest.mark.parametrize(
    "own, shared, other",
    [(0, 3, 1), (100, 600, 100), (0, 50, 450), (200, 0, 200), (0, 9, 0)],
)
def test_jaccard_estimate_is_unbiased_and_as_precise_as_minhash(own, shared, other):
    elements = (
        np.random.default_rng(1)
        .integers(2**63, size=(200, own + shared + other))
        .astype(np.uint64)
    )
    sketch = SetSketch(320)
    batches = (elements[:, : own + shared], elements[:, own:])
    registers = (
        sketch.registers(batch.ravel(), np.arange(201) * batch.shape[1])
        for batch in batches
    )
    estimates = JointLikelihood(
        sketch, *registers, *(np.full(200, batch.shape[1]) for batch in batches)
    ).estimate()
    true_jaccard = shared / elements.shape[1]
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (
        estimates.std()
        <= 1.15 * np.sqrt(true_jaccard * (1 - true_jaccard) / 320) + 0.001
    )


def test_clusters_match_brute_force_near_threshold(strained_spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "BLOCK_SHINGLES", 20_000)
    rng = random.Random(0)
    words = split_words(generate_prose(1, 600))
    passage = generate_prose(2, 80)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "é é 😀 中文 İ ß"]
    texts += [
        generate_prose(3, 40_000),
        apply_random_edits(generate_prose(3, 40_000), 500, rng),
    ]
    # Add a sparse cluster, a long transitive chain, a shared prefix, and pairs exactly at and just below the threshold.
    texts += [
        apply_random_edits(generate_prose(4, 150), rng.randint(2, 7), rng)
        for _ in range(150)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 500, 12)]
    texts += [
        f"{passage} {generate_prose(10 + n, rng.randint(5, 60))}" for n in range(60)
    ]
    texts += [
        " ".join(split_words(generate_prose(100 + n, 200))[:size])
        for n in range(40)
        for size in (79, 104 + n % 2)
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicates(create_documents_df(strained_spark, texts))
    ) == brute_force_dedup(texts)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_prose(seed, 100) for seed in range(3))
    rows = [
        (5, a, "x"),
        (5, a, "x"),
        (None, a + " end", "x"),
        (9, a, "x"),
        (9, b, "x"),
        (None, c, None),
    ]
    documents_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows + [(1, None, "x")] * 2)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = {(5, a): 1, (9, b): 1, (None, c): 1, (1, None): 2}
    assert (
        Counter((row["doc_id"], row["text"]) for row in records_of(deduplicated_df))
        == expected
    )
    actual = Counter(
        collect_sorted_rows(find_near_duplicates(documents_df).drop("n_shingles"))
    )
    expected_canonical = {
        (5, 5, True): 2,
        (9, 9, True): 1,
        (None, None, True): 1,
        (1, 1, True): 2,
    }
    assert actual == expected_canonical | {(None, 5, False): 1, (9, 5, False): 1}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, samples):
    documents = sorted(
        read_sample_table(samples / "sf0.001", "documents"),
        key=lambda row: row["doc_id"],
    )
    expected = brute_force_dedup([row["text"] for row in documents])
    assert (
        collect_sorted_rows(near_duplicate_documents(spark, str(samples / "sf0.001")))
        == expected
    )
