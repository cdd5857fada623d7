"""Test source mixing against hand-computed targets and a Python replay of the weighted fair queue."""

from collections import Counter, defaultdict

import pytest

from shoptide.llm.mixing import cycling_weights, named_weights, plan_mix
from shoptide.llm.queries import source_mix
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    records_of,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, collect_sorted_rows

# Sorted by code point, the sources are "B", "a", "b", "é", null, so their weights are 1, 2, 3, 1, 2.
DOCUMENTS_PER_SOURCE = {"B": 300, "a": 5, "b": 50, "é": 100, None: 45}


@pytest.fixture(scope="module")
def corpus(strained_spark):
    sources = [
        source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    return with_conflicting_columns(frame(strained_spark, DOCUMENT_SCHEMA, rows))


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(corpus, cycling_weights(1, 2, 3))


def test_caps_targets_at_three_epochs_and_redistributes_excess(mix):
    targets, sampled_words = {}, Counter()
    for row in records_of(mix.report()):
        assert (
            row["source_size"] == 10 * DOCUMENTS_PER_SOURCE[row["source"]]
            and 0 <= row["copies"] <= 3
        )
        targets[row["source"]] = row["target"]
        sampled_words[row["source"]] += row["size"] * row["copies"]
    assert targets == pytest.approx(
        {"B": 1000, "a": 150, "b": 1500, "é": 1000, None: 1350}
    )
    assert sampled_words == pytest.approx(targets, abs=10)


def test_queue_is_ordered_by_weighted_fair_finish_time(mix):
    targets = {row["source"]: row["target"] for row in records_of(mix.report())}
    cumulative_words, finish_time = Counter(), 0.0
    for row in records_of(mix.queue.orderBy("words_before")):
        assert (
            row["words_before"] == cumulative_words.total()
            and row["finish"] >= finish_time
        )
        cumulative_words[row["source"]] += row["size"]
        assert (finish_time := row["finish"]) == pytest.approx(
            cumulative_words[row["source"]] / targets[row["source"]]
        )
    assert cumulative_words.total() == 5000


def test_apply_replicates_queued_rows_regardless_of_partitioning(mix, corpus):
    mixed_df = plan_mix(corpus.repartition(7), cycling_weights(1, 2, 3)).apply(corpus)
    assert mixed_df.columns == corpus.columns
    assert collect_sorted_rows(mixed_df.select("doc_id")) == collect_sorted_rows(
        mix.queue.select("doc_id")
    )


def test_named_weights_with_edge_case_rows(spark):
    rows = [
        (doc_id, text, "kept")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [(None, "twin row", "kept")] * 2 + [
        (20, "unwanted words", "other"),
        (21, None, "wordless"),
    ]
    weights = named_weights({"kept": 1, "wordless": 5})
    report = records_of(
        plan_mix(
            frame(spark, DOCUMENT_SCHEMA, rows), weights, budget_share=9, max_epochs=2
        ).report()
    )
    assert Counter(
        (row["doc_id"], row["size"], row["copies"]) for row in report
    ) == Counter(
        (doc_id, len(split_words(text)), 2 * (source == "kept"))
        for doc_id, text, source in rows
    )


def test_empty_input_produces_empty_mix(spark):
    empty_df = create_documents_df(spark, [])
    mix = plan_mix(empty_df, cycling_weights(1, 2))
    assert mix.report().isEmpty() and mix.apply(empty_df).isEmpty()


def test_sample_source_totals_are_within_one_document_of_targets(spark, samples):
    word_counts = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_sample_table(samples / "sf0.01", "documents")
    }
    sampled_by_source = defaultdict(list)
    for row in records_of(source_mix(spark, str(samples / "sf0.01"))):
        assert (
            row["size"] == word_counts[row["doc_id"]]
            and row["taken"] <= 3 * row["size"]
        )
        sampled_by_source[row["source"], row["target"]].append(row["taken"])
    assert sum(target for _, target in sampled_by_source) == pytest.approx(
        sum(word_counts.values())
    )
    assert all(
        abs(sum(sampled_words) - target) <= max(word_counts.values())
        for (_, target), sampled_words in sampled_by_source.items()
    )
