"""Test the quality classifier's held-out accuracy, FTRL-Proximal update rule and score invariance."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptide.llm import quality_model
from shoptide.llm.ngram_features import extract_ngram_features
from shoptide.llm.quality_model import QualityModel, TrainingConfig, train_quality_model
from shoptide.llm.queries import quality_scores
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records_of,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels_without_label_leakage(spark, samples, tmp_path):
    labels = read_sample_table(samples / "sf0.01", "labels")
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(samples / "sf0.01" / "documents.parquet"),
        tmp_path / "documents.parquet",
    )
    scores = collect_sorted_rows(quality_scores(spark, str(tmp_path)))
    assert scores == collect_sorted_rows(quality_scores(spark, str(samples / "sf0.01")))
    is_correct = [
        is_held_out and predicted == held_out[doc_id]
        for doc_id, is_held_out, _, predicted in scores
        if doc_id in held_out
    ]
    assert np.mean(is_correct) >= 0.95


def test_training_matches_ftrl_proximal_update_rule(spark):
    config = TrainingConfig(epochs=3)
    text = generate_prose(0, 30)
    model = train_quality_model(
        create_documents_df(spark, [text]), frame(spark, LABEL_SCHEMA, [(0, 1)]), config
    )
    _, features, values = extract_ngram_features(pa.array([text]), config.bits)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for _ in range(config.epochs):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in zip(features, values))
                )
            )
            - 1
        )
        for i, gradient in zip(features, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
    assert model.weights[features] == pytest.approx(
        [compute_weight(i) for i in features], rel=1e-3, abs=1e-6
    )


def test_model_trained_on_shards_scores_edge_cases_after_save_and_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quality_model, "SHARD_BYTES", 20_000)
    texts = [
        (
            generate_prose(n, 40)
            if n % 2
            else generate_prose(n, 40).upper().replace(" ", "!! ")
        )
        for n in range(120)
    ]
    rows = [
        (n, text, None)
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose(1, 100_000)])
    ]
    documents_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, texts[1], "other")])
    )
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(n, n % 2) for n in range(100)]
        + [(0, 0), (1, None), (None, 1), (120, 0), (999, 1)],
    )
    train_quality_model(
        documents_df, with_conflicting_columns(labels_df), TrainingConfig(bits=16)
    ).save(spark, str(tmp_path / "model"))
    scored_rows = records_of(
        QualityModel.load(spark, str(tmp_path / "model")).score(documents_df)
    )
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(rows) + 2 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.7) == n % 2 for n in range(100, 120))
    assert scores[None] == scores[1] and scores[120] == scores[121]


def test_model_trained_on_empty_input_scores_one_half(spark):
    model = train_quality_model(
        create_documents_df(spark, []),
        frame(spark, LABEL_SCHEMA, []),
        TrainingConfig(bits=8),
    )
    assert collect_sorted_rows(model.score(create_documents_df(spark, [None]))) == [
        (0, 0.5)
    ]
    assert model.score(create_documents_df(spark, [])).isEmpty()
