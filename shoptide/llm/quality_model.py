"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader.

Updates use FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
Shards are trained in parallel from a shared state, and their states are averaged after every epoch
(McDonald, Hall and Mann, 2010).
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shoptide.llm.arrays import sigmoid
from shoptide.llm.expressions import sanitize_utf8
from shoptide.llm.ngram_features import extract_ngram_features
from shoptide.llm.tasks import Columns, map_groups, map_slices
from shoptide.operators.joins import broadcast_if_small, lookup_join
from shoptide.session import materialize_as_table

SHARD_BYTES = 8 * 2**20
_BYTES_PER_EXAMPLE = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    # The model has 2 ** bits weights, which bounds the size of every broadcast and collect.
    bits: int = 20
    # Maximum number of labeled training documents, sampled by a hash of their id.
    max_examples: int = 20_000
    epochs: int = 3
    # The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the adjusted gradient sums and the sums of squared gradients."""
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the probability (``score``) that its full ``text`` has label 1.

        Scores depend only on the text, and null text is treated as empty. Rows are scored independently
        in a single scan, so duplicates and null ids are preserved. Other columns are ignored.
        """
        weights_bc = documents.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            row_idx, features, values = extract_ngram_features(
                batch["text"], len(weights_bc.value).bit_length() - 1
            )
            return [
                batch["doc_id"],
                sigmoid(
                    np.bincount(
                        row_idx, values * weights_bc.value[features], len(batch)
                    )
                ),
            ]

        texts = documents.select("doc_id", sanitize_utf8("text"))
        return map_slices(texts, score_batch, "doc_id bigint, score double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table."""
        spark.createDataFrame(
            pa.table({"weights": [self.weights.astype("<f4").tobytes()]})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Read a saved model."""
        return cls(np.frombuffer(spark.read.parquet(path).first().weights, "<f4"))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from document ``text``, joined on ``doc_id``.

    Null labels and ids are dropped. For duplicate ids, labels are averaged and the lexicographically
    smallest text is used. With no training examples, every text scores 0.5. The model does not depend
    on row order or partitioning.
    """
    targets = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sampled_targets = broadcast_if_small(
        targets.orderBy(xxhash64("doc_id"), "doc_id").limit(training.max_examples)
    )
    examples = lookup_join(
        documents.select("doc_id", sanitize_utf8("text")),
        sampled_targets,
        "doc_id",
        "inner",
    )
    examples = materialize_as_table(
        examples.groupBy("doc_id", "target").agg(F.min("text").alias("text"))
    )
    num_examples, text_bytes = examples.agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    num_shards = max(
        1,
        min(
            num_examples,
            (text_bytes + num_examples * _BYTES_PER_EXAMPLE) // SHARD_BYTES + 1,
        ),
    )

    state = np.zeros((2, 2**training.bits), np.float32)
    for epoch in range(training.epochs if num_examples else 0):
        state_bc = documents.sparkSession.sparkContext.broadcast(state)
        shuffle_key = xxhash64("doc_id", lit(epoch))
        sharded_df = examples.select(
            "text",
            "target",
            shuffle_key.alias("draw"),
            pmod(shuffle_key, num_shards).alias("shard"),
        )
        train_fn = partial(_train_shard, start=state_bc, training=training)
        deltas = map_groups(
            sharded_df, "shard", train_fn, "feature int, pull float, squares float"
        )
        totals = (
            deltas.groupBy("feature").agg(F.sum("pull"), F.sum("squares")).toArrow()
        )
        features, *delta_sums = (column.to_numpy() for column in totals.columns)
        state[:, features] += np.stack(delta_sums) / num_shards
        state_bc.unpersist()
    return QualityModel(training.weights(*state))


def _train_shard(
    examples: pa.RecordBatch, start: Broadcast, training: TrainingConfig
) -> Columns:
    """Apply one FTRL update per example to a copy of the broadcast state and return the per-feature deltas."""
    examples = examples.sort_by("draw")
    row_idx, all_features, all_values = extract_ngram_features(
        examples["text"], training.bits
    )
    order = np.argsort(row_idx, kind="stable")
    offsets = np.searchsorted(row_idx[order], np.arange(len(examples) + 1))
    grad_sums, grad_sq_sums = state = start.value.astype(np.float64)
    for target, (begin, end) in zip(
        examples["target"].to_numpy(), pairwise(offsets), strict=True
    ):
        features = all_features[order[begin:end]]
        values = all_values[order[begin:end]]
        prev_sq_sums = grad_sq_sums[features]
        weights = training.weights(grad_sums[features], prev_sq_sums)
        gradient = (sigmoid(weights @ values) - target) * values
        grad_sq_sums[features] = new_sq_sums = prev_sq_sums + gradient**2
        grad_sums[features] += (
            gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums)) / training.alpha * weights
        )
    deltas = state - start.value
    updated_features = np.flatnonzero(deltas.any(axis=0))
    return [updated_features, *deltas[:, updated_features].astype(np.float32)]
