"""Tests for near-duplicate embedding detection, checked against the full cosine similarity matrix."""

import numpy as np
import pytest

from shoptide.llm import crowds, vector_dedup
from shoptide.llm.multi_index import MultiIndex, l2_normalize
from shoptide.llm.queries import similar_vectors
from shoptide.llm.vector_dedup import SearchConfig, find_similar_vectors, measure_recall
from tests.llm.support import (
    read_sample_table,
    reference_component_labels,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    labels = reference_component_labels(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, label, vec_id == label)
        for vec_id, label in enumerate(labels)
    ]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_traversal_returns_cells_in_search_range_sorted_by_distance():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(300, 9)))
    index = MultiIndex.fit(vectors, 7, 0.9, 0.99)
    centroids = np.array(
        [[*row, *column] for row in index.row_codes for column in index.column_codes]
    )
    cells, bounds = index.traverse(vectors)
    for vector, start, end in zip(vectors, bounds, bounds[1:]):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        num_in_range = np.count_nonzero(distances <= distances.min() + index.reach)
        assert (
            cells[start:end].tolist() == np.argsort(distances)[:num_in_range].tolist()
        )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    seeds = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = np.concatenate(
        [
            seeds,
            rotate_vectors(seeds[:1000], 0.9501, rng),
            rotate_vectors(seeds[1000:], 0.9499, rng),
        ]
    )
    embeddings_df = frame(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    result_df = find_similar_vectors(embeddings_df, SearchConfig(cell_size=4))
    actual, expected = (
        np.array([row[1] for row in rows])
        for rows in (collect_sorted_rows(result_df), brute_force_dedup(vectors))
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()
    assert measure_recall(embeddings_df, result_df, every=3) == pytest.approx(
        actual[::3].sum() / expected[::3].sum()
    )


@pytest.mark.parametrize("centres", [0, 256])
def test_dense_cell_neighbor_counts_are_exact_across_tiles(
    strained_spark, monkeypatch, centres
):
    monkeypatch.setattr(crowds, "_MAX_CENTRES", centres)
    monkeypatch.setattr(vector_dedup, "BLOCK_VALUES", 1500)
    rng = np.random.default_rng(2)
    seeds = l2_normalize(rng.normal(size=(200, 32)))
    core_vectors = rotate_vectors(seeds[[0] * 200], 0.995, rng)
    border_vectors = rotate_vectors(seeds[[0] * 10], 0.985, rng)
    vectors = rng.permutation(
        np.concatenate([seeds, seeds[[0] * 50], core_vectors * 3, border_vectors])
    )
    embeddings_df = with_conflicting_columns(
        frame(strained_spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    )
    assert collect_sorted_rows(
        find_similar_vectors(embeddings_df)
    ) == brute_force_dedup(vectors)


def test_dense_cluster_members_match_each_other_but_not_distant_vectors():
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(3000, 3)))
    labels, nearby = crowds.Crowds.find(vectors, 0.95).place(vectors)
    assert labels.max() > 5
    for label in range(labels.max() + 1):
        cosines = vectors @ vectors[labels == label].T
        assert (cosines[labels == label] >= 0.95).all() and (
            cosines[(labels != label) & ~nearby[:, label]] < 0.95
        ).all()


def test_invalid_vectors_have_no_matches_and_null_or_duplicate_ids_are_counted(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (None, [3e200, 4e200]),
        (21, [3e-200, 4e-200]),
        (22, [3.0, 4.0, 0.0]),
    ]
    result_df = find_similar_vectors(
        frame(
            spark,
            EMBEDDING_SCHEMA,
            [*enumerate(invalid_vectors), *rows, (23, [1.0]), (24, [2.0])],
        )
    )
    assert collect_sorted_rows(result_df) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(frame(spark, EMBEDDING_SCHEMA, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, samples):
    rows = sorted(
        read_sample_table(samples / "sf0.001", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert (
        collect_sorted_rows(similar_vectors(spark, str(samples / "sf0.001")))
        == expected
    )
