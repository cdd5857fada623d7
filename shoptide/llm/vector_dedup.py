"""Find near-duplicate embeddings with an inverted multi-index.

Identical vectors are deduplicated into one node. Each node is assigned to one index cell (as a
``resident``) and probes nearby cells (as a ``visitor``), where candidates are verified by exact cosine
similarity. Adjacent cells of a grid row are grouped into a bucket (``district``), so a vector is shuffled
once for all the cells it probes there. Large buckets are split into tiles of bounded size, and members
of a dense cluster (``crowd``) are linked without pairwise comparison. Tasks return link counts and a
spanning forest, never the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptide.llm.arrays import (
    lengths_to_offsets,
    union_edges,
    lengths_to_row_indices,
    concat_ranges,
)
from shoptide.llm.crowds import NO_CROWD, Crowds
from shoptide.llm.groups import assign_component_ids, relabel
from shoptide.llm.multi_index import MultiIndex, l2_normalize
from shoptide.llm.tasks import Columns, map_groups, map_slices
from shoptide.operators.components import connected_components
from shoptide.operators.joins import broadcast_if_small, lookup_join
from shoptide.session import materialize_as_table

# A tile pairs a block of indexed vectors with a block of queries, each with about this many vector components.
BLOCK_VALUES = 2**21
_CELLS_PER_DISTRICT = 256
_COSINES_PER_STEP = 2**20
_ROLES = ("resident", "visitor")


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and index training parameters. Every vector is both indexed and queried."""

    min_cosine: float = 0.95
    # The recall that the search is calibrated to reach for pairs exactly at the threshold.
    target_recall: float = 0.995
    # Target number of vectors per cell; the codebooks grow with the table to maintain it.
    cell_size: int = 16
    # Maximum number of training vectors. Each codebook has at most an eighth as many codes.
    sample_size: int = 20_000


def find_similar_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows found with a double-precision cosine similarity at or above the
    threshold. ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true
    if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different lengths. Every row is counted separately, including duplicate rows and duplicate
    ids. A null id is the smallest only if its component has no other ids. Empty input returns no rows,
    and extra columns are ignored.
    """
    rows = _with_digest(embeddings)
    nodes = materialize_as_table(
        _index_vectors(rows.where("digest IS NOT NULL"), config)
    )
    compare = partial(_compare_tile, min_cosine=config.min_cosine)
    matches = map_groups(
        _build_tiles(nodes), "tile", compare, "node bigint, links bigint, root bigint"
    )
    matches = materialize_as_table(
        matches.unionByName(_count_intra_cluster_links(nodes))
    )

    linked = lookup_join(
        nodes.drop("vector"),
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
    )
    linked = linked.selectExpr(
        "digest", "node AS label", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    linked = relabel(
        linked, connected_components(matches.selectExpr("node AS a", "root AS b"))
    )
    labeled = assign_component_ids(
        materialize_as_table(
            lookup_join(rows.drop("vector"), linked, "digest").drop("digest")
        ),
        "vec_id",
    )
    return labeled.select(
        "vec_id", coalesce("n_links", lit(0)).alias("n_links"), "component_id", "kept"
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    config: SearchConfig = SearchConfig(),
    every: int = 100,
) -> float:
    """Return the link recall of ``results`` from ``find_similar_vectors``, or 1 if there are no true links.

    The ground truth is a tiled brute-force comparison of all rows with those whose id is divisible by ``every``.
    """

    def count_links(tile: pa.RecordBatch) -> Columns:
        indexed_rows, query_rows = map(np.flatnonzero, _get_role_masks(tile))
        pairs = _iter_similar_pairs(
            _to_scaled_matrix(tile["vector"]),
            query_rows,
            indexed_rows,
            config.min_cosine,
        )
        return [[sum(len(left) for left, _ in pairs)]]

    is_query = (col("vec_id") % every).eqNullSafe(0)
    rows = _with_digest(embeddings).where("digest IS NOT NULL")
    rows = rows.select(
        "vec_id",
        "vector",
        col("vec_id").alias("node"),
        F.size("vector").alias("district"),
    )
    tiles = _replicate_into_tiles(
        rows.withColumns({"resident": lit(True), "visitor": is_query})
    )
    num_pairs = (
        map_groups(tiles, "tile", count_links, "links bigint")
        .agg(F.sum("links"))
        .first()[0]
        or 0
    )
    true_links = num_pairs - rows.where(is_query).count()
    return (
        (results.where(is_query).agg(F.sum("n_links")).first()[0] or 0) / true_links
        if true_links
        else 1.0
    )


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector`` and a 128-bit ``digest``, which is null unless the vector is finite and nonzero."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    digest = struct(
        *(xxhash64(lit(part), "embedding").alias(part) for part in ("high", "low"))
    )
    return embeddings.select(
        "vec_id",
        col("embedding").alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(
        any_value("vector").alias("vector"), count("*").alias("copies")
    )


def _index_vectors(rows: DataFrame, config: SearchConfig) -> DataFrame:
    """Fit the index and assign each distinct vector its ``node``, ``cells``, ``crowd`` and ``nearby_crowds``."""
    sampled_rows = rows.orderBy(xxhash64("digest", "vec_id")).limit(config.sample_size)
    sample = (
        _deduplicate_vectors(sampled_rows)
        .orderBy("digest")
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sample):
        sample = pa.array([[1.0]])
    length = pc.mode(sample.value_lengths())[0]["mode"].as_py()
    sample = l2_normalize(_to_scaled_matrix(sample, length))
    num_codes = min(
        math.isqrt(_deduplicate_vectors(rows).count() // config.cell_size),
        config.sample_size // 8,
    )
    index = MultiIndex.fit(
        sample, max(num_codes, 1), config.min_cosine, config.target_recall
    )
    clusters = Crowds.find(sample, config.min_cosine)

    def index_batch(batch: pa.RecordBatch) -> Columns:
        vectors = l2_normalize(_to_scaled_matrix(batch["vector"], length))
        has_expected_length = np.equal(batch["length"], length)
        cells, offsets = index.traverse(vectors)
        rows, columns = np.divmod(cells, len(index.column_codes))
        cluster_ids, nearby_mask = clusters.place(vectors)
        return [
            *batch.columns,
            pa.LargeListArray.from_arrays(offsets, rows << 32 | columns),
            np.where(has_expected_length, cluster_ids, NO_CROWD),
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(nearby_mask.sum(axis=1)), nearby_mask.nonzero()[1]
            ),
        ]

    nodes = _deduplicate_vectors(rows).withColumns(
        {"node": monotonically_increasing_id(), "length": F.size("vector")}
    )
    added_fields = "cells array<bigint>, crowd bigint, nearby_crowds array<bigint>"
    return map_slices(nodes, index_batch, f"{nodes.schema.toDDL()}, {added_fields}")


def _count_intra_cluster_links(nodes: DataFrame) -> DataFrame:
    members = nodes.where(col("crowd") != NO_CROWD)
    clusters = broadcast_if_small(
        members.groupBy("crowd").agg(
            F.sum("copies").alias("all"), F.min("node").alias("root")
        )
    )
    return lookup_join(members, clusters, "crowd").select(
        "node", (col("all") - col("copies")).alias("links"), "root"
    )


def _build_tiles(nodes: DataFrame) -> DataFrame:
    """Build tiles in which each node is indexed in its own bucket and queries every bucket it probes.

    Each dense cluster gets separate buckets.
    """

    def cell_range_start(cell: Column) -> Column:
        return cell - cell % _CELLS_PER_DISTRICT

    range_start = col("part")
    target_cluster = col("host")
    own_cluster = col("crowd")
    is_indexed = (range_start == cell_range_start(col("cells")[0])) & (
        target_cluster == own_cluster
    )
    assignments = (
        nodes.withColumn(
            "part", explode(array_distinct(transform("cells", cell_range_start)))
        )
        .withColumn(
            "host",
            explode(array_union("nearby_crowds", array(own_cluster, lit(NO_CROWD)))),
        )
        .withColumns(
            {
                "resident": is_indexed,
                "visitor": (target_cluster != own_cluster)
                | (target_cluster == NO_CROWD),
            }
        )
        .where("resident OR visitor")
        .withColumn(
            "cells",
            F.filter(
                "cells",
                lambda cell, i: col("resident")
                | (i == 0)
                | (cell_range_start(cell) == range_start),
            ),
        )
        .withColumn("district", xxhash64("length", range_start, target_cluster))
    )
    return _replicate_into_tiles(
        assignments.select(
            "node", "copies", "vector", "cells", "district", "resident", "visitor"
        )
    )


def _replicate_into_tiles(rows: DataFrame) -> DataFrame:
    """Replicate rows so that each ``visitor`` and ``resident`` pair in a ``district`` shares exactly one tile.

    Each role is split into blocks separately. A row with both roles is sent only once to the tile where
    its two blocks intersect.
    """

    def block_id(role: str) -> Column:
        return when(col(role), pmod(xxhash64("node"), col(f"{role}_blocks")))

    def all_block_ids(role: str) -> Column:
        return sequence(lit(0), col(f"{role}_blocks") - 1)

    sizes = {role: F.sum(when(col(role), F.size("vector"))) for role in _ROLES}
    block_counts = rows.groupBy("district").agg(
        *(
            ceil(size / BLOCK_VALUES).alias(f"{role}_blocks")
            for role, size in sizes.items()
        )
    )
    # A bucket's tiles are numbered in row-major order: one row per indexed block, one column per query block.
    width = col("visitor_blocks")
    tile_number = col("number")
    indexed_tiles = transform(
        all_block_ids("visitor"), lambda column: block_id("resident") * width + column
    )
    query_tiles = transform(
        all_block_ids("resident"), lambda row: row * width + block_id("visitor")
    )
    tiled = lookup_join(
        rows, broadcast_if_small(block_counts.dropna()), "district", "inner"
    )
    tiled = tiled.withColumn(
        "number", explode(array_compact(array_union(indexed_tiles, query_tiles)))
    )
    tile_blocks = {
        "resident": floor(tile_number / width),
        "visitor": tile_number % width,
    }
    tiled = tiled.withColumns(
        {role: block_id(role).eqNullSafe(block) for role, block in tile_blocks.items()}
    )
    return tiled.select(
        *rows.drop("district").columns, xxhash64("district", tile_number).alias("tile")
    )


def _compare_tile(tile: pa.RecordBatch, min_cosine: float) -> Columns:
    """Return each node with links in the tile, its number of linked rows, and its component root within the tile."""
    vectors, (is_indexed, is_query) = _to_scaled_matrix(
        tile["vector"]
    ), _get_role_masks(tile)
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies = tile["copies"].to_numpy()
    cell_counts = tile["cells"].value_lengths().to_numpy()
    cells, cell_indices = np.unique(
        tile["cells"].flatten().to_numpy(), return_inverse=True
    )
    primary_cells = cell_indices[lengths_to_offsets(cell_counts)[:-1]]
    probes = np.sort(cell_indices * len(tile) + lengths_to_row_indices(cell_counts))
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for cell in np.unique(primary_cells[is_indexed]):
        probing_rows = probes[
            slice(*np.searchsorted(probes, [cell * len(tile), (cell + 1) * len(tile)]))
        ] % len(tile)
        indexed_rows = np.flatnonzero(is_indexed & (primary_cells == cell))
        for left, right in _iter_similar_pairs(
            vectors, probing_rows[is_query[probing_rows]], indexed_rows, min_cosine
        ):
            # Nodes that probe each other's cells match twice; count only the probe from the lower node id.
            reverse_probes = primary_cells[left] * len(tile) + right
            is_mutual = (
                probes.take(np.searchsorted(probes, reverse_probes), mode="clip")
                == reverse_probes
            )
            keep_mask = ~is_mutual | (node_indices[left] < node_indices[right])
            left, right = left[keep_mask], right[keep_mask]
            np.add.at(links, node_indices[left], copies[right])
            np.add.at(links, node_indices[right], copies[left])
            union_edges(roots, node_indices[left], node_indices[right])
    return [nodes[links > 0], links[links > 0], nodes[roots[links > 0]]]


def _get_role_masks(tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return boolean masks for the indexed (``resident``) and query (``visitor``) rows."""
    return [tile[role].to_numpy(zero_copy_only=False) for role in _ROLES]


def _iter_similar_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left`` and ``right`` row pairs with a cosine similarity of at least ``min_cosine``."""
    right_vectors = vectors[right]
    right_norms = np.linalg.norm(right_vectors, axis=1)
    for rows in np.array_split(left, len(left) * len(right) // _COSINES_PER_STEP + 1):
        left_vectors = vectors[rows]
        cosines = (
            left_vectors
            @ right_vectors.T
            / np.outer(np.linalg.norm(left_vectors, axis=1), right_norms)
        )
        match_rows, match_columns = np.nonzero(cosines >= min_cosine)
        yield rows[match_rows], right[match_columns]


def _to_scaled_matrix(vectors: pa.Array, length: int | None = None) -> np.ndarray:
    """Convert vectors to float64 rows, truncated or padded to ``length`` and scaled by a power of two to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    clipped_lengths = np.minimum(lengths, length := length or lengths.max())
    matrix = np.zeros((len(vectors), length))
    matrix[np.arange(length) < clipped_lengths[:, None]] = vectors.flatten().to_numpy()[
        concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
