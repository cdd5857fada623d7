"""Find near-duplicate documents using locality-sensitive hashing (LSH) on banded SetSketch registers.

1. Sketch each document and collapse documents with identical shingle sets into a single node.
2. Assign nodes whose registers match in a band to the same bucket.
3. Compare each node with one of its bucket leaders. This connects a duplicate cluster of any size
   with one comparison per member.
4. Exhaustively compare buckets that still contain unconnected nodes, in size-bounded tiles.

Both comparison passes screen on a likelihood-based similarity estimate, then verify on the full shingle
sets. Only candidate texts are shuffled, and bucket sizes are not capped.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shoptide.llm.expressions import sanitize_utf8
from shoptide.llm.groups import assign_component_ids, relabel, find_roots
from shoptide.llm.setsketch import REGISTER_DTYPE
from shoptide.llm.tasks import Columns, to_binary_column, map_groups_batched, map_slices
from shoptide.llm.text_tiles import SimilarityConfig, screen_tiles, verify_tiles
from shoptide.llm.words import build_shingle_sets
from shoptide.operators.components import connected_components
from shoptide.operators.joins import broadcast_if_small, lookup_join
from shoptide.session import materialize_as_table

# A tile is a pair of blocks. This is the target block size in shingles, including a fixed per-document overhead.
BLOCK_SHINGLES = 1_000_000
_SHINGLES_PER_DOCUMENT = 2_000


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents match if the Jaccard similarity of their word shingle sets is at least the threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true if that
    is the row's own ID. Shingles are stored as 64-bit hashes.

    A text shorter than the shingle size forms a single shingle. Null texts and texts without words never
    match. Each row is treated as a separate document, even if the row or its ID is duplicated; rows tied
    for the smallest ID are all kept. A null ID is the smallest only if its component has no non-null IDs.
    Empty input produces no rows, and extra columns are ignored.
    """
    labelled = _label_components(documents, similarity).withColumn(
        "doc_id", col("identity.doc_id")
    )
    return assign_component_ids(labelled, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest ID per ``find_near_duplicates`` component, preserving all columns."""
    key_counts = (
        _label_components(documents, similarity)
        .where("label IS NOT NULL")
        .groupBy("label", "identity")
        .count()
    )
    min_key = F.min(struct(isnull("identity.doc_id"), "identity"))["identity"].alias(
        "first"
    )
    clusters = (
        key_counts.groupBy("label")
        .agg(min_key, F.sum("count").alias("members"))
        .where("members > 1")
    )
    duplicates = lookup_join(key_counts, clusters, "label", "inner").withColumn(
        "stays", col("identity") == col("first")
    )
    duplicates = broadcast_if_small(
        duplicates.where("NOT stays OR count > 1").select("identity", "stays")
    )
    flagged = lookup_join(
        documents.select(struct("*").alias("document"), _row_key()),
        duplicates,
        "identity",
    )
    deduplicated = flagged.where("stays IS NULL")
    if not duplicates.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("stays").dropDuplicates(["identity"])
        )
    return deduplicated.select("document.*")


def _row_key() -> Column:
    """Build a join key that identifies a row's text even when IDs are duplicated or null."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("hash")
    ).alias("identity")


def _label_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and connected component ``label`` (null if it has no shingles)."""
    sketches = _compute_sketches(documents, similarity)
    nodes = sketches.where("node = row")
    memberships = materialize_as_table(_assign_lsh_buckets(nodes, similarity))
    candidates = lookup_join(
        nodes,
        broadcast_if_small(memberships.select("node").distinct()),
        "node",
        "left_semi",
    )
    candidate_keys = broadcast_if_small(candidates.select("identity", "node"))
    texts = lookup_join(
        documents.select(_row_key(), "text"), candidate_keys, "identity", "inner"
    ).select("node", "text")
    candidate_sketches = candidates.select("node", "n_shingles", "registers")
    features = materialize_as_table(
        texts.dropDuplicates(["node"]).join(candidate_sketches, "node")
    )

    leader_roots = find_roots(
        _verify_candidate_edges(_build_leader_tiles(memberships), features, similarity)
    )
    remaining_tiles = _build_remaining_tiles(
        relabel(memberships.withColumn("label", col("node")), leader_roots)
    )
    components = connected_components(
        _verify_candidate_edges(remaining_tiles, features, similarity).toDF("a", "b")
    )
    labelled = relabel(
        sketches.select("identity", "n_shingles", col("node").alias("label")),
        leader_roots,
    )
    return materialize_as_table(relabel(labelled, components))


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's sketch, ``row`` ID and ``node`` (the first row with the same non-empty shingle set)."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        digests = [
            xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        registers = similarity.sketch.registers(shingles, offsets)
        packed_registers = to_binary_column(
            registers.ravel(), np.arange(len(offsets)) * similarity.sketch.size
        )
        return [batch["identity"], np.diff(offsets), digests, packed_registers]

    schema = "identity struct<doc_id bigint, hash bigint>, n_shingles bigint, digest binary, registers binary"
    sketches = map_slices(
        documents.select(_row_key(), sanitize_utf8("text")), sketch_batch, schema
    )
    indexed = materialize_as_table(
        sketches.withColumn("row", monotonically_increasing_id())
    )
    digest_stats = indexed.groupBy("digest").agg(
        F.min("row").alias("first_row"), count("*").alias("copies")
    )
    indexed = lookup_join(
        indexed,
        broadcast_if_small(digest_stats.where("copies > 1").drop("copies")),
        "digest",
    )
    return indexed.withColumn(
        "node", when(col("n_shingles") > 0, coalesce("first_row", "row"))
    )


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to shared LSH buckets and compute ``centrality``, the total size of a node's shared buckets.

    Two nodes that share ``k`` bands still collide if each is dropped from its ``k - 1`` largest buckets. This
    eliminates the skewed buckets that boilerplate text creates among otherwise different documents.
    """
    band_bytes = similarity.registers_per_band * REGISTER_DTYPE.itemsize
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    memberships = bands.select("node", "n_shingles", bucket)
    shared_buckets = broadcast_if_small(
        memberships.groupBy("bucket").count().where("count > 1")
    )
    window = Window.partitionBy("node")
    ranked = lookup_join(memberships, shared_buckets, "bucket", "inner").withColumns(
        {
            "rank": row_number().over(window.orderBy(desc("count"), "bucket")),
            "centrality": F.sum("count").over(window),
        }
    )
    return ranked.where(col("rank") >= similarity.min_shared_bands).drop(
        "rank", "count"
    )


def _build_leader_tiles(memberships: DataFrame) -> DataFrame:
    """Build a tile pairing each node with its most frequent bucket leader.

    A bucket's leader is its highest-centrality node, so node-to-leader edges cannot form a cycle.
    """
    leaders = memberships.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("leader")
    )
    followers = lookup_join(memberships, leaders, "bucket", "inner").where(
        "leader <> node"
    )
    pairs = followers.groupBy("node").agg(
        mode("leader", deterministic=True).alias("leader")
    )
    members = pairs.select(
        col("node").alias("tile"), explode(array("node", "leader")).alias("node")
    )
    return members.selectExpr("tile", "node", "node AS label", "node <> tile AS anchor")


def _build_remaining_tiles(memberships: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but have different labels.

    A bucket's anchor is its highest-weight label. Anchor blocks are paired only with non-anchor blocks, so
    the cost is roughly linear for a large cluster with a few outliers. Buckets with identical node sets
    are deduplicated.
    """
    aggs = [
        F.sum("nodes").alias("nodes"),
        F.sum("weight").alias("weight"),
        bit_xor("members").alias("members"),
    ]
    weight = col("n_shingles") + _SHINGLES_PER_DOCUMENT
    weighted = memberships.withColumns(
        {"nodes": lit(1), "weight": weight, "members": xxhash64("node")}
    )
    label_stats = weighted.groupBy("bucket", "label").agg(*aggs)
    buckets = label_stats.groupBy("bucket").agg(
        *aggs, F.max(struct("weight", "nodes", "label")).alias("heaviest")
    )
    mixed_buckets = buckets.where("nodes > heaviest.nodes").selectExpr(
        "bucket",
        "members",
        "heaviest.label AS anchor_label",
        f"least(nodes - heaviest.nodes, ceil((weight - heaviest.weight) / {BLOCK_SHINGLES})) AS other_blocks",
        f"least(heaviest.nodes, ceil(heaviest.weight / {BLOCK_SHINGLES})) AS anchor_blocks",
    )
    members = (
        lookup_join(
            memberships.select("bucket", "node", "label"),
            mixed_buckets,
            "bucket",
            "inner",
        )
        .drop("bucket")
        .distinct()
    )
    is_anchor = col("label") == col("anchor_label")
    node_hash = xxhash64("node")
    other_blocks = col("other_blocks")
    block = when(is_anchor, other_blocks + pmod(node_hash, "anchor_blocks")).otherwise(
        pmod(node_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_anchor, other_blocks).otherwise(other_blocks + col("anchor_blocks"))
        - 1,
    )
    block_pairs = members.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    ).where("block <> partner")
    tile_id = xxhash64(
        "members", least("block", "partner"), greatest("block", "partner")
    )
    return block_pairs.select(
        tile_id.alias("tile"), "node", "label", is_anchor.alias("anchor")
    )


def _verify_candidate_edges(
    tiles: DataFrame, features: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough label-to-label edges, as (``node``, ``label``), to connect all similar nodes within each tile."""
    with_sketches = lookup_join(
        tiles, features.select("node", "n_shingles", "registers"), "node", "inner"
    )
    screen = partial(screen_tiles, similarity=similarity)
    verify = partial(verify_tiles, similarity=similarity)
    candidates = map_groups_batched(
        with_sketches,
        "tile",
        screen,
        "tile bigint, node bigint, label bigint, anchor boolean",
    )
    with_texts = lookup_join(
        candidates, features.select("node", "text"), "node", "inner"
    )
    return map_groups_batched(with_texts, "tile", verify, "node bigint, label bigint")
