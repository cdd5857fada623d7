"""Recommend popular items from a buyer's taste clusters, falling back to best sellers.

Implicit alternating least squares (ALS) learns item factors from all purchases, and each item is
assigned to the taste cluster of its most similar best seller. A buyer's affinity for a cluster is the
fraction of their purchases that fall in it. An item's score is its popularity, boosted by that
affinity. The cost is linear in the number of purchases, even with high-volume buyers such as resellers.

The ranking is exact over the whole catalogue: items within a cluster, and items outside a buyer's
clusters, rank by popularity, and those lists are fetched to the depth that each buyer needs.
"""

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, from_json, lit

from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import (
    RangePartitionedGroups,
    running_sum,
    add_prefix_sum,
    top_n_per_group,
)
from shoptide.session import materialize

# Model size: latent factors per item, and number of taste clusters.
NUM_FACTORS = 32
NUM_TASTE_CLUSTERS = 64
# The total weight of a buyer's cluster affinities relative to global popularity.
TASTE_WEIGHT = 0.5
# The global ranking of all items is treated as an extra cluster.
_BEST_SELLERS_ID = -1
_RANKS_PER_ROW = 1000


def recommend(purchases: DataFrame, top_n: int) -> DataFrame:
    """Return up to ``top_n`` highest-scoring items per buyer, excluding items they already bought.

    ``purchases`` has one row per ``user_id`` and ``sku_id``, with the purchase count in ``times``.
    """
    popularity = purchases.groupBy("sku_id").agg(
        (count("*") / max(purchases.count(), 1)).alias("popularity")
    )
    cluster_ids = explode(array("taste", lit(_BEST_SELLERS_ID)))
    items = materialize(
        _assign_taste_clusters(popularity, purchases).withColumn("taste", cluster_ids)
    )
    clusters = RangePartitionedGroups(
        items.withColumn("rarity", -col("popularity")), "taste", ["rarity", "sku_id"]
    )
    ranked = clusters.preceding(clusters.rows, earlier=running_sum("1"))
    ranked = ranked.selectExpr(
        "struct(taste, coalesce(earlier, 0) AS rank) AS slot", "sku_id", "popularity"
    )

    by_user_cluster = lookup_join(purchases, items, "sku_id", "inner").groupBy(
        "user_id", "taste"
    )
    affinities = by_user_cluster.agg(
        F.sum("times").alias("times"), count("*").alias("owned")
    )
    affinities = affinities.join(
        purchases.groupBy("user_id").agg(F.sum("times").alias("bought")), "user_id"
    )
    affinities = lookup_join(
        affinities,
        items.groupBy("taste").agg(F.sum("popularity").alias("usual")),
        "taste",
        "inner",
    )
    lift = f"if(taste = {_BEST_SELLERS_ID}, 1, 1 + {TASTE_WEIGHT}D * times / bought / usual) AS lift"
    candidates = lookup_join(
        _build_candidate_slots(
            affinities.selectExpr("user_id", "taste", "owned", lift), top_n
        ),
        ranked,
        "slot",
        "inner",
    )
    scored = candidates.groupBy("user_id", "sku_id").agg(
        F.max(col("lift") * col("popularity")).alias("score")
    )
    unpurchased = scored.join(purchases, ["user_id", "sku_id"], "left_anti")
    top_items = top_n_per_group(
        unpurchased, ["user_id"], [desc("score"), "sku_id"], top_n
    )
    return top_items.select("user_id", "place", "sku_id", "score")


def hit_rate(recommendations: DataFrame, new_purchases: DataFrame) -> dict:
    """Compute the hit rate over buyers who received recommendations and later bought items new to them.

    A buyer counts as a hit if they bought at least one recommended item.
    """
    eligible = lookup_join(
        new_purchases,
        recommendations.where("place = 1").select("user_id"),
        "user_id",
        "left_semi",
    )
    joined = eligible.join(recommendations, ["user_id", "sku_id"], "left")
    outcomes = joined.groupBy("user_id").agg(expr("count(place) > 0 AS hit"))
    metrics = outcomes.selectExpr(
        "count(*) AS buyers", "count_if(hit) AS hits", "avg(int(hit)) AS hit_rate"
    )
    return metrics.first().asDict()


def _assign_taste_clusters(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add each item's cluster id as the ``taste`` column."""
    if purchases.isEmpty():
        return items.withColumn("taste", lit(0))
    # ALS only accepts 32-bit ids, so assign sequential ids to buyers and items, best sellers first.
    items = add_prefix_sum(
        items.selectExpr("*", "-popularity AS rarity"), ["rarity", "sku_id"], "1", "id"
    )
    buyers = add_prefix_sum(
        purchases.select("user_id").distinct(), ["user_id"], "1", "buyer"
    )
    ratings = lookup_join(
        lookup_join(purchases, items, "sku_id", "inner"), buyers, "user_id", "inner"
    )
    num_blocks = purchases.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=NUM_FACTORS, maxIter=6, regParam=1.0, implicitPrefs=True, alpha=5.0, seed=0
    ).setNumBlocks(num_blocks)
    als.setParams(userCol="buyer", itemCol="id", ratingCol="times")
    factors = materialize(
        als.fit(materialize(ratings.select("buyer", "id", "times"))).itemFactors
    )

    centroids = np.array(
        [
            row.features
            for row in sorted(factors.where(col("id") < NUM_TASTE_CLUSTERS).collect())
        ]
    )
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-30)
    centroids_col = from_json(lit(str(centroids.tolist())), "array<array<double>>")
    similarity_expr = "transform(directions, d -> aggregate(zip_with(d, features, (a, b) -> a * b), 0D, (a, b) -> a + b))"
    similarities = factors.withColumn("directions", centroids_col).selectExpr(
        "id", f"{similarity_expr} AS closeness"
    )
    assignments = similarities.selectExpr(
        "id", "int(array_position(closeness, array_max(closeness))) AS taste"
    )
    return items.join(assignments, "id").select("sku_id", "popularity", "taste")


def _build_candidate_slots(affinities: DataFrame, top_n: int) -> DataFrame:
    """Generate enough ranks per buyer and cluster to leave ``top_n`` items after excluding past purchases."""
    return (
        affinities.selectExpr("*", f"owned + {top_n - 1} AS last")
        .selectExpr("*", f"explode(sequence(0, last, {_RANKS_PER_ROW})) AS first")
        .repartition("user_id", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(last, first + {_RANKS_PER_ROW - 1}))) AS rank",
        )
        .selectExpr("user_id", "lift", "struct(taste, rank) AS slot")
    )
