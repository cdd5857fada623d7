"""Connected components and device identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from shoptide.operators.joins import lookup_join
from shoptide.session import materialize, materialize_with_metrics, materialize_as_table

# Reuse each seed for several iterations: a hub adopts the lowest of many hashes, then absorbs all its neighbours.
_PASSES_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a representative of its ``component``. Self-loops are ignored.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. On any
    graph, including a long chain, a new seed removes a constant fraction of the nodes on average, so
    it takes logarithmically many iterations over a shrinking graph (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). All steps are aggregations and lookup joins, so
    high-degree nodes do not cause skew.
    """
    symmetric_edges = edges.where("a <> b").selectExpr("stack(2, a, b, b, a) AS (a, b)")
    graph, (edge_count,) = materialize_with_metrics(symmetric_edges, "count(*)")
    merge_mappings = []
    while edge_count:
        mapping = materialize_as_table(
            _find_merge_targets(graph, seed=len(merge_mappings) // _PASSES_PER_SEED)
        )
        merge_mappings.append(mapping)
        for end in ("a", "b"):
            graph = (
                lookup_join(graph, mapping.toDF(end, "merged"), end, "inner")
                .drop(end)
                .withColumnRenamed("merged", end)
            )
        graph, (edge_count,) = materialize_with_metrics(
            graph.where("a <> b").distinct(), "count(*)"
        )
    labels = graph.selectExpr("a AS node", "b AS component").limit(0)
    for mapping in reversed(merge_mappings):
        labels = lookup_join(mapping, labels.toDF("component", "later"), "component")
        labels = labels.selectExpr("node", "coalesce(later, component) AS component")
    return labels


def identity_groups(start_logs: DataFrame) -> DataFrame:
    """Assign each device to a group of devices transitively connected by shared signed-in users.

    ``group_id`` is the group's smallest ``mid``; ``group_devices`` and ``group_users`` are its counts.
    """
    device_users = materialize(
        start_logs.where("mid <> ''")
        .selectExpr("mid", "nullif(uid, '') AS uid")
        .distinct()
    )
    signed_in = device_users.dropna()
    # Link each user's devices to a single root device rather than pairwise.
    root_devices = signed_in.groupBy("uid").agg(F.min("mid").alias("home"))
    labels = connected_components(
        lookup_join(signed_in, root_devices, "uid", "inner").selectExpr(
            "mid AS a", "home AS b"
        )
    )
    device_records = (
        device_users.selectExpr("mid", "0 AS users", "NULL AS component")
        .union(root_devices.selectExpr("home", "1", "NULL"))
        .union(labels.selectExpr("node", "0", "component"))
    )
    component = coalesce(F.max("component"), "mid").alias("component")
    devices = materialize(
        device_records.groupBy("mid").agg(F.sum("users").alias("users"), component)
    )
    groups = devices.groupBy("component").agg(
        F.min("mid").alias("group_id"),
        count("*").alias("group_devices"),
        F.sum("users").alias("group_users"),
    )
    return lookup_join(devices, groups, "component", "inner").drop("component", "users")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``component`` that each ``node`` merges into in this iteration."""
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({end}, {seed}) AS draw, {end} AS node)" for end in ("a", "b")
    )
    return edges.groupBy(col("a").alias("node")).agg(
        expr(f"min(least({hashed_endpoints})).node AS component")
    )
