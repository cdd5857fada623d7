"""Helpers for resolving linked rows into connected components and assigning component ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shoptide.operators.joins import broadcast_if_small, lookup_join
from shoptide.session import materialize_as_table


def find_roots(parents: DataFrame) -> DataFrame:
    """Given a forest of ``node`` and parent ``label`` rows, set each node's ``label`` to the root of its tree.

    Uses pointer jumping: each iteration replaces the parent with the grandparent, so it takes O(log depth) iterations.
    """
    while True:
        parents = materialize_as_table(parents)
        internal_nodes = lookup_join(
            parents,
            parents.select(col("label").alias("node")).distinct(),
            "node",
            "left_semi",
        )
        grandparents = broadcast_if_small(internal_nodes.toDF("label", "further"))
        if grandparents.isEmpty():
            return parents
        parents = lookup_join(parents, grandparents, "label").selectExpr(
            "node", "coalesce(further, label) AS label"
        )


def relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap ``label`` using the (old, new) pairs in ``label_mapping``, leaving unmatched labels unchanged."""
    joined = lookup_join(df, label_mapping.toDF("label", "new_label"), "label")
    return joined.withColumn("label", coalesce("new_label", "label")).drop("new_label")


def assign_component_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id per ``label``, and ``kept``, true if that is the row's own id.

    A row with a null label forms its own component. The component id is null only if all of its ids are null.
    """
    component_ids = (
        df.where("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min(id_column).alias("component_id"))
    )
    assigned = lookup_join(df, component_ids, "label").withColumn(
        "component_id", coalesce("component_id", id_column)
    )
    return assigned.withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
