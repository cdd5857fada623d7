"""Joins that stay balanced when the join key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from shoptide.session import materialize_with_metrics

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per value of ``on``.

    Spark broadcasts the lookup table if it is small, and otherwise splits a hot key of ``df`` across
    tasks. Deduplicate ``df`` first: exact duplicates compress so well that Spark's byte-based skew
    detection would miss them.
    """
    return df.join(lookup_df.withColumn(on, skew_join_key(on)), on, how)


def skew_join_key(key: str) -> Column:
    """Wrap a join key in a no-op expression so that Spark ignores any existing partitioning on it.

    Skew join optimization applies only when both sides of a join come directly from a shuffle, which
    is not the case for a table that was just aggregated by that key.
    """
    return expr(f"greatest({key}, {key})")


def broadcast_if_within_limit(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size_bytes`` is within the broadcast threshold."""
    return broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure ``df`` in one pass, and add a broadcast hint if it is small enough."""
    materialized_df, (size_bytes,) = materialize_with_metrics(
        df, size_in_bytes_expr(df)
    )
    return broadcast_if_within_limit(materialized_df, size_bytes)


def filter_by_keys(
    df: DataFrame, keys: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys``.

    ``size_bytes`` is the size of the distinct keys, if already measured.
    """
    null_safe_key = struct(*keys.columns).alias("_wanted")
    distinct_keys = keys.distinct().select(null_safe_key)
    if size_bytes is not None:
        distinct_keys = broadcast_if_within_limit(distinct_keys, size_bytes)
    return lookup_join(
        df.select("*", null_safe_key), distinct_keys, "_wanted", "left_semi"
    ).drop("_wanted")


def size_in_bytes_expr(df: DataFrame) -> str:
    """Build a SQL aggregate estimating the in-memory size of ``df``. Strings and nested values add their string length."""
    variable_width_columns = [
        name for name, dtype in df.dtypes if dtype == "string" or "<" in dtype
    ]
    length_exprs = [
        f"coalesce(octet_length(string({name})), 0)" for name in variable_width_columns
    ]
    return f"coalesce(sum({' + '.join([str(BYTES_PER_FIELD * len(df.columns)), *length_exprs])}), 0)"
