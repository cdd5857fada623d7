"""Deduplicate a stream of repeated and updated records to one version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame, key: Sequence[str] = ("id",), order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row for each key, ordered by the SQL expressions in ``order_by``.

    Rows that tie within a key must be exact duplicates. Partial aggregation reduces a hot key to
    one row per task before the shuffle.
    """
    return _select_row_per_key(df, key, order_by, "min_by")


def latest_per_key(
    df: DataFrame, key: Sequence[str] = ("id",), order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the last row for each key by ``order_by``. See ``first_per_key`` for ties and skew handling."""
    return _select_row_per_key(df, key, order_by, "max_by")


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    grouped = df.groupBy(*key)
    if len(order_by) == 1:
        # Per-column aggregates let Spark prune unused columns and use hash aggregation if the rest are fixed-width.
        return grouped.agg(
            *(
                expr(f"{agg_func}({name}, {order_by[0]}) AS {name}")
                for name in value_cols
            )
        )
    row_agg = expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _row"
    )
    return grouped.agg(row_agg).select(*key, "_row.*")
