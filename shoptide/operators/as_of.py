"""As-of joins: attach to each row the version of its key that was known at the row's timestamp.

In both joins ``versions`` has three columns: the join key ``on``, ``known_at``, and a struct whose
leading fields define its ordering. The greatest struct known at or before the row's timestamp ``at``
is added to ``rows``, or null if there is none. ``row_id`` uniquely identifies each row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from shoptide.operators.hot_keys import HotKeys
from shoptide.operators.joins import broadcast_if_small, lookup_join, skew_join_key
from shoptide.operators.ordered import OrderedGroups, apply_over_groups, running_max
from shoptide.session import materialize

# Maximum versions per key for the range join, which compares each row with every version of its key.
SHORT_HISTORY_THRESHOLD = 32


def as_of_join(
    rows: DataFrame, versions: DataFrame, on: str, at: str, row_id: str
) -> DataFrame:
    """As-of join for dimensions, where most keys have only a few versions.

    Versions are converted to validity periods, so the rows need no sort, and no shuffle if the
    dimension is small. Keys with a long history fall back to ``timeline_join``.
    """
    versions = versions.dropna(subset=[on, "known_at"])
    long_history_keys = (
        versions.groupBy(on)
        .count()
        .where(col("count") > SHORT_HISTORY_THRESHOLD)
        .select(on)
    )
    if long_history_keys.isEmpty():
        return _range_join(rows, versions, on, at)
    long_history_keys = broadcast_if_small(long_history_keys)
    short_dfs, long_dfs = (
        [lookup_join(df, long_history_keys, on, how) for df in (rows, versions)]
        for how in ("anti", "semi")
    )
    return _range_join(*short_dfs, on, at).unionByName(
        materialize(timeline_join(*long_dfs, on, at, row_id))
    )


def timeline_join(
    rows: DataFrame, versions: DataFrame, on: str, at: str, row_id: str
) -> DataFrame:
    """As-of join for event streams, where a key may have any number of versions.

    Both sides are unioned into one timeline per key, so the cost scales with the sum of a key's row
    and version counts rather than their product.
    """
    struct_col = _get_struct_name(versions, on)
    versions = versions.dropna(subset=[on, "known_at"])
    updates = _deduplicate_versions(versions, on).selectExpr(
        on, "known_at AS _time", f"{struct_col} AS _version", "false AS _asks"
    )
    timeline = rows.selectExpr("*", f"{at} AS _time", "true AS _asks").unionByName(
        updates, allowMissingColumns=True
    )
    parts = HotKeys(rows.select(on).union(versions.select(on)), on).divide(timeline)

    def forward_fill_versions(groups: OrderedGroups) -> DataFrame:
        return groups.preceding(
            groups.rows, **{struct_col: running_max("_version")}
        ).where("_asks")

    return apply_over_groups(
        parts, on, ["_time", "_asks", row_id], forward_fill_versions
    ).select(*rows.columns, struct_col)


def _range_join(rows: DataFrame, versions: DataFrame, on: str, at: str) -> DataFrame:
    struct_col = _get_struct_name(versions, on)
    history_window = Window.partitionBy(on).orderBy("known_at")
    periods = _deduplicate_versions(versions, on).select(
        skew_join_key(on).alias("_key"),
        col("known_at").alias("_from"),
        lead("known_at").over(history_window).alias("_until"),
        F.max(struct_col).over(history_window).alias(struct_col),
    )
    join_condition = expr(
        f"{on} = _key AND _from <= {at} AND (_until IS NULL OR {at} < _until)"
    )
    return rows.join(periods, join_condition, "left").select(*rows.columns, struct_col)


def _deduplicate_versions(versions: DataFrame, on: str) -> DataFrame:
    struct_col = _get_struct_name(versions, on)
    return versions.groupBy(on, "known_at").agg(F.max(struct_col).alias(struct_col))


def _get_struct_name(versions: DataFrame, on: str) -> str:
    (struct_col,) = set(versions.columns) - {on, "known_at"}
    return struct_col
