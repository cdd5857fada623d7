"""Build validity periods (SCD Type 2) from a stream of versions."""

from pyspark.sql import DataFrame

from shoptide.operators.hot_keys import HotKeys
from shoptide.operators.ordered import (
    OrderedGroups,
    apply_over_groups,
    running_last,
    running_sum,
)


def build_validity_periods(
    versions: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of a key's consecutive versions with the same ``value_col`` (null-safe).

    Periods are numbered by ``version`` and span ``valid_from`` to ``valid_to``, the next period's start.
    """

    def number_changes(groups: OrderedGroups) -> DataFrame:
        lagged_df = groups.preceding(
            groups.rows, _previous=running_last(f"struct({value_col})")
        )
        return groups.preceding(
            lagged_df.where(f"NOT _previous <=> struct({value_col})"),
            _earlier=running_sum("1"),
        )

    parts = HotKeys(versions, key_col).divide(
        versions.select(key_col, "seq", "received_at", value_col).distinct()
    )
    changes = apply_over_groups(parts, key_col, ["seq"], number_changes)
    periods = changes.selectExpr(
        key_col,
        "int(coalesce(_earlier, 0) + 1) AS version",
        value_col,
        "received_at AS valid_from",
    )
    period_ends = periods.selectExpr(
        key_col, "version - 1 AS version", "valid_from AS valid_to"
    )
    return periods.join(period_ends, [key_col, "version"], "left").selectExpr(
        "*", "valid_to IS NULL AS is_current"
    )
