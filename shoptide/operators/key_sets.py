"""Look up a batch's keys in a large stored table without a full scan."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame

from shoptide.operators.joins import filter_by_keys, size_in_bytes_expr

# Maximum number of keys to collect and inline in the filter. Larger sets use their min/max range.
MAX_LISTED_KEYS = 4096
MAX_RANGES = 32


class KeySet:
    """The distinct rows of ``keys``, profiled once and reusable as a null-safe filter on any number of tables.

    Keys become predicates that are pushed down to the file scan. Tight ranges skip the files, row
    groups and pages of a sorted table, and IN lists use its Bloom filters.
    """

    def __init__(self, keys: DataFrame):
        self.columns = keys.columns
        self._keys, self._kinds = keys, dict(keys.dtypes)

    def days(self, column: str) -> list[date]:
        """Return the values of a date column."""
        return self._measures[1][column]

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows that match one of the keys, without a shuffle if the key set is small."""
        size_bytes, values_by_column = self._measures
        if not size_bytes:
            return df.limit(0)
        for name in self.columns:
            df = df.where(self._condition(name, values_by_column[name]))
        return (
            df
            if self._listed is not None and len(self.columns) == 1
            else filter_by_keys(df, self._keys, size_bytes)
        )

    @cached_property
    def _listed(self) -> list[tuple] | None:
        keys = (
            self._keys.distinct()
            .selectExpr(*map(self._plain, self.columns))
            .take(MAX_LISTED_KEYS + 1)
        )
        return keys if len(keys) <= MAX_LISTED_KEYS else None

    @cached_property
    def _measures(self) -> tuple[int, dict[str, list]]:
        """The keys' size in bytes and each column's values, or its min and max if there are too many keys."""
        if self._listed is not None:
            values_by_column = {
                name: [key[index] for key in self._listed]
                for index, name in enumerate(self.columns)
            }
            return sum(len(str(key)) for key in self._listed), values_by_column
        agg_exprs = size_in_bytes_expr(self._keys), *map(self._extent, self.columns)
        size_bytes, *extents = self._keys.distinct().selectExpr(*agg_exprs).first()
        return size_bytes, dict(zip(self.columns, extents, strict=True))

    def _plain(self, name: str) -> str:
        return f"unix_micros({name})" if self._kinds[name] == "timestamp" else name

    def _extent(self, name: str) -> str:
        """Build SQL for a column's distinct dates (low cardinality) or else its min and max, plus null if present."""
        value_expr = self._plain(name)
        bounds = (
            f"collect_set({name})"
            if self._kinds[name] == "date"
            else f"array(min({value_expr}), max({value_expr}))"
        )
        return f"if(any({name} IS NULL), array_append({bounds}, max(if(false, {value_expr}, NULL))), {bounds})"

    def _condition(self, name: str, values: list) -> str:
        dtype = self._kinds[name]
        sorted_values = sorted(set(values) - {None})

        def between(low: object, high: object) -> str:
            return f"{name} >= {_sql_literal(low, dtype)} AND {name} <= {_sql_literal(high, dtype)}"

        if not sorted_values:
            return f"{name} IS NULL"
        in_predicate = f"{name} IN ({', '.join(_sql_literal(value, dtype) for value in sorted_values)})"
        if dtype == "date":
            condition = in_predicate
        elif self._listed is None:
            condition = between(sorted_values[0], sorted_values[-1])
        else:
            ranges = " OR ".join(
                between(*bounds)
                for bounds in coalesce_ranges(
                    [(value, value) for value in sorted_values]
                )
            )
            condition = f"{between(sorted_values[0], sorted_values[-1])} AND {in_predicate} AND ({ranges})"
        return f"{condition} OR {name} IS NULL" if None in values else condition


def coalesce_ranges(
    ranges: Sequence[tuple], max_ranges: int = MAX_RANGES
) -> list[tuple]:
    """Merge sorted, disjoint integer or string ranges into at most ``max_ranges``, splitting at the widest gaps."""

    def gap_before(index: int) -> int:
        return _as_number(ranges[index][0]) - _as_number(ranges[index - 1][1])

    split_indices = sorted(
        sorted(range(1, len(ranges)), key=gap_before, reverse=True)[: max_ranges - 1]
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *split_indices, len(ranges)])
    ]


def _as_number(value: int | str) -> int:
    return (
        value
        if isinstance(value, int)
        else int.from_bytes(value.encode()[:64].ljust(64, b"\0"))
    )


def _sql_literal(value: object, kind: str) -> str:
    if kind == "string":
        return f"string(X'{value.encode().hex()}')"
    return (
        f"timestamp_micros({value})"
        if kind == "timestamp"
        else f"cast('{value}' AS {kind})"
    )
