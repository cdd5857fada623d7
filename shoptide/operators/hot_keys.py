"""Detect hot (skewed) keys that have too many rows for one task, so they can be processed separately."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shoptide.operators.joins import broadcast_if_small, lookup_join

GROUP_LIMIT_CONF_KEY = "spark.shoptide.maxGroupRows"
DEFAULT_GROUP_LIMIT = 50_000
# Group sizes are estimated from a sample in which a key at the limit appears about this many times.
_EXPECTED_SAMPLES_AT_LIMIT = 200


class Parts(NamedTuple):
    """Rows split by whether their key is hot. ``hot`` is None if no key is hot, which is the usual case."""

    ordinary: DataFrame
    hot: DataFrame | None

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Parts":
        """Apply a row-wise transformation to both parts."""
        return Parts(
            transform(self.ordinary), None if self.hot is None else transform(self.hot)
        )


class HotKeys:
    """The values of ``key``, including null, whose row count in ``df`` exceeds the session's limit.

    Detection eagerly runs a small job. It reads only the key column, so ``df`` may be a cheap proxy
    for the real data, such as its raw messages. The estimate only selects how a key is processed and
    has no effect on the result.
    """

    def __init__(self, df: DataFrame, key: str):
        max_group_rows = int(
            df.sparkSession.conf.get(GROUP_LIMIT_CONF_KEY, str(DEFAULT_GROUP_LIMIT))
        )
        sample_fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / max_group_rows)
        sample_counts = (
            df.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
        )
        hot_keys = sample_counts.where(
            col("count") > max_group_rows * sample_fraction
        ).select(key)
        self._key = key
        self._values = None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)

    def divide(self, df: DataFrame) -> Parts:
        """Split any DataFrame that has the key column into ordinary and hot rows."""
        if self._values is None:
            return Parts(df, None)
        null_safe_key = struct(self._key).alias("_hot")
        df, hot_keys = df.select("*", null_safe_key), self._values.select(null_safe_key)
        return Parts(
            *(
                lookup_join(df, hot_keys, "_hot", how).drop("_hot")
                for how in ("left_anti", "left_semi")
            )
        )

    def join(self, df: DataFrame, lookup_df: DataFrame) -> Parts:
        """Inner join ``df`` to ``lookup_df``, which has one row per key.

        The few lookup rows for hot keys are broadcast, so the hot rows stay spread across partitions.
        """
        left = self.divide(df)
        right = self.divide(lookup_df)
        hot_df = (
            None
            if left.hot is None
            else lookup_join(
                left.hot, broadcast_if_small(right.hot), self._key, "inner"
            )
        )
        return Parts(left.ordinary.join(lookup_df, self._key), hot_df)
