"""Helpers for building DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline_outer, struct


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown copies a projection's expressions into the filter, evaluating them again. Spark
    cannot push such a filter below a generator, so this uses one that yields exactly one row per input row.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline_outer(array(values)))
