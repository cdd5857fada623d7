"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import importlib
import importlib.util
import json
import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoptide.catalog import QUERIES
from shoptide.schemas import INPUT_SCHEMAS, struct_of

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
NOON_MS = int(NOON.timestamp()) * 1000

_UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|Window .*\n.*Sort .*\n.*SinglePartition"
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon on the default dashboard date."""
    return NOON + timedelta(seconds=seconds)


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def connect_duckdb(data_dir: Path):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), struct_of(schema))


def evaluate(
    spark: SparkSession, schema: str, cases: list[tuple], expression: Column
) -> list:
    """Evaluate a column expression on each row and return the values in input order."""
    indexed_df = frame(
        spark,
        f"number int, {schema}",
        [(index, *case) for index, case in enumerate(cases)],
    )
    return [
        value
        for _, value in collect_sorted_rows(
            indexed_df.select("number", expression.alias("value"))
        )
    ]


def append_input_rows(
    data_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> None:
    """Append a Parquet file to an input table. By default, ``seq`` increments and ``received_at`` derives from it."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    if not isinstance(rows, pa.Table):
        rows_with_seq = [
            {"seq": seq} | row for seq, row in enumerate(rows, 1000 * part_number + 1)
        ]
        rows = _to_arrow_table(
            INPUT_SCHEMAS[table_name],
            [{"received_at": at(row["seq"])} | row for row in rows_with_seq],
        )
    pq.write_table(rows, table_dir / f"part-{part_number}.parquet")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps normalized to UTC."""
    return _normalize_and_sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), df.columns
    )


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    connection = connect_duckdb(data_dir)
    columns = [
        (name, dtype.lower().replace(" ", ""))
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
    ]
    actual = collect_sorted_rows(df)
    expected = _normalize_and_sort_rows(connection.sql(sql).fetchall(), df.columns)
    if "double" in dict(df.dtypes).values():
        assert actual == [tuple(map(_approx_if_float, row)) for row in expected]
        return
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}; missing: {list(missing)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan has no cross join, unpartitioned window or Python UDF."""
    assert not re.search(_UNSCALABLE_PLAN_PATTERN, get_physical_plan(df.select("*")))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(struct_of(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _normalize_and_sort_rows(rows, columns: list[str]) -> list[tuple]:
    def normalize(name, value):
        if name in ("payload", "document"):
            return json.dumps(
                json.loads(value, parse_int=_number, parse_float=_number),
                sort_keys=True,
            )
        return (
            value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
            if isinstance(value, datetime)
            else value
        )

    return sorted(
        (tuple(map(normalize, columns, row)) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _number(text: str) -> list[str]:
    """Strip trailing fractional zeros from a JSON number and tag it so it never compares equal to a string."""
    return ["number", text.rstrip("0").rstrip(".") if "." in text else text]
