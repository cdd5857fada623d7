"""Check that every query handles empty input tables and has a scalable execution plan."""

import re

import pyarrow.parquet as pq
import pytest

from shoptide.catalog import QUERIES
from shoptide.schemas import INPUT_SCHEMAS
from tests.support import assert_scalable, append_input_rows, get_reference_sql

# These queries return totals or a fixed set of hours, so they produce rows even on empty input.
FIXED_ROW_COUNTS = {
    "category_sales_totals": 1,
    "dau_realtime_total": 2,
    "dau_hourly_forecast": 168,
}


@pytest.fixture(scope="module")
def empty(samples, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        append_input_rows(
            data_dir,
            name,
            pq.read_schema(samples / "sf0.001" / f"{name}.parquet").empty_table(),
        )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty, side_by_side, name):
    def check(name):
        assert len(QUERIES[name](spark, empty).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )

    side_by_side(check)


# Queries with reference SQL have their plans checked in test_queries_match_sql.py.
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_plan_has_no_cross_join_global_window_or_python_udf(
    spark, samples, checked_writes, side_by_side, name
):
    side_by_side(
        lambda name: assert_scalable(QUERIES[name](spark, str(samples / "sf0.001")))
    )


@pytest.mark.parametrize(
    "name, pushed_filter, columns",
    [
        (
            "doc_lookup",
            "EqualTo(doc_id,2)",
            {"doc_id", "text", "lang", "source", "n_chars"},
        ),
        (
            "dau_realtime_hour",
            "GreaterThanOrEqual(ts,1709164800000)",
            {"seq", "mid", "ts"},
        ),
        ("dau_realtime_total", "LessThan(ts,1709337600000)", {"mid", "ts"}),
        ("approx_hot_skus", "IsNotNull(sku_id)", {"sku_id"}),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, samples, capsys, name, pushed_filter, columns
):
    QUERIES[name](spark, str(samples / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed_filter in plan
    assert (
        set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))
        == columns
    )
