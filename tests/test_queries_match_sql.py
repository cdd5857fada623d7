"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from shoptide.catalog import QUERIES
from tests.support import assert_matches_sql, assert_scalable, get_reference_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, samples, checked_writes, side_by_side, name):
    def check(name):
        result_df = QUERIES[name](spark, str(samples / "sf0.01"))
        assert_scalable(result_df)
        assert_matches_sql(result_df, samples / "sf0.01", get_reference_sql(name))

    side_by_side(check)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_case_data(strained_spark, awkward, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_sql(
            QUERIES[name](strained_spark, str(awkward)),
            awkward,
            get_reference_sql(name),
        )
    )
