"""Tests that approximate queries stay within their stated error bounds of the exact results."""

import pytest

from shoptide.plans import estimates
from shoptide.plans.records_sql import LAUNCHES, LINES_WITH_ORDER, ORDERS, utc_date
from tests.support import (
    NOON_MS,
    connect_duckdb,
    append_input_rows,
    collect_sorted_rows,
)

DEVICES_BY_PERIOD_SQL = f"""
SELECT grain, date_trunc(grain, dt)::DATE, count(DISTINCT dt), count(DISTINCT mid)
FROM {LAUNCHES}, (VALUES ('day'), ('week'), ('month')) grains(grain) GROUP BY ALL
"""


def assert_counts_are_close(estimated: list[tuple], exact: list[tuple]) -> None:
    expected = {
        tuple(key): pytest.approx(device_count, rel=0.03, abs=2)
        for *key, device_count in exact
    }
    assert {tuple(key): device_count for *key, device_count in estimated} == expected


def assert_is_quantile(
    value, values: list, probability: float, rank_error: float
) -> None:
    ranks = [
        rank for rank, candidate in enumerate(sorted(values), 1) if candidate == value
    ]
    assert any(
        abs(rank - probability * len(values)) <= rank_error * len(values) + 1
        for rank in ranks
    )


def test_devices_by_channel(spark, data_dir):
    exact = (
        connect_duckdb(data_dir)
        .sql(f"SELECT dt, ch, count(DISTINCT mid) FROM {LAUNCHES} GROUP BY ALL")
        .fetchall()
    )
    estimated = collect_sorted_rows(
        estimates.approx_dau_by_channel(spark, str(data_dir))
    )
    assert_counts_are_close(estimated, exact)
    assert all(device_count >= 1 for *_, device_count in estimated)


def test_devices_by_period(spark, data_dir):
    estimated = collect_sorted_rows(
        estimates.approx_active_devices_by_period(spark, str(data_dir))
    )
    assert_counts_are_close(
        estimated, connect_duckdb(data_dir).sql(DEVICES_BY_PERIOD_SQL).fetchall()
    )


def test_high_cardinality_device_counts_are_unchanged_by_duplicate_load(
    spark, tmp_path
):
    launches = [
        {"mid": f"d{i % 40_000}", "ts": NOON_MS + i % 3 * 86_400_000}
        for i in range(60_000)
    ]
    results = []
    for rows in (launches, launches[::-1]):
        append_input_rows(tmp_path, "start_log", rows)
        results.append(
            collect_sorted_rows(
                estimates.approx_active_devices_by_period(
                    spark, str(tmp_path), str(tmp_path / "out")
                )
            )
        )
    assert results[0] == results[1]
    assert_counts_are_close(
        results[0], connect_duckdb(tmp_path).sql(DEVICES_BY_PERIOD_SQL).fetchall()
    )


def test_order_amount_quantiles(spark, data_dir):
    sql = f"SELECT province_id, list(final_total_amount) FROM {ORDERS} WHERE final_total_amount NOTNULL GROUP BY ALL"
    amounts = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    rows = collect_sorted_rows(
        estimates.approx_order_amount_quantiles(spark, str(data_dir))
    )
    assert {province: count for province, count, *_ in rows} == {
        key: len(values) for key, values in amounts.items()
    }
    for province, _, *quantiles in rows:
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(value, amounts[province], probability, 0.001)


def test_join_gap_quantiles(spark, data_dir):
    gap_expr = "abs(epoch_us(received_at) - epoch_us(ordered_at)) // 1000"
    sql = f"SELECT {utc_date('ordered_at')}, list({gap_expr}) FROM {LINES_WITH_ORDER} GROUP BY ALL"
    gaps = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    rows = collect_sorted_rows(
        estimates.approx_join_gap_quantiles(spark, str(data_dir))
    )
    assert [row[:3] for row in rows] == sorted(
        (day, len(g), sum(ms > 20_000 for ms in g)) for day, g in gaps.items()
    )
    for day, _, _, *quantiles in rows:
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(value, gaps[day], probability, 0.001)


def assert_finds_hot_skus(spark, data_dir) -> None:
    sql = "SELECT sku_id, count(*) FROM order_detail WHERE sku_id IS NOT NULL GROUP BY ALL"
    counts = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    total = sum(counts.values())
    rows = collect_sorted_rows(estimates.approx_hot_skus(spark, str(data_dir)))
    assert (
        {sku for sku, *_ in rows}
        >= {sku for sku, count in counts.items() if count >= 0.005 * total}
        != set()
    )
    for sku, estimated_count, reported_total in rows:
        assert counts[sku] >= 0.0025 * total
        assert (estimated_count, reported_total) == (
            pytest.approx(counts[sku], abs=0.001 * total),
            total,
        )


def test_hot_skus(spark, data_dir):
    assert_finds_hot_skus(spark, data_dir)


def test_hot_skus_when_cardinality_far_exceeds_sketch_capacity(spark, tmp_path):
    hot_skus = [-1] * 30_000 + [-2] * 500 + [-3] * 249
    skus = hot_skus + list(range(100_000 - len(hot_skus)))
    append_input_rows(
        tmp_path, "order_detail", [{"id": 1, "sku_id": sku} for sku in skus]
    )
    assert_finds_hot_skus(spark, tmp_path)
