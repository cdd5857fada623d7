"""Test model quality against naive baselines on held-out days, absence of data leakage, and model persistence."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from shoptide.models.forecast import HourlyForecast
from shoptide.models.recommendations import recommend
from shoptide.models.registry import ModelRegistry
from shoptide.models.segments import SegmentModel
from shoptide.plans import predictions
from shoptide.plans.customers_sql import CUSTOMER_VALUE_SUMMARY
from shoptide.plans.records_sql import (
    DATED_ORDERS,
    FIRST_LAUNCHES,
    LINES_WITH_ORDER,
    REPORT_DAY,
    utc_date,
)
from tests.support import (
    NOON,
    assert_matches_sql,
    connect_duckdb,
    frame,
    append_input_rows,
    collect_sorted_rows,
)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def copy_without_future_rows(data_dir, target_dir, table: str, condition: str) -> str:
    connect_duckdb(data_dir).execute(
        f"COPY (FROM {table} WHERE {condition}) TO '{target_dir / table}.parquet'"
    )
    return str(target_dir)


def purchases_by_user(data_dir, condition: str) -> dict[int, set]:
    sql = f"SELECT user_id, sku_id FROM {LINES_WITH_ORDER} WHERE user_id NOTNULL AND sku_id NOTNULL AND {condition}"
    purchases = defaultdict(set)
    for user, sku in connect_duckdb(data_dir).sql(sql).fetchall():
        purchases[user].add(sku)
    return purchases


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, data_dir, tmp_path
):
    result_df = predictions.customer_segments(spark, str(data_dir), str(tmp_path))
    summary_sql = f"SELECT * EXCLUDE amount_fifth FROM ({CUSTOMER_VALUE_SUMMARY})"
    assert_matches_sql(result_df.drop("segment"), data_dir, summary_sql)
    customers_pdf = result_df.toPandas()
    features = np.log1p(
        customers_pdf[["orders", "amount", "recency_days"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[customers_pdf.index, customers_pdf.segment].sum()
        <= 0.35 * (features**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    model = ModelRegistry(spark, str(tmp_path)).load("customer_segments", SegmentModel)
    assert collect_sorted_rows(
        model.assign(result_df.drop("segment"))
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize("users, segments", [([1, 2], 1), ([1, 2, 3, 3], 2)])
def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path, users, segments):
    append_input_rows(
        tmp_path,
        "order_info",
        [
            {"id": n, "user_id": user, "create_time": NOON}
            for n, user in enumerate(users)
        ],
    )
    labels = dict(
        collect_sorted_rows(
            predictions.customer_segments(spark, str(tmp_path)).select(
                "user_id", "segment"
            )
        )
    )
    assert labels[1] == labels[2]
    assert set(labels.values()) == set(range(segments))


def test_repeat_purchase_outcomes(spark, data_dir):
    result_df = predictions.repeat_purchase_model(spark, str(data_dir))
    sql = f"""
        SELECT user_id, count(*) FILTER (dt < {REPORT_DAY}) AS past_orders,
            bool_or(dt BETWEEN {REPORT_DAY} AND {REPORT_DAY} + 12) AS ordered_again
        FROM {DATED_ORDERS} WHERE user_id IS NOT NULL GROUP BY user_id HAVING past_orders > 0
    """
    assert_matches_sql(result_df.drop("probability"), data_dir, sql)
    assert all(
        0 <= probability <= 1 for *_, probability in collect_sorted_rows(result_df)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_auc_and_calibration_without_data_leakage(
    spark, samples, tmp_path, scale
):
    result_df = predictions.repeat_purchase_model(
        spark, str(samples / scale), str(tmp_path / "out")
    )
    customers_pdf = result_df.toPandas()
    auc = compute_roc_auc(customers_pdf.probability, customers_pdf.ordered_again)
    assert (
        auc
        >= compute_roc_auc(customers_pdf.past_orders, customers_pdf.ordered_again)
        - 0.03
    )
    assert customers_pdf.probability.mean() == pytest.approx(
        customers_pdf.ordered_again.mean(), abs=0.15
    )
    assert ModelRegistry(spark, str(tmp_path / "out")).quality("repeat_purchase")[
        "auc"
    ] == pytest.approx(auc)
    cutoff_filter = f"id IN (SELECT id FROM {DATED_ORDERS} WHERE dt < {REPORT_DAY})"
    history_dir = copy_without_future_rows(
        samples / scale, tmp_path, "order_info", cutoff_filter
    )
    history_only_df = predictions.repeat_purchase_model(spark, history_dir)
    assert collect_sorted_rows(
        history_only_df.drop("ordered_again")
    ) == collect_sorted_rows(result_df.drop("ordered_again"))


def test_recommends_up_to_ten_unpurchased_skus_per_user(spark, data_dir):
    past_purchases = purchases_by_user(
        data_dir, f"{utc_date('order_time')} < {REPORT_DAY}"
    )
    known_skus = set().union(*past_purchases.values())
    recommendations = defaultdict(list)
    for user, *row in collect_sorted_rows(
        predictions.sku_recommendations(spark, str(data_dir))
    ):
        recommendations[user].append(row)
    assert recommendations.keys() == {
        user for user in past_purchases if known_skus - past_purchases[user]
    }
    for user, rows in recommendations.items():
        ranks, skus, scores = map(list, zip(*rows, strict=True))
        assert ranks == list(
            range(1, min(10, len(known_skus - past_purchases[user])) + 1)
        )
        assert len(set(skus) & (known_skus - past_purchases[user])) == len(skus)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_best_sellers(spark, samples, tmp_path):
    data_dir = samples / "sf0.1"
    past_purchases = purchases_by_user(
        data_dir, f"{utc_date('order_time')} < {REPORT_DAY}"
    )
    holdout_purchases = purchases_by_user(
        data_dir, f"{utc_date('order_time')} >= {REPORT_DAY}"
    )
    buyer_counts = Counter(sku for skus in past_purchases.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_hits = sum(
        bool(
            holdout_purchases[user]
            & set(islice((sku for sku in best_sellers if sku not in skus), 10))
        )
        for user, skus in past_purchases.items()
    )
    recommendations = collect_sorted_rows(
        predictions.sku_recommendations(spark, str(data_dir), str(tmp_path))
    )
    hits = len(
        {user for user, _, sku, _ in recommendations if sku in holdout_purchases[user]}
    )
    assert hits > baseline_hits
    assert (
        ModelRegistry(spark, str(tmp_path)).quality("recommendations")["hits"] == hits
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, samples, tmp_path, scale
):
    hourly_counts = (
        connect_duckdb(samples / scale)
        .sql(f"SELECT dt, hr, count(*) FROM {FIRST_LAUNCHES} GROUP BY ALL")
        .fetchall()
    )
    device_counts = Counter({(day, hour): count for day, hour, count in hourly_counts})
    result_df = predictions.dau_hourly_forecast(
        spark, str(samples / scale), str(tmp_path / "out")
    )
    rows = collect_sorted_rows(result_df)
    assert len({row[:2] for row in rows}) == len(rows) == 168
    assert all(
        actual == device_counts[day, hour] and forecast >= 0
        for day, hour, actual, forecast in rows
    )
    total_abs_error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    assert total_abs_error <= sum(
        abs(device_counts[day - timedelta(7), hour] - actual)
        for day, hour, actual, _ in rows
    )
    assert ModelRegistry(spark, str(tmp_path / "out")).quality("hourly_forecast")[
        "error"
    ] == pytest.approx(total_abs_error / 168)
    history_dir = copy_without_future_rows(
        samples / scale, tmp_path, "start_log", "ts < epoch_ms(TIMESTAMP '2024-03-07')"
    )
    assert collect_sorted_rows(
        predictions.dau_hourly_forecast(spark, history_dir).drop("actual")
    ) == collect_sorted_rows(result_df.drop("actual"))


def test_forecast_training_has_no_lookback_limit(spark):
    hourly_df = frame(
        spark, "dt date, hr string, actual bigint", [(date(2023, 3, 2), "05", 40)]
    )
    assert HourlyForecast.fit(hourly_df, date(2024, 3, 7)).week[:24] == pytest.approx(
        [0] * 5 + [40] + [0] * 18
    )


def test_least_purchased_sku_still_affects_user_recommendations(spark):
    paired_purchases = [
        (10 * n + user_offset, sku, 1)
        for n in range(100)
        for user_offset in range(3)
        for sku in (n, 100 + n)
    ]
    heavy_buyer_purchases = [(-1, sku, 2) for sku in range(1, 7)] + [(-1, 60, 1)]
    recommendations_df = recommend(
        frame(
            spark,
            "user_id bigint, sku_id bigint, times bigint",
            paired_purchases + heavy_buyer_purchases,
        ),
        30,
    )
    assert (160,) in collect_sorted_rows(
        recommendations_df.where("user_id = -1").select("sku_id")
    )
