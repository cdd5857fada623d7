"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling every key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from shoptide.functions.times import utc_date
from shoptide.operators.wide import JOIN_SECONDS
from shoptide.plans import records
from shoptide.session import resolve_warehouse
from shoptide.sources.inputs import read_table
from shoptide.sources.keyed import overwrite_daily_partitions

# 2**14 HyperLogLog (HLL) registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# This many counters keep the error in a SKU's count below 0.1% of the total row count.
TRACKED_ARTICLES = 4096
SUMMARY_GROUPS = 256


def approx_dau_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per day and channel for a live dashboard, with about 1% error.

    A device is counted in every channel it launched from that day.
    """
    sketches = (
        records.launches(spark, data_dir).groupBy("dt", "ch").agg(_device_sketch())
    )
    return sketches.select("dt", "ch", _estimate_devices("summary"))


def approx_active_devices_by_period(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store daily HLL sketches and use them to estimate daily, weekly and monthly active devices.

    One row per ``grain`` and ``period_start``; weeks begin on Monday. Sketches merge without double-counting
    devices, so a monthly estimate reads at most 31 stored rows and no logs.
    """
    daily_sketches = (
        records.launches(spark, data_dir).groupBy("dt").agg(_device_sketch())
    )
    return _rollup_by_period(
        overwrite_daily_partitions(
            daily_sketches,
            f"{resolve_warehouse(spark, warehouse)}/ads/device_summary",
            ["dt"],
        )
    )


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order amounts per province.

    Each quantile is an amount observed in that province. Orders with a null amount are excluded.
    """
    return (
        records.orders(spark, data_dir)
        .where("final_total_amount IS NOT NULL")
        .groupBy("province_id")
        .agg(
            count("*").alias("orders"),
            *_quantiles("final_total_amount", p50=0.5, p90=0.9, p99=0.99),
        )
    )


def approx_join_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the arrival gap between orders and their lines, to size the join window.

    ``over_20s`` is the exact count of pairs whose gap exceeds a 20-second window.
    """
    return (
        records.lines_with_order(spark, data_dir, "received_at AS ordered_at")
        .selectExpr(
            "ordered_at",
            "abs(unix_micros(received_at) - unix_micros(ordered_at)) div 1000 AS gap_ms",
        )
        .groupBy(utc_date("ordered_at").alias("arrival_date"))
        .agg(
            count("*").alias("pairs"),
            count_if(col("gap_ms") > JOIN_SECONDS * 1000).alias("over_20s"),
            *_quantiles("gap_ms", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        )
    )


def approx_hot_skus(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter SKUs: all with at least ``share`` of order-line messages, and none below half of ``share``.

    Duplicate deliveries are counted, since they add to the load that a hot key puts on a job.
    """
    max_items_tracked = max(TRACKED_ARTICLES, int(20 / share))
    # Merge sketches in two stages so that no task receives one from every input split.
    partial_sketches = (
        read_table(spark, data_dir, "order_detail")
        .where("sku_id IS NOT NULL")
        .select("sku_id", (spark_partition_id() % SUMMARY_GROUPS).alias("part"))
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(sku_id, {max_items_tracked}) AS summary"),
            count("*").alias("total"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {int(2 / share)}) AS top"
    return (
        partial_sketches.groupBy(lit(0).alias("everything"))
        .agg(expr(top_k_expr), F.sum("total").alias("total"))
        .selectExpr("inline(top) AS (sku_id, messages)", "total")
        .where(col("messages") >= col("total") * (0.75 * share))
    )


def _rollup_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into active days and estimated devices per day, week and month."""
    periods_expr = "stack(3, 'day', dt, 'week', trunc(dt, 'week'), 'month', trunc(dt, 'month')) AS (grain, period_start)"
    return (
        daily_sketches.selectExpr("dt", "summary", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            countDistinct("dt").alias("active_days"),
            hll_union_agg("summary").alias("summary"),
        )
        .select("grain", "period_start", "active_days", _estimate_devices("summary"))
    )


def _device_sketch() -> Column:
    # Hash first because the sketch ignores the empty string, which is a valid device id.
    return hll_sketch_agg(xxhash64("mid"), SKETCH_BITS).alias("summary")


def _estimate_devices(sketch_col: str) -> Column:
    # Union the sketch with itself so the estimate depends only on its registers, not on input row order.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col)).alias("devices")


def _quantiles(column: str, **probabilities: float) -> list[Column]:
    estimates = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
