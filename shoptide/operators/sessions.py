"""Sessionize device logs by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from shoptide.functions.times import MS_PER_MINUTE

SESSION_GAP_MS = 30 * MS_PER_MINUTE
SPAN_SCHEMA = (
    "mid string, start_ts bigint, end_ts bigint, logs bigint, start_logs bigint"
)


def build_spans(logs_df: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Aggregate logs into one span per device and ``gap_ms`` time bucket.

    A device's logs in one bucket always belong to the same session. Partial aggregation runs before
    the shuffle, and the default gap yields at most 48 spans per device per day.
    """
    return (
        logs_df.groupBy("mid", expr(f"ts div {gap_ms} AS period"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("logs"),
            expr("count_if(kind = 'start') AS start_logs"),
        )
        .drop("period")
    )


def merge_spans(spans_df: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge each device's spans into sessions when they overlap or are at most ``gap_ms`` apart."""
    window = Window.partitionBy("mid").orderBy("start_ts", "end_ts")
    prev_max_end_ts = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("opens", col("start_ts") - prev_max_end_ts > gap_ms)
        .withColumn("visit", count_if("opens").over(window))
        .groupBy("mid", "visit")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("logs").alias("logs"),
            F.sum("start_logs").alias("start_logs"),
        )
        .drop("visit")
    )
