"""Dashboard metrics, computed from one row per day and device, such as the stored first-launch table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shoptide.functions.times import as_date, day_label

# Captions of the two dashboard tiles: daily active devices and new devices.
ACTIVE_CAPTION = "新增日活"
NEW_CAPTION = "新增设备"
_UNPIVOT_TOTALS_EXPR = f"stack(2, 'dau', '{ACTIVE_CAPTION}', dau, 'new_mid', '{NEW_CAPTION}', new) AS (id, name, value)"


def day_totals(launches: DataFrame, day: date | str) -> DataFrame:
    """Return the day's active and new device counts as two rows of ``id``, ``name`` and ``value``."""
    day = as_date(day)
    launches_to_date = launches.where(col("dt") <= day)
    devices = launches_to_date.groupBy("mid").agg(
        F.min("dt").alias("first"), F.max("dt").alias("last")
    )
    counts = devices.agg(
        count_if(col("last") == day).alias("dau"),
        count_if(col("first") == day).alias("new"),
    )
    return counts.selectExpr(_UNPIVOT_TOTALS_EXPR)


def stored_day_totals(active_devices: DataFrame, new_devices: DataFrame) -> DataFrame:
    """Like ``day_totals``, given one row per active device and one row per new device for the day."""
    flags_df = active_devices.select(lit(False).alias("is_new")).union(
        new_devices.select(lit(True))
    )
    return flags_df.selectExpr(
        "count_if(NOT is_new) AS dau", "count_if(is_new) AS new"
    ).selectExpr(_UNPIVOT_TOTALS_EXPR)


def hourly_comparison(first_launches: DataFrame, day: date | str) -> DataFrame:
    """The devices that became active in each hour of a day and of the day before."""
    day = as_date(day)
    both_days = first_launches.where(col("dt").between(day - timedelta(1), day))
    return both_days.groupBy(day_label("dt", day).alias("day_label"), "hr").agg(
        count("*").alias("value")
    )


def hourly_report(first_launches: DataFrame) -> DataFrame:
    """The devices that became active in each hour of every day, beside the day's total."""
    hourly_counts = first_launches.groupBy("dt", "hr").agg(count("*").alias("devices"))
    return hourly_counts.withColumn(
        "day_total", F.sum("devices").over(Window.partitionBy("dt"))
    )
