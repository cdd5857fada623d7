"""Daily active device (DAU) tables, dashboard metrics, and device and user reports.

Activity is dated by event time, as reported by the device's clock. Reports that need one launch per
device and day use the first to arrive.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    date_sub,
    datediff,
    expr,
    first,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from shoptide.functions.times import (
    MS_PER_DAY,
    MS_PER_MINUTE,
    as_date,
    midnight_millis,
    utc_date,
)
from shoptide.operators.components import identity_groups
from shoptide.operators.dashboard import day_totals, hourly_comparison
from shoptide.operators.joins import lookup_join
from shoptide.operators.logs import first_launches, parse_logs
from shoptide.plans import records
from shoptide.plans.records import REPORT_DAY
from shoptide.schemas import HISTORY, RAW_LOG, with_position
from shoptide.session import cached, resolve_warehouse
from shoptide.sources.inputs import read_table
from shoptide.sources.keyed import store
from shoptide.streaming.activity import (
    ArrivalDayJob,
    DayCloseJob,
    FirstLaunchJob,
    NewDeviceMonitor,
)


def dau_first_launch_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain a date-partitioned table of each device's first launch per day.

    Returns that table: one row per ``dt`` and ``mid`` with the launch's user, area, channel, app
    version and time. Dashboard metrics are row counts over this table.
    """
    return FirstLaunchJob(spark, warehouse).run(data_dir).read()


def stream_new_device_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain a device table partitioned by first active date, so dashboard totals read a single partition.

    One row per ``mid``, with that day's first launch. A late-arriving launch with an earlier date
    moves the device to that date's partition.
    """
    devices_df = FirstLaunchJob(spark, warehouse).run(data_dir).new_devices.read()
    return devices_df.select("mid", "dt", "uid", "ar", "ch", "vc", "ts")


def stream_dau_by_arrival_day(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain a table of each device's first launch per arrival date.

    One row per ``arrival_date`` and ``mid``. Past dates are immutable, but launches from offline
    devices are attributed to a later date; ``late_launch_report`` shows how many are affected.
    """
    return ArrivalDayJob(spark, warehouse).run(data_dir).read()


def dau_new_per_interval(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count devices' first launches of the day in three-second arrival-time windows.

    One row per non-empty window. A gap indicates that ingestion has stalled.
    """
    return NewDeviceMonitor(spark, warehouse).run(data_dir).read()


def stream_dau_day_close(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain hourly active-device counts that are finalized at midnight, tracking late arrivals separately.

    One row per ``dt`` and ``hr``. ``devices`` never changes once the day is over, so it is safe to
    report; later arrivals are counted in ``late_devices``.
    """
    return DayCloseJob(spark, warehouse).run(data_dir).read()


def dau_merge_raw_logs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge newly ingested raw logs, including late arrivals, into the first-launch table.

    Existing launches are never overwritten. Returns the merged table, with ``origin`` 'stored' or 'new'.
    """
    job = FirstLaunchJob(spark, warehouse)
    job.merge(read_table(spark, data_dir, "start_log"))
    parsed_logs_df = parse_logs(
        with_position(read_table(spark, data_dir, "app_log"), RAW_LOG)
    )
    with cached(parsed_logs_df.where("kind = 'start'").drop("body")) as start_logs_df:
        job.merge(start_logs_df)
    return job.table.read().selectExpr(
        "dt", "mid", "ch", "ts", f"if(origin = {HISTORY}, 'stored', 'new') AS origin"
    )


def dau_realtime_total(
    spark: SparkSession,
    data_dir: str,
    day: date | str = REPORT_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the dashboard's active and new device counts for one day.

    Always two rows, 'dau' and 'new_mid', with 0 for a day without launches. With a ``warehouse``,
    launches are loaded incrementally and one date partition is counted. Otherwise, all history is scanned.
    """
    if warehouse:
        return FirstLaunchJob(spark, warehouse).run(data_dir).totals(day)
    # Filter on `ts` for predicate pushdown; a filter on the derived date would not be pushed down.
    launches_df = records.launches(spark, data_dir).where(
        col("ts") < midnight_millis(day) + MS_PER_DAY
    )
    return day_totals(launches_df, day)


def dau_realtime_hour(
    spark: SparkSession,
    data_dir: str,
    day: date | str = REPORT_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the dashboard's device counts by hour of first launch, for ``day`` and the previous day.

    One row per ``day_label`` ('today' or 'yesterday') and non-empty hour. With a ``warehouse``,
    launches are loaded incrementally and two date partitions are counted.
    """
    if warehouse:
        return FirstLaunchJob(spark, warehouse).run(data_dir).hours(day)
    start_ms = midnight_millis(as_date(day) - timedelta(1))
    launches_df = records.launches(spark, data_dir).where(
        col("ts").between(start_ms, start_ms + 2 * MS_PER_DAY - 1)
    )
    return hourly_comparison(first_launches(launches_df), day)


def dau_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dashboard's daily active devices, new devices and day-over-day change.

    A day without launches has no row and counts as 0 in the next day's change.
    """
    daily_df = (
        _distinct_device_days(spark, data_dir)
        .withColumn("is_new", row_number().over(_device_days_window()) == 1)
        .groupBy("dt")
        .agg(count("*").alias("dau"), count_if("is_new").alias("new_mid"))
    )
    # Also emit each day's negated DAU on the next day, so summing gives the day-over-day change.
    deltas_df = daily_df.selectExpr(
        "stack(2, dt, dau, new_mid, dau, dt + 1, 0L, 0L, -dau) AS (dt, dau, new_mid, dau_change)"
    )
    return (
        deltas_df.groupBy("dt")
        .agg(*(F.sum(name).alias(name) for name in deltas_df.columns[1:]))
        .where("dau > 0")
    )


def dau_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by the channel, app version and area of their first launch.

    One row per ``dt``, ``attribute`` ('ch', 'vc' or 'ar') and ``label``. Null labels are included, so
    each attribute's rows add up to the day's active devices.
    """
    return (
        first_launches(records.launches(spark, data_dir))
        .unpivot("dt", ["ch", "vc", "ar"], "attribute", "label")
        .groupBy("dt", "attribute", "label")
        .agg(count("*").alias("devices"))
    )


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active-device counts per day and over rolling 7-day and 30-day windows.

    ``stickiness`` is the ratio of daily to 30-day active devices (DAU/MAU).

    Each device is counted once per window, by its last active day in that window. Devices can thus be
    pre-aggregated by date and days until next activity, and only that small table is exploded over 30 days.
    """
    days_until_next_active = least(
        datediff(lead("dt").over(_device_days_window()), "dt"), lit(30)
    )
    return (
        _distinct_device_days(spark, data_dir)
        .withColumn("away", days_until_next_active)
        .groupBy("dt", "away")
        .agg(count("*").alias("devices"))
        .selectExpr("dt", "devices", "explode(sequence(0, away - 1)) AS age")
        .groupBy(expr("dt + age AS dt"))
        .agg(
            expr("sum(if(age = 0, devices, 0)) AS dau"),
            expr("sum(if(age < 7, devices, 0)) AS active_7d"),
            expr("sum(devices) AS active_30d"),
        )
        .where("dau > 0")
        .selectExpr("*", "dau / active_30d AS stickiness")
    )


def device_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices retained on exactly days 1, 7 and 30, by cohort date and install channel.

    A device's first-ever launch determines its cohort and channel. Later activity on any channel counts.
    """
    cohort_cols = {
        "cohort_date": first("dt").over(_device_days_window()),
        "ch": first("ch").over(_device_days_window()),
    }
    retention_days = {"devices": 0, "day1": 1, "day7": 7, "day30": 30}
    return (
        first_launches(records.launches(spark, data_dir))
        .withColumns(cohort_cols)
        .groupBy("cohort_date", "ch")
        .agg(
            *(
                expr(f"count_if(datediff(dt, cohort_date) = {days}) AS {name}")
                for name, days in retention_days.items()
            )
        )
    )


def device_profile_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and persist the device dimension table used to identify new devices.

    One row per ``mid``: its first and last active dates, active-day and launch counts, longest streak
    of consecutive active days, and the app version of its latest launch.
    """
    device_days_df = (
        records.launches(spark, data_dir)
        .select("mid", "dt", "seq", "ts", "vc")
        .distinct()
        .groupBy("mid", "dt")
        .agg(
            count("*").alias("launches"),
            F.max(struct("ts", "seq", "vc")).alias("latest"),
        )
    )
    # Gaps and islands: date minus row number is constant within a streak of consecutive days.
    profiles_df = (
        device_days_df.withColumn(
            "streak", date_sub("dt", row_number().over(_device_days_window()))
        )
        .withColumn("streak_days", count("*").over(Window.partitionBy("mid", "streak")))
        .groupBy("mid")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("active_days"),
            F.sum("launches").alias("launches"),
            F.max("streak_days").alias("longest_streak"),
            F.max("latest")["vc"].alias("last_vc"),
        )
    )
    return store(
        profiles_df, f"{resolve_warehouse(spark, warehouse)}/dim/device", ["mid"]
    )


def active_user_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of signed-in active users who placed an order on the same day.

    Each user is counted once per day, regardless of how many devices or orders they have.
    """
    signed_in_df = records.launches(spark, data_dir).where("uid <> ''")
    orders_df = records.dated_orders(spark, data_dir).select(
        utc_date("create_time").alias("dt"), "user_id"
    )
    return (
        signed_in_df.selectExpr("dt", "uid", "true AS active", "false AS bought")
        .union(
            orders_df.selectExpr(
                "dt", "string(user_id) AS uid", "false AS active", "true AS bought"
            )
        )
        .groupBy("dt", "uid")
        .agg(bool_or("active").alias("active"), bool_or("bought").alias("bought"))
        .where("active")
        .groupBy("dt")
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
        .selectExpr("*", "buyers / active_users AS conversion")
    )


def late_launch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many active devices would be misdated by using arrival date instead of event date.

    One row per ``dt`` and ``arrival_date``, with its ``share`` of the day's devices. ``days_late`` is
    negative for device clocks that run ahead.
    """
    return (
        first_launches(records.launches(spark, data_dir))
        .withColumn("arrival_date", utc_date("received_at"))
        .groupBy(
            "dt", "arrival_date", datediff("arrival_date", "dt").alias("days_late")
        )
        .agg(count("*").alias("devices"))
        .withColumn(
            "share", col("devices") / F.sum("devices").over(Window.partitionBy("dt"))
        )
    )


def app_version_health(
    spark: SparkSession, data_dir: str, slow_ms: int = 3000, max_origins: int = 5
) -> DataFrame:
    """Compute daily startup metrics per app version to detect regressions during a rollout.

    Redelivered launches are deduplicated. ``restarts`` are launches at most a minute after the same
    device's previous launch of that version, which suggests a crash. ``slow_launches`` took more than
    ``slow_ms`` to load; negative load times are ignored.

    A device ID with more than ``max_origins`` distinct (area, channel) pairs in a day is treated as shared
    by multiple phones. Its launches on that day count as ``shared_launches`` and never as restarts.
    """
    loading_ms = expr("if(start_info.loading_ms >= 0, start_info.loading_ms, NULL)")
    launches_df = (
        records.launches(spark, data_dir).drop("seq", "received_at").distinct()
    )
    origin_counts_df = launches_df.groupBy("dt", "mid").agg(
        countDistinct(struct("ar", "ch")).alias("origins")
    )
    shared_ids_df = origin_counts_df.where(col("origins") > max_origins).select(
        struct("dt", "mid").alias("device_day"), "origins"
    )
    # Pre-aggregate by minute so each window partition has at most one row per minute.
    per_minute_df = launches_df.groupBy(
        "dt", "vc", "mid", expr(f"ts div {MS_PER_MINUTE} AS minute")
    ).agg(
        count("*").alias("launches"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_if(loading_ms > slow_ms).alias("slow"),
        count(loading_ms).alias("timed"),
        F.sum(loading_ms).alias("loading_ms"),
    )
    gap_ms = col("first_ts") - lag("last_ts").over(
        Window.partitionBy("mid", "vc").orderBy("minute")
    )
    restarts = col("launches") - when(gap_ms <= MS_PER_MINUTE, 0).otherwise(1)
    per_minute_df = per_minute_df.withColumns(
        {"restarts": restarts, "device_day": struct("dt", "mid")}
    )
    return (
        lookup_join(per_minute_df, shared_ids_df, "device_day")
        .groupBy("dt", "vc")
        .agg(
            F.sum("launches").alias("launches"),
            expr("sum(if(origins IS NULL, restarts, 0)) AS restarts"),
            expr("sum(if(origins IS NULL, 0, launches)) AS shared_launches"),
            F.sum("slow").alias("slow_launches"),
            expr("try_divide(sum(loading_ms), sum(timed)) AS avg_loading_ms"),
        )
    )


def device_user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of devices sharing signed-in users, to count activity by person or household.

    One row per ``mid``. Links are transitive, and a device with no signed-in users forms its own group.
    """
    return identity_groups(read_table(spark, data_dir, "start_log"))


def _distinct_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.launches(spark, data_dir).select("mid", "dt").distinct()


def _device_days_window() -> WindowSpec:
    """Return a per-device window ordered by date. Expects one row per device and day, which bounds partition size."""
    return Window.partitionBy("mid").orderBy("dt")
