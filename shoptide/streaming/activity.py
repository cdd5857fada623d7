"""Streaming jobs on app logs: daily active devices and sessions."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, sequence, when

from shoptide.functions.times import (
    MS_PER_DAY,
    as_date,
    date_of,
    hour_of,
    interval_start,
    minute_of,
    second_of,
    utc_date,
    format_utc_timestamp,
)
from shoptide.operators.dashboard import hourly_comparison, stored_day_totals
from shoptide.operators.logs import (
    COMMON_FIELDS,
    get_invalid_launches,
    parse_logs,
    get_valid_launches,
)
from shoptide.operators.sessions import (
    SESSION_GAP_MS,
    SPAN_SCHEMA,
    merge_spans,
    build_spans,
)
from shoptide.schemas import (
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    get_column_names,
    with_position,
)
from shoptide.session import together
from shoptide.sources.keyed import KeyedTable
from shoptide.sources.topics import Arrivals, Quarantine, Topic
from shoptide.streaming.job import MAX_PRINTED_ROWS, Batch, StreamJob
from shoptide.streaming.upserts import Upsert, keep_first, update_totals

_log = logging.getLogger(__name__)

_COMMON_SCHEMA = ", ".join(f"{name} string" for name in COMMON_FIELDS)
_DEVICE_LAUNCH_SCHEMA = (
    "dt date, mid string, seq bigint, received_at timestamp, ts bigint"
)


class FirstLaunchJob(StreamJob):
    """Store each device's first launch of each day in a table partitioned by date.

    Deduplication keeps the first launch to arrive. Launches are partitioned by event date, however late
    they arrive. No watermark is used: one device with a clock years ahead would expire all others.
    Launches with no device ID or an implausible timestamp are quarantined.

    ``new_devices`` stores each device only under its first active date, so the dashboard reads one partition.
    """

    name = "first-launches"
    inputs = ("start_log",)

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        schema = f"dt date, {_COMMON_SCHEMA}, hr string, min string, sec string, ts bigint, {ENVELOPE_SCHEMA}"
        self.table = KeyedTable(
            spark, f"{self.warehouse}/dwd/first_launch", schema, ["dt", "mid"], ["dt"]
        )
        launch_schema = f"dt date, {_COMMON_SCHEMA}, ts bigint, {ENVELOPE_SCHEMA}"
        self.new_devices = KeyedTable(
            spark,
            f"{self.warehouse}/dwd/new_device",
            launch_schema,
            ["dt", "mid"],
            ["dt"],
        )
        self._devices = KeyedTable(
            spark, f"{self.warehouse}/state/{self.name}", launch_schema, ["mid"]
        )
        self.quarantine = Quarantine(spark, self.warehouse, self.name)

    def process(self, batch: Batch) -> None:
        together(
            self.spark,
            lambda: self.merge(batch.rows),
            lambda: self.quarantine.reject(
                get_invalid_launches(batch.rows),
                "if(mid IS NULL, 'no_device', 'bad_time')",
            ),
        )

    def merge(self, start_logs: DataFrame) -> None:
        """Merge start logs into the tables, writing only to partitions that change."""
        time_columns = {
            "hr": hour_of("ts"),
            "min": minute_of("ts"),
            "sec": second_of("ts"),
        }
        launches = get_valid_launches(with_position(start_logs)).select(
            *self._devices.columns
        )
        with Batch([launches]) as batch:
            daily_upsert = keep_first(
                self.table, launches, ["dt", "mid"], POSITION_COLUMNS
            )
            device_upsert = keep_first(
                self._devices, launches, ["mid"], ["dt", *POSITION_COLUMNS], batch
            )
            together(
                self.spark,
                lambda: daily_upsert.apply(lambda df: df.withColumns(time_columns)),
                lambda: device_upsert.mirror(self.new_devices),
            )

    def read(self) -> DataFrame:
        return self.table.read().drop(*get_column_names(ENVELOPE_SCHEMA))

    def totals(self, day: date | str) -> DataFrame:
        """Return the dashboard totals for ``day``, reading only that day's partitions."""
        return stored_day_totals(
            self.table.read([as_date(day)]), self.new_devices.read([as_date(day)])
        )

    def hours(self, day: date | str) -> DataFrame:
        """Return the dashboard's hourly comparison of ``day`` with the previous day."""
        return hourly_comparison(
            self.table.read([as_date(day), as_date(day) - timedelta(1)]), day
        )


class ArrivalDayJob(StreamJob):
    """Store each device's first launch per arrival date.

    The table is partitioned by ingestion date, so a live batch reads only the current day's partition.
    A file that is processed late is merged into its original partitions, however old they are.
    """

    name = "arrival-days"
    inputs = ("start_log",)

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        schema = f"arrival_date date, {_COMMON_SCHEMA}, ts bigint, seq bigint"
        key = ["arrival_date", "mid"]
        self.table = KeyedTable(
            spark,
            f"{self.warehouse}/dwd/arrival_day_launch",
            schema,
            key,
            ["arrival_date"],
        )

    def process(self, batch: Batch) -> None:
        launches = get_valid_launches(batch.rows).withColumn(
            "arrival_date", utc_date("received_at")
        )
        keep_first(
            self.table, launches.select(*self.table.columns), self.table.key
        ).apply()

    def read(self) -> DataFrame:
        return self.table.read().drop("seq")


class DeviceCountJob(StreamJob):
    """Base class for device-counting jobs, with a state table of the devices seen each day."""

    inputs = ("start_log",)
    used_columns = {"start_log": ("seq", "received_at", "mid", "ts")}

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        self.seen = KeyedTable(
            spark,
            f"{self.warehouse}/state/{self.name}",
            _DEVICE_LAUNCH_SCHEMA,
            ["dt", "mid"],
            ["dt"],
        )

    def sightings(self, batch: Batch) -> Upsert:
        """Build an upsert of the batch's launches that are their device's first of the day."""
        return keep_first(
            self.seen,
            get_valid_launches(batch.rows).select(*self.seen.columns),
            self.seen.key,
            batch=batch,
        )


class NewDeviceMonitor(DeviceCountJob):
    """Count the devices that launch for the first time that day, per arrival-time interval.

    Counts are persisted after every batch, and the batch's increments to its latest intervals are logged.
    """

    name = "new-devices"

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        interval_seconds: int = 3,
    ):
        super().__init__(spark, warehouse)
        schema = "interval_start timestamp, new_devices bigint"
        self.counts = KeyedTable(
            spark, f"{self.warehouse}/ads/new_devices", schema, ["interval_start"]
        )
        self._interval = interval_start("received_at", interval_seconds).alias(
            "interval_start"
        )

    def process(self, batch: Batch) -> None:
        upsert = self.sightings(batch)
        update_totals(self.counts, upsert, self._measure, batch.token)
        upsert.apply()
        if _log.isEnabledFor(logging.INFO):
            increments = (
                self._measure(upsert.new)
                .groupBy(format_utc_timestamp("interval_start").alias("start"))
                .count()
            )
            for start, device_count in reversed(
                increments.orderBy(desc("start")).take(MAX_PRINTED_ROWS)
            ):
                _log.info("%s UTC: %d devices became active", start, device_count)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _measure(self, launches: DataFrame) -> DataFrame:
        return launches.select(self._interval, lit(1).alias("new_devices"))


class DayCloseJob(DeviceCountJob):
    """Maintain hourly active-device counts that are final at midnight, counting late devices separately.

    A launch is late if it arrives after the end of its event date. Late launches are stored in ``late``.
    """

    name = "day-close"

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        schema = "dt date, hr string, launches bigint, late_devices bigint"
        self.hours = KeyedTable(
            spark, f"{self.warehouse}/ads/hourly_devices", schema, ["dt", "hr"]
        )
        self.late = KeyedTable(
            spark,
            f"{self.warehouse}/dwd/late_launch",
            _DEVICE_LAUNCH_SCHEMA,
            ["dt", "mid"],
        )
        self._is_late = utc_date("received_at") > col("dt")

    def process(self, batch: Batch) -> None:
        upsert = self.sightings(batch)
        together(
            self.spark,
            lambda: update_totals(self.hours, upsert, self._measure, batch.token),
            lambda: self.late.replace(
                upsert.old.where(self._is_late), upsert.new.where(self._is_late)
            ),
        )
        upsert.apply()

    def read(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "dt", "hr", "launches - late_devices AS devices", "late_devices"
        )

    def _measure(self, launches: DataFrame) -> DataFrame:
        late_flag = self._is_late.cast("int").alias("late_devices")
        return launches.select(
            "dt", hour_of("ts").alias("hr"), lit(1).alias("launches"), late_flag
        )


class SessionJob(StreamJob):
    """Sessionize each device's logs, starting a new session after more than 30 minutes of inactivity.

    New logs are merged with the device's stored sessions rather than its earlier logs, so a log is counted
    however late it arrives and may merge two sessions. Sessions are partitioned by end date, with a sentinel
    partition for the few longer than a day, so a batch reads only that one and the dates around its logs.
    """

    name = "sessions"
    inputs = ("app_log",)
    _LONG_VISITS = date.max

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        schema = f"{SPAN_SCHEMA}, end_date date"
        key = ["end_date", "mid", "start_ts"]
        self.sessions = KeyedTable(
            spark, f"{self.warehouse}/dws/session", schema, key, ["end_date"]
        )
        self.counted = Topic(spark, f"{self.warehouse}/state/{self.name}")

    def process(self, batch: Batch) -> None:
        valid_logs = parse_logs(batch.rows).where("status = 'ok'")
        logs = batch.cache(
            valid_logs.select("seq", "received_at", "mid", "ts", "kind").distinct()
        )
        arrivals = Arrivals.of(logs)
        if arrivals is None:
            return
        new_logs = self.counted.unseen(logs, arrivals)
        if not self.sessions.has_applied(batch.token):
            existing = self._within_reach(logs, batch)
            merged = merge_spans(
                existing.drop("end_date").unionByName(build_spans(new_logs))
            )
            is_long = col("end_ts") - col("start_ts") > MS_PER_DAY
            end_date = when(is_long, self._LONG_VISITS).otherwise(date_of("end_ts"))
            self.sessions.replace(
                existing, merged.withColumn("end_date", end_date), batch.token
            )
        self.counted.append(new_logs, arrivals)

    def read(self) -> DataFrame:
        return self.sessions.read().drop("end_date")

    def _within_reach(self, logs: DataFrame, batch: Batch) -> DataFrame:
        """Return the stored sessions that ``logs`` could extend."""
        if self.sessions.is_new():
            return self.sessions.read()
        date_range = sequence(
            date_of(f"(ts - {SESSION_GAP_MS})"),
            date_of(f"(ts + {SESSION_GAP_MS + MS_PER_DAY})"),
        )
        partition_dates = [
            day for (day,) in logs.select(explode(date_range)).distinct().collect()
        ]
        return batch.cache(
            self.sessions.matching(
                logs.select("mid"), [*partition_dates, self._LONG_VISITS]
            )
        )
