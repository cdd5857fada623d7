"""Raw app log queries: collection, validation, archiving, sessionization and page traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, expr, length

from shoptide.functions.json_fields import BODY_PATH, string_at, whole_number_at
from shoptide.functions.times import date_of
from shoptide.operators.logs import COMMON_FIELDS, parse_logs, route_logs
from shoptide.session import resolve_warehouse
from shoptide.sources.archive import LogArchive
from shoptide.sources.inputs import read_table
from shoptide.sources.topics import store_validated
from shoptide.streaming.activity import SessionJob
from shoptide.streaming.chains import LogChain
from shoptide.streaming.collector import LogCollector


def log_collect_route(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Archive and route every raw log: launches to 'start', other logs to 'event', malformed logs to 'rejected'.

    Returns the contents of all three topics: one row per log, with its body unchanged.
    """
    return LogCollector(spark, warehouse).run(data_dir).read()


def log_to_dau_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the log pipeline end to end and build the DAU report from the stored first launches.

    One row per ``dt`` and ``hr``, with the number of ``devices`` first active in that hour and the ``day_total``.
    """
    return LogChain(spark, warehouse).run(data_dir).read()


def log_parse_validate(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse each raw log into a typed row with a validation status.

    ``status`` is 'bad_json', 'no_device', 'bad_time' or 'ok'. Valid logs are written to a typed table and
    the rest are quarantined. An invalid field does not null out the other fields.
    """
    parsed = parse_logs(read_table(spark, data_dir, "app_log").distinct())
    fields = ["kind", *COMMON_FIELDS, "ts"]
    stored = store_validated(
        parsed, fields, resolve_warehouse(spark, warehouse), "app_log"
    )
    return stored.select("seq", "status", *fields)


def log_archive_replay(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the text archive, then replay it to recompute daily routing counts, as in recovery from stream loss.

    One row per arrival date. Use ``body_chars`` to reconcile the archive with its source.
    """
    archive = LogArchive(spark, resolve_warehouse(spark, warehouse))
    archive.replace_days(
        read_table(spark, data_dir, "app_log").where("body IS NOT NULL").distinct()
    )
    return (
        route_logs(archive.read())
        .groupBy("archive_date")
        .agg(
            count("*").alias("logs"),
            expr("count_if(topic = 'start') AS start_logs"),
            expr("count_if(topic = 'event') AS event_logs"),
            expr("count_if(topic = 'rejected') AS rejected"),
            F.sum(length("body")).alias("body_chars"),
        )
    )


def stream_device_sessions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sessionize each device's logs, starting a new session after more than 30 minutes of inactivity.

    One row per session, including open sessions, with start and end times and log and launch counts.
    """
    return SessionJob(spark, warehouse).run(data_dir).read()


def page_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, distinct devices and average dwell time per app page from the event logs.

    A view is a valid event log with a page id. Null and negative dwell times are excluded from the average.
    """
    page_columns = {
        "page_id": string_at("doc", f"{BODY_PATH}.page.page_id"),
        "stay_ms": whole_number_at("doc", f"{BODY_PATH}.page.stay_ms"),
    }
    return (
        parse_logs(read_table(spark, data_dir, "app_log"), **page_columns)
        .where("status = 'ok' AND kind = 'event' AND page_id IS NOT NULL")
        .select("seq", date_of("ts").alias("dt"), "mid", *page_columns)
        .distinct()
        .groupBy("dt", "page_id")
        .agg(
            count("*").alias("views"),
            countDistinct("mid").alias("devices"),
            expr("avg(stay_ms) FILTER (WHERE stay_ms >= 0) AS avg_stay_ms"),
        )
    )
