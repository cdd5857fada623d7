"""Parse raw app logs and extract launch events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from shoptide.frames import with_columns_no_pushdown
from shoptide.functions.json_fields import (
    BODY_PATH,
    is_object,
    string_at,
    whole_number_at,
    with_parsed_body,
)
from shoptide.functions.times import date_of, hour_of, is_plausible
from shoptide.operators.versions import first_per_key

# The fields of a log's `common` object: device, user, area, install channel and app version.
COMMON_FIELDS = ("mid", "uid", "ar", "ch", "vc")


def route_logs(logs: DataFrame) -> DataFrame:
    """Add the parsed ``doc`` and a ``topic``: 'start' for launches, 'event' or 'rejected'."""
    topic = (
        when(isnull("doc"), "rejected")
        .when(is_object("doc", f"{BODY_PATH}.start"), "start")
        .otherwise("event")
    )
    return with_parsed_body(logs).withColumn("topic", topic)


def parse_logs(logs: DataFrame, **extra_fields: Column) -> DataFrame:
    """Add each log's ``kind``, common fields, ``ts`` and validation ``status``.

    ``extra_fields`` are additional columns to extract from the parsed ``doc``.
    """
    fields = {
        name: string_at("doc", f"{BODY_PATH}.common.{name}") for name in COMMON_FIELDS
    }
    fields |= {"ts": whole_number_at("doc", f"{BODY_PATH}.ts"), **extra_fields}
    status_expr = (
        "CASE WHEN kind IS NULL THEN 'bad_json' WHEN mid IS NULL THEN 'no_device' "
        "WHEN ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status"
    )
    return (
        with_columns_no_pushdown(
            route_logs(logs), {"kind": expr("nullif(topic, 'rejected')"), **fields}
        )
        .withColumn("ts", when(is_plausible("ts"), col("ts")))
        .selectExpr(*logs.columns, status_expr, "kind", *fields)
    )


def get_valid_launches(start_logs: DataFrame) -> DataFrame:
    """Return start logs with a device id and a plausible timestamp, adding ``dt``, the date by the device's clock."""
    return start_logs.where(isnotnull("mid") & is_plausible("ts")).withColumn(
        "dt", date_of("ts")
    )


def get_invalid_launches(start_logs: DataFrame) -> DataFrame:
    """Return the start logs that ``get_valid_launches`` filters out."""
    return start_logs.where(isnull("mid") | ~is_plausible("ts"))


def first_launches(launches: DataFrame) -> DataFrame:
    """Return the first launch per device and day in arrival order, with its hour ``hr``."""
    return first_per_key(launches, ["dt", "mid"]).withColumn("hr", hour_of("ts"))
