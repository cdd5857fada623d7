"""Data quality checks: reconciliation, unmatched join keys, late-arriving dimensions and duplicate delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    countDistinct,
    explode,
    expr,
    isnull,
    when,
)

from shoptide.frames import union_all
from shoptide.functions.money import total
from shoptide.functions.times import utc_date
from shoptide.operators.as_of import as_of_join
from shoptide.operators.joins import lookup_join
from shoptide.operators.versions import first_per_key
from shoptide.operators.wide import created_together
from shoptide.plans import records
from shoptide.schemas import TOTAL_TYPE, get_primary_key
from shoptide.sources.inputs import read_table

# For each table, maps its foreign key columns to the dimension tables they reference.
FOREIGN_KEYS = {
    "order_info": {"user_id": "user_info", "province_id": "base_province"},
    "order_detail": {"sku_id": "sku_info"},
    "sku_info": {
        "spu_id": "spu_info",
        "tm_id": "base_trademark",
        "category3_id": "base_category3",
    },
}
MEASURED_STREAMS = ("start_log", "order_info", "order_detail")


def order_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lines or totals don't reconcile, so their paid amount cannot be allocated correctly.

    ``line_gap`` is the original total minus the sum of line values. ``pay_gap`` is the final total minus
    the amount expected after discount and freight. Orders without lines are also returned.
    """
    line_totals = (
        records.lines(spark, data_dir)
        .groupBy("order_id")
        .agg(count("*").alias("lines"), total("line_value").alias("line_total"))
    )
    expected_total_expr = "original_total_amount - benefit_reduce_amount + feight_fee"
    return (
        records.orders(spark, data_dir)
        .withColumnRenamed("id", "order_id")
        .join(line_totals, "order_id", "left")
        .fillna(0)
        .selectExpr(
            "order_id",
            "lines",
            "line_total",
            f"cast(original_total_amount - line_total AS {TOTAL_TYPE}) AS line_gap",
            f"cast(final_total_amount - ({expected_total_expr}) AS {TOTAL_TYPE}) AS pay_gap",
        )
        .where("lines = 0 OR line_gap <> 0 OR pay_gap <> 0")
    )


def order_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that the 20-second interval join drops from the wide table, for backfilling.

    ``reason`` is 'no_order', 'no_time' or 'too_far'. For 'too_far', ``gap_ms`` is line time minus order time.
    """
    orders = first_per_key(
        read_table(spark, data_dir, "order_info").where("create_time IS NOT NULL")
    )
    lines = records.lines(spark, data_dir).withColumnRenamed("create_time", "line_time")
    reason = (
        when(isnull("create_time"), "no_order")
        .when(isnull("line_time"), "no_time")
        .when(~created_together(), "too_far")
    )
    gap_expr = "unix_millis(line_time) - unix_millis(create_time) AS gap_ms"
    return (
        lookup_join(
            lines, orders.selectExpr("id AS order_id", "create_time"), "order_id"
        )
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .selectExpr("order_detail_id", "order_id", "reason", gap_expr, "line_value")
    )


def dimension_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing or late-arriving dimension rows.

    Returns one row per foreign key column ``ref`` and ``key_id``. ``known_at`` is when the dimension row
    first arrived (null if it never did), and ``misses`` counts the messages received while it was missing.
    """
    references = union_all(
        _extract_foreign_keys(read_table(spark, data_dir, table), list(fks))
        for table, fks in FOREIGN_KEYS.items()
    )
    dimension_keys = union_all(
        read_table(spark, data_dir, dimension).select(
            _key(fk_column, get_primary_key(dimension)), "received_at"
        )
        for fks in FOREIGN_KEYS.values()
        for fk_column, dimension in fks.items()
    )
    return (
        lookup_join(
            references,
            dimension_keys.groupBy("key").agg(F.min("received_at").alias("known_at")),
            "key",
        )
        .where("known_at IS NULL OR known_at > received_at")
        .groupBy("key.ref", "key.key_id", "known_at")
        .agg(count("*").alias("misses"), F.min("received_at").alias("first_miss"))
    )


def order_line_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's charged price with the SKU's list price as of the line's creation time.

    Returns one row per line. ``list_price`` is null if no version of the SKU had arrived by then.
    """
    lines = records.lines(spark, data_dir).select(
        "order_detail_id", "sku_id", "order_price", "create_time"
    )
    price_history = read_table(spark, data_dir, "sku_info").selectExpr(
        "id AS sku_id", "received_at AS known_at", "struct(seq, price) AS listed"
    )
    return as_of_join(
        lines, price_history, "sku_id", "create_time", "order_detail_id"
    ).selectExpr(
        "order_detail_id",
        "sku_id",
        "order_price",
        "listed.price AS list_price",
        f"cast(order_price - listed.price AS {TOTAL_TYPE}) AS price_gap",
    )


def delivery_repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates caused by at-least-once delivery, per stream and arrival date.

    ``rows_in`` breaks down into ``replayed`` (duplicate ``seq``), ``resent`` (duplicate payload with a new
    ``seq``) and ``fresh`` (all other rows).
    """
    return union_all(
        _count_duplicates(read_table(spark, data_dir, name), name)
        for name in MEASURED_STREAMS
    )


def _key(fk_column: str, value_column: str) -> Column:
    """Build a composite join key from a key value and its foreign key name, so one join covers all dimensions."""
    return expr(f"struct({value_column} AS key_id, '{fk_column}' AS ref)").alias("key")


def _extract_foreign_keys(messages: DataFrame, fk_columns: list[str]) -> DataFrame:
    """Return one row per distinct message and non-null foreign key."""
    keys = explode(array(*(_key(column, column) for column in fk_columns))).alias("key")
    deduplicated = messages.select("seq", "received_at", *fk_columns).distinct()
    return deduplicated.select(keys, "received_at").where("key.key_id IS NOT NULL")


def _count_duplicates(messages: DataFrame, source: str) -> DataFrame:
    payload_columns = [
        name for name in messages.columns if name not in ("seq", "received_at")
    ]
    arrival_date = utc_date("received_at").alias("arrival_date")
    total_counts = messages.groupBy(arrival_date).agg(
        count("*").alias("rows_in"), countDistinct("seq").alias("sent")
    )
    unique_counts = (
        first_per_key(messages, payload_columns)
        .groupBy(arrival_date)
        .agg(count("*").alias("fresh"))
    )
    daily_counts = total_counts.join(unique_counts, "arrival_date", "left").fillna(0)
    count_exprs = (
        "rows_in",
        "rows_in - sent AS replayed",
        "sent - fresh AS resent",
        "fresh",
    )
    return daily_counts.selectExpr(
        f"'{source}' AS source", "arrival_date", *count_exprs
    )
