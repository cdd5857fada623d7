"""Base datasets for reports, with duplicate deliveries and later versions removed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from shoptide.functions.money import Share, line_value, total, whole_unit_share
from shoptide.functions.people import age_group, gender_name
from shoptide.functions.times import as_date, utc_date
from shoptide.operators.hot_keys import HotKeys
from shoptide.operators.joins import lookup_join
from shoptide.operators.logs import get_valid_launches
from shoptide.operators.split import split_paid_amount
from shoptide.operators.versions import first_per_key, latest_per_key
from shoptide.schemas import get_primary_key
from shoptide.sources.inputs import read_table

# Default query dates: the dashboard reporting date, and the reference date for age and recency.
REPORT_DAY = "2024-03-01"
AS_OF = "2024-03-14"


def launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start logs with a device ID and a valid timestamp, adding the date ``dt``. Duplicates are kept."""
    return get_valid_launches(read_table(spark, data_dir, "start_log"))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first version of each order, ignoring later updates."""
    return first_per_key(read_table(spark, data_dir, "order_info"))


def dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose first version has a non-null ``create_time``."""
    return orders(spark, data_dir).where("create_time IS NOT NULL")


def buyers(spark: SparkSession, data_dir: str, as_of: date | str) -> DataFrame:
    """Return each buyer's RFM metrics: ``orders``, ``amount`` and ``recency_days`` (latest order to ``as_of``)."""
    return (
        dated_orders(spark, data_dir)
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            total("final_total_amount").alias("amount"),
            datediff(lit(as_date(as_of)), F.max(utc_date("create_time"))).alias(
                "recency_days"
            ),
        )
    )


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first version of each order line, keyed by ``order_detail_id``, with its ``line_value``."""
    first_versions = first_per_key(read_table(spark, data_dir, "order_detail"))
    return first_versions.withColumnRenamed("id", "order_detail_id").withColumn(
        "line_value", line_value()
    )


def lines_with_order(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Inner join order lines to orders, adding the given order ``columns`` (SQL expressions)."""
    order_attributes = orders(spark, data_dir).selectExpr("id AS order_id", *columns)
    return lookup_join(lines(spark, data_dir), order_attributes, "order_id", "inner")


def find_hot_order_keys(spark: SparkSession, data_dir: str) -> HotKeys:
    """Find skewed ``order_id`` keys that have too many lines for a single task."""
    return HotKeys(
        read_table(spark, data_dir, "order_detail").where("order_id IS NOT NULL"),
        "order_id",
    )


def lines_with_paid_amount(
    spark: SparkSession, data_dir: str, share: Share = whole_unit_share
) -> DataFrame:
    """Inner join order lines to orders, adding ``order_time`` and each line's allocated share of the paid amount."""
    line_values = lines(spark, data_dir).select(
        "order_detail_id", "order_id", "sku_id", "sku_num", "line_value"
    )
    order_totals = orders(spark, data_dir).selectExpr(
        "id AS order_id",
        "original_total_amount",
        "final_total_amount",
        "create_time AS order_time",
    )
    return split_paid_amount(
        find_hot_order_keys(spark, data_dir).join(line_values, order_totals), share
    )


def with_dimension(
    df: DataFrame, data_dir: str, table: str, join_key: str, *columns: str
) -> DataFrame:
    """Add ``columns`` (SQL expressions) from the latest version of the ``table`` row matching ``join_key``."""
    primary_key = get_primary_key(table)
    latest_versions = latest_per_key(
        read_table(df.sparkSession, data_dir, table), [primary_key]
    )
    return lookup_join(
        df,
        latest_versions.selectExpr(f"{primary_key} AS {join_key}", *columns),
        join_key,
    )


def with_customer_group(df: DataFrame, data_dir: str, as_of: date | str) -> DataFrame:
    """Add ``user_age_group`` on the date ``as_of`` and ``user_gender``; both are null for an unknown user."""
    demographics = latest_per_key(
        read_table(df.sparkSession, data_dir, "user_info")
    ).select(
        col("id").alias("user_id"),
        age_group("birthday", lit(as_date(as_of))).alias("user_age_group"),
        gender_name("gender").alias("user_gender"),
    )
    return lookup_join(df, demographics, "user_id")


def with_sku_attributes(df: DataFrame, data_dir: str) -> DataFrame:
    """Add the product (SPU), brand and category IDs and names for each ``sku_id``."""
    skus = latest_per_key(read_table(df.sparkSession, data_dir, "sku_info"))
    skus = skus.selectExpr("id AS sku_id", "spu_id", "tm_id", "category3_id")
    skus = with_dimension(skus, data_dir, "spu_info", "spu_id", "spu_name")
    skus = with_dimension(skus, data_dir, "base_trademark", "tm_id", "tm_name")
    skus = with_dimension(
        skus, data_dir, "base_category3", "category3_id", "name AS category3_name"
    )
    return lookup_join(df, skus, "sku_id")
