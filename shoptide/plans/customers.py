"""Customer cohort and value analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, expr, trunc

from shoptide.functions.money import total
from shoptide.functions.times import utc_date
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import add_prefix_sum
from shoptide.plans import records
from shoptide.plans.records import AS_OF
from shoptide.session import materialize_with_metrics
from shoptide.sources.inputs import read_table


def user_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's ``has_order`` flag and distinct order count (0 if none) across all order versions."""
    order_counts_df = (
        read_table(spark, data_dir, "order_info")
        .groupBy("user_id")
        .agg(countDistinct("id").alias("orders"))
    )
    users_df = (
        read_table(spark, data_dir, "user_info").selectExpr("id AS user_id").distinct()
    )
    return (
        users_df.join(order_counts_df, "user_id", "left")
        .fillna(0)
        .selectExpr("user_id", "orders > 0 AS has_order", "orders")
    )


def customer_cohort_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into cohorts by first-order week and track their weekly orders and spend.

    One row per ``cohort_week`` (a Monday) and ``week_number`` in which the cohort placed orders.
    Week 0 includes every buyer in the cohort.
    """
    user_weeks_df = (
        records.dated_orders(spark, data_dir)
        .where("user_id IS NOT NULL")
        .groupBy("user_id", trunc(utc_date("create_time"), "week").alias("week"))
        .agg(count("*").alias("orders"), total("final_total_amount").alias("amount"))
    )
    # Both windows run over weekly totals, so each partition has at most one row per week.
    return (
        user_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_number")
        )
        .agg(
            count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            total("amount").alias("amount"),
        )
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_week"))
        )
        .select(
            "cohort_week", "week_number", "cohort_size", "buyers", "orders", "amount"
        )
    )


def customer_value_summary(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value (RFM) and assign a spend quintile.

    ``amount_fifth`` ranges from 1 (lowest spend) to 5. Quintiles are exact and based on the number of
    buyers who spent strictly less, so equal amounts fall in the same quintile.
    """
    buyers_df, (buyer_count,) = materialize_with_metrics(
        records.buyers(spark, data_dir, as_of), "count(*)"
    )
    cumulative_counts_df = add_prefix_sum(
        buyers_df.groupBy("amount").count(), ["amount"], "count", "poorer"
    )
    quintiles_df = cumulative_counts_df.selectExpr(
        "amount", f"int(1 + 5 * poorer div {max(buyer_count, 1)}) AS amount_fifth"
    )
    return lookup_join(buyers_df, quintiles_df, "amount", "inner").select(
        *buyers_df.columns, "amount_fifth"
    )
