"""Sales reports. Each order is counted once, using its first version, regardless of later updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, count_if, desc, expr, min_by

from shoptide.frames import union_all
from shoptide.functions.money import total, total_units
from shoptide.functions.times import MS_PER_HOUR, as_date, day_label, hour_of, utc_date
from shoptide.operators.as_of import timeline_join
from shoptide.operators.first_orders import buyer_status, flag_first_orders
from shoptide.operators.ordered import top_n_per_group
from shoptide.plans import records
from shoptide.plans.records import AS_OF, REPORT_DAY, with_dimension
from shoptide.session import get_isolated_warehouse, resolve_warehouse
from shoptide.sources.inputs import read_table
from shoptide.sources.keyed import overwrite_daily_partitions
from shoptide.streaming.articles import ArticleActivityJob
from shoptide.streaming.lines import BrandSalesJob

# The statuses that an order can reach after 'unpaid'.
LATER_STATUSES = ("paid", "cancelled", "done", "refunded")


def brand_revenue_daily(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write daily revenue per brand from the allocated paid amounts, which include discounts and freight.

    Returns one row per order date and brand, with unknown brands grouped together. Reruns overwrite their partitions.
    """
    lines = records.lines_with_paid_amount(spark, data_dir).where(
        "order_time IS NOT NULL"
    )
    daily_revenue = (
        with_dimension(lines, data_dir, "sku_info", "sku_id", "tm_id")
        .groupBy(utc_date("order_time").alias("dt"), "tm_id")
        .agg(
            F.count("*").alias("lines"),
            total_units().alias("units"),
            total("final_detail_amount").alias("amount"),
        )
    )
    enriched = with_dimension(
        daily_revenue, data_dir, "base_trademark", "tm_id", "tm_name"
    )
    report = enriched.select("dt", "tm_id", "tm_name", "lines", "units", "amount")
    return overwrite_daily_partitions(
        report,
        f"{resolve_warehouse(spark, warehouse)}/ads/brand_revenue",
        ["dt", "tm_id"],
    )


def stream_brand_sales_windows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate streaming sales per brand over a one-hour window that slides every 15 minutes.

    Returns one row per ``window_start`` and brand, using the prices charged. Each line falls into four windows.
    """
    job = BrandSalesJob(
        spark,
        warehouse,
        article_warehouse=get_isolated_warehouse(spark, warehouse, "brand_sales"),
    )
    job.articles.load(data_dir)
    return job.run(data_dir).read()


def stream_sku_activity_daily(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain daily funnel metrics per SKU: page views, distinct viewing devices, cart adds, order lines and comments.

    Returns one row per ``dt`` and ``sku_id`` with any activity. Repeated inserts are deduplicated, keeping the first.
    """
    return ArticleActivityJob(spark, warehouse).run(data_dir).read()


def category_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category, with subtotals per parent category and a grand total.

    ``grain`` identifies the aggregation level, since a null ID can also mean an unknown category. Unlike
    amounts, ``orders`` is non-additive: an order is counted in every group in which it has a line.
    """
    lines = with_dimension(
        records.lines(spark, data_dir), data_dir, "sku_info", "sku_id", "category3_id"
    )
    totals = (
        with_dimension(
            lines, data_dir, "base_category3", "category3_id", "category2_id"
        )
        .rollup("category2_id", "category3_id")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'category3' WHEN 1 THEN 'category2' ELSE 'all' END AS grain"
            ),
            countDistinct("order_id").alias("orders"),
            total_units().alias("units"),
            total("line_value").alias("amount"),
        )
    )
    # Spark's rollup returns no rows for empty input, so union a zero row to guarantee a grand total.
    return (
        union_all(
            [totals, spark.sql("SELECT 'all' AS grain, 0L AS orders, 0L AS units")]
        )
        .groupBy("grain", "category2_id", "category3_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            total("amount").alias("amount"),
        )
    )


def province_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and amounts per province and day, with ISO codes for map visualizations.

    Orders with an unknown province are kept, with a null name and code.
    """
    amount_columns = {
        "amount": "final_total_amount",
        "discount": "benefit_reduce_amount",
        "freight": "feight_fee",
    }
    daily_revenue = (
        records.dated_orders(spark, data_dir)
        .groupBy(utc_date("create_time").alias("dt"), "province_id")
        .agg(
            F.count("*").alias("orders"),
            countDistinct("user_id").alias("buyers"),
            *(total(column).alias(name) for name, column in amount_columns.items()),
        )
    )
    enriched = with_dimension(
        daily_revenue,
        data_dir,
        "base_province",
        "province_id",
        "name AS province_name",
        "iso_code",
    )
    return enriched.select(
        "dt",
        "province_id",
        "province_name",
        "iso_code",
        "orders",
        "buyers",
        *amount_columns,
    )


def spu_top_by_customer_group(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products (SPUs) by sales amount for each age group and gender.

    Unknown users and unknown ages form separate groups. Ties are broken by ascending ``spu_id``.
    """
    group_columns = ["user_age_group", "user_gender"]
    lines = records.with_customer_group(
        records.lines_with_order(spark, data_dir, "user_id"), data_dir, as_of
    )
    sales = (
        with_dimension(lines, data_dir, "sku_info", "sku_id", "spu_id")
        .where("spu_id IS NOT NULL")
        .groupBy(*group_columns, "spu_id")
        .agg(total("line_value").alias("amount"))
    )
    top_products = top_n_per_group(
        sales, group_columns, [desc("amount"), "spu_id"], count
    )
    enriched = with_dimension(top_products, data_dir, "spu_info", "spu_id", "spu_name")
    return enriched.select(*group_columns, "place", "spu_id", "spu_name", "amount")


def first_vs_repeat_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first and repeat orders per day by count, amount and discount.

    A first order is a user's earliest order across all dates. Orders without a user count as repeat orders.
    """
    orders = records.dated_orders(spark, data_dir)
    return (
        flag_first_orders(orders, buyer_status(orders))
        .groupBy(utc_date("create_time").alias("dt"), "if_first_order")
        .agg(
            F.count("*").alias("orders"),
            total("final_total_amount").alias("amount"),
            total("benefit_reduce_amount").alias("discount"),
        )
        .selectExpr("*", "double(amount) / orders AS avg_amount")
    )


def order_amount_hourly_compare(
    spark: SparkSession, data_dir: str, day: date | str = REPORT_DAY
) -> DataFrame:
    """Return hourly order counts, amounts and cumulative amounts for ``day`` and the previous day.

    There is one row per ``day_label`` ('today' or 'yesterday') and hour. Hours without orders are omitted.
    """
    return (
        records.dated_orders(spark, data_dir)
        .withColumn("dt", utc_date("create_time"))
        .withColumn("day_label", day_label("dt", as_date(day)))
        .where("day_label IS NOT NULL")
        .groupBy("day_label", hour_of("unix_millis(create_time)").alias("hr"))
        .agg(F.count("*").alias("orders"), total("final_total_amount").alias("amount"))
        .withColumn(
            "running_amount",
            F.sum("amount").over(Window.partitionBy("day_label").orderBy("hr")),
        )
    )


def order_status_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, cancelled, done and refunded orders per creation date, with the average time to payment.

    An order is counted once for each status that appears in any of its versions.
    """
    orders = (
        read_table(spark, data_dir, "order_info")
        .groupBy("id")
        .agg(
            min_by("create_time", "seq").alias("created"),
            expr("min(operate_time) FILTER (WHERE order_status = 'paid') AS paid_at"),
            *(
                expr(f"any(order_status = '{status}') AS {status}")
                for status in LATER_STATUSES
            ),
        )
    )
    return (
        orders.where("created IS NOT NULL")
        .groupBy(utc_date("created").alias("dt"))
        .agg(
            F.count("*").alias("orders"),
            *(count_if(status).alias(status) for status in LATER_STATUSES),
            expr(
                "avg((unix_micros(paid_at) - unix_micros(created)) / 1e6) AS avg_seconds_to_pay"
            ),
        )
    )


def order_channel_attribution(
    spark: SparkSession, data_dir: str, lookback_hours: int = 24
) -> DataFrame:
    """Attribute each order to the device and channel of the user's latest preceding app launch (last touch).

    Returns one row per order. The launch columns are null if there was no launch within ``lookback_hours``.
    """
    orders = records.dated_orders(spark, data_dir).selectExpr(
        "id", "final_total_amount", "create_time", "string(user_id) AS uid"
    )
    launches = read_table(spark, data_dir, "start_log").where(
        "mid IS NOT NULL AND uid <> ''"
    )
    launch_history = launches.selectExpr(
        "uid", "ts AS known_at", "struct(ts, seq, mid, ch) AS launch"
    )
    within_lookback = f"launch.ts >= unix_micros(create_time) * 0.001 - {lookback_hours * MS_PER_HOUR}"
    return (
        timeline_join(orders, launch_history, "uid", "unix_millis(create_time)", "id")
        .withColumn("launch", expr(f"if({within_lookback}, launch, NULL)"))
        .selectExpr(
            "id AS order_id",
            "final_total_amount",
            "launch.mid",
            "launch.ch",
            "launch.ts AS launch_ts",
        )
    )
