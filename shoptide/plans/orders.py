"""Order pipeline queries: enrichment, first orders, the wide table and paid amount allocation."""

from collections.abc import Mapping
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct, expr

from shoptide.functions.money import cent_share, total
from shoptide.functions.times import midnight, utc_date
from shoptide.operators.first_orders import buyer_status, flag_first_orders
from shoptide.operators.messages import from_messages, to_messages
from shoptide.operators.versions import first_per_key
from shoptide.operators.wide import LINE_RENAMES, WIDE_ROW, wide_rows
from shoptide.plans import records
from shoptide.plans.records import AS_OF, REPORT_DAY
from shoptide.schemas import SOURCE_TABLES, get_column_names
from shoptide.session import cached, materialize, together, resolve_warehouse
from shoptide.sources.inputs import read_table
from shoptide.sources.jdbc import DatabaseTable, embedded_database
from shoptide.sources.topics import Arrivals, Topic
from shoptide.streaming.alerts import UnpaidAlertJob
from shoptide.streaming.at_arrival import OrderAtArrivalJob
from shoptide.streaming.buyers import BuyerStatus, FirstArrivalJob
from shoptide.streaming.chains import OrderChain
from shoptide.streaming.dimensions import UserJob, load_dimensions
from shoptide.streaming.lines import LineEnricher
from shoptide.streaming.order_joins import ArrivalSplitJob, WideOrderJob, WindowJoinJob
from shoptide.streaming.orders import OrderEnricher, OrderIndexJob


def order_info_enrich(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date | str = AS_OF,
) -> DataFrame:
    """Enrich each order message with time parts, the first-order flag, province and user, and publish it.

    Every order version is emitted. All versions of a user's earliest order are flagged '1'. A failed
    lookup leaves its columns null. ``create_hour`` holds the full time of day, as consumers expect.
    """
    return _enrich_orders(OrderEnricher(spark, warehouse), data_dir, as_of).read()


def order_detail_enrich(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, echo: bool = False
) -> DataFrame:
    """Enrich each order-line message with its SKU's product, brand and category, and publish it.

    Every line version is emitted. For an unknown SKU the added ids and names are null, never 0.
    """
    return _enrich_lines(LineEnricher(spark, warehouse, echo), data_dir).read()


def order_wide(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date | str = AS_OF,
) -> DataFrame:
    """Enrich orders and lines, join the two streams and allocate each order's paid amount across its lines.

    Returns the wide table: one row per line created within 20 seconds of its order, using the first
    version of each, with all the dimensions that sales reports group by.
    """
    wide_job = WideOrderJob(spark, warehouse)
    together(
        spark,
        lambda: _enrich_orders(
            OrderEnricher(spark, wide_job.warehouse), data_dir, as_of
        ),
        lambda: _enrich_lines(LineEnricher(spark, wide_job.warehouse), data_dir),
    )
    return wide_job.run(wide_job.warehouse).read()


def order_wide_backfill(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Compute the ``order_wide`` rows directly from historical data in a single batch query.

    It writes no topics and keeps no state, which makes it a cheap way to backfill years of wide rows
    or to audit the output of the streaming jobs.
    """
    versions = read_table(spark, data_dir, "order_info").where(
        "create_time IS NOT NULL"
    )
    province_columns = ("name AS province_name", "area_code AS province_area_code")
    orders = flag_first_orders(first_per_key(versions), buyer_status(versions))
    orders = records.with_customer_group(orders, data_dir, as_of)
    orders = records.with_dimension(
        orders, data_dir, "base_province", "province_id", *province_columns
    )
    lines = first_per_key(
        read_table(spark, data_dir, "order_detail")
    ).withColumnsRenamed(LINE_RENAMES)
    orders = orders.withColumns({"order_id": col("id"), "dt": utc_date("create_time")})
    wide_df = wide_rows(orders, lines, records.find_hot_order_keys(spark, data_dir))
    return records.with_sku_attributes(wide_df, data_dir).select(
        *get_column_names(WIDE_ROW)
    )


def feed_to_order_wide(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date | str = AS_OF,
) -> DataFrame:
    """Run the full order pipeline on the historical data and the object feed, stage by stage.

    Returns the wide rows for lines that appear only in the feed. They are enriched from the final state
    of the dimensions, and their first-order flags take historical orders into account.
    """
    wide_df = (
        OrderChain(spark, warehouse, as_of, ["change_feed_object"]).run(data_dir).read()
    )
    historical_line_ids = (
        read_table(spark, data_dir, "order_detail")
        .selectExpr("id AS order_detail_id")
        .distinct()
    )
    return wide_df.join(historical_line_ids, "order_detail_id", "left_anti")


def warehouse_live_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date | str = AS_OF,
    every: str = "250 milliseconds",
) -> DataFrame:
    """Run all order jobs concurrently until both feeds are fully consumed, and return the wide table.

    ``every`` is the trigger interval of each job. Lookups read whatever has been stored so far, so the
    names on a row depend on timing; its keys and amounts are deterministic.
    """
    pipeline = OrderChain(spark, warehouse, as_of)
    with pipeline.live(data_dir, every) as queries:
        for query in queries:
            query.processAllAvailable()
    return pipeline.read()


def order_wide_database_append(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "order_wide",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the wide rows to ``table`` in the JDBC database at ``url``, and return daily reconciliation totals.

    The totals are read back from the database. The load is idempotent: reruns do not duplicate lines.
    ``properties`` are JDBC connection properties, such as user, driver or isolationLevel.
    Without a ``url``, a local session tests the load against an embedded database.
    """
    with nullcontext(url) if url else embedded_database(spark) as jdbc_url:
        target = DatabaseTable(spark, jdbc_url, table, properties or {})
        with cached(order_wide_backfill(spark, data_dir)) as wide_df:
            target.append_once(wide_df, "order_detail_id")
        grouped_by_day = target.read("order_detail_id").groupBy("dt")
        return materialize(
            grouped_by_day.agg(
                count("*").alias("lines"),
                countDistinct("order_id").alias("orders"),
                total("final_detail_amount").alias("amount"),
                expr("coalesce(sum(length(sku_name)), 0) AS sku_name_chars"),
            )
        )


def first_order_users(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the buyer status table from the full order history, replacing the old table atomically.

    One row per user referenced by any order version, with that user's earliest order.
    """
    status_table = BuyerStatus(spark, resolve_warehouse(spark, warehouse))
    status_table.rebuild(read_table(spark, data_dir, "order_info"))
    return status_table.read().drop("known_since")


def first_order_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cut: date | str = REPORT_DAY,
) -> DataFrame:
    """Flag first orders in the incremental load received on or after ``cut``, and add new buyers to the status table.

    One row per order in the load. A ``known_user``, one who ordered before the cutoff, is never flagged;
    a new buyer is flagged on their earliest order in the load.
    """
    orders = materialize(
        records.dated_orders(spark, data_dir).select(
            "id", "user_id", "create_time", "received_at"
        )
    )
    is_before_cutoff = col("received_at") < midnight(cut)
    status_table = BuyerStatus(spark, resolve_warehouse(spark, warehouse))
    if status_table.is_new():
        status_table.rebuild(orders.where(is_before_cutoff))
    return status_table.add_load(orders.where(~is_before_cutoff), cut)


def order_amount_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's paid amount across all its lines, regardless of their timestamps.

    Lines get a pro rata share truncated to whole units. The line that completes the order's original total,
    marked ``is_closing``, gets the remainder. Orders whose lines do not sum to that total are not corrected.
    """
    allocated_lines = records.lines_with_paid_amount(spark, data_dir)
    return allocated_lines.select(
        "order_detail_id", "order_id", "line_value", "is_closing", "final_detail_amount"
    )


def order_amount_split_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate like ``order_amount_split``, but to the cent, for accounting that needs pro rata shares."""
    return records.lines_with_paid_amount(spark, data_dir, cent_share).select(
        "order_detail_id", "order_id", "final_detail_amount"
    )


def order_daily_index(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest version of each order into a table partitioned by creation date.

    Updates apply to orders of any age, and move the order to another partition if its creation date
    changes. Versions without a creation time are ignored.
    """
    return OrderIndexJob(spark, warehouse).run(data_dir).read()


def order_line_json_publish(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish order lines as JSON messages keyed by order, and read them back as a consumer does.

    Ids, amounts, nulls and strings round-trip exactly; timestamps are truncated to seconds.
    """
    lines = read_table(spark, data_dir, "order_detail")
    fields = [name for name in lines.columns if name != "received_at"]
    outbox = Topic(
        spark,
        f"{resolve_warehouse(spark, warehouse)}/outbox/order_detail",
        "key string, value string",
    )
    outbox.publish(
        to_messages(lines.distinct(), "order_id", fields), Arrivals.of(lines)
    )
    received = from_messages(
        outbox.read().select("key", "value"),
        f"seq bigint, {SOURCE_TABLES['order_detail']}",
    )
    return received.select("seq", col("key").alias("msg_key"), *fields[1:])


def stream_order_window_join(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Join orders and lines by arrival time in 20-second windows that slide every 8 seconds.

    Messages up to 12 seconds apart always share a window, and any version can match. One row per pair,
    from the first window that contains both sides.
    """
    return WindowJoinJob(spark, warehouse).run(data_dir).read()


def stream_order_split_expiry(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Allocate paid amounts as lines arrive, using running totals that expire after 600 seconds of inactivity.

    One row per line with a matching order. ``expired`` marks lines whose order's state had expired when
    they were processed.
    """
    return ArrivalSplitJob(spark, warehouse).run(data_dir).read()


def stream_first_order_by_arrival(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Flag first orders as they arrive, without retracting earlier flags.

    One row per order. If ``is_earliest`` differs from the flag, a late-arriving order has invalidated the flag.
    """
    return FirstArrivalJob(spark, warehouse).run(data_dir).read()


def stream_order_lookup_at_arrival(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Enrich each order with user and province attributes as of its arrival time.

    One row per order. Later changes are not applied, and ``user_known`` is false if the order arrived
    before its user record.
    """
    return OrderAtArrivalJob(spark, warehouse).run(data_dir).read()


def stream_unpaid_order_alerts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Raise an alert for each order that is neither paid nor cancelled by its payment deadline.

    One row per overdue order. ``outcome`` tracks its later status: 'open', 'paid_late' or 'cancelled_late'.
    """
    return UnpaidAlertJob(spark, warehouse).run(data_dir).read()


def _enrich_orders(
    job: OrderEnricher, data_dir: str, as_of: date | str
) -> OrderEnricher:
    load_dimensions(data_dir, job.provinces, UserJob(job.spark, job.warehouse, as_of))
    return job.run(data_dir)


def _enrich_lines(job: LineEnricher, data_dir: str) -> LineEnricher:
    job.articles.load_names(data_dir).load(data_dir)
    return job.run(data_dir)
