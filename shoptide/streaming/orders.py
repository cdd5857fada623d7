"""Streaming jobs for orders: enrichment and the daily order index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptide.functions.times import format_utc_time, utc_date
from shoptide.operators.first_orders import buyer_status, flag_first_orders
from shoptide.operators.key_sets import KeySet
from shoptide.operators.versions import latest_per_key
from shoptide.schemas import (
    MONEY_TYPE,
    POSITION_COLUMNS,
    SOURCE_TABLES,
    get_column_names,
    with_position,
)
from shoptide.session import together
from shoptide.sources.keyed import KeyedTable
from shoptide.sources.topics import Arrivals, Quarantine, Topic
from shoptide.streaming.buyers import BuyerStatus
from shoptide.streaming.dimensions import ProvinceJob, UserJob
from shoptide.streaming.job import MAX_PRINTED_ROWS, Batch, StreamJob
from shoptide.streaming.upserts import keep_latest

ENRICHED_ORDER_SCHEMA = (
    f"{SOURCE_TABLES['order_info']}, create_date date, create_hour string, if_first_order string, "
    "province_name string, province_area_code string, province_iso_code string, "
    "user_age_group string, user_gender string"
)


def enriched_orders(spark: SparkSession, warehouse: str) -> Topic:
    """Return the output topic of ``OrderEnricher``."""
    return Topic(
        spark, f"{warehouse}/dwd/order_info", f"revision int, {ENRICHED_ORDER_SCHEMA}"
    )


class OrderEnricher(StreamJob):
    """Enrich each order message with date, hour, first-order flag, province and user attributes, and publish it.

    Each batch joins against the latest dimensions, and messages with a null ``create_time`` are
    quarantined. When a late order turns out to be a user's first, messages with a stale flag are
    republished with a higher ``revision``. With ``echo``, each batch's first rows are printed.
    """

    name = "enrich-orders"
    inputs = ("order_info",)

    def __init__(
        self, spark: SparkSession, warehouse: str | None = None, echo: bool = False
    ):
        super().__init__(spark, warehouse)
        self.users = UserJob(spark, self.warehouse)
        self.provinces = ProvinceJob(spark, self.warehouse)
        self.status = BuyerStatus(spark, self.warehouse)
        self.published = enriched_orders(spark, self.warehouse)
        self.quarantine = Quarantine(spark, self.warehouse, self.name)
        # Index of arrival times per order, used to locate messages whose first-order flag needs correcting.
        arrival_schema = "id bigint, received_at timestamp"
        self._arrivals = KeyedTable(
            spark,
            f"{self.warehouse}/state/{self.name}",
            arrival_schema,
            ["id", "received_at"],
        )
        self._echo = echo

    def process(self, batch: Batch) -> None:
        messages = batch.cache(with_position(batch.rows).distinct())
        arrivals = Arrivals.of(messages)
        orders = messages.where("create_time IS NOT NULL")
        old_status = batch.stored(self.status, orders.select("user_id"))
        new_status = batch.cache(buyer_status(orders, old_status))
        enriched = self._enrich(
            self.published.unseen(orders, arrivals), new_status, orders
        )
        if self._echo:
            enriched.show(MAX_PRINTED_ROWS, truncate=False)
        together(
            self.spark,
            lambda: self.published.append(enriched, arrivals),
            lambda: self._correct_flags(old_status, new_status),
            lambda: self._arrivals.upsert(
                orders.select(*self._arrivals.columns).distinct()
            ),
            lambda: self.quarantine.reject(
                messages.where("create_time IS NULL"), "'no_create_time'"
            ),
        )
        self.status.replace(old_status, new_status)

    def read(self) -> DataFrame:
        messages = self.published.read()
        corrected = latest_per_key(
            messages.where("revision > 0"), POSITION_COLUMNS, ["revision"]
        )
        uncorrected = messages.join(
            corrected.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_anti"
        )
        return uncorrected.unionByName(corrected).select(
            "seq", *get_column_names(ENRICHED_ORDER_SCHEMA)
        )

    def _enrich(
        self, orders: DataFrame, status: DataFrame, keys: DataFrame
    ) -> DataFrame:
        province_exprs = (
            "name AS province_name",
            "area_code AS province_area_code",
            "iso_code AS province_iso_code",
        )
        user_exprs = ("age_group AS user_age_group", "gender_name AS user_gender")
        orders = flag_first_orders(orders, status)
        orders = self.users.enrich(orders, "user_id", *user_exprs, keys=keys)
        orders = self.provinces.enrich(
            orders, "province_id", *province_exprs, keys=keys
        )
        time_columns = {
            "create_date": utc_date("create_time"),
            "create_hour": format_utc_time("create_time"),
        }
        return orders.withColumns({**time_columns, "revision": lit(0)})

    def _correct_flags(self, old_status: DataFrame, new_status: DataFrame) -> None:
        """Republish messages whose first-order flag is stale after a status change, reading only affected messages."""
        if self.status.is_new():
            return
        old_first_orders = old_status.selectExpr(
            "user_id", "first_order_id AS former_id"
        )
        changed_status = new_status.join(old_first_orders, "user_id").where(
            "first_order_id <> former_id"
        )
        affected_keys = KeySet(
            changed_status.selectExpr("explode(array(first_order_id, former_id)) AS id")
        )
        arrivals = Arrivals.of(self._arrivals.matching(affected_keys))
        if arrivals is None:
            return
        published = affected_keys.pick(self.published.during(arrivals)).join(
            changed_status, "user_id", "left_semi"
        )
        latest = latest_per_key(
            published, POSITION_COLUMNS, ["revision"]
        ).withColumnRenamed("if_first_order", "was")
        corrections = flag_first_orders(latest, changed_status).where(
            "if_first_order <> was"
        )
        self.published.append(
            corrections.withColumn("revision", col("revision") + 1), arrivals
        )


class OrderIndexJob(StreamJob):
    """Maintain the latest version of each order, partitioned by that version's creation date."""

    name = "index-orders"
    inputs = ("order_info",)

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        schema = (
            f"id bigint, dt date, order_status string, user_id bigint, province_id bigint, final_total_amount {MONEY_TYPE}, "
            "create_time timestamp, operate_time timestamp, seq bigint"
        )
        self.index = KeyedTable(
            spark, f"{self.warehouse}/dwd/order_index", schema, ["dt", "id"], ["dt"]
        )
        # The same rows keyed by id only, so that an order lookup does not scan every date partition.
        self._latest = KeyedTable(
            spark, f"{self.warehouse}/state/{self.name}", schema, ["id"]
        )

    def process(self, batch: Batch) -> None:
        versions = batch.rows.where("create_time IS NOT NULL").withColumn(
            "dt", utc_date("create_time")
        )
        keep_latest(
            self._latest, versions.select(*self.index.columns), ["id"], batch=batch
        ).mirror(self.index)

    def read(self) -> DataFrame:
        return self.index.read().drop("seq")
