"""Maintain the buyer status table and flag first orders as they arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shoptide.functions.times import interval_start, midnight
from shoptide.operators.first_orders import BUYER_STATUS, buyer_status
from shoptide.operators.joins import lookup_join
from shoptide.sources.keyed import KeyedTable
from shoptide.streaming.job import Batch, StreamJob
from shoptide.streaming.upserts import keep_first


class BuyerStatus(KeyedTable):
    """Table of users who have placed an order, with each user's first order."""

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(
            spark, f"{warehouse}/dwd/buyer_status", BUYER_STATUS, ["user_id"]
        )

    def rebuild(self, orders: DataFrame) -> None:
        """Overwrite the table with the buyer status computed from ``orders``."""
        self.overwrite(buyer_status(orders))

    def add_load(self, orders: DataFrame, since: date | str) -> DataFrame:
        """Upsert new buyers from the ``orders`` that arrived on or after ``since``, and return first-order flags.

        Only buyers seen before ``since`` count as known, so a rerun returns the same flags.
        """
        user_ids = orders.select("user_id")
        is_known = col("known_since") < midnight(since)
        self.upsert(buyer_status(orders, self.matching(user_ids)).where(~is_known))
        status = self.covering(user_ids).select(
            "user_id", "first_order_id", is_known.alias("known")
        )
        return lookup_join(orders, status, "user_id").selectExpr(
            "id",
            "user_id",
            "coalesce(known, false) AS known_user",
            "if(id = first_order_id AND NOT known, '1', '0') AS if_first_order",
        )


class FirstArrivalJob(StreamJob):
    """Flag first orders on arrival without retractions, and also track each buyer's earliest-created order.

    The flagged order is the earliest one in the first arrival-time interval in which the buyer has orders.
    An order from a later interval never replaces it, even if it was created earlier.
    """

    name = "first-arrivals"
    inputs = ("order_info",)
    used_columns = {
        "order_info": ("id", "user_id", "seq", "received_at", "create_time")
    }

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        interval_seconds: int = 3,
    ):
        super().__init__(spark, warehouse)
        order_schema = "id bigint, user_id bigint, seq bigint, received_at timestamp, create_time timestamp"
        buyer_schema = (
            "user_id bigint, flagged struct<arrived timestamp, create_time timestamp, id bigint>, "
            "earliest struct<create_time timestamp, id bigint>"
        )
        self.orders = KeyedTable(
            spark,
            f"{self.warehouse}/state/{self.name}/orders",
            order_schema,
            ["id", "user_id"],
        )
        self.buyers = KeyedTable(
            spark,
            f"{self.warehouse}/state/{self.name}/buyers",
            buyer_schema,
            ["user_id"],
        )
        self._arrived = interval_start("received_at", interval_seconds).alias("arrived")

    def process(self, batch: Batch) -> None:
        upsert = keep_first(
            self.orders, batch.rows.select(*self.orders.columns), ["id"], batch=batch
        )
        # A replaced version may have been its buyer's flagged order, so recompute those buyers from scratch.
        stale_user_ids = upsert.old.select("user_id").dropna().distinct()
        existing = batch.stored(
            self.buyers, upsert.new.select("user_id").union(stale_user_ids)
        )
        remaining_orders = self.orders.matching(stale_user_ids).join(
            upsert.old.select("id"), "id", "left_anti"
        )
        valid_state = existing.join(stale_user_ids, "user_id", "left_anti")
        candidates = valid_state.unionByName(
            self._claims(remaining_orders.unionByName(upsert.new))
        )
        merged = candidates.groupBy("user_id").agg(
            F.min("flagged").alias("flagged"), F.min("earliest").alias("earliest")
        )
        self.buyers.replace(existing, merged)
        upsert.apply()

    def read(self) -> DataFrame:
        orders = lookup_join(
            self.orders.read().where("create_time IS NOT NULL"),
            self.buyers.read(),
            "user_id",
        )
        return orders.selectExpr(
            "id",
            "user_id",
            "if(id = flagged.id, '1', '0') AS if_first_order",
            "id <=> earliest.id AS is_earliest",
        )

    def _claims(self, orders: DataFrame) -> DataFrame:
        return orders.dropna(subset=["user_id", "create_time"]).select(
            "user_id",
            struct(self._arrived, "create_time", "id").alias("flagged"),
            struct("create_time", "id").alias("earliest"),
        )
