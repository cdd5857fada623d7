"""Alerts on orders that miss their payment deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, when

from shoptide.frames import union_all
from shoptide.functions.times import timestamp_literal
from shoptide.schemas import MONEY_TYPE
from shoptide.session import together
from shoptide.sources.keyed import KeyedTable
from shoptide.streaming.job import Batch, StreamJob


class UnpaidAlertJob(StreamJob):
    """Raise an alert for each order that is neither paid nor cancelled by its payment deadline.

    Deadlines are compared with a watermark, the latest arrival time seen so far, and are persisted across
    restarts. An alert is retracted if a late message shows that the order was settled in time.
    """

    name = "unpaid-alerts"
    inputs = ("order_info",)

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        order_schema = f"id bigint, user_id bigint, expire_time timestamp, final_total_amount {MONEY_TYPE}"
        state_schema = f"{order_schema}, seq bigint, settled_at timestamp, paid boolean, cancelled boolean"
        self.alerts = KeyedTable(
            spark,
            f"{self.warehouse}/ads/unpaid_alert",
            f"{order_schema}, outcome string",
            ["id"],
        )
        self.orders = KeyedTable(
            spark, f"{self.warehouse}/state/{self.name}/orders", state_schema, ["id"]
        )
        self.clock = KeyedTable(
            spark,
            f"{self.warehouse}/state/{self.name}/clock",
            "micros bigint",
            ["micros"],
        )

    def process(self, batch: Batch) -> None:
        prev_watermark, watermark = self._advance(batch.rows)
        existing = batch.stored(self.orders, batch.rows.select("id"))
        merged = batch.cache(
            _merge_payment_state(existing.unionByName(_to_payment_state(batch.rows)))
        )
        candidates = merged
        if prev_watermark is not None:
            expired = self.orders.where(
                col("expire_time").between(
                    timestamp_literal(prev_watermark), timestamp_literal(watermark)
                )
            )
            candidates = merged.unionByName(
                expired.join(merged.select("id"), "id", "left_anti")
            )
        overdue = candidates.where(col("expire_time") < timestamp_literal(watermark))
        unsettled = overdue.where("settled_at IS NULL OR settled_at > expire_time")
        outcome = (
            when(col("paid"), "paid_late")
            .when(col("cancelled"), "cancelled_late")
            .otherwise("open")
        )
        self.alerts.replace(
            self.alerts.matching(candidates.select("id")),
            unsettled.withColumn("outcome", outcome),
        )
        together(
            self.spark,
            lambda: self.orders.replace(existing, merged),
            lambda: self.clock.overwrite(
                self.spark.sql("SELECT bigint(:now) AS micros", {"now": watermark})
            ),
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _advance(self, messages: DataFrame) -> tuple[int | None, int | None]:
        """Return the watermark before and after ``messages``, in epoch microseconds."""
        timestamps = union_all(
            [
                self.clock.read(),
                messages.selectExpr("unix_micros(received_at) AS arrival"),
            ]
        )
        return tuple(
            timestamps.selectExpr(
                "max(micros)", "max(coalesce(micros, arrival))"
            ).first()
        )


def _to_payment_state(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "id",
        "user_id",
        "expire_time",
        "final_total_amount",
        "seq",
        "if(order_status IN ('paid', 'cancelled'), operate_time, NULL) AS settled_at",
        "order_status <=> 'paid' AS paid",
        "order_status <=> 'cancelled' AS cancelled",
    )


def _merge_payment_state(states: DataFrame) -> DataFrame:
    """Merge payment states into one row per order. Duplicates and row order do not affect the result."""
    return states.groupBy("id").agg(
        *(
            min_by(name, "seq").alias(name)
            for name in ("user_id", "expire_time", "final_total_amount")
        ),
        *(F.min(name).alias(name) for name in ("seq", "settled_at")),
        *(bool_or(name).alias(name) for name in ("paid", "cancelled")),
    )
