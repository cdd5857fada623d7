"""Replay repaired versions of quarantined messages into their target topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from shoptide.functions.json_fields import with_parsed_body
from shoptide.operators.changes import classify_changes, build_router_output
from shoptide.operators.joins import lookup_join
from shoptide.operators.logs import route_logs
from shoptide.operators.versions import first_per_key
from shoptide.schemas import FEED_ORIGINS, with_position
from shoptide.session import cached, materialize
from shoptide.sources.keyed import KeyedTable
from shoptide.sources.topics import Arrivals
from shoptide.streaming.collector import LogCollector
from shoptide.streaming.routing import ChangeRouter


class QuarantineReplay:
    """Replay repairs for the malformed messages of one raw ``source`` quarantined in ``quarantine_warehouse``.

    Each repair is routed to the topics in ``warehouse`` with the original's ``seq`` and arrival time, so
    it cannot overwrite a later version of the row. The selected repair is persisted first, then
    published, and finally the original is released from quarantine. Each step is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        quarantine_warehouse: str,
        warehouse: str,
    ):
        schema = "source_seq bigint, seq bigint, received_at timestamp, body string, is_released boolean"
        self._chosen = KeyedTable(
            spark,
            f"{quarantine_warehouse}/state/replay/{source}",
            schema,
            ["source_seq"],
        )
        self._origin = FEED_ORIGINS.get(source)
        if self._origin is None:
            self._topics = LogCollector(spark, warehouse).topics
            self._broken = (
                LogCollector(spark, quarantine_warehouse)
                .topics.read()
                .where("topic = 'rejected'")
            )
        else:
            self._topics = ChangeRouter(spark, warehouse).topics
            rejected = ChangeRouter(spark, quarantine_warehouse).quarantine.read()
            self._broken = rejected.where(
                f"reason = 'bad_json' AND origin = {self._origin}"
            )

    def held(self) -> DataFrame:
        """Return the malformed messages that are still quarantined."""
        released = (
            self._chosen.read().where("is_released").selectExpr("source_seq AS seq")
        )
        return self._broken.join(released, "seq", "left_anti")

    def routed(self) -> DataFrame:
        """Return all routed messages from this source, both original and replayed."""
        return self._topics.read().where(
            "topic <> 'rejected'"
            if self._origin is None
            else f"origin = {self._origin}"
        )

    def apply(self, repairs: DataFrame) -> DataFrame:
        """Replay the first valid repair for each malformed message that has not been repaired yet.

        Returns each repair's ``seq`` and ``source_seq`` with three flags: ``is_sound`` (its body parses),
        ``was_broken`` (the original was malformed) and ``is_chosen`` (it was selected for replay).
        """
        validated = with_parsed_body(repairs.distinct()).withColumn(
            "is_sound", isnotnull("doc")
        )
        originals = self._broken.selectExpr("seq AS source_seq", "received_at")
        repairs = materialize(
            lookup_join(validated.drop("doc", "received_at"), originals, "source_seq")
        )
        valid_repairs = repairs.where(
            "is_sound AND received_at IS NOT NULL"
        ).withColumn("is_released", lit(False))
        new_repairs = lookup_join(
            valid_repairs,
            self._chosen.covering(valid_repairs.select("source_seq")),
            "source_seq",
            "left_anti",
        )
        self._chosen.upsert(first_per_key(new_repairs, ["source_seq"]))
        with cached(self._chosen.where(~col("is_released"))) as pending:
            messages = pending.selectExpr("source_seq AS seq", "received_at", "body")
            self._topics.publish(self._route(messages), Arrivals.of(messages))
            self._chosen.upsert(
                pending.withColumns({"is_released": lit(True), "body": lit(None)})
            )
        selected_repairs = self._chosen.read().selectExpr(
            "source_seq", "seq AS chosen_seq"
        )
        return lookup_join(repairs, selected_repairs, "source_seq").selectExpr(
            "seq",
            "source_seq",
            "is_sound",
            "received_at IS NOT NULL AS was_broken",
            "seq <=> chosen_seq AS is_chosen",
        )

    def _route(self, messages: DataFrame) -> DataFrame:
        if self._origin is None:
            # Use pos 1 because the rejected original already has pos 0 in the same topic set.
            return route_logs(messages).withColumn("pos", lit(1))
        return build_router_output(
            classify_changes(with_position(messages, self._origin))
        ).where("topic IS NOT NULL")
