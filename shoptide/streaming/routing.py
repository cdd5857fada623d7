"""Route change data capture (CDC) records to one topic per source table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from shoptide.frames import union_all
from shoptide.operators.changes import classify_changes, build_router_output
from shoptide.schemas import FEED_ORIGINS, POSITION_COLUMNS, with_position
from shoptide.session import together
from shoptide.sources.inputs import read_table
from shoptide.sources.keyed import KeyedTable
from shoptide.sources.topics import Arrivals, Quarantine, TopicSet
from shoptide.streaming.job import Batch, StreamJob

CHANGE_FEEDS = ("change_feed_object", "change_feed_array")


class ChangeRouter(StreamJob):
    """Route row images from one or both CDC feeds to ``ods_<table>`` topics.

    Inserts, updates and reloads are routed from the object feed, and only inserts from the array feed.
    New tables get a topic automatically. Malformed payloads are quarantined, along with a copy of each
    routed row that the typed streams will skip because its key is missing. One router per feed can run
    concurrently against the same warehouse.
    """

    name = "route-changes"
    inputs = CHANGE_FEEDS

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        feeds: Sequence[str] = CHANGE_FEEDS,
    ):
        if not feeds or not set(feeds) <= set(CHANGE_FEEDS):
            raise ValueError(f"expected one or both of {CHANGE_FEEDS}, got {feeds}")
        super().__init__(spark, warehouse)
        self.topics = TopicSet(
            spark,
            f"{self.warehouse}/ods/changes",
            "op string, row_id string, payload string",
        )
        self.quarantine = Quarantine(spark, self.warehouse, ChangeRouter.name)
        self.inputs = tuple(feeds)
        # Each combination of feeds gets its own checkpoint.
        self.name = "+".join([self.name, *feeds])

    def process(self, batch: Batch) -> None:
        feed_dfs = (
            with_position(df, FEED_ORIGINS[feed])
            for feed, df in zip(self.inputs, batch.inputs, strict=True)
        )
        messages = batch.cache(
            build_router_output(classify_changes(union_all(feed_dfs).distinct()))
        )
        arrivals = Arrivals.of(messages)
        rejected = messages.where("reason IS NOT NULL").withColumnRenamed(
            "payload", "body"
        )
        together(
            self.spark,
            lambda: self.topics.publish(messages.where("topic IS NOT NULL"), arrivals),
            lambda: self.quarantine.publish(rejected, Arrivals.of(rejected)),
        )

    def read(self) -> DataFrame:
        return self.topics.read().select(
            *POSITION_COLUMNS, "topic", "op", "row_id", "payload"
        )


class ResumedRouter(ChangeRouter):
    """Resume routing the object feed after ``position``, the last ``seq`` processed by another system.

    Without ``position``, the job starts at the end of the feed. The starting offset is persisted on the
    first run and reused afterwards. The latest offset is persisted after each write, for the next cutover.
    """

    name = "resume-routing"

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        position: int | None = None,
    ):
        super().__init__(spark, warehouse, ["change_feed_object"])
        schema = "feed string, started_after bigint, position bigint"
        self.progress = KeyedTable(
            spark, f"{self.warehouse}/state/routing_position", schema, ["feed"]
        )
        self._position = position

    def open(
        self, source_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        start_seq = (
            self._take_over(source_dir)
            if self.progress.is_new()
            else self.progress.read().first().started_after
        )
        (stream,) = super().open(source_dir, files_per_batch)
        return [stream if start_seq is None else stream.where(col("seq") > start_seq)]

    def process(self, batch: Batch) -> None:
        super().process(batch)
        (max_seq,) = batch.rows.agg(F.max("seq")).first()
        self.progress.overwrite(
            self.progress.read().withColumn(
                "position", greatest("position", lit(max_seq))
            )
        )

    def coverage(self) -> DataFrame:
        """Return each topic's record count and ``seq`` range since the cutover, along with the latest offset."""
        progress = self.progress.read().first()
        routed = self.topics.read().where(col("origin") == FEED_ORIGINS[progress.feed])
        if progress.started_after is not None:
            routed = routed.where(col("seq") > progress.started_after)
        return routed.groupBy("topic").agg(
            count("*").alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            lit(progress.position).cast("bigint").alias("new_position"),
        )

    def _take_over(self, source_dir: str) -> int | None:
        (feed,) = self.inputs
        start_seq = self._position
        if start_seq is None:
            (start_seq,) = (
                read_table(self.spark, source_dir, feed).agg(F.max("seq")).first()
            )
        query = "SELECT :feed AS feed, bigint(:start) AS started_after, bigint(:start) AS position"
        self.progress.overwrite(
            self.spark.sql(query, {"feed": feed, "start": start_seq})
        )
        return start_seq
