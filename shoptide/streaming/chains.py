"""End-to-end pipelines from raw messages to output tables. Each job has its own checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators.changes import parse_typed_rows
from shoptide.operators.dashboard import hourly_report
from shoptide.operators.logs import parse_logs
from shoptide.schemas import RAW_LOG, with_position
from shoptide.session import resolve_warehouse
from shoptide.streaming.activity import FirstLaunchJob
from shoptide.streaming.collector import LogCollector
from shoptide.streaming.dimensions import ArticleJob, ProvinceJob, UserJob
from shoptide.streaming.job import StreamJob, finish
from shoptide.streaming.lines import LineEnricher
from shoptide.streaming.order_joins import WideOrderJob
from shoptide.streaming.orders import OrderEnricher
from shoptide.streaming.routing import CHANGE_FEEDS, ChangeRouter


class Chain(ABC):
    """A pipeline of jobs grouped into ``stages``; each job depends only on jobs in earlier stages."""

    name: str
    stages: list[list[StreamJob]]

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        self.spark = spark
        self.warehouse = resolve_warehouse(spark, warehouse)

    @abstractmethod
    def open(
        self, job: StreamJob, source: str, files_per_batch: int | None
    ) -> list[DataFrame]:
        """Return the input streams for one of the pipeline's jobs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the pipeline's final output."""

    def run(
        self,
        source: str,
        checkpoint: str | None = None,
        files_per_batch: int | None = None,
    ) -> Self:
        """Process all available input stage by stage and stop, so every lookup sees fully loaded dimensions."""
        for stage in self.stages:
            with ExitStack() as exit_stack:
                finish(
                    *(
                        self._start(
                            job, exit_stack, source, checkpoint, files_per_batch, None
                        )
                        for job in stage
                    )
                )
        return self

    @contextmanager
    def live(
        self,
        source: str,
        trigger_interval: str,
        checkpoint: str | None = None,
        files_per_batch: int | None = None,
    ) -> Iterator[list[StreamingQuery]]:
        """Run all jobs concurrently for the duration of a ``with`` block, yielding their queries in stage order.

        Each stage starts after the previous one finishes its first batch, so the first orders are not
        joined to empty dimensions. After that, each job sees whatever the others have written so far.
        """
        queries: list[StreamingQuery] = []
        with ExitStack() as exit_stack:
            for stage in self.stages:
                stage_queries = [
                    self._start(
                        job,
                        exit_stack,
                        source,
                        checkpoint,
                        files_per_batch,
                        trigger_interval,
                    )
                    for job in stage
                ]
                for query in stage_queries:
                    _await_first_trigger(query)
                queries += stage_queries
            yield queries

    def _start(
        self,
        job: StreamJob,
        exit_stack: ExitStack,
        source: str,
        checkpoint: str | None,
        files_per_batch: int | None,
        trigger_interval: str | None,
    ) -> StreamingQuery:
        # A job reads different streams in a pipeline than standalone, so the two must not share a checkpoint.
        checkpoint_root = checkpoint or f"{self.warehouse}/positions/{self.name}"
        query = job.start(
            *self.open(job, source, files_per_batch),
            checkpoint=f"{checkpoint_root}/{job.name}",
            every=trigger_interval,
        )
        exit_stack.callback(query.stop)
        return query


class LogChain(Chain):
    """Ingest raw app logs and deduplicate launches by device and date."""

    name = "log-chain"

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        self.collector = LogCollector(spark, self.warehouse)
        self.launches = FirstLaunchJob(spark, self.warehouse)
        self.stages = [[self.collector], [self.launches]]

    def open(
        self, job: StreamJob, source: str, files_per_batch: int | None
    ) -> list[DataFrame]:
        if job is self.collector:
            return job.open(source, files_per_batch)
        logs = self.collector.topics.subscribe("start", files_per_batch).drop("origin")
        return [parse_logs(with_position(logs, RAW_LOG))]

    def read(self) -> DataFrame:
        """Return active devices by date and hour, computed from the stored first launches."""
        return hourly_report(self.launches.read())


class OrderChain(Chain):
    """Route raw CDC events, update the dimensions, enrich orders and lines, and maintain the wide table.

    Each job reads its source table's typed history followed by the table's routed topic. If a JDBC
    ``url`` and its connection ``properties`` are given, the wide table is synced to that database's ``table``.
    """

    name = "order-chain"

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str | None = None,
        as_of: date | str | None = None,
        feeds: Sequence[str] = CHANGE_FEEDS,
        url: str | None = None,
        table: str = "order_wide",
        properties: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, warehouse)
        self.router = ChangeRouter(spark, self.warehouse, feeds)
        self.wide = WideOrderJob(spark, self.warehouse, url, table, properties)
        sku_job = ArticleJob(spark, self.warehouse)
        order_dim_jobs = [
            ProvinceJob(spark, self.warehouse),
            UserJob(spark, self.warehouse, as_of),
        ]
        self.stages = [
            [self.router],
            [*order_dim_jobs, sku_job.brands, sku_job.categories, sku_job.products],
            [sku_job],
            [OrderEnricher(spark, self.warehouse), LineEnricher(spark, self.warehouse)],
            [self.wide],
        ]

    def open(
        self, job: StreamJob, source: str, files_per_batch: int | None
    ) -> list[DataFrame]:
        if job is self.router:
            return job.open(source, files_per_batch)
        if job is self.wide:
            return job.open(self.warehouse, files_per_batch)
        (table,), (history,) = job.inputs, job.open(source, files_per_batch)
        routed = self.router.topics.subscribe(f"ods_{table}", files_per_batch)
        return [with_position(history).unionByName(parse_typed_rows(routed, table))]

    def read(self) -> DataFrame:
        """Return the wide order table."""
        return self.wide.read()


def _await_first_trigger(query: StreamingQuery) -> None:
    """Block until the query completes a batch or becomes idle; raise its exception if it fails first."""
    while query.lastProgress is None and not query.status["message"].startswith(
        "Waiting"
    ):
        if query.awaitTermination(0.1):
            return
