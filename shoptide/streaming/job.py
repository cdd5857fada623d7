"""Common streaming job infrastructure: input streams, micro-batch execution and checkpointing."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from shoptide.frames import union_all
from shoptide.operators.key_sets import KeySet
from shoptide.session import cached, configure, resolve_warehouse
from shoptide.sources.inputs import read_stream
from shoptide.sources.keyed import KeyedTable

_log = logging.getLogger(__name__)

# Maximum number of rows printed per batch when echo is enabled.
MAX_PRINTED_ROWS = 100


class Batch(ExitStack):
    """A micro-batch with one DataFrame per input and an idempotency ``token`` that is stable across replays."""

    def __init__(self, inputs: Sequence[DataFrame], token: str = ""):
        super().__init__()
        self.inputs = list(inputs)
        self.token = token

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame of a single-input job."""
        (df,) = self.inputs
        return df

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the batch ends, for reuse across multiple outputs."""
        return self.enter_context(cached(df))

    def stored(self, table: KeyedTable, keys: DataFrame | KeySet) -> DataFrame:
        """Return the table rows matching ``keys``, cached so that the batch reads them from storage only once."""
        return table.read() if table.is_new() else self.cache(table.matching(keys))


class StreamJob(ABC):
    """Base class for jobs that read the streams named in ``inputs`` and maintain tables under ``warehouse``.

    Spark commits offsets after ``process`` returns and replays interrupted batches, so ``process``
    must be idempotent wherever it fails: write derived tables first, and the state tables used to
    detect new records last. No job assumes that batches arrive in order.
    """

    name: str
    inputs: tuple[str, ...]
    # Columns to select from each input (default: all). Spark cannot prune source columns inside foreachBatch.
    used_columns: dict[str, tuple[str, ...]] = {}

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        self.spark = configure(spark)
        self.warehouse = resolve_warehouse(spark, warehouse)

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def open(
        self, source_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Open the job's input streams from ``source_dir``."""
        return [
            read_stream(self.spark, source_dir, name, files_per_batch).select(
                *self.used_columns.get(name, ["*"])
            )
            for name in self.inputs
        ]

    def start(
        self,
        *streams: DataFrame,
        checkpoint: str | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query with one stream per input, resuming from ``checkpoint``.

        If ``every`` is set to a trigger interval such as '3 seconds', the query runs until stopped.
        Otherwise it processes all available data and terminates.
        """
        multi_input = len(streams) > 1

        def process_batch(df: DataFrame, batch_id: int) -> None:
            inputs = (
                [df.where(isnotnull(name)).select(f"{name}.*") for name in self.inputs]
                if multi_input
                else [df]
            )
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with Batch(inputs, f"{query_id}-{batch_id}") as batch:
                self.process(batch)

        # Union multiple inputs into one query so that their offsets are checkpointed together.
        tagged_streams = (
            df.select(struct("*").alias(name))
            for name, df in zip(self.inputs, streams, strict=True)
        )
        writer = (
            (union_all(tagged_streams) if multi_input else streams[0])
            .writeStream.foreachBatch(process_batch)
            .queryName(f"{self.name} in {self.warehouse}")
            .option(
                "checkpointLocation",
                str(checkpoint or f"{self.warehouse}/positions/{self.name}"),
            )
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def run(
        self,
        source_dir: str,
        checkpoint: str | None = None,
        files_per_batch: int | None = None,
    ) -> Self:
        """Process all available data in ``source_dir``, resuming from ``checkpoint``."""
        finish(
            self.start(*self.open(source_dir, files_per_batch), checkpoint=checkpoint)
        )
        return self


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging each batch and its offset ranges.

    If a query fails, the rest are stopped and its error is raised.
    """
    active_queries = list(queries)
    last_logged_ids = dict.fromkeys(queries, -1)
    try:
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(1):
                    active_queries.remove(query)
                if _log.isEnabledFor(logging.INFO):
                    last_logged_ids[query] = _log_batches(
                        query, after=last_logged_ids[query]
                    )
    finally:
        for query in active_queries:
            query.stop()


def _log_batches(query: StreamingQuery, after: int) -> int:
    """Log batches with an ID greater than ``after`` and return the last logged batch ID."""
    for batch in query.recentProgress:
        if batch.batchId > after and "addBatch" in batch.durationMs:
            offset_ranges = ", ".join(
                f"{source.startOffset} to {source.endOffset}"
                for source in batch.sources
            )
            _log.info(
                "%s: batch %d took %d ms for %s",
                batch.name,
                batch.batchId,
                batch.batchDuration,
                offset_ranges,
            )
            after = batch.batchId
    return after
