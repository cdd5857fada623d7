"""Sync the document store from the object change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shoptide.functions.json_fields import string_at, get_integer_literal
from shoptide.operators.changes import classify_changes, get_routed_images
from shoptide.schemas import OBJECT_FEED, with_position
from shoptide.sources.documents import DocumentStore
from shoptide.streaming.job import Batch, StreamJob
from shoptide.streaming.upserts import keep_latest


class DocumentJob(StreamJob):
    """Upsert each inserted, updated or reloaded row as a document, using its table name as the index.

    The latest version of an ID fully replaces earlier ones. Deletes are ignored, as are rows whose ID
    is neither a non-empty string nor an integer.
    """

    name = "store-documents"
    inputs = ("change_feed_object",)

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        super().__init__(spark, warehouse)
        self.store = DocumentStore(spark, self.warehouse)

    def process(self, batch: Batch) -> None:
        row_images = get_routed_images(
            classify_changes(with_position(batch.rows, OBJECT_FEED))
        )
        doc_id = coalesce(string_at("doc", "$.id"), get_integer_literal("doc", "$.id"))
        documents = row_images.withColumns(
            {"index_name": col("source_table"), "doc_id": doc_id}
        ).where("doc_id <> ''")
        keep_latest(
            self.store, batch.cache(self.store.as_rows(documents)), self.store.key
        ).apply()

    def read(self) -> DataFrame:
        return self.store.read()
