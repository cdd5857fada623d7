"""Schemaless JSON document store, keyed by index name and document ID."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, variant_get

from shoptide.functions.json_fields import BODY_PATH, as_json, with_parsed_body
from shoptide.operators.key_sets import KeySet
from shoptide.sources.keyed import KeyedTable


class DocumentStore(KeyedTable):
    """Documents keyed by ``index_name`` and ``doc_id``. Indexes are created implicitly on first write."""

    def __init__(self, spark: SparkSession, warehouse: str):
        schema = "index_name string, doc_id string, seq bigint, field_count int, document string"
        super().__init__(
            spark, f"{warehouse}/dwd/document", schema, ["index_name", "doc_id"]
        )

    def as_rows(self, documents_df: DataFrame) -> DataFrame:
        """Convert ``index_name``, ``doc_id``, ``seq`` and the parsed ``doc`` object to the table schema."""
        field_count = expr("size(cast(doc AS map<string, variant>)) AS field_count")
        return documents_df.select(
            *self.key, "seq", field_count, as_json("doc").alias("document")
        )

    def put(self, index_name: str, doc_id: str | int, document: str | Mapping) -> None:
        """Insert or fully replace one document, given as a JSON object string or a mapping.

        The existing ``seq`` is preserved, so only later changes from the feed overwrite the document.
        """
        body = (
            document
            if isinstance(document, str)
            else json.dumps(dict(document), allow_nan=False)
        )
        key_df = self._key(index_name, doc_id)
        parsed_df = with_parsed_body(key_df.withColumn("body", lit(body))).where(
            "doc IS NOT NULL"
        )
        if parsed_df.isEmpty():
            raise ValueError("a document must be one well-formed JSON object")
        with_seq_df = parsed_df.join(
            self.matching(KeySet(key_df)).select(*self.key, "seq"), self.key, "left"
        )
        self.upsert(
            self.as_rows(
                with_seq_df.withColumn("doc", variant_get("doc", BODY_PATH, "variant"))
            )
        )

    def get(self, index_name: str, doc_id: str | int) -> str | None:
        """Return the document as a JSON string, or None if it does not exist."""
        row = self.matching(KeySet(self._key(index_name, doc_id))).first()
        return row and row.document

    def _key(self, index_name: str, doc_id: str | int) -> DataFrame:
        return self.spark.sql(
            "SELECT :name AS index_name, :id AS doc_id",
            {"name": index_name, "id": str(doc_id)},
        )
