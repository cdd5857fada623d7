"""Store, fetch, filter and search documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from shoptide.functions.words import contains_word, highlight
from shoptide.operators.joins import (
    BYTES_PER_FIELD,
    broadcast_if_within_limit,
    lookup_join,
)
from shoptide.operators.key_sets import KeySet
from shoptide.operators.ordered import paginate
from shoptide.session import materialize_with_metrics
from shoptide.sources.inputs import read_table
from shoptide.streaming.documents import DocumentJob


def doc_store_upsert(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the object feed's rows as JSON documents keyed by table and id, and read them back.

    One row per ``index_name`` and ``doc_id``. The latest write replaces the entire document, so fields it
    omits are dropped. The ids 7 and "7" identify the same document.
    """
    return DocumentJob(spark, warehouse).run(data_dir).read()


def doc_lookup(spark: SparkSession, data_dir: str, doc_id: int = 2) -> DataFrame:
    """Fetch one document by its id; the result is empty if there is none."""
    return read_table(spark, data_dir, "documents").where(col("doc_id") == doc_id)


def doc_filter_query(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str = "lang = 'en' AND n_chars BETWEEN 1000 AND 5000",
) -> DataFrame:
    """Return all documents matching ``condition``, a Column or SQL expression, with no row limit."""
    return read_table(spark, data_dir, "documents").where(condition)


def doc_search_page(
    spark: SparkSession,
    data_dir: str,
    word: str = "with",
    condition: Column | str = "lang = 'en'",
    offset: int = 0,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of documents that match ``condition`` and contain ``word`` as a whole word, shortest first.

    ``highlight`` is the full text with matches wrapped in ``<em>`` tags. ``total_hits`` counts hits across all pages.
    """
    if offset < 0 or page_size < 1:
        raise ValueError(
            "the offset must not be negative, and a page must have room for a hit"
        )
    documents = doc_filter_query(spark, data_dir, condition)
    # Scan the text once, then re-read it only for the documents on the requested page.
    matches = documents.where(contains_word("text", word)).select("doc_id", "n_chars")
    hits, (total_hits,) = materialize_with_metrics(matches, "count(*)")
    page = paginate(
        hits.withColumn("unsized", isnull("n_chars")),
        ["unsized", "n_chars", "doc_id"],
        offset,
        page_size,
    )
    page = page.select("doc_id", col("place").cast("int").alias("hit_rank"))
    page = broadcast_if_within_limit(
        page, page_size * len(page.columns) * BYTES_PER_FIELD
    )
    results = lookup_join(
        KeySet(page.select("doc_id")).pick(documents), page, "doc_id", "inner"
    ).select(
        "doc_id",
        "hit_rank",
        "n_chars",
        highlight("text", word).alias("highlight"),
        lit(total_hits).cast("bigint").alias("total_hits"),
    )
    return results.orderBy("hit_rank").limit(page_size)
