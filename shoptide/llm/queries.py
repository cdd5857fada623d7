"""Queries that run each operator on a full corpus table with production settings and return row-level results.

Every query takes a Spark session and the directory containing the tables. Large outputs, such as
token ids or payloads, are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from shoptide.llm.extraction import extract_main_text
from shoptide.llm.line_rules import assess_documents
from shoptide.llm.mixing import cycling_weights, plan_mix
from shoptide.llm.packing import split_into_pieces, pack_pieces
from shoptide.llm.pii import BASE_KINDS, train_span_classifier
from shoptide.llm.quality_model import train_quality_model
from shoptide.llm.tables import read_corpus_table
from shoptide.llm.text_dedup import find_near_duplicates
from shoptide.llm.token_files import read_token_files, write_token_files
from shoptide.llm.tokenizer import Vocabulary
from shoptide.llm.vector_dedup import find_similar_vectors
from shoptide.llm.warc import read_archives, write_archives
from shoptide.session import resolve_warehouse

SOURCE_WEIGHTS = (1, 2, 3)
WINDOW = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
MIN_QUALITY_SCORE = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words (``taken``) each document contributes to a corpus-sized data mix.

    Source weights cycle through 1, 2, 3, and no source is repeated more than three times.
    """
    mix = plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        cycling_weights(*SOURCE_WEIGHTS),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.report().select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as a single line of ``text``, with its length."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, separator=" ").withColumn(
        "n_chars", length("text").cast("bigint")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, documents: DataFrame | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum.

    If provided, ``documents`` overrides the table in ``data_dir``.
    """
    documents = (
        read_corpus_table(spark, data_dir, "documents")
        if documents is None
        else documents
    )
    pieces = split_into_pieces(
        documents, Vocabulary.named(TOKENIZER_FILE, END_ID), WINDOW
    )
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(digests, WINDOW)


def token_file_contents(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Round-trip all documents through token files in ``files`` and return each document's offset and checksum."""
    output_dir = resolve_warehouse(spark, files)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.named(TOKENIZER_FILE, END_ID),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold (``predicted``).

    A fixed quarter of the ids is ``held_out``: their labels are excluded from training, for use in evaluation.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scores = train_quality_model(documents, labels.where(~held_out)).score(documents)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind, a hash of the base spans, and all ``spans`` as text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    spans_df = train_span_classifier(documents).find(documents)
    base_spans = F.filter("spans", lambda span: span.base)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and its number of neighbors with cosine similarity of at least 0.95."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it is ``kept`` after line cleaning."""
    assessed_df = assess_documents(read_corpus_table(spark, data_dir, "documents"))
    return assessed_df.withColumn("failed_rules", array_join("failed_rules", ",")).drop(
        "cleaned"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC archives in ``files`` and return each record's metadata."""
    output_dir = resolve_warehouse(spark, files)
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a 0.75 similarity threshold on five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
