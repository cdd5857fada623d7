"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Its result is
written to Parquet and read back, so losing an executor only recomputes part of one stage.
All stages except the last preserve the input columns. Handling of nulls, empty text and duplicate rows
is documented on the operator that each stage calls. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptide.llm.line_rules import clean_documents
from shoptide.llm.mixing import cycling_weights, plan_mix
from shoptide.llm.pii import train_span_classifier
from shoptide.llm.queries import SOURCE_WEIGHTS, packed_pieces
from shoptide.llm.tables import read_corpus_table
from shoptide.llm.text_dedup import drop_near_duplicates
from shoptide.session import configure, resolve_warehouse


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove navigation, boilerplate and junk lines; drop documents that are empty, repetitive or heavily filtered."""
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Documents with no words are always kept."""
    configure(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null."""
    return train_span_classifier(docs).mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample to source weights that cycle through 1, 2, 3. Upsampled rows keep their ``doc_id``."""
    configure(spark)
    return plan_mix(docs, cycling_weights(*SOURCE_WEIGHTS)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Return one row per document chunk."""
    return packed_pieces(spark, sf_dir, docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``output_dir`` or shared scratch space."""
    base_dir = resolve_warehouse(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
