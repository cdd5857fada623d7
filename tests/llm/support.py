"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptide.llm.queries import END_ID, TOKENIZER_FILE
from shoptide.llm.tokenizer import Vocabulary
from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\u00a0b\u2028c\x1fd\x00e",
    "É é 😀 中文 İ ß",
    "\n\nx\r\n\nx\r\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "base block bucket cells component_id copies count digest document epoch fingerprint identity ids kept label"
    " length n_shingles node number offset origin payload piece pool row score size span spans start stays target"
    " ticket tile vector weight"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words, with forty words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeinorstlé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    separators = (
        ".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " "
        for position in range(1, num_words + 1)
    )
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and extra columns that conflict with internal names."""
    return with_conflicting_columns(
        frame(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        )
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit("other")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in rows.columns
        }
    )


def records_of(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def read_sample_table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def vocabulary(name: str = TOKENIZER_FILE) -> Vocabulary:
    return Vocabulary.named(name, END_ID)


def reference_component_labels(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
