"""Test the pipeline end to end on a small corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    records_of,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [(n, generate_prose(n, 100), "big" if n < 40 else None) for n in range(60)]
    # The email address is synthetic.
    rows += [
        (
            60,
            f"Home | Shop | Help\n{generate_prose(60, 97)} Mail ann@example.com.",
            "big",
        ),
        (None, generate_prose(61, 100), "big"),
    ]
    rows += [
        rows[1],
        (62, generate_prose(0, 100) + " One more sentence.", "big"),
        (63, "spam " * 50_000, "big"),
    ]
    rows += [(70 + n, text, "big") for n, text in enumerate(EDGE_CASE_TEXTS)]
    documents_df = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = records_of(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    cleaned, deduplicated, masked, mixed = map(records_of, stage_dfs)
    assert Counter(row["doc_id"] for row in cleaned) == Counter(
        [*range(61), None, 1, 62]
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter([*range(61), None])
    changed_texts = {row["text"] for row in masked} - {
        row["text"] for row in deduplicated
    }
    assert len(masked) == len(deduplicated) and changed_texts == {
        f"{generate_prose(60, 97)} Mail [EMAIL]."
    }
    words_per_source = Counter(
        row["source"] for row in mixed for _ in split_words(row["text"])
    )
    assert (
        abs(words_per_source[None] - 2 * words_per_source["big"]) <= 300
        and 6000 <= words_per_source.total() <= 6200
    )
    assert Counter(chunk["doc_id"] for chunk in chunks) == Counter(
        row["doc_id"] for row in mixed
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    frame(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
