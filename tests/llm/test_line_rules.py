"""Test line-level cleaning against a Python reference implementation and hand-computed cases."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from shoptide.llm.line_rules import (
    QualityRules,
    assess_documents,
    clean_documents,
    first_failed_rule,
)
from shoptide.llm.queries import line_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records_of,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import evaluate, frame, get_physical_plan

LINE_CASES = {
    "A short sentence.": None,
    "« Vraiment ? »": "punctuation",
    'He said "stop."\r': None,
    "a line that is long enough to stay without a full stop": None,
    "Either / or is not a menu, and neither is this | one": "navigation",
    "Either / or is not a menu, even with one more | in a sentence as long as this one is.": None,
    "": None,
    "  ": None,
    "Latest news": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "the### best$$$ offer%%% today&&& for you.": "punctuation",
    "Home | Shop | About | Contact.": "navigation",
    "Start » Garden » Tools": "navigation",
    "Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
    "© 2020 Some Shop Ltd.": "boilerplate",
    "Our privacy policy "
    + "is discussed at length in this paragraph, " * 8
    + "and stays.": None,
}


def reference_counts(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def test_each_line_fails_the_expected_rule(spark):
    failed_rules = evaluate(
        spark,
        "line string",
        [(line,) for line in LINE_CASES],
        first_failed_rule(col("line"), QualityRules()),
    )
    assert dict(zip(LINE_CASES, failed_rules)) == LINE_CASES


def test_counts_match_reference_on_edge_case_long_and_random_texts(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "😀", "#", "A", " ", " ", " ", "\n", "\t", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 100_000,
        "y" * 300_000,
        generate_prose(1, 50_000) + " a b c d e f" * 2,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(0, 400))) for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=count)) for count in range(40)]
    rows = records_of(assess_documents(create_documents_df(spark, texts)))
    assert len(rows) == len(texts)
    for row in rows:
        assert reference_counts(texts[row["doc_id"]]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_cleaning_removes_lines_and_drops_documents_over_removal_threshold(spark):
    text = generate_prose(2, 60)
    menu = " | ".join(split_words(generate_prose(3, 80)))
    rows = [
        (1, text, -1),
        (1, text, -1),
        (None, f"Home | Shop | Help\n{text}\nAll rights reserved.", -1),
    ]
    rows += [(3, f"{text}\n{menu}", -1), (4, None, None), (5, "Too short.", 10)]
    documents_df = with_conflicting_columns(
        frame(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    cleaned_df = clean_documents(documents_df)
    assert cleaned_df.dtypes == documents_df.dtypes
    row_counts = Counter(
        (row["doc_id"], row["text"], row["n_chars"]) for row in records_of(cleaned_df)
    )
    assert row_counts == {(1, text, -1): 2, (None, text, len(text)): 1}
    assert (
        clean_documents(documents_df.limit(0)).isEmpty()
        and assess_documents(documents_df.limit(0)).isEmpty()
    )


def test_sample_results_match_labels_without_shuffles_or_python_udfs(spark, samples):
    result_df = line_quality(spark, str(samples / "sf0.01"))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    rows_by_id = {row["doc_id"]: row for row in records_of(result_df)}
    labels = [
        label
        for label in read_sample_table(samples / "sf0.01", "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        rows_by_id[label["doc_id"]]["kept"] == label["quality"] for label in labels
    ) > 0.98 * len(labels)
