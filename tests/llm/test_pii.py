"""Test PII detection and masking against reference regexes. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoptide.llm.pii import BASE_KINDS, train_span_classifier
from shoptide.llm.queries import personal_data_spans
from shoptide.llm.weak_supervision import estimate_reliabilities
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records_of,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import frame, get_physical_plan

MASKING_CASES = {
    "😀 Write to ann.b@mail.example.com.": "😀 Write to [EMAIL].",
    "Card 4111 1111 1111 1111 from 203.0.113.9, not 203.0.113.999": "Card [CARD] from [IP], not 203.0.113.999",
    "Call +1 (212) 555-0100 or (212) 555-0199.": "Call [PHONE] or [LOCAL_PHONE].",
    "Mail 4111111111111111@pay.example today": "Mail [EMAIL] today",
    "My card is 4111-1111-1111-1121.": "My card is [CARD_LIKE].",
    "Ask Maria Lindqvist or Dr. Orvo Teppel.": "Ask [NAME] or Dr. [NAME].",
    "She was born on 1990-04-01 and lives at 12 Elm Tree Road.": "She was born on [BIRTH_DATE] and lives at [ADDRESS].",
    "SSN 219-09-9999, IBAN DE89 3704 0044 0532 0130 00.": "SSN [SOCIAL_SECURITY], IBAN [BANK_ACCOUNT].",
    "ann [at] example [dot] org": "[SPELLED_EMAIL]",
}
PII_FREE_TEXTS = [
    "This work is under the General Public License, version 3.1, since 2024-03-01.",
    "Order 4111111111111112 of 1999 held 25 000 parts for Green Valley.",
    generate_prose(0, 300),
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text: str | None) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return train_span_classifier(
        create_documents_df(
            spark, [*MASKING_CASES, *PII_FREE_TEXTS * 20, *EDGE_CASE_TEXTS]
        )
    )


def test_base_spans_match_reference_and_extra_spans_do_not_overlap(spark, classifier):
    rng = random.Random(0)
    fragments = [*"a_@..-+ (😀\n", "0", "7", "25", "256", "007", "1.2.", "b@c.d"]
    fragments += ["4111111111111111", "+49 30", "212-555-0100"]
    texts = [*EDGE_CASE_TEXTS, *MASKING_CASES] + [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    for row in records_of(classifier.find(create_documents_df(spark, texts))):
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["base"]
        ]
        assert base_spans == reference_spans(texts[row["doc_id"]])
        coverage = Counter(
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        )
        extra_spans = (span for span in row["spans"] if not span["base"])
        assert all(
            coverage[position] == 1
            for span in extra_spans
            for position in range(span["start"], span["end"])
        )


def test_masking_replaces_pii_and_preserves_other_text(spark, classifier):
    expected = MASKING_CASES | {
        text: text for text in [*PII_FREE_TEXTS, *EDGE_CASE_TEXTS]
    }
    rows = [(None, text, text, len(text or "")) for text in expected] * 2
    documents_df = with_conflicting_columns(
        frame(
            spark, "doc_id bigint, text string, original string, n_chars bigint", rows
        )
    )
    masked_df = classifier.mask(documents_df)
    assert masked_df.dtypes == documents_df.dtypes and len(
        result := records_of(masked_df)
    ) == len(rows)
    assert {row["original"]: row["text"] for row in result} == expected
    assert all(row["n_chars"] == len(row["text"] or "") for row in result)


def test_long_texts_do_not_cause_stack_overflow_or_quadratic_runtime(spark, classifier):
    unchanged = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
        "0." + "0" * 300_000,
    ]
    expected = {text: text for text in unchanged}
    expected |= {
        "a@b" + ".c" * 100_000: "[EMAIL]",
        "é a@b.cd" * 9000: "é [EMAIL]" * 9000,
    }
    result = records_of(classifier.mask(create_documents_df(spark, list(expected))))
    assert [
        row["text"] for row in sorted(result, key=lambda row: row["doc_id"])
    ] == list(expected.values())


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.65])
    labels = rng.choice([-1, 1], size=(50_000, 1))
    is_correct = rng.random((50_000, 4)) < true_reliabilities
    has_vote = rng.random((50_000, 4)) < 0.7
    votes = np.where(is_correct, labels, -labels) * has_vote
    assert estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))[
        0
    ] == pytest.approx(true_reliabilities, abs=0.02)


def test_classifies_span_when_all_labeling_functions_abstain(spark):
    documents_df = create_documents_df(
        spark, ["ann at example dot test", *["bob at example dot org"] * 30]
    )
    full_classifier, single_doc_classifier = (
        train_span_classifier(df) for df in (documents_df, documents_df.limit(1))
    )
    assert full_classifier.mask(documents_df.limit(1)).first().text == "[SPELLED_EMAIL]"
    assert not any(single_doc_classifier.trait_weights.values())


def test_classifier_trained_on_empty_input_falls_back_to_votes(spark):
    classifier = train_span_classifier(create_documents_df(spark, []))
    assert classifier.find(create_documents_df(spark, [])).isEmpty()
    masked_df = classifier.mask(
        create_documents_df(spark, ["Dear Anna Berg of Old Bridge"])
    )
    assert masked_df.first().text == "Dear [NAME] of Old Bridge"


def test_sample_report_matches_reference_without_shuffles_or_python_udfs(
    spark, samples
):
    result_df = personal_data_spans(spark, str(samples / "sf0.01"))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    rows_by_id = {row["doc_id"]: row for row in records_of(result_df)}
    for document in read_sample_table(samples / "sf0.01", "documents"):
        row, spans = rows_by_id[document["doc_id"]], reference_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in BASE_KINDS}) == Counter(
            kind for kind, *_ in spans
        )
        number_spans = (
            match.span()
            for match in re.finditer(
                r"(?<![0-9] )\b[0-9]{16}\b(?! [0-9])", document["text"]
            )
        )
        card_like_spans = {
            f"card_like:{start}:{end}"
            for start, end in number_spans
            if ("card", start, end) not in spans
        }
        assert set(row["spans"].split(",")) - {""} == {
            *serialized_spans,
            *card_like_spans,
        }
