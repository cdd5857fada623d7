"""Edge-case tests for column expressions. The malformed JSON and unusual strings are synthetic test data."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shoptide.functions import json_fields, money, times, words
from tests.support import evaluate, frame, collect_sorted_rows


def parse_json_values(spark, extractor, cases: dict) -> dict:
    """Map each JSON value in `cases` to the result of applying the field extractor to it."""
    bodies_df = frame(
        spark,
        "text string, body string",
        [(text, f'{{"v": {text}}}') for text in cases],
    )
    return dict(
        collect_sorted_rows(
            json_fields.with_parsed_body(bodies_df).select(
                "text", extractor("doc", f"{json_fields.BODY_PATH}.v")
            )
        )
    )


def test_body_must_be_a_single_valid_json_object(spark):
    valid = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\t',
        '{"a": 1, "a": 2}',
        '{"a": 1e400}',
        '{"": "\\ud83d\\ude00"}',
    ]
    invalid = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": "\n"}',
    ]
    parsed_df = json_fields.with_parsed_body(
        frame(spark, "body string", [(body,) for body in [*valid, *invalid, None]])
    )
    assert {
        body
        for (body,) in collect_sorted_rows(
            parsed_df.where("doc IS NOT NULL").select("body")
        )
    } == set(valid)


def test_string_at_does_not_coerce_other_types(spark):
    cases = {
        '"7"': "7",
        '""': "",
        '" a\\n晴"': " a\n晴",
        "7": None,
        "true": None,
        "null": None,
        "[]": None,
        "{}": None,
    }
    assert parse_json_values(spark, json_fields.string_at, cases) == cases


def test_whole_number_at_parses_64_bit_integers(spark):
    cases = {
        "7": 7,
        '"-7"': -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.5": None,
        "true": None,
    }
    cases |= {'" 7"': None, '"7\\n"': None}
    assert parse_json_values(spark, json_fields.whole_number_at, cases) == cases


def test_edge_case_values_round_trip_at_end_of_large_array(spark):
    prefix = '12345678901234567,-0.5,"a\\n1.e",' * 20_000
    texts = [
        f"[{prefix}{value}]"
        for value in ("1", "1e400", "-0", "0." + "1" * 40, "9" * 40, '"\\ud800"')
    ]
    parsed_df = frame(spark, "text string", [(text,) for text in texts])
    parsed_df = parsed_df.withColumn("doc", json_fields.parse_json(col("text")))
    assert parsed_df.where(json_fields.as_json("doc") == col("text")).count() == len(
        texts
    )


def test_json_round_trips_up_to_max_nesting_depth(spark):
    brackets = ("[", "]"), ('{"a":', "}")
    texts = [
        (f"{left * depth}1{right * depth}",)
        for depth in (3000, 3001)
        for left, right in brackets
    ]
    parsed_df = (
        frame(spark, "text string", texts)
        .repartition(1)
        .withColumn("doc", json_fields.parse_json(col("text")))
    )
    assert collect_sorted_rows(
        parsed_df.select(json_fields.as_json("doc").alias("text"))
    ) == [(None,), (None,), *texts[:2]]


def test_money_is_exact_to_the_cent(spark):
    cases = {
        "12": Decimal("12.00"),
        '"-0.50"': Decimal("-0.50"),
        '"1.2300"': Decimal("1.23"),
        "99999999999999.99": Decimal("99999999999999.99"),
        "100000000000000": None,
        "1.234": None,
        '"n/a"': None,
        "1.5E2": Decimal("150.00"),
        "1.5E7": Decimal("15000000.00"),
        '"1230e-3"': Decimal("1.23"),
        "0e-9": Decimal("0.00"),
        "1e-3": None,
        "1e400": None,
    }
    assert parse_json_values(spark, json_fields.money_at, cases) == cases


def test_time_at_parses_valid_timestamps_as_utc_regardless_of_session_timezone(
    strained_spark,
):
    cases = dict.fromkeys(
        [
            '"2023-02-29 00:00:00"',
            '"2024-03-01 24:00:00"',
            '"2024-03-01T00:00:00"',
            '"2024-03-01"',
        ]
    )
    cases['"2024-02-29 23:59:59"'] = datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)
    assert parse_json_values(strained_spark, json_fields.time_at, cases) == cases


def test_format_utc_timestamp_before_epoch_and_at_midnight(strained_spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
        None,
    ]
    formatted = evaluate(
        strained_spark,
        "t timestamp",
        [(ts,) for ts in timestamps],
        times.format_utc_timestamp("t"),
    )
    assert formatted == ["1969-12-31 23:59:59", "2024-03-01 00:00:00", None]


@pytest.mark.parametrize(
    "text",
    ["2024-02-30", "2024-3-1", "20240301", "2024-03-01\n", "2024-W09-5", "", None],
)
def test_as_date_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        times.as_date(text)


@pytest.mark.parametrize(
    "share, expected",
    [
        (
            money.whole_unit_share,
            ["33", "32", "32", "-3", "0", "0", "0", "33333333333333"],
        ),
        (
            money.cent_share,
            ["33.00", "33.00", "32.99", "-3.33", "0.01", "0", "0", "33333333333333.33"],
        ),
    ],
)
def test_prorated_share_rounding(spark, share, expected):
    cases = [
        ("329995", "0.01", "100"),
        ("329994", "0.01", "100"),
        ("32.99", "1", "1"),
        ("-10", "1", "3"),
        ("0.01", "1", "2"),
        ("10", "1", "0"),
        (None, "1", "2"),
        ("99999999999999.99", "33333333333333.33", "99999999999999.99"),
    ]
    amounts = [tuple(text and Decimal(text) for text in case) for case in cases]
    schema = "paid decimal(16,2), part decimal(38,2), whole decimal(16,2)"
    assert evaluate(spark, schema, amounts, share("paid", "part", "whole")) == list(
        map(Decimal, expected)
    )


def test_only_whole_words_are_highlighted(spark):
    cases = {
        "With with,WITH": "<em>With</em> <em>with</em>,<em>WITH</em>",
        "without éwith with2 𝐚with with𝐚": "without éwith with2 𝐚with with𝐚",
        "_with_ 😀with $1": "_<em>with</em>_ 😀<em>with</em> $1",
    }
    texts = [(text,) for text in cases]
    assert evaluate(
        spark, "text string", texts, words.highlight("text", "with")
    ) == list(cases.values())
    assert evaluate(
        spark, "text string", texts, words.contains_word("text", "with")
    ) == [True, False, True]


@pytest.mark.parametrize("word", ["", "two words", "a.*"])
def test_contains_word_requires_a_single_literal_word(spark, word):
    with pytest.raises(ValueError):
        words.contains_word("text", word)
