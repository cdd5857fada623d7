"""Find the stretches of a text that could be personal data, with built-in expressions only.

Quantifiers are possessive and patterns start only at the beginning of a run, so matching takes linear
time and no stack, even in a text of a million digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from shoptide.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40


class PiiKind(NamedTuple):
    """One kind of personal data."""

    name: str
    pattern: str
    # A pattern that is cheap to look for and that every match contains.
    sign: str
    # Whether a match passes the kind's formal check, if there is one.
    check: Callable[[Column], Column] | None = None
    # Whether a match that passes the check is personal data regardless of any vote.
    base: bool = False


def extract_digits(value: Column) -> Column:
    """A text without everything that is no digit."""
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(extract_digits(value)), ""), luhn_term)
    return length(extract_digits(value)).between(12, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_valid_iban(value: Column) -> Column:
    def append(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), append) == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("at", "dot"))
_NAME = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_STREET = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)

# Spans that start together are listed in this order.
KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        base=True,
    ),
    PiiKind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, base=True),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9][-. ]?)"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}|0[1-9](?:[-./ ]?[0-9]){7,10})(?![0-9])",
        "[0-9]",
    ),
    PiiKind(
        "social_security",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        "[0-9]",
        lambda value: ~value.rlike("^000|^666|^9|-00-|-0000"),
    ),
    PiiKind(
        "bank_account",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        "[0-9]",
        _is_valid_iban,
    ),
    PiiKind(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "[0-9]",
    ),
    PiiKind("address", rf"\b[0-9]{{1,5}}(?: {_NAME}){{1,3}}? (?:{_STREET})\b", "[0-9]"),
    PiiKind(
        "spelled_email", rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", "dot"
    ),
    PiiKind(
        "name",
        rf"(?<!\p{{L}}){_NAME} {_NAME}(?!\p{{L}}| {_NAME})",
        r" \p{Lu}(?<=\p{Ll}..)\p{Ll}",
    ),
)


def find_candidates(text: Column) -> Column:
    """The leftmost, non-overlapping matches of each kind in a text that is not null.

    A candidate has its ``kind``, its ``start`` and ``end`` in code points, its ``value``, some text ``before``
    and ``after`` it, and ``checked``: the outcome of the formal check, or null where there is none.
    """
    by_sign: dict[str, list[Column]] = {}
    for kind in KINDS:
        by_sign.setdefault(kind.sign, []).append(_find_matches(text, kind))
    found = [
        when(text.rlike(sign), concat(*matches)).otherwise(array())
        for sign, matches in by_sign.items()
    ]
    return concat(*found)


def _find_matches(text: Column, kind: PiiKind) -> Column:
    """Positions follow from the lengths of the matches and of the gaps between them."""

    def located(values: Column, gaps: Column) -> Column:
        def candidate(end: Column, i: Column) -> Column:
            return struct(
                lit(kind.name).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                (
                    kind.check(values[i]) if kind.check else lit(None).cast("boolean")
                ).alias("checked"),
            )

        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(strides, lambda a, b: a + b), candidate)

    def if_any(values: Column) -> Column:
        found = let(split(text, kind.pattern), lambda gaps: located(values, gaps))
        return when(size(values) > 0, found).otherwise(array())

    return let(regexp_extract_all(text, lit(kind.pattern), 0), if_any)
