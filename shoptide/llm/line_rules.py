"""Line-level quality filtering: remove lines that fail a rule, then drop documents that lose too much text.

All logic uses built-in, row-level expressions, so a corpus is cleaned in one scan without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    concat_ws,
    exists,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptide.llm.expressions import (
    WORD_PATTERN,
    let,
    null_to_empty,
    with_new_text,
    extract_words,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Phrases found in consent banners, legal footers, calls to action and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)
# Link and button captions, matched only when they make up the entire line.
NAVIGATION_CAPTIONS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*+\s*+\z"""
_COPYRIGHT = r"\A\s*+(?:©|[Cc]opyright (?:©|\([Cc]\)|\d))"
_MENU_SEPARATOR = r"[|>»›·•/](?<!\S.)(?!\S)"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    # Punctuation: lines with fewer words must end with terminal punctuation.
    min_open_line_words: int = 5
    # Punctuation: maximum runs such as "!!" or "###" per word. Two per line are always allowed.
    max_mark_runs_per_word: float = 0.25
    # Navigation: maximum standalone separators such as "|" per word. One per line is always allowed.
    max_separators_per_word: float = 0.15
    navigation_captions: tuple[str, ...] = NAVIGATION_CAPTIONS
    # Boilerplate: longer lines are treated as prose that only mentions a phrase.
    max_boilerplate_chars: int = 250
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Minimum words per document, and the maximum percentage of them in repeated n-grams.
    min_words: int = 10
    max_repeat_percent: int = 20
    # Maximum fraction of a document's characters that line filtering may remove.
    max_lost_share: float = 0.4


def assess_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row of quality metrics per input row, with its ``doc_id`` and:

    - ``n_words``, ``word_chars`` and ``n_symbols``; ``n_dup_lines``, the lines that contain a word and
      duplicate an earlier line; ``n_repeat_words``, the words in any 5-gram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too much repetition.
    - ``failed_rules``: the names of the rules that removed a line; ``lost_chars``; the ``cleaned`` text.
    - ``kept``: whether the document passed the base checks and stayed within the character loss limit.

    Null text is treated as empty, and both fail the minimum word count. Blank lines are preserved. Rows are
    evaluated independently, so duplicates and null ids need no special handling. Other columns are ignored.
    """
    return documents.select(
        "doc_id", inline(array(_assess_text(null_to_empty("text"), rules)))
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_documents``, with ``text`` cleaned and all other columns preserved."""

    def emit_if_kept(assessment: Column) -> Column:
        return when(
            assessment["kept"], array(with_new_text(documents, assessment["cleaned"]))
        )

    return documents.select(
        inline(let(_assess_text(null_to_empty("text"), rules), emit_if_kept))
    )


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all rules."""

    def exceeds_limit(pattern: str, allowance: int, max_per_word: float) -> Column:
        return let(
            _count(line, pattern),
            lambda count: (count > allowance)
            & (count > max_per_word * _count(line, WORD_PATTERN)),
        )

    is_caption = line.rlike(
        rf"\A(?iu)\W*+(?:{_build_alternation(rules.navigation_captions)})\W*+\z"
    )
    phrases = lit([phrase.lower() for phrase in rules.boilerplate_phrases]).cast(
        "array<string>"
    )
    has_phrase = let(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    has_min_words = line.rlike(rf"\A(?:\s*+\S++){{{rules.min_open_line_words}}}")
    is_fragment = ~has_min_words & line.rlike(WORD_PATTERN) & ~line.rlike(_SENTENCE_END)
    return (
        when(
            is_caption
            | exceeds_limit(_MENU_SEPARATOR, 1, rules.max_separators_per_word),
            "navigation",
        )
        .when(
            (length(line) <= rules.max_boilerplate_chars)
            & (has_phrase | line.rlike(_COPYRIGHT)),
            "boilerplate",
        )
        .when(
            is_fragment
            | exceeds_limit(r"[!?#*$%&|<>=~^]{2,}", 2, rules.max_mark_runs_per_word),
            "punctuation",
        )
    )


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def assess_line(line: Column) -> Column:
        return struct(line.alias("text"), first_failed_rule(line, rules).alias("rule"))

    def build_assessment(metrics: Column, lines: Column) -> Column:
        n_words = metrics["n_words"]
        failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
        lost_chars = length(array_join(removed_lines["text"], "")).cast("bigint")
        return (
            metrics.withField("base_failed", failed)
            .withField(
                "kept", ~failed & (lost_chars <= rules.max_lost_share * length(text))
            )
            .withField(
                "failed_rules", array_sort(array_distinct(removed_lines["rule"]))
            )
            .withField("lost_chars", lost_chars)
            .withField(
                "cleaned",
                array_join(
                    F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
                ),
            )
        )

    lines = transform(split(text, "\n"), assess_line)
    return let(
        lines,
        lambda lines: let(
            _measures(text, lines["text"]),
            lambda metrics: build_assessment(metrics, lines),
        ),
    )


def _measures(text: Column, lines: Column) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines_with_words = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count(text, SYMBOL_PATTERN),
            "n_dup_lines": let(lines_with_words, _count_duplicates),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), compute_metrics)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes are compared."""

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            array_join(get_ngram(start), " ").alias("window"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated(hashes: Column) -> Column:
        hashes_and_starts = transform(
            hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 32) + start
        )
        candidates = _filter_to_duplicate_keys(
            hashes_and_starts, lambda packed: shiftright(packed, 32)
        )
        repeated = _filter_to_duplicate_keys(
            transform(candidates, unpack_ngram), lambda entry: entry["window"]
        )
        return when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(sort_array(repeated["start"]), count_covered)
        )

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return let(
        transform(first_words, lambda _, start: xxhash64(get_ngram(start))),
        count_repeated,
    )


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                *(key(get(ordered, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(entries), keep_duplicates)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"
