"""Per-row column expressions that run in near-linear time in the row size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    lit,
    log2,
    make_valid_utf8,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(col_name: str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Return an empty array for null."""
    # Splitting on a single literal character is twice as fast as matching a regex.
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    Each pass doubles the stride. Appending to an accumulator instead would copy the array once per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def get_stride_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(
        values, lambda array: aggregate(get_stride_exponents(array), array, scan_step)
    )


def with_new_text(documents: DataFrame, text: Column) -> Column:
    """Return the row as a struct with ``text`` replaced. Recompute ``n_chars``, if present, when the text changes."""

    def build_row(new_text: Column) -> Column:
        row = struct("*").withField("text", new_text)
        if "n_chars" not in documents.columns:
            return row
        length = when(new_text.eqNullSafe(col("text")), col("n_chars")).otherwise(
            F.length(new_text)
        )
        return row.withField("n_chars", length)

    return let(text, build_row)
