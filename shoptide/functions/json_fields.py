"""Strict parsing and field extraction for untrusted JSON.

A message body is parsed once into a ``variant``. Fields are extracted individually, so a field of the
wrong type becomes null without affecting the others. ``doc`` is the name of a variant column and
``path`` is a JSON path such as ``$.id``.

Variant parsing rounds very long numbers and numbers with an exponent, and loses unpaired surrogates.
The rare inputs that contain these are rewritten before parsing: a number becomes a single-element array
holding a marker-prefixed string, and a surrogate escape becomes marker-prefixed text. The extractors in
this module and ``as_json`` decode the markers.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from shoptide.frames import with_columns_no_pushdown
from shoptide.functions.times import DATE_PATTERN
from shoptide.schemas import MONEY_TYPE

# Path of the body parsed by ``with_parsed_body``. Moving it to the root would cost as much as parsing it again.
BODY_PATH = "$[0]"

# The markers are random so that they cannot collide with input data. They are never persisted.
_NUMBER_MARK, _ESCAPE_MARK = (f"z{uuid.uuid4().hex}" for _ in range(2))
# This pre-check runs on every input. It consumes plain text, short numbers and safe escapes in a single pass, and
# matches if anything remains. Java matches an explicit list of digits faster than a range.
_DIGITS = "0123456789"
_SHORT_NUMBER = rf"[{_DIGITS}.]{{1,17}}+(?![{_DIGITS}.]|[eE][-+0-9])(?<!-0)"
_MAY_PARSE_LOSSY = rf"\A(?:[^{_DIGITS}\\]+|{_SHORT_NUMBER}|\\(?!u[dD]))*+(?!\z)"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?![-+.\w])"
_LOSSY_NUMBER = rf"(?=[-0-9.]{{20}}|9[0-9]{{18}}|[-0-9.]*+[eE]|-0(?![.0-9])){_NUMBER}"
_UP_TO_LOSSY_NUMBER = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER})[-+.\w]++|[^-+.\w"]++)*+)({_LOSSY_NUMBER})'
_HIGH = "[dD][89abAB][0-9a-fA-F]{2}"
_LOW = "[dD][c-fC-F][0-9a-fA-F]{2}"
_UP_TO_LONE_SURROGATE = rf"(?s)\G((?:[^\\]++|\\u{_HIGH}\\u{_LOW}|\\(?!u(?:{_HIGH}|{_LOW})).)*+)\\u({_HIGH}|{_LOW})"

# Input longer than this may exceed the fast parser's limits on string length and nesting depth.
_LONG_JSON_THRESHOLD = 2000
# The fallback parser accepts any string length, and nesting as deep as the stack size in ``build_session`` allows.
_RELAXED_LIMIT_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": "3000",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json(text: Column) -> Column:
    """Losslessly parse the first JSON value in ``text`` into a variant; return null if it is malformed."""
    marked = regexp_replace(text, _UP_TO_LOSSY_NUMBER, f'$1["{_NUMBER_MARK}$2"]')
    marked = regexp_replace(marked, _UP_TO_LONE_SURROGATE, f"$1{_ESCAPE_MARK}$2")
    text = when(text.rlike(_MAY_PARSE_LOSSY), marked).otherwise(text)
    fallback = when(
        length(text) > _LONG_JSON_THRESHOLD,
        from_json(text, "variant", _RELAXED_LIMIT_OPTIONS),
    )
    return coalesce(try_parse_json(text), fallback)


def as_json(doc: str) -> Column:
    """Serialize ``doc`` to JSON that parses to the same value as the original input."""
    numbers_restored = regexp_replace(
        to_json(doc), rf'\["{_NUMBER_MARK}([^"]*)"\]', "$1"
    )
    return replace(numbers_restored, lit(_ESCAPE_MARK), lit("\\u"))


def with_parsed_body(messages: DataFrame) -> DataFrame:
    """Add a ``doc`` column containing the parsed ``body`` at ``BODY_PATH``.

    The column is null unless the body is exactly one well-formed JSON object.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, parse the array
    # [body, checksum]: the checksum is the second element only if the body is a single value.
    checksum = pmod(xxhash64("body"), lit(10**17))
    pair = parse_json(
        concat(lit("["), "body", lit(","), checksum.cast("string"), lit("]"))
    )
    is_single_value = expr(_variant_get_sql("_pair", "$[1]", "bigint")) == checksum
    parsed = with_columns_no_pushdown(messages, {"_pair": pair})
    doc = when(is_single_value & is_object("_pair", BODY_PATH), col("_pair"))
    return with_columns_no_pushdown(parsed, {"doc": doc}).drop("_pair")


def may_contain_string(json_col: str, word: str) -> Column:
    """Cheaply pre-filter raw JSON for a string equal to the plain ``word``, with no false negatives."""
    # Any character may also be encoded as a Unicode escape.
    return col(json_col).contains(word) | col(json_col).contains("\\u00")


def is_object(doc: str, path: str = "$") -> Column:
    """Check whether the value is an object, including an empty one."""
    return expr(f"{_variant_get_sql(doc, path, 'struct<>')} IS NOT NULL")


def is_non_empty_object(doc: str, path: str) -> Column:
    """Check whether the value is an object with at least one key."""
    return expr(
        f"coalesce(cardinality({_variant_get_sql(doc, path, 'map<string, struct<>>')}), 0) > 0"
    )


def is_present(doc: str, path: str) -> Column:
    """Check whether the value exists and is not JSON null."""
    return expr(f"{_variant_get_sql(doc, path, 'string')} IS NOT NULL")


def string_at(doc: str, path: str) -> Column:
    """Extract a JSON string. Other JSON types return null because they cannot be cast to binary."""
    return regexp_replace(
        expr(f"cast({_variant_get_sql(doc, path, 'binary')} AS string)"),
        f"{_ESCAPE_MARK}....",
        "\ufffd",
    )


def whole_number_at(doc: str, path: str) -> Column:
    """Extract a 64-bit integer, quoted or unquoted."""
    return expr(f"try_cast({_extract_matching_sql(doc, path, '-?[0-9]+')} AS bigint)")


def money_at(doc: str, path: str) -> Column:
    """Extract a monetary amount, quoted or unquoted; return null unless it is exact to the cent."""
    plain = expr(_extract_matching_sql(doc, path, "-?[0-9]+([.][0-9]{1,2}0*)?"))
    scientific = expr(
        _extract_matching_sql(doc, path, "-?[0-9]+([.][0-9]+)?[eE][-+]?0*[0-9]{1,4}")
    )
    digits, fraction, exponent = (
        regexp_extract(scientific, r"([0-9]+\.?([0-9]*))[eE](.*)", i) for i in (1, 2, 3)
    )
    digits = replace(digits, lit("."))
    trimmed_len = length(rtrim(digits, lit("0")))
    scale = length(fraction) - (length(digits) - trimmed_len) - exponent.cast("int")
    return coalesce(
        plain, when(trimmed_len == 0, "0").when(scale <= 2, scientific)
    ).try_cast(MONEY_TYPE)


def time_at(doc: str, path: str) -> Column:
    """Extract a UTC timestamp; return null unless it is valid and formatted exactly as yyyy-MM-dd HH:mm:ss."""
    timestamp_sql = _extract_matching_sql(
        doc, path, DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
    )
    return expr(f"try_cast(concat({timestamp_sql}, 'Z') AS timestamp)")


def get_identifier(doc: str, path: str) -> Column:
    """Extract a string or numeric id as a string."""
    return coalesce(
        string_at(doc, path),
        expr(_extract_matching_sql(doc, path, "-?[0-9][-+.0-9eE]*")),
    )


def get_integer_literal(doc: str, path: str) -> Column:
    """Extract the original text of an integer literal (no quotes, fraction or exponent)."""
    is_bigint = expr(
        f"schema_of_variant({_variant_get_sql(doc, path, 'variant')}) = 'BIGINT'"
    )
    is_marked = expr(_variant_get_sql(doc, path, "string")).contains(_NUMBER_MARK)
    return when(
        is_bigint | is_marked, expr(_extract_matching_sql(doc, path, "-?[0-9]+"))
    )


def get_typed_value(doc: str, path: str, data_type: DataType) -> Column:
    """Extract a value as one of the types used by the shop's tables: long, decimal, timestamp or string."""
    extractors = {
        "long": whole_number_at,
        "decimal": money_at,
        "timestamp": time_at,
        "string": string_at,
    }
    return extractors[data_type.typeName()](doc, path)


def _variant_get_sql(doc: str, path: str, sql_type: str) -> str:
    return f"try_variant_get({doc}, '{path}', '{sql_type}')"


def _extract_matching_sql(doc: str, path: str, pattern: str) -> str:
    """Build SQL that extracts a value or marked number as a string if it fully matches ``pattern``."""
    marked_pattern = rf'(?<=\A\["{_NUMBER_MARK}){pattern}(?="\]\z)'
    return rf"regexp_substr({_variant_get_sql(doc, path, 'string')}, r'\A{pattern}\z|{marked_pattern}')"
