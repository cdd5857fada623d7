"""Whole-word matching, case-insensitive for ASCII only. A word is a maximal run of letters and digits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def contains_word(text_col: str, word: str) -> Column:
    """Check whether the text contains ``word`` as a whole word."""
    # The substring check is much cheaper than the full pattern and filters out most rows.
    return col(text_col).rlike(f"(?i){word}") & col(text_col).rlike(_word_pattern(word))


def highlight(text_col: str, word: str) -> Column:
    """Return the full text with every occurrence of ``word`` wrapped in ``<em>`` tags."""
    return regexp_replace(text_col, _word_pattern(word), "$1<em>$2</em>")


def _word_pattern(word: str) -> str:
    if not word or not all(char.isalpha() or char.isdecimal() for char in word):
        raise ValueError(f"expected one word of letters and digits, got {word!r}")
    # Capture the boundary, since Java's lookbehind mishandles letters outside the Basic Multilingual Plane.
    return rf"(\A|[^{_WORD_CHARACTERS}])((?i:{word}))(?![{_WORD_CHARACTERS}])"
