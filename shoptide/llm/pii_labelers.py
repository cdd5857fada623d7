"""Labeling functions for weak supervision. Each votes on a candidate span: 1 (PII), -1 (not PII) or 0 (abstain)."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, when

from shoptide.llm.pii_candidates import extract_digits

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice Ana Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David Elena"
    " Elizabeth Emily Emma Francisco George Hannah Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John"
    " José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucas Lucía Luis Lukas Manuel Maria María"
    " Marie Mark Mary Matthew Michael Miguel Monika Nathalie Nicolas Oliver Olivia Patricia Paul Pedro Peter"
    " Philippe Pierre Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
# Words that end the names of institutions, places and works.
PUBLIC_WORDS = (
    "Act Airport Avenue Bank Bridge Church City College Commons Company County Foundation Hall Hospital Hotel"
    " Institute Island Library Licence License Museum Park Prize River Road School Square Street University"
).split()

_COMMON_FORMATS = {
    "email": r"\.[A-Za-z]{2,}$",
    "ip": r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
    "card": r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}[ -][0-9]{5})$",
    "phone": r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,4}\)?){1,4}[ .-][0-9]{2,8}$",
    "local_phone": r"^(?:\([0-9]{3}\) ?[0-9]{3}-|[0-9]{3}([-.])[0-9]{3}\1)[0-9]{4}$",
    "address": r"^[1-9]",
    "spelled_email": r"[\[(]at[\])]",
}
_DOMAIN_ENDINGS = r"(?i)\b(?:com|de|edu|es|fr|gov|io|net|org|uk)$"
_KNOWN_PARTS = {
    "email": _DOMAIN_ENDINGS,
    "spelled_email": _DOMAIN_ENDINGS,
    "phone": r"^\+(?:1|33|34|39|44|49|52|61|81|86|91)(?:[ ().-]*+[0-9]){8,11}$",
    "bank_account": "^(?:AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    "name": f"^(?:{'|'.join(GIVEN_NAMES)})[ -]",
}
_PUBLIC_PARTS = {
    "email": "(?i)^(?:admin|contact|info|no-?reply|sales|support)@",
    "ip": r"^(?:0|10|127|192\.168|255)\.",
    "local_phone": r"^\(?(?:0800|800|888)",
    "name": f" (?:{'|'.join(PUBLIC_WORDS)})$",
}
_NEARBY = r"\b[^.!?\n]{0,20}\z"
_MAIL_CUE = r"(?iu)\b(?:contact|correo|courriel|e-?mail|mail|write to)" + _NEARBY
_PHONE_CUE = r"(?iu)\b(?:call|cell|fax|mobile?|phone|tel\.?|tel[eé]fono?|t[eé]l[eé]phone)(?!\w)[^.!?\n]{0,20}\z"
_CUES = {
    "email": _MAIL_CUE,
    "spelled_email": _MAIL_CUE,
    "phone": _PHONE_CUE,
    "local_phone": _PHONE_CUE,
    "ip": r"(?i)\b(?:client|host|ip|login)" + _NEARBY,
    "card": r"(?i)\b(?:amex|card|carte|kreditkarte|mastercard|tarjeta|visa)" + _NEARBY,
    "social_security": r"(?i)\b(?:social security|ssn)" + _NEARBY,
    "bank_account": r"(?i)\b(?:account|compte|cuenta|iban|konto)" + _NEARBY,
    "birth_date": r"(?iu)\b(?:birth|birthday|born|dob|geboren|nacid[ao]|née? le)"
    + _NEARBY,
    "address": r"(?i)\b(?:address|lives|resides|ship to)" + _NEARBY,
    "name": r"\b(?:(?:Dear|Dr|Frau|Herr|Madame|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señora?|Sra?)\.?|[Nn]ame(?: is|:)) \z",
}
_NEGATIVE_CUE = r"(?i)\b(?:build|invoice|isbn|item|order|part|ref|serial|sku|ticket|tracking|version)\b[^,;\n]{0,10}\z"
_MIN_DIGITS = {"card": 12, "phone": 8}


def formal_check(span: Column) -> Column:
    """Vote on the validation result. Abstain on likely mistyped card numbers, which still leak the other digits."""
    is_mistyped = (span["kind"] == "card") & (
        usual_layout(span) + counter_cue(span) > 0
    )
    return (
        when(span["checked"], 1).when(~span["checked"] & ~is_mistyped, -1).otherwise(0)
    )


def usual_layout(span: Column) -> Column:
    """Vote 1 if the span matches a common format for its kind."""
    return _matches_kind_pattern(span, "value", _COMMON_FORMATS).cast("int")


def implausible_digits(span: Column) -> Column:
    """Vote -1 if the span has too few digits for its kind or they look like a placeholder."""
    digits = extract_digits(span["value"])
    too_short = length(digits) < _lookup_by_kind(
        span, {kind: lit(count) for kind, count in _MIN_DIGITS.items()}, 0
    )
    return -(too_short | digits.rlike(r"^([0-9])\1{7,}+$|^0?1234567")).cast("int")


def part_of_a_code(span: Column) -> Column:
    """Vote -1 if the span is embedded in a longer alphanumeric string."""
    is_embedded = span["before"].rlike(r"(?:\w[-/]?|[0-9][. ])\z") | span[
        "after"
    ].rlike(r"^(?:[-/]?\w|[. ][0-9])")
    return -is_embedded.cast("int")


def known_part(span: Column) -> Column:
    """Vote 1 if the span contains a known given name, country code or top-level domain."""
    return _matches_kind_pattern(span, "value", _KNOWN_PARTS).cast("int")


def public_part(span: Column) -> Column:
    """Vote -1 if the span is an institution name, shared mailbox, private network address or service number."""
    return -_matches_kind_pattern(span, "value", _PUBLIC_PARTS).cast("int")


def cue_before(span: Column) -> Column:
    """Vote 1 if the preceding context contains a keyword for the span's kind."""
    return _matches_kind_pattern(span, "before", _CUES).cast("int")


def counter_cue(span: Column) -> Column:
    """Vote -1 if the preceding context indicates a non-personal number, such as an order or serial number."""
    return -(span["before"].rlike(_NEGATIVE_CUE) & span["value"].rlike("^[(0-9]")).cast(
        "int"
    )


def unannounced(span: Column) -> Column:
    """Vote -1 if an ambiguous span (capitalized words, a date or a digit string) has no supporting evidence."""
    is_ambiguous = span["kind"].isin(
        "name", "birth_date", "card", "local_phone"
    ) & ~span["checked"].eqNullSafe(True)
    return -(
        is_ambiguous & (usual_layout(span) + cue_before(span) + known_part(span) == 0)
    ).cast("int")


REGEX_LABELERS = (formal_check, usual_layout, implausible_digits, part_of_a_code)
GAZETTEER_LABELERS = (known_part, public_part)
CONTEXT_LABELERS = (cue_before, counter_cue, unannounced)
LABELERS: tuple[Callable[[Column], Column], ...] = (
    *REGEX_LABELERS,
    *GAZETTEER_LABELERS,
    *CONTEXT_LABELERS,
)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    return _lookup_by_kind(
        span,
        {kind: span[field].rlike(pattern) for kind, pattern in patterns.items()},
        False,
    )


def _lookup_by_kind(
    span: Column, values: Mapping[str, Column], default: object
) -> Column:
    return coalesce(
        *(when(span["kind"] == kind, value) for kind, value in values.items()),
        lit(default),
    )
