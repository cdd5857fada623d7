"""Detect and mask personally identifiable information (PII) using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Spark counts
each combination of votes and features across the corpus; the number of combinations is bounded by the
labelers, not by the data size. Expectation-maximization estimates labeler reliabilities from these
counts, and the inferred labels train a logistic span classifier. Inference uses only built-in Spark
expressions, so executors run no Python and no text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from shoptide.llm.expressions import let, null_to_empty, prefix_scan, with_new_text
from shoptide.llm.pii_candidates import KINDS, find_candidates
from shoptide.llm.pii_labelers import LABELERS
from shoptide.llm.weak_supervision import estimate_reliabilities, fit_logistic

BASE_KINDS = [kind.name for kind in KINDS if kind.base]
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic classifier that identifies which candidate spans are PII."""

    # Keyed by labeler name.
    reliabilities: dict[str, float]
    # In the same order as LABELERS.
    vote_weights: list[float]
    trait_weights: dict[str, float]
    min_probability: float = 0.6

    def find(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the PII ``spans`` in its full ``text``, sorted by start, then kind.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``base`` flag. Base
        spans are emails, IP addresses, card numbers and phone numbers that pass validation. They are always
        retained, and those of different kinds may overlap. The classifier adds only non-overlapping spans;
        if one fails validation, its kind gets the suffix ``_like``.

        Null or empty text has no spans. Rows are processed independently, so duplicates and null ids are
        preserved. Other columns are ignored.
        """
        return documents.select(
            "doc_id", explode(array(self._spans(null_to_empty("text")))).alias("spans")
        )

    def mask(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

        Overlapping spans share the first span's placeholder. Null text and text without spans are unchanged.
        """

        def mask_text(spans: Column) -> Column:
            return when(size(spans) == 0, col("text")).otherwise(
                _mask_spans(col("text"), spans)
            )

        masked_text = let(self._spans(null_to_empty("text")), mask_text)
        return documents.select(inline(array(with_new_text(documents, masked_text))))

    def _spans(self, text: Column) -> Column:
        def is_base(span: Column) -> Column:
            return span["kind"].isin(BASE_KINDS) & span["checked"]

        def to_sortable_struct(span: Column) -> Column:
            rank = array_position(lit([kind.name for kind in KINDS]), span["kind"])
            kind = when(~span["checked"], concat(span["kind"], lit("_like"))).otherwise(
                span["kind"]
            )
            fields = {
                "start": span["start"],
                "rank": rank,
                "end": span["end"],
                "kind": kind,
                "base": is_base(span),
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        min_margin = float(np.log(self.min_probability / (1 - self.min_probability)))
        accepted = F.filter(
            find_candidates(text),
            lambda span: is_base(span) | (self._margin(span) >= min_margin),
        )
        spans = let(
            sort_array(transform(accepted, to_sortable_struct)),
            _without_overlapping_additions,
        )
        return transform(spans, lambda span: span.dropFields("rank"))

    def _margin(self, span: Column) -> Column:
        names = lit(list(self.trait_weights))
        weights = lit(list(self.trait_weights.values()))
        weight_map = map_from_arrays(
            names.cast("array<string>"), weights.cast("array<double>")
        )
        feature_terms = transform(
            _extract_span_features(span),
            lambda name: coalesce(try_element_at(weight_map, name), lit(0.0)),
        )
        vote_terms = zip_with(
            _apply_labelers(span),
            lit(self.vote_weights),
            lambda vote, weight: vote * weight,
        )
        return aggregate(
            concat(feature_terms, vote_terms), lit(0.0), lambda acc, term: acc + term
        )


def train_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidate spans in ``text``. With no candidates, labelers get equal weights."""
    candidates = documents.select(
        explode_outer(find_candidates(null_to_empty("text"))).alias("span")
    ).dropna()
    span = col("span")
    patterns = candidates.groupBy(
        _apply_labelers(span).alias("votes"),
        _extract_span_features(span).alias("traits"),
    ).count()
    patterns = sorted(patterns.collect())
    votes = np.array([pattern.votes for pattern in patterns], float).reshape(
        len(patterns), len(LABELERS)
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)
    reliabilities, posteriors = estimate_reliabilities(votes, counts)

    feature_names = sorted({name for pattern in patterns for name in pattern.traits})
    indicators = np.array(
        [[name in pattern.traits for name in feature_names] for pattern in patterns],
        float,
    )
    features = np.hstack([votes, indicators.reshape(len(patterns), len(feature_names))])
    prior = np.concatenate(
        [np.log(reliabilities / (1 - reliabilities)), np.zeros(len(feature_names))]
    )
    # Weight samples by label confidence, so feature weights learned from confident samples resolve ambiguous ones.
    weights = fit_logistic(
        features, posteriors > 0.5, counts * np.abs(2 * posteriors - 1), prior
    ).tolist()
    names = [labeler.__name__ for labeler in LABELERS]
    return SpanClassifier(
        dict(zip(names, reliabilities.tolist())),
        weights[: len(names)],
        dict(zip(feature_names, weights[len(names) :])),
    )


def _apply_labelers(span: Column) -> Column:
    return array(*(labeler(span) for labeler in LABELERS))


def _extract_span_features(span: Column) -> Column:
    """Return coarse features no labeler uses: the kind, alone and crossed with length and preceding punctuation."""
    kind = span["kind"]
    length_bucket = least(log2(F.length(span["value"])).cast("int"), lit(6))
    punctuation = regexp_extract(span["before"], r"([.:,(]?)\s*\z", 1)
    return array(
        kind,
        concat_ws(" of length ", kind, length_bucket),
        concat_ws(" after ", kind, punctuation),
    )


def _without_overlapping_additions(spans: Column) -> Column:
    """Drop non-base spans that overlap a base span or an earlier span. ``spans`` must be sorted."""

    def drop_overlapping_next_base(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["base"]
            | coalesce(span["end"] <= max_ends[i], lit(True)),
        )

    def drop_overlapping_previous(remaining: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                remaining,
                lambda span, i: span["base"]
                | (span["start"] >= _previous_max_end(max_ends, i)),
            )

        return let(prefix_scan(remaining["end"], greatest), filter_spans)

    base_starts = transform(spans, lambda span: when(span["base"], span["start"]))
    next_base_starts = reverse(prefix_scan(reverse(base_starts), least))
    return let(
        let(next_base_starts, drop_overlapping_next_base), drop_overlapping_previous
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Substring cost is linear in text length, so gaps are read from short chunks."""

    def mask_chunks(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk = (start / _CHUNK_CHARS).cast("int")
            length = greatest(end - start, lit(0))
            chunk_text = array_join(
                F.slice(
                    chunks, first_chunk + 1, (length / _CHUNK_CHARS).cast("int") + 2
                ),
                "",
            )
            return substring(chunk_text, start % _CHUNK_CHARS + 1, length)

        def build_segment(span: Column, i: Column) -> Column:
            start = _previous_max_end(max_ends, i)
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= start,
                concat(slice_text(start, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), F.length(text)),
        )

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return let(
        chunks,
        lambda chunks: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: mask_chunks(chunks, max_ends),
        ),
    )


def _previous_max_end(max_ends: Column, i: Column) -> Column:
    return coalesce(get(max_ends, i - 1), lit(0))
