"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for as many epochs as its target
requires. A document's virtual finish time is its source's cumulative word count divided by the source's
target. Sorting all queues by that time interleaves the sources in their target proportions at every
point, so the result can be truncated at the budget and read sequentially as a training curriculum.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from shoptide.llm.expressions import extract_words
from shoptide.operators.joins import broadcast_if_small, lookup_join
from shoptide.operators.ordered import (
    RangePartitionedGroups,
    running_sum,
    add_prefix_sum,
)
from shoptide.session import materialize, materialize_as_table

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted and null sources get the ``default`` weight."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(weight_map, "source"), lit(default))
    )


def cycling_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = add_prefix_sum(
            sources.withColumn("unnamed", isnull("source")),
            ["unnamed", "source"],
            "1",
            "rank",
        )
        weight = lit(list(weights))[col("rank") % len(weights)]
        return ranked.select("source", "source_size", weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. Neither building nor applying it shuffles document text."""

    # One row per selected document and epoch; ``words_before`` is its word offset in the mix.
    queue: DataFrame
    _sizes: DataFrame
    # Per source: its size, its target, and its cutoff (the last selected epoch and ``ticket`` sort key).
    _cuts: DataFrame
    _seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row."""
        joined = lookup_join(self._sizes, self._cuts, "origin")
        return joined.select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            self._copies().alias("copies"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return each row of ``documents`` as many times as the plan selects it, preserving all columns."""
        keyed = documents.select(struct("*").alias("document"), *_join_keys())
        repeated = explode(array_repeat(lit(0), self._copies()))
        return (
            lookup_join(keyed, self._cuts, "origin")
            .select("document", repeated)
            .select("document.*")
        )

    def _copies(self) -> Column:
        in_last_epoch = _shuffle_sort_key(col("last.epoch"), self._seed) <= col(
            "last.ticket"
        )
        return coalesce(col("last.epoch") + in_last_epoch.cast("int"), lit(0))


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``documents`` by ``source``, with a budget of ``budget_share`` times the total word count.

    The budget is allocated by weight. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed to the other sources. Documents are never split and the budget is never
    exceeded, so a source can fall short by one document; the unused budget goes to all sources by weight.

    The result is deterministic for the same rows and ``seed``. Null text has zero words, null is a valid
    source, and sources with no words or zero weight are not sampled. Rows with the same ``doc_id``,
    ``text`` and ``source`` are queued as one unit and get the same number of copies. Empty input produces
    an empty mix. Other columns are ignored.
    """
    size = F.size(extract_words("text")).cast("bigint").alias("size")
    sizes = materialize_as_table(documents.select("doc_id", *_join_keys(), size))
    sources = materialize(
        sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = broadcast_if_small(
        _allocate_budget(materialize(weighting(sources)), budget, max_epochs)
    )

    candidates = materialize(_compute_finish_times(sizes, targets, seed))
    queue = add_prefix_sum(
        candidates, ["finish", "origin", "epoch", "ticket"], "size", "words_before"
    )
    queue = queue.where(col("words_before") + col("size") <= budget)
    last_selected = queue.groupBy("origin", "epoch").agg(
        F.max("ticket").alias("ticket")
    )
    last_selected = last_selected.groupBy("origin").agg(
        F.max(struct("epoch", "ticket")).alias("last")
    )
    cutoffs = broadcast_if_small(lookup_join(targets, last_selected, "origin"))
    return MixPlan(
        queue.select(
            "doc_id", "origin.source", "epoch", "size", "finish", "words_before"
        ),
        sizes,
        cutoffs,
        seed,
    )


def _join_keys() -> list[Column]:
    """Return a null-safe join key for the source and a hash fingerprint of the row."""
    return [
        struct("source").alias("origin"),
        xxhash64("doc_id", "text").alias("fingerprint"),
    ]


def _shuffle_sort_key(epoch: Column, seed: int) -> Column:
    """Return a document's deterministic pseudorandom sort key for an epoch."""
    return xxhash64("fingerprint", epoch, lit(seed))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each ``target`` by water-filling: raise the words per unit weight until no more sources are capped."""
    cap = col("source_size").cast("double") * max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(cap, col("weight") * words_per_weight).alias("target")
            return sources.select(
                struct("source").alias("origin"), "source_size", target
            )
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_finish_times(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Expand each document to one row per epoch its source's target requires, with its virtual ``finish`` time."""
    unique_docs = sizes.groupBy("origin", "fingerprint", "doc_id").agg(
        F.sum("size").alias("size")
    )
    last_epoch = ceil(try_divide("target", "source_size")).cast("int") - 1
    epoch = explode(when(last_epoch >= 0, sequence(lit(0), last_epoch))).alias("epoch")
    candidates = (
        lookup_join(unique_docs, targets, "origin")
        .select("*", epoch)
        .withColumn("ticket", _shuffle_sort_key(col("epoch"), seed))
    )
    # Range-partition each source's queue so that a large source is spread across many tasks.
    queues = RangePartitionedGroups(
        candidates.drop("fingerprint", "source_size"), "origin", ["epoch", "ticket"]
    )
    running_totals = queues.preceding(queues.rows, earlier=running_sum("size"))
    finish_time = ((coalesce("earlier", lit(0)) + col("size")) / col("target")).alias(
        "finish"
    )
    return running_totals.select(
        "doc_id", "origin", "epoch", "ticket", "size", finish_time
    )
