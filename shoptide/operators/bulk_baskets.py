"""Co-purchase counts for baskets that are too large to enumerate all SKU pairs.

Two optimizations avoid the pair explosion. SKUs in exactly the same bulk baskets share a signature
(``kind``) and co-occur with the same SKUs there, so only signatures are compared. A signature also
co-occurs with everything in its largest basket, its anchor, so only its other baskets are scanned.
A few orders that each contain the whole catalogue therefore have linear rather than quadratic cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, struct

from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import top_n_per_group
from shoptide.session import materialize

# Hash each SKU's set of baskets to 128 bits, since the set itself is unbounded.
_SIGNATURE_EXPR = """struct(
    max(struct(size, order_id)) AS anchor,
    bit_xor(xxhash64(1, order_id)) AS high,
    bit_xor(xxhash64(2, order_id)) AS low
) AS kind"""


class BulkBaskets:
    """Co-purchase statistics for ``basket_count`` bulk baskets.

    ``members`` has one row per ``order_id`` and ``sku_id``, with the basket's ``size``. Baskets are
    split into blocks of about ``block`` entries, so no single row or task has to hold a whole basket.
    """

    def __init__(self, members: DataFrame, basket_count: int, block: int):
        self.members = members = materialize(members)
        self.count = basket_count
        self._articles = materialize(
            members.groupBy("sku_id").agg(expr(_SIGNATURE_EXPR))
        )
        self._contents = materialize(
            lookup_join(members, self._articles, "sku_id").drop("sku_id").distinct()
        )
        self._meetings = materialize(self._meetings_outside_anchors(block))

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``: the number of bulk baskets that contain both ``sku_id`` and ``other_sku_id``."""
        df = lookup_join(pairs, self._articles, "sku_id")
        df = lookup_join(
            df, self._articles.toDF("other_sku_id", "other_kind"), "other_sku_id"
        )
        join_key = struct("kind", "other_kind").alias("kinds")
        df = lookup_join(
            self._with_in_anchor(df).select("*", join_key),
            self._meetings.select(join_key, "outside"),
            "kinds",
        )
        return df.selectExpr(
            *pairs.columns, "coalesce(outside, 0) + in_anchor AS shared"
        )

    def partner_counts(self) -> DataFrame:
        """Count each SKU's distinct co-purchased SKUs in bulk baskets as ``partners``."""
        sku_counts = self._articles.groupBy(col("kind").alias("other_kind")).agg(
            count("*").alias("articles")
        )
        non_anchor_pairs = lookup_join(
            self._meetings.where("in_anchor = 0"), sku_counts, "other_kind"
        )
        non_anchor_counts = non_anchor_pairs.groupBy("kind").agg(
            F.sum("articles").alias("beyond_anchor")
        )
        partners_expr = "kind.anchor.size - 1 + coalesce(beyond_anchor, 0) AS partners"
        return lookup_join(self._articles, non_anchor_counts, "kind").selectExpr(
            "sku_id", partners_expr
        )

    def best_partners(self, n: int) -> DataFrame:
        """Return candidates for each SKU's top ``n`` co-purchased SKUs, sharing at least two bulk baskets.

        Ties on ``together`` go to the lower id, so only a signature's lowest ids can qualify. Each step
        keeps ``n + 1`` entries because self-pairs are removed at the end.
        """
        lowest_ids = top_n_per_group(self._articles, ["kind"], ["sku_id"], n + 1)
        lowest_ids = lowest_ids.groupBy(col("kind").alias("other_kind")).agg(
            collect_list("sku_id").alias("lowest")
        )
        candidates = lookup_join(
            self._meetings.where("outside + in_anchor >= 2"), lowest_ids, "other_kind"
        ).selectExpr(
            "kind", "explode(lowest) AS other_sku_id", "outside + in_anchor AS together"
        )
        ranked = top_n_per_group(
            candidates, ["kind"], [desc("together"), "other_sku_id"], n + 1
        )
        top_by_signature = ranked.groupBy("kind").agg(
            collect_list(struct("other_sku_id", "together")).alias("best")
        )
        pairs = lookup_join(self._articles, top_by_signature, "kind").selectExpr(
            "sku_id", "inline(best)"
        )
        return pairs.where("sku_id <> other_sku_id")

    def _meetings_outside_anchors(self, block: int) -> DataFrame:
        """Count co-occurrences of each ``kind`` with ``other_kind`` ``outside`` its anchor, and add ``in_anchor``."""
        contents = self._contents.withColumn(
            "blocks", expr(f"(size - 1) div {block} + 1")
        )
        block_key = expr(
            "struct(order_id, pmod(xxhash64(kind), blocks) AS number) AS block"
        )
        blocks = contents.groupBy(block_key).agg(collect_list("kind").alias("others"))
        block_lookups = (
            contents.where("order_id <> kind.anchor.order_id")
            .selectExpr("*", "explode(sequence(0, blocks - 1)) AS number")
            .selectExpr("kind", "struct(order_id, number) AS block")
        )
        cooccurrences = lookup_join(block_lookups, blocks, "block").selectExpr(
            "kind", "explode(others) AS other_kind"
        )
        return self._with_in_anchor(
            cooccurrences.groupBy("kind", "other_kind").agg(count("*").alias("outside"))
        )

    def _with_in_anchor(self, df: DataFrame) -> DataFrame:
        """Add ``in_anchor``: 1 if ``other_kind`` is in the anchor basket of ``kind``, else 0."""
        keyed_df = df.selectExpr(
            "*", "struct(kind.anchor.order_id, other_kind AS kind) AS member"
        )
        memberships = self._contents.selectExpr(
            "struct(order_id, kind) AS member", "1 AS found"
        )
        return lookup_join(keyed_df, memberships, "member").selectExpr(
            *df.columns, "coalesce(found, 0) AS in_anchor"
        )
