"""Market basket analysis. A basket is the set of distinct SKUs in one order."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, desc, expr, lit

from shoptide.frames import create_empty_df, union_all
from shoptide.operators.bulk_baskets import BulkBaskets
from shoptide.operators.joins import broadcast_if_small, lookup_join
from shoptide.operators.ordered import top_n_per_group
from shoptide.session import materialize, materialize_with_metrics

BLOCK_ARTICLES = 128


class BasketStats:
    """Exact co-purchase statistics for baskets of any size.

    ``regular`` holds one row per basket of up to ``block`` SKUs, which bounds the number of pairs per
    order line; these pairs are partially aggregated before the shuffle. Larger baskets contribute
    equally but are handled by ``bulk``, which is None if there are none.
    """

    def __init__(self, order_lines: DataFrame, block: int = BLOCK_ARTICLES):
        self._contents = regular_items = materialize(
            order_lines.select("order_id", "sku_id").dropna().distinct()
        )
        basket_sizes = self._contents.groupBy("order_id").agg(count("*").alias("size"))
        is_bulk = col("size") > block
        counts = basket_sizes.agg(
            count("*"), count_if(is_bulk), expr("coalesce(sum(size), 0)")
        )
        self._count, bulk_count, self.line_count = counts.first()
        self.bulk: BulkBaskets | None = None
        if bulk_count:
            bulk_sizes = broadcast_if_small(basket_sizes.where(is_bulk))
            self.bulk = BulkBaskets(
                lookup_join(self._contents, bulk_sizes, "order_id", "inner"),
                bulk_count,
                block,
            )
            regular_items = lookup_join(
                self._contents, bulk_sizes, "order_id", "left_anti"
            )
        baskets = regular_items.groupBy("order_id").agg(
            collect_list("sku_id").alias("articles")
        )
        self.regular = baskets.where("size(articles) > 1")

    def top_partners(self, n: int = 5) -> DataFrame:
        """Return each SKU's top ``n`` co-purchased SKUs among those sharing at least two baskets with it."""
        pairs = self._regular_pairs()
        if self.bulk:
            # A pair with no regular basket can only reach the top N if it is in the top N for bulk baskets.
            pairs = (
                self.bulk.with_shared(pairs)
                .selectExpr("sku_id", "other_sku_id", "together + shared AS together")
                .unionByName(self.bulk.best_partners(n))
                .groupBy("sku_id", "other_sku_id")
                .agg(F.max("together").alias("together"))
            )
        ranked = top_n_per_group(
            pairs.where("together >= 2"),
            ["sku_id"],
            [desc("together"), "other_sku_id"],
            n,
        )
        sku_counts = self._contents.groupBy("sku_id").agg(
            count("*").cast("double").alias("baskets")
        )
        ranked = lookup_join(
            lookup_join(ranked, sku_counts, "sku_id"),
            sku_counts.toDF("other_sku_id", "other_baskets"),
            "other_sku_id",
        )
        lift = expr("together / (baskets * other_baskets)") * self._count
        return ranked.select(
            "sku_id", "place", "other_sku_id", "together", lift.alias("lift")
        )

    def partner_counts(self) -> DataFrame:
        """Count each SKU's distinct co-purchased SKUs as ``partners``, omitting SKUs that have none."""
        pairs = self._regular_pairs().withColumn("partners", lit(1))
        if self.bulk:
            pairs = union_all(
                [
                    self.bulk.with_shared(pairs).where("shared = 0"),
                    self.bulk.partner_counts(),
                ]
            )
        return pairs.groupBy("sku_id").agg(F.sum("partners").alias("partners"))

    def _regular_pairs(self) -> DataFrame:
        """Count the regular baskets containing each SKU pair as ``together``."""
        return (
            self.regular.selectExpr("explode(articles) AS sku_id", "articles")
            .selectExpr("sku_id", "explode(articles) AS other_sku_id")
            .where("sku_id <> other_sku_id")
            .groupBy("sku_id", "other_sku_id")
            .agg(count("*").alias("together"))
        )


def find_frequent_itemsets(
    order_lines: DataFrame, item_col: str, min_baskets: int, min_per_mille: int
) -> DataFrame:
    """Find all frequent itemsets of two or more ``item_col`` values using parallel FP-growth.

    Returns the sorted ``items`` with their exact number of ``baskets`` and their ``support``.
    """
    items = materialize(order_lines.select("order_id", item_col).dropna().distinct())
    order_count = items.select("order_id").distinct().count()
    min_support_count = max(min_baskets, -(-order_count * min_per_mille // 1000))
    # Infrequent items cannot be in a frequent itemset. Once they are pruned, the support threshold bounds basket size.
    frequent_items = (
        items.groupBy(item_col)
        .count()
        .where(col("count") >= min_support_count)
        .select(item_col)
    )
    baskets = (
        lookup_join(items, frequent_items, item_col, "left_semi")
        .groupBy("order_id")
        .agg(collect_list(item_col).alias("items"))
    )
    baskets, (basket_count,) = materialize_with_metrics(
        baskets.where("size(items) > 1").select("items"), "count(*)"
    )
    if basket_count < min_support_count:
        return create_empty_df(
            order_lines.sparkSession,
            "items array<bigint>, baskets bigint, support double",
        )
    # FP-growth rounds minSupport * count up; subtracting 0.5 guards against floating-point error.
    model = FPGrowth(minSupport=(min_support_count - 0.5) / basket_count).fit(baskets)
    itemsets = model.freqItemsets.where("size(items) > 1")
    return itemsets.selectExpr(
        "sort_array(items) AS items",
        "freq AS baskets",
        f"freq / {order_count} AS support",
    )
