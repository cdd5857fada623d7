"""Market basket analysis of SKUs and categories. Quantities and duplicate items within an order are ignored."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators.baskets import BasketStats, find_frequent_itemsets
from shoptide.operators.centrality import centrality
from shoptide.plans import records


def sku_copurchase_top(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the ``count`` most frequently co-purchased SKUs for each SKU.

    A pair must occur in at least two orders, and ties are broken by the lower ID. ``lift`` is the
    ratio of observed co-occurrence to that expected if the purchases were independent.
    """
    return BasketStats(records.lines(spark, data_dir)).top_partners(count)


def sku_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score SKUs by their centrality in the co-purchase graph.

    One row per SKU that has co-purchased SKUs (``partners``). ``score`` is its PageRank, with each
    edge weighted by the number of orders containing both SKUs.
    """
    basket_stats = BasketStats(records.lines(spark, data_dir))
    return basket_stats.partner_counts().join(centrality(basket_stats), "sku_id")


def frequent_category_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, min_per_mille: int = 5
) -> DataFrame:
    """Find all frequent itemsets of two or more categories.

    An itemset must appear in at least ``min_baskets`` orders and at least ``min_per_mille`` per thousand
    orders that have a line with a known category. ``category_ids`` lists its categories in ascending order.
    """
    lines_df = records.with_dimension(
        records.lines(spark, data_dir), data_dir, "sku_info", "sku_id", "category3_id"
    )
    return find_frequent_itemsets(
        lines_df, "category3_id", min_baskets, min_per_mille
    ).selectExpr(
        "array_join(cast(items AS array<string>), ',') AS category_ids",
        "size(items) AS set_size",
        "baskets",
        "support",
    )
