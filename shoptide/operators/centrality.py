"""PageRank on the SKU co-purchase graph, computed without materializing its edges.

A SKU's ``weight`` is its weighted degree: its total co-occurrences with other SKUs in baskets. In
terms of ``y = score / weight`` the PageRank equations are, up to a common factor,

    weight * y - damping * (sum of neighbours' y over all co-occurrences) = 1

and the neighbour sum is the sum over the SKU's baskets minus its own contribution. The system is
symmetric and positive definite, so conjugate gradients solve it in a quarter of the iterations that
power iteration needs. The Chronopoulos and Gear (1989) variant takes one query per iteration.

Baskets are hash-partitioned into fixed shards. Each iteration sends a SKU's value once to every shard
that contains it, however many baskets use it there. The values are never collected in one place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from shoptide.frames import union_all
from shoptide.operators.baskets import BasketStats
from shoptide.operators.bulk_baskets import BulkBaskets
from shoptide.operators.joins import (
    BYTES_PER_FIELD,
    broadcast_if_within_limit,
    lookup_join,
)
from shoptide.session import cached, materialize_with_metrics

# Each task holds its shard's SKU values in memory, so shards are added to stay under this many order lines each.
SHARD_LINES = 1_000_000

_STATE_COLUMNS = ("weight", "baskets", "y", "residual", "direction", "effect")
_SCALED_RESIDUAL_EXPR = "residual / weight AS guess"
_SOLVER_AGGREGATES = (
    "sum(residual * guess)",
    "sum(image * guess)",
    "max(abs(residual))",
    "sum(y * weight)",
)


def centrality(
    baskets: BasketStats, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the PageRank ``score`` of each co-purchased ``sku_id``. Scores sum to 1.

    Iteration stops once the residual guarantees that every score is within the relative ``tolerance``.
    """
    bulk = baskets.bulk
    parallelism = baskets.regular.sparkSession.sparkContext.defaultParallelism
    num_shards = parallelism * (baskets.line_count // (parallelism * SHARD_LINES) + 1)
    shard_expr = f"int(pmod(xxhash64(order_id), {num_shards})) AS shard"
    sharded_baskets = baskets.regular.selectExpr("*", shard_expr).repartitionById(
        num_shards, "shard"
    )
    members = sharded_baskets.selectExpr(
        "shard", "order_id", "explode(articles) AS sku_id", "size(articles) AS size"
    )
    # Cache the members sorted by basket to avoid shuffling and sorting them in every iteration.
    with (
        cached(members.sortWithinPartitions("shard", "order_id")) as regular,
        cached(_build_routing_table(regular, num_shards)) as routes,
    ):
        initial_state = (
            (union_all([regular, bulk.members]) if bulk else regular)
            .groupBy("sku_id")
            .agg(
                expr("double(sum(size - 1)) AS weight"),
                expr("double(count(*)) AS baskets"),
            )
            .selectExpr(
                "*", "0D AS y", "1D AS residual", "0D AS direction", "0D AS effect"
            )
        )
        state, (sku_count,) = materialize_with_metrics(initial_state, "count(*)")
        previous_gamma, alpha, total_score = float("inf"), 1.0, 1.0
        while sku_count:
            residuals = state.selectExpr("sku_id", _SCALED_RESIDUAL_EXPR)
            sums = [
                _sum_regular_baskets(residuals, regular, routes, num_shards),
                *([_sum_bulk_baskets(residuals, bulk)] if bulk else []),
            ]
            matvec_df = _with_matvec_product(state, sums, damping)
            state, (gamma, delta, max_residual, total_score) = materialize_with_metrics(
                matvec_df, *_SOLVER_AGGREGATES
            )
            if max_residual <= tolerance:
                break
            beta = gamma / previous_gamma
            previous_gamma, alpha = gamma, gamma / (delta - beta * gamma / alpha)
            state = _advance(state, beta, alpha)
    return state.select(
        "sku_id", (col("y") * col("weight") / total_score).alias("score")
    )


def _build_routing_table(members: DataFrame, num_shards: int) -> DataFrame:
    """Return the ``shards`` that contain each SKU, partitioned and sorted for a join on ``sku_id``."""
    routes = members.groupBy("sku_id").agg(collect_set("shard").alias("shards"))
    return routes.repartition(num_shards, "sku_id").sortWithinPartitions("sku_id")


def _sum_regular_baskets(
    residuals: DataFrame, members: DataFrame, routes: DataFrame, num_shards: int
) -> DataFrame:
    """For each member of a regular basket, return the sum of the basket's scaled residuals as ``received``."""
    # Without the hints, Spark would broadcast the small sides, collecting them to the driver in every iteration.
    routed = routes.join(residuals.hint("merge"), "sku_id").selectExpr(
        "explode(shards) AS shard", "sku_id", "guess"
    )
    member_values = members.join(
        routed.repartitionById(num_shards, "shard").hint("shuffle_hash"),
        ["shard", "sku_id"],
    )
    return member_values.select(
        "sku_id",
        F.sum("guess").over(Window.partitionBy("shard", "order_id")).alias("received"),
    )


def _sum_bulk_baskets(residuals: DataFrame, bulk: BulkBaskets) -> DataFrame:
    """Like ``_sum_regular_baskets``, for baskets that may be too large for one task."""
    member_values = lookup_join(bulk.members, residuals.hint("merge"), "sku_id")
    sums = member_values.groupBy("order_id").agg(F.sum("guess").alias("received"))
    sums = broadcast_if_within_limit(sums, 2 * BYTES_PER_FIELD * bulk.count)
    return lookup_join(bulk.members, sums, "order_id").select("sku_id", "received")


def _with_matvec_product(
    state: DataFrame, sums: list[DataFrame], damping: float
) -> DataFrame:
    """Add the scaled residual ``guess`` and its product with the system matrix, ``image``."""
    return (
        union_all([state.select("sku_id", *_STATE_COLUMNS), *sums])
        .groupBy("sku_id")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in (*_STATE_COLUMNS, "received"))
        )
        .selectExpr("*", _SCALED_RESIDUAL_EXPR)
        .selectExpr(
            "sku_id",
            *_STATE_COLUMNS,
            "guess",
            f"residual - {damping!r}D * (received - baskets * guess) AS image",
        )
    )


def _advance(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction using ``beta``, then the solution and residual with step size ``alpha``."""
    direction_expr = f"(guess + {beta!r}D * direction)"
    matvec_expr = f"(image + {beta!r}D * effect)"
    return state.selectExpr(
        "sku_id",
        "weight",
        "baskets",
        f"y + {alpha!r}D * {direction_expr} AS y",
        f"residual - {alpha!r}D * {matvec_expr} AS residual",
        f"{direction_expr} AS direction",
        f"{matvec_expr} AS effect",
    )
