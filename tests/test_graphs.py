"""Compare identity groups and basket statistics with brute-force Python reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from shoptide.operators.baskets import BasketStats
from shoptide.operators.centrality import centrality
from shoptide.operators.components import connected_components
from shoptide.plans.activity import device_user_identity_groups
from shoptide.plans.baskets import frequent_category_sets, sku_copurchase_rank
from shoptide.plans.records_sql import SKUS, LINES
from tests.support import connect_duckdb, frame, get_physical_plan, collect_sorted_rows


def expected_components(device_user_pairs: list[tuple]) -> list[tuple]:
    neighbors = defaultdict(set)
    for mid, uid in device_user_pairs:
        neighbors["device", mid].update([("user", uid)] if uid else [])
        neighbors["user", uid].add(("device", mid))
    rows, visited = [], set()
    for start in [node for node in neighbors if node[0] == "device"]:
        if start in visited:
            continue
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - component
        visited |= component
        devices = [node_id for node_type, node_id in component if node_type == "device"]
        rows += [
            (mid, min(devices), len(devices), len(component) - len(devices))
            for mid in devices
        ]
    return sorted(rows)


def build_baskets(lines: list[tuple]) -> list[set]:
    baskets = defaultdict(set)
    for order_id, item in lines:
        if order_id is not None and item is not None:
            baskets[order_id].add(item)
    return list(baskets.values())


def count_cooccurrences(baskets: list[set]) -> Counter:
    return Counter(pair for basket in baskets for pair in permutations(basket, 2))


def expected_pagerank(baskets: list[set]) -> list[tuple]:
    cooccurrences = count_cooccurrences(baskets)
    sku_index = {
        sku: i for i, sku in enumerate(sorted({sku for sku, _ in cooccurrences}))
    }
    weights = np.zeros((len(sku_index), len(sku_index)))
    for (sku, neighbor), count in cooccurrences.items():
        weights[sku_index[sku], sku_index[neighbor]] = count
    coefficients = np.eye(len(sku_index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(sku_index), 0.15 / len(sku_index))
    )
    return [
        (sku, np.count_nonzero(weights[i]), pytest.approx(scores[i], rel=1e-6))
        for sku, i in sku_index.items()
    ]


def expected_top_neighbors(baskets: list[set], top_n: int) -> list[tuple]:
    sku_counts = Counter(sku for basket in baskets for sku in basket)
    cooccurrences = count_cooccurrences(baskets)
    rows = []
    for sku in sorted(sku_counts):
        ranked = sorted(
            (-n, neighbor)
            for (source_sku, neighbor), n in cooccurrences.items()
            if source_sku == sku and n >= 2
        )
        for rank, (negated_count, neighbor) in enumerate(ranked[:top_n], 1):
            lift = (
                -negated_count * len(baskets) / (sku_counts[sku] * sku_counts[neighbor])
            )
            rows.append((sku, rank, neighbor, -negated_count, pytest.approx(lift)))
    return rows


def test_identity_groups(spark, data_dir):
    device_user_pairs = (
        connect_duckdb(data_dir)
        .sql("SELECT mid, uid FROM start_log WHERE mid <> ''")
        .fetchall()
    )
    assert collect_sorted_rows(
        device_user_identity_groups(spark, str(data_dir))
    ) == expected_components(device_user_pairs)


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain_edges = [(node, node + 1) for node in range(600)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1400)]
    edges_df = frame(
        spark, "a bigint, b bigint", [*chain_edges, *star_edges, (5000, 5000)]
    )
    members = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(601)), list(range(1000, 1400))]


def test_copurchase_rank(spark, data_dir):
    lines = (
        connect_duckdb(data_dir).sql(f"SELECT order_id, sku_id FROM {LINES}").fetchall()
    )
    assert collect_sorted_rows(
        sku_copurchase_rank(spark, str(data_dir))
    ) == expected_pagerank(build_baskets(lines))


@pytest.mark.parametrize("bulk_sizes", [[40, 25, 25, 9, 5], [44, 42], [30]])
def test_bulk_basket_stats_match_brute_force(spark, side_by_side, bulk_sizes):
    def check(bulk_sizes):
        rng = Random(3)
        sizes = [*bulk_sizes, *rng.choices([1, 2, 3, 4], k=40)]
        lines = [
            (order_id, sku)
            for order_id, size in enumerate(sizes)
            for sku in rng.sample(range(45), size)
        ]
        lines += [lines[0], (None, 1), (1, None), (99, 99)]
        stats = BasketStats(
            frame(spark, "order_id bigint, sku_id bigint", lines), block=4
        )
        baskets = build_baskets(lines)
        assert collect_sorted_rows(stats.top_partners(3)) == expected_top_neighbors(
            baskets, 3
        )
        assert collect_sorted_rows(
            stats.partner_counts().join(centrality(stats), "sku_id")
        ) == expected_pagerank(baskets)

    side_by_side(check)


@pytest.mark.parametrize("block", [3, 128])
def test_pagerank_iterations_do_not_broadcast_skus(spark, monkeypatch, block):
    baskets = [[1, 2], [2, 3], [1, 2, 3, 4], [4, 5], [6]]
    lines = [(order_id, sku) for order_id, skus in enumerate(baskets) for sku in skus]
    stats = BasketStats(frame(spark, "order_id bigint, sku_id bigint", lines), block)
    dataframe_cls, plans = type(stats.regular), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record_plan)
    scores = collect_sorted_rows(centrality(stats))
    assert scores == [
        (sku, score) for sku, _, score in expected_pagerank(build_baskets(lines))
    ]
    assert len(plans) > 2
    assert not re.findall(r"BroadcastHashJoin \[[^]]*sku_id", "".join(plans))


def test_full_catalog_orders_avoid_pairwise_expansion(spark):
    num_skus = 50_000
    stats = BasketStats(
        spark.range(3 * num_skus).selectExpr("id % 3 AS order_id", "id div 3 AS sku_id")
    )
    assert collect_sorted_rows(stats.partner_counts().groupBy("partners").count()) == [
        (num_skus - 1, num_skus)
    ]
    top_neighbors_df = stats.top_partners(1).groupBy("other_sku_id", "together").count()
    assert collect_sorted_rows(top_neighbors_df) == [(0, 3, num_skus - 1), (1, 3, 1)]


def test_frequent_category_sets(spark, data_dir):
    sql = (
        f"SELECT order_id, category3_id FROM {LINES} l JOIN {SKUS} a ON a.id = l.sku_id"
    )
    baskets = build_baskets(connect_duckdb(data_dir).sql(sql).fetchall())
    categories = sorted(set().union(*baskets))
    expected, candidates = [], list(combinations(categories, 2))
    while candidates:
        counts = {
            itemset: sum(basket.issuperset(itemset) for basket in baskets)
            for itemset in candidates
        }
        frequent = {
            itemset: n
            for itemset, n in counts.items()
            if n >= 3 and 200 * n >= len(baskets)
        }
        expected += [
            (",".join(map(str, itemset)), len(itemset), n, n / len(baskets))
            for itemset, n in frequent.items()
        ]
        candidates = [
            (*itemset, category)
            for itemset in frequent
            for category in categories
            if category > itemset[-1]
        ]
    assert expected
    assert collect_sorted_rows(frequent_category_sets(spark, str(data_dir))) == sorted(
        expected
    )
