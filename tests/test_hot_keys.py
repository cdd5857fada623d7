"""Check that operators match brute-force results with or without skew and split hot keys across tasks."""

from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, groupby
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shoptide.operators.as_of import as_of_join, timeline_join
from shoptide.operators.hot_keys import GROUP_LIMIT_CONF_KEY
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import add_prefix_sum
from tests.support import at, frame, collect_sorted_rows, settings

ORDER = "order_id bigint, original_total_amount decimal(16,2), final_total_amount decimal(16,2)"
ORDER_LINE_SCHEMA = "order_id bigint, handled_at timestamp, order_detail_id bigint, line_value decimal(38,2)"
SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": 32,
    GROUP_LIMIT_CONF_KEY: 2000,
}


@pytest.fixture(params=["whole", "sliced"])
def session(request, spark, strained_spark):
    return spark if request.param == "whole" else strained_spark


def generate_random_orders() -> tuple[list[tuple], list[tuple]]:
    """Generate orders with free items and returns, so running totals match the order total zero, one or many times."""
    rng, orders, lines = Random(5), [], []
    for order_id, size in enumerate([300, 40, *rng.choices(range(1, 7), k=60)]):
        values = [
            Decimal(text)
            for text in rng.choices(
                ["0", "0", "3.33", "-3.33", "6.66", "-6.66", "9.99"], k=size
            )
        ]
        offsets = accumulate(rng.choices([0, 0, 0, 1, 1, 600, 600.001], k=size))
        line_ids = rng.sample(range(1000 * order_id, 1000 * order_id + size), size)
        lines += [
            (order_id, at(offset), *line)
            for offset, *line in zip(offsets, line_ids, values, strict=True)
        ]
        original_total = rng.choice([sum(values), Decimal("9.99")])
        final_total = Decimal(rng.randrange(-500, 9000)) / 100
        orders.append((order_id, original_total, final_total))
    return orders, lines


def allocate_amounts_sequentially(
    orders: list[tuple], lines: list[tuple], expiry_seconds: float
) -> list[tuple]:
    amounts = []
    for order_id, order_lines in groupby(lines, lambda line: line[0]):
        _, original_total, final_total = orders[order_id]
        previous_time = None
        for _, time, line_id, value in order_lines:
            if (
                previous_time is None
                or (time - previous_time).total_seconds() > expiry_seconds
            ):
                running_total = allocated = 0
            running_total += value
            exact_share = (
                Fraction(final_total) * Fraction(value) / Fraction(original_total)
                if original_total
                else 0
            )
            amount = (
                final_total - allocated
                if running_total == original_total
                else int(Fraction(floor(exact_share * 1000 + Fraction(1, 2)), 1000))
            )
            allocated = allocated + amount
            previous_time = time
            amounts.append((line_id, amount))
    return sorted(amounts)


def max_partition_fraction(df) -> float:
    partition_sizes = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count("checked"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("join", [as_of_join, timeline_join])
def test_as_of_joins(session, join):
    rng = Random(7)
    keys = [1] * 5 + [2, 3, 4, None]
    times = [*range(30), None]
    rows = [
        (row_id, rng.choice([*keys, 9]), rng.choice(times)) for row_id in range(200)
    ]
    versions = [
        (rng.choice(keys), rng.choice(times), {"rank": rng.randrange(1000)})
        for _ in range(120)
    ]
    joined_df = join(
        frame(session, "id int, key int, time int", rows),
        frame(session, "key int, known_at int, version struct<rank int>", versions),
        "key",
        "time",
        "id",
    )
    valid_versions = [
        (key, time, version["rank"])
        for key, time, version in versions
        if None not in (key, time)
    ]
    expected = [
        (
            row_id,
            max(
                (
                    r
                    for k, t, r in valid_versions
                    if k == key and time is not None and t <= time
                ),
                default=None,
            ),
        )
        for row_id, key, time in rows
    ]
    assert collect_sorted_rows(joined_df.select("id", "version.rank")) == expected


def test_prefix_sum_excludes_current_row(session):
    result_df = add_prefix_sum(session.range(500), ["id"], "id", "earlier")
    assert collect_sorted_rows(result_df) == [(i, sum(range(i))) for i in range(500)]


def test_lookup_join_mitigates_skew_with_aggregated_lookup_table(spark):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    lookup_df = spark.range(90_000).groupBy(col("id").alias("key")).count()
    with settings(spark, SKEW_TEST_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, "key").selectExpr(
            "load % count AS checked"
        )
        assert max_partition_fraction(joined_df) < 0.1
