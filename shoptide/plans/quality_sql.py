"""DuckDB SQL equivalents of the data quality checks."""

from shoptide.plans.records_sql import (
    LINES,
    ORDERS,
    first_versions,
    total,
    utc_timestamp,
    utc_date,
)


def _misses(table: str, fk_column: str, dimension: str, primary_key: str = "id") -> str:
    return f"""
    SELECT '{fk_column}' AS ref, {fk_column} AS key_id, {utc_timestamp("known")} AS known_at, count(*) AS misses,
        {utc_timestamp("min(received_at)")} AS first_miss
    FROM (SELECT DISTINCT * FROM {table} WHERE {fk_column} IS NOT NULL)
    LEFT JOIN (SELECT {primary_key} AS known_id, min(received_at) AS known FROM {dimension} GROUP BY ALL) ON known_id = {fk_column}
    WHERE known IS NULL OR known > received_at GROUP BY {fk_column}, known
    """


def _count_duplicates_sql(table: str, payload_columns: str) -> str:
    return f"""
    SELECT '{table}' AS source, {utc_date("received_at")} AS arrival_date, count(*) AS rows_in,
        count(*) - count(DISTINCT seq) AS replayed, count(DISTINCT seq) FILTER (seq > first_seq) AS resent,
        rows_in - replayed - resent AS fresh
    FROM (SELECT *, min(seq) OVER (PARTITION BY {payload_columns}) AS first_seq FROM {table}) GROUP BY arrival_date
    """


ORDER_TOTAL_RECONCILE = f"""
SELECT * FROM (
    SELECT o.id AS order_id, count(l.id) AS lines, {total("line_value")} AS line_total,
        coalesce(original_total_amount, 0) - line_total AS line_gap,
        coalesce(final_total_amount, 0)::DECIMAL(38, 2) - coalesce(original_total_amount, 0)
            + coalesce(benefit_reduce_amount, 0) - coalesce(feight_fee, 0) AS pay_gap
    FROM {ORDERS} o LEFT JOIN {LINES} l ON l.order_id = o.id
    GROUP BY o.id, original_total_amount, final_total_amount, benefit_reduce_amount, feight_fee
)
WHERE lines = 0 OR line_gap <> 0 OR pay_gap <> 0
"""

ORDER_JOIN_LOSSES = f"""
SELECT order_detail_id, order_id,
    CASE WHEN o.id IS NULL THEN 'no_order' WHEN l.create_time IS NULL THEN 'no_time' ELSE 'too_far' END AS reason,
    epoch_ms(l.create_time) - epoch_ms(o.create_time) AS gap_ms, line_value
FROM {LINES} l
LEFT JOIN {first_versions("(SELECT * FROM order_info WHERE create_time IS NOT NULL)")} o ON o.id = l.order_id
WHERE (abs(epoch_us(l.create_time) - epoch_us(o.create_time)) <= 20000000) IS NOT TRUE
"""

DIMENSION_LOOKUP_MISSES = " UNION ALL ".join(
    [
        _misses("order_info", "user_id", "user_info"),
        _misses("order_info", "province_id", "base_province"),
        _misses("order_detail", "sku_id", "sku_info"),
        _misses("sku_info", "spu_id", "spu_info"),
        _misses("sku_info", "tm_id", "base_trademark", "tm_id"),
        _misses("sku_info", "category3_id", "base_category3"),
    ]
)

ORDER_LINE_LIST_PRICE = f"""
SELECT order_detail_id, sku_id, order_price, price AS list_price, (order_price - price)::DECIMAL(38, 2) AS price_gap
FROM {LINES} l LEFT JOIN sku_info a ON a.id = l.sku_id AND a.received_at <= l.create_time
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY a.seq DESC) = 1
"""

DELIVERY_REPEATS_REPORT = " UNION ALL ".join(
    [
        _count_duplicates_sql("start_log", "mid, uid, ar, ch, vc, start_info, ts"),
        _count_duplicates_sql(
            "order_detail",
            "id, order_id, sku_id, order_price, sku_num, sku_name, create_time",
        ),
        _count_duplicates_sql(
            "order_info",
            "id, province_id, order_status, user_id, final_total_amount, benefit_reduce_amount, "
            "original_total_amount, feight_fee, expire_time, create_time, operate_time",
        ),
    ]
)
