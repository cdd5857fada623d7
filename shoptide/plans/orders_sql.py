"""The order pipeline queries in DuckDB SQL."""

from shoptide.plans.changes_sql import OBJECT_IMAGES
from shoptide.plans.dimensions_sql import DIM_SKU, DIM_USER
from shoptide.plans.records_sql import (
    CENT_SHARE,
    DATED_ORDERS,
    GENDER_NAME,
    LINES_WITH_ORDER,
    ORDERS,
    PROVINCES,
    REPORT_DAY,
    WHOLE_UNIT_SHARE,
    first_versions,
    latest_versions,
    money_at,
    allocate_paid_amount,
    string_at,
    time_at,
    total,
    utc_timestamp,
    utc_date,
    whole_number_at,
)
from shoptide.schemas import MONEY_TYPE, SOURCE_TABLES, get_primary_key


def _union_with_feed_cte(table: str) -> str:
    """Build CTEs that shadow ``table`` with its stored rows followed by its object feed rows, renumbering ``seq``."""
    extractors = {
        "bigint": whole_number_at,
        "string": string_at,
        "timestamp": time_at,
        MONEY_TYPE: money_at,
    }
    columns = [column.split() for column in SOURCE_TABLES[table].split(", ")]
    stored_columns = ", ".join(
        f"{utc_timestamp(name)} AS {name}" if dtype == "timestamp" else name
        for name, dtype in columns
    )
    feed_columns = ", ".join(
        extractors[dtype]("image", name) for name, dtype in columns
    )
    return f"""stored_{table} AS (SELECT 0 AS part, seq, {stored_columns} FROM {table}), {table} AS (
        SELECT * REPLACE (dense_rank() OVER (ORDER BY part, seq) AS seq)
        FROM (SELECT * FROM stored_{table} UNION ALL SELECT 1, seq, {feed_columns} FROM images WHERE source_table = '{table}')
        WHERE {get_primary_key(table)} IS NOT NULL
    )"""


ORDER_INFO_ENRICH = f"""
SELECT o.seq, o.id, province_id, order_status, user_id,
    final_total_amount, benefit_reduce_amount, original_total_amount, feight_fee,
    {utc_timestamp("o.expire_time")} AS expire_time, {utc_timestamp("o.create_time")} AS create_time,
    {utc_timestamp("o.operate_time")} AS operate_time,
    {utc_date("o.create_time")} AS create_date, strftime({utc_timestamp("o.create_time")}, '%H:%M:%S') AS create_hour,
    if(user_id IS NOT NULL AND o.id = first(o.id) OVER (PARTITION BY user_id ORDER BY o.create_time, o.id), '1', '0')
        AS if_first_order,
    p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
    u.age_group AS user_age_group, u.gender_name AS user_gender
FROM (SELECT DISTINCT * FROM order_info WHERE create_time IS NOT NULL) o
LEFT JOIN {PROVINCES} p ON p.id = province_id
LEFT JOIN ({DIM_USER}) u ON u.id = user_id
"""

ORDER_DETAIL_ENRICH = f"""
SELECT l.seq, l.id, order_id, sku_id, order_price, sku_num, l.sku_name, {utc_timestamp("l.create_time")} AS create_time,
    spu_id, tm_id, category3_id, spu_name, tm_name, category3_name
FROM (SELECT DISTINCT * FROM order_detail) l LEFT JOIN ({DIM_SKU}) a ON a.id = sku_id
"""

_JOINED = f"""(
    SELECT o.* EXCLUDE (seq, id), l.* EXCLUDE (seq, id, create_time), l.id AS order_detail_id,
        coalesce(order_price * sku_num, 0)::DECIMAL(38, 2) AS line_value
    FROM {first_versions(f"({ORDER_DETAIL_ENRICH})")} l JOIN {first_versions(f"({ORDER_INFO_ENRICH})")} o
        ON o.id = l.order_id AND abs(epoch_us(l.create_time) - epoch_us(o.create_time)) <= 20000000
)"""

ORDER_WIDE = f"""
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, order_price AS sku_price, sku_num,
    sku_name, benefit_reduce_amount, feight_fee, original_total_amount, final_total_amount, final_detail_amount,
    if_first_order, province_name, province_area_code, user_age_group, user_gender, create_date AS dt,
    spu_id, tm_id, category3_id, spu_name, tm_name, category3_name
FROM {allocate_paid_amount(_JOINED, WHOLE_UNIT_SHARE)}
"""

ORDER_WIDE_BACKFILL = ORDER_WIDE

FEED_TO_ORDER_WIDE = f"""
WITH images AS {OBJECT_IMAGES}, {", ".join(map(_union_with_feed_cte, SOURCE_TABLES))}
SELECT * FROM ({ORDER_WIDE}) WHERE order_detail_id NOT IN (SELECT id FROM stored_order_detail)
"""

ORDER_WIDE_DATABASE_APPEND = f"""
SELECT dt, count(*) AS lines, count(DISTINCT order_id) AS orders, {total("final_detail_amount")} AS amount,
    coalesce(sum(length(sku_name)), 0)::BIGINT AS sku_name_chars
FROM ({ORDER_WIDE}) GROUP BY dt
"""

FIRST_ORDER_USERS = f"""
SELECT user_id, '1' AS if_consumed, id AS first_order_id, {utc_timestamp("create_time")} AS first_order_time
FROM order_info WHERE user_id IS NOT NULL AND create_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1
"""

FIRST_ORDER_INCREMENTAL = f"""
WITH known AS (SELECT DISTINCT user_id FROM {DATED_ORDERS} WHERE {utc_date("received_at")} < {REPORT_DAY})
SELECT id, o.user_id, k.user_id IS NOT NULL AS known_user,
    if(o.user_id IS NOT NULL AND k.user_id IS NULL
        AND row_number() OVER (PARTITION BY o.user_id ORDER BY create_time, id) = 1, '1', '0') AS if_first_order
FROM {DATED_ORDERS} o LEFT JOIN known k ON k.user_id = o.user_id WHERE {utc_date("received_at")} >= {REPORT_DAY}
"""

ORDER_AMOUNT_SPLIT = f"""
SELECT order_detail_id, order_id, line_value, is_closing, final_detail_amount
FROM {allocate_paid_amount(LINES_WITH_ORDER, WHOLE_UNIT_SHARE)}
"""

ORDER_AMOUNT_SPLIT_CENTS = f"""
SELECT order_detail_id, order_id, final_detail_amount FROM {allocate_paid_amount(LINES_WITH_ORDER, CENT_SHARE)}
"""

ORDER_DAILY_INDEX = f"""
SELECT id, {utc_date("o.create_time")} AS dt, order_status, user_id, province_id, final_total_amount,
    {utc_timestamp("o.create_time")} AS create_time, {utc_timestamp("o.operate_time")} AS operate_time
FROM {latest_versions("(SELECT * FROM order_info WHERE create_time IS NOT NULL)")} o
"""

ORDER_LINE_JSON_PUBLISH = f"""
SELECT DISTINCT seq, order_id::VARCHAR AS msg_key, id, order_id, sku_id, order_price, sku_num, sku_name,
    date_trunc('second', {utc_timestamp("l.create_time")}) AS create_time
FROM order_detail l
"""

STREAM_ORDER_WINDOW_JOIN = """
WITH meetings AS (
    SELECT o.id AS order_id, l.id AS order_detail_id, order_status, sku_num, o.seq AS order_seq, l.seq AS line_seq,
        epoch_us(least(o.received_at, l.received_at)) AS earlier,
        ((epoch_us(greatest(o.received_at, l.received_at)) - 20000000) // 8000000 + 1) * 8000000 AS window_start
    FROM order_info o JOIN order_detail l ON l.order_id = o.id
)
SELECT order_id, order_detail_id, make_timestamp(window_start + 20000000) AS window_end, order_status, sku_num
FROM meetings WHERE window_start <= earlier
QUALIFY row_number() OVER (PARTITION BY order_id, order_detail_id ORDER BY window_start, order_seq, line_seq) = 1
"""

_PROCESSED_LINES = f"""(
    SELECT *, coalesce(
        handled - lag(handled) OVER (PARTITION BY order_id ORDER BY handled, order_detail_id) > 600000000, false
    ) AS expired
    FROM (SELECT *, epoch_us(greatest(received_at, ordered_at)) AS handled FROM {LINES_WITH_ORDER})
)"""

STREAM_ORDER_SPLIT_EXPIRY = f"""
SELECT order_detail_id, order_id, expired, final_detail_amount
FROM {allocate_paid_amount(_PROCESSED_LINES, WHOLE_UNIT_SHARE, "handled, order_detail_id", reset="expired")}
"""

STREAM_FIRST_ORDER_BY_ARRIVAL = f"""
SELECT id, user_id,
    if(user_id IS NOT NULL AND row_number() OVER by_arrival = 1, '1', '0') AS if_first_order,
    user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1 AS is_earliest
FROM {DATED_ORDERS}
WINDOW by_arrival AS (PARTITION BY user_id ORDER BY epoch_us(received_at) // 3000000, create_time, id)
"""

STREAM_ORDER_LOOKUP_AT_ARRIVAL = f"""
SELECT o.id, u.id IS NOT NULL AS user_known, user_level, if(u.id IS NULL, NULL, {GENDER_NAME}) AS user_gender,
    p.name AS province_name
FROM {ORDERS} o
LEFT JOIN user_info u ON u.id = o.user_id AND u.received_at <= o.received_at
LEFT JOIN base_province p ON p.id = o.province_id AND p.received_at <= o.received_at
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY u.seq DESC, p.seq DESC) = 1
"""

STREAM_UNPAID_ORDER_ALERTS = f"""
SELECT o.id, o.user_id, {utc_timestamp("o.expire_time")} AS expire_time, o.final_total_amount,
    CASE WHEN o.id IN (SELECT id FROM order_info WHERE order_status = 'paid') THEN 'paid_late'
        WHEN o.id IN (SELECT id FROM order_info WHERE order_status = 'cancelled') THEN 'cancelled_late'
        ELSE 'open' END AS outcome
FROM {ORDERS} o
WHERE o.expire_time < (SELECT max(received_at) FROM order_info) AND NOT EXISTS (
    SELECT 1 FROM order_info v
    WHERE v.id = o.id AND v.order_status IN ('paid', 'cancelled') AND v.operate_time <= o.expire_time
)
"""
