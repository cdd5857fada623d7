"""DuckDB SQL equivalents of the sales reports."""

from shoptide.plans.dimensions_sql import DIM_USER
from shoptide.plans.records_sql import (
    SKUS,
    BRANDS,
    CATEGORIES,
    DATED_ORDERS,
    LINES,
    LINES_WITH_ORDER,
    VALID_TS_RANGE,
    PRODUCTS,
    PROVINCES,
    REPORT_DAY,
    WHOLE_UNIT_SHARE,
    documents,
    allocate_paid_amount,
    string_at,
    total,
    utc_timestamp,
    utc_date,
    whole_number_at,
)

_UNITS = "coalesce(sum(sku_num), 0)::BIGINT AS units"

BRAND_REVENUE_DAILY = f"""
SELECT {utc_date("order_time")} AS dt, a.tm_id, tm_name, count(*) AS lines, {_UNITS},
    {total("final_detail_amount")} AS amount
FROM {allocate_paid_amount(LINES_WITH_ORDER, WHOLE_UNIT_SHARE)} l
LEFT JOIN {SKUS} a ON a.id = l.sku_id LEFT JOIN {BRANDS} b ON b.tm_id = a.tm_id
WHERE order_time IS NOT NULL GROUP BY ALL
"""

STREAM_BRAND_SALES_WINDOWS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, {utc_timestamp("l.create_time")}) - to_minutes(15 * back) AS window_start, tm_id,
    count(*) AS lines, {_UNITS}, {total("line_value")} AS amount
FROM (SELECT *, unnest(range(4)) AS back FROM {LINES} WHERE create_time IS NOT NULL) l
LEFT JOIN {SKUS} a ON a.id = l.sku_id GROUP BY ALL
"""

CATEGORY_SALES_TOTALS = f"""
SELECT ['category3', 'category2', NULL, 'all'][grouping(category2_id, category3_id) + 1] AS grain,
    category2_id, category3_id, count(DISTINCT order_id) AS orders, {_UNITS}, {total("line_value")} AS amount
FROM {LINES} l LEFT JOIN {SKUS} a ON a.id = l.sku_id LEFT JOIN {CATEGORIES} c ON c.id = a.category3_id
GROUP BY ROLLUP (category2_id, category3_id)
"""

PROVINCE_REVENUE_DAILY = f"""
SELECT dt, province_id, name AS province_name, iso_code, count(*) AS orders, count(DISTINCT user_id) AS buyers,
    {total("final_total_amount")} AS amount, {total("benefit_reduce_amount")} AS discount,
    {total("feight_fee")} AS freight
FROM {DATED_ORDERS} o LEFT JOIN {PROVINCES} p ON p.id = province_id GROUP BY ALL
"""

SPU_TOP_BY_CUSTOMER_GROUP = f"""
WITH sales AS (
    SELECT age_group AS user_age_group, gender_name AS user_gender, spu_id, spu_name, {total("line_value")} AS amount
    FROM {LINES_WITH_ORDER} l JOIN {SKUS} a ON a.id = l.sku_id
    LEFT JOIN ({DIM_USER}) u ON u.id = l.user_id LEFT JOIN {PRODUCTS} p ON p.id = a.spu_id
    WHERE spu_id IS NOT NULL GROUP BY ALL
)
SELECT user_age_group, user_gender,
    (row_number() OVER (PARTITION BY user_age_group, user_gender ORDER BY amount DESC, spu_id))::INT AS place,
    spu_id, spu_name, amount
FROM sales QUALIFY place <= 10
"""

FIRST_VS_REPEAT_ORDERS_DAILY = f"""
SELECT dt, if_first_order, count(*) AS orders, {total("final_total_amount")} AS amount,
    {total("benefit_reduce_amount")} AS discount, amount::DOUBLE / orders AS avg_amount
FROM (
    SELECT *, if(user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1,
        '1', '0') AS if_first_order
    FROM {DATED_ORDERS}
)
GROUP BY dt, if_first_order
"""

ORDER_AMOUNT_HOURLY_COMPARE = f"""
SELECT *, sum(amount) OVER (PARTITION BY day_label ORDER BY hr) AS running_amount
FROM (
    SELECT if(dt = {REPORT_DAY}, 'today', 'yesterday') AS day_label, strftime({utc_timestamp("create_time")}, '%H') AS hr,
        count(*) AS orders, {total("final_total_amount")} AS amount
    FROM {DATED_ORDERS} WHERE dt IN ({REPORT_DAY}, {REPORT_DAY} - 1) GROUP BY ALL
)
"""

_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (id IN (SELECT id FROM order_info WHERE order_status = '{status}')) AS {status}"
    for status in ("paid", "cancelled", "done", "refunded")
)

ORDER_STATUS_FUNNEL_DAILY = f"""
SELECT dt, count(*) AS orders, {_STATUS_COUNTS}, avg(epoch_us(paid_at) - epoch_us(create_time)) / 1e6 AS avg_seconds_to_pay
FROM {DATED_ORDERS}
LEFT JOIN (SELECT id, min(operate_time) AS paid_at FROM order_info WHERE order_status = 'paid' GROUP BY id) USING (id)
GROUP BY dt
"""

ORDER_CHANNEL_ATTRIBUTION = f"""
SELECT o.id AS order_id, final_total_amount, mid, ch, ts AS launch_ts
FROM {DATED_ORDERS} o LEFT JOIN start_log l
    ON l.uid = o.user_id::VARCHAR AND l.mid IS NOT NULL
    AND l.ts::HUGEINT * 1000 BETWEEN epoch_us(create_time) - 86400000000 AND epoch_us(create_time)
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY ts DESC, l.seq DESC) = 1
"""

STREAM_SKU_ACTIVITY_DAILY = f"""
WITH events AS (
    SELECT 'view' AS kind, seq AS id, seq, {whole_number_at("doc", "ts")}::HUGEINT AS millis,
        {whole_number_at("doc", "page.item")} AS sku_id, {string_at("doc", "common.mid")} AS mid
    FROM {documents("app_log")}
    WHERE json_type(doc, '$.start') IS DISTINCT FROM 'OBJECT' AND {string_at("doc", "page.page_id")} = 'detail'
    UNION ALL
    SELECT 'table ' || {string_at("doc", "table")}, {whole_number_at("doc", "data.id")}, seq,
        {whole_number_at("doc", "ts")}::HUGEINT * 1000, {whole_number_at("doc", "data.sku_id")}, NULL
    FROM {documents("change_feed_object")} WHERE {string_at("doc", "type")} = 'insert'
), counted AS (
    SELECT * FROM events
    WHERE millis {VALID_TS_RANGE} AND id IS NOT NULL AND sku_id IS NOT NULL
        AND kind IN ('view', 'table cart_info', 'table order_detail', 'table comment_info')
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq) = 1
)
SELECT epoch_ms(millis::BIGINT)::DATE AS dt, sku_id, count(*) FILTER (kind = 'view') AS views,
    count(DISTINCT mid) AS viewers, count(*) FILTER (kind = 'table cart_info') AS cart_adds,
    count(*) FILTER (kind = 'table order_detail') AS order_lines,
    count(*) FILTER (kind = 'table comment_info') AS comments
FROM counted GROUP BY ALL
"""
