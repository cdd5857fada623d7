"""DuckDB reference SQL for the CDC queries. Compare ``payload`` values as parsed JSON, since the text may differ."""

from shoptide.plans.records_sql import (
    documents,
    money_at,
    string_at,
    time_at,
    utc_timestamp,
    whole_number_at,
)


def _parse_feed_sql(feed: str) -> str:
    return f"""(
        SELECT *, {string_at("doc", "table")} AS source_table, {string_at("doc", "type")} AS op,
            json_extract(doc, '$.data') AS data
        FROM {documents(feed)}
    )"""


def _cast_failed_sql(*field_names: str) -> str:
    return " OR ".join(
        f"({name} IS NULL AND json_type(image, '$.{name}') <> 'NULL')"
        for name in field_names
    )


_OBJECT_TYPES = "('insert', 'update', 'bootstrap-insert')"
_ROW_ID = """CASE WHEN json_type(image, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    THEN json_extract_string(image, '$.id') END"""

OBJECT_IMAGES = f"""(
    SELECT *, data AS image FROM {_parse_feed_sql("change_feed_object")}
    WHERE source_table <> '' AND op IN {_OBJECT_TYPES} AND json_type(data) = 'OBJECT' AND len(json_keys(data)) > 0
)"""
ARRAY_IMAGES = f"""(
    SELECT * FROM (
        SELECT seq, received_at, source_table, op, unnest(json_extract(data, '$[*]')) AS image,
            unnest(range(json_array_length(data)::BIGINT))::INT AS pos
        FROM {_parse_feed_sql("change_feed_array")} WHERE source_table <> '' AND json_type(data) = 'ARRAY'
    ) WHERE json_type(image) = 'OBJECT'
)"""

CDC_ROUTE_OBJECT_FEED = f"""
SELECT seq, 'ods_' || source_table AS topic, op, {_ROW_ID} AS row_id, image::VARCHAR AS payload FROM {OBJECT_IMAGES}
"""

CDC_ROUTE_ARRAY_FEED = f"""
SELECT seq, pos, 'ods_' || source_table AS topic, {_ROW_ID} AS row_id, image::VARCHAR AS payload
FROM {ARRAY_IMAGES} WHERE op = 'INSERT'
"""

CDC_MERGE_BOTH_FEEDS = f"""
SELECT topic, count(op) AS object_rows, count(pos) AS array_rows, count(DISTINCT row_id) AS distinct_ids
FROM (({CDC_ROUTE_OBJECT_FEED}) UNION ALL BY NAME ({CDC_ROUTE_ARRAY_FEED})) GROUP BY topic
"""

STREAM_RESUME_FROM_POSITION = f"""
SELECT topic, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq,
    (SELECT max(seq) FROM change_feed_object) AS new_position
FROM ({CDC_ROUTE_OBJECT_FEED})
WHERE seq > (SELECT max(seq) FROM change_feed_object WHERE {utc_timestamp("received_at")} < TIMESTAMP '2024-03-16')
GROUP BY topic
"""

CDC_PARSE_ORDERS = f"""
SELECT seq,
    CASE WHEN id IS NULL THEN 'no_id' WHEN create_time IS NULL THEN 'no_create_time'
        WHEN {_cast_failed_sql("province_id", "user_id", "order_status", "final_total_amount", "original_total_amount")}
        THEN 'bad_field' ELSE 'ok' END AS status,
    * EXCLUDE (seq, image)
FROM (
    SELECT seq, image, {whole_number_at("image", "id")} AS id,
        {whole_number_at("image", "province_id")} AS province_id, {whole_number_at("image", "user_id")} AS user_id,
        {string_at("image", "order_status")} AS order_status,
        {money_at("image", "final_total_amount")} AS final_total_amount,
        {money_at("image", "original_total_amount")} AS original_total_amount,
        {time_at("image", "create_time")} AS create_time
    FROM {OBJECT_IMAGES} WHERE source_table = 'order_info'
)
"""

CDC_PARSE_ORDER_LINES = f"""
SELECT seq, pos,
    CASE WHEN id IS NULL THEN 'no_id'
        WHEN {_cast_failed_sql("order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time")}
        THEN 'bad_field' ELSE 'ok' END AS status,
    * EXCLUDE (seq, pos, image)
FROM (
    SELECT seq, pos, image, {whole_number_at("image", "id")} AS id,
        {whole_number_at("image", "order_id")} AS order_id, {whole_number_at("image", "sku_id")} AS sku_id,
        {money_at("image", "order_price")} AS order_price, {whole_number_at("image", "sku_num")} AS sku_num,
        {string_at("image", "sku_name")} AS sku_name, {time_at("image", "create_time")} AS create_time
    FROM {ARRAY_IMAGES} WHERE source_table = 'order_detail' AND op = 'INSERT'
)
"""

CDC_FEED_RECONCILE = f"""
SELECT source_table, {whole_number_at("image", "id")} AS row_id, min(feed) AS only_in,
    {utc_timestamp("min(received_at)")} AS first_received
FROM (
    SELECT 'object' AS feed, source_table, received_at, image FROM {OBJECT_IMAGES} WHERE op = 'insert'
    UNION ALL
    SELECT 'array', source_table, received_at, image FROM {ARRAY_IMAGES} WHERE op = 'INSERT'
)
WHERE row_id IS NOT NULL GROUP BY source_table, row_id HAVING count(DISTINCT feed) = 1
"""

CDC_DROPPED_CHANGES = f"""
SELECT feed, source_table, op,
    CASE WHEN doc IS NULL THEN 'bad_json' WHEN coalesce(source_table, '') = '' THEN 'no_table'
        WHEN wanted IS NOT TRUE THEN 'type_dropped' WHEN filled THEN 'routed' ELSE 'no_data' END AS outcome,
    count(*) AS records
FROM (
    SELECT 'object' AS feed, *, op IN {_OBJECT_TYPES} AS wanted, len(json_keys(data)) > 0 AS filled
    FROM {_parse_feed_sql("change_feed_object")}
    UNION ALL
    SELECT 'array', *, op = 'INSERT', json_type(data) = 'ARRAY' AND list_contains(json_type(data, '$[*]'), 'OBJECT')
    FROM {_parse_feed_sql("change_feed_array")}
)
GROUP BY ALL
"""
