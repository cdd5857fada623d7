"""The dimension queries in DuckDB SQL."""

from shoptide.plans.changes_sql import ARRAY_IMAGES, OBJECT_IMAGES
from shoptide.plans.records_sql import (
    SKUS,
    AS_OF,
    BRANDS,
    CATEGORIES,
    GENDER_NAME,
    PRODUCTS,
    PROVINCES,
    USERS,
    age_group,
    money_at,
    string_at,
    utc_timestamp,
    utc_date,
    whole_number_at,
)

DIM_PROVINCE = f"SELECT id, name, area_code, iso_code FROM {PROVINCES}"
DIM_TRADEMARK = f"SELECT tm_id AS id, tm_name FROM {BRANDS}"
DIM_CATEGORY3 = f"SELECT id, name, category2_id FROM {CATEGORIES}"
DIM_SPU = f"SELECT id, spu_name FROM {PRODUCTS}"

DIM_USER = f"""
SELECT id, user_level, birthday, gender, {age_group(AS_OF)} AS age_group, {GENDER_NAME} AS gender_name FROM {USERS}
"""

DIM_SKU = f"""
SELECT a.id, a.spu_id, a.price, a.sku_name, a.tm_id, a.category3_id, {utc_timestamp("a.create_time")} AS create_time,
    c.name AS category3_name, p.spu_name, b.tm_name
FROM {SKUS} a
LEFT JOIN {CATEGORIES} c ON c.id = a.category3_id
LEFT JOIN {PRODUCTS} p ON p.id = a.spu_id
LEFT JOIN {BRANDS} b ON b.tm_id = a.tm_id
"""

STREAM_DIM_SKU_AT_ARRIVAL = f"""
WITH known AS (
    SELECT a.id,
        (SELECT tm_name FROM base_trademark d
            WHERE d.tm_id = a.tm_id AND d.received_at <= a.received_at ORDER BY d.seq DESC LIMIT 1) AS tm_name,
        (SELECT name FROM base_category3 d
            WHERE d.id = a.category3_id AND d.received_at <= a.received_at ORDER BY d.seq DESC LIMIT 1)
            AS category3_name,
        (SELECT spu_name FROM spu_info d
            WHERE d.id = a.spu_id AND d.received_at <= a.received_at ORDER BY d.seq DESC LIMIT 1) AS spu_name
    FROM {SKUS} a
)
SELECT k.*, k.tm_name IS DISTINCT FROM n.tm_name OR k.category3_name IS DISTINCT FROM n.category3_name
    OR k.spu_name IS DISTINCT FROM n.spu_name AS is_stale
FROM known k JOIN ({DIM_SKU}) n USING (id)
"""

DIM_USER_MERGE_FEED = f"""
WITH changes AS (
    SELECT {whole_number_at("image", "id")} AS id, {string_at("image", "user_level")} AS user_level,
        {string_at("image", "birthday")} AS birthday, {string_at("image", "gender")} AS gender
    FROM {OBJECT_IMAGES} WHERE source_table = 'user_info' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, user_level, birthday, gender, 'kept' AS action FROM {USERS} ANTI JOIN changes USING (id)
UNION ALL
SELECT c.*, CASE WHEN s.id IS NULL THEN 'inserted'
    WHEN c.user_level IS DISTINCT FROM s.user_level OR c.birthday IS DISTINCT FROM s.birthday
        OR c.gender IS DISTINCT FROM s.gender THEN 'updated' ELSE 'unchanged' END
FROM changes c LEFT JOIN {USERS} s ON s.id = c.id
"""

SKU_SNAPSHOT_WITH_DELETES = f"""
WITH changes AS (
    SELECT op, {whole_number_at("image", "id")} AS id, {money_at("image", "price")} AS price,
        {string_at("image", "sku_name")} AS sku_name, {whole_number_at("image", "tm_id")} AS tm_id
    FROM {ARRAY_IMAGES} WHERE source_table = 'sku_info' AND op IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
)
SELECT id, price, sku_name, tm_id, 'stored' AS origin FROM {SKUS} ANTI JOIN changes USING (id)
UNION ALL
SELECT id, price, sku_name, tm_id, 'feed' FROM changes WHERE op <> 'DELETE'
"""

USER_AGE_GROUP_REFRESH = f"""
SELECT id, {age_group(utc_date("received_at"))} AS old_group, {age_group("DATE '2025-01-01'")} AS new_group
FROM {USERS} WHERE old_group <> new_group
"""

SKU_PRICE_HISTORY = f"""
WITH openings AS (
    SELECT id, seq, price, {utc_timestamp("received_at")} AS valid_from FROM (SELECT DISTINCT * FROM sku_info)
    WINDOW w AS (PARTITION BY id ORDER BY seq)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT id AS sku_id, (row_number() OVER w)::INT AS version, price, valid_from, lead(valid_from) OVER w AS valid_to,
    lead(seq) OVER w IS NULL AS is_current
FROM openings WINDOW w AS (PARTITION BY id ORDER BY seq)
"""
