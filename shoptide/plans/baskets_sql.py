"""Brute-force DuckDB reference SQL for the co-purchase report."""

from shoptide.plans.records_sql import LINES

BASKET_ITEMS = f"SELECT DISTINCT order_id, sku_id FROM {LINES} WHERE order_id IS NOT NULL AND sku_id IS NOT NULL"

SKU_COPURCHASE_TOP = f"""
WITH members AS ({BASKET_ITEMS}), counts AS (SELECT sku_id, count(*) AS baskets FROM members GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS together
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT p.sku_id, (row_number() OVER (PARTITION BY p.sku_id ORDER BY together DESC, other_sku_id))::INT AS place,
    other_sku_id, together, together * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM pairs p JOIN counts a ON a.sku_id = p.sku_id JOIN counts b ON b.sku_id = other_sku_id QUALIFY place <= 5
"""
