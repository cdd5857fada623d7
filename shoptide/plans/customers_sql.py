"""DuckDB reference SQL for the customer reports."""

from shoptide.plans.records_sql import AS_OF, DATED_ORDERS, total

USER_ORDER_LOOKUP = """
SELECT u.id AS user_id, count(o.id) > 0 AS has_order, count(DISTINCT o.id) AS orders
FROM (SELECT DISTINCT id FROM user_info) u LEFT JOIN order_info o ON o.user_id = u.id GROUP BY u.id
"""

CUSTOMER_COHORT_REPURCHASE = f"""
WITH placed AS (
    SELECT *, date_trunc('week', min(dt) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM {DATED_ORDERS} WHERE user_id IS NOT NULL
), sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY cohort_week)
SELECT cohort_week, ((dt - cohort_week) // 7)::INT AS week_number, cohort_size, count(DISTINCT user_id) AS buyers,
    count(*) AS orders, {total("final_total_amount")} AS amount
FROM placed JOIN sizes USING (cohort_week) GROUP BY ALL
"""

CUSTOMER_VALUE_SUMMARY = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS amount_fifth
FROM (
    SELECT user_id, count(*) AS orders, {total("final_total_amount")} AS amount,
        ({AS_OF} - max(dt))::INT AS recency_days
    FROM {DATED_ORDERS} WHERE user_id IS NOT NULL GROUP BY user_id
)
"""
