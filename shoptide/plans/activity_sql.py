"""DuckDB reference SQL for the daily active device queries."""

from shoptide.plans.logs_sql import RAW_FIRST_LAUNCHES
from shoptide.plans.records_sql import (
    DATED_ORDERS,
    FIRST_LAUNCHES,
    LAUNCHES,
    REPORT_DAY,
    utc_date,
)

_FIRST_DAYS = f"(SELECT mid, min(dt) AS first_dt FROM {LAUNCHES} GROUP BY mid)"

DAU_FIRST_LAUNCH_TABLE = f"""
SELECT dt, mid, uid, ar, ch, vc, hr, strftime(epoch_ms(ts), '%M') AS min, strftime(epoch_ms(ts), '%S') AS sec, ts
FROM {FIRST_LAUNCHES}
"""

STREAM_NEW_DEVICE_TABLE = f"""
SELECT mid, dt, uid, ar, ch, vc, ts FROM {LAUNCHES} QUALIFY row_number() OVER (PARTITION BY mid ORDER BY dt, seq) = 1
"""

STREAM_DAU_BY_ARRIVAL_DAY = f"""
SELECT {utc_date("received_at")} AS arrival_date, mid, uid, ar, ch, vc, ts FROM {LAUNCHES}
QUALIFY row_number() OVER (PARTITION BY arrival_date, mid ORDER BY seq) = 1
"""

DAU_NEW_PER_INTERVAL = f"""
SELECT epoch_ms(epoch_us(received_at) // 3000000 * 3000) AS interval_start, count(*) AS new_devices
FROM {FIRST_LAUNCHES} GROUP BY interval_start
"""

STREAM_DAU_DAY_CLOSE = f"""
SELECT dt, hr, count(*) FILTER ({utc_date("received_at")} <= dt) AS devices,
    count(*) FILTER ({utc_date("received_at")} > dt) AS late_devices
FROM {FIRST_LAUNCHES} GROUP BY dt, hr
"""

DAU_MERGE_RAW_LOGS = f"""
SELECT dt, mid, ch, ts, 'stored' AS origin FROM {FIRST_LAUNCHES}
UNION ALL
SELECT dt, mid, ch, ts, 'new' FROM {RAW_FIRST_LAUNCHES} ANTI JOIN {FIRST_LAUNCHES} USING (dt, mid)
"""

DAU_REALTIME_TOTAL = f"""
SELECT 'dau' AS id, '新增日活' AS name, count(DISTINCT mid) AS value FROM {LAUNCHES} WHERE dt = {REPORT_DAY}
UNION ALL
SELECT 'new_mid', '新增设备', count(*) FROM {_FIRST_DAYS} WHERE first_dt = {REPORT_DAY}
"""

DAU_REALTIME_HOUR = f"""
SELECT if(dt = {REPORT_DAY}, 'today', 'yesterday') AS day_label, hr, count(*) AS value
FROM {FIRST_LAUNCHES} WHERE dt IN ({REPORT_DAY}, {REPORT_DAY} - 1) GROUP BY ALL
"""

DAU_DAILY_TOTALS = f"""
WITH days AS (
    SELECT dt, count(*) AS dau, count(*) FILTER (dt = first_dt) AS new_mid
    FROM {FIRST_LAUNCHES} JOIN {_FIRST_DAYS} USING (mid) GROUP BY dt
)
SELECT d.*, d.dau - coalesce(p.dau, 0) AS dau_change FROM days d LEFT JOIN days p ON p.dt = d.dt - 1
"""

DAU_BY_ATTRIBUTE = " UNION ALL ".join(
    f"SELECT dt, '{name}' AS attribute, {name} AS label, count(*) AS devices FROM {FIRST_LAUNCHES} GROUP BY ALL"
    for name in ("ch", "vc", "ar")
)

ACTIVE_DEVICES_ROLLING = f"""
SELECT d.dt, count(DISTINCT mid) FILTER (l.dt = d.dt) AS dau, count(DISTINCT mid) FILTER (l.dt > d.dt - 7) AS active_7d,
    count(DISTINCT mid) AS active_30d, dau / active_30d AS stickiness
FROM (SELECT DISTINCT dt FROM {LAUNCHES}) d JOIN {FIRST_LAUNCHES} l ON l.dt BETWEEN d.dt - 29 AND d.dt
GROUP BY d.dt
"""

DEVICE_RETENTION_BY_CHANNEL = f"""
WITH cohorts AS (SELECT * FROM {FIRST_LAUNCHES} QUALIFY dt = min(dt) OVER (PARTITION BY mid))
SELECT c.dt AS cohort_date, c.ch, count(DISTINCT mid) AS devices, count(*) FILTER (l.dt = c.dt + 1) AS day1,
    count(*) FILTER (l.dt = c.dt + 7) AS day7, count(*) FILTER (l.dt = c.dt + 30) AS day30
FROM cohorts c JOIN {FIRST_LAUNCHES} l USING (mid) GROUP BY c.dt, c.ch
"""

DEVICE_PROFILE_TABLE = f"""
WITH streaks AS (
    SELECT mid, count(*) AS days
    FROM (SELECT mid, dt - (row_number() OVER (PARTITION BY mid ORDER BY dt))::INT AS streak FROM {FIRST_LAUNCHES})
    GROUP BY mid, streak
)
SELECT mid, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days,
    count(DISTINCT seq) AS launches, (SELECT max(days) FROM streaks s WHERE s.mid = l.mid) AS longest_streak,
    first(vc ORDER BY ts DESC, seq DESC) AS last_vc
FROM {LAUNCHES} l GROUP BY mid
"""

ACTIVE_USER_ORDER_CONVERSION = f"""
SELECT a.dt, count(*) AS active_users, count(b.uid) AS buyers, buyers / active_users AS conversion
FROM (SELECT DISTINCT dt, uid FROM {LAUNCHES} WHERE uid <> '') a
LEFT JOIN (SELECT DISTINCT dt, user_id::VARCHAR AS uid FROM {DATED_ORDERS}) b ON a.dt = b.dt AND a.uid = b.uid
GROUP BY a.dt
"""

LATE_LAUNCH_REPORT = f"""
SELECT dt, arrival_date, (arrival_date - dt)::INT AS days_late, count(*) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM (SELECT dt, {utc_date("received_at")} AS arrival_date FROM {FIRST_LAUNCHES}) GROUP BY dt, arrival_date
"""

APP_VERSION_HEALTH = f"""
SELECT dt, vc, count(*) AS launches, count(*) FILTER (gap <= 60000 AND origins <= 5) AS restarts,
    count(*) FILTER (origins > 5) AS shared_launches,
    count(*) FILTER (start_info.loading_ms > 3000) AS slow_launches,
    avg(start_info.loading_ms) FILTER (start_info.loading_ms >= 0) AS avg_loading_ms
FROM (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid, vc ORDER BY ts) AS gap,
        count(DISTINCT (ar, ch)) OVER (PARTITION BY dt, mid) AS origins
    FROM (SELECT DISTINCT * EXCLUDE (seq, received_at) FROM {LAUNCHES})
)
GROUP BY dt, vc
"""
