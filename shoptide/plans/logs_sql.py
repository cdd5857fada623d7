"""The raw-log queries in DuckDB SQL."""

from shoptide.plans.records_sql import (
    VALID_TS_RANGE,
    documents,
    first_versions,
    string_at,
    utc_date,
    whole_number_at,
)

LOG_COLLECT_ROUTE = f"""
SELECT seq,
    CASE WHEN doc IS NULL THEN 'rejected' WHEN json_type(doc, '$.start') = 'OBJECT' THEN 'start' ELSE 'event' END
        AS topic,
    {utc_date("received_at")} AS archive_date, body
FROM {documents("app_log")}
"""

_COMMON_COLUMNS = ", ".join(
    f"{string_at('doc', f'common.{name}')} AS {name}"
    for name in ("mid", "uid", "ar", "ch", "vc")
)

LOG_PARSE_VALIDATE = f"""
SELECT seq,
    CASE WHEN doc IS NULL THEN 'bad_json' WHEN mid IS NULL THEN 'no_device'
        WHEN millis {VALID_TS_RANGE} THEN 'ok' ELSE 'bad_time' END AS status,
    CASE WHEN json_type(doc, '$.start') = 'OBJECT' THEN 'start' WHEN doc IS NOT NULL THEN 'event' END AS kind,
    mid, uid, ar, ch, vc, if(millis {VALID_TS_RANGE}, millis, NULL) AS ts
FROM (SELECT seq, doc, {_COMMON_COLUMNS}, {whole_number_at("doc", "ts")} AS millis FROM {documents("app_log")})
"""

RAW_FIRST_LAUNCHES = first_versions(
    f"(SELECT *, epoch_ms(ts)::DATE AS dt FROM ({LOG_PARSE_VALIDATE}) WHERE status = 'ok' AND kind = 'start')",
    "dt, mid",
)

LOG_TO_DAU_REPORT = f"""
SELECT dt, strftime(epoch_ms(ts), '%H') AS hr, count(*) AS devices,
    (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS day_total
FROM {RAW_FIRST_LAUNCHES} GROUP BY dt, hr
"""

LOG_ARCHIVE_REPLAY = f"""
SELECT archive_date, count(*) AS logs, count(*) FILTER (topic = 'start') AS start_logs,
    count(*) FILTER (topic = 'event') AS event_logs, count(*) FILTER (topic = 'rejected') AS rejected,
    sum(length(body))::BIGINT AS body_chars
FROM ({LOG_COLLECT_ROUTE}) WHERE body IS NOT NULL GROUP BY archive_date
"""

STREAM_DEVICE_SESSIONS = f"""
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000 AS opens
    FROM ({LOG_PARSE_VALIDATE}) WHERE status = 'ok'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM marked
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS logs, count(*) FILTER (kind = 'start') AS start_logs
FROM numbered GROUP BY mid, visit
"""

PAGE_TRAFFIC_DAILY = f"""
WITH shown AS (
    SELECT seq, {string_at("doc", "page.page_id")} AS page_id, {whole_number_at("doc", "page.stay_ms")} AS stay_ms
    FROM {documents("app_log")}
)
SELECT epoch_ms(ts)::DATE AS dt, page_id, count(*) AS views, count(DISTINCT mid) AS devices,
    avg(stay_ms) FILTER (stay_ms >= 0) AS avg_stay_ms
FROM ({LOG_PARSE_VALIDATE}) JOIN shown USING (seq)
WHERE status = 'ok' AND kind = 'event' AND page_id IS NOT NULL GROUP BY dt, page_id
"""
