"""DuckDB SQL equivalent of the quarantine replay query."""

from shoptide.plans.changes_sql import CDC_ROUTE_ARRAY_FEED, CDC_ROUTE_OBJECT_FEED
from shoptide.plans.logs_sql import LOG_COLLECT_ROUTE
from shoptide.plans.records_sql import documents


def _replay_sql(source: str, routing_sql: str) -> str:
    return f"""(
        WITH judged AS (
            SELECT repair.seq, source_seq,
                CASE WHEN original.seq IS NULL THEN 'unknown' WHEN original.doc IS NOT NULL THEN 'already_handled'
                    WHEN repair.doc IS NULL THEN 'still_broken'
                    WHEN count(repair.doc) OVER (PARTITION BY source_seq ORDER BY repair.seq) > 1 THEN 'duplicate'
                    ELSE 'replayed' END AS outcome
            FROM {documents(f"{source}_repair")} repair
            LEFT JOIN {documents(source)} original ON original.seq = source_seq
        ), added AS (
            SELECT seq, topic FROM ({routing_sql.replace(source, f"{source}_repair")}) JOIN judged USING (seq)
            WHERE outcome = 'replayed'
        ), held AS (SELECT topic FROM ({routing_sql}) UNION ALL SELECT topic FROM added)
        SELECT '{source}' AS source, seq, source_seq, outcome, topic, coalesce(delivered, 0) AS delivered, topic_total
        FROM judged
        LEFT JOIN (SELECT seq, topic, count(*) AS delivered FROM added GROUP BY ALL) USING (seq)
        LEFT JOIN (SELECT topic, count(*) AS topic_total FROM held GROUP BY ALL) USING (topic)
    )"""


QUARANTINE_REPLAY = f"""
{_replay_sql("app_log", LOG_COLLECT_ROUTE)}
UNION ALL {_replay_sql("change_feed_object", CDC_ROUTE_OBJECT_FEED)}
UNION ALL {_replay_sql("change_feed_array", CDC_ROUTE_ARRAY_FEED)}
"""
