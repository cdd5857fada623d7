"""Reprocessing of malformed messages from the quarantine."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shoptide.frames import union_all
from shoptide.operators.joins import lookup_join
from shoptide.schemas import RAW_TABLES
from shoptide.session import together, resolve_warehouse
from shoptide.sources.inputs import read_table
from shoptide.streaming.collector import LogCollector
from shoptide.streaming.replay import QuarantineReplay
from shoptide.streaming.routing import ChangeRouter

_OUTCOME = """
    CASE WHEN is_known IS NULL THEN 'unknown' WHEN NOT was_broken THEN 'already_handled'
    WHEN NOT is_sound THEN 'still_broken' WHEN NOT is_chosen THEN 'duplicate' ELSE 'replayed' END AS outcome
"""


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    repair_dir: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Route the raw tables, then replay the repairs for their malformed messages into the same topics.

    Returns one row per ``source`` and repair. ``outcome`` is 'unknown' (no matching message), 'already_handled'
    (the original was valid), 'still_broken', 'duplicate' (an earlier repair was applied) or 'replayed'.
    ``delivered`` counts the rows the repair added to its ``topic``, and ``topic_total`` counts all rows in that
    topic from the source. Replay is idempotent: interrupted or repeated runs neither lose nor duplicate records.

    Repairs are read from ``repair_dir``, which defaults to ``data_dir``. Set ``quarantine`` to another warehouse
    to reprocess that warehouse's quarantined messages.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    together(
        spark,
        *(
            partial(job_class(spark, warehouse).run, data_dir)
            for job_class in (LogCollector, ChangeRouter)
        ),
    )
    reports = {}

    def replay_source(source: str) -> None:
        replay = QuarantineReplay(spark, source, quarantine or warehouse, warehouse)
        repairs = replay.apply(
            read_table(spark, repair_dir or data_dir, f"{source}_repair")
        )
        source_seqs = (
            read_table(spark, data_dir, source)
            .selectExpr("seq AS source_seq", "true AS is_known")
            .distinct()
        )
        routed = replay.routed().selectExpr("seq AS source_seq", "topic")
        replay_counts = (
            routed.join(repairs.where("is_chosen"), "source_seq")
            .groupBy("seq", "topic")
            .count()
        )
        replay_counts = lookup_join(
            replay_counts,
            routed.groupBy("topic").agg(count("*").alias("topic_total")),
            "topic",
        )
        columns = (
            "seq",
            "source_seq",
            _OUTCOME,
            "topic",
            "coalesce(count, 0) AS delivered",
            "topic_total",
        )
        report = lookup_join(repairs, source_seqs, "source_seq").join(
            replay_counts, "seq", "left"
        )
        reports[source] = report.selectExpr(f"'{source}' AS source", *columns)

    together(spark, *(partial(replay_source, source) for source in RAW_TABLES))
    return union_all(reports[source] for source in RAW_TABLES)
