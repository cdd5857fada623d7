"""Test job behavior beyond the main output: quarantine, side outputs, reruns and live streaming.

All messages, including the malformed ones, are synthetic test data.
"""

import json
import logging
from datetime import date
from decimal import Decimal

import pytest

from shoptide.catalog import QUERIES
from shoptide.plans import dimensions, orders
from shoptide.plans.orders_sql import FEED_TO_ORDER_WIDE
from shoptide.plans.records import AS_OF
from shoptide.sources.archive import LogArchive
from shoptide.sources.documents import DocumentStore
from shoptide.sources.inputs import read_table
from shoptide.sources.topics import Topic
from shoptide.streaming.activity import (
    ArrivalDayJob,
    DayCloseJob,
    FirstLaunchJob,
    NewDeviceMonitor,
    SessionJob,
)
from shoptide.streaming.alerts import UnpaidAlertJob
from shoptide.streaming.chains import LogChain, OrderChain
from shoptide.streaming.dimensions import ArticleJob
from shoptide.streaming.lines import LineEnricher
from shoptide.streaming.orders import OrderEnricher
from shoptide.streaming.replay import QuarantineReplay
from shoptide.streaming.routing import ChangeRouter, ResumedRouter
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    NOON_MS,
    assert_matches_sql,
    at,
    append_input_rows,
    collect_sorted_rows,
    get_reference_sql,
)

DAY, DAY_MS = 86_400, 86_400_000


@pytest.fixture
def source(spark, tmp_path):
    (tmp_path / "input").mkdir()
    return tmp_path / "input"


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def make_launch_log(mid: str | None, ts: int = NOON_MS) -> dict:
    return {"body": json.dumps({"common": {"mid": mid}, "start": {}, "ts": ts})}


def insert(table: str, **row) -> dict:
    return {"body": json.dumps({"table": table, "type": "insert", "data": row})}


def test_log_pipeline_archives_all_logs_and_quarantines_invalid_launches(
    spark, source, warehouse
):
    logs = [
        make_launch_log("a"),
        make_launch_log(None),
        make_launch_log("b", ts=-1),
        {"body": '{"page": {}}'},
        {"body": "{oops"},
    ]
    append_input_rows(source, "app_log", logs)
    pipeline = LogChain(spark, warehouse).run(source)
    assert [
        body for _, body, _ in collect_sorted_rows(LogArchive(spark, warehouse).read())
    ] == [log["body"] for log in logs]
    assert [row[1] for row in collect_sorted_rows(pipeline.collector.read())] == [
        "start",
        "start",
        "start",
        "event",
        "rejected",
    ]
    quarantined_df = pipeline.launches.quarantine.read().select("seq", "reason", "body")
    assert collect_sorted_rows(quarantined_df) == [
        (2, "no_device", logs[1]["body"]),
        (3, "bad_time", logs[2]["body"]),
    ]
    assert collect_sorted_rows(pipeline.read()) == [(date(2024, 3, 1), "12", 1, 1)]


def test_live_pipeline_processes_new_files_while_running(spark, source, warehouse):
    pipeline = LogChain(spark, warehouse)
    with pipeline.live(source, "200 milliseconds") as queries:
        for device_count, mid in enumerate(["a", "b"], 1):
            append_input_rows(
                source, "app_log", [make_launch_log("a"), make_launch_log(mid)]
            )
            for query in queries:
                query.processAllAvailable()
            assert collect_sorted_rows(pipeline.read().select("devices")) == [
                (device_count,)
            ]
    assert not any(query.isActive for query in queries)


def test_merge_writes_only_changed_date_partitions(spark, source, warehouse, tmp_path):
    append_input_rows(
        source,
        "start_log",
        [{"mid": "a", "ts": NOON_MS}, {"mid": "a", "ts": NOON_MS + DAY_MS}],
    )
    FirstLaunchJob(spark, warehouse).run(source)
    partitions_before = set(tmp_path.glob("warehouse/dwd/first_launch/*/dt=*"))
    append_input_rows(
        source,
        "start_log",
        [{"mid": "a", "ts": NOON_MS + DAY_MS}, {"mid": "b", "ts": NOON_MS}],
    )
    FirstLaunchJob(spark, warehouse).run(source)
    assert [
        path.name
        for path in set(tmp_path.glob("warehouse/dwd/first_launch/*/dt=*"))
        - partitions_before
    ] == ["dt=2024-03-01"]


def test_launch_arriving_at_midnight_is_late(spark, source, warehouse):
    arrivals = {"early": at(-DAY), "just": at(DAY / 2 - 0.001), "late": at(DAY / 2)}
    append_input_rows(
        source,
        "start_log",
        [
            {"mid": mid, "ts": NOON_MS, "received_at": time}
            for mid, time in arrivals.items()
        ],
    )
    job = DayCloseJob(spark, warehouse).run(source)
    assert collect_sorted_rows(job.read()) == [(date(2024, 3, 1), "12", 2, 1)]
    assert collect_sorted_rows(job.late.read().select("mid")) == [("late",)]


def test_new_device_monitor_logs_counts(spark, source, warehouse, caplog):
    append_input_rows(
        source, "start_log", [{"mid": mid, "ts": NOON_MS} for mid in "abca"]
    )
    with caplog.at_level(logging.INFO, "shoptide.streaming.activity"):
        NewDeviceMonitor(spark, warehouse).run(source)
    assert [message for message in caplog.messages if "became active" in message] == [
        "2024-03-01 12:00:00 UTC: 2 devices became active",
        "2024-03-01 12:00:03 UTC: 1 devices became active",
    ]


def test_late_event_merges_sessions_across_midnight(spark, source, warehouse):
    midnight_ms = NOON_MS + DAY_MS // 2
    session_gap_ms = 1_800_000
    for timestamps in (
        [NOON_MS - DAY_MS, midnight_ms - 1, midnight_ms - 1 + 2 * session_gap_ms],
        [midnight_ms - 1 + session_gap_ms],
    ):
        append_input_rows(
            source, "app_log", [make_launch_log("a", ts) for ts in timestamps]
        )
        job = SessionJob(spark, warehouse).run(source)
    assert collect_sorted_rows(job.read().select("start_ts", "logs")) == [
        (NOON_MS - DAY_MS, 1),
        (midnight_ms - 1, 3),
    ]


def test_late_event_merges_into_multi_day_session(spark, source, warehouse):
    for timestamps in (
        [NOON_MS + step * 1_800_000 for step in range(200)],
        [NOON_MS + 1],
    ):
        append_input_rows(
            source, "app_log", [make_launch_log("a", ts) for ts in timestamps]
        )
        job = SessionJob(spark, warehouse).run(source)
    assert collect_sorted_rows(job.read().select("start_ts", "logs")) == [
        (NOON_MS, 201)
    ]


def test_arrival_day_job_deduplicates_across_restarts_and_accepts_late_files(
    spark, source, warehouse
):
    batches = (
        [("a", "first", 0)],
        [("a", "again", 5)],
        [("a", "next month", 30 * DAY)],
        [("b", "first", 6)],
    )
    for launches in batches:
        rows = [
            {"mid": mid, "ch": ch, "ts": NOON_MS, "received_at": at(offset)}
            for mid, ch, offset in launches
        ]
        append_input_rows(source, "start_log", rows)
        job = ArrivalDayJob(spark, warehouse).run(source)
    assert collect_sorted_rows(job.read().select("mid", "ch")) == [
        ("a", "first"),
        ("a", "next month"),
        ("b", "first"),
    ]


def test_dashboard_queries_prune_date_partitions(spark, source, warehouse):
    for launches in [("a", 0), ("b", 0), ("c", -1), ("c", 5)], [("a", -9)]:
        append_input_rows(
            source,
            "start_log",
            [{"mid": mid, "ts": NOON_MS + days * DAY_MS} for mid, days in launches],
        )
        totals_df = QUERIES["dau_realtime_total"](spark, source, warehouse=warehouse)
    hourly_df = QUERIES["dau_realtime_hour"](spark, source, warehouse=warehouse)
    assert collect_sorted_rows(totals_df.select("id", "value")) == [
        ("dau", 2),
        ("new_mid", 1),
    ]
    assert collect_sorted_rows(hourly_df) == [
        ("today", "12", 2),
        ("yesterday", "12", 1),
    ]
    assert {path.split("/")[-2] for path in totals_df.inputFiles()} == {"dt=2024-03-01"}
    assert {path.split("/")[-2] for path in hourly_df.inputFiles()} == {
        "dt=2024-03-01",
        "dt=2024-02-29",
    }


def test_both_cdc_feeds_preserve_edge_case_values_and_large_payloads(
    spark, source, warehouse
):
    digits = "1234567890" * 4
    values = [
        "1e400",
        f"0.{digits}1",
        "9" * 1500,
        '"a\\ud83db"',
        f'"{"x" * 21_000_000}"',
        "[" * 1100 + "]" * 1100,
    ]
    payloads = [f'{{"id":{digits},"v":{value}}}' for value in values]
    for feed, op, template in ("change_feed_object", "insert", "{}"), (
        "change_feed_array",
        "INSERT",
        "[{}]",
    ):
        append_input_rows(
            source,
            feed,
            [
                {"body": f'{{"table":"t","type":"{op}","data":{template.format(row)}}}'}
                for row in payloads
            ],
        )
    routed_rows = (
        ChangeRouter(spark, warehouse)
        .run(source)
        .read()
        .orderBy("origin", "seq")
        .collect()
    )
    assert [
        (row.row_id, row.payload == payload)
        for row, payload in zip(routed_rows, payloads * 2)
    ] == [(digits, True)] * 12


def test_documents_are_upserted_and_fetched_by_index_and_id(spark, source, warehouse):
    ids = ["7", '"7"', "7.0", "7e0", "-0", "9" * 30, '""', "true"]
    bodies = [
        f'{{"table": "t", "type": "update", "data": {{"id": {doc_id}, "a": null}}}}'
        for doc_id in ids
    ]
    append_input_rows(source, "change_feed_object", [{"body": body} for body in bodies])
    stored_df = QUERIES["doc_store_upsert"](spark, source, warehouse).select(
        "doc_id", "seq", "field_count"
    )
    assert collect_sorted_rows(stored_df) == [
        ("-0", 5, 2),
        ("7", 2, 2),
        ("9" * 30, 6, 2),
    ]
    store = DocumentStore(spark, warehouse)
    store.put("t", 7, {"cast": [{"name": "晴"}]})
    store.put("new index", "it's", '{"x": 1e400}')
    keys = ("t", "7"), ("new index", "it's"), ("T", "7")
    assert [store.get(*key) for key in keys] == [
        '{"cast":[{"name":"晴"}]}',
        '{"x":1e400}',
        None,
    ]
    with pytest.raises(ValueError):
        store.put("t", 8, "[]")


def test_replay_releases_only_repaired_records_from_quarantine(
    spark, source, warehouse
):
    append_input_rows(
        source, "app_log", [{"body": "{oops"}, {"body": None}, make_launch_log("a")]
    )
    repairs = [(1, "{"), (1, '{"start": {}}'), (1, "{}"), (3, "{}"), (9, "{}")]
    append_input_rows(
        source,
        "app_log_repair",
        [{"source_seq": seq, "body": body} for seq, body in repairs],
    )
    for name in (
        "change_feed_object",
        "change_feed_array",
        "change_feed_object_repair",
        "change_feed_array_repair",
    ):
        append_input_rows(source, name, [])
    assert [
        row[3:]
        for row in collect_sorted_rows(
            QUERIES["quarantine_replay"](spark, source, warehouse)
        )
    ] == [
        ("still_broken", None, 0, None),
        ("replayed", "start", 1, 2),
        ("duplicate", None, 0, None),
        ("already_handled", None, 0, None),
        ("unknown", None, 0, None),
    ]
    assert collect_sorted_rows(
        QuarantineReplay(spark, "app_log", warehouse, warehouse).held().select("seq")
    ) == [(2,)]


@pytest.mark.parametrize("step", [1, -1])
def test_queries_sharing_a_warehouse_do_not_interfere(
    spark, awkward, tmp_path, side_by_side, step
):
    query_names = [
        "stream_brand_sales_windows",
        "sku_snapshot_with_deletes",
        "dim_user_merge_feed",
        "user_age_group_refresh",
    ]
    shared_query_names = ["dim_sku", "dim_user", "order_detail_enrich", "order_wide"]

    def check(step):
        for name in [
            *(query_names + shared_query_names)[::step],
            *shared_query_names[:2],
        ]:
            assert_matches_sql(
                QUERIES[name](spark, str(awkward), str(tmp_path / str(step))),
                awkward,
                get_reference_sql(name),
            )

    side_by_side(check)


def test_router_quarantines_malformed_bodies_and_rows_without_a_key(
    spark, source, warehouse
):
    valid_messages = [
        insert("base_trademark", tm_id="7"),
        insert("never_seen", note="needs no key"),
    ]
    append_input_rows(
        source,
        "change_feed_object",
        [
            *valid_messages,
            insert("user_info", id="n/a"),
            {"body": "[1]"},
            {"body": None},
        ],
    )
    router = ChangeRouter(spark, warehouse, ["change_feed_object"]).run(source)
    assert collect_sorted_rows(router.read().select("seq", "topic")) == [
        (1, "ods_base_trademark"),
        (2, "ods_never_seen"),
        (3, "ods_user_info"),
    ]
    quarantined_df = router.quarantine.read().select("seq", "reason", "body")
    assert collect_sorted_rows(quarantined_df) == [
        (3, "no_key", '{"id":"n/a"}'),
        (4, "bad_json", "[1]"),
        (5, "bad_json", None),
    ]


def test_router_handles_large_bulk_insert(spark, source, warehouse):
    rows = [{"id": str(i), "sku_name": "x" * 50} for i in range(100_000)]
    append_input_rows(
        source,
        "change_feed_array",
        [
            {
                "body": json.dumps(
                    {"table": "order_detail", "type": "INSERT", "data": rows}
                )
            }
        ],
    )
    routed_df = ChangeRouter(spark, warehouse, ["change_feed_array"]).run(source).read()
    assert routed_df.where("row_id = string(pos)").count() == len(rows)


@pytest.mark.parametrize("position, first_seq, records", [(1, 2, 2), (None, 1001, 1)])
def test_router_resumes_after_given_or_latest_offset(
    spark, source, warehouse, position, first_seq, records
):
    append_input_rows(
        source, "change_feed_object", [insert("t", id=1), insert("t", id=2)]
    )
    ResumedRouter(spark, warehouse, position).run(source)
    append_input_rows(source, "change_feed_object", [insert("t", id=3), {"body": "{}"}])
    files = (
        ResumedRouter(spark, warehouse, position).run(source).topics.read().inputFiles()
    )
    router = ResumedRouter(spark, warehouse, position).run(source)
    assert collect_sorted_rows(router.coverage()) == [
        ("ods_t", records, first_seq, 1001, 1002)
    ]
    assert sorted(router.topics.read().inputFiles()) == sorted(files)


def test_line_enricher_uses_latest_skus_and_prints_each_batch(
    spark, source, warehouse, capsys
):
    job = LineEnricher(spark, warehouse, echo=True)
    for brand_id in (1, 2):
        append_input_rows(source, "sku_info", [{"id": 5, "tm_id": brand_id}])
        append_input_rows(
            source,
            "order_detail",
            [{"id": brand_id, "sku_id": 5, "sku_name": "a printed name"}],
        )
        ArticleJob(spark, warehouse).run(source)
        job.run(source)
    assert collect_sorted_rows(job.read().select("id", "tm_id")) == [(1, 1), (2, 2)]
    assert capsys.readouterr().out.count("a printed name") == 2


def test_late_arriving_earlier_order_updates_first_order_flag_and_status(
    spark, source, warehouse
):
    job = OrderEnricher(spark, warehouse)
    for rows in (
        [{"id": 1, "create_time": NOON}, {"id": 3}],
        [{"id": 2, "create_time": at(-DAY)}],
    ):
        append_input_rows(source, "order_info", [row | {"user_id": 9} for row in rows])
        job.run(source)
    assert collect_sorted_rows(job.read().select("id", "if_first_order")) == [
        (1, "0"),
        (2, "1"),
    ]
    assert collect_sorted_rows(
        job.status.read().select("user_id", "first_order_id")
    ) == [(9, 2)]
    assert collect_sorted_rows(job.quarantine.read().select("seq", "reason")) == [
        (2, "no_create_time")
    ]


def test_unpaid_alert_is_raised_after_restart_and_retracted_by_late_payment(
    spark, source, warehouse
):
    placed = {
        "id": 1,
        "expire_time": at(900),
        "final_total_amount": Decimal("5.00"),
        "received_at": NOON,
    }
    unrelated = {"id": 2, "received_at": at(901)}
    paid = {
        "id": 1,
        "order_status": "paid",
        "operate_time": at(900),
        "received_at": at(DAY),
    }
    for message, expected_alerts in [
        (placed, []),
        (unrelated, [(1, "open")]),
        (paid, []),
    ]:
        append_input_rows(source, "order_info", [message])
        assert (
            collect_sorted_rows(
                UnpaidAlertJob(spark, warehouse)
                .run(source)
                .read()
                .select("id", "outcome")
            )
            == expected_alerts
        )


def test_stale_version_does_not_restore_deleted_sku(spark, source, warehouse):
    delete_event = {"table": "sku_info", "type": "DELETE", "data": [{"id": "1"}]}
    append_input_rows(source, "sku_info", [{"id": 1}, {"id": 2}])
    append_input_rows(source, "change_feed_array", [{"body": json.dumps(delete_event)}])
    dimensions.sku_snapshot_with_deletes(spark, source, warehouse)
    assert collect_sorted_rows(
        ArticleJob(spark, f"{warehouse}/own/article_snapshot")
        .run(source)
        .read()
        .select("id")
    ) == [(2,)]


def test_user_dimension_merge_is_idempotent(spark, awkward, warehouse):
    first_df, second_df = (
        dimensions.dim_user_merge_feed(spark, str(awkward), warehouse) for _ in range(2)
    )
    assert collect_sorted_rows(first_df.drop("action")) == collect_sorted_rows(
        second_df.drop("action")
    )
    assert collect_sorted_rows(
        second_df.select("action").distinct().where("action <> 'kept'")
    ) == [("unchanged",)]


def test_log_parsing_preserves_raw_body_of_quarantined_records(
    spark, source, warehouse
):
    logs = [make_launch_log("a"), make_launch_log(None), {"body": "{oops"}]
    append_input_rows(source, "app_log", logs)
    QUERIES["log_parse_validate"](spark, source, warehouse)
    assert collect_sorted_rows(
        Topic(spark, f"{warehouse}/typed/app_log", "mid string")
        .read()
        .select("seq", "mid")
    ) == [(1, "a")]
    quarantined_df = Topic(
        spark, f"{warehouse}/quarantine/parse-app_log", "status string, body string"
    ).read()
    assert collect_sorted_rows(quarantined_df.select("status", "body")) == [
        ("bad_json", "{oops"),
        ("no_device", logs[1]["body"]),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "brand_revenue_daily",
        "cdc_parse_order_lines",
        "dau_merge_raw_logs",
        "first_order_incremental",
        "first_order_users",
        "log_archive_replay",
        "order_line_json_publish",
        "sku_snapshot_with_deletes",
    ],
)
def test_batch_query_is_idempotent(spark, awkward, tmp_path, side_by_side, name):
    def check(name):
        QUERIES[name](spark, str(awkward), str(tmp_path / name))
        assert_matches_sql(
            QUERIES[name](spark, str(awkward), str(tmp_path / name)),
            awkward,
            get_reference_sql(name),
        )

    side_by_side(check)


def test_order_pipeline_matches_sql_with_small_micro_batches(spark, source, warehouse):
    for name, rows in generate_edge_case_tables(seed=3).items():
        for part in range(2):
            append_input_rows(source, name, rows[part::2])
    pipeline = OrderChain(spark, warehouse, AS_OF, ["change_feed_object"]).run(
        source, files_per_batch=1
    )
    history_df = read_table(spark, source, "order_detail").selectExpr(
        "id AS order_detail_id"
    )
    assert_matches_sql(
        pipeline.read().join(history_df, "order_detail_id", "left_anti"),
        source,
        FEED_TO_ORDER_WIDE,
    )


def test_line_enricher_reads_each_batch_once(strained_spark, source, warehouse):
    append_input_rows(source, "sku_info", [{"id": 1, "tm_id": 7}])
    append_input_rows(
        source,
        "order_detail",
        [{"id": 1, "sku_id": 1}, {"seq": 1, "id": 1, "sku_id": 1}, {"id": 2}],
    )
    job = LineEnricher(strained_spark, warehouse)
    job.articles.load(source)
    query = job.start(*job.open(source))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert collect_sorted_rows(job.read().select("id", "tm_id")) == [(1, 7), (2, None)]


def test_live_run_matches_staged_run_on_keys_and_amounts(spark, samples):
    data_dir = str(samples / "sf0.001")
    deterministic_columns = [
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        "final_detail_amount",
        "if_first_order",
    ]
    live_rows = collect_sorted_rows(
        orders.warehouse_live_run(spark, data_dir).select(*deterministic_columns)
    )
    assert (
        live_rows
        == collect_sorted_rows(
            OrderChain(spark, as_of=AS_OF)
            .run(data_dir)
            .read()
            .select(*deterministic_columns)
        )
        != []
    )
