"""Streaming queries return the same rows regardless of batch boundaries and crash points.

Each stream's input arrives in three out-of-order chunks, with a run after each. During the second
run, the first write to each table fails just after its files have been written, and the job is
restarted. This replays the batch after a failure at every point between two writes.
"""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptide.catalog import QUERIES
from shoptide.sources.archive import LogArchive
from shoptide.sources.keyed import KeyedTable
from shoptide.sources.topics import Topic
from tests.awkward import CUTOVER_TIME, generate_edge_case_tables
from tests.support import assert_matches_sql, append_input_rows, get_reference_sql

NUM_INPUT_CHUNKS = 3
ORDER_STREAMS = ["order_info", "order_detail"]
# The tables that each query reads as streams; all others are fully loaded before the first run.
STREAMS = {
    "order_wide": ORDER_STREAMS,
    "feed_to_order_wide": ORDER_STREAMS,
    "quarantine_replay": ["app_log", "change_feed_object", "change_feed_array"],
    "stream_sku_activity_daily": ["app_log", "change_feed_object"],
    "stream_dim_sku_at_arrival": [
        "sku_info",
        "spu_info",
        "base_trademark",
        "base_category3",
    ],
    "stream_order_lookup_at_arrival": ["order_info", "user_info", "base_province"],
    "stream_order_split_expiry": ORDER_STREAMS,
    "stream_order_window_join": ORDER_STREAMS,
    "order_info_enrich": ["order_info"],
    "order_detail_enrich": ["order_detail"],
    "order_daily_index": ["order_info"],
    "stream_first_order_by_arrival": ["order_info"],
    "stream_unpaid_order_alerts": ["order_info"],
    "stream_brand_sales_windows": ["order_detail"],
    "log_collect_route": ["app_log"],
    "log_to_dau_report": ["app_log"],
    "stream_device_sessions": ["app_log"],
    "dau_first_launch_table": ["start_log"],
    "stream_new_device_table": ["start_log"],
    "stream_dau_by_arrival_day": ["start_log"],
    "dau_new_per_interval": ["start_log"],
    "stream_dau_day_close": ["start_log"],
    "cdc_route_object_feed": ["change_feed_object"],
    "cdc_route_array_feed": ["change_feed_array"],
    "cdc_merge_both_feeds": ["change_feed_object", "change_feed_array"],
    "stream_resume_from_position": ["change_feed_object"],
    "doc_store_upsert": ["change_feed_object"],
    "dim_trademark": ["base_trademark"],
    "dim_user": ["user_info"],
    "dim_sku": ["sku_info"],
}


class WriteFaultInjector:
    """Raise an error once per table in the targeted warehouses, after the write has taken effect."""

    def __init__(self):
        self.armed: set[Path] = set()
        self.spared: set[Path] = set()
        self.struck: set[Path] = set()

    def wrap(self, write):
        def write_then_crash(table, *args):
            write(table, *args)
            path = Path(table.folder.path)
            if (
                self.armed & set(path.parents)
                and not self.spared & set(path.parents)
                and path not in self.struck
            ):
                self.struck.add(path)
                raise RuntimeError("injected crash")

        return write_then_crash


@pytest.fixture(scope="module")
def saboteur():
    injector = WriteFaultInjector()
    with pytest.MonkeyPatch.context() as patch:
        for sink_class, method_name in [
            (KeyedTable, "_write"),
            (Topic, "append"),
            (LogArchive, "_load"),
        ]:
            patch.setattr(
                sink_class, method_name, injector.wrap(getattr(sink_class, method_name))
            )
        yield injector


def retry_and_count_crashes(run_query) -> int:
    crash_count = 0
    while True:
        try:
            run_query()
            return crash_count
        except (StreamingQueryException, RuntimeError) as error:
            if "injected crash" not in str(error):
                raise
            crash_count += 1


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_independent_of_batch_boundaries_and_crashes(
    strained_spark, saboteur, tmp_path, side_by_side, name
):
    def check_query(name):
        tables = generate_edge_case_tables(seed=2)
        input_dir = tmp_path / name / "input"
        warehouse_dir = tmp_path / name / "warehouse"

        def run_query():
            return QUERIES[name](strained_spark, str(input_dir), str(warehouse_dir))

        def append_chunk(chunk_index):
            for table_name in STREAMS[name]:
                append_input_rows(
                    input_dir,
                    table_name,
                    tables[table_name][chunk_index::NUM_INPUT_CHUNKS],
                )

        for table_name in tables.keys() - STREAMS[name]:
            append_input_rows(input_dir, table_name, tables[table_name])
        append_chunk(0)
        if name == "stream_resume_from_position":
            # The first run imports the offset, so every row the previous system processed must already be in the input.
            processed_rows = [
                row
                for row in tables["change_feed_object"]
                if row["received_at"] < CUTOVER_TIME
            ]
            append_input_rows(input_dir, "change_feed_object", processed_rows)
        run_query()
        append_chunk(1)
        if not name.startswith("dim_"):
            saboteur.spared.add(warehouse_dir / "dim")
        saboteur.armed.add(warehouse_dir)
        assert retry_and_count_crashes(run_query) > 0
        saboteur.armed.remove(warehouse_dir)
        append_chunk(2)
        assert_matches_sql(run_query(), input_dir, get_reference_sql(name))

    side_by_side(check_query)
