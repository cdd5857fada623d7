"""Test keyed tables, topics and the log archive with failures, replays and edge-case keys. Edge-case strings are synthetic."""

import json
import os
import re
from datetime import date
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from shoptide.cli import main
from shoptide.operators import key_sets
from shoptide.operators.key_sets import KeySet
from shoptide.session import together
from shoptide.sources import keyed
from shoptide.sources.archive import LogArchive
from shoptide.sources.files import Folder
from shoptide.sources.keyed import (
    KeyedTable,
    list_commits,
    overwrite_daily_partitions,
    list_superseded_folders,
)
from shoptide.sources.topics import Arrivals, Topic, TopicSet
from tests.support import at, frame, collect_sorted_rows

ROW_SCHEMA = "id bigint, name string"
MESSAGE_SCHEMA = "seq bigint, received_at timestamp, body string"
SECONDS_PER_DAY = 86_400


def fail_on_poison_row(df, column: str):
    return df.repartition(2).withColumn(
        column, expr(f"if({column} = 'poison', raise_error('lost'), {column})")
    )


def publish(topic: Topic, rows: list[tuple]) -> None:
    messages_df = frame(topic.spark, MESSAGE_SCHEMA, rows)
    topic.publish(messages_df, Arrivals.of(messages_df))


def test_failed_write_is_invisible_and_readers_keep_their_snapshot(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "a table, oddly named", ROW_SCHEMA, ["id"])
    table.upsert(frame(spark, ROW_SCHEMA, [(1, "old"), (None, "no key")]))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            fail_on_poison_row(
                frame(spark, ROW_SCHEMA, [(1, "half"), (2, "poison")]), "name"
            )
        )
    assert collect_sorted_rows(table.read()) == [(None, "no key"), (1, "old")]
    table.upsert(frame(spark, ROW_SCHEMA, [(None, None), (2, "new")]))
    assert collect_sorted_rows(table.read()) == [(None, None), (1, "old"), (2, "new")]
    assert collect_sorted_rows(snapshot_df) == [(None, "no key"), (1, "old")]


def test_table_matches_reference_dict_across_compactions(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_COMMITS", 3)
    spark, rng = strained_spark, Random(11)
    table = KeyedTable(spark, tmp_path, ROW_SCHEMA, ["id"])
    expected = {key: rng.randbytes(20).hex() for key in range(1200)}
    table.overwrite(frame(spark, ROW_SCHEMA, list(expected.items())))
    for step in range(10):
        keys = rng.sample([None, *range(12)], 5)
        updates = {key: f"step {step}" for key in keys[:3]}
        existing_df = table.matching(
            frame(spark, "id bigint", [(key,) for key in keys])
        )
        table.replace(
            existing_df, frame(spark, ROW_SCHEMA, list(updates.items())), f"step-{step}"
        )
        expected = {
            key: name for key, name in expected.items() if key not in keys
        } | updates
        assert table.has_applied(f"step-{step}")
        assert len(list_commits(table.folder)) <= 3
    assert dict(collect_sorted_rows(table.read())) == expected
    assert collect_sorted_rows(
        table.where(col("name") == "step 8")
    ) == collect_sorted_rows(table.read().where("name = 'step 8'"))
    superseded = {
        Path(folder).name for folder in list_superseded_folders(spark, str(tmp_path))
    }
    assert superseded and superseded.isdisjoint(
        Path(path).parent.name for path in table.read().inputFiles()
    )


def test_large_table_lookup_pushes_down_partition_and_range_filters(
    strained_spark, tmp_path, capsys
):
    schema = "dt date, id bigint, name string"
    days = [date(2024, 3, day) for day in (1, 2, 3)]
    table = KeyedTable(strained_spark, tmp_path, schema, ["dt", "id"], ["dt"])
    table.upsert(
        frame(
            strained_spark,
            schema,
            [(day, key, "x") for day in days for key in range(9)],
        )
    )
    matched_df = table.matching(
        frame(strained_spark, "dt date, id bigint", [(days[0], 3), (days[2], 5)])
    )
    assert collect_sorted_rows(matched_df) == [(days[0], 3, "x"), (days[2], 5, "x")]
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "IN (2024-03-01,2024-03-03)]" in plan or "IN (2024-03-03,2024-03-01)]" in plan
    )
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,5)" in plan


def test_sparse_key_lookup_scans_only_matching_pages(strained_spark, tmp_path):
    table = KeyedTable(strained_spark, tmp_path, ROW_SCHEMA, ["name"])
    table.upsert(
        strained_spark.range(1_000_000).selectExpr(
            "id", "format_string('key %07d', id) AS name"
        )
    )
    matched_df = table.matching(
        frame(
            strained_spark, "name string", [("key 0000003",), ("key 0999990",), (None,)]
        )
    )
    assert sorted(row.id for row in matched_df.collect()) == [3, 999_990]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


@pytest.mark.parametrize("listed", [1, 100])
def test_key_set_selects_same_rows_above_and_below_key_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(key_sets, "MAX_LISTED_KEYS", listed)
    schema = "id bigint, name string, time timestamp, dt date"
    rows = list(
        product(
            [None, -(2**63), 5],
            [None, "", "it's\\😀"],
            [None, at(0.5)],
            [None, date(2024, 3, 1)],
        )
    )
    matched_df = KeySet(frame(spark, schema, rows[::5])).pick(
        frame(spark, schema, rows)
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        frame(spark, schema, rows[::5])
    )


def test_latest_version_lookup_needs_few_probes_and_no_listing(
    spark, tmp_path, monkeypatch
):
    KeyedTable(spark, tmp_path, ROW_SCHEMA, ["id"]).upsert(
        frame(spark, ROW_SCHEMA, [(1, "a")])
    )
    (first_version_file,) = tmp_path.glob("_versions/*/*.json")
    for version in range(2, 30_001):
        (folder := tmp_path / "_versions" / f"{version // 1000:07d}").mkdir(
            exist_ok=True
        )
        (folder / f"{version:010d}.json").hardlink_to(first_version_file)
    probes, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: probes.append(name) or original_has(self, name),
    )
    monkeypatch.setattr(Folder, "find", None)
    table = KeyedTable(spark, tmp_path, ROW_SCHEMA, ["id"])
    table.upsert(frame(spark, ROW_SCHEMA, [(2, "b")]))
    assert (
        collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")] and len(probes) < 40
    )


def test_compaction_skips_unchanged_partitions_and_large_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_COMMITS", 2)
    monkeypatch.setattr(keyed, "MAX_MERGE_BYTES", 20_000)
    schema = "dt date, id bigint"
    closed_day = date(2024, 3, 1)
    current_day = date(2024, 3, 2)
    table = KeyedTable(spark, tmp_path, schema, ["dt", "id"], ["dt"])
    table.upsert(
        frame(
            spark,
            schema,
            [(closed_day, 0), *((current_day, key) for key in range(10_000))],
        )
    )
    initial_files = set(table.read().inputFiles())
    for key in range(3):
        table.replace(
            frame(spark, schema, [(current_day, key)]), frame(spark, schema, [])
        )
    assert len(list_commits(table.folder)) == 2 and initial_files < set(
        table.read().inputFiles()
    )
    main(["compact", str(tmp_path)])
    assert initial_files & set(table.read().inputFiles()) == set(
        table.read([closed_day]).inputFiles()
    )
    assert collect_sorted_rows(table.read()) == [
        (closed_day, 0),
        *((current_day, key) for key in range(3, 10_000)),
    ]


def test_compaction_preserves_concurrent_write(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, tmp_path, ROW_SCHEMA, ["id"])
    for name in ("first", "second"):
        table.upsert(frame(spark, ROW_SCHEMA, [(1, name), (2, name)]))
    compactor = KeyedTable.open(spark, str(tmp_path))
    original_store = compactor._store
    concurrent_df = frame(spark, ROW_SCHEMA, [(2, "new")])
    monkeypatch.setattr(
        compactor,
        "_store",
        lambda *args: table.upsert(concurrent_df) or original_store(*args),
    )
    compactor.compact()
    assert (
        collect_sorted_rows(table.read()) == [(1, "second"), (2, "new")]
        and len(list_commits(table.folder)) == 2
    )


def test_topic_read_skips_files_between_distant_arrival_times(spark, tmp_path):
    topic = Topic(spark, tmp_path, "body string")
    for day in range(0, 50, 10):
        publish(topic, [(day, at(day * SECONDS_PER_DAY), "x")])
    overlapping_df = topic.during(
        Arrivals.of(
            frame(
                spark,
                MESSAGE_SCHEMA,
                [(0, at(0), "x"), (40, at(40 * SECONDS_PER_DAY), "x")],
            )
        )
    )
    assert (
        collect_sorted_rows(overlapping_df.select("seq")) == [(0,), (40,)]
        and len(overlapping_df.inputFiles()) == 2
    )


def test_date_filter_prunes_partitions_in_every_commit(spark, tmp_path, capsys):
    schema = "dt date, id bigint"
    day = date(2024, 3, 1)
    table = KeyedTable(spark, os.path.relpath(tmp_path), schema, ["dt", "id"], ["dt"])
    for key in (None, None, 1):
        table.upsert(frame(spark, schema, [(day, key), (date(2024, 3, 2), key)]))
    day_df = table.read().where(col("dt") == day)
    day_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall("PartitionFilters: .*2024-03-01", plan))
        == plan.count("ReadSchema")
        == 3
    )
    assert collect_sorted_rows(day_df) == [(day, None), (day, 1)]


def test_daily_overwrite_replaces_only_matching_partition(spark, tmp_path):
    schema = "dt date, id bigint"
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    overwrite_daily_partitions(
        frame(spark, schema, [(first_day, 1), (second_day, 1), (second_day, 2)]),
        str(tmp_path),
        ["dt", "id"],
    )
    assert collect_sorted_rows(
        overwrite_daily_partitions(
            frame(spark, schema, [(second_day, 3)]), str(tmp_path), ["dt", "id"]
        )
    ) == [
        (first_day, 1),
        (second_day, 3),
    ]


def test_topic_deduplicates_by_offset_and_reads_only_overlapping_writes(
    spark, tmp_path
):
    topic = Topic(spark, tmp_path, "body string")
    early = (1, at(0.5), "a")
    middle = (2, at(SECONDS_PER_DAY + 0.9), "b")
    late = (3, at(3 * SECONDS_PER_DAY), None)
    for rows in ([early, middle], [late], [middle, late], [early], []):
        publish(topic, rows)
    assert collect_sorted_rows(topic.read().select("seq", "received_at", "body")) == [
        early,
        middle,
        late,
    ]
    epoch_seconds = int(at(4 * SECONDS_PER_DAY).timestamp())
    assert topic.during(Arrivals(epoch_seconds, epoch_seconds)).inputFiles() == []


def test_topic_supports_concurrent_writers(spark, tmp_path):
    writers = (
        lambda seq=seq: publish(
            Topic(spark, tmp_path, "body string"), [(seq, at(0), "x")]
        )
        for seq in range(4)
    )
    together(spark, *writers)
    assert collect_sorted_rows(Topic(spark, tmp_path).read().select("seq")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_dynamic_topic_names_cannot_escape_root_directory(spark, tmp_path):
    names = ["plain", "PLAIN", "../../outside", "a=b/c%", "表" * 200, "_hidden"]
    topics = TopicSet(spark, tmp_path / "topics", "body string")
    messages_df = frame(
        spark,
        f"{MESSAGE_SCHEMA}, topic string",
        [(seq, at(0), "", name) for seq, name in enumerate(names)],
    )
    topics.publish(messages_df, Arrivals.of(messages_df))
    assert [
        name for _, name in collect_sorted_rows(topics.read().select("seq", "topic"))
    ] == names
    assert len(list(tmp_path.glob("topics/*/*/stream=*"))) == len(names)
    assert [path.name for path in tmp_path.iterdir()] == ["topics"]


def test_archive_round_trips_message_bodies(spark, tmp_path):
    bodies = [
        "",
        " ",
        "a\nb\r\nc\r",
        "\u2028\x00\ufeff",
        '"quoted" \\n',
        "晴岚 😀",
        "same",
        "same",
        None,
    ]
    archive = LogArchive(spark, str(tmp_path))
    archive.append(
        frame(
            spark,
            MESSAGE_SCHEMA,
            [(seq, at(0), body) for seq, body in enumerate(bodies)],
        ),
        "first",
    )
    assert [body for _, body, _ in collect_sorted_rows(archive.read())] == bodies
    file_contents = [
        path.read_text("utf-8")
        for path in tmp_path.glob("archive/app_log/archive_date=2024-03-01/*/part-*")
    ]
    assert sum(text.count("\n") for text in file_contents) == len(bodies)


def test_archive_append_is_idempotent_and_partition_overwrite_is_atomic(
    spark, tmp_path
):
    archive = LogArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.append(
            frame(
                spark,
                MESSAGE_SCHEMA,
                [(1, at(0), "kept"), (2, at(SECONDS_PER_DAY), "replaced")],
            ),
            "first",
        )
    archive.replace_days(
        frame(spark, MESSAGE_SCHEMA, [(3, at(SECONDS_PER_DAY), "new")])
    )
    archive.append(
        frame(spark, MESSAGE_SCHEMA, [(4, at(SECONDS_PER_DAY), "added")]), "second"
    )
    with pytest.raises(Exception, match="lost"):
        archive.replace_days(
            fail_on_poison_row(
                frame(
                    spark, MESSAGE_SCHEMA, [(5, at(0), "half"), (6, at(0), "poison")]
                ),
                "body",
            )
        )
    assert [body for _, body, _ in collect_sorted_rows(archive.read())] == [
        "kept",
        "new",
        "added",
    ]


def test_overwritten_archive_partition_has_no_duplicates_in_raw_files(spark, tmp_path):
    logs = [(1, at(0), "same"), (2, at(1), "same"), (3, at(2), "late")]
    for count in (2, 2, 3):
        LogArchive(spark, str(tmp_path)).replace_days(
            frame(spark, MESSAGE_SCHEMA, logs[:count])
        )
    files = tmp_path.glob("archive/app_log/archive_date=2024-03-01/*/part-*")
    assert sorted(
        json.loads(line)["seq"]
        for path in files
        for line in path.read_text().splitlines()
    ) == [1, 2, 3]
