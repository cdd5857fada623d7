"""Tests for the command-line interface."""

import json

import pytest

from shoptide.catalog import JOBS, QUERIES
from shoptide.cli import main
from tests.support import NOON_MS, append_input_rows, collect_sorted_rows


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_job_resumes_from_checkpoint_and_updates_dashboard(spark, tmp_path, capsys):
    source = tmp_path / "input"
    warehouse = tmp_path / "warehouse"
    checkpoint = tmp_path / "positions"
    for launches in ([("a", -86_400_000)], [("a", 0), ("b", 3_600_000)]):
        append_input_rows(
            source,
            "start_log",
            [{"mid": mid, "ts": NOON_MS + offset} for mid, offset in launches],
        )
        run(
            "job",
            "first-launches",
            "--input",
            source,
            "--warehouse",
            warehouse,
            "--checkpoint",
            checkpoint,
        )
    assert sorted(path.name for path in checkpoint.glob("commits/[0-9]")) == ["0", "1"]
    run("dashboard", "--warehouse", warehouse, "--day", "2024-03-01")
    dashboard = json.loads(capsys.readouterr().out)
    assert {tile["id"]: tile["value"] for tile in dashboard["totals"]} == {
        "dau": 2,
        "new_mid": 1,
    }
    assert dashboard["hours"] == {"today": {"12": 1, "13": 1}, "yesterday": {"12": 1}}


def test_job_chain_reuses_table_written_by_standalone_job(
    spark, tmp_path, capsys, caplog
):
    source = tmp_path / "input"
    warehouse = tmp_path / "warehouse"
    logs = [
        json.dumps({"common": {"mid": mid}, "start": {}, "ts": NOON_MS - 1})
        for mid in ("a", "b")
    ]
    append_input_rows(source, "start_log", [{"mid": "a", "ts": NOON_MS}])
    append_input_rows(source, "app_log", [{"body": log} for log in logs])
    for name in ("first-launches", "log-chain", "first-launches"):
        run("job", name, "--input", source, "--warehouse", warehouse)
    run("dashboard", "--warehouse", warehouse, "--day", "2024-03-01")
    assert json.loads(capsys.readouterr().out)["hours"]["today"] == {"11": 1, "12": 1}
    assert sum("batch 0 took" in message for message in caplog.messages) == 3


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            "job",
            "dim-user",
            "--input",
            tmp_path / "missing",
            "--warehouse",
            tmp_path / "warehouse",
        )


def test_query_accepts_parameters_as_cli_options(spark, awkward, tmp_path):
    options = [
        "--word",
        "AND",
        "--condition",
        "lang = 'EN'",
        "--offset",
        1,
        "--page-size",
        2,
    ]
    run(
        "query",
        "doc_search_page",
        "--input",
        awkward,
        "--output",
        tmp_path / "page",
        *options,
    )
    expected_df = QUERIES["doc_search_page"](
        spark, str(awkward), "and", "lang = 'EN'"
    ).where("hit_rank IN (2, 3)")
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "page")))
        == collect_sorted_rows(expected_df)
        != []
    )


@pytest.mark.parametrize(
    "name", ["dau_realtime_total", "dau_realtime_hour", "order_amount_hourly_compare"]
)
def test_rejects_invalid_date(spark, awkward, name):
    with pytest.raises(SystemExit, match="2"):
        run("query", name, "--input", awkward, "--day", "2024-02-30")
    with pytest.raises(ValueError):
        QUERIES[name](spark, str(awkward), day="2024-3-1")


@pytest.mark.parametrize("command, names", [("job", JOBS), ("query", QUERIES)])
def test_help_lists_all_jobs_and_queries(capsys, command, names):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert set(names) <= set(capsys.readouterr().out.split())
