"""Shared pytest fixtures for Spark sessions and input tables."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shoptide.operators.hot_keys import GROUP_LIMIT_CONF_KEY
from shoptide.session import build_session, configure
from shoptide.sources.keyed import SMALL_TABLE_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import assert_scalable, append_input_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On small tables, planning and compilation take longer than execution.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("shoptide-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session with a large UTC offset and thresholds that force the large-table and hot-key code paths."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(GROUP_LIMIT_CONF_KEY, "10")
    session.conf.set(SMALL_TABLE_SETTING, "0")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    """Return a directory of small input tables with nulls, duplicates, hot keys and boundary values."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        append_input_rows(input_dir, name, rows)
    return input_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward) -> Path:
    """Run a test once on the sample tables and once on the edge-case tables."""
    return samples / "sf0.01" if request.param == "sample" else awkward


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Assert that every Parquet write and checkpoint has a scalable plan, as query results do not expose these plans."""

    def with_plan_check(method, get_df):
        def wrapper(instance, *args, **kwargs):
            assert_scalable(get_df(instance))
            return method(instance, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_check(dataframe_cls.checkpoint, lambda df: df),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield


@pytest.fixture(scope="session")
def started_cases():
    """Yield the thread pool for ``side_by_side`` and the futures of submitted test cases, keyed by node ID."""
    executor = ThreadPoolExecutor(min(6, os.cpu_count() or 1))
    futures: dict[str, Future] = {}
    yield executor, futures
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases) -> Callable:
    """Run all selected cases of a parametrized test concurrently, since one small query leaves most cores idle.

    The first case submits ``check`` for every case; each then waits for its own result.
    """
    executor, futures = started_cases

    def run(check: Callable) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = executor.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run
