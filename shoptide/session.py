"""Spark session configuration and helpers for materializing DataFrames to shared storage."""

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.util import inheritable_thread_target

SETTINGS = {
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Let adaptive query execution optimize cached micro-batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Local mode has little data and few cores, so balanced tasks matter more than large files. File listing is also fast.
LOCAL_MODE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

_configured_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()


def build_session(
    app_name: str, master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Create a Spark session in UTC. If ``master`` is omitted, spark-submit provides it."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A pipeline of jobs reuses several hundred generated classes in every batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Spark recurses per JSON nesting level. The default JVM stack overflows at about 1,000 of the 3,000 allowed.
        "spark.driver.defaultJavaOptions": "-Xss16m",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding any already set on the session."""
    if spark not in _configured_sessions:
        is_local_master = spark.sparkContext.master.startswith("local")
        for key, value in (
            SETTINGS | LOCAL_MODE_SETTINGS if is_local_master else SETTINGS
        ).items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _configured_sessions.add(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def resolve_warehouse(spark: SparkSession, warehouse: str | None) -> str:
    """Return the warehouse path, defaulting to a unique path under the shared checkpoint directory."""
    return str(
        warehouse
        or f"{_get_checkpoint_dir(spark).rstrip('/')}/shoptide-{uuid.uuid4().hex}"
    )


def get_isolated_warehouse(
    spark: SparkSession, warehouse: str | None, name: str
) -> str:
    """Return a warehouse subdirectory that isolates a query's copy of a dimension from other jobs."""
    return f"{resolve_warehouse(spark, warehouse)}/own/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, tuple]:
    """Materialize ``rows`` and compute the SQL ``aggregates`` over them in the same pass."""
    observation = Observation()
    metrics = {
        f"measure_{i}": expr(aggregate) for i, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    values = observation.get
    return materialized_df, tuple(values[name] for name in metrics)


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table so downstream plans use accurate size statistics.

    A checkpoint retains the size estimate, which would compound on every iteration of a self-join loop.
    """
    path = resolve_warehouse(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def together(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptide-"))
    return sc.getCheckpointDir()
