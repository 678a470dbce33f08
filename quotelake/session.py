"""Spark session setup, checkpointing of intermediate results, and parallelism helpers."""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# These can only be set before Spark starts.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load cycle has more distinct stages than the default cache holds, and would recompile them all every minute.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# This type is faster to write than the default and has Parquet statistics, so timestamp filters can skip files.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Values set by the cluster or `spark-submit` take precedence over these.
_DEFAULT_SETTINGS = {"spark.sql.session.timeZone": "UTC", **PARQUET_TIMESTAMP_SETTINGS}

# Spark's default file open cost is 4 MB, so each task would read only a few of the lake's small files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 16 << 10}

# `repartition_if_small` increases a scan's partition count by at most this factor.
_MAX_REPARTITION_FACTOR = 8

# Number of active `default_settings` contexts using each (session ID, setting name) pair.
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_settings_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("quotelake").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(
        spark, {**_DEFAULT_SETTINGS, **get_task_size_settings(spark)}
    )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Threads share a session's settings, so each is reference-counted and unset only when its last context exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        in_use = [name for name in settings if _setting_ref_counts[session_id, name]]
        acquired_keys = [
            (session_id, name)
            for name in in_use + _apply_missing_settings(spark, settings)
        ]
        _setting_ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(acquired_keys)
            for key in (key for key in acquired_keys if not _setting_ref_counts[key]):
                del _setting_ref_counts[key]
                spark.conf.unset(key[1])


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> list[str]:
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, str(settings[name]))
    return missing


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quotelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    with default_settings(spark, get_task_size_settings(spark)):
        return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the given numeric aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that Spark would under-parallelize because data size does not reflect its cost."""
    return spark.sparkContext.defaultParallelism


def get_task_size_settings(spark: SparkSession) -> dict[str, int]:
    """Return the setting that scales AQE's minimum partition size with the number of cores.

    Spark's fixed 1 MB minimum leaves most of a small cluster idle on a small batch, while on thousands
    of cores it splits a batch into thousands of tiny files.
    """
    return {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": min(
            get_parallelism(spark) * (8 << 10), 32 << 20
        )
    }


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return the setting for one listing task per core. Spark's one task per directory costs more than the listing."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        )
    }


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` if its scan has fewer partitions than cores. Larger inputs are returned unchanged.

    Spark sizes scan partitions by bytes on disk. JSON compresses so well that a few megabytes,
    read by a single task, take many seconds to parse.
    """
    partitions = df.rdd.getNumPartitions()
    cores = get_parallelism(df.sparkSession)
    return (
        df.repartition(min(cores, _MAX_REPARTITION_FACTOR * partitions))
        if 0 < partitions < cores
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, so that short stages do not leave the cluster idle.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
