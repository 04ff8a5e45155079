"""Spark session setup and materialization of intermediate results in a shared directory."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shopstream.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Shuffle files are not needed once a result is materialized, but would otherwise remain until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# These can only be set at session startup. Jobs build the same large plans every few seconds, so enlarge
# the codegen cache and skip capturing the Python call site of every expression.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Store = Callable[[DataFrame], DataFrame]

_current_store: ContextVar[Store | None] = ContextVar("current_store", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` and the cluster configuration take precedence."""
    builder = SparkSession.builder.appName("shopstream").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a block and restore the previous values on exit.

    Settings already at the requested value are skipped, so that concurrent threads do not leak temporary values.
    """
    previous = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name, None)) != value
    }
    try:
        for name in previous:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], Any],
    *other_actions: Callable[[], Any],
) -> list:
    """Run independent Spark actions concurrently and return their results. Errors propagate after all have finished.

    The actions inherit the caller's job group, so stopping a stream cancels them all.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shopstream-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    It may be left unset only in local mode, which falls back to a per-process temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, so that code outside Spark's readers resolves it to the same file system."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _write_and_read_back(frame: DataFrame, location: str) -> DataFrame:
    spark = frame.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to the shared directory and read it back, so that it is computed only once.

    The result survives executor loss, has no lineage, and gives the planner accurate size statistics.
    """
    store = _current_store.get()
    return (
        store(frame)
        if store
        else _write_and_read_back(frame, new_scratch_path(frame.sparkSession, "step"))
    )


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `frame` and return it with the value of `metric`, a small aggregate observed during the write."""
    observation = Observation()
    return (
        materialize(frame.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path under the shared directory and delete it on exit."""
    location = new_scratch_path(spark, "scratch")
    try:
        yield location
    finally:
        file_system, path = resolve_hadoop_path(spark, location)
        file_system.delete(path, True)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a scoped `materialize` function. Its results are deleted on exit and must not be read afterwards."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda frame: _write_and_read_back(
            frame, f"{scratch_dir}/step-{uuid.uuid4().hex}"
        )


@contextmanager
def leaving_no_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything `materialize` wrote within the block. Final results must be written elsewhere."""
    with passing_steps(spark) as store:
        token = _current_store.set(store)
        try:
            yield
        finally:
            _current_store.reset(token)
