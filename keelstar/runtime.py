"""SparkSession setup, scratch space and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from keelstar.sources.filesystem import SharedPath

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Facts are read as one folder per month; listing them on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A refresh runs hundreds of short stages. These settings keep planning and codegen overhead from dominating.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folders_to_remove: ContextVar[list[str]] = ContextVar("folders_to_remove")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("keelstar").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_scratch_folder()


@cache
def _get_local_scratch_folder() -> str:
    folder = tempfile.mkdtemp(prefix="keelstar-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = f"{shared_folder(spark)}/keelstar-{label}-{uuid.uuid4().hex}"
    _folders_to_remove.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created within the block. DataFrames backed by them become invalid."""
    created_folders: list[str] = []
    token = _folders_to_remove.set(created_folders)
    try:
        yield
    finally:
        _folders_to_remove.reset(token)
        for folder in created_folders:
            SharedPath(spark, folder).remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, so it is computed once and survives executor loss."""
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps in a thread pool, so that small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override one Spark SQL setting for the duration of a block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def unsorted_writes(spark: SparkSession, folders: int) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so a task can write up to ``folders`` partitions without sorting."""
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders + 1)
    )
