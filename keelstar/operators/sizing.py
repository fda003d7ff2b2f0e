"""Size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from keelstar.runtime import get_shuffle_partitions

# Number of narrow rows that one task can sort several times within a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

_MEGABYTE = 1024 * 1024
_MIN_ROWS_PER_CORE = 25_000
# Spark compares its broadcast threshold with compressed file sizes; in-memory rows are larger by about this factor.
_DECOMPRESSION_FACTOR = 6
# Broadcasting a lookup table this small is cheaper than a shuffle join, even with automatic broadcasts disabled.
_TINY_FILE_BYTES = 64 * 1024
_BYTES_PER_VALUE = 16
_MIN_SPLIT_BYTES = 4 * _MEGABYTE
_TARGET_FILE_BYTES = 128 * _MEGABYTE
# Opening and closing a file takes about as long as writing this many bytes.
_FILE_OVERHEAD_BYTES = _MEGABYTE // 4
# Range partitioning samples about a million rows, too few for more partitions. Past this cap, files get larger.
_MAX_WRITE_TASKS = 50_000


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files and relations without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def measure_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size with a single scan."""
    size_exprs = [str(_BYTES_PER_VALUE * len(rows.columns))]
    for name, data_type in rows.dtypes:
        if data_type.startswith(("string", "binary", "array", "struct", "map")):
            size_exprs.append(f"coalesce(octet_length(CAST(`{name}` AS string)), 0)")
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def has_small_source(rows: DataFrame) -> bool:
    """Whether everything that a frame reads is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return source_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def choose_join_strategy(rows: DataFrame) -> str:
    """Return the fastest safe join hint, assuming the DataFrame is no larger than its sources.

    The hint is ``broadcast`` if the whole DataFrame fits in a task's memory, ``shuffle_hash`` if one shuffle
    partition does, and otherwise ``merge``, which can spill. Small sources are broadcast without a scan.
    Otherwise the rows are measured, because they are often a small subset of the source table.
    """
    if has_small_source(rows):
        return "broadcast"
    size = measure_bytes(rows)
    memory_limit = _broadcast_threshold(rows.sparkSession) * _DECOMPRESSION_FACTOR
    if size <= memory_limit:
        return "broadcast"
    return (
        "shuffle_hash"
        if size / get_shuffle_partitions(rows.sparkSession) <= memory_limit
        else "merge"
    )


def repartition_small_scan(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """Repartition across all cores if a scan of ``size`` bytes yields too few input splits to use them."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    has_idle_cores = (
        _TINY_FILE_BYTES * num_cores < size < _MIN_SPLIT_BYTES * num_cores // 2
    )
    return rows.repartition(num_cores, *by) if has_idle_cores else rows


def sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for a sort or aggregation: one per ``ROWS_PER_TASK`` rows, or more to use idle cores.

    Spark sizes partitions by compressed shuffle bytes, which take many times more memory once decompressed.
    """
    min_tasks = min(
        math.ceil(row_count / _MIN_ROWS_PER_CORE), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(row_count / ROWS_PER_TASK), min_tasks, 1)


def write_task_count(
    spark: SparkSession, size: int, folders: int, sorted_rows: int = 0
) -> int:
    """Return the task count for writing ``size`` bytes into ``folders`` partition directories.

    Uses one task per target-sized file, or more to use idle cores. If the tasks sort ``sorted_rows`` rows
    before writing, the count also allows for one task per ``ROWS_PER_TASK`` rows.
    """
    useful_parallelism = math.ceil((size + folders * _FILE_OVERHEAD_BYTES) / _MEGABYTE)
    num_files = min(
        math.ceil(max(size / _TARGET_FILE_BYTES, sorted_rows / ROWS_PER_TASK)),
        _MAX_WRITE_TASKS,
    )
    return max(
        num_files, min(useful_parallelism, spark.sparkContext.defaultParallelism), 1
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return max(spark._jconf.autoBroadcastJoinThreshold(), _TINY_FILE_BYTES)
