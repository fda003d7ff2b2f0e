"""Detect data skew before choosing a shuffle strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstar.operators.frames import aggregate
from keelstar.operators.sizing import sort_task_count
from keelstar.runtime import materialize, get_shuffle_partitions

_NUM_BUCKETS = 64
# A key with more than this fraction of the rows is hot, regardless of the number of shuffle tasks.
_MAX_SKEW_FRACTION = 1 / 8


def has_hot_key(
    df: DataFrame, key: Sequence[str], num_tasks: int | None = None
) -> bool:
    """Return whether any key has more than one task's share of the rows.

    ``num_tasks`` defaults to the number of shuffle partitions. This scans the key columns and counts rows in a
    fixed number of hash buckets. The largest bucket exceeds the mean by roughly the hottest key's row count.
    """
    return _is_skewed(
        _bucket_sizes(df, key), num_tasks or get_shuffle_partitions(df.sparkSession)
    )


def shuffle_task_count(df: DataFrame, key: Sequence[str]) -> int | None:
    """Return a task count that keeps partitions small when shuffling by ``key``, or None if the key is too skewed."""
    spark = df.sparkSession
    bucket_sizes = _bucket_sizes(df, key)
    num_tasks = sort_task_count(spark, sum(bucket_sizes))
    return (
        None
        if _is_skewed(bucket_sizes, max(num_tasks, get_shuffle_partitions(spark)))
        else num_tasks
    )


def repartition_unless_skewed(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` so that downstream windows and aggregations that include it need no further shuffle.

    Skewed input is returned unchanged. Each downstream step then does a map-side combine before its own
    shuffle, which is about twice the work but keeps every task small.
    """
    num_tasks = shuffle_task_count(df, key)
    return df.repartition(num_tasks, *key) if num_tasks else df


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one task, with the number needed in ``_tasks``.

    There are always fewer hot keys than shuffle partitions.
    """
    counts_df = aggregate(df, key, key_rows="count(*)")
    total_rows = counts_df.selectExpr("sum(key_rows)").scalar()
    tasks_expr = f"CAST(ceil(key_rows / all_rows * {get_shuffle_partitions(df.sparkSession)}) AS int) AS _tasks"
    return materialize(
        counts_df.withColumn("all_rows", total_rows)
        .selectExpr(*key, tasks_expr)
        .where("_tasks > 1"),
        "hot-keys",
    )


def _bucket_sizes(df: DataFrame, key: Sequence[str]) -> list[int]:
    buckets_df = df.selectExpr(
        f"pmod(hash({', '.join(key)}), {_NUM_BUCKETS}) AS bucket"
    )
    return [
        bucket.size
        for bucket in aggregate(buckets_df, ["bucket"], size="count(*)").collect()
    ]


def _is_skewed(sizes: Sequence[int], num_tasks: int) -> bool:
    return max(sizes, default=0) - sum(sizes) / _NUM_BUCKETS > sum(sizes) * min(
        1 / num_tasks, _MAX_SKEW_FRACTION
    )
