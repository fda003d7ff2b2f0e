"""Spark helpers for the corpus operators: Arrow UDFs, shard sizing, materialization and skew-safe aggregation."""

from __future__ import annotations

import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import keelstar
from keelstar.llm.arrays import text_slices
from keelstar.operators.frames import aggregate, derive
from keelstar.runtime import (
    scratch_folder,
    session_setting,
    shared_folder,
    get_shuffle_partitions,
    temporary_scratch,
)
from keelstar.sources.filesystem import SharedPath

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def make_text_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Callable[[str], Column]:
    """Build an Arrow UDF that takes a column name and applies ``compute`` to size-bounded slices of whole texts."""
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield compute(texts[row_slice])

    udf = F.arrow_udf(process_batches, return_type)
    return lambda column: udf(sanitize_text(column))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it, unless it was already submitted as an archive."""
    root = Path(keelstar.__file__).parent
    if spark.sparkContext in _contexts_with_package or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    archive_path = SharedPath(
        spark, f"{shared_folder(spark)}/keelstar-{uuid.uuid4().hex}.zip"
    )
    archive_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.qualified())
    _contexts_with_package.add(spark.sparkContext)


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to keep each within ``shard_size`` and use all cores."""
    return max(
        math.ceil(total_size / shard_size), 2 * spark.sparkContext.defaultParallelism
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and clean up the shuffle files it no longer needs."""
    return materialize_with_cleanup(df.sparkSession, lambda: df, label)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    output_path = scratch_folder(spark, label)
    with temporary_scratch(spark):
        df = compute()
        with session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            df.write.parquet(output_path)
    return spark.read.schema(df.schema).parquet(output_path)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row like a window function, using salting to spread each group across tasks.

    Args:
        keys: grouping columns, which must not contain nulls.
        salt_by: the column hashed to derive the salt. Its values should vary within a group.
        aggs: maps each output column to an aggregate function (``min``, ``max`` or ``sum``) and its SQL expression.
    """
    salted = derive(
        df,
        _salt=f"pmod(xxhash64({salt_by}), {get_shuffle_partitions(df.sparkSession)})",
    )
    partials = aggregate(
        salted,
        [*keys, "_salt"],
        **{name: f"{func}({expr})" for name, (func, expr) in aggs.items()},
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    group_totals = derive(
        partials,
        **{name: f"{func}({name}) {over_clause}" for name, (func, _) in aggs.items()},
    )
    return salted.join(group_totals, [*keys, "_salt"]).drop("_salt")
