"""Backfill a streaming job by replaying stored data in chunks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from keelstar.functions.dates import timestamp_literal
from keelstar.operators.frames import derive
from keelstar.plans.backfill import to_incremental_conditions
from keelstar.runtime import scratch_folder, temporary_scratch, unsorted_writes
from keelstar.sources.csv_files import write_exports
from keelstar.sources.exports import Exports
from keelstar.sources.filesystem import SharedPath
from keelstar.streaming.sink import run_available_now

NUM_CHUNKS = 3


def build_time_chunk_conditions(
    df: DataFrame, timestamp_col: str = "loaded_at", num_chunks: int = NUM_CHUNKS
) -> list[str]:
    """Build SQL conditions that divide rows into roughly equal chunks by timestamp without splitting a load."""
    percentiles = ", ".join(str(i / num_chunks) for i in range(1, num_chunks))
    cutoffs = (
        df.selectExpr(
            f"percentile_approx({timestamp_col}, array({percentiles}), 100)"
        ).first()[0]
        or []
    )
    return to_incremental_conditions(
        [
            *(
                f"{timestamp_col} <= {timestamp_literal(cutoff)}"
                for cutoff in sorted(set(cutoffs))
            ),
            "true",
        ]
    )


def replay_rows(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    chunk_conditions: Sequence[str],
) -> None:
    """Replay all rows unchanged through a streaming job, assigning each to the first chunk whose condition it matches.

    The job stops after each chunk and resumes from its checkpoint.
    """
    spark = df.sparkSession
    with temporary_scratch(spark):
        staging_dir = scratch_folder(spark, "instalments")
        source_dir = scratch_folder(spark, "feed")
        when_clauses = " ".join(
            f"WHEN {condition} THEN {chunk_id}"
            for chunk_id, condition in enumerate(chunk_conditions)
        )
        chunked_df = derive(df, instalment=f"CASE {when_clauses} END")
        with unsorted_writes(spark, len(chunk_conditions)):
            chunked_df.write.parquet(
                staging_dir, partitionBy="instalment", compression="zstd"
            )
        for chunk_id in range(len(chunk_conditions)):
            chunk_path = SharedPath(spark, f"{staging_dir}/instalment={chunk_id}")
            if chunk_path.exists():
                chunk_path.move_to(SharedPath(spark, f"{source_dir}/{chunk_id}"))
            else:
                df.where("false").write.parquet(f"{source_dir}/{chunk_id}")
            run_available_now(
                job(
                    spark.readStream.schema(df.schema).parquet(
                        source_dir, recursiveFileLookup=True
                    )
                )
            )


def replay_exports(
    exports: Exports,
    job: Callable[[str], DataStreamWriter],
    chunk_conditions: Sequence[str],
) -> None:
    """Replay archived exports through a job that watches a landing directory, stopping after each chunk of files."""
    spark = exports.files.sparkSession
    with temporary_scratch(spark):
        landing_dir = scratch_folder(spark, "drop")
        for chunk_id, condition in enumerate(chunk_conditions):
            write_exports(exports.where(condition), f"{landing_dir}/{chunk_id}")
            run_available_now(job(landing_dir))
