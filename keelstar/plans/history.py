"""Maintain the SCD Type 2 history tables for customers and products."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.functions.dates import timestamp_literal
from keelstar.models.dimensions import VersionedDimension
from keelstar.operators.frames import derive, union_by_name
from keelstar.operators.history import get_latest_rows
from keelstar.plans.extent import StagedStats
from keelstar.sources.warehouse import Snapshot, Transaction


def read_history(
    snapshot: Snapshot, dimension: VersionedDimension, open_only: bool = False
) -> DataFrame:
    """Read a dimension's history table, optionally limited to the open (current) versions."""
    return snapshot.read(
        tables.history(dimension.target), ["open"] if open_only else None
    ).drop("status")


def merge_extracts(
    tx: Transaction, dimension: VersionedDimension, extracts_df: DataFrame
) -> None:
    """Merge the extracts above the watermark into the history table. This is idempotent."""
    watermark = tx.mark(tables.history(dimension.target))
    if watermark:
        extracts_df = extracts_df.where(f"loaded_at > {timestamp_literal(watermark)}")
    stats = StagedStats.of(extracts_df)
    if stats.row_count or not watermark:
        _write_history(
            tx,
            dimension,
            stats.narrow(extracts_df),
            stats.newest_load,
            extend=watermark is not None,
        )


def record_history(tx: Transaction, dimension: VersionedDimension) -> None:
    """Merge all extracts that were staged since the last call.

    A late-arriving extract, timestamped at or before the watermark, may require splitting closed
    versions, so in that case the history is rebuilt from all extracts.
    """
    extracts_table = tables.extracts(dimension.target)
    history_table = tables.history(dimension.target)
    progress_key = _progress_key(history_table)
    if tx.has(history_table) and tx.counter(progress_key) == tx.serial(extracts_table):
        return
    extracts_df = tx.read(extracts_table, since=tx.counter(progress_key))
    stats = StagedStats.of(extracts_df)
    watermark = tx.mark(history_table)
    if not watermark:
        _write_history(tx, dimension, extracts_df, stats.newest_load, extend=False)
    elif stats.row_count and stats.oldest_load > watermark:
        _write_history(tx, dimension, extracts_df, stats.newest_load, extend=True)
    elif stats.row_count:
        _write_history(
            tx,
            dimension,
            tx.read(extracts_table),
            max(stats.newest_load, watermark),
            extend=False,
        )
    tx.set_counter(progress_key, tx.serial(extracts_table))


def update_latest_records(tx: Transaction, dimension: VersionedDimension) -> None:
    """Store the latest extract row per key, so that reports reflect corrections that do not create a new version."""
    extracts_table = tables.extracts(dimension.target)
    table = tables.latest(dimension.target)
    if tx.has(table) and tx.counter(_progress_key(table)) == tx.serial(extracts_table):
        return
    extracts_df = tx.read(extracts_table, since=tx.counter(_progress_key(table)))
    new_df = extracts_df.select(dimension.key, *dimension.attributes, "loaded_at")
    tx.replace(
        table,
        get_latest_rows(
            union_by_name([new_df, tx.read(table)]) if tx.has(table) else new_df,
            dimension.key,
        ),
    )
    tx.set_counter(_progress_key(table), tx.serial(extracts_table))


def get_applied_extracts_serial(
    snapshot: Snapshot, dimension: VersionedDimension
) -> int:
    """Return the last extracts serial applied to both the history table and the latest-records table."""
    return min(
        snapshot.counter(_progress_key(table(dimension.target)))
        for table in (tables.history, tables.latest)
    )


def get_merge_outcomes(
    snapshot: Snapshot, dimension: VersionedDimension, extract_df: DataFrame
) -> DataFrame:
    """Return the open versions after an extract is merged, each labeled new, changed, unchanged or absent."""
    extract_keys_df = extract_df.select(dimension.key, "loaded_at").distinct()
    return derive(
        read_history(snapshot, dimension, open_only=True).join(
            extract_keys_df, dimension.key, "left"
        ),
        outcome="""CASE WHEN loaded_at IS NULL THEN 'absent' WHEN valid_from < loaded_at THEN 'unchanged'
                        WHEN scd_version = 1 THEN 'new' ELSE 'changed' END""",
    ).drop("loaded_at")


def _write_history(
    tx: Transaction,
    dimension: VersionedDimension,
    extracts_df: DataFrame,
    watermark: datetime | None,
    extend: bool,
) -> None:
    """Write the history and its watermark.

    Closed versions are immutable and have their own partition, which an incremental merge only appends to.
    """
    history_table = tables.history(dimension.target)
    open_df = read_history(tx, dimension, open_only=True) if extend else None
    history_df = derive(
        dimension.history(extracts_df, open_df),
        status="IF(valid_to IS NULL, 'open', 'closed')",
    )
    tx.append(
        history_table,
        history_df,
        partition_by="status",
        replacing=["open"] if extend else ["open", "closed"],
    )
    tx.set_mark(history_table, watermark)


def _progress_key(table: str) -> str:
    return f"{table} has read"
