"""Maintain the fact tables.

Each fact table is partitioned by month. Its date column is part of the key, so a correction or late-arriving
row can only match existing rows in the same partition. An upsert finds the matches with a semi join, merges them
with the incoming rows, and writes the result as new files. Only files containing a match are rewritten (copy-on-write).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.functions.dates import timestamp_literal, year_month
from keelstar.functions.keys import batch_id
from keelstar.models.cleaning import cast_to_schema
from keelstar.models.facts import MONTH, RETURNS, Fact, accumulate_returns
from keelstar.operators.dedup import top_n_per_key
from keelstar.operators.frames import derive, union_by_name
from keelstar.operators.joins import lookup_join, semi_join
from keelstar.operators.key_filter import KeyFilter
from keelstar.operators.sizing import (
    choose_join_strategy,
    source_bytes,
    write_task_count,
)
from keelstar.operators.skew import has_hot_key
from keelstar.plans.extent import StagedStats
from keelstar.sources.warehouse import Snapshot, Transaction

Reducer = Callable[[DataFrame], DataFrame]

# Watermark for an empty fact table.
INITIAL_WATERMARK = datetime(1900, 1, 1)
# Approximate uncompressed size of a fact row in Parquet, most of which is the surrogate key.
_STORED_ROW_BYTES = 48


def read_fact(
    snapshot: Snapshot, fact: Fact, months: list[int] | None = None
) -> DataFrame:
    """Read a fact table, optionally limited to the given month partitions."""
    return snapshot.read(fact.table, months).drop(MONTH)


def filter_above_watermark(
    snapshot: Snapshot, fact: Fact, staged: DataFrame
) -> DataFrame:
    """Return the staged rows loaded after the fact table's stored watermark, which is its maximum ``loaded_at``.

    Batch IDs are derived from the load timestamp and, unlike the timestamp, let a Parquet scan skip older loads.
    Once a batch that breaks this convention has been applied, this falls back to a full scan of staging.
    """
    watermark = snapshot.mark(fact.table)
    if not watermark:
        return staged
    new_df = staged.where(f"loaded_at > {timestamp_literal(watermark)}")
    if snapshot.counter(_misnamed_batches_key(fact)):
        return new_df
    return new_df.where(f"batch_id >= {batch_id(timestamp_literal(watermark))}")


def rebuild(tx: Transaction, fact: Fact, staged: DataFrame) -> None:
    """Run a full refresh of the fact table from all staged rows."""
    stats = StagedStats.of(staged, fact.date)
    tx.replace(
        fact.table,
        _merge_rows(fact, cast_to_schema(staged, fact.name), stats, fact.rebuilt),
        MONTH,
    )
    tx.set_counter(_rebuild_key(fact), tx.serial(fact.table))
    tx.set_mark(fact.table, None)
    _record_applied_batches(tx, fact, stats)


def get_last_rebuild_serial(snapshot: Snapshot, fact: Fact) -> int:
    """Return the serial of the last full refresh, or 0 if there was none. Only a full refresh can delete keys."""
    return snapshot.counter(_rebuild_key(fact))


def upsert(
    tx: Transaction, fact: Fact, staged: DataFrame, reducer: Reducer | None = None
) -> StagedStats:
    """Upsert staged rows that have not been applied yet and return their statistics.

    ``reducer`` merges the existing and staged rows into one row per key. The default keeps the row with the
    latest load timestamp, so rows may arrive out of order and a load may be split across several calls.
    """
    stats = StagedStats.of(staged, fact.date)
    _merge(
        tx,
        fact,
        cast_to_schema(stats.narrow(staged), fact.name),
        stats,
        reducer or fact.latest,
    )
    return stats


def upsert_above_watermark(
    tx: Transaction, fact: Fact, staged: DataFrame
) -> StagedStats:
    """Upsert the staged rows above the watermark. This is idempotent."""
    return upsert(tx, fact, filter_above_watermark(tx, fact, staged))


def overwrite(tx: Transaction, fact: Fact, staged: DataFrame) -> DataFrame:
    """Upsert staged rows, overwriting existing rows with the same key regardless of load timestamp.

    Returns the deduplicated staged rows with their ``outcome`` and the ``previous_quantity`` they replaced.
    """
    incoming_df = fact.latest(cast_to_schema(staged, fact.name))
    stats = StagedStats.of(staged, fact.date)
    previous_df = read_fact(tx, fact, stats.months).selectExpr(
        *fact.key, f"{fact.quantity} AS previous_quantity"
    )
    _merge(tx, fact, incoming_df, stats)
    joined_df = incoming_df.join(previous_df, list(fact.key), "left")
    return derive(
        joined_df, outcome="IF(previous_quantity IS NULL, 'inserted', 'replaced')"
    )


def recompute_returns(tx: Transaction, staged: DataFrame) -> None:
    """Re-aggregate all staged returns for only the keys that have rows above the watermark.

    Always use this instead of ``upsert`` if the returns for a key can span multiple loads.
    """
    new_df = filter_above_watermark(tx, RETURNS, staged)
    stats = StagedStats.of(new_df, RETURNS.date)
    if tx.has(RETURNS.table):
        affected_keys_df = stats.narrow(new_df).select(*RETURNS.key).distinct()
        staged = lookup_join(
            staged.where(stats.covers(RETURNS.date)),
            affected_keys_df,
            RETURNS.key,
            "left_semi",
        )
    _merge(tx, RETURNS, accumulate_returns(staged), stats)


def apply_staging(tx: Transaction, fact: Fact, full_refresh: bool = False) -> None:
    """Update a fact table from its staging table in the warehouse.

    New rows are those written to staging since the last call. Unlike a timestamp watermark,
    this cannot miss a load because of clock skew, and it never opens older staging files.
    """
    staging_table = tables.staging(fact.name)
    if full_refresh:
        rebuild(tx, fact, tx.read(staging_table))
    elif not tx.has(fact.table) or get_applied_staging_serial(tx, fact) < tx.serial(
        staging_table
    ):
        upsert(
            tx, fact, tx.read(staging_table, since=get_applied_staging_serial(tx, fact))
        )
    mark_staging_applied(tx, fact)


def mark_staging_applied(tx: Transaction, fact: Fact) -> None:
    """Record that all rows currently in staging have been applied to the fact table."""
    tx.set_counter(_progress_key(fact), tx.serial(tables.staging(fact.name)))


def get_applied_staging_serial(snapshot: Snapshot, fact: Fact) -> int:
    """Return the last staging serial applied to the fact table."""
    return snapshot.counter(_progress_key(fact))


def get_pending_changes(
    fact: Fact, existing_df: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the rows that a watermark-based upsert would write, each labeled 'insert' or 'replace'."""
    watermark = timestamp_literal(
        existing_df.selectExpr("max(loaded_at)").first()[0] or INITIAL_WATERMARK
    )
    new_df = staged.where(f"loaded_at > {watermark}")
    stats = StagedStats.of(new_df, fact.date)
    existing_keys_df = existing_df.where(stats.covers(fact.date)).selectExpr(
        *fact.key, "'replace' AS outcome"
    )
    changes_df = fact.latest(cast_to_schema(stats.narrow(new_df), fact.name)).join(
        existing_keys_df, list(fact.key), "left"
    )
    return fact.keyed(
        derive(changes_df, outcome="coalesce(outcome, 'insert')", watermark=watermark)
    )


def filter_to_stored_months(
    snapshot: Snapshot, table: str, df: DataFrame, date_expr: str, stats: StagedStats
) -> DataFrame:
    """Filter incoming rows to the table's existing month partitions. No other rows can match an existing key."""
    rows_per_month = {
        month: count
        for month, count in stats.rows_per_month.items()
        if snapshot.paths(table, [month])
    }
    return df.where(StagedStats(rows_per_month).covers(date_expr))


def union_and_range_partition(
    incoming_df: DataFrame,
    existing_df: DataFrame | None,
    key: Sequence[str],
    stats: StagedStats,
    reducer: Reducer | None,
) -> DataFrame:
    """Union incoming and existing rows, range partition them by ``key``, and add the month and ``is_incoming``.

    The first key column must be the date, so that one shuffle co-locates each key's rows and leaves each task
    few month partitions to write. If a hot key would overload a task, ``reducer`` is applied first, because it
    does a map-side combine before shuffling.
    """
    total_bytes = stats.row_count * _STORED_ROW_BYTES + (
        0 if existing_df is None else source_bytes(existing_df)
    )
    num_tasks = write_task_count(
        incoming_df.sparkSession, total_bytes, len(stats.months), stats.row_count
    )
    each_month_fits_task = (
        max(stats.rows_per_month.values(), default=0) * _STORED_ROW_BYTES
        <= total_bytes / num_tasks
    )
    if (
        reducer
        and not each_month_fits_task
        and has_hot_key(incoming_df, key, num_tasks)
    ):
        incoming_df = reducer(incoming_df)

    combined_df = derive(incoming_df, is_incoming="true")
    if existing_df is not None:
        combined_df = union_by_name(
            [
                combined_df,
                existing_df.selectExpr(*incoming_df.columns, "false AS is_incoming"),
            ]
        )
    return derive(
        combined_df.repartitionByRange(num_tasks, *key), year_month=year_month(key[0])
    )


def _merge(
    tx: Transaction,
    fact: Fact,
    incoming_df: DataFrame,
    stats: StagedStats,
    reducer: Reducer | None = None,
) -> None:
    """Upsert the incoming rows. Without a ``reducer``, they must be unique by key and always replace existing rows."""
    if tx.has(fact.table) and not stats.months:
        return
    if tx.has(fact.table) and tx.paths(fact.table, stats.months):
        _merge_with_stored(tx, fact, incoming_df, stats, reducer)
    else:
        tx.append(fact.table, _merge_rows(fact, incoming_df, stats, reducer), MONTH)
    _record_applied_batches(tx, fact, stats)


def _merge_with_stored(
    tx: Transaction,
    fact: Fact,
    incoming_df: DataFrame,
    stats: StagedStats,
    reducer: Reducer | None,
) -> None:
    existing_df = tx.read_with_paths(fact.table, stats.months).drop(fact.surrogate_key)
    matched_df = semi_join(
        existing_df,
        filter_to_stored_months(tx, fact.table, incoming_df, fact.date, stats),
        fact.key,
    )
    paths = sorted(
        row.file_path for row in matched_df.select("file_path").distinct().collect()
    )
    merged_df = _merge_rows(
        fact, incoming_df, stats, reducer, matched_df if paths else None
    )
    if paths:
        merged_df = union_by_name(
            [
                merged_df,
                _exclude_replaced_keys(
                    fact, tx.read_paths(fact.table, paths), matched_df.select(*fact.key)
                ),
            ]
        )
    tx.exchange(fact.table, paths, merged_df)


def _exclude_replaced_keys(
    fact: Fact, existing_df: DataFrame, replaced_keys_df: DataFrame
) -> DataFrame:
    """Anti join the existing rows against the replaced keys, shuffling only potential matches."""
    key = list(fact.key)
    strategy = choose_join_strategy(replaced_keys_df)
    if strategy == "broadcast":
        return existing_df.join(replaced_keys_df.hint(strategy), key, "left_anti")
    key_filter = KeyFilter(replaced_keys_df, key)
    false_positives_df = key_filter.candidates(existing_df).join(
        replaced_keys_df.hint(strategy), key, "left_anti"
    )
    return union_by_name(
        [key_filter.others(existing_df), false_positives_df.hint("rebalance", MONTH)]
    )


def _record_applied_batches(tx: Transaction, fact: Fact, stats: StagedStats) -> None:
    tx.set_mark(
        fact.table,
        max(filter(None, [tx.mark(fact.table), stats.newest_load]), default=None),
    )
    if stats.has_misnamed_batch:
        tx.set_counter(_misnamed_batches_key(fact), 1)


def _merge_rows(
    fact: Fact,
    incoming_df: DataFrame,
    stats: StagedStats,
    reducer: Reducer | None,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Merge existing and incoming rows to the fact table's grain and prepare them for writing."""
    combined_df = union_and_range_partition(
        incoming_df, existing_df, fact.key, stats, reducer
    )
    if reducer:
        merged_df = reducer(combined_df.drop("is_incoming"))
    else:
        merged_df = top_n_per_key(
            combined_df, [MONTH, *fact.key], ["is_incoming DESC"], 1
        ).drop("is_incoming", "place")
    if MONTH not in merged_df.columns:
        merged_df = derive(merged_df, year_month=year_month(fact.date))
    return fact.keyed(merged_df.sortWithinPartitions(MONTH, *fact.key))


def _progress_key(fact: Fact) -> str:
    return f"{fact.table} has read"


def _rebuild_key(fact: Fact) -> str:
    return f"{fact.table} was rebuilt at"


def _misnamed_batches_key(fact: Fact) -> str:
    return f"{fact.table} has met misnamed batches"
