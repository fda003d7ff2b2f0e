"""Warehouse maintenance: prune fact staging tables and compact small files to limit growth.

Both operations only change a table's file list. Rows that a job has already consumed are never treated as new.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.models.dimensions import VERSIONED_DIMENSIONS
from keelstar.models.facts import FACTS, SALES, Fact, latest_lines
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.operators.joins import lookup_join
from keelstar.operators.periods import join_to_spine
from keelstar.plans.facts import get_applied_staging_serial
from keelstar.plans.history import get_applied_extracts_serial
from keelstar.runtime import materialize, run_concurrently
from keelstar.sources.filesystem import SharedPath
from keelstar.sources.warehouse import Snapshot, Transaction, Warehouse

SMALL_FILE_BYTES = 32 * 1024 * 1024


def prune_staging(warehouse: Warehouse) -> DataFrame:
    """Remove staged rows superseded by a later load of the same key, and deduplicate sales lines.

    Returns the superseded, duplicate and retained row counts and the retained quantity per table and batch. Facts
    that use each key's latest load are unaffected; a later full refresh of returns can no longer sum earlier loads.
    """
    with warehouse.transaction() as tx:
        return union_by_name(
            run_concurrently(
                tx.spark,
                [partial(_prune_fact_staging, tx, fact) for fact in FACTS.values()],
            )
        )


def compact(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> dict[str, int]:
    """Compact small folders and files within each partition, and return the number of paths compacted per table."""
    compacted_counts = {}
    for table in warehouse.snapshot().table_names():
        with warehouse.transaction() as tx:
            serial, partition_col = _get_min_consumed_serial(
                tx, table
            ), tx.partition_column(table)
            small_paths = defaultdict(list)
            for path in _list_paths_up_to_serial(tx, table, serial):
                if SharedPath(tx.spark, path).size() < small_file_bytes:
                    small_paths[
                        partition_col
                        and path.rpartition(f"/{partition_col}=")[2].partition("/")[0]
                    ].append(path)
            if paths := [
                path
                for group in small_paths.values()
                if len(group) > 1
                for path in group
            ]:
                df = tx.read_paths(table, paths).hint(
                    "rebalance", *filter(None, [partition_col])
                )
                tx.exchange(table, paths, df, as_of=serial)
                compacted_counts[table] = len(paths)
    return compacted_counts


def _prune_fact_staging(tx: Transaction, fact: Fact) -> DataFrame:
    table = tables.staging(fact.name)
    applied_serial = get_applied_staging_serial(tx, fact)
    key_loads = aggregate(
        tx.read(table), [*fact.key, *tables.LOAD_METADATA], copies="count(*)"
    )
    is_latest = f"loaded_at = max(loaded_at) OVER (PARTITION BY {', '.join(fact.key)})"
    key_loads = materialize(derive(key_loads, is_latest=is_latest), "deliveries")

    # Keep rows not yet applied to the fact table separate from those already applied.
    parts = [
        (applied_serial, _list_paths_up_to_serial(tx, table, applied_serial)),
        (tx.serial(table), tx.paths(table, since=applied_serial)),
    ]
    columns = [*tables.TARGETS[fact.name], *tables.LINEAGE]
    staged = union_by_name(
        tx.read_paths(table, paths).selectExpr(*columns, f"{serial} AS serial")
        for serial, paths in parts
    )
    if fact is SALES:
        latest_df = latest_lines(staged)
    else:
        join_keys = [*fact.key, "loaded_at"]
        latest_df = lookup_join(
            staged,
            key_loads.where("is_latest").select(*join_keys),
            join_keys,
            "left_semi",
        )
    for serial, paths in parts:
        if paths:
            df = (
                latest_df.where(f"serial = {serial}")
                .hint("rebalance", "batch_id")
                .sortWithinPartitions("batch_id")
            )
            tx.exchange(table, paths, df, as_of=serial)

    counts_before = aggregate(
        key_loads,
        ["batch_id"],
        rows="sum(copies)",
        superseded_rows="sum(IF(is_latest, 0, copies))",
    )
    counts_after = aggregate(
        tx.read(table),
        ["batch_id"],
        kept_rows="count(*)",
        kept_quantity=f"sum({fact.quantity})",
    )
    return join_to_spine(counts_before, counts_after, ["batch_id"]).selectExpr(
        f"'{fact.name}' AS target_table",
        "batch_id",
        "superseded_rows",
        "rows - superseded_rows - kept_rows AS repeated_rows",
        "kept_rows",
        "kept_quantity",
    )


def _get_min_consumed_serial(snapshot: Snapshot, table: str) -> int:
    """Return the serial up to which all exactly-once consumers have read the table."""
    consumed_serials = {
        tables.staging(fact.name): get_applied_staging_serial(snapshot, fact)
        for fact in FACTS.values()
    }
    consumed_serials |= {
        tables.extracts(dim.target): get_applied_extracts_serial(snapshot, dim)
        for dim in VERSIONED_DIMENSIONS
    }
    return consumed_serials.get(table, snapshot.serial(table))


def _list_paths_up_to_serial(snapshot: Snapshot, table: str, serial: int) -> list[str]:
    return sorted(set(snapshot.paths(table)) - set(snapshot.paths(table, since=serial)))
