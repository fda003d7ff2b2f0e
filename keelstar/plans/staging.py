"""Load export files into staging and log every attempt."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar import tables
from keelstar.functions.dates import timestamp_literal, utc_now
from keelstar.functions.keys import batch_id
from keelstar.operators.frames import aggregate, derive
from keelstar.runtime import materialize, run_concurrently
from keelstar.sources.exports import (
    STRICT,
    Exports,
    LoadPolicy,
    bad_lines,
    validate_files,
    parse_staging_rows,
)
from keelstar.sources.inputs import STAGED_INPUTS, Inputs
from keelstar.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)


def register_staged_tables(
    warehouse: Warehouse, inputs: Inputs, targets: Iterable[str]
) -> None:
    """Register Parquet tables staged by earlier loads without copying them."""
    with warehouse.transaction() as tx:
        for target in targets:
            table = (
                tables.extracts(target)
                if target in tables.VERSIONED_TARGETS
                else tables.staging(target)
            )
            tx.attach(table, inputs.path(STAGED_INPUTS[target]))


def filter_unloaded_files(snapshot: Snapshot, exports: Exports) -> Exports:
    """Return the files that still need loading: new, previously rejected, or overwritten by a baseline load."""
    if not snapshot.has(tables.LOAD_LOG):
        return exports
    return replace(
        exports,
        files=materialize(
            _exclude_loaded_files(snapshot, exports.files), "waiting-files"
        ),
    )


def stage_exports(
    tx: Transaction,
    exports: Exports,
    policy: LoadPolicy = STRICT,
    baseline: bool = False,
) -> DataFrame:
    """Validate all files, stage the accepted ones and return the new load log entries.

    Fact files are appended. A dimension's staging table is overwritten with its latest run, and every run
    is archived for the history. A ``baseline`` load overwrites each table with its latest run and ignores
    older runs. Tables with no accepted file are left unchanged. Data and log are written in one transaction,
    so a file is logged as loaded if and only if its rows are committed.
    """
    started_at = utc_now()
    validation_results = validate_files(exports, policy)
    latest_runs = dict(
        aggregate(
            validation_results.where("accepted"), ["target_table"], run_at="max(run_at)"
        ).collect()
    )
    if baseline:
        validation_results = _reject_superseded_runs(validation_results, latest_runs)

    def stage_target(target: str) -> None:
        accepted = validation_results.where("accepted")
        df = parse_staging_rows(exports, accepted, target, policy)
        if target in tables.VERSIONED_TARGETS:
            if baseline and tx.has(tables.LOAD_LOG):
                # Extracts are retained across baseline loads, so a rerun must not archive the same files again.
                _archive_extracts(
                    tx,
                    target,
                    parse_staging_rows(
                        exports, _exclude_loaded_files(tx, accepted), target, policy
                    ),
                )
            else:
                df = _archive_extracts(tx, target, df)
        if target in tables.FACT_TARGETS and not baseline:
            tx.append(tables.staging(target), df)
        else:
            _replace_staging(tx, target, df, latest_runs[target], baseline)

    tasks = [partial(stage_target, target) for target in latest_runs]
    if policy.skip_bad_lines:
        tasks.append(
            partial(
                quarantine_bad_lines,
                tx,
                exports,
                validation_results.where("bad_lines > 0"),
            )
        )
    run_concurrently(tx.spark, tasks)
    return log_attempts(tx, validation_results, started_at)


def quarantine_bad_lines(tx: Transaction, exports: Exports, headers: DataFrame) -> None:
    """Quarantine each bad line in the given files with its raw text and rejection reason, so the sender can fix it."""
    tx.append(tables.QUARANTINE, bad_lines(exports, headers))


def log_attempts(
    tx: Transaction, validation_results: DataFrame, started_at: datetime
) -> DataFrame:
    """Append one load log entry per file validation result and return the new entries."""
    previous_serial = tx.serial(tables.LOAD_LOG)
    last_id = (
        tx.read(tables.LOAD_LOG).selectExpr("coalesce(max(log_id), 0)").first()[0]
        if previous_serial
        else 0
    )
    entries = derive(
        validation_results.orderBy("run_at", "file_id"),
        log_id=f"{last_id + 1} + monotonically_increasing_id()",
        batch_id=batch_id("run_at"),
        row_count="IF(accepted, data_lines - bad_lines, 0)",
        started_at=timestamp_literal(started_at),
        finished_at=timestamp_literal(utc_now()),
        load_status="IF(accepted, 'success', 'failed')",
        log_message="finding",
        stripped_fields="IF(accepted, extra_fields, array())",
    )
    tx.append(tables.LOAD_LOG, entries)
    return tx.read(tables.LOAD_LOG, since=previous_serial)


def summarize_attempts(attempts: DataFrame) -> DataFrame:
    """Aggregate load log entries into counts of loaded files, rejected files and loaded rows per table."""
    return aggregate(
        attempts,
        ["target_table"],
        loaded_files="count_if(load_status = 'success')",
        rejected_files="count_if(load_status != 'success')",
        loaded_rows="sum(row_count)",
    )


def log_row_counts(attempts: DataFrame) -> None:
    """Log file and row counts per table if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for table_summary in sorted(summarize_attempts(attempts).collect()):
            log.info("%s: %d files loaded, %d rejected, %d rows", *table_summary)


def _exclude_loaded_files(snapshot: Snapshot, files: DataFrame) -> DataFrame:
    join_keys = ["file_id", "source_file", "target_table"]
    successful_loads = snapshot.read(tables.LOAD_LOG).where("load_status = 'success'")
    full_loads = successful_loads.where(
        f"load_type = 'full' AND target_table NOT IN {tables.VERSIONED_TARGETS}"
    )
    # Small enough to broadcast: one row per target table.
    baselines = F.broadcast(
        aggregate(full_loads, ["target_table"], baseline_id="max(log_id)")
    )
    loaded_files = successful_loads.join(baselines, "target_table", "left").where(
        "log_id >= coalesce(baseline_id, log_id)"
    )
    return files.join(loaded_files.select(*join_keys), join_keys, "left_anti")


def _archive_extracts(tx: Transaction, target: str, df: DataFrame) -> DataFrame:
    """Append rows to a dimension's extracts table and return them as stored."""
    extracts_table = tables.extracts(target)
    previous_serial = tx.serial(extracts_table)
    tx.append(extracts_table, df)
    return tx.read(extracts_table, since=previous_serial)


def _replace_staging(
    tx: Transaction, target: str, df: DataFrame, latest_run: datetime, baseline: bool
) -> None:
    table = tables.staging(target)
    # An old file that was fixed and loaded late must not overwrite a newer extract.
    if baseline or latest_run >= (tx.mark(table) or datetime.min):
        tx.replace(table, df.where(f"loaded_at = {timestamp_literal(latest_run)}"))
        tx.set_mark(table, latest_run)


def _reject_superseded_runs(
    validation_results: DataFrame, latest_runs: dict[str, datetime]
) -> DataFrame:
    conditions = [
        f"target_table = '{target}' AND run_at < {timestamp_literal(run)}"
        for target, run in latest_runs.items()
    ]
    is_superseded = f"accepted AND ({' OR '.join(conditions) or 'false'})"
    return derive(
        validation_results,
        accepted=f"accepted AND NOT ({is_superseded})",
        finding=f"IF({is_superseded}, 'superseded by a later run', finding)",
    )
