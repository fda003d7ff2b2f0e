"""Load completeness checks: every run must include a valid file for each table required by its load type."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.functions.dates import timestamp_literal, utc_now
from keelstar.functions.text import quoted, quoted_list
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.plans.staging import log_attempts
from keelstar.runtime import materialize
from keelstar.sources.exports import Exports, validate_files
from keelstar.sources.warehouse import Warehouse

REQUIRED_TARGETS = {
    "full": tuple(tables.TARGETS),
    "incremental": tables.FACT_TARGETS,
    "dims": tables.DIMENSION_TARGETS,
}

_RUN_KEY = ["load_type", "run_at"]


def is_required(*load_types: str) -> str:
    """Build a SQL predicate matching files of the given load types whose target table is required for that type."""
    conditions = (
        f"load_type = {quoted(load_type)} AND target_table IN {REQUIRED_TARGETS[load_type]}"
        for load_type in load_types
    )
    return f"({' OR '.join(conditions)})"


def add_missing_files(exports: Exports, *expected_load_types: str) -> Exports:
    """Add a placeholder for each required file a run lacks. It has no id or lines and fails validation as missing.

    Args:
        expected_load_types: load types that must have a run. If one has no run in the exports, all its files
            are marked missing as of the current time.
    """
    files = exports.files
    existing_runs = files.select(*_RUN_KEY).distinct()
    expected_runs = files.sparkSession.sql(
        f"""SELECT explode(CAST(array({quoted_list(expected_load_types)}) AS array<string>)) AS load_type,
                   {timestamp_literal(utc_now())} AS run_at"""
    )
    runs = union_by_name(
        [existing_runs, expected_runs.join(existing_runs, "load_type", "left_anti")]
    )
    when_clauses = " ".join(
        f"WHEN {quoted(load_type)} THEN array{targets}"
        for load_type, targets in REQUIRED_TARGETS.items()
    )
    required = derive(runs, target_table=f"explode(CASE load_type {when_clauses} END)")
    missing_files = derive(
        required.join(files, [*_RUN_KEY, "target_table"], "left_anti"),
        source_file="target_table",
    )
    return replace(
        exports, files=materialize(union_by_name([files, missing_files]), "files")
    )


def validate_runs(warehouse: Warehouse, exports: Exports) -> DataFrame:
    """Validate every run without loading it, and log a failed attempt for each missing or invalid file.

    Returns one row per run and required table, with its ``verdict`` (missing, invalid or valid), its data
    line count if valid, and whether the whole run passed.
    """
    started_at = utc_now()
    validation_results = validate_files(
        add_missing_files(exports).where(is_required(*REQUIRED_TARGETS))
    )
    with warehouse.transaction() as tx:
        log_attempts(tx, validation_results.where("NOT accepted"), started_at)
    per_table = aggregate(
        validation_results,
        [*_RUN_KEY, "target_table"],
        listed_files="count(file_id)",
        verdict="IF(any(verdict = 'missing'), 'missing', IF(every(accepted), 'valid', 'invalid'))",
        row_count="IF(every(accepted), sum(data_lines), 0)",
    )
    return derive(
        per_table,
        run_passed=f"every(verdict = 'valid') OVER (PARTITION BY {', '.join(_RUN_KEY)})",
    )
