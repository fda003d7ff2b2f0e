"""File ingestion queries over a directory of input tables. Each run uses a new scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelstar import tables
from keelstar.functions.dates import utc_now
from keelstar.models.facts import SALES
from keelstar.plans.facts import apply_staging, read_fact
from keelstar.plans.jobs import load_files
from keelstar.plans.required_files import validate_runs
from keelstar.plans.staging import log_attempts, quarantine_bad_lines, stage_exports
from keelstar.quality.loads import summarize_staged_files
from keelstar.runtime import scratch_folder
from keelstar.sources.csv_files import read_batch_lines, write_batches
from keelstar.sources.exports import (
    LoadPolicy,
    count_field_violations,
    detect_header_drift,
    inspect_headers,
    validate_files,
)
from keelstar.sources.inputs import Inputs
from keelstar.sources.warehouse import Warehouse


def sales_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid sales export atomically and return the sales staging table."""
    warehouse = Warehouse.scratch(spark)
    load_files(warehouse, Inputs(spark, data_dir).exports().for_tables("fact_sales"))
    return warehouse.read(tables.staging("fact_sales"))


def customer_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid customer exports and return the typed rows with load metadata."""
    warehouse = Warehouse.scratch(spark)
    load_files(warehouse, Inputs(spark, data_dir).exports().for_tables("dim_customer"))
    return warehouse.read(tables.extracts("dim_customer"))


def product_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all product exports and return the staging table, which holds only the latest valid run."""
    warehouse = Warehouse.scratch(spark)
    load_files(warehouse, Inputs(spark, data_dir).exports().for_tables("dim_product"))
    return warehouse.read(tables.staging("dim_product"))


def file_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every export and return the load log entries without staging any rows."""
    started_at = utc_now()
    validation_results = validate_files(Inputs(spark, data_dir).exports())
    with Warehouse.scratch(spark).transaction() as tx:
        attempts = log_attempts(tx, validation_results, started_at)
    return attempts.select(
        "file_id",
        "target_table",
        "batch_id",
        "verdict",
        "data_lines",
        "bad_lines",
        "row_count",
        "load_status",
    )


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bad lines from all exports and return the quarantine table."""
    warehouse = Warehouse.scratch(spark)
    exports = Inputs(spark, data_dir).exports()
    with warehouse.transaction() as tx:
        quarantine_bad_lines(tx, exports, inspect_headers(exports))
    return warehouse.read(tables.QUARANTINE)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra, duplicate and reordered columns in each export's header."""
    return detect_header_drift(Inputs(spark, data_dir).exports())


def file_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, type and length violations per field across all exports."""
    return count_field_violations(Inputs(spark, data_dir).exports())


def extra_column_strip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fact exports with unknown columns stripped, and return the staged totals and stripped columns per file."""
    warehouse = Warehouse.scratch(spark)
    exports = Inputs(spark, data_dir).exports().for_tables(*tables.FACT_TARGETS)
    attempts = load_files(warehouse, exports, LoadPolicy(strip_extra_columns=True))
    file_summary = summarize_staged_files(warehouse.snapshot(), attempts)
    return file_summary.select(
        "file_id", "load_status", "stripped_fields", "row_count", "total_quantity"
    )


def sales_load_skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines from all sales exports, quarantine the rest and return the sales fact table."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as tx:
        stage_exports(
            tx,
            Inputs(spark, data_dir).exports().for_tables("fact_sales"),
            LoadPolicy(skip_bad_lines=True),
        )
        apply_staging(tx, SALES)
    return read_fact(warehouse.snapshot(), SALES)


def sales_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every staged sales batch to CSV and read the data lines back."""
    folder = f"{scratch_folder(spark, 'export')}/fact_sales"
    write_batches(Inputs(spark, data_dir).read("staged_sales"), "fact_sales", folder)
    return read_batch_lines(spark, "fact_sales", folder)


def required_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run includes a valid file for every table required by its load type."""
    return validate_runs(Warehouse.scratch(spark), Inputs(spark, data_dir).exports())
