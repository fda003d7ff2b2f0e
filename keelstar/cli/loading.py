"""Commands for loading, maintaining and exporting warehouse data."""

from __future__ import annotations

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from keelstar import tables
from keelstar.cli import arguments
from keelstar.cli.arguments import (
    Subparsers,
    add_command,
    exports_argument,
    mart_arguments,
    policy_arguments,
    warehouse_argument,
)
from keelstar.functions.dates import utc_now
from keelstar.models.facts import FACTS
from keelstar.plans import jobs, maintenance
from keelstar.plans.backfill import backfill
from keelstar.plans.publish import publish_mart
from keelstar.plans.required_files import validate_runs
from keelstar.rehearsal.files import generate_trial_exports
from keelstar.reports.star import Star
from keelstar.sources.csv_files import read_exports, write_batches, write_exports
from keelstar.sources.database import Database
from keelstar.sources.inputs import LOOKUPS, Inputs
from keelstar.sources.warehouse import Warehouse
from keelstar.streaming.jobs import ingest_drop_folder
from keelstar.streaming.sink import run_available_now

log = logging.getLogger(__name__)

_MAX_REJECTIONS_SHOWN = 20


def add_commands(subparsers: Subparsers) -> None:
    """Register this module's subcommands."""
    load_args = (warehouse_argument, exports_argument, policy_arguments)
    add_command(subparsers, "full-load", full_load, *load_args, mart_arguments)
    add_command(subparsers, "incremental-load", incremental_load, *load_args)
    add_command(
        subparsers, "dimension-load", dimension_load, *load_args, mart_arguments
    )

    parser = add_command(subparsers, "nightly", nightly, *load_args, mart_arguments)
    parser.add_argument(
        "--until", choices=[stage.name.lower() for stage in jobs.Stage], default="tests"
    )

    parser = add_command(
        subparsers, "load-file", load_file, warehouse_argument, policy_arguments
    )
    parser.add_argument("file")
    parser.add_argument("--table", choices=FACTS, default="fact_sales")

    parser = add_command(
        subparsers, "collect", collect, warehouse_argument, policy_arguments
    )
    parser.add_argument("drop_folder")

    parser = add_command(subparsers, "adopt", adopt, warehouse_argument)
    parser.add_argument("inputs", help="a folder of Parquet input tables")

    parser = add_command(subparsers, "build", build, warehouse_argument, mart_arguments)
    parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the facts from all of staging",
    )

    parser = add_command(subparsers, "export", export, warehouse_argument)
    parser.add_argument("table", choices=tables.TARGETS)
    parser.add_argument(
        "folder", help="the table's files go to a new folder of its name in here"
    )

    parser = add_command(subparsers, "publish", publish, warehouse_argument)
    parser.add_argument("url", help="the JDBC URL of the database")

    parser = add_command(
        subparsers, "check-files", check_files, warehouse_argument, exports_argument
    )
    parser.add_argument(
        "--full", action="store_true", help="the exports are meant for a full load"
    )

    add_command(
        subparsers, "prune", prune, warehouse_argument, arguments.output_arguments
    )
    add_command(subparsers, "compact", compact, warehouse_argument)

    parser = add_command(subparsers, "trial-files", trial_files, warehouse_argument)
    parser.add_argument("folder", help="a new folder")
    parser.add_argument("--orders", type=int, default=100, help="orders per file")
    parser.add_argument("--seed", type=int, default=0)


def full_load(spark: SparkSession, args: Namespace) -> int:
    """Overwrite staging with full exports and build the star schema."""
    exports = read_exports(spark, args.exports, load_type="full")
    lookups = arguments.lookups(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    options = arguments.build_mart_options(args)
    return _exit_status(
        jobs.run_full_load(
            warehouse, exports, lookups, arguments.build_load_policy(args), options
        )
    )


def incremental_load(spark: SparkSession, args: Namespace) -> int:
    """Append new sales and returns files and upsert both fact tables."""
    exports = read_exports(spark, args.exports)
    return _exit_status(
        jobs.run_incremental_load(
            Warehouse(spark, args.warehouse), exports, arguments.build_load_policy(args)
        )
    )


def dimension_load(spark: SparkSession, args: Namespace) -> int:
    """Load customer, product and territory extracts, update the SCD history and rebuild the dimensions."""
    exports = read_exports(spark, args.exports)
    lookups = arguments.lookups(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    options = arguments.build_mart_options(args)
    return _exit_status(
        jobs.run_dimension_load(
            warehouse, exports, lookups, arguments.build_load_policy(args), options
        )
    )


def nightly(spark: SparkSession, args: Namespace) -> int:
    """Load all new files, record history, then build and test the mart. Rerun to resume an interrupted run."""
    exports = read_exports(spark, args.exports)
    lookups = arguments.lookups(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    options = arguments.build_mart_options(args)
    start_serial = warehouse.snapshot().serial(tables.LOAD_LOG)
    last_stage = jobs.Stage[args.until.upper()]
    report = jobs.run_nightly_refresh(
        warehouse,
        exports,
        lookups,
        arguments.build_load_policy(args),
        options,
        last_stage,
    )
    status = _exit_status(
        warehouse.snapshot().read(tables.LOAD_LOG, since=start_serial)
    )
    return 1 if report and not report.passed else status


def load_file(spark: SparkSession, args: Namespace) -> None:
    """Manually load a single file into a fact table and show the inserted and updated row counts."""
    exports = read_exports(spark, [args.file], target=args.table)
    changes_df = jobs.run_file_load(
        Warehouse(spark, args.warehouse),
        exports,
        args.table,
        arguments.build_load_policy(args),
    )
    changes_df.groupBy("outcome").count().orderBy("outcome").show()


def collect(spark: SparkSession, args: Namespace) -> int:
    """Stream files added to a drop folder since the last run into the staging and fact tables."""
    warehouse = Warehouse(spark, args.warehouse)
    start_serial = warehouse.snapshot().serial(tables.LOAD_LOG)
    run_available_now(
        ingest_drop_folder(
            warehouse, args.drop_folder, arguments.build_load_policy(args)
        )
    )
    jobs.refresh_facts(warehouse)
    return _exit_status(warehouse.snapshot().read(tables.LOAD_LOG, since=start_serial))


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a warehouse from externally staged tables without copying them."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = Inputs(spark, args.inputs)
    backfill(warehouse, inputs, list(tables.TARGETS))
    jobs.run_mart_build(warehouse, inputs.lookups(*LOOKUPS))


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from the staging tables."""
    warehouse = Warehouse(spark, args.warehouse)
    lookups = arguments.lookups(spark, args)
    jobs.run_mart_build(
        warehouse, lookups, arguments.build_mart_options(args), args.full_refresh
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export each batch of a staging table as CSV in the source format."""
    staging_df = Warehouse(spark, args.warehouse).read(tables.staging(args.table))
    write_batches(staging_df, args.table, f"{args.folder}/{args.table}")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Sync the full star schema to a relational database."""
    publish_mart(Warehouse(spark, args.warehouse), Database(spark, args.url))


def check_files(spark: SparkSession, args: Namespace) -> int:
    """Check that the exports include a valid file for every required table, without loading them."""
    exports = read_exports(spark, args.exports, load_type="full" if args.full else None)
    runs_df = validate_runs(Warehouse(spark, args.warehouse), exports)
    runs_df.orderBy("load_type", "target_table").show(truncate=False)
    return 0 if runs_df.selectExpr("every(run_passed)").first()[0] else 1


def prune(spark: SparkSession, args: Namespace) -> None:
    """Remove superseded and duplicate records from fact staging and report what is retained per batch."""
    batches_df = maintenance.prune_staging(Warehouse(spark, args.warehouse))
    arguments.write_or_show(batches_df.orderBy("target_table", "batch_id"), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that loads and micro-batches have added to each table."""
    for table, merged_count in maintenance.compact(
        Warehouse(spark, args.warehouse)
    ).items():
        log.info("%s: merged %d folders and files", table, merged_count)


def trial_files(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic sales exports for a test warehouse: one valid file and others with one defect each."""
    star = Star.over_mart(Warehouse(spark, args.warehouse).snapshot())
    write_exports(
        generate_trial_exports(star, utc_now(), args.orders, args.seed),
        args.folder,
        label="source_file",
    )


def _exit_status(load_log_df: DataFrame) -> int:
    rejected_df = load_log_df.where("load_status != 'success'")
    sample_rows = rejected_df.take(_MAX_REJECTIONS_SHOWN)
    for row in sample_rows:
        log.error("Rejected %s: %s", row.source_file, row.log_message)
    if len(sample_rows) == _MAX_REJECTIONS_SHOWN:
        log.error(
            "%d files were rejected in all; the load log lists them",
            rejected_df.count(),
        )
    return 1 if sample_rows else 0
