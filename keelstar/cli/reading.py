"""Commands that report on a warehouse, export files or input tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from keelstar import tables
from keelstar.catalog import QUERIES, REPORTS
from keelstar.cli import arguments
from keelstar.cli.arguments import (
    Subparsers,
    add_command,
    write_or_show,
    exports_argument,
    output_arguments,
    star_arguments,
    warehouse_argument,
)
from keelstar.plans.views import create_views
from keelstar.quality.data_tests import find_failing_values
from keelstar.quality.loads import summarize_runs
from keelstar.quality.suites import CONSTRAINT_TESTS, MART_TESTS, run_suite
from keelstar.reports.attributes import ATTRIBUTES
from keelstar.reports.measures import MEASURES, cube_levels, evaluate
from keelstar.sources.csv_files import read_exports
from keelstar.sources.exports import bad_lines, validate_files
from keelstar.sources.warehouse import Warehouse


def add_commands(subparsers: Subparsers) -> None:
    """Register this module's subcommands."""
    add_command(
        subparsers, "inspect", inspect_files, exports_argument, output_arguments
    )
    add_command(subparsers, "log", show_log, warehouse_argument, output_arguments)
    add_command(subparsers, "superseded", list_superseded, warehouse_argument)

    parser = add_command(
        subparsers, "test", run_data_tests, warehouse_argument, output_arguments
    )
    parser.add_argument(
        "--constraints",
        action="store_true",
        help="also test lengths, null rules and lookup links",
    )

    parser = add_command(
        subparsers,
        "report",
        report,
        warehouse_argument,
        star_arguments,
        output_arguments,
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )

    parser = add_command(
        subparsers,
        "measure",
        measure,
        warehouse_argument,
        star_arguments,
        output_arguments,
    )
    parser.add_argument(
        "measures",
        nargs="+",
        choices=MEASURES,
        metavar="MEASURE",
        help=", ".join(MEASURES),
    )
    parser.add_argument(
        "--by",
        nargs="+",
        default=[],
        choices=ATTRIBUTES,
        metavar="NAME",
        help=", ".join(ATTRIBUTES),
    )
    parser.add_argument(
        "--subtotals",
        action="store_true",
        help="add the totals for every subset of the attributes",
    )

    parser = add_command(subparsers, "sql", sql, warehouse_argument, output_arguments)
    parser.add_argument("statement")

    parser = add_command(subparsers, "query", query, output_arguments)
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("inputs", help="a folder of Parquet input tables")

    add_command(subparsers, "queries", list_queries)


def inspect_files(spark: SparkSession, args: Namespace) -> int:
    """Validate export files without loading them, and list their invalid lines."""
    exports = read_exports(spark, args.exports)
    validation_df = validate_files(exports)
    validation_df.select("source_file", "verdict", "data_lines", "finding").orderBy(
        "source_file"
    ).show(args.rows, False)
    bad_lines_df = bad_lines(exports, validation_df).join(
        validation_df.select("file_id", "source_file"), "file_id"
    )
    write_or_show(bad_lines_df.drop("file_id").orderBy("source_file", "line_no"), args)
    return 0 if validation_df.where("NOT accepted").isEmpty() else 1


def show_log(spark: SparkSession, args: Namespace) -> None:
    """Summarise the load log per run and table, newest first."""
    runs_df = summarize_runs(Warehouse(spark, args.warehouse).read(tables.LOAD_LOG))
    write_or_show(runs_df.orderBy(runs_df["started_at"].desc(), "target_table"), args)


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories and files no longer referenced by any table. They can be deleted while no job is running."""
    for path in Warehouse(spark, args.warehouse).snapshot().superseded_paths():
        print(path)


def run_data_tests(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests on the mart and list the failing values."""
    warehouse = Warehouse(spark, args.warehouse)
    tests = (
        list(dict.fromkeys(MART_TESTS + CONSTRAINT_TESTS))
        if args.constraints
        else MART_TESTS
    )
    result = run_suite(warehouse, tests)
    if result.passed:
        return 0
    failures_df = find_failing_values(
        [test for test in tests if test.name in result.failed],
        warehouse.snapshot().read,
    )
    write_or_show(
        failures_df.orderBy(failures_df["row_count"].desc(), "test_name", "value"), args
    )
    return 1


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a standard report from the mart."""
    result_df = REPORTS[args.name](arguments.load_star(spark, args))
    write_or_show(
        result_df if args.output else result_df.orderBy(*result_df.columns), args
    )


def measure(spark: SparkSession, args: Namespace) -> None:
    """Evaluate measures on the mart, grouped by the given attributes."""
    grouping_sets = cube_levels(args.by) if args.subtotals and args.by else None
    result_df = evaluate(
        arguments.load_star(spark, args), args.measures, args.by, grouping_sets
    )
    write_or_show(result_df.orderBy(*args.by) if args.by else result_df, args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables. SHOW VIEWS lists them."""
    create_views(Warehouse(spark, args.warehouse).snapshot())
    write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query directly against a directory of input tables."""
    write_or_show(QUERIES[args.name](spark, args.inputs), args)


def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")
