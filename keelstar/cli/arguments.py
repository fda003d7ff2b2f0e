"""Shared CLI arguments and helpers for processing them."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace, _SubParsersAction
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelstar.models.calendar import CALENDAR, Calendar
from keelstar.plans.mart import Lookups, MartOptions
from keelstar.reports.attributes import ATTRIBUTES
from keelstar.reports.star import Star
from keelstar.sources.csv_files import read_lookups
from keelstar.sources.exports import LoadPolicy
from keelstar.sources.inputs import LOOKUPS
from keelstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Subparsers = _SubParsersAction
CommandHandler = Callable[[SparkSession, Namespace], int | None]


def add_command(
    subparsers: Subparsers,
    name: str,
    handler: CommandHandler,
    *groups: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand with shared argument groups, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_group in groups:
        add_group(parser)
    return parser


def assignment(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def warehouse_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "warehouse", help="the warehouse folder; a load creates it if need be"
    )


def exports_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "exports",
        nargs="+",
        help="CSV files or folders of them, with their table's name in the path",
    )


def policy_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strip-extra-columns",
        action="store_true",
        help="drop unknown columns and load the rest",
    )
    parser.add_argument(
        "--skip-bad-lines",
        action="store_true",
        help="quarantine bad lines and load the rest",
    )


def build_load_policy(args: Namespace) -> LoadPolicy:
    return LoadPolicy(args.strip_extra_columns, args.skip_bad_lines)


def mart_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lookups",
        help=f"a folder with any of {', '.join(f'{name}.csv' for name in LOOKUPS)}",
    )
    parser.add_argument(
        "--overwrite-untracked",
        action="store_true",
        help="show corrections in all versions (Type 1)",
    )
    _add_years_argument(parser)


def lookups(spark: SparkSession, args: Namespace) -> Lookups:
    return read_lookups(spark, args.lookups) if args.lookups else {}


def build_mart_options(args: Namespace) -> MartOptions:
    return MartOptions(Calendar(*args.years), args.overwrite_untracked)


def star_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--role", help="see only the territories granted to this role")
    parser.add_argument(
        "--where",
        action="append",
        default=[],
        type=_parse_slicer,
        help="a slicer as ATTRIBUTE=VALUE",
    )
    parser.add_argument(
        "--historic-prices",
        action="store_true",
        help="use the prices of each row's own date",
    )
    parser.add_argument(
        "--price-adjustment",
        type=float,
        help="the price change that what-ifs suppose, such as 0.05",
    )
    _add_years_argument(parser)


def load_star(spark: SparkSession, args: Namespace) -> Star:
    slicers = {
        name: [value for attribute, value in args.where if attribute == name]
        for name, _ in args.where
    }
    star = Star.over_mart(
        Warehouse(spark, args.warehouse).snapshot(), calendar=Calendar(*args.years)
    ).sliced(**slicers)
    if args.price_adjustment is not None:
        star = star.with_price_adjustment(args.price_adjustment)
    if args.role is not None:
        star = star.for_role(args.role)
        if star.grants().isEmpty():
            log.warning("The role %s has no grants and sees no rows", args.role)
    return star.at_historic_prices() if args.historic_prices else star


def output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=100, help="how many rows to show")


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame to Parquet if ``--output`` is set, otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _add_years_argument(parser: ArgumentParser) -> None:
    years = (CALENDAR.first_year, CALENDAR.last_year)
    parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=years,
        metavar=("FIRST", "LAST"),
        help="of the calendar",
    )


def _parse_slicer(text: str) -> tuple[str, str]:
    attribute, value = assignment(text)
    if attribute not in ATTRIBUTES:
        raise ArgumentTypeError(f"choose an attribute from {', '.join(ATTRIBUTES)}")
    return attribute, value
