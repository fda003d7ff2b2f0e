"""Load, build, test and query a retail warehouse.

The exit status is 1 if a file is rejected or missing, or a data test fails, so schedulers can detect the failure.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keelstar.cli import loading, reading
from keelstar.cli.arguments import assignment
from keelstar.runtime import build_session, temporary_scratch

log = logging.getLogger("keelstar")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand stores its handler in ``run``."""
    parser = argparse.ArgumentParser(prog="keelstar", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=assignment,
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    loading.add_commands(subparsers)
    reading.add_commands(subparsers)
    return parser
