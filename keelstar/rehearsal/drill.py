"""Dry-run sales exports against an empty warehouse and report each file's row counts by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.models.facts import SALES
from keelstar.operators.frames import aggregate, derive
from keelstar.operators.joins import lookup_join
from keelstar.operators.periods import join_to_spine
from keelstar.plans.jobs import load_files, refresh_facts
from keelstar.sources.exports import STRICT, Exports, LoadPolicy
from keelstar.sources.warehouse import Warehouse


def dry_run_load(
    exports: Exports, products: DataFrame, policy: LoadPolicy = STRICT
) -> DataFrame:
    """Load the exports into a scratch warehouse and report on each file.

    ``staged_rows`` counts the file's rows in staging, ``fact_rows`` its order lines loaded into the fact table
    by the same run, and ``orphan_rows`` those fact rows whose product key is missing from ``products``.
    """
    warehouse = Warehouse.scratch(products.sparkSession)
    load_attempts = load_files(warehouse, exports.for_tables(SALES.name), policy)
    refresh_facts(warehouse)

    join_keys = [*SALES.key, "loaded_at"]
    known_products = derive(products.select("product_key"), is_known="true")
    fact_sales = lookup_join(
        warehouse.read(SALES.table),
        known_products,
        ["product_key"],
        spread_by=SALES.key,
    )
    staged_counts = aggregate(
        warehouse.read(tables.staging(SALES.name)),
        ["file_id", *join_keys],
        copies="count(*)",
    )
    counts_by_file = aggregate(
        staged_counts.join(fact_sales, join_keys, "left"),
        ["file_id"],
        staged_rows="sum(copies)",
        fact_rows="count(order_sk)",
        orphan_rows="count(order_sk) - count(is_known)",
    )
    files = load_attempts.select(
        "file_id", "source_file", "verdict", "load_status", "data_lines", "bad_lines"
    )
    return join_to_spine(files, counts_by_file, ["file_id"])
