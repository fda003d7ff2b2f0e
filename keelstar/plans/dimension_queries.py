"""Queries that build dimensions from a directory of input tables, each in a new scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelstar import tables
from keelstar.functions.dates import timestamp_literal
from keelstar.models.dimensions import CUSTOMER, PRODUCT, VersionedDimension
from keelstar.operators.frames import union_by_name
from keelstar.plans.backfill import build_run_filters
from keelstar.plans.facts import INITIAL_WATERMARK
from keelstar.plans.history import merge_extracts, get_merge_outcomes, read_history
from keelstar.plans.mart import (
    MartOptions,
    build_territory_dimension,
    build_versioned_dimension,
    load_lookups,
)
from keelstar.plans.staging import register_staged_tables
from keelstar.sources.inputs import Inputs
from keelstar.sources.warehouse import Warehouse

_SCD_TYPE_1_OPTIONS = MartOptions(overwrite_untracked=True, number_versions=False)


def static_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the mart's category and subcategory tables and return their union."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as tx:
        load_lookups(
            tx,
            Inputs(spark, data_dir).lookups(
                "product_categories", "product_subcategories"
            ),
        )
    categories_df = warehouse.read(tables.CATEGORY_TABLE).selectExpr(
        "'dim_product_category' AS stored_table",
        "product_category_key AS lookup_key",
        "category_name AS lookup_name",
    )
    subcategories_df = warehouse.read(tables.SUBCATEGORY_TABLE).selectExpr(
        "'dim_product_subcategory' AS stored_table",
        "product_subcategory_key AS lookup_key",
        "subcategory_name AS lookup_name",
        "product_category_key AS parent_key",
    )
    return union_by_name([categories_df, subcategories_df])


def dim_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the territory dimension with numbered rows and map coordinates."""
    warehouse = Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    register_staged_tables(warehouse, inputs, ["dim_territory"])
    with warehouse.transaction() as tx:
        load_lookups(tx, inputs.lookups("territory_coordinates"))
        build_territory_dimension(tx)
    return warehouse.read(tables.mart("dim_territory"))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking changes to income, marital status, home and occupation."""
    return _build_dimension(Inputs(spark, data_dir), CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension, tracking changes to cost and price."""
    return _build_dimension(Inputs(spark, data_dir), PRODUCT)


def dim_customer_type1_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with SCD Type 1 overwrites of names, address and other untracked attributes."""
    return _build_dimension(Inputs(spark, data_dir), CUSTOMER, _SCD_TYPE_1_OPTIONS)


def dim_product_type1_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with renames and other corrections applied to every version (SCD Type 1)."""
    return _build_dimension(Inputs(spark, data_dir), PRODUCT, _SCD_TYPE_1_OPTIONS)


def customer_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest extract into the history built from earlier extracts and return each customer's outcome."""
    warehouse = Warehouse.scratch(spark)
    extracts_df = Inputs(spark, data_dir).read("customer_extracts")
    latest_ts = timestamp_literal(
        extracts_df.selectExpr("max(loaded_at)").first()[0] or INITIAL_WATERMARK
    )
    earlier_df = extracts_df.where(f"loaded_at < {latest_ts}")
    latest_df = extracts_df.where(f"loaded_at = {latest_ts}")
    for batch_df in (earlier_df, latest_df):
        with warehouse.transaction() as tx:
            merge_extracts(tx, CUSTOMER, batch_df)
    outcomes_df = get_merge_outcomes(warehouse.snapshot(), CUSTOMER, latest_df)
    return outcomes_df.select(
        "customer_key", "outcome", "scd_version", "valid_from", "annual_income"
    )


def product_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history after a bulk load and an incremental merge of each of the latest extracts."""
    warehouse = Warehouse.scratch(spark)
    extracts_df = Inputs(spark, data_dir).read("product_extracts")
    for run_filter in build_run_filters(extracts_df):
        with warehouse.transaction() as tx:
            merge_extracts(tx, PRODUCT, extracts_df.where(run_filter))
    return read_history(warehouse.snapshot(), PRODUCT).select(
        "product_key",
        "valid_from",
        "valid_to",
        "product_name",
        "product_cost",
        "product_price",
        "batch_id",
    )


def _build_dimension(
    inputs: Inputs, dimension: VersionedDimension, options: MartOptions = MartOptions()
) -> DataFrame:
    warehouse = Warehouse.scratch(inputs.spark)
    register_staged_tables(warehouse, inputs, [dimension.target])
    with warehouse.transaction() as tx:
        build_versioned_dimension(tx, dimension, options)
    return warehouse.read(tables.mart(dimension.target))
