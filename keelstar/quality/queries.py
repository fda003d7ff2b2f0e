"""Data quality queries that run directly on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelstar.models.dimensions import CUSTOMER, VERSIONED_DIMENSIONS
from keelstar.operators.frames import union_by_name
from keelstar.operators.history import build_versions_with_deletions
from keelstar.quality import keys, loads
from keelstar.quality.suites import run_dictionary_checks
from keelstar.reports.star import Star
from keelstar.sources.inputs import Inputs
from keelstar.tables import FACT_TARGETS, VERSIONED_TARGETS


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines staged more than once, with their load and variant counts."""
    return keys.repeated_lines(Inputs(spark, data_dir).read("staged_sales"))


def reused_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order number and line pairs used on more than one date."""
    return keys.find_reused_line_numbers(Inputs(spark, data_dir).read("staged_sales"))


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer and product keys within each extract."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        keys.repeated_keys(dimension, inputs.staged(dimension.target))
        for dimension in VERSIONED_DIMENSIONS
    )


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and dates in either fact table with no matching dimension row, and total the affected rows and units."""
    return keys.orphaned_values(Star.over_inputs(spark, data_dir))


def hierarchy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken product-to-subcategory and subcategory-to-category references."""
    table_names = ["product_extracts", "product_subcategories", "product_categories"]
    return keys.find_hierarchy_orphans(*map(Inputs(spark, data_dir).read, table_names))


def history_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with validity interval violations in their SCD Type 2 history, with deletions tracked."""
    extracts = Inputs(spark, data_dir).read("customer_extracts")
    return keys.find_interval_violations(
        build_versions_with_deletions(extracts, CUSTOMER.key, CUSTOMER.tracked),
        CUSTOMER.key,
    )


def staging_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged rows against the data dictionary's ranges, accepted values and lengths."""
    return run_dictionary_checks(Inputs(spark, data_dir).staged)


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file counts, failures, row counts and timings per run and table."""
    return loads.summarize_runs(Inputs(spark, data_dir).read("load_log"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per batch across the load log, staging and fact tables."""
    inputs = Inputs(spark, data_dir)
    staged = {
        target: inputs.staged(target) for target in (*FACT_TARGETS, *VERSIONED_TARGETS)
    }
    return loads.reconcile(inputs.read("load_log"), staged)


def watermark_skipped_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that a load-time watermark would skip because of clock skew."""
    inputs = Inputs(spark, data_dir)
    staged = {target: inputs.staged(target) for target in FACT_TARGETS}
    return loads.find_batches_skipped_by_watermark(inputs.read("load_log"), staged)


def sales_redelivery_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and corrected sales lines per load."""
    return loads.count_changes_per_load(Inputs(spark, data_dir).read("staged_sales"))


def late_arrivals_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the past months affected in each load by orders arriving more than 31 days after their order date."""
    return loads.find_late_arrivals(Inputs(spark, data_dir).read("staged_sales"))
