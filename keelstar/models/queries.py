"""Queries that compute the models directly from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelstar.models.cleaning import clean_customers, clean_products
from keelstar.models.dimensions import PRODUCT, with_categories
from keelstar.operators.change_log import build_change_log_versions
from keelstar.operators.history import build_versions_with_deletions
from keelstar.sources.inputs import Inputs


def customer_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged customer rows with cleaned name prefixes, names, e-mail addresses and codes."""
    return clean_customers(Inputs(spark, data_dir).read("customer_extracts"))


def product_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged product rows with 'N/A' for a missing colour, size or style."""
    return clean_products(Inputs(spark, data_dir).read("product_extracts"))


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products denormalised with their subcategory and category."""
    inputs = Inputs(spark, data_dir)
    products = PRODUCT.current(inputs.read("product_extracts")).select(
        "product_key",
        "product_name",
        "product_cost",
        "product_price",
        "product_subcategory_key",
    )
    return with_categories(
        products,
        inputs.read("product_subcategories"),
        inputs.read("product_categories"),
    )


def product_history_close_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cost and price history, closing a product's version when it is missing from an extract."""
    return build_versions_with_deletions(
        Inputs(spark, data_dir).read("product_extracts"), PRODUCT.key, PRODUCT.tracked
    )


def event_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of each user's event type from a log with many changes per user."""
    events = Inputs(spark, data_dir).read("events")
    return build_change_log_versions(
        events, key="user_id", time="ts", tracked=["event_type"], tie_break=["event_id"]
    )
