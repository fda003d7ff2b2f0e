"""Approximate aggregates and fitted models, computed from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelstar import tables
from keelstar.analytics import estimates
from keelstar.analytics.forecast import forecast_orders
from keelstar.analytics.price_response import price_elasticity
from keelstar.analytics.segments import segment_customers
from keelstar.reports.star import Star

SKETCH_TABLE = tables.mart("monthly_customer_sketches")


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per year and country, with all subtotals."""
    return estimates.distinct_estimates(Star.over_inputs(spark, data_dir))


def approx_income_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the income tertile boundaries for current customers."""
    return estimates.income_cut_points(Star.over_inputs(spark, data_dir))


def territory_order_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return predicted and actual monthly orders per territory for a held-out year."""
    return forecast_orders(Star.over_inputs(spark, data_dir), year)


def price_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return price_elasticity(Star.over_inputs(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with orders to one of four value segments."""
    return segment_customers(Star.over_inputs(spark, data_dir))
