"""Standard reports, computed directly from a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from keelstar.reports import customers, details, executive, products, regions
from keelstar.reports.measures import RATIOS, evaluate
from keelstar.reports.star import Star

_OVERVIEW_MEASURES = (
    "revenue",
    "profit",
    "total_orders",
    "total_returns",
    "unique_customers",
    *RATIOS,
)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue, profit, orders, return rate and customers in a single row."""
    return executive.headline_kpis(Star.over_inputs(spark, data_dir))


def kpi_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for every combination of the year, continent and category slicers."""
    return executive.slicer_totals(Star.over_inputs(spark, data_dir))


def monthly_trend_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, profit and orders with their month-over-month change."""
    return executive.month_over_month(Star.over_inputs(spark, data_dir))


def monthly_yoy_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly year-over-year comparisons with year-to-date totals."""
    return executive.year_over_year(Star.over_inputs(spark, data_dir))


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with daily orders, revenue and returns."""
    return executive.daily_totals(Star.over_inputs(spark, data_dir))


def role_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for each regional role under row-level security."""
    return executive.kpis_per_role(Star.over_inputs(spark, data_dir))


def role_secured_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that each regional role can access."""
    return details.rows_per_role(Star.over_inputs(spark, data_dir))


def sales_priced_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales line priced as of its order date."""
    return details.lines_at_historic_prices(Star.over_inputs(spark, data_dir))


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue and profit by category and subcategory."""
    return products.by_category(Star.over_inputs(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by orders, by revenue and by return rate."""
    return products.leaders(Star.over_inputs(spark, data_dir))


def high_return_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products with more than one returned unit per ten orders."""
    return products.often_returned(Star.over_inputs(spark, data_dir))


def product_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly actuals with a target of 10% month-over-month growth."""
    return products.against_target(Star.over_inputs(spark, data_dir))


def product_drillthrough(
    spark: SparkSession, data_dir: str, product_key: int | None = None
) -> DataFrame:
    """Return monthly detail for one product, by default the one with the highest revenue."""
    return products.drill_through(Star.over_inputs(spark, data_dir), product_key)


def price_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's profit under price adjustments from -20% to +20%."""
    return products.price_scenarios(Star.over_inputs(spark, data_dir))


def revenue_current_vs_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue and profit at current prices and at order-date prices."""
    return products.current_against_historic_prices(Star.over_inputs(spark, data_dir))


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and profit by continent, country and territory for the map visual."""
    return regions.by_geography(Star.over_inputs(spark, data_dir))


def territory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories by year-over-year revenue growth."""
    return regions.growth_ranking(Star.over_inputs(spark, data_dir))


def return_rate_by_territory_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate (returned units per order) by territory and month."""
    return regions.monthly_return_rates(Star.over_inputs(spark, data_dir))


def returned_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value and profit lost to returns by country and category."""
    return regions.return_losses(Star.over_inputs(spark, data_dir))


def customer_kpis_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique customers and revenue per customer by month."""
    return customers.monthly_customers(Star.over_inputs(spark, data_dir))


def orders_by_income_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers and revenue by current income level and occupation."""
    return customers.by_income_and_occupation(Star.over_inputs(spark, data_dir))


def sales_by_profile_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly orders by customer profile as of the order date."""
    return customers.by_profile_at_order(Star.over_inputs(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by revenue, with their profile attributes."""
    return customers.most_valuable(Star.over_inputs(spark, data_dir))


def product_page_what_if(
    spark: SparkSession,
    data_dir: str,
    product_key: int | None = None,
    adjustment: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Return monthly actuals at order-date prices, with targets and what-if profit, for one or all products."""
    return products.product_page(
        Star.over_inputs(spark, data_dir).with_price_adjustment(adjustment), product_key
    )


def period_measures_by_attribute(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("country", "category_name")
) -> DataFrame:
    """Return month-over-month, prior-year, year-to-date and adjusted profit measures per attribute combination."""
    return executive.trends_by(Star.over_inputs(spark, data_dir), by)


def semantic_measure_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = _OVERVIEW_MEASURES,
    by: Sequence[str] = ("role_name", "calendar_year", "category_name", "income_level"),
    slicers: Mapping[str, Sequence[object]] | None = None,
    role: str | None = None,
    historic_prices: bool = True,
) -> DataFrame:
    """Evaluate measures grouped by the given attributes, applying the slicers, role and price mode.

    By default, groups by role, year, category and income level, using order-date prices.
    """
    star = Star.over_inputs(spark, data_dir).sliced(**(slicers or {}))
    if role is not None:
        star = star.for_role(role)
    return evaluate(
        star.at_historic_prices() if historic_prices else star, measures, by
    )
