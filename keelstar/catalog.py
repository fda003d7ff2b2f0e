"""Registry of the queries and reports that can be run by name.

``QUERIES`` are the public functions of the query modules, each taking a session and a directory of input
tables. ``REPORTS`` take a ``Star``, so they also run on a persisted mart, with any role and slicers.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelstar.analytics import estimates, price_response, segments
from keelstar.analytics import queries as analytics_queries
from keelstar.models import queries as model_queries
from keelstar.plans import dimension_queries, fact_queries, ingest_queries, job_queries
from keelstar.quality import keys
from keelstar.quality import queries as quality_queries
from keelstar.reports import customers, details, executive, products, regions
from keelstar.reports import queries as report_queries
from keelstar.reports.star import Star
from keelstar.streaming import queries as streaming_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    job_queries,
    ingest_queries,
    model_queries,
    dimension_queries,
    fact_queries,
    quality_queries,
    report_queries,
    streaming_queries,
    analytics_queries,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "executive_kpis": executive.headline_kpis,
    "kpi_slicer_totals": executive.slicer_totals,
    "monthly_trend_mom": executive.month_over_month,
    "monthly_yoy_ytd": executive.year_over_year,
    "period_measures_by_attribute": executive.trends_by,
    "daily_sales_calendar": executive.daily_totals,
    "role_kpis": executive.kpis_per_role,
    "orders_by_category": products.by_category,
    "top_products": products.leaders,
    "high_return_products": products.often_returned,
    "product_vs_target": products.against_target,
    "product_drillthrough": products.drill_through,
    "product_page_what_if": products.product_page,
    "price_what_if": products.price_scenarios,
    "revenue_current_vs_as_of": products.current_against_historic_prices,
    "sales_by_geography": regions.by_geography,
    "territory_growth": regions.growth_ranking,
    "return_rate_by_territory_month": regions.monthly_return_rates,
    "returned_value": regions.return_losses,
    "customer_kpis_monthly": customers.monthly_customers,
    "orders_by_income_occupation": customers.by_income_and_occupation,
    "sales_by_profile_at_order": customers.by_profile_at_order,
    "top_customers": customers.most_valuable,
    "sales_priced_as_of": details.lines_at_historic_prices,
    "role_secured_facts": details.rows_per_role,
    "orphan_fact_keys": keys.orphaned_values,
    "approx_distinct_kpis": estimates.distinct_estimates,
    "approx_income_cut_points": estimates.income_cut_points,
    "price_response_fit": price_response.price_elasticity,
    "customer_value_segments": segments.segment_customers,
}
