"""Executive reports: headline KPIs and growth trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstar.functions.dates import add_months
from keelstar.functions.money import safe_divide
from keelstar.models.facts import SALES
from keelstar.operators.frames import aggregate, derive
from keelstar.operators.periods import join_to_spine, with_prior_period
from keelstar.reports.measures import RATIOS, cube_levels, evaluate
from keelstar.reports.star import Star

HEADLINE_MEASURES = (
    "revenue",
    "profit",
    "total_orders",
    "total_returns",
    "return_rate",
)


def headline_kpis(star: Star) -> DataFrame:
    """Return a single row of revenue, profit, order, return and customer KPIs."""
    return evaluate(
        star, [*HEADLINE_MEASURES, "unique_customers", "revenue_per_customer"]
    )


def slicer_totals(
    star: Star, slicers: Sequence[str] = ("calendar_year", "continent", "category_name")
) -> DataFrame:
    """Return a cube of the headline measures over the slicers. Null means that a slicer is not applied."""
    return evaluate(star, HEADLINE_MEASURES, by=slicers, levels=cube_levels(slicers))


def month_over_month(star: Star) -> DataFrame:
    """Return revenue, profit and orders for every calendar month, with their month-over-month changes."""
    measures = ["revenue", "profit", "total_orders"]
    monthly_totals = evaluate(star.within(star.calendar), measures, by=["year_month"])
    with_prior_month = with_prior_period(
        monthly_totals, "year_month", add_months("year_month", 1), measures
    )
    return join_to_spine(
        star.calendar.months(star.spark), with_prior_month, ["year_month"]
    ).selectExpr(
        "year_month",
        "month_year",
        *measures,
        "CAST(revenue - prior_revenue AS decimal(38,2)) AS revenue_change",
        "CAST(profit - prior_profit AS decimal(38,4)) AS profit_change",
        "total_orders - prior_total_orders AS orders_change",
    )


def year_over_year(star: Star) -> DataFrame:
    """Return year-over-year comparisons and year-to-date totals for every calendar month.

    An order number that appears in several months of a year is counted once, in the earliest month.
    """
    star = star.within(star.calendar)
    measures = ["revenue", "profit"]
    monthly_totals = evaluate(star, measures, by=["year_month"])
    with_prior_year = with_prior_period(
        monthly_totals, "year_month", add_months("year_month", 12), measures
    )
    lines = star.rows(SALES, "calendar_year", "year_month")
    first_months = aggregate(
        lines, ["calendar_year", "order_number"], year_month="min(year_month)"
    )
    new_orders = aggregate(first_months, ["year_month"], new_orders="count(*)")

    all_months = join_to_spine(
        star.calendar.months(star.spark),
        with_prior_year.join(new_orders, "year_month", "left"),
        ["year_month"],
    )
    ytd_window = "OVER (PARTITION BY year_month div 100 ORDER BY year_month)"
    return all_months.selectExpr(
        "year_month",
        *measures,
        "prior_revenue AS prior_year_revenue",
        "prior_profit AS prior_year_profit",
        f"{safe_divide('revenue - prior_revenue', 'prior_revenue')} AS revenue_growth",
        f"sum(revenue) {ytd_window} AS ytd_revenue",
        f"sum(profit) {ytd_window} AS ytd_profit",
        f"sum(new_orders) {ytd_window} AS ytd_orders",
    )


def trends_by(
    star: Star, by: Sequence[str] = ("country", "category_name")
) -> DataFrame:
    """Return monthly totals, changes, prior-year and year-to-date values cubed over ``by``. Null means all values."""
    templates = ("{}_change", "prior_year_{}", "ytd_{}")
    base_names = ("revenue", "profit", "orders")
    period_measures = [
        template.format(name) for template in templates for name in base_names
    ]
    return evaluate(
        star,
        ["revenue", "profit", "total_orders", *period_measures, "adjusted_profit"],
        by,
        cube_levels(by),
    )


def daily_totals(star: Star) -> DataFrame:
    """Return every calendar day with its attributes, sales and returns, for weekday and seasonality analysis."""
    totals = evaluate(
        star.within(star.calendar),
        ["total_orders", "revenue", "total_returns"],
        by=["calendar_date"],
    )
    return join_to_spine(star.calendar.days(star.spark), totals, ["calendar_date"])


def kpis_per_role(star: Star) -> DataFrame:
    """Return the headline measures per role under row-level security, including roles with no accessible rows."""
    territory_counts = aggregate(
        star.access(), ["role_name"], territory_count="count(*)"
    )
    roles = join_to_spine(
        star.grants().select("role_name").distinct(), territory_counts, ["role_name"]
    )
    measures = [
        "revenue",
        "profit",
        "total_orders",
        "unique_customers",
        "total_returns",
    ]
    totals = evaluate(star, measures, by=["role_name"])
    return derive(
        join_to_spine(roles, totals, ["role_name"]),
        return_rate=RATIOS["return_rate"].sql,
    )
