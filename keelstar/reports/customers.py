"""Reports on customer demographics and customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.operators.frames import derive
from keelstar.operators.periods import join_to_spine
from keelstar.reports.measures import RATIOS, evaluate
from keelstar.reports.star import Star

PROFILE_ATTRIBUTES = (
    "annual_income",
    "occupation",
    "education_level",
    "marital_status",
    "home_owner",
    "total_children",
    "birth_date",
)


def monthly_customers(star: Star) -> DataFrame:
    """Return unique customers, orders and revenue per customer for every calendar month."""
    monthly_totals = evaluate(
        star.within(star.calendar),
        ["unique_customers", "total_orders", "revenue"],
        by=["year_month"],
    )
    all_months = join_to_spine(
        star.calendar.months(star.spark).select("year_month"),
        monthly_totals,
        ["year_month"],
    )
    return derive(all_months, revenue_per_customer=RATIOS["revenue_per_customer"].sql)


def by_income_and_occupation(star: Star) -> DataFrame:
    """Return orders, customers and revenue by customer income level and occupation."""
    return evaluate(
        star,
        ["total_orders", "unique_customers", "revenue"],
        by=["income_level", "occupation"],
    )


def by_profile_at_order(star: Star) -> DataFrame:
    """Return yearly orders by customer occupation, marital status and home ownership as of the order date."""
    return evaluate(
        star.with_customers_as_ordered(),
        ["total_orders", "unique_customers", "line_count", "units"],
        by=["calendar_year", "occupation", "marital_status", "home_owner"],
    )


def most_valuable(star: Star, count: int = 100) -> DataFrame:
    """Return the top known customers by revenue with their profiles, breaking ties by ascending customer key."""
    totals = evaluate(star, ["revenue", "total_orders"], by=["customer_key"])
    # Both sides have one row per customer and are already partitioned by the join key.
    known_customers = totals.join(
        star.customers("full_name", *PROFILE_ATTRIBUTES), "customer_key"
    )
    return (
        known_customers.orderBy(F.desc("revenue"), "customer_key")
        .limit(count)
        .selectExpr(
            "row_number() OVER (ORDER BY revenue DESC, customer_key) AS place",
            "customer_key",
            "full_name",
            "revenue",
            "total_orders",
            *PROFILE_ATTRIBUTES,
        )
    )
