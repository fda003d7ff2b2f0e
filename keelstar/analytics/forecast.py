"""Monthly order forecasts per territory, based on historical growth and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelstar.models.calendar import Calendar
from keelstar.operators.frames import derive
from keelstar.operators.periods import join_to_spine
from keelstar.reports.measures import evaluate
from keelstar.reports.star import Star

# Half-life of the exponential decay weights used to estimate level and growth.
HALF_LIFE_MONTHS = 18
# Prior strengths: the order count at which a territory's ratio has the same weight as its continent's,
# and at which a continent's ratio has the same weight as the baseline of no growth or seasonality.
TERRITORY_PRIOR_ORDERS = 100
CONTINENT_PRIOR_ORDERS = 5


def forecast_orders(star: Star, year: int) -> DataFrame:
    """Return predicted and actual monthly orders per territory for ``year``, training only on earlier years.

    The model is level x growth x seasonality, each estimated as a ratio of observed to expected orders.
    Growth and seasonality are shrunk towards the continent's estimates to stabilise small and new
    territories. Months before a territory's first order are excluded from training. All windows run over
    one row per territory and month, and partition by continent first so that they share a shuffle.
    """
    calendar = Calendar(star.calendar.first_year, year)
    orders_df = evaluate(
        star.within(calendar), ["total_orders"], by=["territory_key", "year_month"]
    )
    spine_df = derive(
        star.territories("continent"),
        year_month=f"explode(array{tuple(calendar.year_months)})",
    )

    territory_window = "OVER (PARTITION BY continent, territory_key)"
    ordered_window = "OVER (PARTITION BY continent, territory_key ORDER BY year_month)"
    monthly_df = derive(
        join_to_spine(spine_df, orders_df, ["territory_key", "year_month"]).repartition(
            "continent"
        ),
        month="year_month % 100",
        age=f"({year} - year_month div 100) * 12 - year_month % 100",
        seen=f"IF(year_month div 100 < {year} AND sum(total_orders) {ordered_window} > 0, double(total_orders), NULL)",
    )
    monthly_df = derive(
        monthly_df,
        weight=f"pow(0.5, age / {HALF_LIFE_MONTHS})",
        year_before=f"nvl2(seen, lag(seen, 12) {ordered_window}, NULL)",
    )
    growth = _shrinkage_ratio(
        "nvl2(year_before, weight * seen, NULL)", "weight * year_before"
    )
    monthly_df = derive(monthly_df, trend=f"pow({growth}, -age / 12)")

    past_trend = "nvl2(seen, trend, NULL)"
    monthly_df = derive(
        monthly_df,
        unseasoned=f"{past_trend} * sum(seen) {territory_window} / sum({past_trend}) {territory_window}",
    )
    monthly_df = derive(
        monthly_df, season=_shrinkage_ratio("seen", "unseasoned", "month")
    )

    level = f"sum(weight * seen) {territory_window} / sum(weight * season * {past_trend}) {territory_window}"
    forecast_df = derive(
        monthly_df, predicted_orders=f"coalesce({level} * trend * season, 0)"
    ).where("age < 0")
    return forecast_df.selectExpr(
        "territory_key",
        "year_month",
        "total_orders AS actual_orders",
        "predicted_orders",
    )


def _shrinkage_ratio(observed: str, expected: str, *extra_keys: str) -> str:
    """Build SQL for a territory's observed-to-expected order ratio with hierarchical shrinkage.

    The territory ratio is shrunk towards the continent ratio, which is in turn shrunk towards 1.
    """
    estimate = "1"
    for keys, prior in (
        ("continent", CONTINENT_PRIOR_ORDERS),
        ("continent, territory_key", TERRITORY_PRIOR_ORDERS),
    ):
        window = f"OVER (PARTITION BY {', '.join([keys, *extra_keys])})"
        estimate = (
            f"(coalesce(sum({observed}) {window}, 0) + {prior} * {estimate})"
            f" / (coalesce(sum({expected}) {window}, 0) + {prior})"
        )
    return estimate
