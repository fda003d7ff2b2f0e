"""Product reports: sales performance, returns and price analysis.

Aggregates per product, or per product and month, have no key skew, so they join to the dimension without skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.functions.dates import add_months
from keelstar.functions.money import multiply_exact, sum_ticks
from keelstar.models.facts import SALES
from keelstar.operators.dedup import top_n_per_key
from keelstar.operators.frames import aggregate, derive
from keelstar.operators.periods import join_to_spine, with_prior_period
from keelstar.operators.sizing import sort_task_count
from keelstar.reports.attributes import CURRENT_PRICE_ATTRIBUTES
from keelstar.reports.measures import RATIOS, WHAT_IFS, evaluate
from keelstar.reports.star import Star

_TARGET_SCALES = {"order_target": 0, "revenue_target": 2, "profit_target": 4}


def by_category(star: Star) -> DataFrame:
    """Return orders, units, revenue and profit by category and subcategory. An order counts in every group it spans."""
    group_cols = ["category_name", "subcategory_name"]
    totals_df = evaluate(
        star,
        ["total_orders", "units", "revenue", "profit"],
        group_cols,
        levels=[group_cols, group_cols[:1]],
    )
    return totals_df.selectExpr(
        "IF(subcategory_name IS NULL, 'category', 'subcategory') AS grain", "*"
    )


def leaders(star: Star, count: int = 10) -> DataFrame:
    """Return the top known products by orders, by revenue and by return rate. Ties go to the lower product key."""
    measures = ["total_orders", "revenue", "total_returns", "return_rate"]
    sold_df = evaluate(star, measures, by=["product_key"]).where("total_orders > 0")
    candidates_df = star.with_products(sold_df, "product_name")
    rankings = {
        "orders": "total_orders",
        "revenue": "revenue",
        "return_rate": "return_rate",
    }
    exploded_df = derive(candidates_df, ranking=f"explode(array{tuple(rankings)})")
    sort_exprs = [
        f"IF(ranking = '{ranking}', {measure}, NULL) DESC"
        for ranking, measure in rankings.items()
    ]
    ranked_df = top_n_per_key(
        exploded_df, ["ranking"], [*sort_exprs, "product_key"], count
    )
    return ranked_df.select(
        "ranking", "place", "product_key", "product_name", *measures
    )


def often_returned(star: Star, threshold: Decimal = Decimal("0.1")) -> DataFrame:
    """List products whose returned units per order exceed the threshold, including those with returns but no sales."""
    totals_df = evaluate(
        star, ["total_orders", "total_returns", "return_rate"], by=["product_key"]
    )
    high_return_df = totals_df.where(f"total_returns > total_orders * {threshold:f}")
    enriched_df = star.with_products(high_return_df, "product_name", how="left")
    return enriched_df.select(
        "product_key", "product_name", "total_orders", "total_returns", "return_rate"
    )


def against_target(star: Star, growth: Decimal = Decimal("0.1")) -> DataFrame:
    """Compare each known product's monthly actuals with unrounded targets: the prior month times ``1 + growth``."""
    measures = ["total_orders", "revenue", "profit"]
    monthly_df = evaluate(
        star.within(star.calendar), measures, by=["product_key", "year_month"]
    )
    # The sales line count bounds the aggregate's size. One shuffle serves both the join and the prior-month lookup.
    num_partitions = sort_task_count(star.spark, star.facts.stored_rows(SALES).count())
    matched_df = star.with_products(
        monthly_df.repartition(num_partitions, "product_key")
    )
    with_prior_df = with_prior_period(
        matched_df,
        "year_month",
        add_months("year_month", 1),
        measures,
        by=["product_key"],
    )
    in_calendar_df = with_prior_df.where(
        f"year_month div 100 <= {star.calendar.last_year}"
    )
    targets_df = _with_targets(
        in_calendar_df, [f"prior_{name}" for name in measures], growth
    )
    # Cast revenue to the target's type; otherwise Spark rounds the target to two decimal places for the comparison.
    return derive(
        targets_df,
        revenue_met=f"CAST(revenue AS {dict(targets_df.dtypes)['revenue_target']}) >= revenue_target",
    )


def product_page(
    star: Star, product_key: int | None = None, growth: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return measures for every calendar month for one or all known products with sales, at order-date prices.

    Includes orders, revenue, profit, the targets from ``against_target``, and the what-if profit under the
    star's price adjustment (5% by default). The adjustment does not affect quantities or targets.
    """
    star = star.at_historic_prices()
    if star.price_adjustment is None:
        star = star.with_price_adjustment(Decimal("0.05"))
    if product_key is not None:
        star = star.sliced(product_key=[product_key])
    actual_cols = ["total_orders", "revenue", "profit"]
    prior_cols = ["prior_month_orders", "prior_month_revenue", "prior_month_profit"]
    monthly_df = evaluate(
        star, [*actual_cols, *prior_cols, *WHAT_IFS], by=["product_key", "year_month"]
    )
    enriched_df = star.with_products(
        _with_targets(monthly_df, prior_cols, growth), "product_name"
    )
    return enriched_df.select(
        "product_key",
        "year_month",
        "product_name",
        *actual_cols,
        *_TARGET_SCALES,
        *WHAT_IFS,
    )


def _with_targets(
    monthly_df: DataFrame, prior_cols: Sequence[str], growth: Decimal
) -> DataFrame:
    """Replace the prior-month orders, revenue and profit columns with targets derived from them."""
    pairs = zip(_TARGET_SCALES.items(), prior_cols)
    return derive(
        monthly_df,
        **{
            name: multiply_exact(prior, scale, 1 + growth)
            for (name, scale), prior in pairs
        },
    ).drop(*prior_cols)


def get_best_seller_key(star: Star) -> int | None:
    """Return the key of the known product with the highest revenue, or None if none has sold."""
    revenue_df = star.with_products(evaluate(star, ["revenue"], by=["product_key"]))
    top_row = revenue_df.orderBy(F.desc("revenue"), "product_key").first()
    return top_row.product_key if top_row else None


def drill_through(star: Star, product_key: int | None = None) -> DataFrame:
    """Return a product's orders, revenue, profit and returns for every calendar month.

    Defaults to the best seller. The result is empty for an unknown product.
    """
    if product_key is None:
        product_key = get_best_seller_key(star)
    measures = ["total_orders", "revenue", "profit", "total_returns"]
    monthly_df = evaluate(
        star.within(star.calendar).sliced(product_key=[product_key]),
        measures,
        by=["year_month"],
    )
    product_df = star.products("product_name").where(
        F.col("product_key") == product_key
    )
    spine_df = derive(
        product_df, year_month=f"explode(array{tuple(star.calendar.year_months)})"
    )
    return derive(
        join_to_spine(spine_df, monthly_df, ["year_month"]),
        return_rate=RATIOS["return_rate"].sql,
    )


def price_scenarios(
    star: Star, adjustments: Sequence[int] = (-20, -10, 0, 10, 20)
) -> DataFrame:
    """Return each sold product's profit under each percentage price adjustment, holding quantities constant.

    ``adjusted_profit`` scales the profit itself; ``repriced_profit`` scales only the price, so the entire
    change in revenue is added to profit.
    """
    totals_df = evaluate(star, ["revenue", "profit"], by=["product_key"])
    matched_df = star.with_products(totals_df)
    return matched_df.withColumn(
        "adjustment_pct", F.explode(F.lit(list(adjustments)))
    ).selectExpr(
        "product_key",
        "adjustment_pct",
        "profit",
        "CAST(profit * ((100 + adjustment_pct) * 0.01) AS decimal(38,6)) AS adjusted_profit",
        "CAST(profit + revenue * (adjustment_pct * 0.01) AS decimal(38,4)) AS repriced_profit",
    )


def current_against_historic_prices(star: Star) -> DataFrame:
    """Compare monthly revenue and profit at current prices and at order-date prices."""
    sales_df = star.at_historic_prices().rows(
        SALES, "year_month", "price_ticks", "margin_ticks", *CURRENT_PRICE_ATTRIBUTES
    )

    def build_total_expr(per_unit_col: str, scale: int) -> str:
        return f"CAST(coalesce({sum_ticks(f'order_quantity * {per_unit_col}')}, 0) AS decimal(38,{scale}))"

    return aggregate(
        sales_df,
        ["year_month"],
        current_revenue=build_total_expr("price_ticks_today", 2),
        as_of_revenue=build_total_expr("price_ticks", 2),
        current_profit=build_total_expr("margin_ticks_today", 4),
        as_of_profit=build_total_expr("margin_ticks", 4),
        repriced_lines="count_if(price_ticks_today != price_ticks)",
    )
