"""Price elasticity of demand, estimated from the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelstar.operators.frames import aggregate, derive
from keelstar.reports.attributes import label_unknown
from keelstar.reports.measures import evaluate
from keelstar.reports.star import Star


def price_elasticity(star: Star) -> DataFrame:
    """Estimate elasticity per category by regressing log monthly units on log price with product fixed effects.

    Each month uses the price as of its first day and is excluded if no price was in effect. With an intercept
    per product, the slope is the sum of per-product co-moments divided by the sum of price moments, so two
    aggregations give the exact least-squares fit. Elasticity is null if no product's price varies.
    """
    units_df = evaluate(
        star.within(star.calendar), ["units"], by=["product_key", "year_month"]
    ).where("units > 0")
    monthly_df = derive(
        units_df, first_day="make_date(year_month div 100, year_month % 100, 1)"
    )
    observations_df = monthly_df.join(
        star.price_versions("product_price"), "product_key"
    ).where(
        "product_price > 0 AND first_day >= scd_start_date AND (scd_end_date IS NULL OR first_day < scd_end_date)"
    )
    product_stats_df = aggregate(
        observations_df,
        ["product_key"],
        observations="count(*)",
        price_varies="min(product_price) < max(product_price)",
        co_moment="regr_sxy(ln(units), ln(product_price))",
        price_moment="regr_sxx(ln(units), ln(product_price))",
    )
    with_category_df = product_stats_df.join(
        star.products("category_name"), "product_key", "left"
    )
    return aggregate(
        label_unknown(with_category_df, ["category_name"]),
        ["category_name"],
        observations="sum(observations)",
        product_count="count(*)",
        elasticity="sum(co_moment) FILTER (WHERE price_varies) / sum(price_moment) FILTER (WHERE price_varies)",
    )
