"""Approximate distinct counts and quantiles, using bounded-size sketches to avoid the shuffle exact results need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstar.models.facts import SALES
from keelstar.operators.frames import aggregate, to_aliased_columns, union_by_name
from keelstar.reports.attributes import label_unknown
from keelstar.reports.star import Star

# 2^14 entries give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_estimates(
    star: Star, by: Sequence[str] = ("calendar_year", "country")
) -> DataFrame:
    """Estimate distinct orders and customers over a cube of the ``by`` attributes. Null marks a rolled-up attribute.

    Sketches are built once at the finest grain and merged for each subtotal. Theta sketches
    keep the smallest hashes, so unlike HLL their estimate does not depend on row order.
    """
    sketches_df = aggregate(
        label_unknown(star.rows(SALES, *by), by),
        by,
        line_count="count(*)",
        # Hash first, because sketches ignore empty strings.
        orders=f"theta_sketch_agg(xxhash64(order_number), {HLL_LG_CONFIG_K})",
        customers=f"theta_sketch_agg(customer_key, {HLL_LG_CONFIG_K})",
    )
    cube_df = sketches_df.cube(*by).agg(
        *to_aliased_columns(
            line_count="sum(line_count)",
            approx_orders=f"theta_sketch_estimate(theta_union_agg(orders, {HLL_LG_CONFIG_K}))",
            approx_customers=f"theta_sketch_estimate(theta_union_agg(customers, {HLL_LG_CONFIG_K}))",
        )
    )
    # Add a default grand total row, because a cube over empty input returns no rows.
    with_total_df = union_by_name([cube_df, star.spark.sql("SELECT 0L AS line_count")])
    return aggregate(
        with_total_df,
        by,
        **{name: f"coalesce(max({name}), 0)" for name in cube_df.drop(*by).columns},
    )


def build_monthly_customer_sketches(star: Star) -> DataFrame:
    """Compute the sales line count and an HLL customer sketch (at most 16 KB) per territory and month."""
    return aggregate(
        star.rows(SALES, "year_month"),
        ["territory_key", "year_month"],
        line_count="count(*)",
        customers=f"hll_sketch_agg(customer_key, {HLL_LG_CONFIG_K})",
    )


def estimate_customers_to_date(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly, year-to-date and cumulative distinct customers using only the monthly sketches."""

    def cumulative_estimate(partition_by: str) -> str:
        merged_sketch = f"hll_union_agg(customers) OVER (PARTITION BY {partition_by} ORDER BY year_month)"
        return f"hll_sketch_estimate({merged_sketch})"

    return sketches_df.selectExpr(
        "territory_key",
        "year_month",
        "line_count",
        "hll_sketch_estimate(customers) AS month_customers",
        f"{cumulative_estimate('territory_key, year_month div 100')} AS ytd_customers",
        f"{cumulative_estimate('territory_key')} AS ever_customers",
    )


def income_cut_points(star: Star, percents: Sequence[int] = (33, 66)) -> DataFrame:
    """Compute approximate annual income percentiles for current customers."""
    quantiles = ", ".join(str(percent / 100) for percent in percents)
    summary_df = star.customers("annual_income").selectExpr(
        "count(*) AS customer_count",
        f"array({', '.join(map(str, percents))}) AS cut_pct",
        f"percentile_approx(annual_income, array({quantiles}), {QUANTILE_ACCURACY}) AS cut_income",
    )
    percentiles_df = summary_df.selectExpr(
        "customer_count", "inline(arrays_zip(cut_pct, cut_income))"
    )
    return percentiles_df.select("cut_pct", "customer_count", "cut_income")
