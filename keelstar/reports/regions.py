"""Regional reports: sales performance, revenue growth and losses from returns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelstar.functions.money import safe_divide
from keelstar.operators.frames import derive
from keelstar.operators.joins import lookup_join
from keelstar.operators.periods import join_to_spine, with_prior_period
from keelstar.reports.measures import evaluate
from keelstar.reports.star import Star


def by_geography(star: Star) -> DataFrame:
    """Return orders, revenue and profit by continent, country and territory. Territory rows include coordinates."""
    group_cols = ["continent", "country", "territory_key"]
    measures = ["total_orders", "revenue", "profit"]
    totals_df = evaluate(
        star, measures, group_cols, levels=[group_cols, group_cols[:2], group_cols[:1]]
    )
    grain_expr = "CASE WHEN country IS NULL THEN 'continent' WHEN territory_key IS NULL THEN 'country' ELSE 'territory' END"
    enriched_df = lookup_join(
        totals_df, star.territories("latitude", "longitude"), ["territory_key"]
    )
    return enriched_df.selectExpr(
        f"{grain_expr} AS grain", *group_cols, "latitude", "longitude", *measures
    )


def growth_ranking(star: Star) -> DataFrame:
    """Rank territories within each year by year-over-year revenue growth, where prior-year revenue is positive."""
    calendar = star.calendar
    yearly_df = evaluate(
        star.within(calendar), ["revenue"], by=["territory_key", "calendar_year"]
    )
    with_prior_df = with_prior_period(
        yearly_df,
        "calendar_year",
        "calendar_year + 1",
        ["revenue"],
        by=["territory_key"],
    )
    years_expr = f"explode(sequence({calendar.first_year}, {calendar.last_year}))"
    spine_df = derive(star.territories("region_name"), calendar_year=years_expr).where(
        f"calendar_year > {calendar.first_year}"
    )
    growth_df = derive(
        join_to_spine(spine_df, with_prior_df, ["territory_key", "calendar_year"]),
        # Whole cents are exactly representable as doubles, so equal growth rates compare equal when ranked.
        growth=f"IF(prior_revenue > 0, {safe_divide('(revenue - prior_revenue) * 100', 'prior_revenue * 100')}, NULL)",
    )
    rank_expr = "row_number() OVER (PARTITION BY calendar_year ORDER BY growth DESC NULLS LAST, territory_key)"
    return derive(growth_df, growth_rank=f"IF(growth IS NULL, NULL, {rank_expr})")


def monthly_return_rates(star: Star) -> DataFrame:
    """Compute the return rate (returned units per order) by territory and month."""
    group_cols = ["territory_key", "year_month"]
    measures = ["total_orders", "total_returns", "return_rate"]
    enriched_df = lookup_join(
        evaluate(star, measures, group_cols),
        star.territories("region_name"),
        ["territory_key"],
    )
    return enriched_df.select(*group_cols, "region_name", *measures)


def return_losses(star: Star) -> DataFrame:
    """Compute returned value, lost profit and share of total returned value by country and category."""
    losses_df = evaluate(
        star,
        ["total_returns", "returned_value", "lost_profit"],
        by=["country", "category_name"],
    )
    return derive(
        losses_df,
        value_share=safe_divide("returned_value", "sum(returned_value) OVER ()"),
    )
