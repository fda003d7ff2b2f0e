"""Materialized monthly product summary, refreshed incrementally from the fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.models.facts import MONTH, RETURNS, SALES
from keelstar.plans.facts import upsert_above_watermark
from keelstar.reports.measures import evaluate
from keelstar.reports.star import Star
from keelstar.runtime import run_concurrently
from keelstar.sources.warehouse import Transaction

PRODUCT_SUMMARY = tables.mart("monthly_product_summary")


def refresh_product_summary(
    tx: Transaction, staged_sales: DataFrame, staged_returns: DataFrame
) -> None:
    """Upsert both fact tables, then recompute the summary for only the months that changed.

    Months are recomputed rather than updated with deltas because distinct order counts are not additive.
    """
    sales, returns = run_concurrently(
        tx.spark,
        [
            partial(upsert_above_watermark, tx, SALES, staged_sales),
            partial(upsert_above_watermark, tx, RETURNS, staged_returns),
        ],
    )
    changed_months = sorted({*sales.months, *returns.months})
    is_first_run = not tx.has(PRODUCT_SUMMARY)
    if changed_months or is_first_run:
        star = Star.over_mart(tx, months=None if is_first_run else changed_months)
        summary = evaluate(
            star,
            ["line_count", "total_orders", "units", "total_returns"],
            by=[MONTH, "product_key"],
        )
        tx.append(
            PRODUCT_SUMMARY,
            summary.hint("rebalance", MONTH),
            partition_by=MONTH,
            replacing=changed_months,
        )
