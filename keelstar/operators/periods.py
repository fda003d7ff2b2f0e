"""Period-over-period comparison that treats a missing period as zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstar.operators.frames import aggregate, derive


def join_to_spine(
    spine_df: DataFrame, totals_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join totals to the spine, filling missing values with zero. Totals not in the spine are dropped."""
    fill_exprs = {
        name: f"coalesce({name}, CAST(0 AS {dtype}))"
        for name, dtype in totals_df.dtypes
        if name not in key
    }
    return derive(spine_df.join(totals_df, list(key), "left"), **fill_exprs)


def with_prior_period(
    totals_df: DataFrame,
    period: str,
    next_period: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``prior_<measure>`` columns, using the SQL expression ``next_period`` to map each period to the next.

    Each row is aggregated into both its own period and the next. Unlike ``lag``, this never carries a value
    across a gap, and a period with no rows appears with zeros if the prior period has any.
    """
    dtypes = dict(totals_df.dtypes)
    stacked_df = totals_df.selectExpr(
        *by,
        *measures,
        f"stack(2, {period}, false, {next_period}, true) AS ({period}, is_prior)",
    )
    agg_exprs = {}
    for measure in measures:
        agg_exprs[measure] = (
            f"CAST(coalesce(sum({measure}) FILTER (WHERE NOT is_prior), 0) AS {dtypes[measure]})"
        )
        agg_exprs[f"prior_{measure}"] = (
            f"CAST(coalesce(sum({measure}) FILTER (WHERE is_prior), 0) AS {dtypes[measure]})"
        )
    return aggregate(stacked_df, [*by, period], **agg_exprs)
