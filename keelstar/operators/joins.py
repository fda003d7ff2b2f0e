"""Joins from a large, possibly skewed table to a dimension of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.operators.frames import derive
from keelstar.operators.key_filter import KeyFilter
from keelstar.operators.sizing import has_small_source, choose_join_strategy
from keelstar.operators.skew import repartition_unless_skewed, find_hot_keys
from keelstar.runtime import materialize


def plan_dimension_join(dimension_df: DataFrame) -> tuple[DataFrame, str]:
    """Return the dimension and its join strategy, materializing it before any size scan to avoid recomputation."""
    if not has_small_source(dimension_df):
        dimension_df = materialize(dimension_df, "dimension")
    return dimension_df, choose_join_strategy(dimension_df)


def lookup_join(
    rows: DataFrame,
    dimension_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    matching: str | None = None,
    spread_by: Sequence[str] | None = None,
    hot_keys_from: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join rows to a dimension that has one or a few rows per join key.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled, and each
    hot key (one with more than a task's share of the rows) is salted across as many tasks as it needs.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        matching: an additional SQL join condition over the columns of both sides.
        spread_by: columns hashed into the salt, which should vary within a hot key. Defaults to all columns
            plus the input partition ID, which also distributes exact duplicates and is stable across retries.
        hot_keys_from: a DataFrame to detect hot keys in when ``rows`` is expensive to compute twice.
        strategy: the result of ``choose_join_strategy``, if the caller has already checked the size.
    """
    if strategy is None:
        dimension_df, strategy = plan_dimension_join(dimension_df)
    if strategy == "broadcast":
        return _join(rows, F.broadcast(dimension_df), key, how, matching)

    hot_keys_df = F.broadcast(
        find_hot_keys(rows if hot_keys_from is None else hot_keys_from, key)
    )
    spread_by = spread_by or [*rows.columns, "spark_partition_id()"]
    salt_expr = (
        f"CAST(pmod(xxhash64({', '.join(spread_by)}), coalesce(_tasks, 1)) AS int)"
    )
    salted_df = derive(
        rows.join(hot_keys_df, list(key), "left"), _salt=salt_expr
    ).select(*rows.columns, "_salt")
    all_salts_expr = "explode(sequence(0, coalesce(_tasks, 1) - 1))"
    replicated_df = derive(
        dimension_df.join(hot_keys_df, list(key), "left"), _salt=all_salts_expr
    ).drop("_tasks")
    return _join(
        salted_df, replicated_df.hint(strategy), [*key, "_salt"], how, matching
    ).drop("_salt")


def semi_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize and return the rows whose key exists in ``other_df``. Intended for tables with few rows per key.

    If the keys are small enough they are broadcast, which avoids shuffling the table. Otherwise a single
    shuffle into small partitions both deduplicates the keys and partitions them for the join, and the
    table is pre-filtered so that only potential matches are shuffled.
    """
    keys_df = other_df.select(*key)
    strategy = choose_join_strategy(keys_df)
    if strategy != "broadcast":
        # Shuffling a small table is cheaper than building the bitmap filter.
        if not has_small_source(rows):
            cast_exprs = (
                f"try_cast({name} AS {data_type}) AS {name}"
                for name, data_type in rows.select(*key).dtypes
            )
            rows = KeyFilter(keys_df.selectExpr(*cast_exprs), key).candidates(rows)
        keys_df = repartition_unless_skewed(keys_df, key)
    return materialize(
        rows.join(keys_df.distinct().hint(strategy), list(key), "left_semi"), "matched"
    )


def valid_on(date_expr: str) -> str:
    """Build the ``matching`` condition for an as-of join, which selects the SCD version valid on a date.

    A version covers ``[scd_start_date, scd_end_date)``, so if several versions start on the same day only
    the last one matches. The first version also covers all earlier dates, because history starts
    with the first load rather than with the first order.
    """
    return f"(scd_version = 1 OR {date_expr} >= scd_start_date) AND (scd_end_date IS NULL OR {date_expr} < scd_end_date)"


def _join(
    rows: DataFrame,
    dimension_df: DataFrame,
    key: Sequence[str],
    how: str,
    matching: str | None,
) -> DataFrame:
    key_aliases = {column: f"_dimension_{column}" for column in key}
    conditions = [f"{column} = {alias}" for column, alias in key_aliases.items()] + [
        f"({matching or 'true'})"
    ]
    joined_df = rows.join(
        dimension_df.withColumnsRenamed(key_aliases),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined_df.drop(*key_aliases.values())
