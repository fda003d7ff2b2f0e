"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstar.operators.frames import derive


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``place``.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits at most
    ``n`` rows per key, regardless of skew.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return derive(df, place=row_number_expr).where(f"place <= {n:d}")


def first_per_key(
    df: DataFrame, key: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by the ``prefer`` expressions, then all other columns (nulls first)."""
    non_key_columns = [column for column in df.columns if column not in key]
    return top_n_per_key(df, key, [*prefer, *non_key_columns], 1).drop("place")


def latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most recently loaded row per key, breaking ties by the other columns in ascending order."""
    return first_per_key(df, key, prefer=["loaded_at DESC"])
