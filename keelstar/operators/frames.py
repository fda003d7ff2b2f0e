"""Helper functions for the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return (
        rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
        if expressions
        else rows
    )


def aggregate(rows: DataFrame, by: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group rows and compute the named SQL aggregates."""
    return rows.groupBy(*by).agg(*to_aliased_columns(**expressions))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
