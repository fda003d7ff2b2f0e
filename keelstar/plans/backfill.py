"""Backfill a new warehouse from previously staged tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from keelstar.functions.dates import timestamp_literal
from keelstar.models.dimensions import VERSIONED_DIMENSIONS
from keelstar.models.facts import FACTS
from keelstar.operators.frames import union_by_name
from keelstar.plans.facts import apply_staging
from keelstar.plans.history import record_history
from keelstar.plans.staging import register_staged_tables
from keelstar.runtime import run_concurrently
from keelstar.sources.inputs import Inputs
from keelstar.sources.warehouse import Warehouse

# Number of most recent loads that a backfill applies incrementally, after bulk loading all older ones.
INCREMENTAL_RUNS = 2


def backfill(warehouse: Warehouse, inputs: Inputs, targets: Sequence[str]) -> None:
    """Register staged tables and build the fact and history tables as if their loads had been applied in order."""
    register_staged_tables(warehouse, inputs, targets)
    with warehouse.transaction() as tx:
        fact_jobs = [
            partial(apply_staging, tx, fact)
            for fact in FACTS.values()
            if fact.name in targets
        ]
        history_jobs = [
            partial(record_history, tx, dim)
            for dim in VERSIONED_DIMENSIONS
            if dim.target in targets
        ]
        run_concurrently(warehouse.spark, fact_jobs + history_jobs)


def build_run_filters(*staged_dfs: DataFrame) -> list[str]:
    """Build cumulative SQL filters for the rows staged as of the bulk run and each later incremental run."""
    loads_df = union_by_name(df.select("loaded_at") for df in staged_dfs).distinct()
    latest_loads = [
        row.loaded_at
        for row in loads_df.orderBy("loaded_at", ascending=False).take(
            INCREMENTAL_RUNS + 1
        )
    ]
    return [
        f"loaded_at <= {timestamp_literal(loaded_at)}"
        for loaded_at in reversed(latest_loads[1:])
    ] + ["true"]


def to_incremental_conditions(cumulative_filters: Sequence[str]) -> list[str]:
    """Convert cumulative filters into incremental filters that select only the rows each run adds."""
    return [
        f"NOT ({previous}) AND {current}"
        for previous, current in pairwise(["false", *cumulative_filters])
    ]
