"""Table sources for reports: staged inputs or the warehouse mart."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame

from keelstar import tables
from keelstar.models.dimensions import VersionedDimension
from keelstar.models.facts import SALES, Fact
from keelstar.operators.dedup import latest_per_key
from keelstar.operators.joins import lookup_join
from keelstar.operators.skew import shuffle_task_count
from keelstar.runtime import materialize
from keelstar.sources.inputs import LOOKUPS, Inputs
from keelstar.sources.warehouse import Snapshot


class StarTables(Protocol):
    """Interface for reading the tables of a star schema."""

    @property
    def orders_together(self) -> bool:
        """Whether the sales fact is partitioned by order number, with no order too large for a single task."""

    def stored_rows(self, fact: Fact) -> DataFrame:
        """Return a fact's rows as stored, without deduplicating them."""

    def behind(self, fact: Fact, stored_df: DataFrame, condition: Column) -> DataFrame:
        """Pre-filter to the stored rows needed to evaluate a condition on the fact's own columns after deduplication."""

    def at_grain(self, fact: Fact, stored_df: DataFrame) -> DataFrame:
        """Deduplicate stored rows to the fact's grain. Columns added to sales rows are preserved."""

    def current(self, dimension: VersionedDimension) -> DataFrame:
        """Return the current row for each dimension key."""

    def versions(self, dimension: VersionedDimension) -> DataFrame:
        """Return all versions of a dimension, with their validity dates."""

    def territories(self) -> DataFrame:
        """Return one row per territory."""

    def static(self, name: str) -> DataFrame:
        """Return a static lookup table by its input table name."""


@dataclass(frozen=True)
class StagedTables:
    """Star schema tables derived on read from staged input tables."""

    inputs: Inputs
    stored_dimensions: Mapping[VersionedDimension, DataFrame] = field(
        default_factory=dict
    )

    def with_stored(self, dimension: VersionedDimension) -> StagedTables:
        """Return a copy with the dimension's current rows materialized, for callers that read them repeatedly."""
        current_df = materialize(self.current(dimension), dimension.name)
        return replace(
            self, stored_dimensions={**self.stored_dimensions, dimension: current_df}
        )

    @cached_property
    def _order_tasks(self) -> int | None:
        return shuffle_task_count(self.stored_rows(SALES), ["order_number"])

    @property
    def orders_together(self) -> bool:
        return self._order_tasks is not None

    def stored_rows(self, fact: Fact) -> DataFrame:
        staged_df = self.inputs.staged(fact.name)
        # No report uses these two columns. They are the last tie-breakers, so dropping them cannot affect the others.
        return staged_df.drop("stock_date", "batch_id") if fact is SALES else staged_df

    def behind(self, fact: Fact, stored_df: DataFrame, condition: Column) -> DataFrame:
        if fact is not SALES:
            return stored_df
        # A correction can change whether a line matches, so keep every version of any line that ever met the condition.
        matching_keys_df = stored_df.where(condition).select(*SALES.key).distinct()
        return lookup_join(stored_df, matching_keys_df, SALES.key, "left_semi")

    def at_grain(self, fact: Fact, stored_df: DataFrame) -> DataFrame:
        if fact is not SALES:
            return fact.latest(stored_df)
        if self.orders_together:
            # A single shuffle serves both deduplicating sales lines and counting orders.
            stored_df = stored_df.repartition(self._order_tasks, "order_number")
        return latest_per_key(stored_df, SALES.hashed)

    def current(self, dimension: VersionedDimension) -> DataFrame:
        if dimension in self.stored_dimensions:
            return self.stored_dimensions[dimension]
        return dimension.current(self.inputs.staged(dimension.target))

    def versions(self, dimension: VersionedDimension) -> DataFrame:
        return dimension.dated(dimension.history(self.inputs.staged(dimension.target)))

    def territories(self) -> DataFrame:
        return self.inputs.staged("dim_territory")

    def static(self, name: str) -> DataFrame:
        return self.inputs.read(name)


@dataclass(frozen=True)
class MartTables:
    """Star schema tables read from the warehouse mart, optionally limiting facts to the given months."""

    snapshot: Snapshot
    months: list[int] | None = None

    @property
    def orders_together(self) -> bool:
        return False

    def stored_rows(self, fact: Fact) -> DataFrame:
        return self.snapshot.read(fact.table, self.months)

    def behind(self, fact: Fact, stored_df: DataFrame, condition: Column) -> DataFrame:
        return stored_df.where(condition)

    def at_grain(self, fact: Fact, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def current(self, dimension: VersionedDimension) -> DataFrame:
        return dimension.clean(
            self.snapshot.read(tables.latest(dimension.target)).drop("loaded_at")
        )

    def versions(self, dimension: VersionedDimension) -> DataFrame:
        return self.snapshot.read(tables.mart(dimension.target))

    def territories(self) -> DataFrame:
        return self.snapshot.read(tables.mart("dim_territory")).drop(
            "latitude", "longitude"
        )

    def static(self, name: str) -> DataFrame:
        return self.snapshot.read(LOOKUPS[name])
