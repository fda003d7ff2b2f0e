"""The sales and returns facts, and the rules that deduplicate or aggregate staged rows to their grain."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.functions.keys import surrogate_key
from keelstar.operators.dedup import latest_per_key
from keelstar.operators.frames import aggregate

# Partition column of the fact tables: the month of the fact date as yyyyMM.
MONTH = "year_month"
# Grouping keys start with the date. Data arrives roughly in date order, which makes sorting cheap.
LINE_KEY = ("order_date", "order_number", "order_line_item")
RETURN_KEY = ("return_date", "territory_key", "product_key")
LINE_VALUES = (
    "product_key",
    "customer_key",
    "order_quantity",
    "territory_key",
    "stock_date",
)


def line_key_columns(df: DataFrame) -> tuple[str, ...]:
    """Return ``LINE_KEY``, prefixed with the month column if present so the partitioned write can reuse the sort."""
    return (MONTH, *LINE_KEY) if MONTH in df.columns else LINE_KEY


def latest_lines(deliveries: DataFrame) -> DataFrame:
    """Deduplicate order lines, keeping the most recently loaded row for each."""
    return latest_per_key(deliveries, line_key_columns(deliveries))


def sum_returns_per_load(events: DataFrame) -> DataFrame:
    """Sum return quantities per key and load. Identical rows are separate returns and are not deduplicated."""
    return aggregate(
        events,
        [*RETURN_KEY, "loaded_at"],
        return_quantity="sum(return_quantity)",
        batch_id="max(batch_id)",
    )


def latest_returns(events: DataFrame) -> DataFrame:
    """Return the total from the latest load for each date, territory and product."""
    return aggregate(
        sum_returns_per_load(events),
        RETURN_KEY,
        return_quantity="max_by(return_quantity, loaded_at)",
        loaded_at="max(loaded_at)",
        batch_id="max_by(batch_id, loaded_at)",
    )


def summed_returns(events: DataFrame) -> DataFrame:
    """Sum return quantities across all loads for each date, territory and product."""
    return aggregate(
        events,
        RETURN_KEY,
        return_quantity="sum(return_quantity)",
        loaded_at="max(loaded_at)",
        batch_id="max(batch_id)",
    )


def accumulate_returns(events: DataFrame) -> DataFrame:
    """Aggregate like ``summed_returns``, adding the load count and the quantity from all but each key's latest load."""
    return aggregate(
        sum_returns_per_load(events),
        RETURN_KEY,
        return_quantity="sum(return_quantity)",
        earlier_quantity="sum(return_quantity) - max_by(return_quantity, loaded_at)",
        load_count="count(*)",
        loaded_at="max(loaded_at)",
        batch_id="max(batch_id)",
    )


@dataclass(frozen=True)
class Fact:
    """A fact table definition.

    Attributes:
        key: the grain columns, starting with the date.
        hashed: the same columns in the order they are hashed into the surrogate key.
        latest: reduces rows to the grain with incremental load semantics. Its output can be passed back
            in along with new rows, so the result never depends on how loads are batched.
        rebuilt: reduces rows to the grain with full refresh semantics, treating all of staging as one load.
    """

    name: str
    key: tuple[str, ...]
    hashed: tuple[str, ...]
    surrogate_key: str
    quantity: str
    latest: Callable[[DataFrame], DataFrame]
    rebuilt: Callable[[DataFrame], DataFrame]

    @property
    def date(self) -> str:
        return self.key[0]

    @property
    def table(self) -> str:
        return tables.mart(self.name)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Prepend the surrogate key column to rows that are already at the fact's grain."""
        return df.selectExpr(
            f"{surrogate_key(*self.hashed)} AS {self.surrogate_key}", "*"
        )

    def common_columns(self) -> list[str]:
        """Return SQL expressions for the common schema used to union both facts."""
        return [
            f"'{self.name}' AS fact_table",
            f"{self.surrogate_key} AS fact_sk",
            f"{self.date} AS fact_date",
            "product_key",
            "territory_key",
            f"bigint({self.quantity}) AS quantity",
        ]


SALES = Fact(
    name="fact_sales",
    key=LINE_KEY,
    hashed=("order_number", "order_line_item", "order_date"),
    surrogate_key="order_sk",
    quantity="order_quantity",
    latest=latest_lines,
    rebuilt=latest_lines,
)
RETURNS = Fact(
    name="fact_returns",
    key=RETURN_KEY,
    hashed=RETURN_KEY,
    surrogate_key="return_sk",
    quantity="return_quantity",
    latest=latest_returns,
    rebuilt=summed_returns,
)
FACTS = {fact.name: fact for fact in (SALES, RETURNS)}
