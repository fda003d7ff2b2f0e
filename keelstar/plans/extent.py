"""Statistics for a staged load, computed once and reused for partition pruning and data skipping."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.functions.dates import year_month
from keelstar.functions.keys import batch_id
from keelstar.operators.frames import aggregate


@dataclass(frozen=True)
class StagedStats:
    """Staged row counts per yyyyMM month, with the min and max batch IDs and load timestamps.

    Attributes:
        has_misnamed_batch: whether any ``batch_id`` differs from the ID that the loaders derive from ``loaded_at``.
    """

    rows_per_month: dict[int, int] = field(default_factory=dict)
    batches: tuple[str, str] | None = None
    oldest_load: datetime | None = None
    newest_load: datetime | None = None
    has_misnamed_batch: bool = False

    @classmethod
    def of(cls, df: DataFrame, date_expr: str = "date(loaded_at)") -> StagedStats:
        """Compute statistics by the month of ``date_expr``, in one narrow scan that collects a row per month."""
        # Group by batch first, because min and max on a string column would require sorting all rows.
        batch_stats_df = aggregate(
            df.selectExpr(f"{year_month(date_expr)} AS month", "batch_id", "loaded_at"),
            ["month", "batch_id"],
            row_count="count(*)",
            oldest_load="min(loaded_at)",
            newest_load="max(loaded_at)",
        )
        monthly_stats = aggregate(
            batch_stats_df,
            ["month"],
            row_count="sum(row_count)",
            first_batch="min(batch_id)",
            last_batch="max(batch_id)",
            oldest_load="min(oldest_load)",
            newest_load="max(newest_load)",
            misnamed=f"any(batch_id != {batch_id('oldest_load')} OR batch_id != {batch_id('newest_load')})",
        ).collect()
        if not monthly_stats:
            return cls()
        return cls(
            rows_per_month={row.month: row.row_count for row in monthly_stats},
            batches=(
                min(row.first_batch for row in monthly_stats),
                max(row.last_batch for row in monthly_stats),
            ),
            oldest_load=min(row.oldest_load for row in monthly_stats),
            newest_load=max(row.newest_load for row in monthly_stats),
            has_misnamed_batch=any(row.misnamed for row in monthly_stats),
        )

    @property
    def months(self) -> list[int]:
        return sorted(self.rows_per_month)

    @property
    def row_count(self) -> int:
        return sum(self.rows_per_month.values())

    def narrow(self, df: DataFrame) -> DataFrame:
        """Add a ``batch_id`` range filter that keeps the same rows but lets the scan skip other batches' row groups.

        Filtering on ``loaded_at`` cannot do this, as Spark does not push TIMESTAMP_NTZ predicates down to Parquet.
        """
        return df.where(
            F.col("batch_id").between(*self.batches) if self.batches else F.lit(False)
        )

    def covers(self, date_expr: str) -> str:
        """Build a SQL predicate matching dates in the staged months, with bounds for Parquet predicate pushdown."""
        if not self.months:
            return "false"
        first, last = (
            f"make_date({month // 100}, {month % 100}, 1)"
            for month in (self.months[0], self.months[-1])
        )
        month_filter = (
            f"{year_month(date_expr)} IN ({', '.join(map(str, self.months))})"
        )
        return f"({date_expr} BETWEEN {first} AND last_day({last}) AND {month_filter})"
