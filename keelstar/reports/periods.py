"""Period measures: month-over-month change, prior-period values and year-to-date totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.models.calendar import date_attributes
from keelstar.models.facts import MONTH, SALES
from keelstar.operators.distinct import GroupingSets, grouping_id
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.reports.attributes import DAY_ATTRIBUTES, MONTH_ATTRIBUTES, label_unknown
from keelstar.reports.star import Star


@dataclass(frozen=True)
class PriorPeriod:
    """A total lagged by ``months`` or, if ``as_change`` is set, the difference from that lagged value."""

    total: str
    months: int
    as_change: bool = False

    @property
    def totals(self) -> tuple[str, ...]:
        return (self.total,)

    def sql(self, partition_by: str) -> str:
        lag_expr = f"lag({self.total}, {self.months}, 0) OVER (PARTITION BY {partition_by} ORDER BY {MONTH})"
        return f"{self.total} - {lag_expr}" if self.as_change else lag_expr


@dataclass(frozen=True)
class YearToDate:
    """A running total from January. Each order number counts once per year, in the first month it appears."""

    total: str

    @property
    def totals(self) -> tuple[str, ...]:
        return (self.total,)

    def sql(self, partition_by: str) -> str:
        value_column = "new_orders" if self.total == "total_orders" else self.total
        return f"sum({value_column}) OVER (PARTITION BY {partition_by}, {MONTH} div 100 ORDER BY {MONTH})"


_BASE_TOTALS = {
    "revenue": "revenue",
    "profit": "profit",
    "orders": "total_orders",
    "returns": "total_returns",
}
PERIOD_MEASURES = {
    **{
        f"{name}_change": PriorPeriod(total, 1, as_change=True)
        for name, total in _BASE_TOTALS.items()
    },
    **{
        f"prior_month_{name}": PriorPeriod(total, 1)
        for name, total in _BASE_TOTALS.items()
    },
    **{
        f"prior_year_{name}": PriorPeriod(total, 12)
        for name, total in _BASE_TOTALS.items()
    },
    **{f"ytd_{name}": YearToDate(total) for name, total in _BASE_TOTALS.items()},
}


class MonthlySeries:
    """Computes period measures over one gap-filled monthly series per combination of the non-month attributes.

    Attributes:
        all_months: the star without the date slicers that would filter out earlier months.
        by, levels: the grouping attributes and grouping sets required for the base totals.
    """

    def __init__(self, star: Star, by: Sequence[str], levels: GroupingSets | None):
        if day_attributes := [name for name in by if name in DAY_ATTRIBUTES]:
            raise ValueError(
                f"Period measures compare whole months and cannot be given by {day_attributes}"
            )
        self._star = star
        self._month_attributes = [
            name for name in by if name in MONTH_ATTRIBUTES and name != MONTH
        ]
        self._groups = [name for name in by if name not in MONTH_ATTRIBUTES]
        group_levels = (
            tuple(name for name in self._groups if name in level)
            for level in levels or [by]
        )
        self._group_levels = list(dict.fromkeys(group_levels))
        self._date_slicers = [
            name for name in star.slicers if name in MONTH_ATTRIBUTES + DAY_ATTRIBUTES
        ]

        remaining_slicers = {
            name: values
            for name, values in star.slicers.items()
            if name not in self._date_slicers
        }
        self.all_months = replace(star, slicers=remaining_slicers, years=star.calendar)
        self.by = [MONTH, *self._groups]
        self.levels = (
            [[MONTH, *level] for level in self._group_levels] if levels else None
        )

    def measured(self, monthly_totals: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Fill missing months with 0, compute the period measures and filter to the selected months."""
        series_keys = [*self._groups, "level"]
        total_types = dict(monthly_totals.drop(*self.by, "level").dtypes)
        if "ytd_orders" in measures:
            total_types["new_orders"] = "bigint"
            combined = union_by_name([monthly_totals, self._new_orders()])
            monthly_totals = aggregate(
                combined,
                [*series_keys, MONTH],
                **{name: f"max({name})" for name in total_types},
            )

        # A series has at most one row per calendar month, so it is small enough to collect into a map.
        entries_expr = (
            f"collect_list(struct({MONTH}, struct({', '.join(total_types)})))"
        )
        series_maps = aggregate(
            monthly_totals, series_keys, months=f"map_from_entries({entries_expr})"
        )
        spine = derive(
            series_maps,
            year_month=f"explode(array{tuple(self._star.calendar.year_months)})",
        )
        gap_filled = derive(
            spine,
            **{name: f"coalesce(months[{MONTH}].{name}, 0)" for name in total_types},
        ).drop("months")

        def measure_sql(name: str) -> str:
            measure = PERIOD_MEASURES[name]
            return f"CAST({measure.sql(', '.join(series_keys))} AS {total_types[measure.total]})"

        date_exprs = date_attributes(f"make_date({MONTH} div 100, {MONTH} % 100, 1)")
        month_exprs = {name: date_exprs[name] for name in self._month_attributes}
        return self._shown(
            derive(
                gap_filled,
                **{name: measure_sql(name) for name in measures},
                **month_exprs,
            )
        )

    def _new_orders(self) -> DataFrame:
        """Count the order numbers per series and month that do not appear earlier in the same year."""
        lines = label_unknown(
            self.all_months.rows(SALES, "calendar_year", *self.by), self._groups
        )
        order_keys = ["order_number", "calendar_year"]
        first_month_expr = f"min({MONTH})"
        order_groups = aggregate(
            lines, [*order_keys, *self._groups], year_month=first_month_expr
        )
        series_structs = ", ".join(map(self._series, self._group_levels))
        # Unlike grouping sets, inline preserves partitioning by order, so the exploded rows need no extra shuffle.
        exploded = order_groups.selectExpr(
            *order_keys, MONTH, f"inline(array({series_structs}))"
        )
        first_months = aggregate(
            exploded, [*order_keys, *self._groups, "level"], year_month=first_month_expr
        )
        return aggregate(first_months, [*self.by, "level"], new_orders="count(*)")

    def _series(self, level: Sequence[str]) -> str:
        """Build a SQL struct of the attributes and grouping ID that identify a row's series in a grouping set."""
        field_exprs = (
            f"IF({name in level}, {name}, NULL) AS {name}" for name in self._groups
        )
        return f"struct({', '.join([*field_exprs, f'{grouping_id(self._groups, level)}L AS level'])})"

    def _shown(self, months: DataFrame) -> DataFrame:
        star = self._star
        if not (self._date_slicers or star.years):
            return months
        days = (star.years or star.calendar).days(star.spark)
        for name in self._date_slicers:
            days = days.where(F.col(name).isin(*star.slicers[name]))
        return months.join(F.broadcast(days.select(MONTH)), MONTH, "left_semi")
