"""Shared report measure definitions and their evaluation over arbitrary grouping attributes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame

from keelstar.functions.money import from_ticks, safe_divide, sum_ticks
from keelstar.functions.text import quoted
from keelstar.models.facts import MONTH, RETURNS, SALES, Fact
from keelstar.operators.distinct import GroupingSets, grouping_id, mark_first_rows
from keelstar.operators.frames import (
    aggregate,
    derive,
    to_aliased_columns,
    union_by_name,
)
from keelstar.reports.attributes import (
    DATE_ATTRIBUTES,
    UNKNOWN,
    is_fact_attribute,
    label_unknown,
    validate_attributes,
)
from keelstar.reports.periods import PERIOD_MEASURES, MonthlySeries
from keelstar.reports.star import Star
from keelstar.runtime import materialize


@dataclass(frozen=True)
class Total:
    """An aggregate over one fact table that defaults to 0 when there are no rows.

    Attributes:
        per_unit: for monetary measures, the product attribute that the quantity is multiplied by.
    """

    fact: Fact
    sql: str
    data_type: str = "bigint"
    per_unit: str | None = None


@dataclass(frozen=True)
class Ratio:
    """The ratio of two totals, or null when the denominator is 0."""

    numerator: str
    denominator: str

    @property
    def sql(self) -> str:
        return safe_divide(self.numerator, self.denominator)

    @property
    def totals(self) -> tuple[str, ...]:
        return self.numerator, self.denominator


@dataclass(frozen=True)
class WhatIf:
    """Unrounded profit plus the price adjustment times the ``moved`` total, which has ``scale`` decimal places."""

    moved: str
    scale: int

    @property
    def totals(self) -> tuple[str, ...]:
        return "profit", self.moved

    def sql(self, adjustment: Decimal) -> str:
        scale = self.scale + max(2, -adjustment.as_tuple().exponent)
        change_expr = f"CAST({self.moved} AS decimal(26,{self.scale})) * {adjustment:f}"
        return f"CAST(CAST(profit AS decimal(26,4)) + {change_expr} AS decimal(38,{scale}))"


def _money_total(fact: Fact, per_unit: str, scale: int) -> Total:
    return Total(
        fact,
        sum_ticks(f"{fact.quantity} * {per_unit}"),
        f"decimal(38,{scale})",
        per_unit,
    )


TOTALS = {
    "line_count": Total(SALES, "count(order_line_item)"),
    "units": Total(SALES, "sum(order_quantity)"),
    "revenue": _money_total(SALES, "price_ticks", 2),
    "profit": _money_total(SALES, "margin_ticks", 4),
    "total_orders": Total(SALES, "count(DISTINCT order_number)"),
    "unique_customers": Total(SALES, "count(DISTINCT customer_key)"),
    "total_returns": Total(RETURNS, "sum(return_quantity)"),
    "returned_value": _money_total(RETURNS, "price_ticks", 2),
    "lost_profit": _money_total(RETURNS, "margin_ticks", 4),
}
RATIOS = {
    "return_rate": Ratio("total_returns", "total_orders"),
    "revenue_per_customer": Ratio("revenue", "unique_customers"),
}
# Adjusted profit scales the profit itself. Repricing scales the price, so the whole change in revenue is profit.
WHAT_IFS = {
    "adjusted_profit": WhatIf("profit", 4),
    "repriced_profit": WhatIf("revenue", 2),
}
DEFAULT_PRICE_ADJUSTMENT = Decimal("0.1")
_DERIVED_MEASURES = RATIOS | WHAT_IFS | PERIOD_MEASURES
MEASURES = (*TOTALS, *_DERIVED_MEASURES)


def cube_levels(by: Sequence[str]) -> GroupingSets:
    """Return the grouping sets of a cube over ``by``, from the finest grain to the grand total."""
    return [
        level for size in range(len(by), -1, -1) for level in combinations(by, size)
    ]


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    levels: GroupingSets | None = None,
) -> DataFrame:
    """Compute the named measures for each combination of the ``by`` attributes present in their fact tables.

    Unmatched string attributes become 'Unknown', and unknown products do not contribute to monetary measures.
    Fact tables are aggregated separately before being combined, so neither fans out or filters the other.
    Returns have no customer or order. When grouping by such attributes, each sales row shows the returns that
    match on the shared attributes, and returns with no matching sales get a separate row with an unknown customer.

    With a period measure, such as ``revenue_change`` or ``ytd_orders``, each combination has a row for every
    calendar month, and ``year_month`` is added to ``by`` if missing. Date slicers then filter the output by
    whole months without restricting the lookback windows.

    Args:
        levels: grouping sets over ``by`` to aggregate in one pass. Attributes outside a row's grouping set are null.
    """
    validate_attributes(by)
    totals = _get_base_totals(measures)
    if period_measures := [name for name in measures if name in PERIOD_MEASURES]:
        by = list(dict.fromkeys([*by, MONTH]))
        series = MonthlySeries(star, by, levels)
        df = series.measured(
            _compute_totals(series.all_months, totals, series.by, series.levels),
            period_measures,
        )
    else:
        df = _compute_totals(star, totals, by, levels)
    measure_exprs = {name: measure.sql for name, measure in RATIOS.items()}
    adjustment = (
        DEFAULT_PRICE_ADJUSTMENT
        if star.price_adjustment is None
        else star.price_adjustment
    )
    measure_exprs |= {
        name: measure.sql(adjustment) for name, measure in WHAT_IFS.items()
    }
    return df.selectExpr(
        *by, *(f"{measure_exprs.get(name, name)} AS {name}" for name in measures)
    )


def _get_base_totals(measures: Sequence[str]) -> dict[str, Total]:
    unknown = sorted(set(measures) - set(MEASURES))
    if unknown or not measures:
        raise ValueError(
            f"Unknown measures {unknown}; choose from {', '.join(MEASURES)}"
        )
    dependencies = (
        _DERIVED_MEASURES[name].totals if name in _DERIVED_MEASURES else [name]
        for name in measures
    )
    return {name: TOTALS[name] for names in dependencies for name in names}


def _compute_totals(
    star: Star, totals: dict[str, Total], by: Sequence[str], levels: GroupingSets | None
) -> DataFrame:
    """Combine the totals of both fact tables into one row per group, with the grouping ID in ``level``."""
    facts = [
        fact
        for fact in (SALES, RETURNS)
        if any(total.fact is fact for total in totals.values())
    ]
    if all(is_fact_attribute(attribute, fact) for attribute in by for fact in facts):
        combined = union_by_name(
            _aggregate_fact(star, fact, totals, by, levels) for fact in facts
        )
        if len(facts) > 1:
            combined = aggregate(
                combined, [*by, "level"], **{name: f"max({name})" for name in totals}
            )
    else:
        combined = _join_sales_and_returns(star, totals, by, levels)
    zero_fill_exprs = {
        name: f"CAST(coalesce({name}, 0) AS {total.data_type})"
        for name, total in totals.items()
    }
    return derive(combined, **zero_fill_exprs)


def _aggregate_fact(
    star: Star,
    fact: Fact,
    totals: dict[str, Total],
    by: Sequence[str],
    levels: GroupingSets | None = None,
) -> DataFrame:
    """Compute the totals of one fact table, with the grouping ID in ``level``."""
    if "role_name" in by and any("role_name" not in level for level in levels or []):
        return _aggregate_across_roles(star, fact, totals, by, levels)
    fact_totals = {name: total for name, total in totals.items() if total.fact is fact}
    price_columns = {
        name: total.per_unit for name, total in fact_totals.items() if total.per_unit
    }
    agg_exprs = {name: total.sql for name, total in fact_totals.items()}
    if (
        price_columns
        and set(by) - set(DATE_ATTRIBUTES) == {"product_key"}
        and levels is None
        and not star.prices_as_of
    ):
        # Each group has one price, so pre-aggregate units before the join, leaving at most one row per product and day.
        agg_exprs |= dict.fromkeys(
            price_columns, f"CAST(sum({fact.quantity}) AS decimal(19,0))"
        )
        unit_totals = _aggregate_by(
            star, label_unknown(star.rows(fact, *by), by), agg_exprs, by
        )
        with_prices = star.with_products(
            unit_totals, *price_columns.values(), how="left"
        )
        return derive(
            with_prices,
            **{
                name: from_ticks(f"{name} * {per_unit}", 4)
                for name, per_unit in price_columns.items()
            },
        )
    df = label_unknown(star.rows(fact, *by, *price_columns.values()), by)
    return (
        _aggregate_by(star, df, agg_exprs, by)
        if levels is None
        else _aggregate_at_levels(star, df, agg_exprs, by, levels)
    )


def _aggregate_across_roles(
    star: Star,
    fact: Fact,
    totals: dict[str, Total],
    by: Sequence[str],
    levels: GroupingSets,
) -> DataFrame:
    """Aggregate over overlapping roles, counting each accessible row once in grouping sets that omit the role."""
    non_role_attributes = [name for name in by if name != "role_name"]
    per_role_levels = [level for level in levels if "role_name" in level]
    per_role_dfs = (
        [_aggregate_fact(star, fact, totals, by, per_role_levels)]
        if per_role_levels
        else []
    )
    cross_role_levels = [level for level in levels if "role_name" not in level]
    cross_role_df = _aggregate_fact(
        star.for_any_role(),
        fact,
        totals,
        non_role_attributes,
        cross_role_levels if non_role_attributes else None,
    )
    when_clauses = " ".join(
        f"WHEN {grouping_id(non_role_attributes, level)} THEN {grouping_id(by, level)}L"
        for level in cross_role_levels
    )
    return union_by_name(
        [
            *per_role_dfs,
            derive(
                cross_role_df,
                level=f"CASE level {when_clauses} END",
                role_name="string(NULL)",
            ),
        ]
    )


def _aggregate_by(
    star: Star, df: DataFrame, agg_exprs: dict[str, str], by: Sequence[str]
) -> DataFrame:
    if (
        "total_orders" in agg_exprs
        and "unique_customers" in agg_exprs
        and star.facts.orders_together
    ):
        # Avoid a second distinct count, which would make Spark duplicate every row.
        df, (is_first_order_line,) = _mark_orders(star, df, by, [by])
        agg_exprs = {**agg_exprs, "total_orders": f"count_if({is_first_order_line})"}
    return aggregate(df, by, level="0L", **agg_exprs)


def _aggregate_at_levels(
    star: Star,
    df: DataFrame,
    agg_exprs: dict[str, str],
    by: Sequence[str],
    levels: GroupingSets,
) -> DataFrame:
    """Pre-aggregate once at the finest grain, then roll the smaller result up to each grouping set."""
    grain = list(by)
    partial_exprs = dict(agg_exprs)
    final_exprs = {name: f"sum({name})" for name in agg_exprs}
    if "unique_customers" in agg_exprs:
        grain = list(dict.fromkeys([*by, "customer_key"]))
        final_exprs["unique_customers"] = partial_exprs.pop("unique_customers")
    if partial_exprs.pop("total_orders", None):
        df, first_row_flags = _mark_orders(star, df, by, levels)
        count_exprs = {
            grouping_id(by, level): f"count_if({flag})"
            for level, flag in zip(levels, first_row_flags)
        }
        partial_exprs |= {
            f"orders_{level_id}": expr for level_id, expr in count_exprs.items()
        }
        when_clauses = " ".join(
            f"WHEN {level_id} THEN sum(orders_{level_id})" for level_id in count_exprs
        )
        final_exprs["total_orders"] = f"CASE grouping_id() {when_clauses} END"
    partial_totals = aggregate(df, grain, cell_rows="count(*)", **partial_exprs)
    return partial_totals.groupingSets([list(level) for level in levels], *by).agg(
        *to_aliased_columns(level="grouping_id()", **final_exprs)
    )


def _mark_orders(
    star: Star, lines: DataFrame, by: Sequence[str], levels: GroupingSets
) -> tuple[DataFrame, list[str]]:
    """Return rows to aggregate in place of ``lines``, and a predicate per grouping set that counts each order once."""
    if star.facts.orders_together:
        return mark_first_rows(
            lines, "order_number", levels, then_by=["order_line_item"]
        )
    # An order may be huge, so deduplicate it to one row per group first. These rows do not affect other totals.
    order_groups = lines.select(*dict.fromkeys(["order_number", *by])).distinct()
    flagged_orders, first_row_flags = mark_first_rows(
        order_groups, "order_number", levels
    )
    return union_by_name([lines, flagged_orders]), first_row_flags


def _join_sales_and_returns(
    star: Star, totals: dict[str, Total], by: Sequence[str], levels: GroupingSets | None
) -> DataFrame:
    shared_attributes = [
        attribute for attribute in by if is_fact_attribute(attribute, RETURNS)
    ]
    return_levels = {
        grouping_id(by, level): tuple(
            name for name in shared_attributes if name in level
        )
        for level in levels or [by]
    }
    distinct_levels = (
        list(dict.fromkeys(return_levels.values()))
        if levels and shared_attributes
        else None
    )
    returns = _aggregate_fact(star, RETURNS, totals, shared_attributes, distinct_levels)

    # Grouping sets that differ only in sales-only attributes share the same return totals.
    level_ids_sql = ", ".join(
        f"IF(level = {grouping_id(shared_attributes, level)}, {output_id}L, NULL)"
        for output_id, level in return_levels.items()
    )
    join_key_expr = f"struct({', '.join(['level', *shared_attributes])})"
    returns = derive(returns, level=f"explode(array_compact(array({level_ids_sql})))")
    sales = _aggregate_fact(star, SALES, totals, by, levels)
    # Materialize both DataFrames because each is used twice below.
    sales, returns = (
        derive(materialize(df, "totals"), cell=join_key_expr) for df in (sales, returns)
    )

    def unknown_if_grouped_sql(attribute: str) -> str:
        return f"IF(bit_get(level, {len(by) - 1 - by.index(attribute)}) = 0, {quoted(UNKNOWN)}, NULL)"

    string_columns = [
        name
        for name, data_type in sales.select(*by).drop(*shared_attributes).dtypes
        if data_type == "string"
    ]
    unmatched_returns = returns.join(
        sales.select("cell").distinct(), "cell", "left_anti"
    )
    # Union a left join and an anti join, because a full outer join supports neither broadcasting nor skew splitting.
    sales_with_returns = sales.join(
        returns.drop("level", *shared_attributes), "cell", "left"
    )
    return union_by_name(
        [
            sales_with_returns,
            derive(
                unmatched_returns,
                **{name: unknown_if_grouped_sql(name) for name in string_columns},
            ),
        ]
    ).drop("cell")
