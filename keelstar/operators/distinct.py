"""Exact distinct counts computed as additive sums.

For multiple distinct counts, or one over multiple grouping sets, Spark expands every row once per count and
shuffles all copies. Flagging a single row per key in each group turns the counts into plain sums instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstar.operators.frames import derive

GroupingSets = Sequence[Sequence[str]]


def grouping_id(group_columns: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Return Spark's ``grouping_id`` for a grouping set: a bitmask of the columns it omits."""
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(group_columns))
        if column not in grouping_set
    )


def mark_first_rows(
    df: DataFrame, key: str, grouping_sets: GroupingSets, then_by: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with helper columns and, per grouping set, a SQL predicate matching one row per key and group.

    All rows of a key are shuffled to a single task, so the caller must ensure there are no hot keys.

    Args:
        then_by: columns that each key's rows are already sorted by, which can avoid a sort.
    """
    sort_orders = _shared_sort_orders(grouping_sets)
    predicates = []
    for grouping_set in grouping_sets:
        order_index = next(
            i
            for i, sort_order in enumerate(sort_orders)
            if set(sort_order[: len(grouping_set)]) == set(grouping_set)
        )
        predicates.append(f"_agreeing_{order_index} < {len(grouping_set)}")
    prefix_length_exprs = {
        f"_agreeing_{i}": _common_prefix_length(key, sort_order, then_by)
        for i, sort_order in enumerate(sort_orders)
    }
    return derive(df, **prefix_length_exprs), predicates


def _shared_sort_orders(grouping_sets: GroupingSets) -> list[list[str]]:
    """Return sort orders such that every grouping set is a prefix of one, so nested sets can share a sort."""
    sort_orders: list[list[str]] = []
    for grouping_set in sorted(grouping_sets, key=len):
        extendable = [
            sort_order
            for sort_order in sort_orders
            if set(sort_order) <= set(grouping_set)
        ]
        if extendable:
            sort_order = max(extendable, key=len)
            sort_order += [
                column for column in grouping_set if column not in sort_order
            ]
        else:
            sort_orders.append(list(grouping_set))
    return sort_orders


def _common_prefix_length(
    key: str, sort_order: Sequence[str], then_by: Sequence[str]
) -> str:
    """Return SQL for the number of leading sort columns that match the key's previous row, or -1 for its first row."""
    window = f"OVER (PARTITION BY {key} ORDER BY {', '.join([*sort_order, *then_by]) or key})"
    when_clauses = [
        f"WHEN NOT (lag({column}) {window} <=> {column}) THEN {i}"
        for i, column in enumerate(sort_order)
    ]
    return f"CASE WHEN row_number() {window} = 1 THEN -1 {' '.join(when_clauses)} ELSE {len(sort_order)} END"
