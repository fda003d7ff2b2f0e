"""Generate one day of synthetic orders that reference existing customers, products and territories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.operators.frames import derive
from keelstar.operators.joins import lookup_join
from keelstar.operators.ordering import number_rows
from keelstar.reports.star import Star
from keelstar.runtime import run_concurrently

ORDER_PREFIX = "TRIAL"
# Percent of orders with one, two and three lines; percent of lines with one, two and three units.
LINE_COUNT_WEIGHTS = (50, 35, 15)
QUANTITY_WEIGHTS = (60, 30, 10)
# Days between stock allocation and the order date.
LEAD_DAYS = range(14, 90)


def generate_trial_orders(
    star: Star, order_date: date, order_count: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate one day of sales lines with valid foreign keys and a ``line_no`` that increases from 1 with gaps.

    ``order_count`` defaults to the number of customers. Values are sampled by hashing the seed and the line,
    so the output is deterministic across clusters and task retries.
    """
    dimensions = {
        "customer": star.customers(),
        "product": star.products(),
        "territory": star.territories(),
    }
    key_pools = dict(
        zip(
            dimensions,
            run_concurrently(
                star.spark,
                [partial(_build_key_pool, *item) for item in dimensions.items()],
            ),
        )
    )
    pool_sizes = {name: pool.count() for name, pool in key_pools.items()}
    order_count = pool_sizes["customer"] if order_count is None else order_count

    def hash_bucket_sql(salt: str, num_buckets: int, line_expr: str = "0") -> str:
        digest = f"md5(concat({seed:d}, ':{salt}:', id, ':', {line_expr}))"
        return f"(bigint(conv(left({digest}, 12), 16, 10)) % {max(num_buckets, 1)})"

    orders = derive(
        star.spark.range(order_count),
        order_number=f"concat('{ORDER_PREFIX}', id)",
        order_date=f"DATE '{order_date}'",
        stock_date=f"date_sub(DATE '{order_date}', {LEAD_DAYS.start} + int({hash_bucket_sql('lead', len(LEAD_DAYS))}))",
        customer_slot=f"1 + {hash_bucket_sql('customer', pool_sizes['customer'])}",
        territory_slot=f"1 + {hash_bucket_sql('territory', pool_sizes['territory'])}",
        line=f"explode(sequence(1, {_weighted_choice_sql(hash_bucket_sql('lines', 100), LINE_COUNT_WEIGHTS)}))",
    )
    lines = base_lines = derive(
        orders,
        line_no=f"id * {len(LINE_COUNT_WEIGHTS)} + line",
        order_line_item="smallint(line)",
        order_quantity=f"smallint({_weighted_choice_sql(hash_bucket_sql('quantity', 100, 'line'), QUANTITY_WEIGHTS)})",
        product_slot=f"1 + {hash_bucket_sql('product', pool_sizes['product'], 'line')}",
    )
    for name, pool in key_pools.items():
        lines = lookup_join(
            lines,
            pool,
            [f"{name}_slot"],
            "inner",
            spread_by=["line_no"],
            hot_keys_from=base_lines,
        )
    return lines.select(
        "line_no",
        *(column for column in tables.SALES if column not in tables.LOAD_METADATA),
    )


def _build_key_pool(name: str, keys: DataFrame) -> DataFrame:
    """Assign a 1-based index to a dimension's keys so that they can be sampled with a join."""
    return number_rows(keys, keys.columns, f"{name}_slot")


def _weighted_choice_sql(bucket_expr: str, weights: Sequence[int]) -> str:
    """Build a CASE expression that maps buckets 0 to 99 onto 1, 2, ... according to percentage weights."""
    when_clauses = " ".join(
        f"WHEN {bucket_expr} < {threshold} THEN {value}"
        for value, threshold in enumerate(accumulate(weights), 1)
    )
    return f"CASE {when_clauses} END"
