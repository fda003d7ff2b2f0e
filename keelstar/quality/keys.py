"""Data quality checks for duplicate, reused and orphaned keys, and invalid history intervals.

Expensive distinct counts are computed only for the candidate keys that pass a cheaper pre-filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstar.models.dimensions import VersionedDimension
from keelstar.models.facts import FACTS, LINE_KEY, LINE_VALUES, SALES, Fact
from keelstar.operators.frames import (
    aggregate,
    derive,
    to_aliased_columns,
    union_by_name,
)
from keelstar.operators.joins import lookup_join
from keelstar.operators.ordering import in_range_chunks
from keelstar.operators.skew import has_hot_key
from keelstar.reports.star import Star
from keelstar.runtime import materialize


def repeated_lines(staged_sales: DataFrame) -> DataFrame:
    """Find order lines staged more than once. Multiple variants indicate a conflict or a correction."""
    candidates = _filter_candidate_rows(
        staged_sales, LINE_KEY, "count(*) OVER same_key > 1"
    )
    load_keys = [*LINE_KEY, "loaded_at"]
    variant_keys = [*LINE_KEY, *LINE_VALUES]
    groups = candidates.groupingSets(
        [load_keys, variant_keys], *variant_keys, "loaded_at"
    ).agg(*to_aliased_columns(copies="count(*)"))
    line_counts = aggregate(
        groups,
        SALES.hashed,
        row_count="sum(copies) FILTER (WHERE loaded_at IS NULL)",
        load_count="count(loaded_at)",
        variant_count="count_if(loaded_at IS NULL)",
        latest_load_rows="max_by(copies, loaded_at)",
    )
    return line_counts.where("row_count > 1")


def find_reused_line_numbers(staged_sales: DataFrame) -> DataFrame:
    """Find order number and line pairs used on multiple dates. This reuse is why the date is part of the key."""
    group_keys = ["order_number", "order_line_item"]
    line_stats = aggregate(
        _filter_candidate_rows(
            staged_sales,
            group_keys,
            "min(order_date) OVER same_key < max(order_date) OVER same_key",
        ),
        group_keys,
        date_count="count(DISTINCT order_date)",
        first_date="min(order_date)",
        last_date="max(order_date)",
        customer_count="count(DISTINCT customer_key)",
    )
    return line_stats.where("date_count > 1")


def repeated_keys(dimension: VersionedDimension, extracts: DataFrame) -> DataFrame:
    """Find duplicate keys within each extract, and flag those with conflicting values in a tracked column."""
    key = ["loaded_at", dimension.key]
    duplicate_keys = materialize(
        aggregate(extracts, key, row_count="count(*)").where("row_count > 1"),
        "repeated-keys",
    )
    key_stats = aggregate(
        lookup_join(extracts, duplicate_keys, key, "inner").distinct(),
        [*key, "row_count"],
        variant_count="count(*)",
        tracked_conflict=f"min(struct({', '.join(dimension.tracked)})) != max(struct({', '.join(dimension.tracked)}))",
    )
    labelled = key_stats.selectExpr(f"'{dimension.name}' AS dimension_name", "*")
    return labelled.withColumnRenamed(dimension.key, "natural_key")


def orphaned_values(star: Star) -> DataFrame:
    """Find customer, product, territory and date keys in either fact table with no matching dimension row."""

    def aggregate_foreign_keys(fact: Fact) -> DataFrame:
        key_types = ["product", "territory", *(["customer"] if fact is SALES else [])]
        key_exprs = {key_type: f"{key_type}_key" for key_type in key_types}
        key_exprs["date"] = (
            f"IF({star.calendar.covers(fact.date)}, NULL, bigint(unix_date({fact.date})))"
        )
        unpivoted = derive(star.rows(fact), **key_exprs).unpivot(
            fact.quantity, list(key_exprs), "key_type", "key"
        )
        key_totals = aggregate(
            unpivoted.where("key IS NOT NULL"),
            ["key_type", "key"],
            fact_rows="count(*)",
            quantity=f"sum({fact.quantity})",
        )
        return derive(key_totals, fact_table=f"'{fact.name}'")

    dimensions = {
        "customer": star.customers(),
        "product": star.products(),
        "territory": star.territories(),
    }
    dim_keys = union_by_name(
        df.selectExpr(f"'{name}' AS key_type", f"{name}_key AS key")
        for name, df in dimensions.items()
    )
    orphans = union_by_name(map(aggregate_foreign_keys, FACTS.values())).join(
        dim_keys, ["key_type", "key"], "left_anti"
    )
    key_value = (
        "IF(key_type = 'date', string(date_from_unix_date(int(key))), string(key))"
    )
    return orphans.selectExpr(
        "fact_table", "key_type", f"{key_value} AS key_value", "fact_rows", "quantity"
    )


def find_hierarchy_orphans(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find products with an unknown subcategory and subcategories with an unknown category, and count affected rows."""
    join_keys = ["product_subcategory_key"]
    orphan_products = lookup_join(
        products,
        subcategories.select(*join_keys),
        join_keys,
        "left_anti",
        spread_by=["product_key"],
    )
    product_links = aggregate(
        orphan_products, ["product_key", *join_keys], extract_rows="count(*)"
    ).selectExpr(
        "'product_subcategory' AS link_type",
        "product_key AS child_key",
        "product_subcategory_key AS parent_key",
        "extract_rows",
    )
    row_counts = aggregate(products, join_keys, extract_rows="count(*)")
    orphan_subcategories = lookup_join(
        subcategories, categories, ["product_category_key"], "left_anti"
    )
    category_links = orphan_subcategories.join(
        row_counts, join_keys, "left"
    ).selectExpr(
        "'subcategory_category' AS link_type",
        "product_subcategory_key AS child_key",
        "product_category_key AS parent_key",
        "coalesce(extract_rows, 0) AS extract_rows",
    )
    return union_by_name([product_links, category_links])


def find_interval_violations(
    history: DataFrame,
    key: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Find keys in an SCD Type 2 table without exactly one open version, or with a gap, overlap or same-day version.

    A version that starts and ends on the same day is never matched by a date-based lookup.
    """
    interval_stats = aggregate(
        _with_next_start(
            history.select(key, valid_from, valid_to), key, valid_from, valid_to
        ),
        [key],
        versions="count(*)",
        open_versions=f"count_if({valid_to} IS NULL)",
        gap_count=f"count_if({valid_to} < next_start)",
        overlap_count=f"count_if({valid_to} > next_start OR {valid_to} IS NULL AND next_start IS NOT NULL)",
        same_day_versions=f"count_if(date({valid_from}) = date({valid_to}))",
    )
    return interval_stats.where(
        "open_versions != 1 OR gap_count + overlap_count + same_day_versions > 0"
    )


def _with_next_start(
    history: DataFrame, key: str, valid_from: str, valid_to: str
) -> DataFrame:
    """Add the start of the key's next version. Hot keys are split into range chunks and linked across chunk boundaries."""
    order_by = [valid_from, "is_open", valid_to]
    history = derive(history, is_open=f"{valid_to} IS NULL")

    def build_lead_expr(partition_by: str) -> str:
        return f"lead({valid_from}) OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)})"

    if not has_hot_key(history, [key]):
        return derive(history, next_start=build_lead_expr(key))
    chunked = in_range_chunks(history, [key, *order_by])
    chunk_starts = aggregate(chunked, [key, "chunk"], first_start=f"min({valid_from})")
    boundaries = chunk_starts.selectExpr(
        key,
        "chunk",
        f"lead(first_start) OVER (PARTITION BY {key} ORDER BY chunk) AS resumes_at",
    )
    joined = lookup_join(
        chunked, boundaries.where("resumes_at IS NOT NULL"), [key, "chunk"]
    )
    return derive(
        joined, next_start=f"coalesce({build_lead_expr(f'{key}, chunk')}, resumes_at)"
    )


def _filter_candidate_rows(
    rows: DataFrame, key: Sequence[str], condition: str
) -> DataFrame:
    """Filter rows by a condition over the ``same_key`` window. Return all rows if the key is too skewed for a window."""
    if has_hot_key(rows, key):
        return rows
    is_candidate = condition.replace("same_key", f"(PARTITION BY {', '.join(key)})")
    return derive(rows, is_suspect=is_candidate).where("is_suspect")
