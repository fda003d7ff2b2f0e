"""Load and key data quality checks on small datasets, verified against hand-computed results."""

import random
from datetime import date

import pytest

from keelstar.catalog import QUERIES
from keelstar.quality import keys
from keelstar.sources.layouts import header_line
from tests.builders import (
    customer,
    make_df,
    load_time,
    product,
    sales_return,
    sale,
    load_metadata,
    territory,
    write_inputs,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def finding(spark, tmp_path):
    return lambda name, *args, **tables: QUERIES[name](
        spark, write_inputs(tmp_path, **tables), *args
    )


def make_batch_id(load_number):
    return load_metadata(load_number)["batch_id"]


def make_log_entry(log_id, load_number, row_count=0, status="success"):
    return {
        "log_id": log_id,
        "batch_id": make_batch_id(load_number),
        "target_table": "fact_sales",
        "row_count": row_count,
        "load_status": status,
    }


def make_export_tables(*files):
    """Build the export tables from one (load type, load number, target table, lines) tuple per file."""
    return {
        "export_files": [
            (file_id, f"{file_id}.csv", load_type, target, load_time(load_number))
            for file_id, (load_type, load_number, target, _) in enumerate(files)
        ],
        "export_lines": [
            (file_id, line_number, line.encode())
            for file_id, file in enumerate(files)
            for line_number, line in enumerate(file[3])
        ],
    }


def test_reconciliation_reports_unlogged_missing_and_superseded_batches(finding):
    sales = [sale("A"), sale("A"), sale("B"), sale("B", 2)]
    load_log = [
        make_log_entry(1, 1, 3),
        make_log_entry(2, 1, 50, "failed"),
        make_log_entry(3, 3, 7),
    ]
    assert collect_sorted_rows(
        finding(
            "load_reconciliation",
            staged_sales=sales,
            load_log=load_log,
            product_extracts=[product(1)],
        )
    ) == [
        ("dim_product", make_batch_id(1), 0, 1, 1, None),
        ("fact_sales", make_batch_id(1), 3, 3, 0, 1),
        ("fact_sales", make_batch_id(2), 0, 1, 1, 1),
        ("fact_sales", make_batch_id(3), 7, 0, -7, 0),
    ]


def test_watermark_skips_out_of_order_batch_and_ignores_failed_loads(finding):
    sales = [sale("A", 5), sale("B", 4, order_quantity=3), sale("C", 6), sale("D", 7)]
    load_log = [
        make_log_entry(1, 5),
        make_log_entry(2, 4),
        make_log_entry(3, 7, status="failed"),
        make_log_entry(4, 6),
        make_log_entry(5, 7),
    ]
    result_df = finding(
        "watermark_skipped_batches", staged_sales=sales, load_log=load_log
    )
    assert collect_sorted_rows(result_df) == [
        ("fact_sales", make_batch_id(4), load_time(5), 1, 3)
    ]


def test_redelivery_adds_no_rows_and_reverted_value_counts_as_update(finding):
    sales = [
        sale("A"),
        sale("A"),
        sale("B"),
        sale("A", 2),
        sale("B", 2, order_quantity=2),
        sale("B", 3),
        sale("b", 3),
    ]
    assert collect_sorted_rows(
        finding("sales_redelivery_effect", staged_sales=sales)
    ) == [
        (load_time(1), 3, 1, 2, 0, 0, 2),
        (load_time(2), 2, 0, 0, 1, 1, 2),
        (load_time(3), 2, 0, 1, 0, 1, 3),
    ]


def test_late_arrivals_start_at_32_days_and_exclude_baseline_load(finding):
    old_date = date(2020, 1, 1)
    late_date = date(2024, 1, 30)
    sales = [
        sale("baseline", order_date=old_date),
        sale("baseline", 2, order_date=old_date),
    ]
    sales += [sale("just in time", 2, order_date=date(2024, 1, 31))]
    sales += [
        sale("late", 2, order_date=late_date),
        sale("late", 3, order_date=late_date, order_quantity=4),
    ]
    assert collect_sorted_rows(finding("late_arrivals_landed", staged_sales=sales)) == [
        (load_time(2), 202401, 1, 32, 4)
    ]


def test_variant_count_distinguishes_exact_from_conflicting_duplicates(finding):
    sales = [
        sale("same"),
        sale("same", 2),
        sale("clash"),
        sale("clash", order_quantity=2),
        sale("once"),
        sale("once "),
    ]
    result_df = finding("duplicate_order_lines", staged_sales=sales)
    columns = (
        "order_number",
        "row_count",
        "load_count",
        "variant_count",
        "latest_load_rows",
    )
    assert collect_sorted_rows(result_df, *columns) == [
        ("clash", 2, 1, 2, 2),
        ("same", 2, 2, 1, 1),
    ]


def test_reuse_requires_same_order_number_and_line_on_different_date(finding):
    later_date = date(2025, 1, 1)
    sales = [
        sale("A"),
        sale("A", order_date=later_date, customer_key=2),
        sale("B"),
        sale("B", 2),
    ]
    sales += [
        sale("B", order_date=later_date, order_line_item=2),
        sale("b", order_date=later_date),
    ]
    assert collect_sorted_rows(finding("reused_order_lines", staged_sales=sales)) == [
        ("A", 1, 2, date(2024, 2, 10), later_date, 2)
    ]


def test_duplicate_keys_within_extract_conflict_only_on_tracked_columns(finding):
    customers = [
        customer(1),
        customer(1),
        customer(2),
        customer(2, gender="F"),
        customer(3),
        customer(3, 2),
    ]
    result_df = finding(
        "duplicate_dimension_keys",
        customer_extracts=customers,
        product_extracts=[product(1), product(1, "9.00")],
    )
    assert collect_sorted_rows(result_df.drop("loaded_at")) == [
        ("customer", 1, 2, 1, False),
        ("customer", 2, 2, 2, False),
        ("product", 1, 2, 2, True),
    ]


def test_orphan_keys_exclude_corrected_rows_and_last_calendar_date(finding):
    sales = [
        sale("fixed", product_key=404),
        sale("fixed", 2),
        sale("A", customer_key=404, order_quantity=3),
    ]
    sales += [
        sale("last", order_date=date(2026, 12, 31)),
        sale("beyond", order_date=date(2027, 1, 1)),
    ]
    dimensions = {
        "product_extracts": [product(1)],
        "customer_extracts": [customer(1)],
        "territories": [territory(1)],
    }
    result_df = finding(
        "orphan_fact_keys",
        staged_sales=sales,
        staged_returns=[sales_return(2, territory_key=9)] * 2,
        **dimensions,
    )
    assert collect_sorted_rows(result_df) == [
        ("fact_returns", "territory", "9", 1, 4),
        ("fact_sales", "customer", "404", 1, 3),
        ("fact_sales", "date", "2027-01-01", 1, 1),
    ]


def test_hierarchy_orphans_cover_all_extracts_and_empty_subcategories(finding):
    products = [
        product(1, product_subcategory_key=404),
        product(1, load=2, product_subcategory_key=404),
        product(1, load=3),
    ]
    lookups = {
        "product_subcategories": [(1, "Paddles", 1), (2, "Empty", 9)],
        "product_categories": [(1, "Gear")],
    }
    result_df = finding("hierarchy_orphans", product_extracts=products, **lookups)
    assert collect_sorted_rows(result_df) == [
        ("product_subcategory", 1, 404, 2),
        ("subcategory_category", 2, 9, 0),
    ]


def test_staging_rules_use_inclusive_bounds_and_ignore_nulls(finding):
    sales = [
        sale("x" * 20, order_quantity=4),
        sale("x" * 21, order_quantity=5),
        sale("A", order_quantity=5),
    ]
    result_df = finding(
        "staging_rule_checks",
        staged_sales=sales,
        customer_extracts=[customer(1), customer(2, gender="")],
    )
    assert result_df.count() == 14
    assert collect_sorted_rows(result_df.where("failed_rows > 0")) == [
        ("gender", 2, 1, 1),
        ("order_number", 3, 1, 1),
        ("order_quantity", 3, 2, 1),
    ]


def test_violations_in_well_formed_lines_are_counted_per_field(finding):
    # Synthetic lines: one valid, one with three violations, and one malformed.
    lines = ["29/2/2024,1,1,32767", "29/2/2023,NA,1,32768", "1/1/2024,1"]
    result_df = finding(
        "file_field_violations",
        **make_export_tables(
            ("full", 1, "fact_returns", [header_line("fact_returns"), *lines])
        ),
    )
    assert collect_sorted_rows(
        result_df.where("checked_lines > 0"),
        "field_name",
        "checked_lines",
        "null_faults",
        "type_faults",
    ) == [
        ("ProductKey", 2, 0, 0),
        ("ReturnDate", 2, 0, 1),
        ("ReturnQuantity", 2, 0, 1),
        ("TerritoryKey", 2, 1, 0),
    ]


def test_run_passes_only_with_valid_file_for_each_required_table(finding):
    sales_lines = [header_line("fact_sales")]
    return_lines = [header_line("fact_returns"), "1/1/2024,1,1,1"]
    export_tables = make_export_tables(
        *[("incremental", 1, "fact_returns", return_lines)] * 2,
        ("incremental", 1, "fact_sales", sales_lines),
        ("incremental", 1, "dim_product", []),
        ("incremental", 2, "fact_returns", return_lines),
        ("incremental", 3, "fact_returns", [*return_lines, "ragged"]),
        ("incremental", 3, "fact_sales", ["wrong"]),
        ("incremental", 3, "fact_sales", []),
        ("by hand", 4, "fact_sales", sales_lines),
    )
    assert collect_sorted_rows(
        finding("required_files_check", **export_tables).drop("load_type")
    ) == [
        (load_time(1), "fact_returns", 2, "valid", 2, True),
        (load_time(1), "fact_sales", 1, "valid", 0, True),
        (load_time(2), "fact_returns", 1, "valid", 1, False),
        (load_time(2), "fact_sales", 0, "missing", 0, False),
        (load_time(3), "fact_returns", 1, "invalid", 0, False),
        (load_time(3), "fact_sales", 2, "missing", 0, False),
    ]


def test_chunked_interval_check_on_hot_key_matches_unchunked(spark, monkeypatch):
    rng = random.Random(1)
    version_starts = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randint(1, 28)) for _ in range(300)
    ]
    versions = [
        (
            key,
            load_time(day),
            rng.choice([None, *(load_time(day + n) for n in range(3))]),
        )
        for key, day in version_starts
    ]
    history_df = make_df(
        spark,
        {"key": "bigint", "valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"},
        versions,
    )
    assert keys.has_hot_key(history_df, ["key"])
    chunked_rows = collect_sorted_rows(keys.find_interval_violations(history_df, "key"))
    monkeypatch.setattr(keys, "has_hot_key", lambda *_: False)
    assert chunked_rows == collect_sorted_rows(
        keys.find_interval_violations(history_df, "key")
    )
