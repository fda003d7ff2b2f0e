"""Tests for measure evaluation with slicers, access roles, price modes and subtotals."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from keelstar.models.facts import RETURNS, SALES
from keelstar.reports.measures import cube_levels, evaluate
from keelstar.reports.star import Star
from tests.builders import (
    customer,
    product,
    sales_return,
    sale,
    territory,
    write_inputs,
)
from tests.comparison import collect_sorted_rows

DATE_AFTER_CHANGES = date(2024, 4, 1)
TERRITORIES = [territory(1), territory(2, "Poland"), territory(3, "Fiji", "Pacific")]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    data_dir = write_inputs(
        tmp_path_factory.mktemp("inputs"),
        staged_sales=[
            sale("A", order_quantity=9),
            sale("A", 2, order_quantity=2),
            sale("A", order_line_item=2, product_key=404),
            sale("B", order_date=DATE_AFTER_CHANGES, territory_key=2),
            sale("C", territory_key=3, customer_key=404),
            sale("D", territory_key=404),
        ],
        staged_returns=[
            sales_return(1),
            sales_return(1),
            sales_return(3, territory_key=3),
        ],
        product_extracts=[product(1, "10.00"), product(1, "20.00", load=5)],
        customer_extracts=[customer(1), customer(1, load=5, occupation="Manual")],
        territories=TERRITORIES,
        access_roles=[
            ("Europe", "Europe", None),
            ("Europe", "Europe", "Poland"),
            ("Poland", "Europe", "Poland"),
        ],
    )
    return Star.over_inputs(spark, data_dir)


def test_unknown_products_count_toward_units_but_not_monetary_measures(star):
    measures = [
        "line_count",
        "units",
        "revenue",
        "profit",
        "total_orders",
        "return_rate",
        "revenue_per_customer",
    ]
    assert collect_sorted_rows(evaluate(star, measures)) == [
        (5, 6, Decimal(100), Decimal(80), 4, 1.25, 50.0)
    ]
    by_product_df = evaluate(
        star, ["units", "revenue", "returned_value"], by=["product_key"]
    )
    assert collect_sorted_rows(by_product_df) == [
        (1, 5, Decimal(100), Decimal(100)),
        (404, 1, Decimal(0), Decimal(0)),
    ]


def test_historic_prices_are_resolved_as_of_transaction_date(star):
    assert collect_sorted_rows(
        evaluate(star.at_historic_prices(), ["revenue", "returned_value"])
    ) == [(Decimal(60), Decimal(50))]


def test_customer_attributes_are_current_or_as_of_order_date(star):
    def count_lines_by_occupation(view):
        return collect_sorted_rows(evaluate(view, ["line_count"], by=["occupation"]))

    assert count_lines_by_occupation(star) == [("Manual", 4), ("Unknown", 1)]
    assert count_lines_by_occupation(star.with_customers_as_ordered()) == [
        ("Clerical", 3),
        ("Manual", 1),
        ("Unknown", 1),
    ]


def test_slicer_filters_both_fact_tables(star):
    assert collect_sorted_rows(
        evaluate(
            star.sliced(country=["Fiji", "Unknown"]), ["total_orders", "total_returns"]
        )
    ) == [(2, 3)]


def test_second_slicer_on_same_attribute_replaces_first(star):
    view = star.sliced(country=["Fiji"]).sliced(country=["Poland"])
    assert collect_sorted_rows(evaluate(view, ["total_orders", "total_returns"])) == [
        (1, 0)
    ]


def test_grouping_by_customer_attributes_does_not_split_returns(star):
    totals_df = evaluate(star, ["total_orders", "total_returns"], by=["occupation"])
    assert collect_sorted_rows(totals_df) == [("Manual", 3, 5), ("Unknown", 1, 5)]
    totals_df = evaluate(star, ["total_returns"], by=["continent", "occupation"])
    assert collect_sorted_rows(totals_df) == [
        ("Europe", "Manual", 2),
        ("Pacific", "Unknown", 3),
        ("Unknown", "Manual", 0),
    ]


@pytest.mark.parametrize(
    ("role", "orders", "returns"),
    [("Europe", "AAB", 1), ("Poland", "B", 0), ("Nobody", "", 0)],
)
def test_role_filters_rows_by_territory_without_duplicates(star, role, orders, returns):
    assert collect_sorted_rows(star.for_role(role).rows(SALES), "order_number") == [
        (order,) for order in orders
    ]
    assert star.for_role(role).rows(RETURNS).count() == returns


def test_slicer_with_overlapping_roles_does_not_double_count(star):
    view = star.sliced(role_name=["Europe", "Poland"])
    assert collect_sorted_rows(
        evaluate(view, ["line_count", "revenue", "total_returns"])
    ) == [(3, 60, 2)]
    assert collect_sorted_rows(evaluate(view, ["revenue"], by=["role_name"])) == [
        ("Europe", 60),
        ("Poland", 20),
    ]
    assert collect_sorted_rows(
        evaluate(star.sliced(role_name=["Poland"]), ["revenue"])
    ) == [(20,)]


def test_subtotal_over_overlapping_roles_does_not_double_count(star):
    group_cols = ["role_name", "country"]
    assert collect_sorted_rows(
        evaluate(star, ["revenue", "total_orders"], group_cols, cube_levels(group_cols))
    ) == [
        (None, None, 60, 2),
        (None, "Norway", 40, 1),
        (None, "Poland", 20, 1),
        ("Europe", None, 60, 2),
        ("Europe", "Norway", 40, 1),
        ("Europe", "Poland", 20, 1),
        ("Poland", None, 20, 1),
        ("Poland", "Poland", 20, 1),
    ]


def test_returns_only_country_is_retained_in_customer_groups_and_subtotals(star):
    view = star.sliced(customer_key=[1], country=["Norway", "Fiji"])
    group_cols = ["country", "occupation"]
    detail_rows = [("Fiji", "Unknown", 0, 3), ("Norway", "Manual", 1, 2)]
    assert (
        collect_sorted_rows(
            evaluate(view, ["total_orders", "total_returns"], group_cols)
        )
        == detail_rows
    )
    assert collect_sorted_rows(
        evaluate(
            view, ["total_orders", "total_returns"], group_cols, cube_levels(group_cols)
        )
    ) == [
        (None, None, 1, 5),
        (None, "Manual", 1, 5),
        ("Fiji", None, 0, 3),
        detail_rows[0],
        ("Norway", None, 1, 2),
        detail_rows[1],
    ]


def test_missing_gender_is_distinct_from_unknown_customer(star):
    assert collect_sorted_rows(evaluate(star, ["line_count"], by=["gender"])) == [
        ("Not given", 4),
        ("Unknown", 1),
    ]


@pytest.mark.parametrize(
    "slicer", [{"year_month": [202404]}, {"calendar_date": [DATE_AFTER_CHANGES]}]
)
def test_date_slicer_does_not_truncate_lookback_window(star, slicer):
    view = star.for_role("Europe").sliced(**slicer)
    measures = ["revenue", "ytd_revenue", "ytd_orders", "ytd_returns"]
    assert collect_sorted_rows(
        evaluate(view, measures, by=["continent", "month_name"])
    ) == [("Europe", "April", 202404, 20, 60, 2, 2)]


def test_empty_input_yields_zero_totals_and_null_ratios(star):
    totals_df = evaluate(
        star.for_role("Nobody"),
        ["revenue", "total_orders", "unique_customers", "return_rate"],
    )
    assert collect_sorted_rows(totals_df) == [(Decimal(0), 0, 0, None)]


def test_unknown_measure_or_attribute_raises_error_listing_valid_names(star):
    with pytest.raises(ValueError, match="total_orders"):
        evaluate(star, ["orders"])
    with pytest.raises(ValueError, match="continent"):
        star.sliced(planet=["Earth"])


@pytest.mark.parametrize("hot_share", [0, 0.5], ids=["even", "one huge order"])
def test_distinct_counts_are_exact_at_every_cube_level(spark, tmp_path, hot_share):
    rng = random.Random(7)
    lines = [
        sale(
            "huge" if rng.random() < hot_share else f"order {rng.randrange(150)}",
            order_line_item=line,
            order_date=date(rng.choice([2023, 2024]), 6, 1),
            territory_key=rng.choice([1, 2, 3, 404]),
            product_key=rng.randrange(3),
            customer_key=rng.randrange(90),
        )
        for line in range(500)
    ]
    group_cols = ["calendar_year", "continent", "product_key"]
    continents = {row["territory_key"]: row["continent"] for row in TERRITORIES}
    groups = defaultdict(list)
    for line in lines:
        values = (
            line["order_date"].year,
            continents.get(line["territory_key"], "Unknown"),
            line["product_key"],
        )
        for level in cube_levels(group_cols):
            groups[
                tuple(
                    value if name in level else None
                    for name, value in zip(group_cols, values)
                )
            ].append(line)

    star = Star.over_inputs(
        spark, write_inputs(tmp_path, staged_sales=lines, territories=TERRITORIES)
    )
    assert star.facts.orders_together == (hot_share == 0)
    totals_df = evaluate(
        star,
        ["line_count", "total_orders", "unique_customers"],
        group_cols,
        cube_levels(group_cols),
    )
    assert {row[:3]: row[3:] for row in collect_sorted_rows(totals_df)} == {
        group: (
            len(group_lines),
            len({line["order_number"] for line in group_lines}),
            len({line["customer_key"] for line in group_lines}),
        )
        for group, group_lines in groups.items()
    }
