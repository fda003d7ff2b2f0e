"""Test reports on small datasets against hand-calculated results. Products cost 4 and sell for 10 unless stated."""

from datetime import date
from decimal import Decimal

import pytest

from keelstar.catalog import QUERIES
from tests.builders import (
    customer,
    product,
    sales_return,
    sale,
    territory,
    write_inputs,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *args, **tables):
        return QUERIES[name](
            spark,
            write_inputs(tmp_path, **{"product_extracts": [product(1)]} | tables),
            *args,
        )

    return run_report


def sale_in_month(order_number, year_month, quantity=1, **overrides):
    return sale(
        order_number,
        order_date=date(year_month // 100, year_month % 100, 15),
        order_quantity=quantity,
        **overrides,
    )


def test_mom_change_includes_empty_months_and_ignores_earlier_years(report):
    sales = [
        sale_in_month("early", 201912, 9),
        sale_in_month("A", 202001, 2),
        sale_in_month("B", 202003),
        sale_in_month("C", 202003, 2),
    ]
    monthly_df = report("monthly_trend_mom", staged_sales=sales)
    rows = collect_sorted_rows(
        monthly_df,
        "year_month",
        "month_year",
        "revenue",
        "revenue_change",
        "profit_change",
        "orders_change",
    )
    assert len(rows) == 84
    assert rows[:4] == [
        (202001, "Jan 2020", 20, 20, 12, 1),
        (202002, "Feb 2020", 0, -20, -12, -1),
        (202003, "Mar 2020", 30, 30, 18, 2),
        (202004, "Apr 2020", 0, -30, -18, -2),
    ]


def test_ytd_counts_distinct_orders_and_resets_each_year(report):
    sales = [
        sale_in_month("A", 202301, 2),
        sale_in_month("A", 202303),
        sale_in_month("A", 202401, 3),
    ]
    monthly_df = report("monthly_yoy_ytd", staged_sales=sales).where(
        "year_month IN (202303, 202312, 202401, 202403)"
    )
    assert collect_sorted_rows(
        monthly_df,
        "year_month",
        "prior_year_revenue",
        "revenue_growth",
        "ytd_revenue",
        "ytd_orders",
    ) == [
        (202303, 0, None, 30, 1),
        (202312, 0, None, 30, 1),
        (202401, 20, 0.5, 30, 1),
        (202403, 10, -1.0, 30, 1),
    ]


def test_top_products_breaks_ties_by_key_and_excludes_unknown_or_unsold_products(
    report,
):
    sales = [sale(f"O{key}", product_key=key) for key in range(1, 13)] + [
        sale("more", product_key=12)
    ]
    sales += [sale(f"U{i}", product_key=404) for i in range(5)]
    returns = [sales_return(1, product_key=11), sales_return(9, product_key=13)]
    products = list(map(product, range(1, 14)))
    result_df = report(
        "top_products",
        staged_sales=sales,
        staged_returns=returns,
        product_extracts=products,
    )
    ranked_rows = collect_sorted_rows(result_df, "ranking", "place", "product_key")
    assert [key for _, _, key in ranked_rows] == [
        12,
        *range(1, 10),
        11,
        *range(1, 10),
        12,
        *range(1, 10),
    ]


def test_top_customers_breaks_ties_at_cutoff_by_lowest_key(report):
    sales = [sale(f"O{key}", customer_key=key) for key in range(102)]
    sales += [
        sale("more", customer_key=101),
        sale("unknown", customer_key=404, order_quantity=9),
    ]
    result_df = report(
        "top_customers",
        staged_sales=sales,
        customer_extracts=list(map(customer, range(102))),
    )
    assert collect_sorted_rows(result_df, "place", "customer_key", "revenue") == [
        (1, 101, 20),
        *((key + 2, key, 10) for key in range(99)),
    ]


def test_high_return_products_excludes_rate_equal_to_threshold(report):
    sales = [
        sale(f"{key}-{i}", product_key=key)
        for key, order_count in ((1, 30), (2, 29))
        for i in range(order_count)
    ]
    returns = [sales_return(3, product_key=key) for key in (1, 2, 3)] + [
        sales_return(0, product_key=4)
    ]
    result_df = report(
        "high_return_products", staged_sales=sales, staged_returns=returns
    )
    assert collect_sorted_rows(result_df, "product_key", "return_rate") == [
        (2, 3 / 29),
        (3, None),
    ]


def test_revenue_target_is_not_rounded_before_comparison(report):
    sales = [sale_in_month("A", 202401), sale_in_month("B", 202402)]
    sales += [
        sale_in_month("C", 202611, 10, product_key=2),
        sale_in_month("D", 202612, 11, product_key=2),
    ]
    result_df = report(
        "product_vs_target",
        staged_sales=sales,
        product_extracts=[product(1, "0.04"), product(2)],
    )
    assert collect_sorted_rows(
        result_df,
        "product_key",
        "year_month",
        "revenue",
        "revenue_target",
        "revenue_met",
    ) == [
        (1, 202401, Decimal("0.04"), 0, True),
        (1, 202402, Decimal("0.04"), Decimal("0.044"), False),
        (1, 202403, 0, Decimal("0.044"), False),
        (2, 202611, 100, 0, True),
        (2, 202612, 110, 110, True),
    ]


@pytest.mark.parametrize(
    ("named", "expected"), [(None, (2, 1, 70, 0)), (1, (1, 1, 30, 2))]
)
def test_drillthrough_applies_corrections_that_move_order_lines_between_products(
    report, named, expected
):
    sales = [
        sale("out", order_quantity=9),
        sale("out", 2, product_key=2, order_quantity=7),
    ]
    sales += [sale("in", product_key=2), sale("in", 2, order_quantity=3)]
    tables = {
        "staged_sales": sales,
        "staged_returns": [sales_return(2)],
        "product_extracts": [product(1), product(2)],
    }
    rows = collect_sorted_rows(
        report("product_drillthrough", named, **tables),
        "product_key",
        "total_orders",
        "revenue",
        "total_returns",
    )
    assert rows == [(expected[0], 0, 0, 0)] * 83 + [expected]


def test_price_adjustment_changes_repriced_profit_more_than_adjusted_profit(report):
    result_df = report(
        "price_what_if",
        staged_sales=[sale("A", order_quantity=5), sale("unknown", product_key=404)],
    )
    assert collect_sorted_rows(result_df) == [
        (1, -20, 30, 24, 20),
        (1, -10, 30, 27, 25),
        (1, 0, 30, 30, 30),
        (1, 10, 30, 33, 35),
        (1, 20, 30, 36, 40),
    ]


def test_territory_growth_rank_breaks_ties_by_key_and_is_null_for_zero_baseline(report):
    quantities_by_territory = {1: (3, 6), 2: (1, 2), 3: (0, 9), 4: (2, 1)}
    sales = [
        sale_in_month(f"O{key}", year_month, quantity, territory_key=key)
        for key, yearly_quantities in quantities_by_territory.items()
        for year_month, quantity in zip((202306, 202406), yearly_quantities)
    ]
    result_df = report(
        "territory_growth",
        staged_sales=sales,
        territories=list(map(territory, quantities_by_territory)),
    )
    ranked_rows = collect_sorted_rows(
        result_df.where("calendar_year = 2024"),
        "territory_key",
        "growth",
        "growth_rank",
    )
    assert ranked_rows == [(1, 1.0, 1), (2, 1.0, 2), (3, None, None), (4, -0.5, 3)]


def test_returned_value_uses_latest_load_and_excludes_unknown_products_from_amounts(
    report,
):
    returns = [
        sales_return(9),
        sales_return(1, 2),
        sales_return(2, 2),
        sales_return(1, territory_key=404),
        sales_return(5, product_key=404),
    ]
    result_df = report(
        "returned_value", staged_returns=returns, territories=[territory(1)]
    )
    assert collect_sorted_rows(result_df) == [
        ("Norway", "Unknown", 8, 30, 18, 0.75),
        ("Unknown", "Unknown", 1, 10, 6, 0.25),
    ]


def test_as_of_price_is_effective_from_load_date_and_first_price_is_backdated(report):
    sales = [
        sale("before"),
        sale("eve", order_date=date(2024, 3, 4)),
        sale("day", order_date=date(2024, 3, 5)),
    ]
    result_df = report(
        "revenue_current_vs_as_of",
        staged_sales=sales,
        product_extracts=[product(1), product(1, "20.00", 5)],
    )
    assert collect_sorted_rows(result_df) == [
        (202402, 20, 10, 16, 6, 1),
        (202403, 40, 30, 32, 22, 1),
    ]


def test_period_measures_fill_missing_months_and_count_distinct_orders_at_each_rollup_level(
    report,
):
    sales = [
        sale_in_month("A", 202301, 2),
        sale_in_month("A", 202303, territory_key=2),
        sale_in_month("B", 202303),
        sale_in_month("B", 202403, 5),
    ]
    tables = {
        "staged_sales": sales,
        "territories": [territory(1), territory(2, "Fiji")],
    }
    monthly_df = report("period_measures_by_attribute", ["country"], **tables)
    columns = (
        "orders_change",
        "prior_year_revenue",
        "ytd_revenue",
        "ytd_orders",
        "adjusted_profit",
    )
    assert monthly_df.count() == 3 * 84
    assert collect_sorted_rows(
        monthly_df.where("year_month IN (202302, 202303, 202403)"),
        "country",
        "year_month",
        *columns,
    ) == [
        (None, 202302, -1, 0, 20, 1, 0),
        (None, 202303, 2, 0, 40, 2, Decimal("13.2")),
        (None, 202403, 1, 20, 50, 1, 33),
        ("Fiji", 202302, 0, 0, 0, 0, 0),
        ("Fiji", 202303, 1, 0, 10, 1, Decimal("6.6")),
        ("Fiji", 202403, 0, 10, 0, 0, 0),
        ("Norway", 202302, -1, 0, 20, 1, 0),
        ("Norway", 202303, 1, 0, 30, 2, Decimal("6.6")),
        ("Norway", 202403, 1, 10, 50, 1, 33),
    ]


def test_product_page_uses_order_date_prices_and_given_adjustment(report):
    sales = [
        sale_in_month("A", 202402),
        sale_in_month("B", 202403),
        sale_in_month("other", 202403, product_key=2),
    ]
    products = [product(1), product(1, "20.00", 5, product_name="Renamed"), product(2)]
    page_df = report(
        "product_page_what_if",
        1,
        Decimal("-0.125"),
        staged_sales=sales,
        product_extracts=products,
    )
    assert page_df.count() == 84
    columns = (
        "product_name",
        "revenue",
        "profit",
        "revenue_target",
        "adjusted_profit",
        "repriced_profit",
    )
    assert collect_sorted_rows(
        page_df.where("year_month BETWEEN 202402 AND 202404"), "year_month", *columns
    ) == [
        (202402, "Renamed", 10, 6, 0, 5.25, 4.75),
        (202403, "Renamed", 20, 16, 11, 14, 13.5),
        (202404, "Renamed", 0, 0, 22, 0, 0),
    ]


def test_approx_distinct_kpis_returns_zero_grand_total_for_empty_sales(report):
    assert collect_sorted_rows(report("approx_distinct_kpis")) == [
        (None, None, 0, 0, 0)
    ]
