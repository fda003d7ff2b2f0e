"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest
from keelstar.catalog import REPORTS
from keelstar.models.facts import SALES
from keelstar.reports.measures import evaluate
from keelstar.reports.star import Star
from keelstar.sources.exports import inspect_headers
from keelstar.sources.inputs import Inputs
from tests.builders import make_df, sale


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def star(spark, data_root):
    return Star.over_inputs(spark, str(data_root / "sf0.01"))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(star, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        plan_of(REPORTS[name](star)),
    )


@pytest.mark.parametrize(
    "name",
    ["executive_kpis", "kpi_slicer_totals", "monthly_trend_mom", "sales_by_geography"],
)
def test_order_lines_are_shuffled_once(star, plan_of, name):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*order_number",
                plan_of(REPORTS[name](star)),
            )
        )
        == 1
    )


def test_scan_uses_calendar_filter_pushdown_and_column_pruning(star, capsys):
    evaluate(star.within(star.calendar), ["units"]).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(order_date,2020-01-01)" in plan
    assert "stock_date" not in plan
    assert "product_extracts" not in plan


def test_large_dimension_is_salted_and_joined_before_order_shuffle(
    spark, data_root, plan_of, without_broadcasts
):
    star = Star.over_inputs(spark, str(data_root / "sf0.1")).with_customers_as_ordered()
    plan = plan_of(evaluate(star, ["total_orders"], by=["occupation"]))
    (order_exchange,) = re.finditer(r"Exchange hashpartitioning\(.*order_number", plan)
    assert re.search(r"Join \[customer_key\S+ _salt", plan[order_exchange.end() :])


def test_inspect_headers_pushes_down_file_filter_and_avoids_sort(
    spark, data_root, capsys
):
    exports = (
        Inputs(spark, str(data_root / "sf0.01")).exports().for_tables("dim_territory")
    )
    inspect_headers(exports).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = re.findall(r"export_lines.parquet]\nPushedFilters: (.*)", plan)
    assert pushed_filters and all(
        "In(file_id" in scan_filters for scan_filters in pushed_filters
    )
    assert "Sort" not in plan


def test_product_slicer_is_applied_before_order_shuffle(star, plan_of):
    plan = plan_of(evaluate(star.sliced(product_key=[1]), ["units"]))
    assert (
        plan.index("Exchange hashpartitioning(order_number")
        < plan.index("LeftSemi")
        < plan.index("Scan parquet")
    )
