"""Check estimates against exact counts, and fitted models against held-out data or known results."""

import random
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from keelstar import plain_sql
from keelstar.analytics import queries
from tests.builders import customer, product, sale, territory, write_inputs
from tests.comparison import collect_sorted_rows, run_sql


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(3, exact * 0.05)


def query_latest_lines(select_sql, data_dir):
    """Run SQL against a ``lines`` CTE holding the latest version of each order line and return the rows."""
    table = run_sql(
        f"WITH lines AS ({plain_sql.statement('sales_lines')}) {select_sql}", data_dir
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def test_approx_distinct_counts_are_within_tolerance_and_deterministic(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    exact = query_latest_lines(
        """SELECT year(order_date) AS y, coalesce(country, 'Unknown') AS c, count(*), count(DISTINCT order_number),
                  count(DISTINCT customer_key)
           FROM lines LEFT JOIN territories USING (territory_key) GROUP BY CUBE (y, c) ORDER BY ALL NULLS FIRST""",
        data_dir,
    )
    estimated = collect_sorted_rows(queries.approx_distinct_kpis(spark, str(data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        is_close(actual[i], expected[i])
        for actual, expected in zip(estimated, exact)
        for i in (3, 4)
    )
    assert (
        collect_sorted_rows(queries.approx_distinct_kpis(spark, str(data_dir)))
        == estimated
    )


def test_income_cut_points_split_current_customers_into_thirds(spark, tmp_path):
    incomes = random.Random(9).choices(range(-1000, 200_000), k=3000)
    extracts = [customer(key, annual_income=0) for key in range(3000)]
    extracts += [
        customer(key, 2, annual_income=income) for key, income in enumerate(incomes)
    ]
    cut_points = collect_sorted_rows(
        queries.approx_income_cut_points(
            spark, write_inputs(tmp_path, customer_extracts=extracts)
        )
    )
    assert [row[:2] for row in cut_points] == [(33, 3000), (66, 3000)]
    for percentile, _, cut_point in cut_points:
        assert cut_point in incomes
        assert sum(income < cut_point for income in incomes) <= 30 * (percentile + 1)
        assert sum(income <= cut_point for income in incomes) >= 30 * (percentile - 1)


def test_income_cut_points_are_empty_without_customers(spark, tmp_path):
    assert (
        queries.approx_income_cut_points(spark, write_inputs(tmp_path)).collect() == []
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_prior_year_mean_on_held_out_year(spark, data_root, scale):
    counts = query_latest_lines(
        """SELECT territory_key, year(order_date), month(order_date), count(DISTINCT order_number)
           FROM lines GROUP BY ALL""",
        data_root / scale,
    )
    orders = defaultdict(
        int,
        {
            (territory_key, year * 100 + month): count
            for territory_key, year, month, count in counts
        },
    )
    forecast = collect_sorted_rows(
        queries.territory_order_forecast(spark, str(data_root / scale))
    )
    forecast_error = baseline_error = 0
    for territory_key, year_month, actual, predicted in forecast:
        assert actual == orders[territory_key, year_month]
        assert 0 <= predicted < float("inf")
        forecast_error += abs(actual - predicted)
        baseline_error += abs(
            actual
            - sum(orders[territory_key, 202401 + offset] for offset in range(12)) / 12
        )
    assert forecast_error < baseline_error


def test_forecast_has_no_data_leakage_from_forecast_year(spark, tmp_path):
    past_sales = [
        sale(f"{month}-{n}", order_date=date(2024, month, 5))
        for month in range(3, 13)
        for n in range(month)
    ]
    future_sales = [
        sale(f"new-{n}", order_date=date(2025, 2, 1), territory_key=1 + n % 2)
        for n in range(40)
    ]
    predictions = []
    for name, lines in (("past", past_sales), ("all", past_sales + future_sales)):
        data_dir = write_inputs(
            tmp_path / name,
            staged_sales=lines,
            territories=[territory(1), territory(2)],
        )
        forecast_df = queries.territory_order_forecast(spark, data_dir)
        predictions.append(
            collect_sorted_rows(
                forecast_df, "territory_key", "year_month", "predicted_orders"
            )
        )
    assert len(predictions[0]) == 24
    assert predictions[0] == predictions[1]


def test_price_response_fit_recovers_known_elasticity(spark, tmp_path):
    prices = {1: 1, 2: 2, 3: 4}
    extracts = [
        product(key, f"{price}.00", loaded_at=datetime(2024, month, 1, 23))
        for key in (1, 2)
        for month, price in prices.items()
    ]
    lines = [
        sale(
            f"{key}-{month}",
            order_date=date(2024, month, 9),
            product_key=key,
            order_quantity=key * 16 // price**2,
        )
        for key in (1, 2, 3)
        for month, price in prices.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        staged_sales=lines,
        product_extracts=[*extracts, product(3, product_subcategory_key=404)],
        product_subcategories=[(1, "Kayaks", 1)],
        product_categories=[(1, "Boats")],
    )
    fits = collect_sorted_rows(queries.price_response_fit(spark, data_dir))
    assert fits == [("Boats", 6, 2, pytest.approx(-2)), ("Unknown", 1, 1, None)]


def test_value_segments_are_converged_ordered_and_deterministic(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = collect_sorted_rows(queries.customer_value_segments(spark, str(data_dir)))
    assert [row[:4] for row in rows] == query_latest_lines(
        f"""SELECT customer_key, max(max(order_date)) OVER () - max(order_date), count(DISTINCT order_number),
                   coalesce(sum(order_quantity * product_price), 0)
            FROM lines LEFT JOIN ({plain_sql.statement('current_products')}) USING (product_key)
            WHERE year(order_date) BETWEEN 2020 AND 2026 GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    table = np.array(rows, dtype=float)
    log_rfm = np.log1p(table[:, 1:4].clip(0))
    labels = table[:, 4]
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    nearest_segments = 1 + np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_segments == labels).mean() >= 0.98
    assert (
        np.diff([table[labels == segment, 3].mean() for segment in (1, 2, 3, 4)]) < 0
    ).all()
    assert (
        collect_sorted_rows(queries.customer_value_segments(spark, str(data_dir)))
        == rows
    )


@pytest.mark.parametrize(
    ("quantities", "segments"),
    [
        ([], []),
        ([2, 2], [1, 1]),
        ([1, 5, 5, -3], [2, 1, 1, 3]),
        ([1, 1, 1, 2, 3, 9000], [4, 4, 4, 3, 2, 1]),
    ],
    ids=str,
)
def test_segment_count_drops_only_with_too_few_distinct_feature_vectors(
    spark, tmp_path, quantities, segments
):
    lines = [
        sale(str(key), customer_key=key, order_quantity=quantity)
        for key, quantity in enumerate(quantities)
    ]
    data_dir = write_inputs(tmp_path, staged_sales=lines, product_extracts=[product(1)])
    actual = collect_sorted_rows(
        queries.customer_value_segments(spark, data_dir), "customer_key", "segment"
    )
    assert actual == list(enumerate(segments))


def test_segmentation_raises_when_fit_does_not_converge(spark, data_root, monkeypatch):
    monkeypatch.setattr("keelstar.analytics.segments.FIRST_ITERATIONS", 1)
    monkeypatch.setattr("keelstar.analytics.segments.ATTEMPTS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        queries.customer_value_segments(spark, str(data_root / "sf0.01"))
