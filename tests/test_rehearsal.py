from collections import Counter
from datetime import date

import pytest

from keelstar.rehearsal.drill import dry_run_load
from keelstar.rehearsal.files import TRIAL_CASES, generate_trial_exports
from keelstar.rehearsal.orders import generate_trial_orders
from keelstar.reports.star import Star
from keelstar.sources.exports import STRICT, LoadPolicy
from tests.builders import customer, load_time, product, territory, write_inputs
from tests.comparison import collect_sorted_rows

DAY = date(2024, 3, 1)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    data_dir = write_inputs(
        tmp_path_factory.mktemp("inputs"),
        customer_extracts=[customer(-5), customer(2**40), customer(2**40, load=2)],
        product_extracts=[product(3), product(70), product(900)],
        territories=[territory(8)],
    )
    return Star.over_inputs(spark, data_dir)


@pytest.fixture(scope="module")
def outcomes(star):
    exports = generate_trial_exports(star, load_time(1), order_count=40)

    def run_with_policy(policy):
        results = (
            dry_run_load(exports, star.products(), policy).orderBy("file_id").collect()
        )
        return {
            case.name: result for case, result in zip(TRIAL_CASES, results, strict=True)
        }

    return run_with_policy


def test_trial_orders_use_existing_keys_and_expected_distributions(star):
    lines = generate_trial_orders(star, DAY, order_count=5000).collect()
    assert {(line.customer_key, line.territory_key) for line in lines} == {
        (-5, 8),
        (2**40, 8),
    }
    assert {line.product_key for line in lines} == {3, 70, 900}
    assert {(line.order_date - line.stock_date).days for line in lines} == set(
        range(14, 90)
    )
    assert (
        len({(line.order_number, line.customer_key, line.stock_date) for line in lines})
        == 5000
    )
    order_size_counts = Counter(Counter(line.order_number for line in lines).values())
    assert [order_size_counts[size] / 5000 for size in (1, 2, 3)] == pytest.approx(
        [0.5, 0.35, 0.15], abs=0.02
    )
    quantity_counts = Counter(line.order_quantity for line in lines)
    assert [
        quantity_counts[quantity] / len(lines) for quantity in (1, 2, 3)
    ] == pytest.approx([0.6, 0.3, 0.1], abs=0.02)


def test_trial_orders_are_deterministic_per_seed(star):
    baseline_rows, same_seed_rows, other_seed_rows = (
        collect_sorted_rows(generate_trial_orders(star, DAY, 20, seed))
        for seed in (1, 1, 2)
    )
    assert baseline_rows == same_seed_rows != other_seed_rows


def test_strict_load_is_all_or_nothing_per_file(outcomes):
    results = outcomes(STRICT)
    line_count = results["clean"].data_lines
    assert {
        name: (result.verdict, result.staged_rows, result.fact_rows)
        for name, result in results.items()
    } == {
        "clean": ("valid", line_count, 0),
        "sent_again": ("valid", line_count, line_count),
        "null_key": ("bad_lines", 0, 0),
        "unknown_key": ("valid", line_count, line_count),
        "wrong_type": ("bad_lines", 0, 0),
        "extra_column": ("bad_header", 0, 0),
        "bad_second_half": ("bad_lines", 0, 0),
        "late_orders": ("valid", line_count, line_count),
        "repeated_lines": ("valid", 2 * line_count, line_count),
    }
    assert [name for name, result in results.items() if result.orphan_rows] == [
        "unknown_key"
    ]


def test_lenient_load_stages_all_valid_lines(outcomes):
    for result in outcomes(
        LoadPolicy(strip_extra_columns=True, skip_bad_lines=True)
    ).values():
        assert result.load_status == "success"
        assert result.staged_rows == result.data_lines - result.bad_lines > 0
