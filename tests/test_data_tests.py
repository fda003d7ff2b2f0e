"""Verify that the data quality tests fail on invalid data as well as pass on valid data."""

import pytest
from keelstar.quality.data_tests import (
    Parent,
    Unique,
    max_length,
    not_null,
    find_failing_values,
    relationship,
    run_tests,
    unique,
)
from keelstar.quality.suites import MART_TESTS
from tests.builders import make_df, product, sales_return, sale, territory, write_inputs
from tests.comparison import collect_sorted_rows

TESTS = [
    unique("lines", "code"),
    unique("lines", "code", "part"),
    Unique("one_current", "owners", ("owner",), where="is_current"),
    not_null("lines", "owner"),
    not_null("lines", "part"),
    max_length("lines", "code", 1),
    relationship("lines", "owner", Parent("owners", "owner", where="is_current")),
]


@pytest.fixture
def read(spark):
    lines = [
        ("a", "bc", 1),
        ("ab", "c", 2),
        ("a", "x", 2),
        ("a", "x", 9),
        (None, "y", None),
        (None, "y", 1),
    ]
    return {
        "lines": make_df(
            spark, {"code": "string", "part": "string", "owner": "int"}, lines
        ),
        "owners": make_df(
            spark,
            {"owner": "int", "is_current": "boolean"},
            [(1, False), (1, True), (2, False)],
        ),
    }.get


def test_reports_all_results_when_some_tests_fail(read):
    assert collect_sorted_rows(run_tests(TESTS, read)) == [
        ("max_length:lines.code", 1, 1, False),
        ("not_null:lines.owner", 1, 1, False),
        ("not_null:lines.part", 0, 0, True),
        ("one_current", 0, 0, True),
        ("relationships:lines.owner", 3, 2, False),
        ("unique:lines.code", 1, 1, False),
        ("unique:lines.code+part", 1, 1, False),
    ]


def test_lists_failing_values_with_row_counts(read):
    assert collect_sorted_rows(
        find_failing_values(TESTS, read), "test_name", "value", "row_count"
    ) == [
        ("max_length:lines.code", "ab", 1),
        ("not_null:lines.owner", None, 1),
        ("relationships:lines.owner", "2", 2),
        ("relationships:lines.owner", "9", 1),
        ("unique:lines.code", "a", 3),
        ("unique:lines.code+part", "a, x", 2),
    ]


def test_nightly_suite_has_28_tests():
    assert len({test.name for test in MART_TESTS}) == 28
