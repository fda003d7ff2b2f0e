"""Data quality test suites for the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.functions.dates import timestamp_literal, utc_now
from keelstar.functions.text import quoted_list
from keelstar.models.star_schema import OPTIONAL_COLUMNS, STAR_COLUMNS, TEXT_LIMITS
from keelstar.operators.frames import derive, union_by_name
from keelstar.quality.data_tests import (
    DataTest,
    Parent,
    TableReader,
    Relationship,
    Rule,
    Unique,
    max_length,
    not_null,
    relationship,
    run_tests,
    unique,
)
from keelstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SALES, _RETURNS, _CUSTOMER, _PRODUCT, _TERRITORY, _CALENDAR = map(
    tables.mart,
    [
        "fact_sales",
        "fact_returns",
        "dim_customer",
        "dim_product",
        "dim_territory",
        "dim_calendar",
    ],
)
_CURRENT_CUSTOMERS = Parent(_CUSTOMER, "customer_key", where="scd_is_current")
_CURRENT_PRODUCTS = Parent(_PRODUCT, "product_key", where="scd_is_current")

_KEYS = (
    (_TERRITORY, "territory_sk"),
    (_TERRITORY, "territory_key"),
    (_CUSTOMER, "customer_sk"),
    (_PRODUCT, "product_sk"),
    (_SALES, "order_sk"),
    (_RETURNS, "return_sk"),
    (_CALENDAR, "calendar_date"),
    (_CALENDAR, "date_key"),
)
_FOREIGN_KEYS = (
    (_SALES, "territory_key", Parent(_TERRITORY, "territory_key")),
    (_SALES, "order_date", Parent(_CALENDAR, "calendar_date")),
    (_RETURNS, "territory_key", Parent(_TERRITORY, "territory_key")),
    (_RETURNS, "return_date", Parent(_CALENDAR, "calendar_date")),
)

# Run at the end of every nightly refresh.
MART_TESTS = (
    *(unique(table, column) for table, column in _KEYS),
    *(not_null(table, column) for table, column in _KEYS),
    not_null(_CUSTOMER, "customer_key"),
    not_null(_PRODUCT, "product_key"),
    *(not_null(table, column) for table, column, _ in _FOREIGN_KEYS),
    *(relationship(table, column, parent) for table, column, parent in _FOREIGN_KEYS),
    Unique(
        "no_duplicate_orders", _SALES, ("order_number", "order_line_item", "order_date")
    ),
    Relationship("sales_keys_valid", _SALES, "customer_key", _CURRENT_CUSTOMERS),
    Relationship("sales_keys_valid", _SALES, "product_key", _CURRENT_PRODUCTS),
)

_LOOKUP_KEYS = (
    (tables.CATEGORY_TABLE, "product_category_key"),
    (tables.SUBCATEGORY_TABLE, "product_subcategory_key"),
)
_COLUMNS = [
    (table, column) for table, columns in STAR_COLUMNS.items() for column in columns
]

# Database constraints that Parquet does not enforce and the nightly key and relationship tests do not cover.
CONSTRAINT_TESTS = (
    *(unique(table, column) for table, column in _LOOKUP_KEYS),
    unique(_CUSTOMER, "customer_key", "scd_version"),
    unique(_PRODUCT, "product_key", "scd_version"),
    Unique(
        "one_current_version:dim_customer",
        _CUSTOMER,
        ("customer_key",),
        where="scd_is_current",
    ),
    Unique(
        "one_current_version:dim_product",
        _PRODUCT,
        ("product_key",),
        where="scd_is_current",
    ),
    relationship(
        tables.SUBCATEGORY_TABLE, "product_category_key", Parent(*_LOOKUP_KEYS[0])
    ),
    relationship(_PRODUCT, "product_subcategory_key", Parent(*_LOOKUP_KEYS[1])),
    relationship(_RETURNS, "product_key", _CURRENT_PRODUCTS),
    *(
        not_null(table, column)
        for table, column in _COLUMNS
        if column not in OPTIONAL_COLUMNS
    ),
    *(
        max_length(table, column, TEXT_LIMITS[column])
        for table, column in _COLUMNS
        if column in TEXT_LIMITS
    ),
)

# The data dictionary's value ranges, accepted values and length limits, by target table and column.
_DATA_DICTIONARY_RULES = {
    "fact_sales": {
        "order_line_item": "order_line_item BETWEEN 1 AND 8",
        "order_quantity": "order_quantity BETWEEN 1 AND 4",
        "order_number": "length(order_number) <= 20",
    },
    "fact_returns": {"return_quantity": "return_quantity BETWEEN 1 AND 2"},
    "dim_customer": {
        "total_children": "total_children BETWEEN 0 AND 5",
        "marital_status": "marital_status IN ('M', 'S')",
        "gender": "gender IN ('M', 'F')",
        "home_owner": "home_owner IN ('Y', 'N')",
        "first_name": "length(first_name) <= 50",
        "last_name": "length(last_name) <= 50",
        "email_address": "length(email_address) <= 100",
    },
    "dim_product": {
        "product_style": "product_style IN ('U', 'M', 'W', '0')",
        "product_name": "length(product_name) <= 100",
        "product_description": "length(product_description) <= 500",
    },
}


@dataclass(frozen=True)
class SuiteReport:
    """The outcome of a test run: all ``results``, and the failure counts of the tests that ``failed``."""

    results: DataFrame
    failed: dict[str, int]

    @property
    def passed(self) -> bool:
        return not self.failed


def run_suite(
    warehouse: Warehouse, tests: Sequence[DataTest] = MART_TESTS
) -> SuiteReport:
    """Run all tests on the stored tables without stopping on failure, and append the results to the audit layer."""
    with warehouse.transaction() as tx:
        start_serial = tx.serial(tables.TEST_RESULTS)
        tx.append(
            tables.TEST_RESULTS,
            derive(run_tests(tests, tx.read), tested_at=timestamp_literal(utc_now())),
        )
    results = tx.read(tables.TEST_RESULTS, since=start_serial).select(
        "test_name", "failures", "passed"
    )
    failure_counts = dict(results.where("NOT passed").drop("passed").collect())
    log.info(
        "%d of %d data tests failed %s",
        len(failure_counts),
        len({test.name for test in tests}),
        failure_counts or "",
    )
    return SuiteReport(results, failure_counts)


def run_dictionary_checks(read_staged: TableReader) -> DataFrame:
    """Count the raw rows and distinct values that violate each data dictionary rule.

    ``read_staged`` returns the staged rows to check for a target table.
    """
    tests = [
        Rule(column, target, column, rule)
        for target, rules in _DATA_DICTIONARY_RULES.items()
        for column, rule in rules.items()
    ]
    row_counts = union_by_name(
        derive(
            read_staged(target).selectExpr("count(*) AS checked_rows"),
            test_name=f"explode(array({quoted_list(rules)}))",
        )
        for target, rules in _DATA_DICTIONARY_RULES.items()
    )
    return row_counts.join(run_tests(tests, read_staged), "test_name").selectExpr(
        "test_name AS column_name",
        "checked_rows",
        "failures AS failed_rows",
        "failed_values",
    )
