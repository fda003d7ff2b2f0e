"""Check that queries expressible in SQL return the same rows and types as their reference SQL in DuckDB."""

import pytest

from keelstar import plain_sql
from keelstar.catalog import QUERIES
from tests.comparison import assert_same_table, run_sql

EXACT_QUERIES = [name for name in QUERIES if name in plain_sql.names()]


@pytest.mark.parametrize(
    "name", ["sales_by_profile_at_order", "orders_by_income_occupation"]
)
def test_query_matches_sql_when_customer_dimension_is_too_large_to_broadcast(
    spark, data_root, without_broadcasts, name
):
    data_dir = data_root / "sf0.1"
    assert_same_table(
        QUERIES[name](spark, str(data_dir)),
        run_sql(plain_sql.statement(name), data_dir),
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
