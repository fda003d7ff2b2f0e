"""Test JDBC publishing against an in-process database."""

import pytest
from py4j.protocol import Py4JJavaError
from keelstar.models.facts import SALES
from keelstar.sources.database import Database
from tests.builders import make_df, sale
from tests.comparison import collect_sorted_rows

COLUMNS = {"key": "BIGINT NOT NULL", "amount": "BIGINT NOT NULL"}


@pytest.fixture
def database(spark):
    return Database.in_process(spark)


@pytest.fixture
def send(spark, database):
    database.create_table("amounts", COLUMNS, "key")
    return lambda *rows: database.replace_by_key(
        "amounts", COLUMNS, "key", make_df(spark, COLUMNS, rows)
    )


def test_upsert_replaces_rows_by_key_despite_duplicate_writes(database, send):
    send((1, 10), (2**62, 20))
    send((1, 11), (1, 11), (3, 30))
    assert collect_sorted_rows(database.read("amounts", split_by="amount")) == [
        (1, 11),
        (3, 30),
        (2**62, 20),
    ]


def test_failed_insert_rolls_back_delete(database, send):
    send((1, 10))
    with pytest.raises(Py4JJavaError):
        send((1, 11), (1, 12))
    assert collect_sorted_rows(database.read("amounts")) == [(1, 10)]
