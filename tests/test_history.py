"""Tests for persisted SCD Type 2 dimension history."""

from decimal import Decimal

import pytest

from keelstar import tables
from keelstar.models.dimensions import PRODUCT
from keelstar.quality.keys import find_interval_violations
from tests.builders import make_df, load_time, product
from tests.comparison import collect_sorted_rows

HISTORY = tables.history(PRODUCT.target)
EXTRACTS = [
    [product(1, "10.00", 1), product(2, "5.00", 1), product(3, "7.00", 1)],
    [product(1, "12.00", 2), product(1, "13.00", 2), product(2, "5.00", 2)],
    [
        product(1, "10.00", 3),
        product(2, "5.00", 3, product_name="Renamed"),
        product(4, "1.00", 3),
    ],
]
VERSIONS = [
    (1, 1, Decimal(10), load_time(1), load_time(2)),
    (1, 2, Decimal(12), load_time(2), load_time(3)),
    (1, 3, Decimal(10), load_time(3), None),
    (2, 1, Decimal(5), load_time(1), None),
    (3, 1, Decimal(7), load_time(1), None),
    (4, 1, Decimal(1), load_time(3), None),
]


def extracts(spark, *indices):
    return make_df(
        spark, tables.PRODUCTS, [row for index in indices for row in EXTRACTS[index]]
    )


def test_detects_interval_violations_in_arbitrary_history(spark):
    t1, t2, t3 = map(load_time, (1, 2, 3))
    intervals_by_key = {
        "sound": [(t1, t2), (t2, None)],
        "gap": [(t1, t2), (t3, None)],
        "overlap": [(t1, t3), (t2, None)],
        "same day": [(t1, t1), (t1, None)],
        "twice open": [(t1, None), (t2, None)],
        "vanished": [(t1, t2)],
    }
    schema = {
        "key": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    }
    history_df = make_df(
        spark,
        schema,
        [
            (key, *interval)
            for key, intervals in intervals_by_key.items()
            for interval in intervals
        ],
    )
    assert collect_sorted_rows(find_interval_violations(history_df, "key")) == [
        ("gap", 2, 1, 1, 0, 0),
        ("overlap", 2, 1, 0, 1, 0),
        ("same day", 2, 1, 0, 0, 1),
        ("twice open", 2, 2, 0, 1, 0),
        ("vanished", 1, 0, 0, 0, 0),
    ]
