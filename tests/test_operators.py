"""Test the generic operators against brute-force Python implementations on uniform and skewed data."""

import random
from collections import Counter
from datetime import date
from itertools import groupby

import pytest

from keelstar.operators.change_log import build_change_log_versions
from keelstar.operators.dedup import latest_per_key
from keelstar.operators.distinct import mark_first_rows
from keelstar.operators.history import (
    overwrite_attributes,
    versions,
    build_versions_with_deletions,
)
from keelstar.operators.joins import lookup_join, valid_on
from keelstar.operators.periods import with_prior_period
from keelstar.operators.sizing import choose_join_strategy, write_task_count
from keelstar.operators.skew import has_hot_key
from keelstar.reports.measures import cube_levels
from keelstar.runtime import session_setting
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

EXTRACT_SCHEMA = {"key": "int", "price": "int", "name": "string", "loaded_at": "int"}
parametrize_skew = pytest.mark.parametrize("hot_share", [0, 0.5], ids=["even", "hot"])


def nulls_first(row):
    return [(value is not None, value) for value in row]


def random_keys(row_count, key_count, hot_share):
    rng = random.Random(1)
    return [
        0 if rng.random() < hot_share else rng.randrange(key_count)
        for _ in range(row_count)
    ]


def random_extracts(hot_share):
    rng = random.Random(2)
    keys = random_keys(500, 60, hot_share)
    return [
        (key, rng.choice([None, 1, 1, 2]), rng.choice("ab"), rng.randrange(8))
        for key in keys
    ]


def build_timelines(extracts):
    """Return {key: {load: (price, name)}}, keeping the smallest row (nulls first) per key and load."""
    timelines = {}
    for key, price, name, load in sorted(extracts, key=nulls_first):
        timelines.setdefault(key, {}).setdefault(load, (price, name))
    return {key: dict(sorted(loads.items())) for key, loads in timelines.items()}


def test_has_hot_key_distinguishes_skewed_from_uniform_keys(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS often_null")
    assert not has_hot_key(df, ["id"])
    assert has_hot_key(df, ["often_null"])
    assert not has_hot_key(df.where("false"), ["id"])


def test_latest_per_key_breaks_ties_in_ascending_order_with_nulls_first(spark):
    rows = [
        (1, 0, "old", 1),
        (1, 5, "b", 2),
        (1, 5, "a", 2),
        (2, 1, "a", 1),
        (2, None, "z", 1),
        (2, None, "z", 1),
    ]
    assert collect_sorted_rows(
        latest_per_key(make_df(spark, EXTRACT_SCHEMA, rows), ["key"])
    ) == [(1, 5, "a", 2), (2, None, "z", 1)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("strategy", ["broadcast", "shuffle_hash", "merge"])
def test_lookup_join_matches_plain_join(spark, how, strategy):
    fact_df = make_df(
        spark,
        {"id": "int", "key": "int"},
        enumerate([None, *random_keys(300, 20, 0.5)]),
    )
    dim_df = make_df(
        spark,
        {"key": "int", "name": "string"},
        [(0, "second"), *((key, "first") for key in range(15))],
    )
    joined_df = lookup_join(fact_df, dim_df, ["key"], how, strategy=strategy)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how), *joined_df.columns
    )


def test_salted_lookup_join_distributes_hot_key_across_partitions(
    spark, without_broadcasts
):
    fact_df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    dim_df = spark.range(100_000).selectExpr("id AS key", "string(id) AS name")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        joined_rows = (
            lookup_join(fact_df, dim_df, ["key"])
            .selectExpr("spark_partition_id() AS task", "name")
            .collect()
        )
    assert len(joined_rows) == 40_000
    assert max(Counter(row.task for row in joined_rows).values()) < 40_000 / 3


def test_join_strategy_depends_on_measured_size(spark):
    df = spark.range(10_000_000)
    assert choose_join_strategy(df.where("id < 1000")) == "broadcast"
    assert choose_join_strategy(df) == "shuffle_hash"
    assert choose_join_strategy(df.selectExpr("repeat('x', 100) AS text")) == "merge"


def test_write_task_count_scales_with_data_size_up_to_limit(spark):
    assert write_task_count(spark, size=0, folders=0) == 1
    assert write_task_count(spark, size=2**40, folders=84) == 2**40 // 2**27
    assert write_task_count(spark, size=2**50, folders=84) == write_task_count(
        spark, size=2**47, folders=84
    )


def test_as_of_join_matches_exactly_one_version(spark):
    start_date = date(2024, 1, 10)
    change_date = date(2024, 1, 20)
    schema = {
        "key": "int",
        "scd_version": "int",
        "scd_start_date": "date",
        "scd_end_date": "date",
    }
    history_df = make_df(
        spark,
        schema,
        [
            (1, 1, start_date, change_date),
            (1, 2, change_date, change_date),
            (1, 3, change_date, None),
        ],
    )
    days = [
        date(2019, 1, 1),
        start_date,
        date(2024, 1, 19),
        change_date,
        date(2030, 1, 1),
    ]
    fact_df = make_df(
        spark,
        {"key": "int", "day": "date"},
        [*((1, day) for day in days), (2, start_date)],
    )
    joined_df = lookup_join(fact_df, history_df, ["key"], matching=valid_on("day"))
    assert [
        row[2] for row in collect_sorted_rows(joined_df, "key", "day", "scd_version")
    ] == [1, 1, 1, 3, 3, None]


def test_mark_first_rows_flags_one_row_per_key_and_group_at_every_cube_level(spark):
    rng = random.Random(3)
    attributes = ["a", "b", "c"]
    rows = [(key, *rng.choices([None, 1, 2], k=3)) for key in random_keys(400, 50, 0.2)]
    levels = cube_levels(attributes)
    flagged_df, flags = mark_first_rows(
        make_df(spark, dict.fromkeys(["key", *attributes], "int"), rows), "key", levels
    )
    result_rows = flagged_df.selectExpr(
        "key", *attributes, f"array({', '.join(flags)}) AS marks"
    ).collect()
    for index, level in enumerate(levels):
        groups = [
            tuple(row[column] for column in ["key", *level]) for row in result_rows
        ]
        assert Counter(
            group for group, row in zip(groups, result_rows) if row.marks[index]
        ) == Counter(set(groups))


@parametrize_skew
def test_each_tracked_column_change_creates_new_version(spark, hot_share):
    extracts = random_extracts(hot_share)
    expected = []
    for key, loads in build_timelines(extracts).items():
        version_starts = [
            next(run) for _, run in groupby(loads.items(), key=lambda item: item[1][0])
        ]
        version_ends = [load for load, _ in version_starts[1:]] + [None]
        expected += [
            (key, index + 1, *values, load, version_ends[index])
            for index, (load, values) in enumerate(version_starts)
        ]
    history_df = versions(make_df(spark, EXTRACT_SCHEMA, extracts), "key", ["price"])
    assert collect_sorted_rows(
        history_df, "key", "scd_version", "price", "name", "valid_from", "valid_to"
    ) == sorted(expected)


@parametrize_skew
def test_missing_key_closes_version_when_deletions_are_tracked(spark, hot_share):
    extracts = random_extracts(hot_share)
    expected = []
    for key, loads in build_timelines(extracts).items():
        states = [loads[load][:1] if load in loads else None for load in range(8)]
        runs = [
            (state, list(run))
            for state, run in groupby(range(8), key=states.__getitem__)
            if state
        ]
        for version, (state, run) in enumerate(runs, 1):
            valid_to = run[-1] + 1 if run[-1] < 7 else None
            expected.append(
                (
                    key,
                    version,
                    run[0],
                    valid_to,
                    valid_to and ("changed" if valid_to in loads else "missing"),
                    *state,
                )
            )
    assert collect_sorted_rows(
        build_versions_with_deletions(
            make_df(spark, EXTRACT_SCHEMA, extracts), "key", ["price"]
        )
    ) == sorted(expected)


def test_overwrite_attributes_updates_all_versions_even_with_null(spark):
    extracts_df = make_df(
        spark, EXTRACT_SCHEMA, [(1, 10, "old", 1), (1, 20, "new", 2), (1, 20, None, 3)]
    )
    history_df = overwrite_attributes(
        versions(extracts_df, "key", ["price"]), extracts_df, "key", ["name"]
    )
    assert collect_sorted_rows(history_df, "scd_version", "price", "name") == [
        (1, 10, None),
        (2, 20, None),
    ]


@pytest.mark.parametrize(
    ("hot_share", "steadiness"),
    [(0, 1), (0.6, 1), (0.9, 80)],
    ids=["even", "hot", "long runs"],
)
def test_change_log_versions_collapse_consecutive_equal_states(
    spark, hot_share, steadiness
):
    rng = random.Random(4)
    events = [
        (
            key,
            rng.randrange(200),
            rng.randrange(3),
            rng.choice([None, "b", *["a"] * steadiness]),
        )
        for key in random_keys(900, 70, hot_share)
    ]
    events += events[:100]
    expected = []
    for key, key_events in groupby(
        sorted(events, key=nulls_first), key=lambda event: event[0]
    ):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[3])]
        for version, (run, valid_to) in enumerate(
            zip(runs, [run[0][1] for run in runs[1:]] + [None]), 1
        ):
            expected.append(
                (
                    key,
                    version,
                    run[0][3],
                    run[0][1],
                    valid_to,
                    valid_to is None,
                    len(run),
                )
            )
    invalid_events = [(None, 1, 1, "a"), (1, None, 1, "a")]
    change_log_df = make_df(
        spark,
        {"key": "int", "at": "int", "id": "int", "kind": "string"},
        events + invalid_events,
    )
    assert (
        collect_sorted_rows(
            build_change_log_versions(
                change_log_df, "key", "at", ["kind"], tie_break=["id"]
            )
        )
        == expected
    )


def test_prior_period_is_not_carried_across_gaps(spark):
    totals_df = make_df(
        spark, {"year": "int", "units": "bigint"}, [(2020, 5), (2022, 7)]
    )
    result_df = with_prior_period(totals_df, "year", "year + 1", ["units"])
    assert collect_sorted_rows(result_df) == [
        (2020, 5, 0),
        (2021, 0, 5),
        (2022, 7, 0),
        (2023, 0, 7),
    ]
