"""Scalability tests: task size, shuffle volume and bytes written stay small as tables grow."""

import random
from datetime import date

import pytest

from keelstar import tables
from keelstar.catalog import QUERIES
from keelstar.models.dimensions import PRODUCT
from keelstar.models.facts import SALES
from keelstar.operators import history, sizing
from keelstar.operators.joins import semi_join
from keelstar.runtime import session_setting
from tests import builders
from tests.comparison import collect_sorted_rows
from tests.event_log import logged_tasks

TASK_ROWS = 200
LINES = 30 * TASK_ROWS


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return builders.write_inputs(
        tmp_path_factory.mktemp("inputs"),
        staged_sales=[
            builders.sale(f"SO{n}", 1 + n % 3, product_key=n % 5) for n in range(LINES)
        ],
        staged_returns=[builders.sales_return(500)],
        product_extracts=[builders.product(key) for key in range(5)],
        territories=[builders.territory(1)],
        access_roles=[{"role_name": "Europe", "continent": "Europe"}],
    )


@pytest.mark.parametrize(
    "name",
    [
        "period_measures_by_attribute",
        "load_reconciliation",
        "kpi_slicer_totals",
        "role_kpis",
        "high_return_products",
        "top_products",
    ],
)
def test_report_rows_per_task_are_bounded(spark, inputs, monkeypatch, name):
    expected = collect_sorted_rows(QUERIES[name](spark, inputs))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    with logged_tasks(spark) as tasks:
        assert collect_sorted_rows(QUERIES[name](spark, inputs)) == expected != []
    assert max(task.rows_received for task in tasks) < 2 * TASK_ROWS


def test_large_and_small_source_paths_build_same_history_with_nulls_and_conflicts(
    spark, tmp_path
):
    rng = random.Random(2)
    schema = dict.fromkeys(["key", "loaded_at", "untracked", "a", "b"], "int")
    keys = [None, *range(5000)]
    loads = [None, *range(8)]
    rows = [
        (
            rng.choice(keys),
            rng.choice(loads),
            rng.getrandbits(30),
            *rng.choices([None, 1, 2], [1, 12, 1], k=2),
        )
        for _ in range(50_000)
    ]
    builders.make_df(spark, schema, rows).write.parquet(
        path := str(tmp_path / "extracts")
    )
    extracts_df = spark.read.parquet(path)
    results = []
    for threshold in ("10m", "-1"):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            assert sizing.has_small_source(extracts_df) == (threshold == "10m")
            versions_df, latest_df = history.versions(
                extracts_df, "key", ["a", "b"]
            ), history.get_latest_rows(extracts_df, "key")
            results.append(
                (collect_sorted_rows(versions_df), collect_sorted_rows(latest_df))
            )
    assert results[0] == results[1]


def test_product_vs_target_partitions_are_bounded_with_many_products(
    spark, tmp_path, monkeypatch
):
    months = [date(2024, month, 1) for month in range(1, 13)]
    keys = range(LINES // 12)
    sales = [
        builders.sale(f"SO{key}", product_key=key, order_date=day)
        for key in keys
        for day in months
    ]
    data_dir = builders.write_inputs(
        tmp_path, staged_sales=sales, product_extracts=map(builders.product, keys)
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    partition_ids_df = QUERIES["product_vs_target"](spark, data_dir).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 13 * len(keys)
    assert max(partition_sizes) < 2 * TASK_ROWS


def test_export_does_not_buffer_rows_in_memory(spark, inputs):
    with logged_tasks(spark) as tasks:
        assert QUERIES["sales_csv_export"](spark, inputs).count() == LINES
    assert max(task.peak_memory for task in tasks if task.bytes_written) == 0


def test_export_with_many_batches_distributes_writes_across_tasks(
    spark, tmp_path, monkeypatch
):
    sales = [builders.sale(f"SO{n}", batch_id=f"batch{n % 150}") for n in range(LINES)]
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    with logged_tasks(spark) as tasks:
        export_df = QUERIES["sales_csv_export"](
            spark, builders.write_inputs(tmp_path, staged_sales=sales)
        )
    assert collect_sorted_rows(
        export_df, "count(DISTINCT line_text)", "count(*)", "count(DISTINCT batch_id)"
    ) == [(LINES, LINES, 150)]
    assert (
        max(task.bytes_written for task in tasks)
        < sum(task.bytes_written for task in tasks) / 10
    )


def test_report_does_not_sort_and_shuffle_superseded_extracts(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(3)
    extracts = [
        builders.product(
            key, f"{load}.00", load, product_description=rng.randbytes(250).hex()
        )
        for load in range(1, 11)
        for key in range(500)
    ]
    data_dir = builders.write_inputs(
        tmp_path,
        staged_sales=[builders.sale(f"SO{n}", product_key=n) for n in range(500)],
    )
    extracts_df = builders.make_df(
        spark, tables.TARGETS[PRODUCT.target], extracts
    ).repartitionByRange(10, "loaded_at")
    extracts_df.write.parquet(f"{data_dir}/product_extracts.parquet", mode="overwrite")
    with session_setting(
        spark, "spark.sql.files.maxPartitionBytes", "1m"
    ), logged_tasks(spark) as tasks:
        assert (
            collect_sorted_rows(
                QUERIES["kpi_slicer_totals"](spark, data_dir), "revenue", "total_orders"
            )
            == [(5000, 500)] * 8
        )
    assert sum(task.bytes_shuffled for task in tasks) < 150 * len(extracts)


@pytest.fixture(scope="module")
def many_products(tmp_path_factory):
    rng, keys = random.Random(5), range(LINES)
    return builders.write_inputs(
        tmp_path_factory.mktemp("many_products"),
        staged_sales=[builders.sale(f"SO{key}", product_key=key) for key in keys],
        staged_returns=[builders.sales_return(2, product_key=key) for key in (-1, 7)],
        product_extracts=[
            builders.product(
                key, f"{key}.00", product_description=rng.randbytes(20).hex()
            )
            for key in keys
        ],
    )


def test_high_return_products_avoids_sort_merge_join(
    spark, many_products, without_broadcasts, capsys
):
    result_df = QUERIES["high_return_products"](spark, many_products)
    assert collect_sorted_rows(
        result_df, "product_key", "product_name", "total_orders"
    ) == [(-1, None, 0), (7, "Paddle 7", 1)]
    result_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_top_products_avoids_sort_merge_join(
    spark, many_products, without_broadcasts, capsys
):
    result_df = QUERIES["top_products"](spark, many_products)
    top_ranked_rows = collect_sorted_rows(
        result_df.where("place = 1"), "ranking", "product_key", "revenue"
    )
    assert top_ranked_rows == [
        ("orders", 0, 0),
        ("return_rate", 7, 7),
        ("revenue", LINES - 1, LINES - 1),
    ]
    result_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_semi_join_matches_large_key_set_of_narrower_type(spark, without_broadcasts):
    keys_df = spark.range(0, 100_000, 2).selectExpr("int(id) AS id")
    assert sizing.choose_join_strategy(keys_df) != "broadcast"
    assert semi_join(spark.range(100_000), keys_df, ["id"]).count() == 50_000
