"""Streaming jobs. Each returns a writer: pass it to ``run_available_now``, or set a trigger and start it.

No job sets an event-time watermark, because orders arrive many months late and none may be dropped.
Unbounded state is kept in month-partitioned tables rather than in a state store, and each micro-batch
reads only the partitions that it affects.
"""

from __future__ import annotations

from dataclasses import replace
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from keelstar import tables
from keelstar.models.cleaning import cast_to_schema
from keelstar.models.dimensions import VersionedDimension
from keelstar.models.facts import LINE_KEY, LINE_VALUES, MONTH, SALES, Fact
from keelstar.operators.dedup import top_n_per_key
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.operators.joins import semi_join
from keelstar.plans.extent import StagedStats
from keelstar.plans.facts import (
    filter_to_stored_months,
    union_and_range_partition,
    upsert,
)
from keelstar.plans.history import merge_extracts
from keelstar.plans.staging import stage_exports
from keelstar.quality.loads import LATE_AFTER_DAYS
from keelstar.reports.measures import evaluate
from keelstar.reports.star import Star
from keelstar.reports.star_tables import MartTables
from keelstar.sources.csv_files import land_exports, read_raw_lines
from keelstar.sources.exports import STRICT, LoadPolicy
from keelstar.sources.warehouse import Transaction, Warehouse
from keelstar.streaming.sink import build_warehouse_writer

DISTINCT_SALES = "streams/distinct_sales"
DELIVERY_DELAYS = "streams/delivery_delays"
DAILY_REVENUE = "streams/daily_revenue"


def ingest_drop_folder(
    warehouse: Warehouse, folder: str, policy: LoadPolicy = STRICT
) -> DataStreamWriter:
    """Stage sales and returns exports from a drop folder. Any other file is logged as failed.

    Exports must be added atomically, for example by renaming them into the folder.
    """

    def stage_batch(tx: Transaction, batch_df: DataFrame) -> None:
        stage_exports(
            tx, replace(land_exports(batch_df), targets=tables.FACT_TARGETS), policy
        )

    return build_warehouse_writer(
        read_raw_lines(warehouse.spark.readStream, folder),
        warehouse,
        "drop_folder",
        stage_batch,
    )


def upsert_fact(
    warehouse: Warehouse, fact: Fact, staged_df: DataFrame
) -> DataStreamWriter:
    """Upsert a stream of staged rows into a fact table, regardless of arrival order or how loads are split."""
    return build_warehouse_writer(
        staged_df, warehouse, fact.name, lambda tx, batch_df: upsert(tx, fact, batch_df)
    )


def extend_history(
    warehouse: Warehouse, dimension: VersionedDimension, extracts_df: DataFrame
) -> DataStreamWriter:
    """Merge a stream of extracts into a dimension's history. Extracts must arrive complete and in time order."""
    return build_warehouse_writer(
        extracts_df,
        warehouse,
        dimension.target,
        lambda tx, batch_df: merge_extracts(tx, dimension, batch_df),
    )


def deduplicate_sales(warehouse: Warehouse, staged_df: DataFrame) -> DataStreamWriter:
    """Append each distinct sales record once, no matter how late its duplicates arrive."""

    def append_new_records(tx: Transaction, batch_df: DataFrame) -> None:
        dedup_cols = [*LINE_KEY, *LINE_VALUES]
        stats = StagedStats.of(batch_df, SALES.date)
        incoming_df = cast_to_schema(batch_df, SALES.name).drop(*tables.LOAD_METADATA)
        existing_df = None
        if tx.has(DISTINCT_SALES):
            candidates_df = filter_to_stored_months(
                tx, DISTINCT_SALES, incoming_df, SALES.date, stats
            )
            existing_df = semi_join(
                tx.read(DISTINCT_SALES, stats.months), candidates_df, dedup_cols
            )
        combined_df = union_and_range_partition(
            incoming_df, existing_df, dedup_cols, stats, methodcaller("distinct")
        )
        new_df = top_n_per_key(
            combined_df, [MONTH, *dedup_cols], ["is_incoming"], 1
        ).where("is_incoming")
        tx.append(
            DISTINCT_SALES, new_df.drop("is_incoming", "place"), partition_by=MONTH
        )

    return build_warehouse_writer(
        staged_df, warehouse, "distinct_sales", append_new_records
    )


def count_late_deliveries(
    warehouse: Warehouse, staged_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataStreamWriter:
    """Maintain counts of total and late-arriving records per order date. The state is one small row per day."""
    daily_counts_df = aggregate(
        derive(staged_df, delay="datediff(date(loaded_at), order_date)"),
        ["order_date"],
        deliveries="count(*)",
        late_deliveries=f"count_if(delay > {late_after_days:d})",
        max_delay_days="max(delay)",
        last_loaded_at="max(loaded_at)",
    )
    writer = build_warehouse_writer(
        daily_counts_df,
        warehouse,
        "delivery_delays",
        lambda tx, counts_df: tx.replace(DELIVERY_DELAYS, counts_df.repartition(1)),
    )
    return writer.outputMode("complete")


def aggregate_daily_revenue(
    warehouse: Warehouse, star: Star, staged_df: DataFrame
) -> DataStreamWriter:
    """Upsert the sales fact table and refresh its totals per day and continent, using the dimensions of ``star``.

    Months affected by a micro-batch are recomputed from the fact table, so values superseded by a
    correction are removed from the totals.
    """

    def upsert_and_refresh_totals(tx: Transaction, batch_df: DataFrame) -> None:
        stats = upsert(tx, SALES, batch_df)
        affected_star = replace(star, facts=MartTables(tx, stats.months))
        totals_df = evaluate(
            affected_star,
            ["line_count", "units", "revenue", "profit"],
            by=["calendar_date", "continent"],
        )
        totals_df = totals_df.withColumnRenamed("calendar_date", SALES.date)
        if tx.has(DAILY_REVENUE):
            totals_df = union_by_name(
                [
                    totals_df,
                    tx.read(DAILY_REVENUE).where(f"NOT {stats.covers(SALES.date)}"),
                ]
            )
        tx.replace(DAILY_REVENUE, totals_df.hint("rebalance"))

    return build_warehouse_writer(
        staged_df, warehouse, "daily_revenue", upsert_and_refresh_totals
    )
