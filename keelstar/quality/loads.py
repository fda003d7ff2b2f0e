"""Load audits: per-load summaries, late-arriving data, and reconciliation of the load log, staging and facts.

The few unpartitioned windows in this module operate on only one row per load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from keelstar import tables
from keelstar.functions.dates import year_month
from keelstar.functions.text import quoted_list
from keelstar.models.facts import FACTS, LINE_KEY, LINE_VALUES
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.operators.skew import repartition_unless_skewed
from keelstar.sources.warehouse import Snapshot

LATE_AFTER_DAYS = 31


def get_batch_load_order(load_log: DataFrame) -> DataFrame:
    """Return the id of the first successful log entry per table and batch, which gives the actual load order."""
    successful_loads = load_log.where("load_status = 'success'")
    return aggregate(
        successful_loads, ["target_table", "batch_id"], first_log_id="min(log_id)"
    )


def summarize_runs(load_log: DataFrame) -> DataFrame:
    """Summarize the load log per run and table. ``recency`` is 1 for each table's latest run."""
    runs = aggregate(
        load_log,
        ["batch_id", "load_type", "target_table"],
        attempts="count(*)",
        failed_attempts="count_if(load_status != 'success')",
        file_count="count(DISTINCT source_file)",
        loaded_rows="sum(IF(load_status = 'success', row_count, 0))",
        started_at="min(started_at)",
        finished_at="max(finished_at)",
    )
    recency_window = (
        "PARTITION BY target_table ORDER BY started_at DESC, batch_id, load_type"
    )
    return derive(runs, recency=f"bigint(row_number() OVER ({recency_window}))")


def reconcile(load_log: DataFrame, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Compare logged and staged row counts per table and batch. For facts, also count the keys last loaded in it."""

    def count_staged_rows(target: str, df: DataFrame) -> DataFrame:
        if target not in FACTS:
            return aggregate(df, ["batch_id"], staged_rows="count(*)")
        key = FACTS[target].key
        df = repartition_unless_skewed(df, key)
        per_key = aggregate(
            df, [*key, "batch_id"], copies="count(*)", loaded_at="max(loaded_at)"
        )
        flagged = derive(
            per_key,
            is_latest=f"loaded_at = max(loaded_at) OVER (PARTITION BY {', '.join(key)})",
        )
        return aggregate(
            flagged,
            ["batch_id"],
            staged_rows="sum(copies)",
            fact_rows="count_if(is_latest)",
        )

    logged_counts = load_log.where(
        f"target_table IN ({quoted_list(staged)})"
    ).selectExpr(
        "target_table",
        "batch_id",
        "IF(load_status = 'success', row_count, 0) AS logged_rows",
        "bigint(NULL) AS fact_rows",
    )
    staged_counts = [
        derive(count_staged_rows(target, df), target_table=f"'{target}'")
        for target, df in staged.items()
    ]
    return aggregate(
        union_by_name([logged_counts, *staged_counts]),
        ["target_table", "batch_id"],
        logged_rows="coalesce(sum(logged_rows), 0)",
        staged_rows="coalesce(sum(staged_rows), 0)",
        difference="coalesce(sum(staged_rows), 0) - coalesce(sum(logged_rows), 0)",
        fact_rows=f"IF(target_table IN ({quoted_list(FACTS)}), coalesce(sum(fact_rows), 0), NULL)",
    )


def find_batches_skipped_by_watermark(
    load_log: DataFrame, staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Find fact batches with rows whose ``loaded_at`` is at or before the watermark set by previously logged batches."""
    loads = union_by_name(
        aggregate(
            df,
            ["batch_id", "loaded_at"],
            target_table=f"'{target}'",
            row_count="count(*)",
            quantity=f"sum({FACTS[target].quantity})",
        )
        for target, df in staged.items()
    )
    preceding_window = "PARTITION BY target_table ORDER BY first_log_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_load_order = loads.join(
        get_batch_load_order(load_log), ["target_table", "batch_id"]
    )
    return aggregate(
        derive(
            with_load_order, watermark=f"max(loaded_at) OVER ({preceding_window})"
        ).where("loaded_at <= watermark"),
        ["target_table", "batch_id", "watermark"],
        skipped_rows="sum(row_count)",
        skipped_quantity="sum(quantity)",
    )


def count_changes_per_load(staged_sales: DataFrame) -> DataFrame:
    """Count duplicate rows and new, unchanged and changed order lines per load."""
    line_loads = aggregate(
        repartition_unless_skewed(staged_sales, LINE_KEY),
        [*LINE_KEY, "loaded_at"],
        copies="count(*)",
        content=f"min(struct({', '.join(LINE_VALUES)}))",
    )
    with_previous = derive(
        line_loads,
        previous=f"lag(content) OVER (PARTITION BY {', '.join(LINE_KEY)} ORDER BY loaded_at)",
    )
    loads = aggregate(
        with_previous,
        ["loaded_at"],
        staged_rows="sum(copies)",
        repeated_rows="sum(copies - 1)",
        new_lines="count_if(previous IS NULL)",
        unchanged_lines="count_if(previous = content)",
        changed_lines="count_if(previous != content)",
    )
    return derive(loads, fact_rows="sum(new_lines) OVER (ORDER BY loaded_at)")


def find_late_arrivals(
    staged_sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize late-arriving lines and their current units by first load and order month, excluding the baseline."""
    recency_sort_key = "TIMESTAMP_NTZ '1970-01-01' - loaded_at"
    lines = aggregate(
        staged_sales,
        LINE_KEY,
        arrived_at="min(loaded_at)",
        latest=f"min(struct({recency_sort_key}, product_key, customer_key, order_quantity))",
    )
    with_delay = derive(
        lines,
        delay="datediff(date(arrived_at), order_date)",
        year_month=year_month("order_date"),
    )
    baseline_loaded_at = staged_sales.selectExpr("min(loaded_at)").scalar()
    return aggregate(
        with_delay.where(f"delay > {late_after_days:d}").where(
            with_delay["arrived_at"] > baseline_loaded_at
        ),
        ["arrived_at", "year_month"],
        late_lines="count(*)",
        max_delay_days="max(delay)",
        units="sum(latest.order_quantity)",
    )


def summarize_staged_files(snapshot: Snapshot, attempts: DataFrame) -> DataFrame:
    """Enrich load log entries for fact files with each file's actual staged row count, quantity and date range."""
    staged = union_by_name(
        derive(
            snapshot.read(tables.staging(fact.name)), day=fact.date, units=fact.quantity
        )
        for fact in FACTS.values()
    )
    per_file = aggregate(
        staged,
        ["file_id"],
        row_count="count(*)",
        total_quantity="sum(units)",
        first_date="min(day)",
        last_date="max(day)",
    )
    return (
        attempts.drop("row_count")
        .join(per_file, "file_id", "left")
        .fillna(0, ["row_count", "total_quantity"])
    )


def count_rows_per_load(snapshot: Snapshot) -> DataFrame:
    """Count staged rows and the resulting fact rows or dimension versions per table and load."""

    def read_load_times(
        target: str, table: str, timestamp_col: str, is_staged: bool
    ) -> DataFrame:
        return snapshot.read(table).selectExpr(
            f"'{target}' AS target_table",
            f"{timestamp_col} AS loaded_at",
            f"{is_staged} AS is_staged",
        )

    dfs = [
        *(
            read_load_times(target, tables.staging(target), "loaded_at", True)
            for target in tables.FACT_TARGETS
        ),
        *(
            read_load_times(target, tables.mart(target), "loaded_at", False)
            for target in tables.FACT_TARGETS
        ),
        *(
            read_load_times(target, tables.extracts(target), "loaded_at", True)
            for target in tables.VERSIONED_TARGETS
        ),
        *(
            read_load_times(target, tables.history(target), "valid_from", False)
            for target in tables.VERSIONED_TARGETS
        ),
    ]
    return aggregate(
        union_by_name(dfs),
        ["target_table", "loaded_at"],
        loaded_rows="count_if(is_staged)",
        mart_rows="count_if(NOT is_staged)",
    )
