"""Apply batches to the sales fact table in load log order, for sources with unreliable timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.models.facts import SALES, line_key_columns
from keelstar.operators.dedup import first_per_key
from keelstar.operators.joins import lookup_join
from keelstar.plans.facts import upsert
from keelstar.quality.loads import get_batch_load_order
from keelstar.sources.warehouse import Transaction

PROCESSED_BATCHES = "audit/processed_sales_batches"
# Batches missing from the load log are treated as the oldest.
LATEST_BATCH_ORDER = ("first_log_id DESC NULLS LAST", "batch_id DESC")


def get_sales_batches(staged_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Return the staged batches with their ``first_log_id``, which is null for batches missing from the load log."""
    load_order_df = (
        get_batch_load_order(load_log_df)
        .where(f"target_table = '{SALES.name}'")
        .drop("target_table")
    )
    return (
        staged_df.select("batch_id").distinct().join(load_order_df, "batch_id", "left")
    )


def apply_pending_sales_batches(
    tx: Transaction, staged_df: DataFrame, batches_df: DataFrame
) -> None:
    """Upsert the unprocessed batches from ``get_sales_batches``, taking each order line from its latest batch.

    Batches are marked as processed in the same transaction as their rows, so an interrupted run is safe to retry.
    """
    previous_serial = tx.serial(PROCESSED_BATCHES)
    if previous_serial:
        batches_df = batches_df.join(
            tx.read(PROCESSED_BATCHES), "batch_id", "left_anti"
        )
    tx.append(PROCESSED_BATCHES, batches_df)
    pending_df = tx.read(PROCESSED_BATCHES, since=previous_serial)
    processed_df = tx.read(PROCESSED_BATCHES)

    # The range predicate is pushed down to skip files from old batches; the semi join then selects the exact batches.
    min_batch_id, max_batch_id = pending_df.selectExpr(
        "min(batch_id)", "max(batch_id)"
    ).first()
    in_range_df = staged_df.where(F.col("batch_id").between(min_batch_id, max_batch_id))
    incoming_df = lookup_join(
        in_range_df, pending_df.select("batch_id"), ["batch_id"], "left_semi"
    )

    def deduplicate_by_latest_batch(lines_df: DataFrame) -> DataFrame:
        with_log_id_df = lookup_join(lines_df, processed_df, ["batch_id"])
        return first_per_key(
            with_log_id_df, line_key_columns(lines_df), prefer=LATEST_BATCH_ORDER
        ).drop("first_log_id")

    upsert(tx, SALES, incoming_df, deduplicate_by_latest_batch)
