"""Apply micro-batches to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from keelstar.runtime import temporary_scratch
from keelstar.sources.warehouse import Transaction, Warehouse


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build an idempotent writer that calls ``apply_batch`` in one transaction per micro-batch.

    Spark replays a micro-batch if it stops before checkpointing it. The batch ID is committed
    together with the batch's changes, so a replay is detected and skipped. The checkpoint is stored
    in the warehouse directory because the two must stay in sync.
    """
    counter_key = f"stream {stream_name} has applied"

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(warehouse.spark), warehouse.transaction() as tx:
            if batch_id >= tx.counter(counter_key):
                apply_batch(tx, batch_df)
                tx.set_counter(counter_key, batch_id + 1)
            else:
                # Stateful operators must still process the batch to update their state.
                batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(apply_batch_once).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{stream_name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
