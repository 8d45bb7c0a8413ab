"""Run file streams with the available-now trigger, tagging micro-batches for idempotent writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from poolstay.sources.warehouse import STATE, Warehouse


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_handler: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Call ``batch_handler(batch_df, tag)`` on each micro-batch of data new since the last run, then return.

    The checkpoint is stored in the warehouse under ``stream_name``. A batch replayed after a restart
    has the same tag, so tagged writes that were already committed are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint directory gets a new query id, so a reset stream never reuses an old tag.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{stream_name}-{query_id}-{batch_id}")

    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.path(STATE, f"streams/{stream_name}"))
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
