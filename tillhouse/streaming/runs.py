"""Run streaming queries with the ``availableNow`` trigger. Each run resumes from the checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import create_literal_df
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 2


def process_available(writer: DataStreamWriter, checkpoint_path: str) -> int:
    """Process all available input and return the input row count.

    Spark retains progress for only the last 100 batches, so it is polled while the query runs.
    """
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    rows_by_batch: dict[int, int] = {}
    try:
        finished = False
        while not finished:
            finished = query.awaitTermination(_POLL_SECONDS)
            rows_by_batch |= {
                batch.batchId: batch.numInputRows
                for batch in query.recentProgress
                if batch.numInputRows
            }
    finally:
        query.stop()
    return sum(rows_by_batch.values())


def append_stream(warehouse: Warehouse, table: Table, stream_df: DataFrame) -> int:
    """Append new rows from a stream to a table exactly once and return the row count."""
    row_count = process_available(
        warehouse.stream_writer(table, stream_df), warehouse.path(table, "checkpoint")
    )
    warehouse.refresh(table)
    return row_count


def for_each_batch(
    warehouse: Warehouse, table: Table, stream_df: DataFrame, handler: BatchHandler
) -> None:
    """Pass each new micro-batch to ``handler``, which writes ``table`` and must be idempotent per batch ID.

    For aggregations, each batch contains only the updated groups.
    The checkpoint is stored in the table's directory so that progress and data are retained or deleted together.
    Exceptions from ``handler`` are re-raised directly rather than wrapped in ``StreamingQueryException``.
    """
    errors: list[Exception] = []

    def run_handler(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    try:
        process_available(
            stream_df.writeStream.outputMode("update").foreachBatch(run_handler),
            warehouse.path(table, "checkpoint"),
        )
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise


def maintain_table(
    warehouse: Warehouse, table: Table, stream_df: DataFrame, handler: BatchHandler
) -> DataFrame:
    """Run :func:`for_each_batch` and return the table, creating an empty one if no data has arrived yet."""
    for_each_batch(warehouse, table, stream_df, handler)
    if not warehouse.exists(table):
        handler(create_literal_df(warehouse.spark, [], stream_df.schema), -1)
    return warehouse.read(table)
