"""Helpers for running a streaming query over all available input files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidslate.settings import Run
from bidslate.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000


def get_stream_warehouse(spark: SparkSession, run: Run, name: str) -> Warehouse:
    """Return the warehouse for a stream's checkpoint and tables, which must be moved or deleted together."""
    return Warehouse.open(spark, run).within(f"streams/{name}")


def drain(writer: DataStreamWriter, folder: Warehouse) -> StreamingQuery:
    """Process all new input since the checkpoint in `folder` and return the terminated query."""
    query = (
        writer.option("checkpointLocation", folder.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def write_batch_by_day(
    folder: Warehouse, batch_df: DataFrame, batch_id: int
) -> list[date]:
    """Write a micro-batch to the `arrivals` table, partitioned by arrival date, and return the dates written."""
    name = f"arrivals/batch={batch_id}"
    folder.replace(
        name, batch_df.hint("rebalance", "partition_date"), ["partition_date"]
    )
    return list(map(date.fromisoformat, folder.partition_values(name)))
