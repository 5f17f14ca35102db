"""Runner for append-mode streams that keep their open groups in Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from bidslate.operators.event_time import ARRIVALS_OBSERVATION
from bidslate.session import apply_defaults
from bidslate.sources.warehouse import Warehouse
from bidslate.streaming.runner import drain

# Spark reads files by modification time, which may not match partition date order in a backlog.
# Within a single micro-batch, order does not matter.
UNLIMITED_FILES_PER_BATCH = 2**31 - 1

SHARDS_PER_PARTITION = 32

STATE_SETTINGS = {
    # Merge session windows within each task first, so a hot key with a third of all rows shuffles only a few of them.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.numRecentProgressUpdates": "100000",
}


class LateDataError(RuntimeError):
    """Raised when rows arrive behind the watermark, which means the published output is incomplete."""


class StatefulStream:
    """A stream checkpointed in `warehouse`. Finalized groups go to a table; open groups stay in the state store."""

    def __init__(self, warehouse: Warehouse):
        self._folder = warehouse
        apply_defaults(warehouse.spark, STATE_SETTINGS)

    def shard_count(self) -> int:
        """Return the number of state shards, derived from the shuffle partitions on the first call and then fixed."""
        warehouse = self._folder
        first_batch = {"batch": 0}
        if not warehouse.is_finished("layout", first_batch):
            num_partitions = int(
                warehouse.spark.conf.get("spark.sql.shuffle.partitions")
            )
            warehouse.write_note(
                "layout", first_batch, {"shards": SHARDS_PER_PARTITION * num_partitions}
            )
        return warehouse.read_note("layout", first_batch)["shards"]

    def publish(
        self, name: str, finalized_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Process new files, append each finalized row to the table exactly once, and return the table.

        Spark silently drops rows behind the watermark. Here they raise `LateDataError` on this and every later call.
        """
        warehouse = self._folder
        writer = (
            finalized_df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", warehouse.path(name))
        )
        for progress in filter(_has_late_data, drain(writer, warehouse).recentProgress):
            warehouse.write_note(
                "out_of_order", {"batch": progress.batchId}, progress.eventTime
            )
        if late_batches := warehouse.partition_values("out_of_order"):
            raise LateDataError(
                f"batch {late_batches[0]} brought rows for closed days; replace {warehouse.root} to start over"
            )
        return warehouse.spark.read.schema(finalized_df.schema).parquet(
            warehouse.path(name)
        )

    def open_groups(self, schema: StructType | str, operator: int = 0) -> DataFrame:
        """Read the `schema` fields from an operator's state store. Operator ids start at 0 with the last operator."""
        warehouse = self._folder
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not warehouse.exists("checkpoint/state"):
            return warehouse.spark.createDataFrame([], schema)
        state = warehouse.spark.read.load(
            warehouse.path("checkpoint"), "statestore", operatorId=operator
        )
        key_fields = state.schema["key"].dataType.names
        return state.select(
            *(
                f"{'key' if name in key_fields else 'value'}.{name}"
                for name in schema.names
            )
        )


def _has_late_data(batch: StreamingQueryProgress) -> bool:
    (earliest_ms,) = batch.observedMetrics.get(ARRIVALS_OBSERVATION, [None])
    return (
        earliest_ms is not None
        and earliest_ms / 1000
        < datetime.fromisoformat(batch.eventTime["watermark"]).timestamp()
    )
