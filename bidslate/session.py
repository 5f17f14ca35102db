"""Helpers for creating and tuning the Spark session, and for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# By default AQE splits a skewed join partition only above five times the median size and 256 MB. Rows with the same
# hot key compress so well that they can stay under both thresholds while accounting for a third of the work.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # For k up to this threshold, a per-group top-k limit is applied in each task before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
}

# Cap the compressed input per task so that the expanded data fits in the task's memory.
MAX_TASK_BYTES = 6 * 2**20
MIN_TASK_BYTES = 2**18

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("bidslate")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # One job generates more classes than the default codegen cache holds, and evicted classes must warm up again.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # The default state store keeps all of a stream's open sessions on the executor heap.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply Spark config defaults without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def estimate_task_count(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the task count for steps that explode rows after a shuffle, which Spark would size by their small input."""
    cores = spark.sparkContext.defaultParallelism
    waves = input_bytes // (cores * MAX_TASK_BYTES) + 1
    return max(2, min(waves * cores, input_bytes // MIN_TASK_BYTES))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers do not idle the cluster. Return results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
