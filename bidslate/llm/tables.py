"""Materialize intermediate tables on shared storage to truncate lineage in a way that survives executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from bidslate.sources.warehouse import scratch_folder, create_temp_dir

# Writes a DataFrame to storage once and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_result(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame that backs an operator's result. The table is kept until the application exits."""
    return _write(frame, f"{create_temp_dir(frame.sparkSession)}/rows")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as tables, which are deleted when the context exits."""
    table_ids = count()
    with scratch_folder(spark) as temp_dir:
        yield lambda frame: _write(frame, f"{temp_dir}/{next(table_ids)}")


def _write(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    The upstream shuffle files are never read again, so shuffle cleanup is enabled to free their disk space immediately.
    """
    spark = frame.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)
