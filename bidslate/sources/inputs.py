"""Readers for the three raw logs and the lookup tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidslate.functions.literals import is_between, is_one_of
from bidslate.operators.relational import union_all
from bidslate.session import SKEW_SETTINGS, apply_defaults
from bidslate.settings import RunWindow
from bidslate.sources.files import Files, fingerprint, list_files, sample_files
from bidslate.sources.schemas import LOG_SCHEMAS, LOOKUP_SCHEMAS

MAX_BROADCAST_FILE_BYTES = 4 * 2**20

# Target sizes of a log sample and of the files scanned to draw it. The minimum fractions take precedence if larger.
SAMPLE_BYTES = 2**18
OPENED_BYTES = 2**26
MIN_SAMPLE_FRACTION = 0.001
MIN_FILE_SAMPLE_FRACTION = 0.01


class SchemaMismatchError(ValueError):
    """Raised when an input is missing a declared column or stores it with a different type."""


def filter_partitions(log_df: DataFrame, window: RunWindow | None) -> DataFrame:
    """Filter the log to the partitions that a run over `window` reads, or keep all of them if `window` is None."""
    if window is None:
        return log_df
    return log_df.filter(
        is_between("partition_date", window.first_partition, window.last_partition)
    )


def count_by_day(log_df: DataFrame) -> dict[date, int]:
    return dict(log_df.groupBy("partition_date").count().collect())


class InputReader:
    """Reads the inputs with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._files = Files(spark, self._data_dir)
        self._logs: dict[str, DataFrame] = {}
        apply_defaults(spark, SKEW_SETTINGS)

    def log(self, name: str, window: RunWindow | None = None) -> DataFrame:
        """Read a log. Its file listing is cached, so every step of a job sees the same files."""
        if name not in self._logs:
            self._logs[name] = self.spark.read.schema(LOG_SCHEMAS[name]).parquet(
                self._path(name)
            )
        return filter_partitions(self._logs[name], window)

    def checked_log(self, name: str) -> DataFrame:
        """Read the full log, failing fast on a schema mismatch. Spark would otherwise read a missing column as null."""
        actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(LOG_SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name}: " + "; ".join(mismatches))
        return self.log(name)

    def size_in_bytes(self, name: str) -> int:
        return self._files.size_in_bytes(self._path(name))

    def list_files(self, name: str) -> DataFrame:
        return list_files(self.spark, self._path(name))

    def read_files(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read only the given files of a log, without listing the others."""
        if not paths:
            return self.spark.createDataFrame([], LOG_SCHEMAS[name]).limit(0)
        base_path = self._path(name)
        reader = self.spark.read.schema(LOG_SCHEMAS[name])
        # Escape special characters, because Spark treats every path as a glob pattern.
        escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        return (
            reader
            if self._files.is_file(base_path)
            else reader.option("basePath", base_path)
        ).parquet(*escaped_paths)

    def sample(self, name: str, days: Iterable[date] | None = None) -> DataFrame:
        """Sample enough rows of a log, optionally limited to `days`, to detect its frequent IDs.

        Row sampling alone would scan the whole log, so files are sampled first, at least one per directory.
        """
        path, log_df = self._path(name), self.log(name)
        total_bytes = scanned_bytes = self._files.size_in_bytes(path) + 1
        if total_bytes > OPENED_BYTES and not self._files.is_file(path):
            file_sizes = sample_files(
                self.spark,
                path,
                max(MIN_FILE_SAMPLE_FRACTION, OPENED_BYTES / total_bytes),
            )
            log_df = self.read_files(name, file_sizes)
            scanned_bytes = sum(file_sizes.values())
        filtered_df = (
            log_df if days is None else log_df.filter(is_one_of("partition_date", days))
        )
        return filtered_df.sample(
            min(
                1.0,
                max(SAMPLE_BYTES, MIN_SAMPLE_FRACTION * total_bytes) / scanned_bytes,
            ),
            seed=0,
        )

    def row_counts(self, name: str, window: RunWindow | None = None) -> dict[date, int]:
        """Count rows per day, reading only `partition_date`.

        Logs are append-only, so a day has changed if and only if its count has.
        """
        return count_by_day(self.log(name, window))

    def fingerprint(self, names: Iterable[str], *extra_dirs: str) -> str:
        """Return a fingerprint that changes whenever a file in the named inputs or in `extra_dirs` changes."""
        return fingerprint(self.spark, [*map(self._path, names), *extra_dirs])

    def lookup_digest(self, names: Iterable[str] = LOOKUP_SCHEMAS) -> str:
        """Return a content hash of the named lookup tables. Redelivering identical rows does not change it."""
        row_hashes_df = union_all(
            self._read_lookup(name).selectExpr(
                f"xxhash64('{name}', to_json(struct(*))) AS row_hash"
            )
            for name in names
            if self._files.exists(self._path(name))
        )
        return str(
            row_hashes_df.selectExpr("sum(CAST(row_hash AS decimal(38)))").first()[0]
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a log as a streaming file source."""
        path = self._path(name)
        if self._files.is_file(path):
            # The file source requires a directory or a glob, so use a glob that matches only this file.
            path = f"{self._data_dir}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(LOG_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path)

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table, with a broadcast hint if its files are small. Larger ones use a regular shuffle join.

        A small table is also coalesced to one partition, so preparing it for a join needs no shuffle.
        """
        lookup_df = self._read_lookup(name)
        if self._files.size_in_bytes(self._path(name)) > MAX_BROADCAST_FILE_BYTES:
            return lookup_df
        return F.broadcast(lookup_df.coalesce(1))

    def _read_lookup(self, name: str) -> DataFrame:
        return self.spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
