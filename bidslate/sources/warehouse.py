"""Staging tables and exports, stored as Parquet and CSV directories on shared storage.

Writing a staging table truncates its lineage in a way that survives executor loss, and lets an interrupted job resume.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidslate.functions.literals import columns_equal, is_one_of
from bidslate.settings import Run
from bidslate.sources.files import Files

SUCCESS_MARKER = "_SUCCESS"
FINGERPRINT_FILE = "_INPUTS"

# IDs, masks and sums use few distinct characters but rarely repeat, and Spark's default codec only exploits repetition.
COMPRESSION = "zstd"

# A partition spec: the column names and values that identify one partition. Values are numbers, dates or plain words.
Partition = Mapping[str, object]

# Returns a fingerprint of the inputs of a partition, or of the whole table if given None. It changes when they do.
FingerprintFn = Callable[[Partition | None], str]


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory under the shared checkpoint directory, deleted when the application exits."""
    temp_dir = _generate_temp_path(spark)
    Files(spark, temp_dir).make_temporary(temp_dir)
    return temp_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the shared checkpoint directory, deleted when the context exits."""
    temp_dir = _generate_temp_path(spark)
    fs = Files(spark, temp_dir)
    fs.make_temporary(temp_dir)
    try:
        yield temp_dir
    finally:
        fs.remove_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to a temporary table, so later steps can read it without recomputing it."""
    spark = df.sparkSession
    return Warehouse(spark, create_temp_dir(spark)).store("rows", df)


class Warehouse:
    """A directory of named tables. With `reuse`, `store` skips output already completed with the same fingerprint."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reuse: bool = False,
        fingerprint_fn: FingerprintFn | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.reuse = reuse
        self._stamp = fingerprint_fn
        self._files = Files(spark, self.root)

    @classmethod
    def open(cls, spark: SparkSession, run: Run) -> Warehouse:
        return cls(spark, run.warehouse or create_temp_dir(spark), run.reuse)

    def within(self, subdir: str) -> Warehouse:
        return Warehouse(self.spark, self.path(subdir), self.reuse, self._stamp)

    def stamped(self, fingerprint_fn: FingerprintFn, reuse: bool = False) -> Warehouse:
        """Return a warehouse at the same root that records each table's input fingerprint. `reuse` enables reuse."""
        return Warehouse(self.spark, self.root, self.reuse or reuse, fingerprint_fn)

    def path(self, name: str, partition: Partition | None = None) -> str:
        return "/".join(
            [
                self.root,
                name,
                *(f"{column}={value}" for column, value in (partition or {}).items()),
            ]
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self.path(name))

    def size_in_bytes(self, name: str) -> int:
        return self._files.size_in_bytes(self.path(name)) if self.exists(name) else 0

    def is_finished(self, name: str, partition: Partition | None = None) -> bool:
        return self._files.exists(f"{self.path(name, partition)}/{SUCCESS_MARKER}")

    def is_reusable(self, name: str, partition: Partition | None = None) -> bool:
        return self.reuse and (self._has_stamp if self._stamp else self.is_finished)(
            name, partition
        )

    def partition_values(self, name: str) -> list[str]:
        """Return the values of a table's first partition column, as they appear in its directory names."""
        return sorted(
            dir_name.partition("=")[2]
            for dir_name in self._files.names(self.path(name))
            if "=" in dir_name
        )

    def read(
        self,
        name: str,
        schema: StructType | str,
        partitions: Sequence[Partition] | None = None,
    ) -> DataFrame:
        """Read a table, or only the given partitions without listing the others. A missing table is read as empty."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if partitions == [] or not self.exists(name):
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (
            [self.path(name)]
            if partitions is None
            else sorted({self.path(name, spec) for spec in partitions})
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path(name))
            .parquet(*paths)
        )
        return df if df.columns == schema.names else df.selectExpr(*schema.names)

    def read_finished(self, name: str) -> DataFrame:
        """Read an unpartitioned table with the schema it was written with."""
        return self.spark.read.parquet(self.path(name))

    def store(
        self,
        name: str,
        df: DataFrame,
        partitions: Sequence[Partition] | None = None,
        redo: Sequence[Partition] = (),
        split_by: str | None = None,
    ) -> DataFrame:
        """Create or replace a table, or `update` only the given partitions, and read back the stored data."""
        if partitions is not None:
            self.update(name, df, partitions, redo, split_by)
        elif not self.is_reusable(name):
            self.replace(name, df)
        return self.read(name, df.schema, partitions)

    def update(
        self,
        name: str,
        df: DataFrame,
        partitions: Sequence[Partition],
        redo: Sequence[Partition] = (),
        split_by: str | None = None,
    ) -> None:
        """Overwrite each of the given partitions that is listed in `redo` or cannot be reused.

        Each partition is subpartitioned by `split_by`, so readers that filter on that column can prune the rest.
        """
        if pending := [
            spec
            for spec in partitions
            if spec in redo or not self.is_reusable(name, spec)
        ]:
            self.replace_partitions(name, df, pending, split_by)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        writer = df.write.options(
            partitionOverwriteMode="static", compression=COMPRESSION
        )
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        self._mark_finished(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table regardless of `reuse`, and read it back."""
        self.replace(name, df)
        return self.read(name, df.schema)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        writer = df.write.options(compression=COMPRESSION)
        writer.parquet(
            self.path(name), mode="append", partitionBy=list(partition_by) or None
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partitions: Sequence[Partition],
        split_by: str | None = None,
    ) -> None:
        """Overwrite the given partitions with the matching rows of `df` in one pass, and mark them complete.

        Spark's dynamic partition overwrite skips partitions that receive no rows, so those are emptied afterwards.
        """
        partition_columns = list(partitions[0])
        paths = [self.path(name, spec) for spec in partitions]
        if split_by:
            partition_columns.append(split_by)
            paths = [
                f"{path}/{subdir}"
                for path in paths
                for subdir in self._files.names(path)
            ]
        old_files = {path: next(self._files.names(path), None) for path in paths}
        for spec in partitions:
            self._clear_stamp(name, spec)
        writer = df.filter(_build_partition_filter(partitions)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.path(name),
            mode="overwrite",
            partitionBy=partition_columns,
            compression=COMPRESSION,
        )
        for path, old_file in old_files.items():
            if old_file and self._files.exists(f"{path}/{old_file}"):
                df.drop(*partition_columns).limit(0).write.parquet(
                    path, mode="overwrite"
                )
        for spec in partitions:
            self._mark_finished(name, spec)

    def write_note(
        self, name: str, partition: Partition, metadata: Mapping[str, object]
    ) -> None:
        """Write a small JSON metadata file, and mark its partition complete only once the write has finished."""
        self._files.write_bytes(
            f"{self.path(name, partition)}/note.json", json.dumps(metadata).encode()
        )
        self._mark_finished(name, partition)

    def read_note(self, name: str, partition: Partition) -> dict[str, object]:
        return json.loads(
            self._files.read_bytes(f"{self.path(name, partition)}/note.json")
        )

    def export_csv(
        self, name: str, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Create or replace a sorted CSV export with a header, and read it back with the schema of `df`."""
        path = self.path(f"{name}.csv")
        df.orderBy(*order_by).write.csv(
            path,
            mode="overwrite",
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return self.spark.read.csv(path, schema=df.schema, header=True)

    def _mark_finished(self, name: str, partition: Partition | None = None) -> None:
        """Write the success marker and any fingerprint.

        Spark writes no marker for individual partitions, and some clusters disable its marker altogether.
        """
        self._files.touch(f"{self.path(name, partition)}/{SUCCESS_MARKER}")
        if self._stamp:
            self._files.write_bytes(
                self._stamp_file(name, partition), self._stamp(partition).encode()
            )

    def _has_stamp(self, name: str, partition: Partition | None) -> bool:
        path = self._stamp_file(name, partition)
        return self._files.exists(path) and self._files.read_bytes(
            path
        ).decode() == self._stamp(partition)

    def _clear_stamp(self, name: str, partition: Partition) -> None:
        """Invalidate the fingerprint, so the partition is not reused if its overwrite is interrupted."""
        if self._stamp and self._files.exists(
            path := self._stamp_file(name, partition)
        ):
            self._files.write_bytes(path, b"")

    def _stamp_file(self, name: str, partition: Partition | None) -> str:
        return f"{self.path(name, partition)}/{FINGERPRINT_FILE}"


def _generate_temp_path(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/bidslate-{uuid.uuid4().hex}"


def _build_partition_filter(partitions: Sequence[Partition]) -> str:
    column, *other_columns = partitions[0]
    if other_columns:
        return " OR ".join(map(columns_equal, partitions))
    return is_one_of(column, (partition[column] for partition in partitions))
