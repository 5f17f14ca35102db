"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# A hash that identifies a row's source file in any file scan and changes when the file is rewritten.
FILE_KEY_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and `file_key` of every file at or under the given path, without opening any."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr("path", f"{FILE_KEY_EXPR} AS file_key")


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the names, sizes and modification times of all files at or under `paths`, without opening any."""
    existing_paths = [path for path in paths if Files(spark, path).exists(path)]
    if not existing_paths:
        return "none"
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "coalesce(hex(bit_xor(xxhash64(path, length, modificationTime))), 'none')"
    ).first()[0]


def sample_files(spark: SparkSession, path: str, fraction: float) -> dict[str, int]:
    """Sample `fraction` of the files in each directory under `path`, at least one each, and return sizes by path."""
    rank_expr = "percent_rank() OVER (PARTITION BY regexp_replace(path, '[^/]+$', '') ORDER BY xxhash64(path)) AS place"
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "path", "length", rank_expr
    )
    return dict(files_df.filter(f"place < {fraction}").drop("place").collect())


class Files:
    """A wrapper around the Hadoop file system that contains `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._temporary: list[str] = []

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Qualify `path` with the scheme and root that Spark would use, for libraries with different defaults."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def size_in_bytes(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> Iterator[str]:
        """List entry names in `directory`, skipping marker and hidden files. A missing directory counts as empty."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def read_bytes(self, path: str) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(content)

    def make_temporary(self, directory: str) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))
        self._temporary.append(directory)

    def remove_temporary(self) -> None:
        """Delete the directories this instance created with `make_temporary`, without waiting for application exit."""
        while self._temporary:
            self._system.delete(self._path(self._temporary.pop()), True)
