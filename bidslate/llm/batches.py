"""Helpers for running NumPy transforms on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidslate.sources.files import Files
from bidslate.sources.warehouse import create_temp_dir

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**19

_CONTEXTS_WITH_PACKAGE: WeakSet = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package to the executors first."""

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused, so Arrow would otherwise retain this task's peak memory through later stages.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Skipped if it was loaded from an archive, which they already have."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{create_temp_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    Files(spark, zip_path).write_bytes(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about `target_size` bytes or list elements in `column`. Rows are never split."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
        )
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def slice_array(values: pa.Array, target_size: int = SLICE_BYTES) -> list[pa.Array]:
    """Apply `slice_batches` to a single array. An empty array produces one slice."""
    return [
        batch["values"]
        for batch in slice_batches(
            [pa.record_batch({"values": values})], "values", target_size
        )
    ] or [values]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to a NumPy object array. This is several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)
