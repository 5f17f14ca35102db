"""Archive web pages as WARC records in seekable Zstandard bundles, and read them back by full scan or by record id.

An archive is a folder of `bundles/*.warc.zst` and an `index` table that maps each record id to its bundle, its frame
and its offset in that frame. Tasks write the bundles and Spark commits the index. Readers only follow the index, and
bundles are content-addressed, so a failed or retried task cannot corrupt an archive.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from bidslate.llm.batches import Batches, map_batches, slice_batches
from bidslate.llm.groups import salted_join
from bidslate.llm.seekable import BundleReader, BundleWriter
from bidslate.llm.tables import temporary_tables
from bidslate.llm.warc_records import WarcRecord
from bidslate.operators.relational import aggregate, with_sql_columns
from bidslate.operators.skew import disable_broadcast, get_shuffle_partitions
from bidslate.sources.files import Files

BUNDLE_RECORDS = 100_000
FRAMES_PER_READ = 16

# Hadoop URI schemes mapped to their pyarrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to_url": pa.string(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive write settings. Smaller frames make single records cheaper to fetch, and larger ones compress better."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 64 * 2**20
    level: int = 3
    min_revisit_bytes: int = 100


@dataclass(frozen=True)
class WarcArchive:
    """An archive in `folder`, which must be on a filesystem that Spark and pyarrow can access from every executor."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages_df: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        layout: ArchiveLayout = ArchiveLayout(),
    ) -> WarcArchive:
        """Write one WARC record per row from its `page_id`, `url` and `html`.

        Fails before reading any page if pyarrow cannot open the filesystem. Also fails if the archive already exists.
        Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is the response and
        the others are revisit records. Null html becomes an empty payload, a null or empty url becomes `about:blank`,
        and null ids sort last. Rows that tie on the smallest id are all responses, and duplicate rows produce duplicate
        records with the same record id. Other columns are ignored, and empty input produces an archive with no bundles.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        uri = _resolve_bundles_uri(pages_df.sparkSession, folder)
        FileSystem.from_uri(uri)
        with temporary_tables(pages_df.sparkSession) as materialize:
            enriched_df = _add_record_metadata(pages_df)
            eligible_df = enriched_df.where(
                f"payload_bytes >= {layout.min_revisit_bytes}"
            )
            original_expr = "min(struct(page_id IS NULL AS is_last, page_id, record_id, url)) AS original"
            duplicates_df = aggregate(
                eligible_df, ["payload_digest"], original_expr, "count(*) AS members"
            ).where("members > 1")
            records_df = _mark_revisits(
                salted_join(
                    enriched_df,
                    materialize(duplicates_df),
                    "payload_digest",
                    "record_id",
                    "left",
                )
            )
            sorted_df = records_df.select(*WarcRecord._fields).sortWithinPartitions(
                "page_id", "record_id"
            )
            write_partition = partial(_write_bundles, uri=uri, date=date, layout=layout)
            index_df = map_batches(
                sorted_df, write_partition, from_arrow_schema(_INDEX_SCHEMA)
            )
            index_df.write.parquet(f"{folder}/index")
        return cls(pages_df.sparkSession, folder)

    def index(self) -> DataFrame:
        """Return each record's `bundle`, `frame`, `offset` and `length`, with its `record_id` and `page_id`."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self) -> DataFrame:
        """Read all records from the bundles, with one column per `WarcRecord` field."""
        return self._read(self.index())

    def fetch(self, ids_df: DataFrame) -> DataFrame:
        """Look up records by `record_id`, decompressing only their frames. Unknown ids are ignored."""
        return self._read(
            self.index().join(
                disable_broadcast(ids_df.select("record_id").distinct()), "record_id"
            )
        )

    def _read(self, index_df: DataFrame) -> DataFrame:
        """Read the indexed records, partitioning by frame range so that a bundle of any size is read in parallel."""
        uri = _resolve_bundles_uri(self.spark, self.folder)
        location_columns = ["bundle", "frame", "offset", "length"]
        bucketed_df = with_sql_columns(index_df, run=f"frame DIV {FRAMES_PER_READ}")
        partitioned_df = bucketed_df.repartition(
            get_shuffle_partitions(index_df), "bundle", "run"
        )
        sorted_df = partitioned_df.select(*location_columns).sortWithinPartitions(
            *location_columns
        )
        return map_batches(
            sorted_df,
            lambda batches: _read_warc_batches(batches, uri),
            from_arrow_schema(_RECORD_SCHEMA),
        )


def _add_record_metadata(pages_df: DataFrame) -> DataFrame:
    """Add the payload size, payload digest and record id.

    Record ids are name-based UUIDs, so a revisit can reference its response before either is written.
    """
    payloads_df = pages_df.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "make_valid_utf8(url) AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    hashed_df = with_sql_columns(
        payloads_df,
        payload_bytes="CAST(length(payload) AS bigint)",
        payload_digest="sha2(payload, 256)",
    )
    hash_expr = "md5(concat_ws(' ', payload_digest, coalesce(CAST(page_id AS string), ''), url))"
    uuid_expr = f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', 'urn:uuid:$1-$2-3$3-8$4-$5')"
    return with_sql_columns(hashed_df, record_id=uuid_expr)


def _mark_revisits(pages_df: DataFrame) -> DataFrame:
    linked_df = with_sql_columns(
        pages_df, original="IF(original.page_id <=> page_id, NULL, original)"
    )
    return with_sql_columns(
        linked_df,
        record_type="IF(original IS NULL, 'response', 'revisit')",
        payload="IF(original IS NULL, payload, NULL)",
        refers_to="original.page_id",
        refers_to_record="original.record_id",
        refers_to_url="original.url",
    )


def _write_bundles(
    batches: Batches, uri: str, date: str, layout: ArchiveLayout
) -> Batches:
    writer = BundleWriter(layout.frame_bytes, layout.level)
    entries = []
    for record in map(WarcRecord._make, _rows(slice_batches(batches, "payload"))):
        content = record.serialize(date)
        entries.append(
            (*writer.append(content), len(content), record.record_id, record.page_id)
        )
        if len(writer) >= layout.bundle_bytes or len(entries) >= BUNDLE_RECORDS:
            yield _commit_bundle(writer, entries, uri)
            writer = BundleWriter(layout.frame_bytes, layout.level)
            entries = []
    if entries:
        yield _commit_bundle(writer, entries, uri)


def _commit_bundle(
    writer: BundleWriter, entries: list[tuple], uri: str
) -> pa.RecordBatch:
    """Write the bundle to a temporary file, rename it once complete, and return its index entries."""
    content = writer.finish()
    bundle_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    fs, bundles_dir = FileSystem.from_uri(uri)
    fs.create_dir(bundles_dir)
    temp_path = f"{bundles_dir}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, f"{bundles_dir}/{bundle_name}")
    return _to_record_batch([(bundle_name, *entry) for entry in entries], _INDEX_SCHEMA)


def _read_warc_batches(batches: Batches, uri: str) -> Batches:
    fs, bundles_dir = FileSystem.from_uri(uri)
    for bundle_name, bundle_entries in groupby(_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as file:
            reader = BundleReader(file)
            for frame_index, frame_entries in groupby(bundle_entries, itemgetter(1)):
                frame = reader.frame(frame_index)
                yield _to_record_batch(
                    [
                        WarcRecord.parse(frame[offset : offset + length])
                        for _, _, offset, length in frame_entries
                    ],
                    _RECORD_SCHEMA,
                )


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified Hadoop path to a pyarrow URI."""
    scheme, _, rest = hadoop_path.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe=':/@')}"


def _resolve_bundles_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the bundles directory.

    Without the scheme of the cluster's default filesystem, pyarrow would write to each executor's local disk.
    """
    return to_arrow_uri(Files(spark, folder).qualified(f"{folder}/bundles"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
