"""A file-skipping index for looking up auctions by session or auction ID.

The index has two levels of Bloom filters with independent hashes: one filter per day and one per file of that day. An
ID probes a day's file filters only if it passes the day filter. It is therefore tested against each day rather than
every file, and the false positive rate per file is below 1 in 10^10.

The index is append-only. Each immutable *segment* covers a batch of files that had not been indexed yet.
"""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from bidslate.functions.literals import is_one_of
from bidslate.operators import bloom
from bidslate.operators.auctions import parse_auctions
from bidslate.operators.relational import aggregate, with_sql_columns
from bidslate.operators.skew import broadcast_if_small
from bidslate.session import run_concurrently
from bidslate.sources.daily_ids import DAY_KEY, EXPLODE_IDS_EXPR, ID_TAGS
from bidslate.sources.files import FILE_KEY_EXPR
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import Warehouse, materialize, scratch_folder

FILES_PER_SEGMENT = 10_000

# A day is scanned in full if pruning its files would take more than this many probes per ID stored in them.
PROBES_PER_STORED_ID = 16

_SEGMENT_DAY_KEY = ["segment", *DAY_KEY]
_TABLE_SCHEMAS = {
    "day_filters": bloom.BLOCK_SCHEMA,
    "file_filters": f"file_key bigint, {bloom.BLOCK_SCHEMA}",
    "files": "file_key bigint, id_count bigint",
}


class FileChangedError(RuntimeError):
    """Raised when a log file is rewritten between being listed and being indexed."""


class FileIndex:
    """An index of the auction log's current files. Entries for deleted or rewritten files are ignored."""

    def __init__(self, inputs: InputReader, warehouse: Warehouse):
        self._inputs = inputs
        self._warehouse = warehouse.within("id_file_index")
        self._listing = materialize(inputs.list_files("auctions"))

    def update(self) -> None:
        """Index new files without opening any others. An interrupted update keeps its completed segments."""
        new_files_df = self._listing.join(self._read("files"), "file_key", "left_anti")
        for batch in batched(
            sorted(new_files_df.select("path", "file_key").collect()), FILES_PER_SEGMENT
        ):
            self._add_segment(dict(batch))

    def locate(self, ids_df: DataFrame) -> DataFrame:
        """Index new files, then return each `path` and `partition_date` that may contain a given (`id_kind`, `id`)."""
        self.update()
        files_df = self._read("files").join(self._listing, "file_key")
        probes_df = ids_df.selectExpr("id_kind", "xxhash64(id) AS id_hash").distinct()
        day_hits_df = materialize(
            bloom.probe_filters(probes_df, self._read("day_filters"), ["id_kind"])
        )
        budgets_df = aggregate(
            files_df,
            _SEGMENT_DAY_KEY,
            f"{PROBES_PER_STORED_ID} * avg(id_count) AS budget",
        )
        days_df = materialize(
            aggregate(day_hits_df, _SEGMENT_DAY_KEY, "count(*) AS probes").join(
                budgets_df, _SEGMENT_DAY_KEY
            )
        )
        full_scan_files_df = files_df.join(
            days_df.filter("probes > budget"), _SEGMENT_DAY_KEY, "left_semi"
        )

        sparse_days_df = broadcast_if_small(days_df.filter("probes <= budget"))
        file_probes_df, filters_df = (
            df.join(sparse_days_df, _SEGMENT_DAY_KEY, "left_semi")
            for df in (day_hits_df, self._read("file_filters"))
        )
        file_hits_df = (
            bloom.probe_filters(
                _rehash_ids(file_probes_df), filters_df, _SEGMENT_DAY_KEY
            )
            .select("file_key", "partition_date")
            .distinct()
        )
        matched_files_df = files_df.join(
            file_hits_df, file_hits_df.columns, "left_semi"
        )
        return (
            full_scan_files_df.unionByName(matched_files_df)
            .select("path", "partition_date")
            .distinct()
        )

    def auctions(self, ids_df: DataFrame) -> DataFrame:
        """Return all log rows that match `ids_df`, along with the other rows of the candidate files and days."""
        paths, days = (
            self.locate(ids_df)
            .selectExpr("collect_set(path)", "collect_set(partition_date)")
            .first()
        )
        return self._inputs.read_files("auctions", paths).filter(
            is_one_of("partition_date", days)
        )

    def _add_segment(self, file_keys: dict[str, int]) -> None:
        """Index the given files as a new segment. The file list is written last and commits the segment."""
        spark = self._inputs.spark
        existing_segments = (
            int(segment)
            for name in _TABLE_SCHEMAS
            for segment in self._warehouse.partition_values(name)
        )
        write_table = partial(self._write, max(existing_segments, default=0) + 1)
        auctions_df = with_sql_columns(
            self._inputs.read_files("auctions", file_keys), file_key=FILE_KEY_EXPR
        )
        ids_df = parse_auctions(auctions_df, list(ID_TAGS.values())).selectExpr(
            "file_key", "partition_date", EXPLODE_IDS_EXPR
        )
        group_keys = ["file_key", *DAY_KEY]
        with scratch_folder(spark) as scratch_dir:
            scratch = Warehouse(spark, scratch_dir)
            raw_hashes_df = ids_df.filter("id IS NOT NULL").selectExpr(
                *group_keys, "xxhash64(id) AS id_hash"
            )
            hashes_df = scratch.store("hashes", raw_hashes_df.distinct())
            counts_df = scratch.store(
                "counts", aggregate(hashes_df, group_keys, "count(*) AS id_count")
            )
            is_listed = is_one_of("file_key", file_keys.values())
            if not counts_df.filter(f"NOT {is_listed}").isEmpty():
                raise FileChangedError(
                    "a file of the auction log changed while it was being indexed; run the job again"
                )
            run_concurrently(
                spark,
                lambda: write_table(
                    "day_filters", bloom.build_filters(hashes_df, DAY_KEY)
                ),
                lambda: write_table(
                    "file_filters",
                    bloom.build_filters(_rehash_ids(hashes_df), group_keys),
                ),
            )
            write_table(
                "files",
                self._listing.filter(is_listed)
                .select("file_key")
                .join(counts_df, "file_key", "left"),
            )

    def _write(self, segment: int, name: str, df: DataFrame) -> None:
        self._warehouse.replace_partitions(
            name, with_sql_columns(df, segment=f"{segment}L"), [{"segment": segment}]
        )

    def _read(self, name: str) -> DataFrame:
        segments = (
            {"segment": segment}
            for segment in self._warehouse.partition_values("files")
        )
        committed_segments = [
            segment
            for segment in segments
            if self._warehouse.is_finished("files", segment)
        ]
        schema = f"id_kind string, partition_date date, {_TABLE_SCHEMAS[name]}, segment bigint"
        return self._warehouse.read(name, schema, committed_segments)


def _rehash_ids(hashes_df: DataFrame) -> DataFrame:
    return with_sql_columns(hashes_df, id_hash="xxhash64(id_hash, 0)")
