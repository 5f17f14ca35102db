"""Test that the per-file ID index finds every file containing an ID, skips the rest, and tracks log changes."""

from __future__ import annotations

import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from bidslate import Run
from bidslate.operators import bloom
from bidslate.plans.log_ids import delivery_impact
from bidslate.plans.log_ids_sql import DELIVERY_IMPACT
from bidslate.sources import file_index
from bidslate.sources.file_index import FileChangedError, FileIndex
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import Warehouse
from tests.awkward_logs import epoch_millis, write_table
from tests.compare import assert_matches_sql, assert_same_rows

TODAY = date(2024, 10, 10)


def write_auction_file(
    data_dir: Path, name: str, ids: list[str], day: date = TODAY
) -> Path:
    """Write a Parquet file with one row per ID `x`, using auction ID `a{x}` and session ID `s{x}`."""
    tag_lists = (
        [f"fs_auction_id=a{suffix}", f"fs_session_id=s{suffix}"] for suffix in ids
    )
    file = data_dir / "auctions.parquet" / f"{name}.parquet"
    write_table(
        file,
        "auctions",
        [
            (epoch_millis(day), "top", "US", "a.example", tags, day)
            for tags in tag_lists
        ],
    )
    return file


def corrupt_file(file: Path) -> None:
    """Zero out a file while preserving its size and mtime, so it appears unchanged but fails to read."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def open_index(spark, data_dir: Path) -> FileIndex:
    return FileIndex(
        InputReader(spark, str(data_dir)), Warehouse(spark, str(data_dir / "tables"))
    )


def locate_files(index: FileIndex, ids_df) -> set[str]:
    return {Path(row.path).stem for row in index.locate(ids_df).collect()}


@pytest.fixture
def sessions(table):
    return lambda *ids: table(
        "id_kind string, id string", *(("session", f"s{suffix}") for suffix in ids)
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_delivery_impact_matches_join_against_full_log(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(delivery_impact(spark, data_dir), data_dir, DELIVERY_IMPACT)


def test_delivery_impact_reads_only_new_and_matching_files(spark, tmp_path):
    files = {
        name: write_auction_file(
            tmp_path,
            name,
            [f"{name}-{i}" for i in (0, 0, 1, 2)],
            TODAY - timedelta(days_ago),
        )
        for days_ago in range(1, 21)
        for name in (f"{days_ago}-early", f"{days_ago}-late")
    }
    open_index(spark, tmp_path).update()
    for name in files.keys() - {"1-late", "15-early"}:
        corrupt_file(files[name])
    write_auction_file(tmp_path, "today", ["new"])
    wins = [
        ("anew", "top", 1),
        ("a15-early-0", "top", 2),
        ("a15-early-0", "top", 3),
        ("a15-early-1", "rail", 9),
    ]
    write_table(
        tmp_path / "wins.parquet",
        "wins",
        [(*key, "ash", revenue * 10**7, TODAY) for *key, revenue in wins],
    )
    hit_session_ids = ["s1-late-2", "a3-late-2", "undefined", None]
    write_table(
        tmp_path / "page_hits.parquet",
        "page_hits",
        [(session_id, None, None, TODAY) for session_id in hit_session_ids],
    )
    assert_same_rows(
        delivery_impact(
            spark, str(tmp_path), run=Run(days=1, warehouse=str(tmp_path / "tables"))
        ).collect(),
        [
            ("wins", TODAY, TODAY, 1, 1, 1.0, False),
            ("wins", TODAY, TODAY - timedelta(15), 2, 4, 10.0, True),
            ("page_hits", TODAY, TODAY - timedelta(1), 1, 1, 0.0, False),
        ],
    )


def test_file_filter_rejects_day_filter_false_positives(spark, tmp_path):
    write_auction_file(tmp_path, "full", list(map(str, range(2**12))))
    index = open_index(spark, tmp_path)
    absent_ids_df = spark.range(1_500_000).selectExpr(
        "'session' AS id_kind", "concat('x', id) AS id"
    )
    assert locate_files(index, absent_ids_df) == set()
    probes_df = absent_ids_df.selectExpr("id_kind", "xxhash64(id) AS id_hash")
    assert not bloom.probe_filters(
        probes_df, index._read("day_filters"), ["id_kind"]
    ).isEmpty()


def test_day_with_many_lookup_ids_falls_back_to_full_scan(
    spark, tmp_path, sessions, monkeypatch
):
    monkeypatch.setattr(file_index, "PROBES_PER_STORED_ID", 1)
    for name, days_ago in (("abc", 0), ("d", 0), ("ef", 1), ("gh", 1)):
        write_auction_file(tmp_path, name, list(name), TODAY - timedelta(days_ago))
    assert locate_files(open_index(spark, tmp_path), sessions(*"abce")) == {
        "abc",
        "d",
        "ef",
    }


def test_rewritten_file_is_reindexed_unless_modified_during_update(
    spark, tmp_path, sessions
):
    write_auction_file(tmp_path, "one", ["old"])
    open_index(spark, tmp_path).update()
    write_auction_file(tmp_path, "one", ["passing"])
    index = open_index(spark, tmp_path)
    write_auction_file(tmp_path, "one", ["new", "other"])
    with pytest.raises(FileChangedError):
        index.update()
    index = open_index(spark, tmp_path)
    assert (
        locate_files(index, sessions("old")),
        locate_files(index, sessions("new")),
    ) == (set(), {"one"})


def test_interrupted_update_keeps_completed_segments(
    spark, tmp_path, sessions, monkeypatch
):
    files = [
        write_auction_file(tmp_path, name, ids)
        for name, ids in (("a", ["a"]), ("b", []), ("c", ["c"]))
    ]
    original_write = FileIndex._write

    def fail_on_second_manifest(index, segment, name, df):
        if (segment, name) == (2, "files"):
            raise InterruptedError
        original_write(index, segment, name, df)

    monkeypatch.setattr(file_index, "FILES_PER_SEGMENT", 2)
    monkeypatch.setattr(FileIndex, "_write", fail_on_second_manifest)
    with pytest.raises(InterruptedError):
        open_index(spark, tmp_path).update()
    for file in files[:2]:
        corrupt_file(file)
    assert locate_files(open_index(spark, tmp_path), sessions("a", "c")) == {"a", "c"}


def test_handles_partition_directories_and_glob_characters_in_file_names(
    spark, tmp_path, sessions
):
    expected_df = spark.read.parquet(
        str(write_auction_file(tmp_path / "plain", "all", ["x"]))
    )
    partition_dir = (
        tmp_path / "the logs" / "auctions.parquet" / f"partition_date={TODAY}"
    )
    partition_dir.mkdir(parents=True)
    expected_df.drop("partition_date").toPandas().to_parquet(
        partition_dir / "part [1] {a,b} 100%.parquet"
    )
    actual_df = open_index(spark, tmp_path / "the logs").auctions(sessions("x"))
    assert actual_df.collect() == expected_df.collect()
