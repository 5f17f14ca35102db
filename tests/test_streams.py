"""Tests that streaming jobs match batch results regardless of arrival order, micro-batching and restarts."""

import os
import random
from dataclasses import replace
from datetime import date
from itertools import product

import pytest

from bidslate import Run
from bidslate.plans import statistics_sql
from bidslate.streaming import (
    log_streams,
    log_streams_sql,
    table_streams,
    table_streams_sql,
)
from tests.awkward_logs import (
    LOOKUP_ROWS,
    make_edge_case_logs,
    make_won_session_logs,
    write_inputs,
    write_table,
)
from tests.compare import assert_matches_sql, assert_same_rows

STREAMS = {
    log_streams.stream_auction_ingest: (["auctions"], log_streams_sql.INGEST_OUTCOMES),
    log_streams.stream_session_devices: (
        ["page_hits"],
        log_streams_sql.SESSION_DEVICES_WITH_HITS,
    ),
    log_streams.stream_sliding_bidder_revenue: (
        ["wins"],
        log_streams_sql.SLIDING_BIDDER_REVENUE,
    ),
    log_streams.stream_auction_win_join: (
        ["auctions", "wins"],
        log_streams_sql.FILL_BY_TEST_GROUP,
    ),
    table_streams.stream_traffic_stats: (["auctions"], statistics_sql.TRAFFIC_STATS),
    table_streams.stream_bidder_stats: (["wins"], statistics_sql.BIDDER_STATS),
    table_streams.stream_serving_rules: (["auctions"], table_streams_sql.SERVING_RULES),
}
TABLE_STREAMS = list(STREAMS)[4:]


def make_window_boundary_logs() -> dict[str, list[tuple]]:
    """Return the edge-case logs for the days at both window boundaries, where sessions enter and leave the window."""
    return {
        name: [
            row for row in rows if not date(2024, 7, 23) < row[-1] < date(2024, 10, 8)
        ]
        for name, rows in make_edge_case_logs().items()
    }


@pytest.mark.parametrize("job", STREAMS)
def test_out_of_order_batches_match_reference_after_crash_recovery(
    spark, tmp_path, job
):
    streamed_logs, reference_sql = STREAMS[job]
    data_dir = tmp_path / "data"
    run = Run(warehouse=str(tmp_path / "warehouse"))
    logs = make_window_boundary_logs()
    for name, rows in {**LOOKUP_ROWS, **logs}.items():
        if name in streamed_logs:
            random.Random(1).shuffle(rows)
        else:
            write_table(data_dir / f"{name}.parquet", name, rows)

    def write_batches(*batch_ids: int) -> None:
        for name in streamed_logs:
            for batch_id in batch_ids:
                write_table(
                    data_dir / f"{name}.parquet" / f"{batch_id}.parquet",
                    name,
                    logs[name][batch_id::3],
                )

    write_batches(0, 1)
    job(spark, str(data_dir), run=run, files_per_batch=1)
    # Simulate a crash after the second batch is written but before its checkpoint commit, so Spark replays it.
    (last_commit,) = tmp_path.glob("warehouse/**/checkpoint/commits/1")
    last_commit.unlink()
    last_commit.with_name(".1.crc").unlink(missing_ok=True)
    write_batches(2)
    assert_matches_sql(
        job(spark, str(data_dir), run=run, files_per_batch=1),
        str(data_dir),
        reference_sql,
    )
    assert not list(tmp_path.glob("warehouse/**/checkpoint/state"))


@pytest.mark.parametrize(
    ("job", "reuse"), list(zip(TABLE_STREAMS, (False, True, False)))
)
def test_updates_incrementally_as_logs_grow_and_processing_date_advances(
    spark, tmp_path, job, reuse
):
    data_dir = tmp_path / "data"
    run = Run(warehouse=str(tmp_path / "warehouse"), reuse=reuse)
    logs = make_window_boundary_logs()
    for name, rows in LOOKUP_ROWS.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    for rows in logs.values():
        random.Random(2).shuffle(rows)
    # Most rows arrive in the first batch, so later batches affect only some of the sessions.
    for batch_id, row_slice in enumerate([slice(40, None), slice(40)]):
        for name, rows in logs.items():
            write_table(
                data_dir / f"{name}.parquet" / f"{batch_id}.parquet",
                name,
                rows[row_slice],
            )
        job(spark, str(data_dir), run=replace(run, processing_date=date(2024, 10, 9)))
    result_df = job(spark, str(data_dir), run=run)
    assert_matches_sql(result_df, str(data_dir), STREAMS[job][1])
    assert len(list(tmp_path.glob("warehouse/**/checkpoint"))) == 1

    # Corrupt the logs while preserving file sizes and timestamps, so that any rescan would fail.
    for file in data_dir.glob("*/*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    files_before = set(tmp_path.glob("warehouse/**/part-*"))
    assert_same_rows(job(spark, str(data_dir), run=run).collect(), result_df.collect())
    assert set(tmp_path.glob("warehouse/**/part-*")) == files_before


@pytest.mark.parametrize("job", [log_streams.stream_session_devices, *TABLE_STREAMS])
def test_micro_batch_scans_only_partitions_containing_its_sessions(
    spark, tmp_path, job
):
    data_dir = tmp_path / "data"
    run = Run(warehouse=str(tmp_path / "warehouse"))
    days = [date(2024, 8, 6), date(2024, 8, 20), date(2024, 9, 17), date(2024, 10, 9)]
    logs = make_won_session_logs((day, "ash", 1) for day in days for _ in range(40))
    # Each day has one visitor with an undefined session ID, and one September session reappears on the last day.
    for number, row in enumerate(logs["auctions"][::40]):
        row[4][1:3] = "fs_session_id=undefined", f"fs_clientservermask=22{number}"
    logs["auctions"][-1][4][1] = "fs_session_id=s100"
    logs["page_hits"] = [
        (row[4][1].partition("=")[2], "phone", "droid", row[-1])
        for row in logs["auctions"]
    ]
    logs["page_hits"].append(("s101", "desktop", "win", days[-1]))

    def write_partitions(*partition_dates: date) -> None:
        for name, day in product(logs, partition_dates):
            file = (
                data_dir
                / f"{name}.parquet"
                / f"partition_date={day}"
                / "part-0.parquet"
            )
            write_table(file, name, [row for row in logs[name] if row[-1] == day])

    for name, rows in LOOKUP_ROWS.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    write_partitions(*days[:-1])
    job(spark, str(data_dir), run=run)
    # Corrupt August's input and warehouse files, keeping the Parquet footers intact so that row counts still work.
    august_files = {
        file: file.read_bytes() for file in tmp_path.glob("**/*=2024-08-*/part-*")
    }
    for file, content in august_files.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    write_partitions(days[-1])
    result_df = job(spark, str(data_dir), run=run)
    for file, content in august_files.items():
        file.write_bytes(content)
    assert len(august_files) > 6
    assert_matches_sql(
        result_df, write_inputs(tmp_path / "whole", logs), STREAMS[job][1]
    )


def test_streams_single_file_log(spark, awkward_dir):
    result_df = log_streams.stream_sliding_bidder_revenue(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, log_streams_sql.SLIDING_BIDDER_REVENUE)
