"""Test that watermarked streams emit each result exactly once, evict its state, and match the batch result."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from bidslate import Run
from bidslate.streaming import closing_streams_sql, stateful
from bidslate.streaming.closing_streams import (
    stream_closed_days,
    stream_idle_sessions,
    stream_session_spells,
)
from tests.awkward_logs import (
    LOOKUP_ROWS,
    make_edge_case_logs,
    epoch_millis,
    write_table,
)
from tests.compare import assert_matches_sql

EXPECTED_SQL_BY_STREAM = {
    stream_idle_sessions: closing_streams_sql.VISITS,
    stream_session_spells: closing_streams_sql.SPELLS,
    stream_closed_days: closing_streams_sql.DAY_TOTALS_BY_OUTCOME,
}
FIRST_DAY = date(2024, 10, 1)


def make_auction(
    session_id: str,
    hour: float,
    arrival_day: int,
    offset_millis: int = 0,
    group: str = "control",
) -> tuple:
    """Build an auction row. `hour` and `arrival_day` are offsets from the start of `FIRST_DAY`."""
    tags = [f"fs_session_id={session_id}", f"fs_testgroup={group}", "floors_rtt=1"]
    return (
        epoch_millis(FIRST_DAY, hour) + offset_millis,
        "top",
        "US",
        "a.example",
        tags,
        FIRST_DAY + timedelta(arrival_day),
    )


class AuctionFeed:
    """Test source that writes auction files one at a time and runs a streaming job after each."""

    def __init__(self, spark, base_dir: Path, job, page_hits=()):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.data_dir = str(base_dir / "data")
        for name, rows in {**LOOKUP_ROWS, "page_hits": page_hits}.items():
            write_table(base_dir / "data" / f"{name}.parquet", name, rows)
        self.files: list[Path] = []

    def deliver(self, rows: list[tuple]):
        self.files.append(
            Path(self.data_dir, "auctions.parquet", f"{len(self.files)}.parquet")
        )
        write_table(self.files[-1], "auctions", rows)
        return self.job(
            self.spark, self.data_dir, run=Run(warehouse=str(self.folder / "tables"))
        )

    def stored(self, name: str, source_format: str = "parquet", **options):
        (location,) = self.folder.glob(f"tables/**/{name}")
        return self.spark.read.load(str(location), source_format, **options)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_handles_partial_day_batches_and_crash_without_rereading_files(
    spark, tmp_path, job
):
    logs = make_edge_case_logs()
    feed = AuctionFeed(spark, tmp_path, job, logs["page_hits"])
    rng = random.Random(1)
    rows = sorted(logs["auctions"], key=lambda row: (row[-1], rng.random()))
    feed.deliver(rows[:2500])
    output_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("tables/**/part-*")
    }
    # Corrupt the first file so that any attempt to reread it fails.
    original_bytes = feed.files[0].read_bytes()
    feed.files[0].write_bytes(bytes(len(original_bytes)))
    feed.deliver(rows[2500:3000])
    # Simulate a crash after the last batch writes its output but before Spark commits it to the checkpoint.
    last_commit = max(tmp_path.glob("tables/**/checkpoint/commits/[0-9]"))
    for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
        commit_file.unlink()
    result = feed.deliver(rows[3000:])
    feed.files[0].write_bytes(original_bytes)
    assert_matches_sql(result, feed.data_dir, EXPECTED_SQL_BY_STREAM[job])
    assert output_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in output_mtimes.items()
    )


def test_visit_is_emitted_and_evicted_exactly_when_no_event_can_extend_it(
    spark, tmp_path
):
    feed = AuctionFeed(spark, tmp_path, stream_idle_sessions)

    def collect_counts(df) -> list[tuple]:
        return sorted(map(tuple, df.select("fs_session_id", "auction_count").collect()))

    gap_boundary_rows = [
        make_auction("exact", 1, 0),
        make_auction("exact", 1.5, 0),
        make_auction("over", 1, 0),
        make_auction("over", 1.5, 0, 1),
    ]
    before_midnight_rows = [
        make_auction("reachable", 23.5, 0),
        make_auction("ended", 23.5, 0, -1),
    ]
    feed.deliver(
        [
            *gap_boundary_rows,
            *before_midnight_rows,
            make_auction("joined", 5, 0),
            make_auction("joined", 6, 1),
        ]
    )
    out_of_order_rows = [make_auction("joined", 5.5, 1), make_auction("joined", 4.5, 1)]
    feed.deliver(
        [*out_of_order_rows, make_auction("new", 48, 2), make_auction("future", 9e4, 2)]
    )
    assert collect_counts(feed.stored("visits")) == [
        ("ended", 1),
        ("exact", 2),
        ("joined", 4),
        ("over", 1),
        ("over", 1),
    ]
    state = feed.stored("checkpoint", "statestore").collect()
    assert sorted(row.key.fs_session_id for row in state) == ["new", "reachable"]
    result = feed.deliver([make_auction("reachable", 24, 2)])
    assert collect_counts(result.exceptAll(feed.stored("visits").drop("month"))) == [
        ("new", 1),
        ("reachable", 2),
    ]


def test_placeholder_id_sessions_are_merged_before_shuffle(
    spark, tmp_path, monkeypatch
):
    queries, original_drain = [], stateful.drain
    monkeypatch.setattr(
        stateful,
        "drain",
        lambda *args: queries.append(original_drain(*args)) or queries[-1],
    )
    rows = [make_auction("undefined", i / 2000, 0) for i in range(30_000)]
    (visit,) = (
        AuctionFeed(spark, tmp_path, stream_idle_sessions).deliver(rows).collect()
    )
    assert visit.auction_count == 30_000
    _, pre_shuffle_plan = (
        queries[0]
        ._jsq.explainInternal(False)
        .split("Exchange hashpartitioning(fs_session_id", 1)
    )
    assert "MergingSessions" in pre_shuffle_plan


def collect_spells(df) -> list[tuple]:
    sorted_df = df.orderBy("fs_session_id", "start_ts")
    return sorted_df.select(
        "fs_session_id", "fs_testgroup", "auction_count", "ends_in_switch"
    ).collect()


def test_out_of_order_row_splits_spell_and_timeouts_evict_idle_sessions(
    spark, tmp_path, monkeypatch
):
    feed = AuctionFeed(spark, tmp_path, stream_session_spells)
    before_midnight_rows = [
        make_auction("reachable", 23.4, 0),
        make_auction("reachable", 23.5, 0),
        make_auction("ended", 23.5, 0, -1),
    ]
    result = feed.deliver(
        [
            make_auction("cut", 1, 0),
            make_auction("cut", 1.2, 0),
            make_auction("mixed", 2, 0),
            *before_midnight_rows,
        ]
    )
    assert collect_spells(result)[0] == ("cut", "control", 2, False)

    # Simulate a cluster configuration change: sessions must still map to their existing state.
    monkeypatch.setattr(stateful, "SHARDS_PER_PARTITION", 7)
    feed.deliver(
        [
            make_auction("cut", 1.1, 1, group="experiment"),
            make_auction("mixed", 2, 1, 9999, group="experiment"),
        ]
    )
    feed.deliver([make_auction("new", 48, 2), make_auction("future", 9e4, 2)])
    emitted_spells = collect_spells(feed.stored("spells"))
    assert emitted_spells == [
        ("cut", "control", 1, True),
        ("cut", "experiment", 1, True),
        ("cut", "control", 1, False),
        ("ended", "control", 1, False),
        ("mixed", None, 2, False),
    ]
    assert feed.stored("checkpoint", "statestore").count() == 2

    result = feed.deliver([make_auction("reachable", 24, 2, group="optimised")])
    extended_session_spells = [
        ("reachable", "control", 2, True),
        ("reachable", "optimised", 1, False),
    ]
    assert collect_spells(result) == [
        *emitted_spells,
        ("new", "control", 1, False),
        *extended_session_spells,
    ]


def test_placeholder_id_is_split_across_partitions_with_time_bounded_state(
    spark, tmp_path
):
    rows = [make_auction("undefined", 1, 0, 2 * i) for i in range(30_000)]
    feed = AuctionFeed(spark, tmp_path, stream_session_spells)
    result = feed.deliver(
        [(*row[:2], f"C{i % 10}", *row[3:]) for i, row in enumerate(rows)]
    )
    assert collect_spells(result) == [("undefined", "control", 3000, False)] * 10
    state = feed.stored("checkpoint", "statestore").collect()
    assert len({row.partition_id for row in state}) > 2
    assert sum(len(row.value.groupState.moments) for row in state) < 30_000


def test_only_accepted_rows_close_a_day_and_evict_its_sessions(spark, tmp_path):
    feed = AuctionFeed(spark, tmp_path, stream_closed_days)

    def collect_totals(df) -> set[tuple]:
        return {
            (outcome, day and day.day, *counts)
            for outcome, day, _, *counts in df.collect()
        }

    accepted_rows = [
        make_auction("a", 1, 0),
        make_auction("a", 2, 1),
        make_auction("", 3, 1),
        make_auction("b", 47.9, 2),
    ]
    result = feed.deliver(
        [*accepted_rows, make_auction("future", 9e4, 2), make_auction("late", 4, 2)]
    )
    excluded_totals = {("rejected", None, 1, None), ("late", 1, 1, None)}
    assert collect_totals(result) == {
        ("open", 1, 3, None),
        ("open", 2, 1, None),
        *excluded_totals,
    }
    feed.deliver([make_auction("c", 48, 2)])
    assert collect_totals(feed.stored("day_totals")) == {("closed", 1, 3, 2)}
    feed.deliver([make_auction("d", 96, 4)])
    closed_totals = {("closed", 1, 3, 2), ("closed", 2, 1, 1), ("closed", 3, 1, 1)}
    assert collect_totals(feed.stored("day_totals")) == closed_totals | excluded_totals
    assert [
        row.key.fs_session_id
        for row in feed.stored("checkpoint", "statestore", operatorId=1).collect()
    ] == ["d"]


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_rows_for_closed_day_raise_late_data_error(spark, tmp_path, job):
    feed = AuctionFeed(spark, tmp_path, job)
    feed.deliver([make_auction("a", 130, 5)])
    for rows in ([make_auction("b", 1, 0)], []):
        with pytest.raises(stateful.LateDataError):
            feed.deliver(rows)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_matches_sql_on_empty_logs(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, EXPECTED_SQL_BY_STREAM[job])
