"""Test Bloom filters and Misra-Gries summaries of log IDs against exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from bidslate import Run
from bidslate.operators import bloom, frequent
from bidslate.plans.ingest_sql import PARSED_AUCTIONS
from bidslate.plans.log_ids import ID_REFERENCES, approx_hot_ids, index_log_ids
from bidslate.plans.study import StageBuilder
from bidslate.sources.daily_ids import ID_TAGS
from bidslate.sources.warehouse import materialize
from tests.awkward_logs import LOOKUP_ROWS, write_table
from tests.compare import connect

DAYS = [date(2024, 10, day) for day in (7, 8, 9, 10)]


def count_ids_by_day(data_dir: str, table: str, column: str) -> dict[date, Counter]:
    counts_by_day = defaultdict(Counter)
    for day, value in (
        connect(data_dir)
        .sql(f"SELECT partition_date, {column} FROM {table}")
        .fetchall()
    ):
        counts_by_day[day].update([] if value is None else [value])
    return counts_by_day


def write_day(data_dir, day: date, session_ids: list[str]) -> None:
    rows = [
        (0, "top", "US", "a.example", [f"fs_session_id={session_id}"], day)
        for session_id in session_ids
    ]
    write_table(data_dir / "auctions.parquet" / f"{day}.parquet", "auctions", rows)


def corrupt_tags(spark, data_dir, day: date) -> None:
    """Rewrite a day's `kvps` column with the wrong type, so rows can still be counted but reading tags fails."""
    file = data_dir / "auctions.parquet" / f"{day}.parquet"
    spark.read.parquet(str(file)).selectExpr(
        "1 AS kvps", "partition_date"
    ).toPandas().to_parquet(file)


def test_bloom_filters_of_any_size_have_no_false_negatives_and_few_false_positives(
    spark,
):
    def make_hashes(start: int, end: int):
        part_expr = "CASE WHEN id < 3 THEN 'tiny' WHEN id < 1027 THEN 'small' ELSE 'full' END AS part"
        return spark.range(start, end).selectExpr(
            "xxhash64(string(id)) AS id_hash", part_expr
        )

    members_df = make_hashes(0, 1027 + 2**16)
    filters_df = materialize(bloom.build_filters(members_df, ["part"]))
    assert dict(filters_df.groupBy("part").count().collect()) == {
        "tiny": 1,
        "small": 64,
        "full": 4096,
    }
    assert (
        bloom.probe_filters(members_df, filters_df, ["part"]).count()
        == members_df.count()
    )
    assert (
        bloom.probe_filters(
            make_hashes(10**6, 2 * 10**6).drop("part"), filters_df
        ).count()
        < 3 * 10
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_index_finds_every_stored_day_containing_a_delivered_id(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = {tuple(row[:3]): row for row in index_log_ids(spark, data_dir).collect()}
    expected = {
        (kind, delivery_date, stored_date): (len(ids), len(ids.keys() & stored_ids))
        for kind, reference in ID_REFERENCES.items()
        for delivery_date, ids in count_ids_by_day(data_dir, *reference).items()
        for stored_date, stored_ids in count_ids_by_day(
            data_dir, f"({PARSED_AUCTIONS})", ID_TAGS[kind]
        ).items()
        if ids and stored_date <= delivery_date
    }
    assert {key: row.id_count for key, row in actual.items()} == {
        key: id_count for key, (id_count, _) in expected.items()
    }
    false_positive_counts = [
        actual[key].candidate_count - match_count
        for key, (_, match_count) in expected.items()
    ]
    assert (
        min(false_positive_counts, default=0) == 0 and sum(false_positive_counts) <= 3
    )


def test_merged_summaries_respect_error_bound_and_capacity(spark, monkeypatch):
    monkeypatch.setattr(frequent, "BUFFERED_ROWS", 1)
    df = spark.range(150_000, numPartitions=5).selectExpr(
        "IF(id % 100 = 0, NULL, id % 2) AS day",
        "CASE WHEN id % 9 = 0 THEN NULL WHEN id < 9000 THEN 'burst' ELSE string(floor(pow(rand(1), -2))) END AS id",
    )
    exact_counts = defaultdict(Counter)
    for day, value, count in (
        df.dropna(subset="id").groupBy("day", "id").count().collect()
    ):
        exact_counts[day][value] = count
    summaries = frequent.build_frequency_summaries(df, ["day"], 30).collect()
    assert {summary.day: summary.total for summary in summaries} == {
        day: counts.total() for day, counts in exact_counts.items()
    }
    for day, total, error_bound, counters in summaries:
        estimates = dict(counters)
        assert (
            "burst" in estimates
            and len(estimates) <= 30
            and 0 < error_bound <= total / 31
        )
        assert all(
            0 <= count - estimates.get(value, 0) <= error_bound
            for value, count in exact_counts[day].items()
        )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_every_window_reports_hot_ids_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hot_ids_by_window = defaultdict(dict)
    for row in approx_hot_ids(spark, data_dir).collect():
        hot_ids_by_window[tuple(row[:3])][row.id] = row
    for kind, tag in ID_TAGS.items():
        counts_by_day = count_ids_by_day(data_dir, f"({PARSED_AUCTIONS})", tag)
        for end_date, lookback_days in (
            (end_date, lookback_days)
            for end_date in counts_by_day
            for lookback_days in (5, 80)
        ):
            exact_counts, rows_by_id = Counter(), hot_ids_by_window.pop(
                (kind, end_date, lookback_days), {}
            )
            for days_ago in range(lookback_days + 1):
                exact_counts.update(
                    counts_by_day.get(end_date - timedelta(days_ago), {})
                )
            total = exact_counts.total()
            assert {
                value for value, count in exact_counts.items() if 1000 * count >= total
            } <= rows_by_id.keys()
            for value, row in rows_by_id.items():
                assert (
                    2000 * abs(row.row_estimate - exact_counts[value])
                    <= row.window_total
                    == total
                    <= 2000 * exact_counts[value]
                )
    assert not hot_ids_by_window


@pytest.mark.parametrize("job", [index_log_ids, approx_hot_ids])
def test_incremental_run_reads_only_days_with_new_rows(spark, tmp_path, job):
    for name, rows in {"wins": [], "page_hits": [("s", None, None, DAYS[-1])]}.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    run = Run(warehouse=str(tmp_path / "tables"))
    write_day(tmp_path, DAYS[0], ["s"])
    write_day(tmp_path, DAYS[1], ["t"])
    job(spark, str(tmp_path), run=run)
    corrupt_tags(spark, tmp_path, DAYS[0])
    write_day(tmp_path, DAYS[1], ["t", "s"])
    write_day(tmp_path, DAYS[2], ["u"])
    rows = job(spark, str(tmp_path), run=run).collect()
    if job is index_log_ids:
        assert {row.stored_date: row.candidate_count for row in rows} == dict(
            zip(DAYS, [1, 1, 0])
        )
    else:
        assert {
            row.id: row.row_estimate for row in rows if row.processing_date == DAYS[2]
        } == {"s": 2, "t": 1, "u": 1}


def test_run_reads_hot_ids_from_summaries_and_samples_only_unsummarised_days(
    spark, tmp_path
):
    for name, rows in LOOKUP_ROWS.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    run = Run(days=2, warehouse=str(tmp_path / "tables"))
    for day, hot_id in zip(DAYS, ["before", "first", "second"]):
        write_day(tmp_path, day, [hot_id] * 50 + [f"{day}-{i}" for i in range(200)])
    approx_hot_ids(spark, str(tmp_path), run=run)
    for day in DAYS[:3]:
        corrupt_tags(spark, tmp_path, day)
    write_day(tmp_path, DAYS[3], ["newest"] * 50)
    assert StageBuilder(spark, str(tmp_path), run).logs.hot_ids == [
        "",
        "first",
        "newest",
        "second",
        "undefined",
    ]
