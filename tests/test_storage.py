"""Tests for table storage: partition overwrites, incremental reruns and resuming after a failure."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidslate import Run, Scoring, Thresholds
from bidslate.plans import (
    assignments,
    backtests,
    configs,
    ingest,
    sketches,
    statistics,
    statistics_sql,
)
from bidslate.sources.inputs import SchemaMismatchError
from bidslate.sources.keys import KeySet
from bidslate.sources.upserts import WeeklyPartitioner, UpsertTable
from bidslate.sources.warehouse import Warehouse, create_temp_dir
from tests.awkward_logs import (
    LOOKUP_ROWS,
    make_won_session_logs,
    write_inputs,
    write_table,
)
from tests.compare import assert_matches_sql, assert_same_rows


def list_data_files(directory: Path, pattern: str = "") -> set[Path]:
    """Return the Parquet part files under `directory` whose relative path contains `pattern`.

    Every write generates new file names, so an unchanged set means that nothing was rewritten.
    """
    return {
        path
        for path in directory.rglob("part-*.parquet")
        if pattern in str(path.relative_to(directory))
    }


def test_partition_overwrite_clears_empty_partitions_and_preserves_others(
    spark, table, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    schema = "value string, part bigint"
    partitions = [{"part": number} for number in (1, 2, 3)]
    warehouse.store("t", table(schema, ("old", 1), ("old", 2), ("old", 3)), partitions)
    assert warehouse.store(
        "t", table(schema, ("new", 1), ("new", 3)), partitions[:2]
    ).collect() == [("new", 1)]
    assert sorted(warehouse.read("t", schema).collect()) == [("new", 1), ("old", 3)]

    newer_df = table(schema, *(("newer", number) for number in (1, 2, 3, 4)))
    stored_df = Warehouse(spark, tmp_path, reuse=True).store(
        "t", newer_df, [*partitions, {"part": 4}], redo=partitions[2:]
    )
    assert sorted(stored_df.collect()) == [("new", 1), ("newer", 3), ("newer", 4)]


def test_partition_overwrite_removes_stale_subpartitions(spark, table, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    schema = "value string, part bigint, level bigint"
    partitions = [{"part": 1}]
    warehouse.store(
        "t", table(schema, ("old", 1, 0), ("old", 1, 1)), partitions, split_by="level"
    )
    assert warehouse.store(
        "t", table(schema, ("new", 1, 1)), partitions, split_by="level"
    ).collect() == [("new", 1, 1)]


def test_upserts_handle_retries_snapshots_and_incomplete_commits(
    spark, table, tmp_path
):
    schema = "key string, value bigint"
    upsert_table = UpsertTable(
        Warehouse(spark, tmp_path), "t", schema, ["key"], snapshot_every=2
    )
    assert upsert_table.read().collect() == []
    upsert_table.commit(0, table(schema, ("a", 1), ("b", 1), (None, 1)))
    for value in (7, 2):
        upsert_table.commit(
            1, table(schema, ("a", 0), (None, value)), deleted="value = 0"
        )
    upsert_table.commit(2, table(schema, ("b", 3)))
    uncommitted_dir = tmp_path / "t" / "changes" / "version=3"
    uncommitted_dir.mkdir()
    pq.write_table(
        pa.table({"key": ["b"], "value": [9], "deleted": [False]}),
        uncommitted_dir / "part-0.parquet",
    )

    assert (tmp_path / "t" / "snapshots" / "version=1").exists()
    assert dict(upsert_table.read().collect()) == {"b": 3, None: 2}
    assert dict(upsert_table.read(before=1).collect()) == {"a": 1, "b": 1, None: 1}
    current_df = upsert_table.join_current(
        table("key string", ("a",), ("b",), ("c",), (None,)), before=4
    )
    assert dict(current_df.selectExpr("key", "stored.value").collect()) == {
        "a": None,
        "b": 3,
        "c": None,
        None: 2,
    }


def test_key_lookup_returns_latest_row_across_weekly_partitions_and_snapshots(
    spark, table, tmp_path
):
    schema = "key string, day date"
    warehouse = Warehouse(spark, tmp_path)
    upsert_table = UpsertTable(
        warehouse,
        "t",
        schema,
        ["key"],
        snapshot_every=3,
        filing=WeeklyPartitioner("day", index_by=["key"]),
    )
    lookup_keys = KeySet(
        table("key string", ("a",)), ["key"], warehouse.within("scratch")
    )
    for version, day in enumerate(
        [date(2024, 9, 1), date(2024, 8, 1), date(2024, 10, 1), None]
    ):
        upsert_table.commit(
            version, table(schema, ("a", day), (f"other{version}", date(2024, 9, 1)))
        )
        assert upsert_table.read(only=lookup_keys).collect() == [("a", day)]


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_ingest_rejects_schema_mismatch(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "data", {})
    pq.write_table(
        pa.table({"auction_id": ["a"], "cpm": [1.5]}), f"{data_dir}/wins.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="bidder .* is missing; cpm should be bigint but is double",
    ):
        ingest.land_partitioned_logs(
            spark, data_dir, run=Run(warehouse=str(tmp_path / "landed"))
        )
    assert not (tmp_path / "landed").exists()


def test_ingest_appends_only_new_partitions_and_output_is_valid_input(spark, tmp_path):
    hits = [("s", "", None, date(2024, 10, day)) for day in (4, 4, 5, 6)]
    data_dir = write_inputs(tmp_path / "data", {"page_hits": hits[:3]})
    landing_dir = tmp_path / "logs"
    run = Run(warehouse=str(tmp_path), reuse=True)
    ingest.land_partitioned_logs(spark, data_dir, run=run)
    files_before = list_data_files(landing_dir, "partition_date=")
    write_table(Path(data_dir, "page_hits.parquet"), "page_hits", hits)
    report_df = ingest.land_partitioned_logs(spark, data_dir, run=run)
    assert {row.partition_date.day: row.row_count for row in report_df.collect()} == {
        4: 2,
        5: 1,
        6: 1,
    }
    assert files_before < list_data_files(landing_dir, "partition_date=")
    write_table(
        landing_dir / "device_rules.parquet",
        "device_rules",
        LOOKUP_ROWS["device_rules"],
    )
    assert ingest.session_devices(spark, str(landing_dir)).collect() == [
        ("s", "", None, "other")
    ]


def test_ingest_updates_only_partitions_with_new_rows(spark, tmp_path):
    hits = [("s", "", None, date(2024, 10, day)) for day in (3, 4, 6)]
    data_dir = write_inputs(tmp_path / "data", {"page_hits": hits})
    run = Run(warehouse=str(tmp_path / "landed"))
    ingest.land_partitioned_logs(spark, data_dir, run=run)
    unchanged_files = list_data_files(tmp_path, "partition_date=2024-10-04")
    write_table(
        Path(data_dir, "page_hits.parquet"),
        "page_hits",
        [*hits, hits[0], *[hits[2]] * 9],
    )
    report_df = ingest.land_partitioned_logs(spark, data_dir, run=run)
    assert {row.partition_date.day: row.row_count for row in report_df.collect()} == {
        3: 2,
        4: 1,
        6: 10,
    }
    assert (
        unchanged_files
        and list_data_files(tmp_path, "partition_date=2024-10-04") == unchanged_files
    )
    all_files = list_data_files(tmp_path)
    ingest.land_partitioned_logs(spark, data_dir, run=run)
    assert list_data_files(tmp_path) == all_files


def test_ingest_of_late_arriving_rows_preserves_existing_rows(spark, tmp_path):
    run = Run(warehouse=str(tmp_path))
    hits = [(f"s{number}", "", None, date(2024, 10, 3)) for number in range(22)]
    # The third batch has the same row count as the data stored so far, and the fourth duplicates the third.
    for number, batch in enumerate([hits[:10], hits[10:11], hits[11:], hits[11:]]):
        ingest.land_partitioned_logs(
            spark, write_inputs(tmp_path / str(number), {"page_hits": batch}), run=run
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/logs/page_hits.parquet").collect(), hits
    )


def test_interrupted_backfill_resumes_without_recomputing_completed_chunks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    run = Run(days=190, warehouse=str(tmp_path), reuse=True)
    original_replace_partitions = Warehouse.replace_partitions

    def fail_on_older_chunk(self, name, df, partitions):
        if name == "traffic_stats" and {"chunk_end": date(2024, 8, 30)} in partitions:
            raise OSError("stopped")
        original_replace_partitions(self, name, df, partitions)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Warehouse, "replace_partitions", fail_on_older_chunk)
        statistics.backfill_session_stats(spark, awkward_dir, run=run)
    completed_files = list_data_files(tmp_path, "chunk_end=2024-10-09")

    resumed_df = statistics.backfill_session_stats(spark, awkward_dir, run=run)
    assert (
        completed_files
        and list_data_files(tmp_path, "chunk_end=2024-10-09") == completed_files
    )
    assert_matches_sql(resumed_df, awkward_dir, statistics_sql.BACKFILLED_TOTALS)


def test_short_backfill_writes_one_chunk_reusable_by_later_runs(
    spark, awkward_dir, empty_dir, tmp_path
):
    run = Run(days=9, warehouse=str(tmp_path))
    report_df = statistics.backfill_session_stats(spark, awkward_dir, run=run)
    assert {row.chunk_end for row in report_df.collect()} == {date(2024, 10, 9)}
    downstream_run = Run(days=9, statistics=f"{tmp_path}/{run.folder}/backfill")
    expected = backtests.cohort_revenue(spark, awkward_dir, run=Run(days=9)).collect()
    assert expected
    assert_same_rows(
        backtests.cohort_revenue(spark, empty_dir, run=downstream_run).collect(),
        expected,
    )


def test_refresh_overwrites_only_recent_days(spark, awkward_dir, empty_dir, tmp_path):
    run = Run(days=9, warehouse=str(tmp_path), reuse=True)
    initial_rows = statistics.refresh_recent_days(spark, awkward_dir, run=run).collect()
    older_files = list_data_files(tmp_path, "date=2024-10-04")
    assert_same_rows(
        statistics.refresh_recent_days(spark, awkward_dir, run=run).collect(),
        initial_rows,
    )
    remaining_rows = statistics.refresh_recent_days(spark, empty_dir, run=run).collect()
    assert_same_rows(
        remaining_rows, [row for row in initial_rows if row.date <= date(2024, 10, 4)]
    )
    assert older_files and list_data_files(tmp_path, "date=2024-10-04") == older_files


def test_refresh_backfills_missing_days_and_preserves_existing_partitions(
    spark, tmp_path
):
    visits = [(date(2024, 10, day), "ash", 1) for day in range(1, 17)]

    def refresh_session_counts(day: int) -> dict[int, int]:
        run = Run(date(2024, 10, day), days=9, warehouse=str(tmp_path / "tables"))
        data_dir = write_inputs(tmp_path / "data", make_won_session_logs(visits))
        totals_df = statistics.refresh_recent_days(
            spark, data_dir, run=run, recent_days=1
        )
        return {
            row.date.day: row.session_count
            for row in totals_df.filter("table_name = 'traffic_stats'").collect()
        }

    assert refresh_session_counts(10) == dict.fromkeys(range(1, 10), 1)
    files_before = list_data_files(tmp_path, "date=")
    visits.append((date(2024, 10, 8), "ash", 1))
    assert refresh_session_counts(16) == dict.fromkeys(range(1, 16), 1)
    assert files_before < list_data_files(tmp_path, "date=")


def test_sketches_are_computed_only_for_days_with_new_rows(spark, tmp_path):
    visits = [(date(2024, 10, day), "ash", 1) for day in (1, 2)]

    def compute_monthly_estimate() -> tuple[int, int]:
        data_dir = write_inputs(tmp_path / "data", make_won_session_logs(visits))
        run = Run(warehouse=str(tmp_path / "tables"))
        estimates_df = sketches.approx_period_domain_sessions(spark, data_dir, run=run)
        return (
            estimates_df.filter("granularity = 'month'")
            .select("active_days", "session_estimate")
            .first()
        )

    assert compute_monthly_estimate() == (2, 2)
    first_day_files = list_data_files(tmp_path, "partition_date=2024-10-01")
    visits += [(date(2024, 10, day), "ash", 1) for day in (2, 3)]
    assert compute_monthly_estimate() == (3, 4)
    assert (
        first_day_files
        and list_data_files(tmp_path, "partition_date=2024-10-01") == first_day_files
    )


def test_backtest_matches_expected_revenue_and_recomputes_on_input_or_parameter_change(
    spark, tmp_path
):
    """`birch` ranks first on day one. On day two it earns 3 of the 3 + 5 total revenue from two sessions."""
    day_one = date(2024, 10, 7)
    day_two = date(2024, 10, 8)
    visits = [
        (day_one, "birch", 2),
        (day_one, "Ash", 1),
        (day_two, "birch", 3),
        (day_two, "Ash", 5),
    ]
    data_dir = write_inputs(tmp_path / "data", make_won_session_logs(visits))
    run = Run(warehouse=str(tmp_path / "t"), reuse=True)

    def compute_revenue(bidder_count: int) -> list[float]:
        options = {
            "scoring": Scoring(0, 0),
            "actuals": Thresholds(0, 0),
            "rivals": ["coarse"],
        }
        uplift_df = backtests.compare_strategies(
            spark, data_dir, run=run, bidder_count=bidder_count, **options
        )
        return [row.total_revenue for row in uplift_df.collect()]

    assert compute_revenue(1) == pytest.approx([3, 3])
    assert compute_revenue(2) == pytest.approx([8, 8])
    assert len(list(tmp_path.glob("t/*/strategy_uplift_k[12]_*.csv"))) == 2
    write_inputs(
        tmp_path / "data", make_won_session_logs([*visits, (day_two, "birch", 4)])
    )
    assert compute_revenue(1) == pytest.approx([7, 7])


def test_publish_skips_long_smoothing_windows_and_preserves_other_threshold_partitions(
    spark, awkward_dir, tmp_path
):
    run = Run(days=3, warehouse=str(tmp_path))
    assert {
        row.days_smoothing
        for row in configs.publish_daily_configs(spark, awkward_dir, run=run).collect()
    } == {1}
    files_before = list_data_files(tmp_path, "cohort_threshold=100/")
    configs.publish_daily_configs(
        spark, awkward_dir, run=run, thresholds=Thresholds(500, 5)
    )
    assert (
        files_before
        and list_data_files(tmp_path, "cohort_threshold=100/") == files_before
    )


def test_recompute_rewrites_only_selected_strategy(spark, awkward_dir, shared_run):
    run = shared_run(awkward_dir)
    run_dir = Path(run.warehouse, run.folder)
    initial_rows = backtests.compare_strategies(spark, awkward_dir, run=run).collect()
    files_before = list_data_files(run_dir)
    recomputed_df = backtests.compare_strategies(
        spark, awkward_dir, run=replace(run, reuse=False), recompute=["periodic"]
    )
    assert_same_rows(recomputed_df.collect(), initial_rows)
    rewritten_files = [
        path.relative_to(run_dir) for path in list_data_files(run_dir) - files_before
    ]
    assert {path.parts[0] for path in rewritten_files} == {
        "periodic_configs",
        "rules",
        "assignments",
        "cohort_revenue",
    }
    assert all("=week" in str(path) for path in rewritten_files)


def test_assign_from_rule_file_applies_rules_and_rejects_duplicates(
    run_job, awkward_dir, tmp_path
):
    header = "date,config_level,country_code,domain,device_category,rtt_category,bidders_text\n"
    rule_template = '2024-10-08,{},default,default,default,default,"yew,ash"\n'
    (tmp_path / "good.csv").write_text(header + rule_template.format(2))
    (tmp_path / "twice.csv").write_text(
        header + rule_template.format(1) + rule_template.format(2)
    )
    assignments_df = run_job(
        assignments.assign_from_rule_file,
        awkward_dir,
        rule_file=str(tmp_path / "good.csv"),
    )
    matched_df = (
        assignments_df.filter("bidders IS NOT NULL")
        .select("date", "country_code", "bidders")
        .distinct()
    )
    assert matched_df.collect() == [(date(2024, 10, 9), "default", ["ash", "yew"])]
    with pytest.raises(ValueError, match="repeated or incomplete"):
        run_job(
            assignments.assign_from_rule_file,
            awkward_dir,
            rule_file=str(tmp_path / "twice.csv"),
        )
