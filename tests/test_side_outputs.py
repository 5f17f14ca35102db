"""Tests for job side outputs and for guarantees beyond the returned rows."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from bidslate import Run
from bidslate.plans import (
    assignments,
    assignments_sql,
    backtests,
    backtests_sql,
    configs,
    quality,
    reports,
)
from bidslate.sources.schemas import LOG_SCHEMAS, LOOKUP_SCHEMAS
from tests.awkward_logs import make_won_session_logs, write_inputs
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows


@pytest.fixture
def folder(shared_run, awkward_dir) -> Path:
    run = shared_run(awkward_dir)
    return Path(run.warehouse, run.folder)


def test_edge_case_logs_cover_every_config_level(awkward_dir):
    rows = fetch_sql_rows(
        awkward_dir,
        f"SELECT DISTINCT config_level FROM ({assignments_sql.DAILY_ASSIGNMENTS})",
    )
    assert {row["config_level"] for row in rows} == {None, *range(8)}


def test_every_row_is_either_passed_or_quarantined(spark, run_job, awkward_dir, folder):
    run_job(quality.validate_logs, awkward_dir)
    for name in LOG_SCHEMAS:
        stored_rows = spark.read.parquet(
            str(folder.parent / "validated" / name)
        ).collect()
        assert_same_rows(
            [row[:-2] for row in stored_rows],
            spark.read.parquet(f"{awkward_dir}/{name}.parquet").collect(),
        )
        assert {(row.verdict, bool(row.failed_checks)) for row in stored_rows} == {
            ("passed", False),
            ("quarantined", True),
        }


def test_wide_export_has_column_per_bidder_despite_name_collisions(
    run_job, awkward_dir, folder
):
    curves_pdf = run_job(reports.rank_share_report, awkward_dir).toPandas()
    expected_pdf = curves_pdf.pivot(
        index=["config_level", "weight", "rn"], columns="bidder", values="cum_pct"
    )
    wide_pdf = pd.concat(
        map(
            pd.read_csv,
            sorted(folder.glob("rank_share_curves_min100-2_smooth1.csv/part-*")),
        )
    )
    for bidder, column in {
        "Ash": "Ash",
        "ash": "ash_",
        "rn": "rn_",
        "o'ak": "o'ak",
    }.items():
        assert wide_pdf[column].to_list() == pytest.approx(
            expected_pdf[bidder].to_list(), nan_ok=True
        )


def test_rank_pairs_are_sorted_by_level_gap_and_rank(run_job, awkward_dir):
    sort_keys = [
        (row.config_level, row.rn_1_2, row.rn_1)
        for row in run_job(reports.rank_pair_z, awkward_dir).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_separation_report_matches_stored_curves(spark, run_job, awkward_dir, folder):
    key_cols = ["cohort_threshold", "days_smoothing", "config_level", "rn_1_2", "rn_1"]
    report_df = (
        run_job(reports.separation_report, awkward_dir)
        .select(*key_cols, "cdf_below_2")
        .dropna()
    )
    aligned_df = spark.read.parquet(str(folder / "aligned_z_curves")).where(
        "round(edge, 9) < 2"
    )
    assert_same_rows(
        report_df.collect(), aligned_df.groupBy(key_cols).max("cdf").collect()
    )


def test_compaction_differences_are_stored_with_both_bidder_lists(spark, tmp_path):
    """After a high-traffic day and a week of one phone session per day, only non-phone 7-row windows include that day."""
    days = [date(2024, 10, day) for day in (*range(2, 10), *[1] * 40)]
    phone_hits = [(f"s{i}", "phone", "droid", day) for i, day in enumerate(days[:7])]
    data_dir = write_inputs(
        tmp_path / "data",
        {
            **make_won_session_logs((day, "ash", 1) for day in days),
            "page_hits": phone_hits,
        },
    )
    run = Run(warehouse=str(tmp_path / "tables"))
    counts = assignments.verify_compaction(spark, data_dir, run=run).collect()
    stored_rows = spark.read.parquet(
        f"{run.warehouse}/{run.folder}/compaction_differences"
    ).collect()
    assert 0 < len(stored_rows) == sum(row.differing_rows for row in counts)
    assert all(
        row.days_smoothing == 7 and row.full_bidders != row.compact_bidders
        for row in stored_rows
    )


def test_periodic_backtest_accepts_custom_caps(run_job, awkward_dir):
    capped_df = run_job(
        backtests.backtest_periodic_policies,
        awkward_dir,
        granularities=["week"],
        week_caps=(2, 2, 1, 2),
    )
    sql = f"""SELECT granularity, date, revenue, priced_sessions FROM ({backtests_sql.REVENUE_BY_COHORT_CAPS})
              WHERE cap_setting = 'fifth' AND granularity = 'week'"""
    assert_matches_sql(capped_df, awkward_dir, sql)


def test_proposed_overrides_are_stored_with_lookup_schema(spark, tmp_path):
    wins = [(date(2024, 10, day), "birch", 1) for day in (1, 2, 4) * 3 + (3,)]
    data_dir = write_inputs(tmp_path / "data", make_won_session_logs(wins, "220"))
    run = Run(warehouse=str(tmp_path / "tables"))
    overrides = quality.derive_status_overrides(spark, data_dir, run=run).collect()
    assert {
        (row.valid_from.day, row.valid_to.day, row.wins, row.uncovered_days)
        for row in overrides
    } == {
        (1, 3, 6, 1),
        (4, 5, 3, 1),
    }
    stored_df = spark.read.parquet(
        f"{run.warehouse}/{run.folder}/proposed_status_overrides"
    )
    assert (
        ", ".join(map(" ".join, stored_df.dtypes)) == LOOKUP_SCHEMAS["status_overrides"]
    )
    assert_same_rows(
        stored_df.collect(), [(*row[:3], "disabled", "client") for row in overrides]
    )


def test_rerunning_config_history_merge_writes_no_files(run_job, awkward_dir, folder):
    run_job(configs.config_history_merge, awkward_dir)
    files = set((folder.parent / "config_history").rglob("part-*"))
    run_job(configs.config_history_merge, awkward_dir)
    assert files and set((folder.parent / "config_history").rglob("part-*")) == files
