"""Tests that published tables can be queried by name, joined on session ID without a shuffle, and re-registered."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bidslate.plans import (
    assignments_sql,
    backtests_sql,
    configs_sql,
    ingest_sql,
    scores_sql,
    statistics_sql,
)
from bidslate.plans.publishing import (
    build_daily_overview,
    publish_named_tables,
    get_run_database,
    join_sessions_with_devices,
)
from bidslate.plans.publishing_sql import DAILY_OVERVIEW
from bidslate.sources.catalog import Database
from bidslate.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.plans import NO_AUTO_BROADCAST, get_executed_plan, override_spark_conf

DATABASE = "bids_2024_10_09_80d_k10_min100_2_smooth1"
TABLES = {
    "session_devices": ingest_sql.SESSION_DEVICES,
    "experiment_sessions": statistics_sql.EXPERIMENT_SESSIONS,
    "bidder_stats": statistics_sql.BIDDER_STATS,
    "traffic_stats": statistics_sql.TRAFFIC_STATS,
    "bidder_scores": scores_sql.BIDDER_SCORES,
    "daily_configs": configs_sql.DAILY_CONFIGS,
    "compact_configs": configs_sql.COMPACT_CONFIGS,
    "assign_daily": assignments_sql.DAILY_ASSIGNMENTS,
    "cohort_revenue": backtests_sql.COHORT_REVENUE,
}


@pytest.fixture(scope="module")
def overview(run_job, awkward_dir):
    return run_job(publish_named_tables, awkward_dir)


def test_published_tables_match_reference_sql(spark, awkward_dir, overview):
    assert_matches_sql(overview, awkward_dir, DAILY_OVERVIEW)
    for name, reference_sql in TABLES.items():
        assert_matches_sql(
            spark.sql(f"SELECT * FROM {DATABASE}.{name}"), awkward_dir, reference_sql
        )


def test_bucketed_session_join_avoids_shuffle_before_and_after_reattach(
    spark, awkward_dir, shared_run, overview
):
    join_clause = f"FROM {DATABASE}.experiment_sessions JOIN {DATABASE}.session_devices ON fs_session_id = session_id"
    with override_spark_conf(spark, NO_AUTO_BROADCAST):
        assert "Exchange" not in get_executed_plan(
            spark.sql(f"SELECT os, revenue {join_clause}")
        )
        spark.sql(
            f"ALTER TABLE {DATABASE}.session_devices RENAME TO {DATABASE}.forgotten"
        )
        spark.sql(f"DROP TABLE {DATABASE}.forgotten")
        database = get_run_database(spark, shared_run(awkward_dir))
        assert database.attach() == sorted(TABLES)
        assert "Exchange" not in get_executed_plan(
            spark.sql(f"SELECT os, revenue {join_clause}")
        )
        plan = get_executed_plan(join_sessions_with_devices(database))
    assert "Exchange hash" not in plan and (
        plan.count("Bucketed: true"),
        plan.count("Bucketed: false"),
    ) == (2, 2)
    assert_matches_sql(build_daily_overview(database), awkward_dir, DAILY_OVERVIEW)


def test_rerun_overwrites_only_its_own_parameter_set(
    spark, awkward_dir, empty_dir, shared_run, overview
):
    other_run = replace(shared_run(awkward_dir), days=3)
    assert (
        publish_named_tables(
            spark, awkward_dir, run=other_run, bidder_count=2, buckets=3
        ).count()
        == 3
    )
    assert (
        publish_named_tables(spark, empty_dir, run=other_run, bidder_count=2).count()
        == 0
    )
    assert_matches_sql(
        build_daily_overview(get_run_database(spark, shared_run(awkward_dir))),
        awkward_dir,
        DAILY_OVERVIEW,
    )


def test_skewed_key_is_split_across_write_tasks(spark, tmp_path):
    skewed_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 'undefined', string(id)) AS session_id", "id"
    )
    Database(Warehouse(spark, tmp_path / "a folder"), "hot ids").replace_by_id(
        "sessions", skewed_df, "session_id", 8
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(tmp_path).rglob("part-*.parquet")
    ]
    assert (
        sum(row_counts) == spark.table("hot_ids.sessions").count() == 9000
        and max(row_counts) < 1500
        and len(row_counts) < 16
    )
