"""Publish every stage of a run as a catalog table, for analysts who work in SQL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidslate.cohorts import COHORT, CONFIG_KEY
from bidslate.functions.literals import is_one_of, literal
from bidslate.operators import masks, pricing, sessions
from bidslate.operators.assignment import ASSIGNMENT_COLUMNS
from bidslate.operators.relational import aggregate, union_all
from bidslate.operators.scoring import SCORE_MEASURES
from bidslate.operators.skew import (
    PLACEHOLDER_IDS,
    disable_broadcast,
    get_shuffle_partitions,
)
from bidslate.plans.logs import WindowedLogs
from bidslate.plans.replay import StrategyReplay
from bidslate.session import run_concurrently
from bidslate.settings import BIDDER_COUNT, Run, Scoring, Strategy, build_export_name
from bidslate.sources.catalog import Database
from bidslate.sources.warehouse import Warehouse


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
    buckets: int | None = None,
) -> DataFrame:
    """Publish every stage from sessions to priced assignments as catalog tables, and return their daily totals.

    Each parameter set has its own database (see `get_run_database`), so a rerun overwrites only its own tables. Both
    session tables are bucketed by session id into the same number of `buckets`, by default one per shuffle partition.
    """
    strategy = Strategy(scoring=scoring, bidder_count=bidder_count)
    retained_stages = {"bidder_stats", "bidder_scores", "assignments"}
    replay = StrategyReplay(
        spark,
        data_dir,
        run,
        [strategy],
        actuals=[scoring.thresholds],
        keep=retained_stages,
        with_sessions=True,
    )
    stages = replay.study
    database = get_run_database(spark, run, scoring, bidder_count)
    assignments, rules = run_concurrently(
        spark,
        replay.assignments,
        lambda: stages.compact_configs([scoring], bidder_count),
    )
    session_tables = {
        "session_devices": (
            WindowedLogs(stages.logs.inputs).session_devices(),
            "session_id",
        ),
        "experiment_sessions": (
            stages.sessions.select(*sessions.SESSION_COLUMNS),
            "fs_session_id",
        ),
    }
    daily_tables = {
        "bidder_stats": stages.bidder_stats.select(*masks.STATS_COLUMNS),
        "traffic_stats": replay.traffic,
        "bidder_scores": stages.scores([scoring]).select(
            *CONFIG_KEY, "bidder", "processing_date", *SCORE_MEASURES
        ),
        "daily_configs": stages.configs([scoring], bidder_count).select(
            *CONFIG_KEY, "bidders", "bidders_text"
        ),
        "compact_configs": rules.select("config_level", "date", *COHORT, "bidders"),
        "assign_daily": assignments.select(*ASSIGNMENT_COLUMNS),
        "cohort_revenue": pricing.build_revenue_report(
            pricing.compute_revenue(replay.with_actuals(assignments))
        ),
    }
    hot_ids, buckets = stages.logs.hot_ids, buckets or get_shuffle_partitions(
        assignments
    )
    run_concurrently(
        spark,
        *(
            partial(database.replace_by_id, name, *table_spec, buckets, hot_ids)
            for name, table_spec in session_tables.items()
        ),
        *(
            partial(database.replace_by_date, name, df, name == "bidder_stats")
            for name, df in daily_tables.items()
        ),
    )
    return build_daily_overview(database, hot_ids)


def get_run_database(
    spark: SparkSession,
    run: Run,
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
) -> Database:
    """Return a parameter set's database, named after its last date, e.g. `bids_2024_10_09_80d_k10_min100_2_smooth1`."""
    name = build_export_name(
        f"bids_{run.window.last_date}_{run.variant}", bidder_count, scoring
    )
    return Database(Warehouse.open(spark, run), name)


def build_daily_overview(
    database: Database, hot: Sequence[str] = PLACEHOLDER_IDS
) -> DataFrame:
    """Return daily row counts, session counts and revenue for every stage, reading only the published tables."""
    read_table = database.table
    metrics = union_all(
        [
            read_table("experiment_sessions").selectExpr(
                "date", "1L AS session_rows", "revenue AS session_revenue"
            ),
            join_sessions_with_devices(database, hot).selectExpr(
                "date", "1L AS rows_with_device"
            ),
            read_table("bidder_stats").selectExpr(
                "date", "session_count AS bidder_sessions"
            ),
            read_table("traffic_stats").selectExpr(
                "date", "session_count AS traffic_sessions"
            ),
            read_table("bidder_scores").selectExpr("date", "1L AS score_rows"),
            read_table("daily_configs").selectExpr("date", "1L AS config_rows"),
            read_table("compact_configs").selectExpr("date", "1L AS rule_rows"),
            read_table("assign_daily").selectExpr(
                "date", "IF(bidders IS NULL, 0, session_count) AS assigned_sessions"
            ),
            read_table("cohort_revenue").selectExpr(
                "date", "revenue AS backtest_revenue"
            ),
        ]
    )
    return aggregate(
        metrics,
        ["date"],
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns[1:]),
    )


def join_sessions_with_devices(
    database: Database, hot: Sequence[str] = PLACEHOLDER_IDS
) -> DataFrame:
    """Return the session rows whose id has page hits, using a bucketed semi join that avoids a shuffle.

    Each bucket is read by a single task, so to avoid skew, rows with `hot` ids are scanned separately and joined to a
    broadcast of just those ids.
    """
    sessions_df = database.table("experiment_sessions")
    device_session_ids = database.table("session_devices").selectExpr(
        "session_id AS fs_session_id"
    )
    is_hot = is_one_of("fs_session_id", hot)
    # Parquet predicate pushdown skips a hot id's files with these inequalities, but not with NOT IN.
    is_not_hot = " AND ".join(
        ["TRUE", *(f"fs_session_id != {literal(hot_id)}" for hot_id in hot)]
    )
    non_hot_df = sessions_df.filter(is_not_hot).join(
        disable_broadcast(device_session_ids), "fs_session_id", "left_semi"
    )
    return non_hot_df.union(
        sessions_df.filter(is_hot).join(
            F.broadcast(device_session_ids.filter(is_hot)), "fs_session_id", "left_semi"
        )
    )
