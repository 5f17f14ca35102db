"""Jobs that score and rank bidders for every day and cohort of the eight-level hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import CONFIG_KEY, DIMENSIONS
from bidslate.operators import masks, scoring as scorer, shrinkage
from bidslate.operators.levels import with_wildcards
from bidslate.operators.relational import aggregate
from bidslate.plans.study import StageBuilder, get_score_partitions
from bidslate.settings import (
    ALL_THRESHOLDS,
    SCORING_KEY,
    SMOOTHINGS,
    Run,
    Scoring,
    Thresholds,
    build_scoring_grid,
)

DASHBOARD_MEASURES = ("revenue", "session_count", "rps", "rps_std", "rps_z_score", "rn")
DASHBOARD_COLUMNS = ("date", *DIMENSIONS, "config_level", "bidder", *DASHBOARD_MEASURES)


def hierarchy_moments(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Sum eligible bidders' daily sessions, revenue and squared revenue at all eight levels."""
    moments = StageBuilder(spark, data_dir, run).moments()
    return masks.with_revenue(moments).selectExpr(
        *CONFIG_KEY, "bidder", "session_count", "revenue", "revenue_sq"
    )


def bidder_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Store each bidder's revenue per thousand sessions (rps), its standard error and its rank in its cohort."""
    scores = StageBuilder(spark, data_dir, run, keep={"bidder_scores"}).scores(
        [scoring]
    )
    return scores.selectExpr(
        *CONFIG_KEY, "bidder", "processing_date", *scorer.SCORE_MEASURES
    )


def smoothed_bidder_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(days_smoothing=7),
) -> DataFrame:
    """Store scores over each bidder's last seven days with data, which stabilises ranks in low-volume cohorts."""
    return bidder_scores(spark, data_dir, run=run, scoring=scoring)


def nested_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Store one row per day and cohort with an array of its ranked bidders, the format used to price traffic."""
    nested = StageBuilder(spark, data_dir, run).nested_scores([scoring])
    return nested.selectExpr(
        *CONFIG_KEY, "bigint(size(bidder_rps)) AS bidder_count", "bidder_rps"
    )


def dashboard_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Store the scores of all levels as one flat table without nulls. Each session is counted once per level."""
    return store_dashboard(StageBuilder(spark, data_dir, run), [scoring]).selectExpr(
        *DASHBOARD_COLUMNS
    )


def store_dashboard(builder: StageBuilder, settings: Sequence[Scoring]) -> DataFrame:
    flat_scores = with_wildcards(builder.scores(settings)).selectExpr(
        *SCORING_KEY, *DASHBOARD_COLUMNS
    )
    return builder.warehouse.store(
        "dashboard_scores", flat_scores, get_score_partitions(settings)
    )


def score_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    threshold_grid: Sequence[Thresholds] = ALL_THRESHOLDS,
    smoothings: Sequence[int] = SMOOTHINGS,
) -> DataFrame:
    """Store scores for every setting in a grid, and return the number of scored cohorts per setting, level and day."""
    scores = StageBuilder(spark, data_dir, run, keep={"bidder_scores"}).scores(
        build_scoring_grid(threshold_grid, smoothings)
    )
    return aggregate(
        scores,
        [*SCORING_KEY, "config_level", "date"],
        "count_if(rn = 1) AS cohort_count",
        "count(*) AS score_rows",
        "sum(session_count) AS session_count",
        "avg(rps) FILTER (WHERE rn = 1) AS top_rps",
    )


def shrunk_bidder_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    prior_sessions: int = shrinkage.PRIOR_SESSIONS,
) -> DataFrame:
    """Score every cohort regardless of size by shrinking its rps towards its parent's instead of applying thresholds."""
    moments = StageBuilder(spark, data_dir, run).moments()
    shrunk_scores = shrinkage.shrink_scores(moments, prior_sessions)
    return shrunk_scores.selectExpr(
        *CONFIG_KEY, "bidder", "session_count", "rps", "shrunk_rps"
    )
