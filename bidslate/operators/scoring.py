"""Score and rank bidders at every level of a hierarchy, and select the top N.

All operators work on pre-aggregated sums, so no window runs over raw rows. A window partition holds either the days
of one bidder in one cohort or the bidders of one cohort on one day, regardless of that cohort's traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidslate.cohorts import CONFIG_KEY, DAILY_HIERARCHY, DIMENSIONS, Hierarchy
from bidslate.functions import bidders, money
from bidslate.functions.literals import is_one_of, literal
from bidslate.operators.levels import explode_and_partition_levels, enumerate_levels
from bidslate.operators.relational import (
    UNBOUNDED_FRAME,
    aggregate,
    with_sql_columns,
    cross_join_params,
    over_clause,
    prefix_with_hash,
)
from bidslate.settings import SCORING_KEY, Scoring

MOMENTS = ("session_count", "revenue_units", "revenue_sq_units")
SCORED_COHORT_KEY = (*SCORING_KEY, *CONFIG_KEY)
SCORE_MEASURES = (
    "session_count",
    "all_bidder_session_count",
    "revenue",
    "rps",
    "rps_std",
    "rps_z_score",
    "rn",
)


def filter_eligible_bidders(stats: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Keep the rows of known bidders that were called client-side and are not excluded."""
    return stats.filter(
        f"status = 'client' AND bidder IS NOT NULL AND NOT {is_one_of('bidder', excluded)}"
    )


def aggregate_hierarchy_moments(
    eligible: DataFrame,
    hierarchy: Hierarchy = DAILY_HIERARCHY,
    tasks: int | None = None,
) -> DataFrame:
    """Sum sessions, revenue and squared revenue per level, date, cohort and bidder.

    The data is shuffled once, into `tasks` partitions by site; smoothing, ranking and nesting reuse that partitioning.
    `eligible` is scanned three times (sites, countries and the remaining levels), so materialize it if it is large.
    """
    exploded = explode_and_partition_levels(
        eligible, enumerate_levels(hierarchy), ["date", "bidder"], MOMENTS, tasks
    )
    return aggregate(
        exploded,
        [*CONFIG_KEY, "bidder"],
        *(f"sum({moment}) AS {moment}" for moment in MOMENTS),
    )


def smooth_moments(moments: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Compute rolling sums over the last `span` rows per bidder and cohort, for each span. Missing days are skipped."""
    partition_keys = prefix_with_hash(["config_level", *DIMENSIONS, "bidder"])

    def rolling_sum_sql(moment: str, span: int) -> str:
        return (
            moment
            if span == 1
            else f"sum({moment}) {over_clause(partition_keys, 'date', f'ROWS {span - 1} PRECEDING')}"
        )

    rolling_sums = {
        f"{moment}_{span}": rolling_sum_sql(moment, span)
        for moment in MOMENTS
        for span in spans
    }
    per_span = cross_join_params(
        with_sql_columns(moments, **rolling_sums), [{"span": span} for span in spans]
    )
    span_exprs = {
        moment: f"CASE span {' '.join(f'WHEN {n} THEN {moment}_{n}' for n in spans)} END"
        for moment in MOMENTS
    }
    return with_sql_columns(per_span, **span_exprs).drop(*rolling_sums)


def compute_bidder_rps(
    moments: DataFrame, settings: Sequence[Scoring], first_date: Column | None = None
) -> DataFrame:
    """Compute the smoothed sums and `rps` of every bidder above the bidder threshold, for each setting.

    `first_date` is the first day of the statistics. If given, dates without a full span of history are dropped.
    """
    smoothed = smooth_moments(
        moments, sorted({setting.days_smoothing for setting in settings})
    )
    if first_date is not None:
        smoothed = smoothed.filter(
            F.expr("date_sub(date, int(span) - 1)") >= first_date
        )
    candidates = smoothed.filter(
        f"session_count > {min(setting.bidder_threshold for setting in settings)}"
    )
    above_threshold = cross_join_params(
        candidates, [asdict(setting) for setting in settings]
    ).filter("span = days_smoothing AND session_count > bidder_threshold")
    return with_sql_columns(
        above_threshold, rps=money.rps("revenue_units", "session_count")
    )


def score_bidders(bidder_rps: DataFrame) -> DataFrame:
    """Rank bidders by `rps` in every cohort where their combined session count exceeds the cohort threshold."""
    partition_keys = prefix_with_hash(SCORED_COHORT_KEY)
    rank_order = "rps DESC, bidder"
    ranked = bidder_rps.selectExpr(
        "*",
        f"sum(session_count) {over_clause(partition_keys, rank_order, UNBOUNDED_FRAME)} AS all_bidder_session_count",
        f"bigint(row_number() {over_clause(partition_keys, rank_order)}) AS rn",
    )
    with_metrics = with_sql_columns(
        ranked.filter("all_bidder_session_count > cohort_threshold"),
        revenue=money.revenue("revenue_units"),
        rps_std=money.rps_standard_error(
            "revenue_units", "revenue_sq_units", "session_count"
        ),
    )
    scored = with_sql_columns(
        with_metrics, rps_z_score="coalesce(try_divide(rps, rps_std), 0D)"
    )
    return scored.selectExpr(*SCORED_COHORT_KEY, "bidder", *SCORE_MEASURES)


def nest_scores(bidder_rps: DataFrame) -> DataFrame:
    """Return the `score_bidders` ranking as one row per cohort, with a `bidder_rps` array in rank order.

    Accepts the output of either `compute_bidder_rps` or `score_bidders`.
    """
    cohorts = aggregate(
        bidder_rps,
        prefix_with_hash(SCORED_COHORT_KEY),
        "sum(session_count) AS all_bidder_session_count",
        "sort_array(collect_list(struct(0 - rps, bidder, rps))) AS ranked",
    )
    scored = with_sql_columns(
        cohorts.filter("all_bidder_session_count > cohort_threshold"),
        rn="sequence(1L, size(ranked))",
    )
    return scored.selectExpr(
        *SCORED_COHORT_KEY, "arrays_zip(ranked.bidder, ranked.rps, rn) AS bidder_rps"
    )


def select_top_bidders(nested_scores: DataFrame, bidder_count: int) -> DataFrame:
    """Build the configs from the top `bidder_count` bidders of each cohort, sorted by name."""
    top_bidders = bidders.top_n_sorted_by_name("bidder_rps.bidder", bidder_count)
    return with_sql_columns(
        nested_scores, bidder_count=literal(bidder_count), bidders=top_bidders
    ).drop("bidder_rps")


def with_bidders_text(configs: DataFrame) -> DataFrame:
    return with_sql_columns(configs, bidders_text=bidders.to_comma_separated("bidders"))
