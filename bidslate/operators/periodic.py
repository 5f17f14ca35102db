"""Periodic policies: select bidders weekly, monthly or quarterly, for the highest-traffic cohorts only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import DIMENSIONS, NO_COHORT_LIMIT, Cadence
from bidslate.functions import bidders, money
from bidslate.functions.dates import case_by_granularity, period_start
from bidslate.functions.literals import is_one_of, literal, translate
from bidslate.operators.levels import explode_and_partition_levels, enumerate_levels
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    join_null_safe,
    over_clause,
)

MIN_SUPPORT = 100
PERIOD_LEVEL_KEY = ("granularity", "period_start", "config_level")


def top_cohorts(
    eligible: DataFrame,
    traffic: DataFrame,
    cadences: Sequence[Cadence],
    min_support: int = MIN_SUPPORT,
    tasks: int | None = None,
) -> DataFrame:
    """Return the highest-traffic cohorts with enough experiment data per period and level, with their bidders in `ranked`.

    `support` is a cohort's experiment session count summed over eligible bidders. Both inputs require `geo_continent`
    and should be materialised, as they are scanned several times.
    """
    dimensions = [
        name
        for name in DIMENSIONS
        if any(name in level_dims for c in cadences for level_dims in c.hierarchy)
    ]
    cohort_key = [*PERIOD_LEVEL_KEY, *dimensions]
    bidder_totals = _sum_by_period(
        eligible,
        cadences,
        dimensions,
        ["bidder"],
        ["session_count", "revenue_units"],
        tasks,
    )
    with_rps = with_sql_columns(
        bidder_totals,
        rps=f"coalesce({money.rps('revenue_units', 'session_count')}, 0D)",
    )
    supported = aggregate(
        with_rps,
        cohort_key,
        "sum(session_count) AS support",
        "sort_array(collect_list(struct(0 - rps, bidder, rps, session_count))) AS ranked",
    ).filter(f"support > {min_support}")
    session_counts = _sum_by_period(
        traffic, cadences, dimensions, [], ["session_count"], tasks
    )
    return select_top_cohorts(
        join_null_safe(session_counts, supported, cohort_key), cadences
    )


def select_top_cohorts(candidates: DataFrame, cadences: Sequence[Cadence]) -> DataFrame:
    """Rank candidates by traffic within each period and level, and keep the top N according to the cadence's caps."""
    dimensions = [name for name in DIMENSIONS if name in candidates.columns]
    filtered = candidates.filter(
        is_one_of("granularity", (cadence.granularity for cadence in cadences))
    )
    rank_window = over_clause(
        PERIOD_LEVEL_KEY, ", ".join(["session_count DESC", *dimensions])
    )
    ranked = with_sql_columns(filtered, cohort_rank=f"row_number() {rank_window}")
    if all(cap == NO_COHORT_LIMIT for cadence in cadences for cap in cadence.caps):
        # With no filter on the rank, Spark prunes the window unless the column is selected.
        return with_sql_columns(ranked, cohort_rank="bigint(cohort_rank)")
    caps = translate(
        "granularity", {cadence.granularity: cadence.caps for cadence in cadences}
    )
    # A constant bound lets Spark apply a top-N limit per task before the shuffle, so no task has to rank all sites.
    max_cap = max(max(cadence.caps) for cadence in cadences)
    selected = ranked.filter(
        f"cohort_rank <= {max_cap} AND cohort_rank <= get({caps}, int(config_level))"
    )
    return with_sql_columns(selected, cohort_rank="bigint(cohort_rank)")


def periodic_configs(cohorts: DataFrame, bidder_count: int) -> DataFrame:
    """Select the top `bidder_count` bidders for each row of `top_cohorts`, both sorted by name and in rank order."""
    return cohorts.selectExpr(
        "* EXCEPT (session_count, support, cohort_rank, ranked)",
        f"{literal(bidder_count)} AS bidder_count",
        f"{bidders.top_n_sorted_by_name('ranked.bidder', bidder_count)} AS bidders",
        f"{bidders.first('ranked.bidder', bidder_count)} AS ranked_bidders",
    )


def _sum_by_period(
    df: DataFrame,
    cadences: Sequence[Cadence],
    dimensions: Sequence[str],
    by: Sequence[str],
    measures: Sequence[str],
    tasks: int | None,
) -> DataFrame:
    """Sum `measures` per period, level and cohort for all cadences in one pass, skipping rows without a country."""
    sum_exprs = [f"sum({measure}) AS {measure}" for measure in measures]
    # A date's latest period start falls in all the same periods as the date, so it can be the pre-aggregation key.
    latest_start = f"greatest(NULL, {', '.join(period_start('date', cadence.granularity) for cadence in cadences)})"
    with_start = df.filter("country_code != ''").selectExpr(
        f"{latest_start} AS stretch", *dimensions, *by, *measures
    )
    levels = [
        level
        for c in cadences
        for level in enumerate_levels(c.hierarchy, granularity=c.granularity)
    ]
    exploded = explode_and_partition_levels(
        with_start, levels, ["stretch", *by], measures, tasks, allow_empty=True
    )
    with_period = with_sql_columns(
        exploded,
        period_start=case_by_granularity("granularity", period_start, "stretch"),
    )
    return aggregate(with_period, [*PERIOD_LEVEL_KEY, *dimensions, *by], *sum_exprs)
