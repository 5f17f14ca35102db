"""Bidder rank summaries. Scores are aggregated first, so window functions process few rows per bidder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from bidslate.functions.literals import literal
from bidslate.operators.relational import (
    UNBOUNDED_FRAME,
    aggregate,
    with_sql_columns,
    over_clause,
    pivot,
)

POOLED_LEVEL = -1
RANK_WEIGHTS = ("row_count", "session_count", "revenue")

# Means are rounded to this many decimals before sorting, so that floating-point noise does not affect the order.
ORDER_DECIMALS = 9

_MEASURES = (
    "count(*) AS row_count",
    "sum(session_count) AS session_count",
    "avg(rps) AS rps",
)


def with_pooled_level(scores: DataFrame) -> DataFrame:
    """Duplicate every score under `POOLED_LEVEL`, the rollup of all levels."""
    return scores.selectExpr(
        "* EXCEPT (config_level)",
        f"explode(array(config_level, {POOLED_LEVEL})) AS config_level",
    )


def slice_scores(scores: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Filter cohorts by dimension values. A filter does not apply to levels that lack its dimension."""
    conditions = (
        f"({name} IS NULL OR {name} = {literal(value)})"
        for name, value in filters.items()
    )
    return scores.filter(" AND ".join(conditions) or "TRUE")


def summarise_ranks(scores: DataFrame) -> DataFrame:
    """Count how often each bidder held each rank. `revenue` is sessions times mean rps: a weight, not a monetary amount."""
    return with_sql_columns(
        aggregate(scores, ["config_level", "bidder", "rn"], *_MEASURES),
        revenue="session_count * rps",
    )


def compute_rank_share_curves(summary: DataFrame) -> DataFrame:
    """Compute the cumulative percentage of each bidder's total by rank, for each level and weight.

    `bidder_order` ranks bidders by mean cumulative percentage, so the curve that rises earliest comes first.
    """
    level_ranks = with_sql_columns(
        summary, ranks=f"sort_array(collect_set(rn) {over_clause(['config_level'])})"
    )
    rank_map_sql = f"map_from_entries(collect_list(struct(rn, struct({', '.join(RANK_WEIGHTS)})))) AS held"
    all_ranks = aggregate(
        level_ranks, ["config_level", "bidder", "ranks"], rank_map_sql
    ).selectExpr("*", "explode(ranks) rn")
    weight_entries = ", ".join(
        f"'{name}', coalesce(double(try_element_at(held, rn).{name}), 0D)"
        for name in RANK_WEIGHTS
    )
    unpivoted = all_ranks.selectExpr(
        "config_level",
        "bidder",
        "rn",
        f"explode(map({weight_entries})) AS (weight, amount)",
    )

    curve_keys = ["config_level", "weight", "bidder"]
    running_window = over_clause(curve_keys, "rn")
    full_window = over_clause(curve_keys, "rn", UNBOUNDED_FRAME)
    shares = with_sql_columns(
        unpivoted,
        cum_pct=f"100 * try_divide(sum(amount) {running_window}, sum(amount) {full_window})",
    )
    means = with_sql_columns(shares, mean_pct=f"avg(cum_pct) {full_window}")
    return means.selectExpr(
        *curve_keys,
        "rn",
        "cum_pct",
        f"{_bidder_order_sql(['config_level', 'weight'], 'mean_pct')} AS bidder_order",
    )


def compute_bidder_trends(
    scores: DataFrame, by: Sequence[str] = ("config_level",)
) -> DataFrame:
    """Compute each bidder's daily mean rank and rps, and its sort order by each metric on the group's latest date."""
    daily_stats = aggregate(
        scores, [*by, "date", "bidder"], "avg(rn) AS rn_avg", *_MEASURES
    )
    flagged = with_sql_columns(
        daily_stats, is_latest=f"date = max(date) {over_clause(by)}"
    )
    bidder_window = over_clause([*by, "bidder"])
    with_latest = with_sql_columns(
        flagged,
        last_rn=f"max(IF(is_latest, rn_avg, NULL)) {bidder_window}",
        last_rps=f"max(IF(is_latest, rps, NULL)) {bidder_window}",
    )
    return with_latest.selectExpr(
        *daily_stats.columns,
        f"{_bidder_order_sql(by, 'last_rn')} AS order_by_rn",
        f"{_bidder_order_sql(by, 'last_rps')} AS order_by_rps",
    )


def pivot_by_bidder(
    report: DataFrame, index: Sequence[str], value: str, bidders: Sequence[str]
) -> DataFrame:
    """Pivot the report to one column per bidder, appending underscores to resolve case-insensitive name collisions."""
    used_names = {"", *(column.lower() for column in index)}
    column_names = {}
    for bidder in bidders:
        name = bidder
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[bidder] = name
    return pivot(report, index, "bidder", value, column_names)


def _bidder_order_sql(by: Sequence[str], value: str) -> str:
    return f"bigint(dense_rank() {over_clause(by, f'round({value}, {ORDER_DECIMALS}) DESC NULLS LAST, bidder')})"
