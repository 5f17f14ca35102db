"""Measure the statistical separation between closely ranked bidders, using z-scores and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.operators.relational import (
    UNBOUNDED_FRAME,
    aggregate,
    with_sql_columns,
    over_clause,
    prefix_with_hash,
    repartition_across_cores,
)
from bidslate.operators.scoring import SCORED_COHORT_KEY
from bidslate.settings import SCORING_KEY

MAX_GAP = 4
Z_CAP = 2.5
Z_SIGNIFICANT = 2.0
BINS = 100

# A panel groups the curves that are compared with each other: one curve per rank, for a given rank gap.
PANEL_KEY = (*SCORING_KEY, "config_level", "rn_1_2")
CURVE_KEY = (*PANEL_KEY, "rn_1")

# Floating-point error must not make equal values differ, or move a value on a bin edge into the previous bin.
_EQUALITY_TOLERANCE = 1e-12
_EDGE_TOLERANCE = 1e-9
_ROUNDED_EDGE_SQL = "round(left_edge, 9)"

_RANK_WINDOW = over_clause(prefix_with_hash(SCORED_COHORT_KEY), "rn")


def compute_rank_pairs(scores: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Compute the z-score between the bidders at ranks `rn_1` and `rn_1 + rn_1_2`, if both have a positive `rps_std`."""
    lead_exprs = ", ".join(
        f"lead(struct(rps, rps_std), {gap}) {_RANK_WINDOW}"
        for gap in range(1, max_gap + 1)
    )
    pairs = with_sql_columns(scores, below=f"array({lead_exprs})").selectExpr(
        "*", "posexplode(below) AS (offset, other)"
    )
    return pairs.filter("rps_std > 0 AND other.rps_std > 0").selectExpr(
        *SCORED_COHORT_KEY,
        "rn AS rn_1",
        "offset + 1L AS rn_1_2",
        f"{_z_score_sql('other')} AS z_score",
    )


def compute_rank_boundary(scores: DataFrame, bidder_count: int) -> DataFrame:
    """Compute the `rps` gap and z-score between the last selected and first unselected bidder of each config."""
    boundary_rows = scores.filter(f"rn IN ({bidder_count}, {bidder_count + 1})")
    paired = with_sql_columns(
        boundary_rows, other=f"lead(struct(bidder, rps, rps_std)) {_RANK_WINDOW}"
    )
    return paired.filter("other IS NOT NULL").selectExpr(
        *SCORED_COHORT_KEY,
        "bidder AS last_in",
        "other.bidder AS first_out",
        "rps - other.rps AS rps_gap",
        f"{_z_score_sql('other')} AS z_score",
    )


def compute_z_distributions(
    pairs: DataFrame, cap: float = Z_CAP, bins: int = BINS
) -> DataFrame:
    """Compute a histogram and CDF of the capped z-scores per `CURVE_KEY`, binned over each curve's own range.

    `pairs` is scanned twice, for the ranges and then for the bins, so pass a materialized table.
    """
    capped = pairs.selectExpr(*CURVE_KEY, f"least(z_score, {cap}D) AS z")
    margin = f"IF(max(z) - min(z) < {_EQUALITY_TOLERANCE}, 0.5D, 0D)"
    ranges = aggregate(
        capped, CURVE_KEY, f"min(z) - {margin} AS lo", f"max(z) + {margin} AS hi"
    )
    # Safe to broadcast: one row per setting, level, gap and rank, with ranks bounded by the number of bidder positions.
    binned = with_sql_columns(
        capped.join(F.broadcast(ranges), list(CURVE_KEY)),
        bin=f"least(floor((z - lo) / (hi - lo) * {bins} + {_EDGE_TOLERANCE}), {bins - 1})",
    )
    counts = aggregate(binned, [*CURVE_KEY, "lo", "hi", "bin"], "count(*) AS pairs")
    curves = aggregate(
        counts,
        [*CURVE_KEY, "lo", "hi"],
        "map_from_entries(collect_list(struct(bin, pairs))) AS pairs",
    )
    all_bins = curves.selectExpr(
        "*", f"explode(sequence(0L, {bins - 1}L)) AS bin"
    ).selectExpr(
        *CURVE_KEY,
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS left_edge",
        "coalesce(try_element_at(pairs, bin), 0) AS pair_count",
    )
    total_window = over_clause(CURVE_KEY, "bin", UNBOUNDED_FRAME)
    return with_sql_columns(
        all_bins,
        cdf=f"sum(pair_count) {over_clause(CURVE_KEY, 'bin')} / sum(pair_count) {total_window}",
    )


def align_curves(curves: DataFrame) -> DataFrame:
    """Resample each curve onto the union of all bin edges in its panel.

    Values are forward-filled between a curve's own edges and back-filled before its first edge. Indexing the panel's
    edges maps each bin to a contiguous index range, so exploding the ranges generates only the output rows.
    """
    indexed = with_sql_columns(
        curves, step=f"dense_rank() {over_clause(PANEL_KEY, _ROUNDED_EDGE_SQL)}"
    )
    edges = aggregate(indexed, [*PANEL_KEY, "step"], "max(left_edge) AS edge")
    step_ranges = with_sql_columns(
        indexed, steps=f"max(step) {over_clause(PANEL_KEY)}"
    ).selectExpr(
        *CURVE_KEY,
        "cdf",
        "IF(bin = 0, 1, step) AS first_step",
        f"coalesce(lead(step) {over_clause(CURVE_KEY, 'bin')} - 1, steps) AS last_step",
    )
    exploded = repartition_across_cores(
        step_ranges.filter("first_step <= last_step"), CURVE_KEY
    ).selectExpr("*", "explode(sequence(first_step, last_step)) AS step")
    return exploded.join(edges, [*PANEL_KEY, "step"]).selectExpr(
        *CURVE_KEY, "edge", "cdf"
    )


def order_curves(curves: DataFrame, limit: float = Z_SIGNIFICANT) -> DataFrame:
    """Rank each panel's curves by their aligned CDF at the panel's last edge below `limit`, least separated first."""
    curve_stats = aggregate(
        curves,
        CURVE_KEY,
        "sum(pair_count) AS pair_count",
        f"min({_ROUNDED_EDGE_SQL}) AS first_edge",
        f"coalesce(max(cdf) FILTER (WHERE {_ROUNDED_EDGE_SQL} < {limit}D), min(cdf)) AS cdf",
    )
    with_cdf_below = with_sql_columns(
        curve_stats,
        cdf_below=f"IF(min(first_edge) {over_clause(PANEL_KEY)} < {limit}D, cdf, NULL)",
    )
    rank_sql = f"bigint(row_number() {over_clause(PANEL_KEY, 'cdf_below DESC NULLS LAST, rn_1')})"
    return with_cdf_below.selectExpr(
        *CURVE_KEY, "pair_count", "cdf_below", f"{rank_sql} AS curve_order"
    )


def _z_score_sql(other: str) -> str:
    return f"try_divide(abs(rps - {other}.rps), sqrt(rps_std * rps_std + {other}.rps_std * {other}.rps_std))"
