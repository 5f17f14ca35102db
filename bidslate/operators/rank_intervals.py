"""Confidence intervals for bidder ranks, controlling the false discovery rate (FDR) across all days and cohorts.

Pairwise tests run within each cohort's row, so the work per row is bounded by the number of bidders and pairs are
never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from bidslate.cohorts import CONFIG_KEY
from bidslate.functions.literals import is_one_of, literal
from bidslate.operators.relational import aggregate

MAX_RATE = 0.25

# Beyond this z-score, the tail probability underflows to zero in double precision.
_MAX_Z_SCORE = 40

# Each histogram pass uses a bin width of 2**-bits. In the last pass, a bin holds a single distinct value for z >= 1.
_BIN_BITS = (10, 24, 38, 52)

_Z_SCORE = """IF(own.rps_std > 0 AND other.rps_std > 0,
    abs(own.rps - other.rps) / sqrt(own.rps_std * own.rps_std + other.rps_std * other.rps_std), NULL)"""


def collect_ranked_scores(scores: DataFrame) -> DataFrame:
    """Return one row per day and cohort, with its bidder scores collected into `ranked`, best first."""
    return aggregate(
        scores,
        CONFIG_KEY,
        "sort_array(collect_list(struct(rn, bidder, rps, rps_std))) AS ranked",
    )


def compute_pairwise_z_scores(cohorts: DataFrame) -> DataFrame:
    """Compute the z-score `z` for each pair of bidders in a cohort that both have a positive standard error."""
    exploded = cohorts.selectExpr("ranked", "posexplode(ranked) AS (offset, own)")
    pairs = exploded.selectExpr(
        "own", "explode(slice(ranked, offset + 2, size(ranked))) AS other"
    )
    return pairs.selectExpr(f"{_Z_SCORE} AS z").filter("z IS NOT NULL")


def find_fdr_cutoff(z_scores: DataFrame, fdr: float) -> float | None:
    """Return the smallest significant `z` under the Benjamini-Hochberg procedure at level `fdr`, or None if there is none.

    This is the smallest z whose two-sided p-value is at most `fdr` times the fraction of tests with that z or greater.
    A histogram is used to avoid a global sort. Most bins are resolved from their min and max, and only those that may
    still contain a lower cutoff are refined in another pass. The result is exact.
    """
    if not 0 < fdr <= MAX_RATE:
        raise ValueError(f"the false discovery rate lies above 0 and up to {MAX_RATE}")
    cutoff = None
    total = 0
    prev_bits = -_MAX_Z_SCORE.bit_length()
    counts_above = {0: 0}
    for bits in _BIN_BITS:
        candidates = z_scores.filter(is_one_of(_z_bin_sql(prev_bits), counts_above))
        bins = sorted(
            aggregate(
                candidates, [_z_bin_sql(bits)], "count(*)", "min(z)", "max(z)"
            ).collect(),
            reverse=True,
        )
        total = total or sum(count for _, count, _, _ in bins)
        bins_to_refine = {}
        for bin_id, count, min_z, max_z in bins:
            num_above = counts_above[bin_id >> bits - prev_bits]
            counts_above[bin_id >> bits - prev_bits] += count
            if _two_sided_p_value(min_z) <= fdr * (num_above + count) / total:
                cutoff, bins_to_refine = min_z, {}
            elif (
                min_z < max_z
                and _two_sided_p_value(max_z) <= fdr * (num_above + count - 1) / total
            ):
                bins_to_refine[bin_id] = num_above
        if not bins_to_refine:
            break
        prev_bits, counts_above = bits, bins_to_refine
    return cutoff


def compute_rank_intervals(cohorts: DataFrame, cutoff: float | None) -> DataFrame:
    """Compute each bidder's `rank_low` and `rank_high`. Two bidders differ significantly only if their z is at least `cutoff`."""

    def count_significant_sql(operator: str) -> str:
        return f"size(filter(ranked, other -> other.rn {operator} own.rn AND {_Z_SCORE} >= {literal(cutoff)}))"

    return cohorts.selectExpr("*", "explode(ranked) AS own").selectExpr(
        *CONFIG_KEY,
        "own.bidder",
        "own.rn",
        f"1L + {count_significant_sql('<')} AS rank_low",
        f"bigint(size(ranked) - {count_significant_sql('>')}) AS rank_high",
    )


def _z_bin_sql(bits: int) -> str:
    return f"floor(least(z, {_MAX_Z_SCORE}) * {literal(2.0**bits)})"


def _two_sided_p_value(z: float) -> float:
    return math.erfc(z / math.sqrt(2))
