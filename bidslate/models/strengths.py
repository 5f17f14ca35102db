"""Luce choice model strengths, fitted with the minorization-maximization (MM) algorithm (Hunter, 2004)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from bidslate.functions.literals import literal, matrix_literal
from bidslate.operators.masks import MaskCodebook
from bidslate.operators.relational import aggregate
from bidslate.sources.warehouse import materialize

_SCHEMA = "device_category string, bidder string, contests bigint, wins bigint, strength double"


def fit_choice_strengths(
    sessions: DataFrame, codebook: MaskCodebook, iterations: int
) -> DataFrame:
    """Fit strengths per device category, where a bidder's win probability is its share of the choice set's strength.

    The choice set is `client_bidders`. A row counts as a contest if that set has two or more bidders and includes the
    winner. Each iteration is one aggregation over the distinct sets; only category x bidder values are collected.
    """
    spark = sessions.sparkSession
    roster = codebook.roster()
    if len(roster) < 2:
        return spark.createDataFrame([], _SCHEMA)
    choice_sets = materialize(
        _aggregate_choice_sets(sessions, codebook.roster_column())
    )
    participants = choice_sets.selectExpr("*", "explode(field) AS bidder")
    wins_sql = "aggregate(winners, 0L, (total, winner) -> total + IF(winner.winner = bidder, winner.wins, 0))"
    bidder_totals = aggregate(
        participants, ["device_category", "bidder"], "sum(contests)", f"sum({wins_sql})"
    ).collect()
    if not bidder_totals:
        return spark.createDataFrame([], _SCHEMA)

    categories = sorted({row.device_category for row in bidder_totals})
    wins = np.zeros((len(categories), len(roster)))
    strengths = np.zeros_like(wins)
    for category, bidder, _, win_count in bidder_totals:
        wins[categories.index(category), bidder] = win_count
        strengths[categories.index(category), bidder] = 1
    bidder_counts = strengths.sum(axis=1, keepdims=True)

    indexed_sets = choice_sets.selectExpr(
        "*",
        f"int(array_position({literal(categories)}, device_category)) - 1 AS category",
    )
    for _ in range(iterations):
        total_strength = f"aggregate(field, 0D, (total, bidder) -> total + {matrix_literal(strengths.tolist())}[category][bidder])"
        shares = indexed_sets.selectExpr(
            "category", "field", f"contests / {total_strength} AS share"
        )
        exposure = np.ones_like(wins)
        share_totals = aggregate(
            shares.selectExpr("*", "explode(field) AS bidder"),
            ["category", "bidder"],
            "sum(share)",
        )
        for category, bidder, share in share_totals.collect():
            exposure[category, bidder] = share
        strengths = wins / exposure
        strengths *= bidder_counts / strengths.sum(axis=1, keepdims=True)

    rows = [
        (
            category,
            roster[bidder],
            contests,
            win_count,
            float(strengths[categories.index(category), bidder]),
        )
        for category, bidder, contests, win_count in bidder_totals
    ]
    return spark.createDataFrame(rows, _SCHEMA)


def _aggregate_choice_sets(sessions: DataFrame, roster: Column) -> DataFrame:
    """Return each device category's choice sets, as roster indices, with their contest count and wins per bidder."""

    def roster_index_sql(bidder: str) -> str:
        return f"int(array_position(roster, {bidder})) - 1"

    contests = sessions.withColumn("roster", roster).selectExpr(
        "device_category",
        f"transform(array_distinct(client_bidders), bidder -> {roster_index_sql('bidder')}) AS field",
        f"{roster_index_sql('winning_bidder')} AS winner",
    )
    outcomes = aggregate(
        contests,
        contests.columns,
        "count_if(size(field) > 1 AND array_contains(field, winner)) wins",
    )
    return aggregate(
        outcomes.filter("wins > 0"),
        ["device_category", "field"],
        "sum(wins) AS contests",
        "collect_list(struct(winner, wins)) AS winners",
    )
