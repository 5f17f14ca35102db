"""Greedy maximum coverage of sessions by their winning bidders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidslate.functions.literals import translate
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.operators.sessions import SESSION_KEY
from bidslate.sources.warehouse import materialize


def select_greedy_portfolio(winners: DataFrame, size: int) -> DataFrame:
    """Select up to `size` bidders per continent, each time taking the one that wins in the most uncovered sessions.

    Sessions are pre-aggregated by their set of winners, so each iteration scans those sets instead of the sessions.
    All continents are processed in the same pass.
    """
    session_winners = aggregate(
        winners,
        ["geo_continent", *SESSION_KEY],
        "sort_array(collect_list(winning_bidder)) AS winners",
    )
    winner_sets = materialize(
        aggregate(session_winners, ["geo_continent", "winners"], "count(*) AS sessions")
    )

    selected_bidders: dict[str, list[str]] = {}
    rows = []
    for rank in range(1, size + 1):
        is_uncovered = (
            f"NOT arrays_overlap(winners, {translate('geo_continent', selected_bidders)})"
            if selected_bidders
            else "TRUE"
        )
        uncovered = winner_sets.filter(is_uncovered).selectExpr(
            "*", "explode(winners) AS bidder"
        )
        gains = aggregate(
            uncovered, ["geo_continent", "bidder"], "sum(sessions) AS gain"
        )
        best = aggregate(
            gains, ["geo_continent"], "min(struct(-gain, bidder, gain))"
        ).collect()
        if not best:
            break
        for continent, (_, bidder, gain) in best:
            selected_bidders.setdefault(continent, []).append(bidder)
            rows.append((continent, rank, bidder, gain))

    schema = "geo_continent string, pick bigint, bidder string, new_sessions bigint"
    portfolio = winners.sparkSession.createDataFrame(rows, schema)
    return with_sql_columns(
        portfolio,
        covered_sessions=f"sum(new_sessions) {over_clause(['geo_continent'], 'pick')}",
    )
