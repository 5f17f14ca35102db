"""Forecast a bidder's next rps in a country using credibility weighting.

A few days of data from one country are noisy, so the bidder's recent mean there is blended with a prior: its recent
rps across all countries, scaled by a recent country index. Training selects the lookback window and the prior's weight
in sessions. Input rows are country-level scores, so their number is bounded by the lookup tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from bidslate.functions.literals import literal
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    cross_join_params,
    over_clause,
)

SPANS = (3, 7, 14, 28)
PRIOR_SESSIONS = (1, 10, 30, 100, 300, 1_000, 3_000, 10_000, 100_000)
BASELINE_SPAN = 7

# A day whose session spread exceeds this multiple of the 99th percentile is assumed to contain an outlier price.
_OUTLIER_FACTOR = 5
_SPREAD_SQL = "rps_std * sqrt(session_count)"
_SERIES_KEY = ("country_code", "bidder")
_BLEND_SQL = "(coalesce(own_earned, 0D) + prior_sessions * prior) / (coalesce(own_sessions, 0) + prior_sessions)"


class BlendParams(NamedTuple):
    """The fitted parameters. Days with a spread above `max_spread` are excluded as outliers."""

    span: int = BASELINE_SPAN
    prior_sessions: int = 100
    max_spread: float = 1e300


BLEND_SCHEMA = "span bigint, prior_sessions bigint, max_spread double"


def fit(training: DataFrame) -> BlendParams:
    """Return the parameters with the lowest session-weighted squared error, using a single-pass grid search."""
    p99_spread = training.selectExpr(f"percentile({_SPREAD_SQL}, 0.99)").first()[0]
    if not p99_spread:
        return BlendParams()
    max_spread = _OUTLIER_FACTOR * p99_spread
    history = _with_history(training, SPANS, max_spread).filter("weight > 0")
    candidates = cross_join_params(
        history, [{"prior_sessions": sessions} for sessions in PRIOR_SESSIONS]
    )
    errors = aggregate(
        candidates,
        ["span", "prior_sessions"],
        f"sum(weight * pow(rps - {_BLEND_SQL}, 2)) AS error",
    )
    best = errors.orderBy("error", "span", "prior_sessions").first()
    return BlendParams(best.span, best.prior_sessions, max_spread)


def predict(scores: DataFrame, params: BlendParams) -> DataFrame:
    """Add `predicted_rps` and `baseline_rps`, the unblended mean of the last seven scores. Both use only earlier days."""
    window = _trailing_window(_SERIES_KEY, BASELINE_SPAN)
    baseline = (
        f"coalesce(sum(rps * session_count) {window} / sum(session_count) {window}, 0D)"
    )
    history = _with_history(
        with_sql_columns(scores, baseline_rps=baseline),
        [params.span],
        params.max_spread,
    )
    return with_sql_columns(
        history, prior_sessions=literal(params.prior_sessions)
    ).selectExpr(*scores.columns, f"{_BLEND_SQL} AS predicted_rps", "baseline_rps")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return the session-weighted mean squared error of the forecast and of the baseline."""
    metric_columns = {
        "squared_error": "predicted_rps",
        "baseline_squared_error": "baseline_rps",
    }
    return predictions.selectExpr(
        "count(*) AS row_count",
        *(
            f"sum(session_count * pow(rps - {column}, 2)) / sum(session_count) AS {name}"
            for name, column in metric_columns.items()
        ),
    )


def _trailing_window(partition_by: tuple[str, ...], days: int) -> str:
    return over_clause(
        partition_by, "date", f"ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING"
    )


def _with_history(
    scores: DataFrame, spans: Sequence[int], max_spread: float
) -> DataFrame:
    """Return one row per score and `span`, with its trailing sums and `prior` computed from earlier days only."""
    weighted = with_sql_columns(
        scores, weight=f"IF({_SPREAD_SQL} <= {literal(max_spread)}, session_count, 0)"
    )

    def with_trailing_ratio(
        df: DataFrame, key: str, denominator: str, name: str
    ) -> DataFrame:
        daily_totals = aggregate(
            df,
            ["date", key],
            "sum(weight * rps) AS earned",
            f"sum(weight * {denominator}) AS base",
        )
        window = _trailing_window((key,), max(SPANS))
        ratios = daily_totals.selectExpr(
            "date",
            key,
            f"try_divide(sum(earned) {window}, sum(base) {window}) AS {name}",
        )
        return df.join(ratios, ["date", key])

    weighted = with_trailing_ratio(weighted, "bidder", "1", "bidder_rps")
    weighted = with_trailing_ratio(
        weighted, "country_code", "coalesce(bidder_rps, rps)", "country_index"
    )

    def trailing_sums_sql(span: int) -> str:
        window = _trailing_window(_SERIES_KEY, span)
        return f"struct({span} AS span, sum(weight * rps) {window} AS own_earned, sum(weight) {window} AS own_sessions)"

    history = with_sql_columns(
        weighted,
        prior="coalesce(bidder_rps, 0D) * coalesce(country_index, 1D)",
        own=f"array({', '.join(map(trailing_sums_sql, spans))})",
    )
    return history.selectExpr("* EXCEPT (own)", "inline_outer(own)")
