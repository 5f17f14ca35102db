"""Exact token-length histogram, used to derive totals, quantiles and truncation statistics for any context limit."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from bidslate.functions.literals import literal
from bidslate.llm.groups import add_running_totals
from bidslate.llm.tables import materialize_result, temporary_tables
from bidslate.operators.relational import aggregate, with_sql_columns, cross_join_params


def length_histogram(lengths_df: DataFrame) -> DataFrame:
    """Count rows by `n_tokens` and compute running totals in descending order of length.

    Returns one row per distinct length:
    - `n_docs` counts documents of that length, `longer_docs` counts longer ones and `longer_tokens` sums their tokens;
    - `share_at_most` is the fraction of documents of that length or shorter;
    - `truncated_tokens` is the number of tokens left if every document is truncated to that length;
    - `total_docs` and `total_tokens` are the same on every row.

    Duplicate rows are counted, null lengths are treated as 0 and other columns are ignored. Empty input gives an empty
    histogram. Counts are partially aggregated before the shuffle, so a very common length does not cause skew.
    """
    with temporary_tables(lengths_df.sparkSession) as materialize:
        filled_df = lengths_df.selectExpr(
            "coalesce(CAST(n_tokens AS bigint), 0) AS n_tokens"
        )
        counts_df = materialize(
            with_sql_columns(
                aggregate(filled_df, ["n_tokens"], "count(*) AS n_docs"),
                tokens="n_tokens * n_docs",
            )
        )
        total_docs, total_tokens = (
            literal(total or 0)
            for total in counts_df.selectExpr("sum(n_docs)", "sum(tokens)").first()
        )
        cumulative_df = add_running_totals(
            counts_df,
            ["-n_tokens"],
            {"longer_docs": "n_docs", "longer_tokens": "tokens"},
            materialize,
        )
        return materialize_result(
            cumulative_df.selectExpr(
                "n_tokens",
                "n_docs",
                "longer_docs",
                "longer_tokens",
                f"({total_docs} - longer_docs) / {total_docs} AS share_at_most",
                f"{total_tokens} - longer_tokens + n_tokens * longer_docs AS truncated_tokens",
                f"{total_docs} AS total_docs",
                f"{total_tokens} AS total_tokens",
            )
        )


def length_quantiles(histogram_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return, for each `quantile`, the smallest `n_tokens` whose cumulative fraction of documents reaches it.

    Fractions are compared exactly. An empty histogram gives no rows.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("quantiles lie between 0 and 1")
    ratios = {
        float(quantile): Fraction(quantile).limit_denominator(10**9)
        for quantile in quantiles
    }
    params = [
        {"quantile": q, "part": ratio.numerator, "whole": ratio.denominator}
        for q, ratio in ratios.items()
    ]
    reaches_quantile = "CAST(total_docs - longer_docs AS decimal(20)) * whole >= CAST(total_docs AS decimal(20)) * part"
    return aggregate(
        cross_join_params(histogram_df, params).filter(reaches_quantile),
        ["quantile"],
        "min(n_tokens) AS n_tokens",
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation statistics for each `context_limit`.

    `cut_docs` counts the documents over the limit, `truncated_tokens` the tokens kept and `lost_tokens` those dropped.
    All are derived from the suffix sums at the shortest length above the limit. An empty histogram gives no rows.
    """
    if not all(limit >= 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    over_limit_filter = "FILTER (WHERE n_tokens > context_limit)"
    suffix_sums_df = aggregate(
        cross_join_params(
            histogram_df, [{"context_limit": int(limit)} for limit in limits]
        ),
        ["context_limit", "total_tokens"],
        f"coalesce(max(longer_docs + n_docs) {over_limit_filter}, 0) AS cut_docs",
        f"coalesce(max(longer_tokens + n_docs * n_tokens) {over_limit_filter}, 0) AS their_tokens",
    )
    totals_df = with_sql_columns(
        suffix_sums_df, lost_tokens="their_tokens - cut_docs * context_limit"
    )
    return totals_df.selectExpr(
        "context_limit",
        "cut_docs",
        "total_tokens - lost_tokens AS truncated_tokens",
        "lost_tokens",
    )
