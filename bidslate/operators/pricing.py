"""Compute revenue for bidder assignments from actual performance, and compare strategies by revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import DAILY_HIERARCHY, DIMENSIONS, TRAFFIC_KEY, Hierarchy
from bidslate.functions import money
from bidslate.functions.bidders import first
from bidslate.functions.literals import quote_identifier, literal
from bidslate.operators.lanes import get_site_bucket_keys
from bidslate.operators.levels import (
    explode_levels,
    join_level_rules,
    enumerate_levels,
    resolve,
)
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    with_sql_columns_once,
    join_null_safe,
    over_clause,
)
from bidslate.operators.skew import disable_broadcast
from bidslate.settings import BIDDER_COUNT

COHORT_REVENUE_COLUMNS = (
    "date",
    *DIMENSIONS,
    "actuals_level",
    "rps_sum",
    "bidder_count",
    "rn_avg",
    "revenue",
    "session_count",
)


def attach_actuals(
    rows: DataFrame, nested_scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the scores of the highest-level cohort that matches each row on the same date.

    `actuals_level` is that cohort's level, `actual_bidders` are its bidders in rank order and `actual_rps` their rps.
    """
    score_arrays_sql = "bidder_rps.bidder AS bidders, bidder_rps.rps AS rps"
    return resolve(
        rows,
        nested_scores,
        [DAILY_HIERARCHY],
        [*by, "date"],
        score_arrays_sql,
        into="actuals",
    ).selectExpr(
        "* EXCEPT (actuals)",
        "actuals.config_level AS actuals_level",
        "actuals.bidders AS actual_bidders",
        "actuals.rps AS actual_rps",
    )


def share_actuals(
    rows: DataFrame, traffic_with_actuals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each traffic row's actuals to all `rows` with the same date and cohort, avoiding repeated lookups."""
    bucket_keys = get_site_bucket_keys(rows, traffic_with_actuals)
    actuals_df = traffic_with_actuals.select(
        *TRAFFIC_KEY, *by, *bucket_keys, "actuals_level", "actual_bidders", "actual_rps"
    )
    hinted_df = (
        actuals_df.hint("shuffle_hash")
        if bucket_keys
        else disable_broadcast(actuals_df)
    )
    return join_null_safe(rows, hinted_df, TRAFFIC_KEY, within=bucket_keys)


def compute_revenue(rows: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Compute the revenue of each row's `bidders` from its attached actuals.

    A selected bidder missing from the actuals contributes no revenue; there is no fallback to another level. Rows
    with no matching bidders are dropped, or kept with zero revenue if `keep_unmatched` is set.
    """
    matched_df = _with_actual_ranks(rows).selectExpr(
        "*", "array_remove(ranks, 0) AS matched"
    )
    metrics_df = matched_df.filter(
        "TRUE" if keep_unmatched else "size(matched) > 0"
    ).selectExpr(
        "* EXCEPT (ranks, matched)",
        "aggregate(matched, 0D, (total, rn) -> total + actual_rps[rn - 1]) AS rps_sum",
        "bigint(size(matched)) AS bidder_count",
        "try_divide(aggregate(matched, 0, (total, rn) -> total + rn), size(matched)) AS rn_avg",
    )
    return with_sql_columns(metrics_df, revenue=_revenue_sql("rps_sum"))


def price_covering_rules(
    traffic: DataFrame, rules: DataFrame, hierarchy: Hierarchy, nested_scores: DataFrame
) -> DataFrame:
    """Compute revenue for every rule matching a traffic row, not just the highest. `cohort` identifies the row."""
    exploded_df = explode_levels(
        with_sql_columns(traffic, cohort=f"struct(date, {', '.join(DIMENSIONS)})"),
        enumerate_levels(hierarchy),
    )
    matched_df = with_sql_columns(
        join_level_rules(exploded_df, rules),
        **{name: f"cohort.{name}" for name in DIMENSIONS},
    )
    return compute_revenue(
        share_actuals(matched_df, attach_actuals(traffic, nested_scores)),
        keep_unmatched=True,
    )


def build_revenue_report(priced: DataFrame) -> DataFrame:
    """Select the published report columns. Unequal min and max session counts would indicate merged traffic rows."""
    return priced.selectExpr(*COHORT_REVENUE_COLUMNS).selectExpr(
        "* EXCEPT (session_count)",
        "session_count AS session_count_min",
        "session_count AS session_count_max",
    )


def daily_revenue(priced: DataFrame, by: Sequence[str] = ("strategy",)) -> DataFrame:
    return aggregate(
        priced,
        [*by, "date"],
        "sum(revenue) AS revenue",
        "sum(session_count) AS priced_sessions",
    )


def strategy_uplift(
    daily_revenue_df: DataFrame, strategies: Sequence[str], baseline: str
) -> DataFrame:
    """Return each strategy's total revenue and uplift over `baseline`, given one revenue column per strategy.

    Only dates with revenue for every strategy are included, so an earlier start date does not inflate a total.
    """
    common_dates_df = daily_revenue_df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in strategies)
    )
    totals_df = common_dates_df.selectExpr(
        "count(*) AS day_count",
        *(
            f"coalesce(sum({quote_identifier(name)}), 0D) AS {quote_identifier(name)}"
            for name in strategies
        ),
    )
    structs_sql = ", ".join(
        f"struct({literal(name)} AS strategy, {quote_identifier(name)} AS total_revenue)"
        for name in strategies
    )
    return totals_df.selectExpr("*", f"inline(array({structs_sql}))").selectExpr(
        "strategy",
        "day_count",
        "total_revenue",
        f"{money.uplift_percent('total_revenue', quote_identifier(baseline))} AS uplift_pct",
    )


def compute_revenue_by_bidder_count(
    rows: DataFrame, max_bidders: int, by: Sequence[str]
) -> DataFrame:
    """Compute revenue for every config size up to `max_bidders`, from rows with actuals and `bidders` in rank order.

    A larger config only appends bidders to a smaller one, so revenue is computed once per position and then summed
    cumulatively. A row's sessions count as priced starting at `onset`, the first position whose bidder has actuals.
    """
    ranked_df = _with_actual_ranks(rows).selectExpr(
        "*", "array_position(ranks, get(array_remove(ranks, 0), 0)) AS onset"
    )
    positions = range(1, max_bidders + 1)
    position_totals_df = aggregate(
        ranked_df.filter("onset IS NOT NULL"),
        [*by, "onset"],
        "sum(session_count) AS sessions",
        f"array({', '.join(f'sum({_revenue_at_position_sql(position)})' for position in positions)}) AS earned",
    )
    marginal_revenue_df = aggregate(
        position_totals_df.selectExpr(
            "*", f"explode(sequence(onset, {max_bidders}L)) AS bidder_count"
        ),
        ["bidder_count", *by],
        "sum(earned[bidder_count - 1]) AS marginal_revenue",
        "sum(sessions) AS priced_sessions",
    )
    return with_sql_columns(
        marginal_revenue_df,
        revenue=f"sum(marginal_revenue) {over_clause(by, 'bidder_count')}",
    )


def compute_removal_impact(rows: DataFrame, bidder_count: int) -> DataFrame:
    """Compute the revenue lost by removing each selected bidder, and the revenue of the next-ranked replacement.

    `rows` must have actuals, and `bidders` in rank order including one beyond the `bidder_count` selected.
    """
    explode_selected_sql = (
        f"posexplode({first('bidders', bidder_count)}) AS (offset, bidder)"
    )
    return aggregate(
        _with_actual_ranks(rows).selectExpr("*", explode_selected_sql),
        ["bidder"],
        "sum(session_count) AS affected_sessions",
        f"sum({_revenue_at_position_sql('offset + 1')}) AS lost_revenue",
        f"sum({_revenue_at_position_sql(bidder_count + 1)}) AS replacement_revenue",
    )


def _with_actual_ranks(rows: DataFrame) -> DataFrame:
    """Add a `ranks` array with each bidder's rank in the actuals, or 0 if the bidder is missing.

    Spark generates code for plain expressions but interprets lambdas, so the lookup is unrolled for arrays of up to
    `BIDDER_COUNT` elements.
    """

    def build_rank_sql(bidder: str) -> str:
        return f"coalesce(int(array_position(actual_bidders, {bidder})), 0)"

    ranks_sql = ", ".join(
        build_rank_sql(f"get(bidders, {index})") for index in range(BIDDER_COUNT)
    )
    unrolled_sql = f"slice(array({ranks_sql}), 1, size(bidders))"
    transform_sql = f"transform(bidders, bidder -> {build_rank_sql('bidder')})"
    return with_sql_columns_once(
        rows,
        ranks=f"IF(array_size(bidders) <= {BIDDER_COUNT}, {unrolled_sql}, {transform_sql})",
    )


def _revenue_at_position_sql(place: int | str) -> str:
    return _revenue_sql(f"get(actual_rps, get(ranks, {place} - 1) - 1)")


def _revenue_sql(rps: str) -> str:
    return f"coalesce({rps}, 0D) * session_count / {money.RPS_SESSIONS}"
