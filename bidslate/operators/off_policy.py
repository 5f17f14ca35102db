"""Off-policy evaluation: estimate session revenue under a policy from sessions whose random mask matched it.

A backtest sums the rps of individual bidders, ignoring competition between them. Here a session *matches* a strategy if
it called every bidder that the strategy assigns to it, and is weighted by the inverse probability of that match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.cohorts import DEVICE, TRAFFIC_KEY
from bidslate.functions import money
from bidslate.operators.lanes import get_site_bucket_keys
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.operators.skew import salted_join_by_group_size


def compute_call_shares(sessions: DataFrame) -> DataFrame:
    """Return a `shares` map per date, from each bidder to the fraction of sessions that called it client-side."""
    # Append a null to each array so that the null group counts all sessions.
    exploded = sessions.selectExpr(
        "date", "explode(array_append(client_bidders, string(NULL))) AS bidder"
    )
    calls_sql = "map_from_entries(collect_list(struct(bidder, n)) FILTER (WHERE bidder IS NOT NULL)) AS calls"
    daily_counts = aggregate(
        aggregate(exploded, exploded.columns, "count(*) AS n"),
        ["date"],
        "max(n) AS sessions",
        calls_sql,
    )
    return daily_counts.selectExpr(
        "date", "transform_values(calls, (bidder, n) -> n / sessions) AS shares"
    )


def compute_propensity_weights(
    sessions: DataFrame,
    cohort_sizes: DataFrame,
    assignments: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Count `sessions` per strategy, date, device, inverse-propensity `weight` and, for matches, `revenue_units`.

    `assignments` holds the `bidders` for each date, cohort and strategy, where the `by` columns identify the strategy.
    `cohort_sizes` holds the session count of each date and cohort as `members`. Sessions are shuffled once for all
    strategies, and unmatched sessions are only counted. Call shares are broadcast, as there is one per day and bidder.
    """
    with_shares = assignments.filter("bidders IS NOT NULL").join(
        F.broadcast(compute_call_shares(sessions)), "date"
    )
    weight_sql = "try_divide(1, aggregate(bidders, 1D, (product, bidder) -> product * try_element_at(shares, bidder)))"
    choice_struct = f"struct({', '.join(by)}, bidders, {weight_sql} AS weight)"
    bucket_keys = get_site_bucket_keys(with_shares)
    choices = aggregate(
        with_shares,
        [*TRAFFIC_KEY, *bucket_keys],
        f"collect_list({choice_struct}) AS choices",
    ).drop(*bucket_keys)
    joined = salted_join_by_group_size(
        sessions,
        choices,
        TRAFFIC_KEY,
        cohort_sizes,
        "fs_session_id, fs_clientservermask",
    )
    flagged = with_sql_columns(
        joined.selectExpr(
            "date", DEVICE, "client_bidders", "revenue_units", "inline(choices)"
        ),
        matches="forall(bidders, bidder -> array_contains(client_bidders, bidder))",
    )
    outcome_exprs = (
        f"IF(matches, {name}, 0) AS {name}" for name in ("weight", "revenue_units")
    )
    return aggregate(
        flagged, [*by, "date", DEVICE, *outcome_exprs], "count(*) AS sessions"
    )


def estimate_policy_values(weighted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each strategy's inverse-propensity (ipw) and doubly robust (dr) rps and standard errors from stored weights.

    The doubly robust outcome model is the mean rps of a device's matching sessions; only the residuals are weighted.
    The mean is computed over all other dates (leave-one-date-out), so that no session leaks into its own prediction.
    """
    group_keys = [*by, "date", DEVICE]
    matched_count = "sum(IF(weight > 0, sessions, 0))"
    totals = aggregate(
        weighted,
        group_keys,
        f"{matched_count} AS n",
        "sum(revenue_units * sessions) AS units",
    )
    units, n = (
        f"(sum({name}) {over_clause([*by, DEVICE])} - {name})"
        for name in ("units", "n")
    )
    outcome_model = F.broadcast(
        totals.selectExpr(
            *group_keys, f"coalesce({money.rps(units, n)}, 0D) AS expected"
        )
    )
    rps = money.rps("revenue_units", "1")
    terms = with_sql_columns(
        weighted.join(outcome_model, group_keys),
        ipw=f"weight * {rps}",
        dr=f"expected + weight * ({rps} - expected)",
    )
    means = aggregate(
        terms,
        by,
        *(
            f"sum({name} * sessions) / sum(sessions) AS {name}_mean"
            for name in ("ipw", "dr")
        ),
    )

    def build_estimate_exprs(name: str) -> tuple[str, str]:
        std_error = (
            f"sqrt(sum(pow({name} - {name}_mean, 2) * sessions)) / sum(sessions)"
        )
        return f"first({name}_mean) AS {name}_rps", f"{std_error} AS {name}_std"

    return aggregate(
        terms.join(F.broadcast(means), list(by)),
        by,
        "sum(sessions) AS session_count",
        f"{matched_count} AS matched_sessions",
        "coalesce(try_divide(pow(sum(weight * sessions), 2), sum(pow(weight, 2) * sessions)), 0) AS effective_sessions",
        *build_estimate_exprs("ipw"),
        *build_estimate_exprs("dr"),
    )
