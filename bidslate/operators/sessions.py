"""Aggregate auctions into sessions, and sessions into daily traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import COHORT
from bidslate.functions import money
from bidslate.functions.dates import utc_date
from bidslate.functions.literals import is_between
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.settings import RunWindow

SESSION_KEY = ("fs_session_id", "fs_clientservermask", *COHORT)
SESSION_ROW_KEY = (*SESSION_KEY, "winning_bidder")
SESSION_COLUMNS = (*SESSION_ROW_KEY, "revenue", "date", "ts")
VISIT_KEY = ("fs_session_id", *COHORT)

# Bidders are scored on the experiment group, whose masks are randomised. Policies also serve the optimised group.
IN_EXPERIMENT = "(experiment_gate AND fs_testgroup = 'experiment')"
IN_TRAFFIC = "(traffic_gate AND fs_testgroup IN ('experiment', 'optimised'))"


def filter_to_window(df: DataFrame, window: RunWindow) -> DataFrame:
    """Filter to the reporting window. Apply after aggregation, since a session is dated by its earliest auction."""
    return df.filter(is_between("date", window.first_date, window.last_date))


def aggregate_sessions(auction_wins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate experiment auctions joined to their wins into one row per session, mask, cohort and winner."""
    return with_date_and_revenue(
        aggregate(
            auction_wins,
            [*by, *SESSION_ROW_KEY],
            "coalesce(sum(revenue_units), 0) AS revenue_units",
            "min(ts) AS ts",
        )
    )


def with_date_and_revenue(sessions: DataFrame) -> DataFrame:
    return with_sql_columns(
        sessions, date=utc_date("ts"), revenue=money.revenue("revenue_units")
    )


def session_activity(auction_wins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the session-level input of `get_won_sessions`, `get_all_sessions` and `traffic_visits`.

    Sharing this table lets all three use a single scan of the logs. `auction_wins` holds both experiment and traffic
    auctions, including unwon ones. Wins are joined only to `in_experiment` rows; `in_traffic` flags the traffic rows.
    """
    return aggregate(
        auction_wins,
        [*by, *SESSION_ROW_KEY],
        "coalesce(sum(revenue_units), 0) AS revenue_units",
        "min(ts) FILTER (WHERE win_count > 0) AS won_ts",
        "min(ts) FILTER (WHERE in_experiment AND win_count IS NULL) AS unwon_ts",
        "min(ts) FILTER (WHERE in_traffic) AS traffic_ts",
    )


def get_won_sessions(activity: DataFrame) -> DataFrame:
    """Derive the `aggregate_sessions` result for won experiment auctions from `session_activity`."""
    return _sessions_from_activity(activity, "won_ts")


def get_all_sessions(activity: DataFrame) -> DataFrame:
    """Derive the `aggregate_sessions` result for all experiment auctions, won or not, from `session_activity`."""
    return _sessions_from_activity(activity, "least(won_ts, unwon_ts)")


def anonymous_activity(
    auction_wins: DataFrame, is_spread_sql: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build a reduced `session_activity` for statistics, read by `get_anonymous_sessions` and `get_anonymous_visits`.

    Only the earliest row of a visit has a `visit_date`, so visits can be counted without session ids. An id is kept
    only where `is_spread_sql` is true: it then spans several `by` groups, each with its own earliest row to deduplicate.
    """
    sessions = aggregate(
        auction_wins,
        [*by, *SESSION_ROW_KEY],
        "coalesce(sum(revenue_units), 0) AS revenue_units",
        f"{utc_date('min(ts) FILTER (WHERE win_count > 0)')} AS date",
        f"{utc_date('min(ts) FILTER (WHERE in_traffic)')} AS visit_date",
    )
    # A numeric leading key speeds up the sort and clusters rows by cohort, which improves compression.
    sort_prefix = f"shiftleft(bigint(hash({', '.join(COHORT)})), 32) | (hash(fs_session_id) & {2**32 - 1})"
    visit_window = over_clause([sort_prefix, *by, *VISIT_KEY], "visit_date NULLS LAST")
    flagged = with_sql_columns(
        sessions,
        visit_date=f"IF(row_number() {visit_window} = 1, visit_date, NULL)",
        is_spread=is_spread_sql,
    )
    dated_rows = flagged.filter("date IS NOT NULL OR visit_date IS NOT NULL")
    return with_sql_columns(
        dated_rows, fs_session_id="IF(is_spread, fs_session_id, NULL)"
    )


def get_anonymous_sessions(activity: DataFrame) -> DataFrame:
    """Derive the `get_won_sessions` result, without session ids or timestamps, from `anonymous_activity`."""
    return activity.filter("date IS NOT NULL").drop(
        "fs_session_id", "is_spread", "visit_date"
    )


def get_anonymous_visits(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the `traffic_visits` rows that have a date, without session ids, from `anonymous_activity`."""
    visits = activity.filter("visit_date IS NOT NULL")
    deduplicated = aggregate(
        visits.filter("is_spread"), [*by, *VISIT_KEY], "min(visit_date) AS date"
    ).drop("fs_session_id")
    return (
        visits.filter("NOT is_spread")
        .selectExpr(*by, *COHORT, "visit_date AS date")
        .unionByName(deduplicated)
    )


def traffic_visits(
    df: DataFrame, seen_at: str = "ts", by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per session id and cohort, dated by its earliest `seen_at` timestamp."""
    return aggregate(df, [*by, *VISIT_KEY], f"min({utc_date(seen_at)}) AS date")


def count_daily_traffic(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return aggregate(visits, [*by, "date", *COHORT], "count(*) AS session_count")


def session_totals(sessions: DataFrame) -> DataFrame:
    """Sum revenue across winning bidders, returning one row per session, mask and cohort."""
    totals = aggregate(
        sessions,
        SESSION_KEY,
        "min(date) AS date",
        "sum(revenue_units) AS revenue_units",
    )
    return with_sql_columns(totals, revenue=money.revenue("revenue_units"))


def _sessions_from_activity(activity: DataFrame, first_seen_sql: str) -> DataFrame:
    sessions = with_sql_columns(activity, ts=first_seen_sql).filter("ts IS NOT NULL")
    return with_date_and_revenue(sessions.drop("won_ts", "unwon_ts", "traffic_ts"))
