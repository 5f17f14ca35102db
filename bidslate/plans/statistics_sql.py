"""Reference DuckDB SQL for the session, bidder and traffic jobs. Tests compare the job output against these queries."""

from __future__ import annotations

from datetime import date, timedelta

from bidslate.plans.ingest_sql import COHORT_COLUMNS, cohort_ctes, with_ctes


def decoded_masks_query(sessions_table: str) -> str:
    """Return a query that explodes each session's mask to one row per character, with bidder and status after overrides."""
    return f"""
        SELECT e.*, coalesce((
            SELECT min(to_status) FROM status_overrides o
            WHERE o.bidder = e.bidder AND from_status = logged
              AND (valid_from IS NULL OR valid_from <= date) AND (valid_to IS NULL OR date < valid_to)
        ), logged) AS status
        FROM (
            SELECT s.*, bidder, status AS logged
            FROM (SELECT *, unnest(range(1, length(fs_clientservermask) + 1)) AS place FROM {sessions_table}) s
            LEFT JOIN bidder_positions ON position = place
            LEFT JOIN mask_statuses ON mask_value = substr(fs_clientservermask, place, 1)
        ) e"""


def statistics_ctes(
    first: date = date(2024, 7, 22),
    last: date = date(2024, 10, 9),
    lead_days: int = 0,
    wins_join: str = "JOIN",
    test_group: str = "experiment",
    wait_days: int = 1,
) -> dict[str, str]:
    """Return the CTEs that define `sessions`, `stats` and `traffic` for the dates from `first` to `last`."""
    partition_filter = f"partition_date BETWEEN DATE '{first}' - {lead_days} AND DATE '{last}' + {wait_days}"
    in_date_range = f"BETWEEN DATE '{first}' AND DATE '{last}'"
    return {
        **cohort_ctes(partition_filter),
        "sessions": f"""
            SELECT fs_session_id, fs_clientservermask, {COHORT_COLUMNS}, bidder AS winning_bidder,
                   coalesce(sum(cpm), 0) AS units, min(a.date) AS date, min(ts) AS ts
            FROM placed a {wins_join} (SELECT * FROM wins WHERE {partition_filter}) w
              ON auction_id = fs_auction_id AND w.placement_id = a.placement_id
            WHERE experiment_gate AND fs_testgroup = '{test_group}'
            GROUP BY ALL HAVING min(a.date) {in_date_range}""",
        "stats": f"""
            SELECT date, bidder, status, {COHORT_COLUMNS}, count(*) AS session_count,
                   coalesce(sum(units) FILTER (bidder = winning_bidder), 0) AS units,
                   coalesce(sum(units * units) FILTER (bidder = winning_bidder), 0) AS units_sq,
                   count(*) FILTER (bidder = winning_bidder) AS wins
            FROM ({decoded_masks_query("sessions")}) GROUP BY ALL""",
        "traffic": f"""
            SELECT date, {COHORT_COLUMNS}, count(*) AS session_count
            FROM (
                SELECT fs_session_id, {COHORT_COLUMNS}, min(date) AS date FROM placed
                WHERE traffic_gate AND fs_testgroup IN ('experiment', 'optimised') GROUP BY ALL
            )
            WHERE date {in_date_range} GROUP BY ALL""",
    }


_BIDDER_STATS_QUERY = """
    SELECT * EXCLUDE (units, units_sq, wins), units / 1e7 AS revenue, units_sq / 1e14 AS revenue_sq, wins FROM stats"""

EXPERIMENT_SESSIONS = with_ctes(
    "SELECT * EXCLUDE (units, date, ts), units / 1e7 AS revenue, date, ts FROM sessions",
    **statistics_ctes(),
)
BIDDER_STATS = with_ctes(_BIDDER_STATS_QUERY, **statistics_ctes())
BIDDER_STATS_WITH_UNWON = with_ctes(
    _BIDDER_STATS_QUERY, **statistics_ctes(wins_join="LEFT JOIN")
)
TRAFFIC_STATS = with_ctes("SELECT * FROM traffic", **statistics_ctes())


def _chunk_totals_query(last: date) -> str:
    totals_query = f"""
        SELECT date, DATE '{last}' AS chunk_end, CAST(sum(n) AS BIGINT) AS session_rows, sum(units) / 1e7 AS revenue,
               CAST(sum(of_bidders) AS BIGINT) AS bidder_sessions, CAST(sum(of_traffic) AS BIGINT) AS traffic_sessions
        FROM (
            SELECT date, 1 AS n, units, 0 AS of_bidders, 0 AS of_traffic FROM sessions
            UNION ALL SELECT date, 0, 0, session_count, 0 FROM stats
            UNION ALL SELECT date, 0, 0, 0, session_count FROM traffic
        )
        GROUP BY date"""
    return f"({with_ctes(totals_query, **statistics_ctes(last - timedelta(4), last))})"


BACKFILLED_TOTALS = " UNION ALL ".join(
    _chunk_totals_query(date(2024, 10, 9) - timedelta(5 * n)) for n in range(38)
)

_TABLE_TOTALS = """
    SELECT 'bidder_stats' AS table_name, date, count(*) AS row_count,
           CAST(sum(session_count) AS BIGINT) AS session_count, sum(units) / 1e7 AS revenue
    FROM stats GROUP BY date
    UNION ALL
    SELECT 'traffic_stats', date, count(*), CAST(sum(session_count) AS BIGINT), NULL FROM traffic GROUP BY date"""

REFRESHED_TOTALS = with_ctes(
    "SELECT * FROM earlier WHERE date < DATE '2024-10-05' UNION ALL SELECT * FROM refreshed",
    earlier=with_ctes(_TABLE_TOTALS, **statistics_ctes(last=date(2024, 10, 6))),
    refreshed=with_ctes(
        _TABLE_TOTALS, **statistics_ctes(first=date(2024, 10, 5), lead_days=1)
    ),
)
