"""Reference DuckDB SQL for the assignment jobs. Tests compare the job outputs against these queries."""

from __future__ import annotations

from collections.abc import Sequence

from bidslate.plans.configs_sql import config_ctes, array_except_sql, period_start
from bidslate.plans.ingest_sql import COHORT_COLUMNS, with_ctes
from bidslate.plans.scores_sql import (
    DIMENSION_COLUMNS,
    rule_match_condition,
    null_safe_join_condition,
)

_RULE_TABLE_BY_POLICY = {
    "daily": "configs",
    "coarse": "configs",
    "compact": "compact",
    "compact_continent": "compact_continent",
}


def assignment_ctes(
    threshold_pairs: Sequence[tuple[int, int]] = ((100, 2),),
    smoothings: Sequence[int] = (1,),
    sizes: Sequence[int] = (10,),
) -> dict[str, str]:
    """Return the config CTEs plus `served`, the traffic from countries in the country map."""
    served_sql = f"SELECT date, {DIMENSION_COLUMNS}, session_count FROM traffic JOIN country_map ON geo_country = country_code"
    return {**config_ctes(threshold_pairs, smoothings, sizes), "served": served_sql}


def assignments_sql(
    policy: str,
    smoothing: int = 1,
    lag: int = 1,
    size: int = 10,
    threshold: int = 100,
    max_level: int = 7,
) -> str:
    """Build a query that gives each served row the level and bidders of a strategy's highest-level matching rule."""
    if policy in _RULE_TABLE_BY_POLICY:
        date_config = f"date - {lag}"
        rules_sql = f"""
            SELECT * FROM {_RULE_TABLE_BY_POLICY[policy]} WHERE cohort_threshold = {threshold} AND days_smoothing = {smoothing}
            AND k = {size} AND config_level <= {1 if policy == "coarse" else max_level}"""
    else:
        date_config = (
            f"CAST({period_start('date', policy)} - INTERVAL 1 {policy} AS DATE)"
        )
        rules_sql = f"""
            SELECT *, period_start AS date, CAST(NULL AS VARCHAR) AS rtt_category FROM periodic
            WHERE granularity = '{policy}' AND k = {size}"""
    return f"""
        SELECT t.*, max(r.config_level) AS config_level, arg_max(r.bidders, r.config_level) AS bidders
        FROM (SELECT date, {DIMENSION_COLUMNS}, {date_config} AS date_config, session_count FROM served) t
        LEFT JOIN ({rules_sql}) r ON r.date = t.date_config AND {rule_match_condition("r", "t")}
        GROUP BY ALL"""


DAILY_ASSIGNMENTS = with_ctes(assignments_sql("daily"), **assignment_ctes())
COARSE_ASSIGNMENTS = with_ctes(assignments_sql("coarse"), **assignment_ctes())
COMPACT_ASSIGNMENTS = with_ctes(assignments_sql("compact"), **assignment_ctes())
COMPACT_CONTINENT_ASSIGNMENTS = with_ctes(
    assignments_sql("compact_continent"), **assignment_ctes()
)
WEEKLY_ASSIGNMENTS = with_ctes(assignments_sql("week"), **assignment_ctes())

MONTH_QUARTER_ASSIGNMENTS = with_ctes(
    " UNION ALL ".join(
        f"SELECT '{period}' AS granularity, * FROM ({assignments_sql(period)})"
        for period in ("month", "quarter")
    ),
    **assignment_ctes(),
)

COMPACTION_DIFFERENCE_COUNTS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT CAST({threshold} AS BIGINT) AS cohort_threshold, CAST({smoothing} AS BIGINT) AS days_smoothing,
                   '{form}' AS form, count(*) AS compared_rows, count(*) FILTER (differs) AS differing_rows,
                   CAST(coalesce(sum(sessions) FILTER (differs), 0) AS BIGINT) AS differing_sessions
            FROM (
                SELECT a.bidders IS DISTINCT FROM b.bidders OR a.date IS NULL OR b.date IS NULL AS differs,
                       coalesce(a.session_count, b.session_count) AS sessions
                FROM ({assignments_sql("daily", smoothing, 0, 5, threshold)}) a
                FULL JOIN ({assignments_sql(policy, smoothing, 0, 5, threshold)}) b ON {null_safe_join_condition("a", "b", "date, " + COHORT_COLUMNS)}
            )"""
        for threshold in (100, 1000, 10000)
        for smoothing in (1, 7)
        for form, policy in (("country", "compact"), ("continent", "compact_continent"))
    ),
    **assignment_ctes([(100, 2), (1000, 10), (10000, 200)], [1, 7], [5]),
)

DAILY_WEEKLY_DIFFERENCES = with_ctes(
    f"""SELECT d.date, d.country_code, d.domain, d.device_category, d.rtt_category, d.session_count,
               d.config_level AS daily_level, w.config_level AS weekly_level,
               {array_except_sql("d.bidders", "w.bidders")} AS only_daily,
               {array_except_sql("w.bidders", "d.bidders")} AS only_weekly
        FROM ({assignments_sql("daily")}) d JOIN ({assignments_sql("week")}) w ON {null_safe_join_condition("d", "w", "date, " + COHORT_COLUMNS)}
        WHERE d.bidders IS DISTINCT FROM w.bidders""",
    **assignment_ctes(),
)

FALLBACK_COVERAGE = with_ctes(
    "SELECT *, session_count / sum(session_count) OVER (PARTITION BY date) AS session_share FROM outcomes",
    **assignment_ctes(),
    outcomes=f"""
        SELECT t.date,
               CASE WHEN a.date IS NULL THEN 'unmapped' WHEN config_level IS NULL THEN 'no_config'
                    ELSE 'level_' || config_level END AS outcome,
               count(*) AS cohort_count, CAST(sum(t.session_count) AS BIGINT) AS session_count
        FROM traffic t LEFT JOIN ({assignments_sql("daily")}) a ON {null_safe_join_condition("t", "a", "date, " + COHORT_COLUMNS)} GROUP BY ALL""",
)
