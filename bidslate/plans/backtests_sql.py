"""Reference DuckDB SQL for the backtest jobs. Tests compare the job outputs against these queries."""

from __future__ import annotations

from collections.abc import Sequence

from bidslate.plans.assignments_sql import assignments_sql, assignment_ctes
from bidslate.plans.configs_sql import period_start
from bidslate.plans.ingest_sql import COHORT_COLUMNS, with_ctes
from bidslate.plans.scores_sql import (
    ALL_THRESHOLD_PAIRS,
    DIMENSION_COLUMNS,
    rule_match_condition,
    null_safe_join_condition,
)
from bidslate.plans.statistics_sql import statistics_ctes

_TRAFFIC_JOIN_CONDITION = null_safe_join_condition("a", "s", f"date, {COHORT_COLUMNS}")
_PERIODS = ("week", "month", "quarter")
_DAILY_GRID = [
    (p, days, lag)
    for p in ("daily", "compact", "coarse")
    for days in (1, 7)
    for lag in (0, 1, 2, 7)
]
_BIDDER_COUNTS = (5, 8, 9, 10)


def snap_to_zero_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 0.000001 THEN 0 ELSE {expr} END"


def _uplift_sql(total: str, baseline: str) -> str:
    return snap_to_zero_sql(f"({total} / nullif({baseline}, 0) - 1) * 100")


def _best_cohort_scores_sql(lag: int) -> str:
    """Select all scores of the highest-level matching cohort from `lag` days earlier, per served row and threshold."""
    return f"""
        SELECT t.*, cohort_threshold, config_level AS actuals_level, bidder, rps, rn
        FROM served t JOIN scores s ON s.date = t.date - {lag} AND days_smoothing = 1 AND {rule_match_condition("s", "t")}
        QUALIFY config_level = max(config_level) OVER (PARTITION BY t, cohort_threshold)"""


def pricing_ctes(
    threshold_pairs: Sequence[tuple[int, int]] = ((100, 2),),
    smoothings: Sequence[int] = (1,),
    sizes: Sequence[int] = (10,),
) -> dict[str, str]:
    return {
        **assignment_ctes(threshold_pairs, smoothings, sizes),
        "actuals": _best_cohort_scores_sql(0),
    }


def cohort_revenue_sql(assignments_query: str, threshold: int = 100) -> str:
    return f"""
        SELECT date, {DIMENSION_COLUMNS}, actuals_level, sum(rps) AS rps_sum, count(*) AS bidder_count, avg(rn) AS rn_avg,
               sum(rps * session_count) / 1000 AS revenue,
               min(session_count) AS session_count_min, max(session_count) AS session_count_max
        FROM (
            SELECT s.* FROM (SELECT *, unnest(bidders) AS chosen FROM ({assignments_query})) a
            JOIN actuals s ON {_TRAFFIC_JOIN_CONDITION} AND bidder = chosen AND cohort_threshold = {threshold}
        )
        GROUP BY ALL"""


def _daily_revenue_sql(
    label_exprs: str, assignments_query: str, threshold: int = 100
) -> str:
    return f"""
        SELECT {label_exprs}, date, sum(revenue) AS revenue, CAST(sum(session_count_min) AS BIGINT) AS priced_sessions
        FROM ({cohort_revenue_sql(assignments_query, threshold)}) GROUP BY date"""


def _policy_revenues_sql(policies: Sequence[str]) -> str:
    return " UNION ALL ".join(
        _daily_revenue_sql(f"'{policy}' AS strategy", assignments_sql(policy))
        for policy in policies
    )


COHORT_REVENUE = with_ctes(
    cohort_revenue_sql(assignments_sql("daily")), **pricing_ctes()
)

DAILY_POLICY_REVENUE = with_ctes(
    "SELECT * EXCLUDE (priced_sessions) FROM revenues",
    **pricing_ctes(smoothings=[1, 7]),
    revenues=" UNION ALL ".join(
        _daily_revenue_sql(
            f"'{policy}' AS policy, CAST({days} AS BIGINT) AS days_smoothing, CAST({lag} AS BIGINT) AS days_match",
            assignments_sql(policy, days, lag),
        )
        for policy, days, lag in _DAILY_GRID
    ),
)

PERIODIC_POLICY_REVENUE = with_ctes(
    f"SELECT * RENAME (strategy AS granularity) FROM ({_policy_revenues_sql(_PERIODS)})",
    **pricing_ctes(),
)

REVENUE_BY_THRESHOLDS = with_ctes(
    " UNION ALL ".join(
        _daily_revenue_sql(
            f"CAST({config_threshold} AS BIGINT) AS config_threshold, CAST({actuals_threshold} AS BIGINT) AS actuals_threshold",
            assignments_sql("daily", threshold=config_threshold),
            actuals_threshold,
        )
        for config_threshold, _ in ALL_THRESHOLD_PAIRS
        for actuals_threshold, _ in ALL_THRESHOLD_PAIRS
    ),
    **pricing_ctes(ALL_THRESHOLD_PAIRS),
)

REVENUE_BY_DEPTH = with_ctes(
    " UNION ALL ".join(
        _daily_revenue_sql(
            f"CAST({level} AS BIGINT) AS max_level",
            assignments_sql("daily", max_level=level),
        )
        for level in range(8)
    ),
    **pricing_ctes(),
)

STRATEGY_UPLIFT = with_ctes(
    f"""SELECT *, {_uplift_sql("total_revenue", "(SELECT total_revenue FROM totals WHERE strategy = 'daily')")}
                  AS uplift_pct
        FROM totals""",
    **pricing_ctes(),
    revenues=_policy_revenues_sql(["daily", "compact", "week"]),
    shared="SELECT * FROM revenues QUALIFY count(*) OVER (PARTITION BY date) = 3",
    totals="""
        SELECT strategy, count(date) AS day_count, coalesce(sum(revenue), 0) AS total_revenue
        FROM (SELECT unnest(['daily', 'compact', 'week']) AS strategy)
        LEFT JOIN shared USING (strategy) GROUP BY ALL""",
)

_STRATEGY_GRID = {
    f"{policy}_{days}_{lag}": (policy, days, lag) for policy, days, lag in _DAILY_GRID
}
_STRATEGY_GRID |= {policy: (policy,) for policy in _PERIODS}

UPLIFT_GRID = with_ctes(
    f"""SELECT strategy, {", ".join(f"max(uplift) FILTER (k = {k}) AS bidder_count_{k}" for k in _BIDDER_COUNTS)}
        FROM (SELECT unnest({list(_STRATEGY_GRID)}) AS strategy) LEFT JOIN uplifts USING (strategy) GROUP BY ALL""",
    **pricing_ctes(smoothings=[1, 7], sizes=_BIDDER_COUNTS),
    revenues=" UNION ALL ".join(
        _daily_revenue_sql(
            f"{k} AS k, '{name}' AS strategy", assignments_sql(*strategy, size=k)
        )
        for name, strategy in _STRATEGY_GRID.items()
        for k in _BIDDER_COUNTS
    ),
    shared=f"SELECT * FROM revenues QUALIFY count(*) OVER (PARTITION BY k, date) = {len(_STRATEGY_GRID)}",
    totals="SELECT k, strategy, sum(revenue) AS total FROM shared GROUP BY ALL",
    uplifts=f"""
        SELECT k, t.strategy, {_uplift_sql("t.total", "b.total")} AS uplift
        FROM totals t JOIN totals b USING (k) WHERE b.strategy = 'daily_1_1'""",
)

_THRESHOLD_GRID = {"week": ("week", 100)} | {
    f"{policy}_1_1_min{cohort_threshold}-{bidder_threshold}": (policy, cohort_threshold)
    for policy in ("daily", "compact")
    for cohort_threshold, bidder_threshold in ((100, 2), (1000, 10))
}

UPLIFT_BY_THRESHOLDS = with_ctes(
    f"""SELECT t.*, {_uplift_sql("t.total_revenue", "b.total_revenue")} AS uplift_pct
        FROM totals t JOIN totals b USING (actuals_threshold, bidder_count)
        WHERE starts_with(b.strategy, 'daily_1_1_min' || actuals_threshold || '-')""",
    **pricing_ctes([(100, 2), (1000, 10)], sizes=[5, 10]),
    revenues=" UNION ALL ".join(
        _daily_revenue_sql(
            f"{actuals_threshold} AS actuals_threshold, {k} AS bidder_count, '{name}' AS strategy",
            assignments_sql(policy, size=k, threshold=config_threshold),
            actuals_threshold,
        )
        for name, (policy, config_threshold) in _THRESHOLD_GRID.items()
        for k in (5, 10)
        for actuals_threshold in (100, 1000)
    ),
    shared=f"""
        SELECT * FROM revenues
        QUALIFY count(*) OVER (PARTITION BY actuals_threshold, bidder_count, date) = {len(_THRESHOLD_GRID)}""",
    cases=f"""
        SELECT CAST(t AS BIGINT) AS actuals_threshold, CAST(k AS BIGINT) AS bidder_count,
               unnest({list(_THRESHOLD_GRID)}) AS strategy
        FROM (VALUES (100, 5), (100, 10), (1000, 5), (1000, 10)) grid(t, k)""",
    totals="""
        SELECT cases.*, count(date) AS day_count, coalesce(sum(revenue), 0) AS total_revenue
        FROM cases LEFT JOIN shared USING (actuals_threshold, bidder_count, strategy) GROUP BY ALL""",
)

_SERIES_POLICIES = ("daily", "compact", "coarse", *_PERIODS)

REVENUE_SERIES = with_ctes(
    f"""SELECT date, {", ".join(f"max(revenue) FILTER (strategy = '{policy}') AS rev_{policy}" for policy in _SERIES_POLICIES)}
        FROM ({_policy_revenues_sql(_SERIES_POLICIES)}) GROUP BY date""",
    **pricing_ctes(),
)

# One row per traffic row and bidder in its config cohort, with rank and revenue. Revenue is null without actuals.
_OFFERS = f"""
    SELECT a.date, a.geo_continent, a.country_code, a.domain, a.device_category, a.rtt_category, a.session_count,
           a.bidder, a.rn, s.rps * a.session_count / 1000 AS earned
    FROM ({_best_cohort_scores_sql(1)}) a LEFT JOIN actuals s ON {_TRAFFIC_JOIN_CONDITION} AND s.bidder = a.bidder"""

REVENUE_BY_BIDDER_COUNT = with_ctes(
    """SELECT bidder_count, geo_continent, sum(revenue) AS revenue, coalesce(sum(marginal), 0) AS marginal_revenue,
              CAST(sum(session_count) AS BIGINT) AS priced_sessions
       FROM priced GROUP BY ALL""",
    **pricing_ctes(),
    offers=_OFFERS,
    priced=f"""
        SELECT bidder_count, date, {DIMENSION_COLUMNS}, session_count, sum(earned) AS revenue,
               sum(earned) FILTER (rn = bidder_count) AS marginal
        FROM (SELECT *, unnest(range(1, 21)) AS bidder_count FROM offers)
        WHERE rn <= bidder_count AND earned IS NOT NULL GROUP BY ALL""",
)

BIDDER_REMOVAL_IMPACT = with_ctes(
    f"""SELECT a.bidder, CAST(sum(a.session_count) AS BIGINT) AS affected_sessions,
               coalesce(sum(a.earned), 0) AS lost_revenue, coalesce(sum(s.earned), 0) AS replacement_revenue
        FROM offers a LEFT JOIN (SELECT * FROM offers WHERE rn = 11) s ON {_TRAFFIC_JOIN_CONDITION}
        WHERE a.rn <= 10 GROUP BY ALL""",
    **pricing_ctes(),
    offers=_OFFERS,
)

DOMAIN_UPLIFT = with_ctes(
    f"""SELECT a.domain, CAST(sum(a.session_count_min) AS BIGINT) AS session_count, sum(a.revenue) AS daily_revenue,
               sum(s.revenue) AS weekly_revenue, {_uplift_sql("daily_revenue", "weekly_revenue")} AS uplift_pct
        FROM ({cohort_revenue_sql(assignments_sql("daily"))}) a JOIN ({cohort_revenue_sql(assignments_sql("week"))}) s ON {_TRAFFIC_JOIN_CONDITION}
        GROUP BY a.domain""",
    **pricing_ctes(),
)


def _revenue_with_caps_sql(cap_setting: str, cap_condition: str) -> str:
    ctes = pricing_ctes()
    ctes["top_cohorts"] = ctes["top_cohorts"].replace(
        "cohort_rank <= cap", cap_condition
    )
    period_queries = (
        f"""SELECT cap_setting, granularity, date, (
                SELECT count(*) FROM periodic p WHERE p.granularity = '{period}'
                AND period_start = {period_start("date", period)} - INTERVAL 1 {period}
            ) AS config_count, revenue, priced_sessions
            FROM ({_daily_revenue_sql(f"'{cap_setting}' AS cap_setting, '{period}' AS granularity", assignments_sql(period))})"""
        for period in _PERIODS
    )
    return f"({with_ctes(' UNION ALL '.join(period_queries), **ctes)})"


REVENUE_BY_COHORT_CAPS = " UNION ALL ".join(
    _revenue_with_caps_sql(cap_setting, cap_condition)
    for cap_setting, cap_condition in {
        "fifth": "cohort_rank <= cap / 5",
        "standard": "cohort_rank <= cap",
        "fivefold": "cohort_rank <= cap * 5",
        "uncapped": "TRUE",
    }.items()
)

_CTES_BY_BASIS = {
    "won": pricing_ctes(),
    "all": pricing_ctes() | statistics_ctes(wins_join="LEFT JOIN"),
}


def _union_bases_sql(query: str) -> str:
    basis_queries = (
        with_ctes(f"SELECT '{basis}' AS basis, * FROM ({query})", **ctes)
        for basis, ctes in _CTES_BY_BASIS.items()
    )
    return " UNION ALL ".join(f"({statement})" for statement in basis_queries)


UNWON_AUCTION_IMPACT = with_ctes(
    """SELECT config_basis, actuals_basis, date, sum(rps * session_count) / 1000 AS revenue,
              CAST(sum(session_count) AS BIGINT) AS priced_sessions,
              CAST(sum(IF(is_changed, session_count, 0)) AS BIGINT) AS changed_sessions
       FROM priced GROUP BY ALL""",
    chosen=_union_bases_sql(assignments_sql("daily")),
    earned=_union_bases_sql("SELECT * FROM actuals"),
    priced=f"""
        SELECT a.basis AS config_basis, s.basis AS actuals_basis, a.* EXCLUDE (basis),
               a.bidders IS DISTINCT FROM other.bidders AS is_changed, sum(rps) AS rps
        FROM chosen a JOIN chosen other ON {null_safe_join_condition("a", "other", f"date, {COHORT_COLUMNS}")} AND other.basis != a.basis
        JOIN earned s ON {_TRAFFIC_JOIN_CONDITION} AND list_contains(a.bidders, bidder)
        GROUP BY ALL""",
)
