"""DuckDB reference queries for the report jobs. Tests compare each job's output against them."""

from __future__ import annotations

from bidslate.plans.configs_sql import config_ctes
from bidslate.plans.ingest_sql import with_ctes
from bidslate.plans.scores_sql import (
    DIMENSION_COLUMNS,
    SETTING_COLUMNS,
    null_safe_join_condition,
    score_ctes,
)

_REPORT_THRESHOLDS = [(100, 2), (1000, 10)]
_SCORES_WITH_POOLED_LEVEL = (
    "SELECT * FROM scores UNION ALL SELECT * REPLACE (-1 AS config_level) FROM scores"
)
_COHORT_JOIN_CONDITION = null_safe_join_condition(
    "a", "b", f"{SETTING_COLUMNS}, config_level, date, {DIMENSION_COLUMNS}"
)
_LEFT_COHORT_COLUMNS = ", ".join(
    f"a.{name}" for name in f"config_level, date, {DIMENSION_COLUMNS}".split(", ")
)

_RANK_SUMMARY_QUERY = f"""
    SELECT config_level, bidder, rn, count(*) AS row_count, CAST(sum(session_count) AS BIGINT) AS session_count,
           avg(rps) AS rps, sum(session_count) * avg(rps) AS revenue
    FROM ({_SCORES_WITH_POOLED_LEVEL}) GROUP BY ALL"""

RANK_SUMMARY = with_ctes(_RANK_SUMMARY_QUERY, **score_ctes())

RANK_SHARES = with_ctes(
    "SELECT * FROM curves JOIN places USING (config_level, weight, bidder)",
    **score_ctes(),
    summary=_RANK_SUMMARY_QUERY,
    amounts="""
        SELECT config_level, bidder, rn, unnest(['row_count', 'session_count', 'revenue']) AS weight,
               unnest([row_count, session_count, revenue]) AS amount
        FROM summary""",
    curves="""
        SELECT config_level, weight, bidder, held.rn,
               100 * coalesce(sum(amount) FILTER (amounts.rn <= held.rn), 0) / nullif(sum(amount), 0) AS cum_pct
        FROM amounts JOIN (SELECT DISTINCT config_level, rn FROM summary) held USING (config_level) GROUP BY ALL""",
    places="""
        SELECT config_level, weight, bidder, row_number() OVER (
            PARTITION BY config_level, weight ORDER BY round(avg(cum_pct), 9) DESC NULLS LAST, bidder
        ) AS bidder_order
        FROM curves GROUP BY config_level, weight, bidder""",
)


def _trends_query(scores_query: str, group_by: str = "config_level") -> str:
    def rank_by_latest(column: str) -> str:
        latest_value = f"round(max({column}) FILTER (date = latest), 9)"
        return f"row_number() OVER (PARTITION BY {group_by} ORDER BY {latest_value} DESC NULLS LAST, bidder)"

    return with_ctes(
        f"SELECT * FROM days JOIN places USING ({group_by}, bidder)",
        **score_ctes(),
        days=f"""
            SELECT {group_by}, date, bidder, avg(rn) AS rn_avg, count(*) AS row_count,
                   CAST(sum(session_count) AS BIGINT) AS session_count, avg(rps) AS rps
            FROM ({scores_query}) GROUP BY ALL""",
        places=f"""
            SELECT {group_by}, bidder, {rank_by_latest("rn_avg")} AS order_by_rn, {rank_by_latest("rps")} AS order_by_rps
            FROM (SELECT *, max(date) OVER (PARTITION BY {group_by}) AS latest FROM days) GROUP BY {group_by}, bidder""",
    )


BIDDER_TRENDS = _trends_query(_SCORES_WITH_POOLED_LEVEL)

US_DESKTOP_TRENDS = _trends_query("""SELECT * FROM scores
       WHERE (config_level < 2 OR country_code = 'US')
         AND (config_level NOT IN (3, 4, 6, 7) OR device_category = 'desktop')""")

TRENDS_BY_CONTINENT = _trends_query(
    "SELECT * FROM scores WHERE config_level >= 1", "config_level, geo_continent"
)

_PANEL_KEY = "cohort_threshold, days_smoothing, config_level, rn_1_2"
_CURVE_KEY = f"{_PANEL_KEY}, rn_1"
_CURVE_CTES = {
    "pairs": f"""
        SELECT a.cohort_threshold, a.days_smoothing, {_LEFT_COHORT_COLUMNS}, a.rn AS rn_1, b.rn - a.rn AS rn_1_2,
               abs(a.rps - b.rps) / sqrt(a.rps_std ^ 2 + b.rps_std ^ 2) AS z_score
        FROM scores a JOIN scores b ON {_COHORT_JOIN_CONDITION} AND b.rn - a.rn BETWEEN 1 AND 4
        WHERE a.config_level >= 2 AND a.rps_std > 0 AND b.rps_std > 0""",
    "ranged": f"""
        SELECT {_CURVE_KEY}, least(z_score, 2.5) AS z, min(z) OVER curve AS smallest, max(z) OVER curve AS largest,
               CASE WHEN largest - smallest < 1e-12 THEN 0.5 ELSE 0 END AS margin,
               smallest - margin AS lo, largest + margin AS hi
        FROM pairs WINDOW curve AS (PARTITION BY {_CURVE_KEY})""",
    "counts": f"""
        SELECT {_CURVE_KEY}, CAST(least(floor(round((z - lo) / (hi - lo) * 100, 9)), 99) AS BIGINT) AS bin, count(*) AS n
        FROM ranged GROUP BY ALL""",
    "curves": f"""
        SELECT {_CURVE_KEY}, bin, lo + bin * (hi - lo) / 100 AS left_edge, coalesce(n, 0) AS pair_count,
               sum(pair_count) OVER (PARTITION BY {_CURVE_KEY} ORDER BY bin) / sum(n) OVER (PARTITION BY {_CURVE_KEY}) AS cdf
        FROM (SELECT *, unnest(range(100)) AS bin FROM (SELECT DISTINCT {_CURVE_KEY}, lo, hi FROM ranged))
        LEFT JOIN counts USING ({_CURVE_KEY}, bin)""",
}

RANK_PAIR_Z_SCORES = with_ctes(
    "SELECT * EXCLUDE (cohort_threshold, days_smoothing) FROM pairs",
    **score_ctes(),
    **_CURVE_CTES,
)

Z_SCORE_CURVES = with_ctes(
    "SELECT * EXCLUDE (cohort_threshold, days_smoothing) FROM curves",
    **score_ctes(),
    **_CURVE_CTES,
)

ALIGNED_Z_CURVES = with_ctes(
    """SELECT config_level, rn_1_2, rn_1, edge,
              coalesce(arg_max(cdf, bin) FILTER (left_edge <= edge), arg_min(cdf, bin)) AS cdf
       FROM curves JOIN edges USING (config_level, rn_1_2) GROUP BY ALL""",
    **score_ctes(),
    **_CURVE_CTES,
    edges="SELECT config_level, rn_1_2, max(left_edge) AS edge FROM curves GROUP BY 1, 2, round(left_edge, 9)",
)

RANK_SEPARATION = with_ctes(
    f"""SELECT *, row_number() OVER (PARTITION BY {_PANEL_KEY} ORDER BY cdf_below_2 DESC NULLS LAST, rn_1) AS curve_order
        FROM aligned""",
    **score_ctes(_REPORT_THRESHOLDS, [1, 7]),
    **_CURVE_CTES,
    aligned=f"""
        SELECT {_CURVE_KEY}, CAST(sum(pair_count) AS BIGINT) AS pair_count,
               CASE WHEN max(edge) IS NOT NULL THEN
                   coalesce(arg_max(cdf, bin) FILTER (left_edge <= edge), arg_min(cdf, bin))
               END AS cdf_below_2
        FROM (SELECT *, max(left_edge) FILTER (left_edge < 2 - 5e-10) OVER (PARTITION BY {_PANEL_KEY}) AS edge FROM curves)
        GROUP BY ALL""",
)

TOP_TEN_BOUNDARY = with_ctes(
    f"""SELECT {_LEFT_COHORT_COLUMNS}, a.bidder AS last_in, b.bidder AS first_out, a.rps - b.rps AS rps_gap,
               rps_gap / nullif(sqrt(a.rps_std ^ 2 + b.rps_std ^ 2), 0) AS z_score
        FROM scores a JOIN scores b ON {_COHORT_JOIN_CONDITION} WHERE a.rn = 10 AND b.rn = 11""",
    **score_ctes(smoothings=[7]),
)

COHORT_COUNTS = with_ctes(
    "SELECT config_level, "
    + ", ".join(
        f"""(SELECT count(*) / nullif(count(DISTINCT date), 0) FROM {cte_name} r
             WHERE r.config_level = levels.config_level AND cohort_threshold = {threshold} AND days_smoothing = {days}
            ) AS {prefix}_{threshold}_{days}"""
        for prefix, cte_name in (("cohorts", "configs"), ("compact", "compact"))
        for threshold, _ in _REPORT_THRESHOLDS
        for days in (1, 7)
    )
    + " FROM range(2, 8) levels(config_level)",
    **config_ctes(_REPORT_THRESHOLDS, [1, 7]),
)
