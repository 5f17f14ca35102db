"""DuckDB reference SQL for the daily overview of the published tables. Tests compare the job with it."""

from bidslate.plans.assignments_sql import assignments_sql
from bidslate.plans.backtests_sql import cohort_revenue_sql, pricing_ctes
from bidslate.plans.ingest_sql import with_ctes

DAILY_OVERVIEW = with_ctes(
    """SELECT date, count(*) FILTER (stage = 'sessions') AS session_rows,
              coalesce(sum(units) / 1e7, 0) AS session_revenue,
              count(*) FILTER (has_device) AS rows_with_device,
              CAST(coalesce(sum(session_count) FILTER (stage = 'stats'), 0) AS BIGINT) AS bidder_sessions,
              CAST(coalesce(sum(session_count) FILTER (stage = 'traffic'), 0) AS BIGINT) AS traffic_sessions,
              count(*) FILTER (stage = 'scores') AS score_rows,
              count(*) FILTER (stage = 'configs') AS config_rows,
              count(*) FILTER (stage = 'compact') AS rule_rows,
              CAST(coalesce(sum(session_count) FILTER (bidders IS NOT NULL), 0) AS BIGINT) AS assigned_sessions,
              coalesce(sum(revenue), 0) AS backtest_revenue
       FROM stages GROUP BY date""",
    **pricing_ctes(),
    assignments=assignments_sql("daily"),
    stages=f"""
        SELECT 'sessions' AS stage, date, units, fs_session_id IN (SELECT session_id FROM page_hits) AS has_device
        FROM sessions
        UNION ALL BY NAME SELECT 'stats' AS stage, date, session_count FROM stats
        UNION ALL BY NAME SELECT 'traffic' AS stage, date, session_count FROM traffic
        UNION ALL BY NAME SELECT 'scores' AS stage, date FROM scores
        UNION ALL BY NAME SELECT 'configs' AS stage, date FROM configs
        UNION ALL BY NAME SELECT 'compact' AS stage, date FROM compact
        UNION ALL BY NAME SELECT date, session_count, bidders FROM assignments
        UNION ALL BY NAME SELECT date, revenue FROM ({cohort_revenue_sql("FROM assignments")})""",
)
