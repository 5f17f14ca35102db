"""DuckDB reference SQL for one nightly run's configs and the report across runs. Tests compare the replay with it."""

from __future__ import annotations

from datetime import date

from bidslate.plans.assignments_sql import assignments_sql
from bidslate.plans.backtests_sql import cohort_revenue_sql, pricing_ctes
from bidslate.plans.configs_sql import config_ctes
from bidslate.plans.ingest_sql import COHORT_COLUMNS, with_ctes
from bidslate.plans.scores_sql import (
    DIMENSION_COLUMNS,
    rule_match_condition,
    null_safe_join_condition,
)
from bidslate.plans.statistics_sql import statistics_ctes


def nightly_configs_query(day: date, wait_days: int) -> str:
    ctes = {
        **config_ctes(),
        **statistics_ctes(day, day, lead_days=1, wait_days=wait_days),
    }
    return with_ctes(
        f"SELECT config_level, date, {DIMENSION_COLUMNS}, bidders FROM configs", **ctes
    )


def replay_vs_backtest_query(nightly_configs_table: str, wait_days: int) -> str:
    """Build the replay vs. backtest query for one `wait_days` value, given a table of every nightly run's configs."""
    return with_ctes(
        f"""SELECT CAST({wait_days} AS BIGINT) AS wait_days, a.date,
                   CAST(sum(a.session_count) AS BIGINT) AS session_count,
                   sum(IF(a.bidders IS DISTINCT FROM b.bidders, a.session_count, 0))::BIGINT AS changed_sessions,
                   (SELECT coalesce(sum(revenue), 0) FROM replay_priced p WHERE p.date = a.date) AS replay_revenue,
                   (SELECT coalesce(sum(revenue), 0) FROM backtest_priced p WHERE p.date = a.date) AS backtest_revenue
            FROM replay a JOIN backtest b ON {null_safe_join_condition("a", "b", "date, " + COHORT_COLUMNS)} GROUP BY a.date""",
        **pricing_ctes(),
        replay=f"""
            SELECT t.*, arg_max(r.bidders, r.config_level) AS bidders FROM served t LEFT JOIN {nightly_configs_table} r
              ON wait_days = {wait_days} AND r.date = t.date - {wait_days + 1} AND {rule_match_condition("r", "t")}
            GROUP BY ALL""",
        backtest=assignments_sql("daily", lag=wait_days + 1),
        replay_priced=cohort_revenue_sql("FROM replay"),
        backtest_priced=cohort_revenue_sql("FROM backtest"),
    )
