"""DuckDB reference queries for the experiment analysis jobs. Tests compare job output against these queries."""

from bidslate.plans.assignments_sql import assignments_sql, assignment_ctes
from bidslate.plans.backtests_sql import snap_to_zero_sql
from bidslate.plans.configs_sql import period_start
from bidslate.plans.ingest_sql import COHORT_COLUMNS, PARSED_AUCTIONS, with_ctes
from bidslate.plans.scores_sql import (
    BIDDER_SCORES,
    DIMENSION_COLUMNS,
    rule_match_condition,
    null_safe_join_condition,
)
from bidslate.plans.statistics_sql import decoded_masks_query, statistics_ctes

_EXPERIMENT_CTES = {
    **statistics_ctes(wins_join="LEFT JOIN"),
    "summed": f"""
        SELECT *, row_number() OVER () AS id FROM (
            SELECT fs_session_id, fs_clientservermask, {COHORT_COLUMNS}, min(date) AS date, sum(units) / 1e7 AS revenue
            FROM sessions GROUP BY ALL
        )""",
    "listed": f"""
        SELECT id, list_sort(list(DISTINCT bidder) FILTER (status = 'client')) AS clients,
               list_sort(list(DISTINCT bidder) FILTER (status = 'server')) AS servers
        FROM ({decoded_masks_query("summed")}) WHERE bidder IS NOT NULL GROUP BY id""",
    "totals": """
        SELECT summed.* EXCLUDE (id), coalesce(clients, []) AS client_bidders, coalesce(servers, []) AS server_bidders
        FROM summed LEFT JOIN listed USING (id)""",
    "roster": "SELECT DISTINCT bidder FROM bidder_positions WHERE bidder IS NOT NULL",
}

SESSION_TOTALS = with_ctes("SELECT * FROM totals", **_EXPERIMENT_CTES)

MASK_BALANCE = with_ctes(
    f"""SELECT week_start, bidder, CAST(sum(n) AS BIGINT) AS session_count, CAST(sum(called) AS BIGINT) AS client_count,
               CASE WHEN client_count NOT IN (0, session_count) THEN {snap_to_zero_sql("sum(term)")} END AS chi_square,
               count(*) - 1 AS degrees_of_freedom
        FROM terms GROUP BY week_start, bidder""",
    **_EXPERIMENT_CTES,
    cells=f"""
        SELECT {period_start("date", "week")} AS week_start, bidder, device_category, count(*) AS n,
               count(*) FILTER (list_contains(client_bidders, bidder)) AS called
        FROM (SELECT *, unnest((SELECT list(bidder) FROM roster)) AS bidder FROM totals) GROUP BY ALL""",
    terms="""
        SELECT *, n * sum(called) OVER week / sum(n) OVER week AS expected,
               (called - expected) ^ 2 / expected + ((n - called) - (n - expected)) ^ 2 / (n - expected) AS term
        FROM cells WINDOW week AS (PARTITION BY week_start, bidder)""",
)

CLIENT_SERVER_LIFT = with_ctes(
    f"""SELECT bidder, device_category, client.n AS client_sessions, server.n AS server_sessions,
               client.rps AS client_rps, server.rps AS server_rps,
               {snap_to_zero_sql("client.rps - server.rps")} AS lift_rps,
               1000 * sqrt(client.variance / client.n + server.variance / server.n) AS lift_std
        FROM client JOIN server USING (bidder, device_category)""",
    **_EXPERIMENT_CTES,
    **{
        side: f"""
            SELECT bidder, device_category, count(*) AS n, 1000 * avg(revenue) AS rps, var_pop(revenue) AS variance
            FROM (SELECT *, unnest({side}_bidders) AS bidder FROM totals) GROUP BY ALL"""
        for side in ("client", "server")
    },
)

BIDDER_PAIR_INTERACTION = with_ctes(
    f"""SELECT bidder_a, bidder_b, count(*) FILTER (has_a AND has_b) AS n_both,
               count(*) FILTER (has_a AND NOT has_b) AS n_a, count(*) FILTER (has_b AND NOT has_a) AS n_b,
               count(*) FILTER (NOT has_a AND NOT has_b) AS n_neither, avg(rps) FILTER (has_a AND has_b) AS rps_both,
               {snap_to_zero_sql('''avg(rps) FILTER (has_a AND has_b) - avg(rps) FILTER (has_a AND NOT has_b)
                   - avg(rps) FILTER (has_b AND NOT has_a) + avg(rps) FILTER (NOT has_a AND NOT has_b)''')}
               AS interaction_rps
        FROM cells GROUP BY bidder_a, bidder_b""",
    **_EXPERIMENT_CTES,
    pairs="SELECT a.bidder AS bidder_a, b.bidder AS bidder_b FROM roster a JOIN roster b ON a.bidder < b.bidder",
    cells="""
        SELECT bidder_a, bidder_b, 1000 * revenue AS rps,
               list_contains(client_bidders, bidder_a) AS has_a, list_contains(client_bidders, bidder_b) AS has_b
        FROM pairs
        LEFT JOIN (SELECT *, unnest((SELECT list(bidder) FROM roster)) AS bidder_a FROM totals) USING (bidder_a)""",
)

_PARTITION_FILTER = "partition_date BETWEEN DATE '2024-07-22' AND DATE '2024-10-10'"

REVENUE_BY_TEST_GROUP = with_ctes(
    """SELECT date, fs_testgroup, count(*) AS session_count, sum(earned) AS revenue, 1000 * avg(earned) AS rps,
              1000 * stddev_pop(earned) / sqrt(count(*)) AS rps_std
       FROM sessions WHERE date BETWEEN DATE '2024-07-22' AND DATE '2024-10-09' GROUP BY ALL""",
    parsed=f"{PARSED_AUCTIONS} WHERE {_PARTITION_FILTER}",
    sessions=f"""
        SELECT fs_session_id, fs_testgroup, min(date) AS date, coalesce(sum(cpm), 0) / 1e7 AS earned
        FROM parsed a LEFT JOIN (SELECT * FROM wins WHERE {_PARTITION_FILTER}) w
          ON auction_id = fs_auction_id AND w.placement_id = a.placement_id
        WHERE traffic_gate AND fs_testgroup IN ('experiment', 'optimised', 'control')
          AND fs_session_id NOT IN ('', 'undefined')
        GROUP BY ALL""",
)


def _calibration_query(test_group: str) -> str:
    session_join_condition = null_safe_join_condition(
        "w", "m", f"fs_session_id, fs_clientservermask, {COHORT_COLUMNS}"
    )
    return with_ctes(
        f"""SELECT date, '{test_group}' AS fs_testgroup, actuals_level, count(*) AS session_count,
                   sum(rps) / 1000 AS predicted_revenue, coalesce(sum(units), 0) / 1e7 AS matched_revenue,
                   sum(revenue) AS total_revenue, predicted_revenue / nullif(matched_revenue, 0) AS calibration_ratio
            FROM (
                SELECT id, m.date, actuals_level, revenue, sum(rps) AS rps, sum(units) AS units
                FROM matched m LEFT JOIN sessions w ON {session_join_condition} AND winning_bidder = bidder GROUP BY ALL
            )
            GROUP BY date, actuals_level""",
        **_EXPERIMENT_CTES
        | statistics_ctes(wins_join="LEFT JOIN", test_group=test_group),
        matched=f"""
            SELECT t.*, config_level AS actuals_level, bidder, rps
            FROM (SELECT *, row_number() OVER () AS id FROM totals JOIN country_map ON geo_country = country_code) t
            JOIN actuals s ON s.date = t.date AND {rule_match_condition("s", "t")}
            QUALIFY config_level = max(config_level) OVER (PARTITION BY id)
                AND list_contains(client_bidders, bidder)""",
    )


BACKTEST_CALIBRATION = with_ctes(
    " UNION ALL ".join(
        f"({_calibration_query(test_group)})"
        for test_group in ("experiment", "optimised", "control")
    ),
    actuals=BIDDER_SCORES,
)

_SESSION_COHORTS = f"""
    SELECT DISTINCT date, {DIMENSION_COLUMNS}, 0 AS session_count FROM totals JOIN country_map ON geo_country = country_code"""

POLICY_VALUES = with_ctes(
    """SELECT policy, bidder_count, count(*) AS session_count, count(*) FILTER (w > 0) AS matched_sessions,
              coalesce(sum(w) ^ 2 / nullif(sum(w * w), 0), 0) AS effective_sessions,
              avg(w * y) AS ipw_rps, stddev_pop(w * y) / sqrt(count(*)) AS ipw_std,
              avg(m + w * (y - m)) AS dr_rps, stddev_pop(m + w * (y - m)) / sqrt(count(*)) AS dr_std
       FROM weighted JOIN model USING (policy, bidder_count, date, device_category) GROUP BY ALL""",
    totals=SESSION_TOTALS,
    **assignment_ctes(sizes=[5, 10]) | {"served": _SESSION_COHORTS},
    propensities="""
        SELECT date, bidder, count(*) / any_value(sessions) AS share
        FROM (SELECT date, sessions, unnest(client_bidders) AS bidder
              FROM (SELECT *, count(*) OVER (PARTITION BY date) AS sessions FROM totals))
        GROUP BY ALL""",
    assignments=" UNION ALL ".join(
        f"SELECT '{policy}' AS policy, CAST({bidder_count} AS BIGINT) AS bidder_count, * FROM ({assignments_sql(policy, size=bidder_count)})"
        for policy in ("daily", "coarse", "week")
        for bidder_count in (5, 10)
    ),
    weighted=f"""
        SELECT policy, bidder_count, t.date, t.device_category, 1000 * revenue AS y,
               CASE WHEN list_has_all(client_bidders, bidders) THEN (
                   SELECT 1 / product(share) FROM propensities p WHERE p.date = t.date AND p.bidder IN bidders
               ) ELSE 0 END AS w
        FROM totals t JOIN assignments a ON {null_safe_join_condition("t", "a", "date, " + COHORT_COLUMNS)} WHERE bidders IS NOT NULL""",
    model=f"""
        SELECT c.*, coalesce(avg(y), 0) AS m
        FROM (SELECT DISTINCT policy, bidder_count, date, device_category FROM weighted) c
        LEFT JOIN (FROM weighted WHERE w > 0) o
          ON {null_safe_join_condition("c", "o", "policy, bidder_count, device_category")} AND o.date != c.date
        GROUP BY ALL""",
)
