"""DuckDB reference queries for the config jobs. Tests compare job output against these queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from bidslate import cohorts
from bidslate.plans.ingest_sql import COHORT_COLUMNS, with_ctes
from bidslate.plans.scores_sql import (
    DIMENSION_COLUMNS,
    SETTING_COLUMNS,
    rule_match_condition,
    level_columns,
    null_safe_join_condition,
    score_ctes,
    coalesce_to_default,
)

_PERIOD_DIMENSIONS = cohorts.DIMENSIONS[:4]
_PERIOD_COHORT_COLUMNS = (
    f"granularity, period_start, config_level, {', '.join(_PERIOD_DIMENSIONS)}"
)


def period_start(date_expr: str, granularity: str) -> str:
    if granularity == "week":
        return f"({date_expr} - CAST(dayofweek({date_expr}) AS INTEGER))"
    return f"CAST(date_trunc('{granularity}', {date_expr}) AS DATE)"


def _level_pruning_ctes(
    name: str, base_query: str, ancestors_by_level: Mapping[int, str]
) -> dict[str, str]:
    """Build CTEs that add one level at a time, keeping rules that differ from their nearest retained ancestor."""
    ctes = {f"{name}_start": base_query}
    for level, ancestors in ancestors_by_level.items():
        previous_cte = list(ctes)[-1]
        ctes[f"{name}_to_{level}"] = f"""
            SELECT * FROM {previous_cte} UNION ALL BY NAME
            SELECT c.* FROM configs c JOIN {previous_cte} r USING ({SETTING_COLUMNS}, k, date)
            WHERE c.config_level = {level} AND r.config_level IN ({ancestors}) AND {rule_match_condition("r", "c")}
            GROUP BY ALL HAVING arg_max(r.bidders != c.bidders, r.config_level)"""
    return {**ctes, name: f"SELECT * FROM {list(ctes)[-1]}"}


def config_ctes(
    thresholds: Sequence[tuple[int, int]] = ((100, 2),),
    smoothings: Sequence[int] = (1,),
    sizes: Sequence[int] = (10,),
) -> dict[str, str]:
    """Build the `configs`, `compact`, `compact_continent` and `periodic` CTEs for each setting and config size `k`."""
    country_rules = f"""
        SELECT * FROM configs WHERE config_level IN (0, 2, 5) UNION ALL BY NAME
        SELECT c.* REPLACE (geo_country AS country_code) FROM configs c JOIN country_map USING (geo_continent)
        WHERE config_level = 1 AND NOT EXISTS (
            SELECT 1 FROM configs own
            WHERE own.config_level = 2 AND own.country_code = geo_country AND {null_safe_join_condition("own", "c", SETTING_COLUMNS + ", k, date")}
        )"""
    ancestors_by_level = {3: "2, 1, 0", 4: "3, 2, 1, 0", 6: "5", 7: "6, 5"}
    return {
        **score_ctes(thresholds, smoothings),
        "configs": f"""
            SELECT {SETTING_COLUMNS}, k, config_level, date, {DIMENSION_COLUMNS}, list(bidder ORDER BY bidder) AS bidders
            FROM (SELECT *, unnest({list(sizes)}) AS k FROM scores) WHERE rn <= k GROUP BY ALL""",
        **_level_pruning_ctes("compact", country_rules, ancestors_by_level),
        **_level_pruning_ctes(
            "compact_continent",
            "SELECT * FROM configs WHERE config_level IN (0, 5)",
            {1: "0", 2: "1, 0", **ancestors_by_level},
        ),
        "period_traffic": _aggregate_by_period(
            "traffic LEFT JOIN country_map ON geo_country = country_code", ""
        ),
        "period_bidders": _aggregate_by_period(
            "eligible", "bidder, sum(units) AS units,"
        ),
        "period_support": f"SELECT {_PERIOD_COHORT_COLUMNS}, sum(sessions) AS support FROM period_bidders GROUP BY ALL",
        "top_cohorts": f"""
            SELECT t.*, support, row_number() OVER (
                PARTITION BY t.granularity, t.period_start, t.config_level
                ORDER BY sessions DESC, {", ".join(f"t.{name}" for name in _PERIOD_DIMENSIONS)}
            ) AS cohort_rank
            FROM period_traffic t JOIN period_support s ON {null_safe_join_condition("t", "s", _PERIOD_COHORT_COLUMNS)}
            WHERE support > 100 QUALIFY cohort_rank <= cap""",
        "period_ranks": f"""
            SELECT *, row_number() OVER (PARTITION BY {_PERIOD_COHORT_COLUMNS} ORDER BY units / sessions DESC, bidder) AS rn
            FROM period_bidders b SEMI JOIN top_cohorts t ON {null_safe_join_condition("b", "t", _PERIOD_COHORT_COLUMNS)}""",
        "periodic": f"""
            SELECT k, {_PERIOD_COHORT_COLUMNS}, list(bidder ORDER BY bidder) AS bidders
            FROM (SELECT *, unnest({list(sizes)}) AS k FROM period_ranks) WHERE rn <= k GROUP BY ALL""",
    }


def _aggregate_by_period(source: str, measures: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{granularity}' AS granularity, {period_start("date", granularity)} AS period_start,
                   CAST({level} AS BIGINT) AS config_level, {level_columns(dimensions, _PERIOD_DIMENSIONS)},
                   {cadence.caps[level]} AS cap, {measures} sum(session_count) AS sessions
            FROM {source} WHERE length(country_code) > 0 {"".join(f" AND {dimension} IS NOT NULL" for dimension in dimensions)}
            GROUP BY ALL"""
        for granularity, cadence in cohorts.CADENCES.items()
        for level, dimensions in enumerate(cadence.hierarchy)
    )


DAILY_CONFIGS = with_ctes(
    f"SELECT config_level, date, {DIMENSION_COLUMNS}, bidders, array_to_string(bidders, ',') AS bidders_text FROM configs",
    **config_ctes(),
)

COMPACT_CONFIGS = with_ctes(
    f"SELECT config_level, date, {coalesce_to_default(cohorts.COHORT)}, bidders FROM compact",
    **config_ctes(),
)

COMPACT_CONFIGS_CONTINENT = with_ctes(
    f"SELECT config_level, date, {coalesce_to_default()}, bidders FROM compact_continent",
    **config_ctes(),
)

PUBLISHED_ROW_COUNTS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT days_smoothing, '{output_name}' AS output_name, config_level, count(*) AS row_count,
                   min(date) AS first_date, max(date) AS last_date
            FROM {cte_name} GROUP BY days_smoothing, config_level"""
        for output_name, cte_name in {
            "bidder_scores": "scores",
            "nested_scores": "configs",
            "daily_configs": "configs",
            "compact_configs": "compact",
            "dashboard_scores": "scores",
        }.items()
    ),
    **config_ctes(smoothings=[1, 7]),
)

PERIOD_TOP_COHORTS = with_ctes(
    f"""SELECT {_PERIOD_COHORT_COLUMNS}, CAST(sessions AS BIGINT) AS session_count, CAST(support AS BIGINT) AS support,
               cohort_rank
        FROM top_cohorts""",
    **config_ctes(),
)

PERIOD_BIDDER_SCORES = with_ctes(
    f"""SELECT {_PERIOD_COHORT_COLUMNS}, bidder, CAST(sessions AS BIGINT) AS session_count, units / sessions / 1e4 AS rps, rn
        FROM period_ranks""",
    **config_ctes(),
)

WEEKLY_CONFIGS = with_ctes(
    "SELECT * EXCLUDE (k, granularity, device_category) FROM periodic WHERE granularity = 'week'",
    **config_ctes(),
)

MONTH_QUARTER_CONFIGS = with_ctes(
    "SELECT * EXCLUDE (k) FROM periodic WHERE granularity != 'week'", **config_ctes()
)


def array_except_sql(left: str, right: str) -> str:
    return f"list_filter(coalesce({left}, []), lambda name: NOT list_contains(coalesce({right}, []), name))"


CONFIG_CHANGES = with_ctes(
    f"""SELECT date, config_level, {COHORT_COLUMNS},
               CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS change,
               {array_except_sql("later", "earlier")} AS added, {array_except_sql("earlier", "later")} AS removed
        FROM days WHERE earlier IS DISTINCT FROM later AND date <= (SELECT max(date) FROM rules)""",
    rules=COMPACT_CONFIGS,
    days=f"""
        SELECT date, config_level, {COHORT_COLUMNS}, max(later) AS later, max(earlier) AS earlier
        FROM (
            SELECT *, bidders AS later FROM rules
            UNION ALL BY NAME SELECT * REPLACE (date + 1 AS date), bidders AS earlier FROM rules
        )
        GROUP BY ALL""",
)

CONFIG_HISTORY = with_ctes(
    f"""SELECT config_level, {DIMENSION_COLUMNS}, min(date) AS valid_from,
               nullif(max(date), (SELECT max(date) FROM configs)) + 1 AS valid_to, bidders
        FROM runs GROUP BY config_level, {DIMENSION_COLUMNS}, bidders, run""",
    **config_ctes(),
    runs=f"""
        SELECT *, date - CAST(row_number() OVER (PARTITION BY config_level, {DIMENSION_COLUMNS}, bidders ORDER BY date) AS INTEGER)
                  AS run
        FROM configs""",
)

STATUS_OVERRIDE_IMPACT = with_ctes(
    f"""SELECT coalesce(a.config_level, b.config_level) AS config_level, coalesce(a.date, b.date) AS date,
               count(*) FILTER (a.bidders = b.bidders) AS same_count,
               count(*) FILTER (a.bidders != b.bidders) AS changed_count,
               count(*) FILTER (b.date IS NULL) AS only_with_count,
               count(*) FILTER (a.date IS NULL) AS only_without_count
        FROM corrected a FULL JOIN as_logged b ON {null_safe_join_condition("a", "b", "config_level, date, " + DIMENSION_COLUMNS)} GROUP BY ALL""",
    corrected=DAILY_CONFIGS,
    as_logged=with_ctes(
        "SELECT * FROM configs",
        status_overrides="SELECT * FROM main.status_overrides WHERE FALSE",
        **config_ctes(),
    ),
)
