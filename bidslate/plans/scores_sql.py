"""DuckDB reference queries for the scoring jobs. Tests compare each job's output against them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from bidslate.cohorts import DAILY_HIERARCHY, DAILY_PARENTS, DIMENSIONS
from bidslate.plans.ingest_sql import with_ctes
from bidslate.plans.statistics_sql import statistics_ctes
from bidslate.settings import EXCLUDED_BIDDERS

DIMENSION_COLUMNS = ", ".join(DIMENSIONS)
SETTING_COLUMNS = "cohort_threshold, bidder_threshold, days_smoothing"
ALL_THRESHOLD_PAIRS = ((100000, 1000), (10000, 200), (1000, 10), (100, 2))


def level_columns(
    level_dimensions: Sequence[str], dimensions: Iterable[str] = DIMENSIONS
) -> str:
    return ", ".join(
        name if name in level_dimensions else f"CAST(NULL AS VARCHAR) AS {name}"
        for name in dimensions
    )


def coalesce_to_default(dimensions: Iterable[str] = DIMENSIONS) -> str:
    return ", ".join(f"coalesce({name}, 'default') AS {name}" for name in dimensions)


def rule_match_condition(
    rule_alias: str, row_alias: str, dimensions: Iterable[str] = DIMENSIONS
) -> str:
    return " AND ".join(
        f"({rule_alias}.{name} IS NULL OR {rule_alias}.{name} = {row_alias}.{name})"
        for name in dimensions
    )


def null_safe_join_condition(left: str, right: str, columns: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def score_ctes(
    threshold_pairs: Sequence[tuple[int, int]] = ((100, 2),),
    smoothings: Sequence[int] = (1,),
) -> dict[str, str]:
    """Return the CTEs that build `scores` for each threshold pair and smoothing window."""
    cohort_key = f"{SETTING_COLUMNS}, config_level, date, {DIMENSION_COLUMNS}"
    return {
        **statistics_ctes(),
        "eligible": f"""
            SELECT * FROM stats LEFT JOIN country_map ON geo_country = country_code
            WHERE status = 'client' AND bidder NOT IN {EXCLUDED_BIDDERS}""",
        "moments": " UNION ALL ".join(
            f"""SELECT CAST({level} AS BIGINT) AS config_level, date, {level_columns(level_dimensions)}, bidder,
                       CAST(sum(session_count) AS BIGINT) AS session_count,
                       sum(units) AS units, sum(units_sq) AS units_sq
                FROM eligible WHERE {" AND ".join(f"length({name}) > 0" for name in level_dimensions) or "TRUE"} GROUP BY ALL"""
            for level, level_dimensions in enumerate(DAILY_HIERARCHY)
        ),
        "supported": " UNION ALL ".join(
            f"""SELECT CAST({cohort_threshold} AS BIGINT) AS cohort_threshold,
                       CAST({bidder_threshold} AS BIGINT) AS bidder_threshold,
                       CAST({days} AS BIGINT) AS days_smoothing, config_level, date, {DIMENSION_COLUMNS}, bidder,
                       sum(session_count) OVER recent AS n, sum(units) OVER recent AS r, sum(units_sq) OVER recent AS q
                FROM moments
                WINDOW recent AS (PARTITION BY config_level, {DIMENSION_COLUMNS}, bidder ORDER BY date ROWS {days - 1} PRECEDING)
                QUALIFY n > {bidder_threshold} AND date >= (SELECT min(date) FROM stats) + {days - 1}"""
            for cohort_threshold, bidder_threshold in threshold_pairs
            for days in smoothings
        ),
        "measured": f"""
            SELECT {cohort_key}, bidder, DATE '2024-10-09' AS processing_date, CAST(n AS BIGINT) AS session_count,
                   CAST(sum(n) OVER (PARTITION BY {cohort_key}) AS BIGINT) AS all_bidder_session_count,
                   r / 1e7 AS revenue, r / n / 1e4 AS rps, sqrt((n * q - r * r) / (n * n * n)) / 1e4 AS rps_std
            FROM supported QUALIFY all_bidder_session_count > cohort_threshold""",
        "scores": f"""
            SELECT *, CASE WHEN rps_std = 0 THEN 0 ELSE rps / rps_std END AS rps_z_score,
                   row_number() OVER (PARTITION BY {cohort_key} ORDER BY rps DESC, bidder) AS rn
            FROM measured""",
    }


HIERARCHY_MOMENTS = with_ctes(
    "SELECT * EXCLUDE (units, units_sq), units / 1e7 AS revenue, units_sq / 1e14 AS revenue_sq FROM moments",
    **score_ctes(),
)

BIDDER_SCORES = with_ctes(
    f"SELECT * EXCLUDE ({SETTING_COLUMNS}) FROM scores", **score_ctes()
)

SMOOTHED_BIDDER_SCORES = with_ctes(
    f"SELECT * EXCLUDE ({SETTING_COLUMNS}) FROM scores", **score_ctes(smoothings=[7])
)

NESTED_SCORES = with_ctes(
    f"""SELECT config_level, date, {DIMENSION_COLUMNS}, count(*) AS bidder_count,
               list(struct_pack(bidder, rps, rn) ORDER BY rn) AS bidder_rps
        FROM scores GROUP BY ALL""",
    **score_ctes(),
)

DASHBOARD_SCORES = with_ctes(
    f"""SELECT date, {coalesce_to_default()}, config_level, bidder, revenue, session_count, rps, rps_std, rps_z_score, rn
        FROM scores""",
    **score_ctes(),
)

SCORED_COHORTS_BY_SETTING = with_ctes(
    f"""SELECT {SETTING_COLUMNS}, config_level, date, count(DISTINCT [{DIMENSION_COLUMNS}]) AS cohort_count, count(*) AS score_rows,
               CAST(sum(session_count) AS BIGINT) AS session_count, avg(rps) FILTER (rn = 1) AS top_rps
        FROM scores GROUP BY ALL""",
    **score_ctes(ALL_THRESHOLD_PAIRS, [1, 7]),
)

SHRUNK_BIDDER_SCORES = with_ctes(
    " UNION ALL ".join(
        f"""SELECT config_level, date, {DIMENSION_COLUMNS}, bidder, session_count, units / session_count / 1e4 AS rps, shrunk_rps
            FROM shrunk_{level}"""
        for level in range(8)
    ),
    **score_ctes(),
    shrunk_0="SELECT *, units / session_count / 1e4 AS shrunk_rps FROM moments WHERE config_level = 0",
    **{
        f"shrunk_{level}": f"""
            SELECT child.*, (child.units / 1e4 + 200 * parent.shrunk_rps) / (child.session_count + 200) AS shrunk_rps
            FROM moments child JOIN shrunk_{parent} parent
            USING ({", ".join(["date, bidder", *DAILY_HIERARCHY[parent]])})
            WHERE child.config_level = {level}"""
        for level, parent in DAILY_PARENTS.items()
    },
)
