"""DuckDB reference queries over the input tables for the ingest jobs. Tests compare job output against these queries."""

from __future__ import annotations


def with_ctes(final_query: str, **steps: str) -> str:
    """Build a SQL statement that defines `steps` as materialized CTEs, in order, followed by `final_query`."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in steps.items())
        + f"\n{final_query}"
    )


def _extract_tag(key: str) -> str:
    return rf"regexp_extract(list_filter(kvps, lambda tag: contains(tag, '{key}='))[1], '{key}=([^\n]*)', 1) AS {key}"


def _count_tags_with_keys(key_pattern: str) -> str:
    return f"coalesce(len(list_filter(kvps, lambda tag: regexp_matches(tag, '^({key_pattern})='))), 0)"


COHORT_COLUMNS = "country_code, domain, device_category, rtt_category"

PARSED_AUCTIONS = f"""
SELECT partition_date, page_url,
       CASE WHEN server_time BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(server_time) END AS ts,
       CAST(ts AS DATE) AS date, placement_id, iso AS country_code,
       {_extract_tag("fs_auction_id")}, {_extract_tag("fs_clientservermask")}, {_extract_tag("fs_testgroup")},
       {_extract_tag("floors_rtt")}, {_extract_tag("fs_session_id")},
       {_count_tags_with_keys("fs_auction_id|fs_clientservermask|fs_testgroup|floors_rtt|fs_session_id")} >= 5
           AS experiment_gate,
       {_count_tags_with_keys("fs_testgroup|floors_rtt|fs_session_id")} >= 3 AS traffic_gate
FROM auctions
"""

_HOSTS = r"""
SELECT page_url,
       regexp_replace(trim(page_url, ' '), '^(//|[A-Za-z]+://)', '') AS without_scheme,
       regexp_extract(without_scheme, '^[^/?#]*') AS authority,
       string_split(authority, '@')[-1] AS without_user,
       regexp_replace(without_user, ':[0-9]*$', '') AS without_port,
       nullif(lower(regexp_replace(without_port, '\.$', '')), '') AS host
FROM (SELECT DISTINCT page_url FROM parsed)
"""

_DOMAINS = """
WITH names AS (SELECT DISTINCT host, string_split(host, '.') AS labels FROM hosts),
rules AS (
    SELECT starts_with(rule, '!') AS is_exception, string_split(regexp_replace(rule, '^!', ''), '.') AS parts
    FROM public_suffixes
),
prevailing AS (
    SELECT host, labels, len(parts) - CAST(is_exception AS INTEGER) + 1 AS wanted
    FROM names JOIN rules
      ON len(parts) <= len(labels)
     AND parts[2:] = labels[len(labels) - len(parts) + 2:]
     AND parts[1] IN ('*', labels[len(labels) - len(parts) + 1])
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY is_exception DESC, len(parts) DESC) = 1
)
SELECT host, array_to_string(labels[len(labels) - wanted + 1:], '.') AS domain
FROM prevailing WHERE wanted <= len(labels) AND NOT list_contains(labels, '')
"""


def _device_category_expr(table_alias: str) -> str:
    return f"""coalesce((
        SELECT arg_min(r.device_category, r.priority) FROM device_rules r
        WHERE (r.device_class IS NULL OR r.device_class = {table_alias}.device_class) AND (r.os IS NULL OR r.os = {table_alias}.os)
    ), 'unknown')"""


_AUCTIONS_WITH_COHORT = f"""
SELECT *, coalesce((
    SELECT min(b.rtt_category) FROM rtt_bands b
    WHERE b.device_category = a.device_category AND b.lo <= a.rtt AND (b.hi IS NULL OR a.rtt < b.hi)
), 'unknown') AS rtt_category
FROM (
    SELECT parsed.*, host, domain, {_device_category_expr("devices")} AS device_category,
           CASE WHEN regexp_full_match(floors_rtt, ' *[+-]?[0-9]+ *') THEN TRY_CAST(floors_rtt AS BIGINT) END AS rtt
    FROM parsed
    LEFT JOIN hosts USING (page_url)
    LEFT JOIN domains USING (host)
    LEFT JOIN devices ON session_id = fs_session_id
) a
"""


def cohort_ctes(partition_filter: str = "TRUE") -> dict[str, str]:
    """Build the CTEs ending in `placed`, which holds the auctions matching `partition_filter` with their cohort columns."""
    return {
        "parsed": f"{PARSED_AUCTIONS} WHERE {partition_filter}",
        "hosts": _HOSTS,
        "domains": _DOMAINS,
        "devices": f"""
            SELECT session_id, min(device_class) AS device_class, min(os) AS os
            FROM page_hits WHERE session_id IS NOT NULL AND {partition_filter} GROUP BY ALL""",
        "placed": _AUCTIONS_WITH_COHORT,
    }


PARSED_AUCTION_LOG = f"SELECT * EXCLUDE (page_url) FROM ({PARSED_AUCTIONS})"

REGISTERED_DOMAINS = with_ctes(
    "SELECT host, domain, count(*) AS auction_count FROM placed GROUP BY ALL",
    **cohort_ctes(),
)

SESSION_DEVICES = with_ctes(
    f"SELECT *, {_device_category_expr('devices')} AS device_category FROM devices",
    devices=cohort_ctes()["devices"],
)

AUCTION_COHORTS = with_ctes(
    f"SELECT date, {COHORT_COLUMNS}, count(*) AS auction_count FROM placed GROUP BY ALL",
    **cohort_ctes(),
)

LANDED_PARTITIONS = """
SELECT log_name, partition_date, count(*) AS row_count,
       partition_date BETWEEN DATE '2024-07-22' AND DATE '2024-10-10' AS in_window
FROM (
    SELECT 'auctions' AS log_name, partition_date FROM auctions
    UNION ALL SELECT 'wins', partition_date FROM wins
    UNION ALL SELECT 'page_hits', partition_date FROM page_hits
)
GROUP BY log_name, partition_date
"""
