"""Reference DuckDB SQL for the final output of the append-mode streams. Tests compare the streams against it."""

from bidslate.plans.ingest_sql import (
    COHORT_COLUMNS,
    PARSED_AUCTIONS,
    cohort_ctes,
    with_ctes,
)

VISITS = with_ctes(
    f"""SELECT fs_session_id, {COHORT_COLUMNS}, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS auction_count
        FROM numbered GROUP BY fs_session_id, {COHORT_COLUMNS}, visit""",
    **cohort_ctes(),
    gaps=f"""
        SELECT *, ts - lag(ts) OVER (PARTITION BY fs_session_id, {COHORT_COLUMNS} ORDER BY ts) AS gap
        FROM placed WHERE traffic_gate AND partition_date - date IN (0, 1)""",
    numbered=f"""
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY fs_session_id, {COHORT_COLUMNS} ORDER BY ts)
            AS visit
        FROM gaps""",
)

SPELLS = with_ctes(
    """SELECT fs_session_id, country_code, domain, treatment.fs_testgroup, treatment.fs_clientservermask,
              treatment IS NULL AS is_mixed, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
              sum(auctions)::BIGINT AS auction_count, arg_max(goes_on, start_ts) AS ends_in_switch
       FROM numbered GROUP BY fs_session_id, country_code, domain, treatment, spell""",
    **cohort_ctes(),
    treated="""
        SELECT *, struct_pack(fs_testgroup, fs_clientservermask) AS given
        FROM placed WHERE traffic_gate AND partition_date - date IN (0, 1)""",
    moments="""
        SELECT fs_session_id, country_code, domain, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS auctions,
               CASE WHEN count(DISTINCT given) = 1 THEN any_value(given) END AS treatment
        FROM treated GROUP BY fs_session_id, country_code, domain, epoch_ms(ts) // 10000""",
    neighboured="""
        SELECT *, coalesce(lead(start_ts) OVER in_order - end_ts <= INTERVAL 30 MINUTES, FALSE) AS goes_on,
               start_ts - lag(end_ts) OVER in_order > INTERVAL 30 MINUTES
                   OR treatment IS DISTINCT FROM lag(treatment) OVER in_order AS is_new
        FROM moments WINDOW in_order AS (PARTITION BY fs_session_id, country_code, domain ORDER BY start_ts)""",
    numbered="""
        SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY fs_session_id, country_code, domain ORDER BY start_ts)
            AS spell
        FROM neighboured""",
)

DAY_TOTALS_BY_OUTCOME = with_ctes(
    """SELECT outcome, CASE WHEN outcome != 'rejected' THEN date END AS date, country_code, count(*) AS auction_count,
              CASE WHEN outcome = 'closed' THEN count(DISTINCT fs_session_id) END AS session_count
       FROM judged GROUP BY 1, 2, 3""",
    parsed=PARSED_AUCTIONS,
    newest="SELECT max(date) FROM parsed WHERE traffic_gate AND partition_date - date IN (0, 1)",
    judged="""
        SELECT *, CASE WHEN NOT traffic_gate OR date IS NULL OR date > partition_date THEN 'rejected'
                       WHEN partition_date > date + 1 THEN 'late'
                       WHEN date + 2 <= (FROM newest) THEN 'closed' ELSE 'open' END AS outcome
        FROM parsed""",
)
