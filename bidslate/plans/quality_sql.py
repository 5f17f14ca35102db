"""DuckDB reference SQL for the data quality jobs. Tests compare the jobs with it."""

from bidslate.plans.ingest_sql import PARSED_AUCTIONS, cohort_ctes, with_ctes
from bidslate.plans.statistics_sql import decoded_masks_query, statistics_ctes

FAILED_CHECK_COUNTS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT '{log}' AS log_name, check_name, row_count, failed_count
            FROM (UNPIVOT {log}_checks ON COLUMNS(* EXCLUDE (row_count)) INTO NAME check_name VALUE failed_count)"""
        for log in ("auctions", "wins", "page_hits")
    ),
    **cohort_ctes(),
    auctions_checks="""
        SELECT count(*) AS row_count,
               count(*) FILTER (date IS NULL OR date > partition_date OR date < partition_date - 7) AS bad_time,
               count(*) FILTER (placement_id IS NULL OR placement_id = '') AS no_placement,
               count(*) FILTER (geo_country IS NULL) AS unmapped_country,
               count(*) FILTER (domain IS NULL) AS no_domain,
               count(*) FILTER (fs_session_id IS NULL OR fs_session_id = '') AS no_session,
               count(*) FILTER (rtt IS NULL) AS bad_rtt,
               count(*) FILTER (NOT experiment_gate) AS experiment_gate,
               count(*) FILTER (NOT traffic_gate) AS traffic_gate
        FROM placed LEFT JOIN country_map ON geo_country = country_code""",
    wins_checks="""
        SELECT count(*) AS row_count,
               count(*) FILTER ((auction_id != '' AND placement_id != '') IS NOT TRUE) AS no_key,
               count(*) FILTER ((bidder IN (SELECT bidder FROM bidder_positions)) IS NOT TRUE) AS unknown_bidder,
               count(*) FILTER (cpm IS NULL OR cpm < 0) AS bad_cpm
        FROM wins""",
    page_hits_checks="""
        SELECT count(*) AS row_count,
               count(*) FILTER (session_id IS NULL OR session_id = '') AS no_session,
               count(*) FILTER ((device_class != '' AND os != '') IS NOT TRUE) AS no_device
        FROM page_hits""",
)

WIN_RECONCILIATION = with_ctes(
    """
    SELECT partition_date, bidder,
           CASE WHEN auction_id IS NULL OR placement_id IS NULL THEN 'no_key'
                WHEN matches = 0 THEN 'orphan' WHEN matches = 1 THEN 'single' ELSE 'multiple' END AS outcome,
           count(*) AS win_count, sum(coalesce(cpm, 0)) / 1e7 AS revenue,
           sum(CAST(coalesce(cpm, 0) AS HUGEINT) * matches) / 1e7 AS paired_revenue
    FROM counted GROUP BY ALL""",
    parsed=PARSED_AUCTIONS,
    counted="""
        SELECT *, (
            SELECT count(*) FROM parsed WHERE fs_auction_id = auction_id AND parsed.placement_id = wins.placement_id
        ) AS matches
        FROM wins""",
)

LATE_ARRIVALS = with_ctes(
    """
    SELECT *, sum(row_count) OVER (PARTITION BY date ORDER BY days_late) / sum(row_count) OVER (PARTITION BY date)
              AS arrived_share
    FROM delays""",
    parsed=PARSED_AUCTIONS,
    delays="""
        SELECT date, partition_date - date AS days_late, count(*) AS row_count
        FROM parsed WHERE date IS NOT NULL GROUP BY ALL""",
)

MASK_DECODING = with_ctes(
    f"""SELECT place AS position, substr(fs_clientservermask, place, 1) AS mask_value, bidder, logged AS logged_status,
               status, count(*) AS session_count, min(date) AS first_date, max(date) AS last_date
        FROM ({decoded_masks_query("sessions")}) GROUP BY ALL""",
    **statistics_ctes(),
)

PROPOSED_STATUS_OVERRIDES = with_ctes(
    """SELECT bidder, min(date) AS valid_from, max(date) + 1 AS valid_to, CAST(sum(n) AS BIGINT) AS session_count,
              CAST(sum(won) AS BIGINT) AS wins, sum(units) / 1e7 AS revenue,
              count(*) FILTER (status != 'client') AS uncovered_days
       FROM (SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY bidder ORDER BY date) AS run FROM suspect)
       GROUP BY bidder, run""",
    **statistics_ctes(),
    daily=f"""
        SELECT bidder, date, logged, status, count(*) AS n, count(*) FILTER (bidder = winning_bidder) AS won,
               sum(units) FILTER (bidder = winning_bidder) AS units
        FROM ({decoded_masks_query("sessions")}) GROUP BY ALL""",
    client="SELECT bidder, sum(n) AS client_n, sum(won) AS client_won FROM daily WHERE logged = 'client' GROUP BY ALL",
    suspect="""
        SELECT *, lag(date) OVER (PARTITION BY bidder ORDER BY date) IS DISTINCT FROM date - 1 AS is_first
        FROM daily LEFT JOIN client USING (bidder)
        WHERE logged = 'disabled' AND won >= 3 AND coalesce(2 * won * client_n >= client_won * n, TRUE)""",
)
