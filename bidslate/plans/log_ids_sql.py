"""DuckDB reference SQL for the delivery impact job, over the full logs with no index. Tests compare the job with it."""

from bidslate.plans.ingest_sql import PARSED_AUCTIONS, with_ctes

DELIVERY_IMPACT = with_ctes(
    """
    SELECT log_name, delivery_date, date, count(DISTINCT auction_row) AS auction_count, count(*) AS pair_count,
           coalesce(sum(cpm), 0) / 1e7 AS revenue, coalesce(delivery_date > date + 1, FALSE) AS needs_refresh
    FROM pairs
    WHERE id NOT IN ('', 'undefined') AND delivery_date BETWEEN DATE '2024-07-22' AND DATE '2024-10-10'
    GROUP BY log_name, delivery_date, date""",
    parsed=f"SELECT *, row_number() OVER () AS auction_row FROM ({PARSED_AUCTIONS})",
    pairs="""
        SELECT 'wins' AS log_name, wins.partition_date AS delivery_date, auction_id AS id, date, auction_row, cpm
        FROM wins JOIN parsed ON auction_id = fs_auction_id AND wins.placement_id = parsed.placement_id
        UNION ALL
        SELECT 'page_hits', page_hits.partition_date, session_id, date, auction_row, NULL
        FROM page_hits JOIN parsed ON session_id = fs_session_id""",
)
