"""Reference DuckDB SQL for the final tables of the log streams. Tests compare the streams against it."""

from bidslate.plans.ingest_sql import PARSED_AUCTIONS, SESSION_DEVICES

INGEST_OUTCOMES = f"""
SELECT partition_date,
       CASE WHEN NOT traffic_gate OR date IS NULL OR date > partition_date THEN 'rejected'
            WHEN partition_date > date + 1 THEN 'late' ELSE 'accepted' END AS outcome,
       count(*) AS row_count
FROM ({PARSED_AUCTIONS}) GROUP BY ALL
"""

SESSION_DEVICES_WITH_HITS = f"""
SELECT d.*, count(*) AS hit_count, max(partition_date) AS last_partition
FROM ({SESSION_DEVICES}) d JOIN page_hits USING (session_id) GROUP BY ALL
"""

SLIDING_BIDDER_REVENUE = """
SELECT partition_date - back AS window_start, partition_date - back + 6 AS window_end, bidder,
       count(*) AS win_count, coalesce(sum(cpm), 0) / 1e7 AS revenue
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS back FROM (SELECT DISTINCT * FROM wins))
GROUP BY ALL
"""

FILL_BY_TEST_GROUP = f"""
SELECT a.partition_date, fs_testgroup, w.auction_id IS NOT NULL AS won, bidder,
       count(*) AS row_count, coalesce(sum(cpm), 0) / 1e7 AS revenue
FROM ({PARSED_AUCTIONS}) a LEFT JOIN wins w
  ON w.auction_id = a.fs_auction_id AND w.placement_id = a.placement_id
 AND abs(w.partition_date - a.partition_date) <= 1
GROUP BY ALL
"""
