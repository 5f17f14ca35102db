"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from bidslate.plans import sketches
from bidslate.plans.configs_sql import period_start
from bidslate.plans.ingest_sql import cohort_ctes, with_ctes
from bidslate.plans.statistics_sql import EXPERIMENT_SESSIONS
from tests.compare import assert_matches_sql, fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(
    result_df, data_dir: str, sql: str, key_length: int
) -> list[tuple]:
    """Pair each result row with the exact SQL row that matches on the first `key_length` columns."""
    exact_by_key = {
        tuple(row.values())[:key_length]: row for row in fetch_sql_rows(data_dir, sql)
    }
    rows = result_df.collect()
    assert len(rows) == len(exact_by_key)
    return [(row, exact_by_key.pop(row[:key_length])) for row in rows]


def assert_counts_are_close(pairs: list[tuple]) -> None:
    errors = [
        (abs(row.session_estimate - exact["sessions"]), exact["sessions"])
        for row, exact in pairs
    ]
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def assert_quantiles_are_close(row, sorted_values: list, tolerance: float) -> None:
    for name, estimate in row.asDict().items():
        if name[0] == "p" and name[1:].isdigit():
            lower_rank = bisect_left(sorted_values, estimate)
            upper_rank = bisect_right(sorted_values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(sorted_values) - tolerance
                <= int(name[1:]) / 100
                <= upper_rank / len(sorted_values) + tolerance
            )


def test_daily_sessions(spark, data_dir):
    sql = """
        SELECT 2 - bit_count(grouping(geo_continent, country_code)) AS level, partition_date, geo_continent,
               country_code, count(*) AS auctions, count(DISTINCT fs_session_id) AS sessions
        FROM parsed LEFT JOIN country_map ON geo_country = country_code WHERE fs_session_id != ''
        GROUP BY partition_date, ROLLUP (geo_continent, country_code) HAVING level = 0 OR geo_continent IS NOT NULL"""
    pairs = pair_with_exact_rows(
        sketches.approx_daily_sessions(spark, data_dir),
        data_dir,
        with_ctes(sql, **cohort_ctes()),
        4,
    )
    assert all(row.auction_count == exact["auctions"] for row, exact in pairs)
    assert_counts_are_close(pairs)


def test_period_sessions(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT '{granularity}', {period_start("partition_date", granularity)}, domain, count(DISTINCT partition_date) AS days,
                   count(DISTINCT fs_session_id) AS sessions
            FROM placed WHERE fs_session_id != '' AND domain IS NOT NULL GROUP BY ALL"""
        for granularity in ("week", "month", "quarter")
    )
    result_df = sketches.approx_period_domain_sessions(spark, data_dir)
    pairs = pair_with_exact_rows(
        result_df, data_dir, with_ctes(sql, **cohort_ctes()), 3
    )
    assert all(row.active_days == exact["days"] for row, exact in pairs)
    assert_counts_are_close(pairs)


def test_rtt_quantiles(spark, data_dir):
    sql = """SELECT country_code, device_category, list(rtt ORDER BY rtt) AS times
             FROM placed WHERE rtt >= 0 GROUP BY ALL"""
    result_df = sketches.approx_rtt_quantiles(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        result_df, data_dir, with_ctes(sql, **cohort_ctes()), 2
    ):
        assert row.auction_count == len(exact["times"])
        assert_quantiles_are_close(row, exact["times"], 0.001)


def test_session_revenue_quantiles(spark, data_dir):
    sql = f"""SELECT {period_start("date", "week")}, winning_bidder, list(revenue ORDER BY revenue) AS revenues
              FROM ({EXPERIMENT_SESSIONS}) GROUP BY ALL"""
    for row, exact in pair_with_exact_rows(
        sketches.approx_session_revenue_quantiles(spark, data_dir), data_dir, sql, 2
    ):
        assert (row.session_count, row.max_revenue) == (
            len(exact["revenues"]),
            exact["revenues"][-1],
        )
        assert_quantiles_are_close(row, exact["revenues"], 0.001)


def test_heavy_domains(spark, data_dir):
    sql = f"""
        SELECT {period_start("partition_date", "week")} AS week_start, domain,
               CAST(sum(count(*)) OVER (PARTITION BY week_start) AS BIGINT) AS week_total, count(*) AS auction_estimate
        FROM placed WHERE domain IS NOT NULL GROUP BY 1, 2 QUALIFY auction_estimate * 100 >= week_total"""
    assert_matches_sql(
        sketches.approx_heavy_domains(spark, data_dir),
        data_dir,
        with_ctes(sql, **cohort_ctes()),
    )
