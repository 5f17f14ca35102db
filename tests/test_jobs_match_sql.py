"""Test that every batch job with an exact result matches its reference SQL query."""

import pytest

from bidslate.plans import (
    assignments,
    assignments_sql,
    backtests,
    backtests_sql,
    configs,
    configs_sql,
    experiments,
    experiments_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
    statistics,
    statistics_sql,
)
from tests.compare import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    ingest.parse_auction_log: ingest_sql.PARSED_AUCTION_LOG,
    ingest.registered_domains: ingest_sql.REGISTERED_DOMAINS,
    ingest.session_devices: ingest_sql.SESSION_DEVICES,
    ingest.auction_cohorts: ingest_sql.AUCTION_COHORTS,
    ingest.land_partitioned_logs: ingest_sql.LANDED_PARTITIONS,
    quality.validate_logs: quality_sql.FAILED_CHECK_COUNTS,
    quality.win_reconciliation: quality_sql.WIN_RECONCILIATION,
    quality.late_arrival_report: quality_sql.LATE_ARRIVALS,
    quality.mask_decoding_audit: quality_sql.MASK_DECODING,
    quality.derive_status_overrides: quality_sql.PROPOSED_STATUS_OVERRIDES,
    statistics.experiment_sessions: statistics_sql.EXPERIMENT_SESSIONS,
    statistics.bidder_stats: statistics_sql.BIDDER_STATS,
    statistics.bidder_stats_with_unwon: statistics_sql.BIDDER_STATS_WITH_UNWON,
    statistics.traffic_stats: statistics_sql.TRAFFIC_STATS,
    statistics.backfill_session_stats: statistics_sql.BACKFILLED_TOTALS,
    statistics.refresh_recent_days: statistics_sql.REFRESHED_TOTALS,
    scores.hierarchy_moments: scores_sql.HIERARCHY_MOMENTS,
    scores.bidder_scores: scores_sql.BIDDER_SCORES,
    scores.smoothed_bidder_scores: scores_sql.SMOOTHED_BIDDER_SCORES,
    scores.nested_scores: scores_sql.NESTED_SCORES,
    scores.dashboard_scores: scores_sql.DASHBOARD_SCORES,
    scores.score_threshold_sweep: scores_sql.SCORED_COHORTS_BY_SETTING,
    scores.shrunk_bidder_scores: scores_sql.SHRUNK_BIDDER_SCORES,
    configs.daily_configs: configs_sql.DAILY_CONFIGS,
    configs.compact_configs: configs_sql.COMPACT_CONFIGS,
    configs.compact_configs_continent: configs_sql.COMPACT_CONFIGS_CONTINENT,
    configs.publish_daily_configs: configs_sql.PUBLISHED_ROW_COUNTS,
    configs.period_top_cohorts: configs_sql.PERIOD_TOP_COHORTS,
    configs.period_bidder_scores: configs_sql.PERIOD_BIDDER_SCORES,
    configs.weekly_configs: configs_sql.WEEKLY_CONFIGS,
    configs.month_quarter_configs: configs_sql.MONTH_QUARTER_CONFIGS,
    configs.config_changes: configs_sql.CONFIG_CHANGES,
    configs.config_history_merge: configs_sql.CONFIG_HISTORY,
    configs.status_override_impact: configs_sql.STATUS_OVERRIDE_IMPACT,
    assignments.assign_daily: assignments_sql.DAILY_ASSIGNMENTS,
    assignments.assign_coarse: assignments_sql.COARSE_ASSIGNMENTS,
    assignments.assign_compact: assignments_sql.COMPACT_ASSIGNMENTS,
    assignments.assign_compact_continent: assignments_sql.COMPACT_CONTINENT_ASSIGNMENTS,
    assignments.assign_weekly: assignments_sql.WEEKLY_ASSIGNMENTS,
    assignments.assign_month_quarter: assignments_sql.MONTH_QUARTER_ASSIGNMENTS,
    assignments.assign_from_rule_file: assignments_sql.COMPACT_ASSIGNMENTS,
    assignments.verify_compaction: assignments_sql.COMPACTION_DIFFERENCE_COUNTS,
    assignments.assignment_diff: assignments_sql.DAILY_WEEKLY_DIFFERENCES,
    assignments.fallback_coverage: assignments_sql.FALLBACK_COVERAGE,
    backtests.cohort_revenue: backtests_sql.COHORT_REVENUE,
    backtests.backtest_daily_policies: backtests_sql.DAILY_POLICY_REVENUE,
    backtests.backtest_periodic_policies: backtests_sql.PERIODIC_POLICY_REVENUE,
    backtests.backtest_thresholds: backtests_sql.REVENUE_BY_THRESHOLDS,
    backtests.unwon_auction_impact: backtests_sql.UNWON_AUCTION_IMPACT,
    backtests.cohort_cap_backtest: backtests_sql.REVENUE_BY_COHORT_CAPS,
    backtests.hierarchy_depth_backtest: backtests_sql.REVENUE_BY_DEPTH,
    backtests.compare_strategies: backtests_sql.STRATEGY_UPLIFT,
    backtests.strategy_grid_sweep: backtests_sql.UPLIFT_GRID,
    backtests.threshold_uplift_sweep: backtests_sql.UPLIFT_BY_THRESHOLDS,
    backtests.export_revenue_series: backtests_sql.REVENUE_SERIES,
    backtests.bidder_count_curve: backtests_sql.REVENUE_BY_BIDDER_COUNT,
    backtests.bidder_removal_impact: backtests_sql.BIDDER_REMOVAL_IMPACT,
    backtests.domain_uplift: backtests_sql.DOMAIN_UPLIFT,
    reports.rank_summary: reports_sql.RANK_SUMMARY,
    reports.rank_share_report: reports_sql.RANK_SHARES,
    reports.bidder_trend_report: reports_sql.BIDDER_TRENDS,
    reports.bidder_trend_slice: reports_sql.US_DESKTOP_TRENDS,
    reports.bidder_trend_by_continent: reports_sql.TRENDS_BY_CONTINENT,
    reports.rank_pair_z: reports_sql.RANK_PAIR_Z_SCORES,
    reports.z_score_cdf: reports_sql.Z_SCORE_CURVES,
    reports.aligned_z_curves: reports_sql.ALIGNED_Z_CURVES,
    reports.separation_report: reports_sql.RANK_SEPARATION,
    reports.top_k_boundary: reports_sql.TOP_TEN_BOUNDARY,
    reports.cohort_count_report: reports_sql.COHORT_COUNTS,
    experiments.session_totals: experiments_sql.SESSION_TOTALS,
    experiments.mask_balance_check: experiments_sql.MASK_BALANCE,
    experiments.backtest_calibration: experiments_sql.BACKTEST_CALIBRATION,
    experiments.client_server_lift: experiments_sql.CLIENT_SERVER_LIFT,
    experiments.bidder_pair_interaction: experiments_sql.BIDDER_PAIR_INTERACTION,
    experiments.revenue_by_test_group: experiments_sql.REVENUE_BY_TEST_GROUP,
    experiments.off_policy_value: experiments_sql.POLICY_VALUES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_matches_sql_on_edge_case_logs(run_job, awkward_dir, job):
    assert_matches_sql(run_job(job, awkward_dir), awkward_dir, EXPECTED_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [
        ingest.auction_cohorts,
        statistics.experiment_sessions,
        scores.bidder_scores,
        configs.compact_configs,
        backtests.export_revenue_series,
    ],
)
def test_matches_sql_on_sample_logs(run_job, sample_dir, job):
    assert_matches_sql(run_job(job, sample_dir), sample_dir, EXPECTED_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [
        ingest.land_partitioned_logs,
        quality.validate_logs,
        configs.config_history_merge,
        assignments.verify_compaction,
        backtests.compare_strategies,
        reports.cohort_count_report,
        experiments.bidder_pair_interaction,
        experiments.off_policy_value,
    ],
)
def test_matches_sql_on_empty_logs(run_job, empty_dir, job):
    assert_matches_sql(run_job(job, empty_dir), empty_dir, EXPECTED_SQL_BY_JOB[job])
