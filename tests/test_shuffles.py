"""Tests for the number of rows that shared stages shuffle. Rows must be exploded only after the shuffle."""

from contextlib import nullcontext
from datetime import date
from functools import partial

import pytest

from bidslate import Run, Scoring, Strategy
from bidslate.cohorts import DAILY_HIERARCHY
from bidslate.models import budget
from bidslate.operators import (
    assignment,
    compaction,
    masks,
    periodic,
    pricing,
    scoring,
    shrinkage,
)
from bidslate.operators.lanes import bucket_by_site, get_site_bucket_keys
from bidslate.plans import assignments, backtests, experiments, learning, statistics
from bidslate.plans.configs import publish_daily_configs
from bidslate.plans.logs import WindowedLogs
from bidslate.plans.replay import StrategyReplay
from bidslate.plans.study import StageBuilder
from bidslate.sources.catalog import Database
from bidslate.sources.warehouse import Warehouse, create_temp_dir
from bidslate.streaming import table_streams
from tests.awkward_logs import make_won_session_logs, write_inputs
from tests.compare import assert_same_rows
from tests.plans import count_shuffled_rows

SITES = 200
DAYS = (1, 7, 8)
WINNERS = ("ash", "birch")
COHORT_COUNT = SITES * len(DAYS)
SESSION_COUNT = COHORT_COUNT * len(WINNERS)
STATS_ROW_COUNT = COHORT_COUNT * 6
ZERO_THRESHOLD_SCORING = Scoring(0, 0)


@pytest.fixture(scope="module")
def sites_dir(tmp_path_factory) -> str:
    """Write synthetic logs for many small sites, with six bidders called in every session."""
    sessions = [
        (date(2024, 10, day), winner, site)
        for site in range(SITES)
        for day in DAYS
        for winner in WINNERS
    ]
    logs = make_won_session_logs(sessions, "222222")
    logs["auctions"] = [
        (*row[:3], f"s{session[2]}.example", *row[4:])
        for row, session in zip(logs["auctions"], sessions)
    ]
    return write_inputs(tmp_path_factory.mktemp("sites"), logs)


@pytest.fixture(scope="module")
def study(spark, sites_dir, shared_run) -> StageBuilder:
    return StageBuilder(spark, sites_dir, shared_run(sites_dir), with_traffic=True)


def test_masks_are_decoded_after_single_shuffle(spark, study):
    stats_df = masks.compute_bidder_statistics(
        study.sessions, study.logs.codebook, tasks=3
    )
    assert count_shuffled_rows(spark, stats_df.collect) == SESSION_COUNT
    assert_same_rows(
        stats_df.collect(),
        masks.compute_bidder_statistics(study.sessions, study.logs.codebook).collect(),
    )


def test_statistics_are_shuffled_once_for_all_levels_and_smoothing_windows(
    spark, study
):
    rps_df = scoring.compute_bidder_rps(
        scoring.aggregate_hierarchy_moments(study.eligible_stats),
        [ZERO_THRESHOLD_SCORING, Scoring(0, 0, 7)],
    )
    assert (
        count_shuffled_rows(spark, scoring.nest_scores(rps_df).collect)
        < 1.1 * STATS_ROW_COUNT
    )


def make_lagged_strategies(count: int) -> list[Strategy]:
    return [Strategy(scoring=ZERO_THRESHOLD_SCORING, lag=lag) for lag in range(count)]


def test_shuffled_row_count_is_independent_of_strategy_count(spark, sites_dir, study):
    def measure_shuffle(strategy_count: int) -> int:
        replay = StrategyReplay(
            spark,
            sites_dir,
            study.run,
            make_lagged_strategies(strategy_count),
            actuals=[ZERO_THRESHOLD_SCORING.thresholds],
        )
        return count_shuffled_rows(spark, replay.ranked_with_actuals().collect)

    assert measure_shuffle(8) == measure_shuffle(2)


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_won_and_unwon_sessions_share_one_log_scan(spark, sites_dir, monkeypatch):
    calls = record_calls(monkeypatch, WindowedLogs, "win_totals")
    assert backtests.unwon_auction_impact(spark, sites_dir).count() == 4
    assert len(calls) == 1


def test_persisted_assignments_are_not_shuffled_for_pricing(spark, sites_dir, study):
    persisted_stages = {"assignments", "cohort_revenue"}
    replay = StrategyReplay(
        spark,
        sites_dir,
        study.run,
        make_lagged_strategies(24),
        actuals=[ZERO_THRESHOLD_SCORING.thresholds],
        keep=persisted_stages,
    )
    assert count_shuffled_rows(spark, replay.cohort_revenue) < 13 * COHORT_COUNT
    assert replay.warehouse.read_finished("assignments").count() == 24 * COHORT_COUNT


def test_covering_rules_are_priced_without_shuffling_traffic_per_level(
    spark, sites_dir, study
):
    replay = StrategyReplay(
        spark,
        sites_dir,
        study.run,
        make_lagged_strategies(1),
        actuals=[ZERO_THRESHOLD_SCORING.thresholds],
    )

    def price_rules(traffic_df):
        priced_df = pricing.price_covering_rules(
            traffic_df, replay.rules, DAILY_HIERARCHY, replay.actuals
        )
        return priced_df.select("cohort", "config_level", "revenue")

    bucketed_df = price_rules(bucket_by_site(replay.served_traffic, 3))
    assert count_shuffled_rows(spark, bucketed_df.collect) <= 8 * COHORT_COUNT
    assert_same_rows(
        bucketed_df.collect(), price_rules(replay.served_traffic).collect()
    )


def test_top_cohorts_are_computed_once_for_all_caps(run_job, sites_dir, monkeypatch):
    calls = record_calls(monkeypatch, periodic, "top_cohorts")
    assert run_job(backtests.cohort_cap_backtest, sites_dir).count() == 8
    assert len(calls) == 1


def test_traffic_matching_same_rules_is_aggregated_before_valuation(
    run_job, sites_dir, monkeypatch
):
    calls = record_calls(monkeypatch, budget, "_values")
    monkeypatch.setattr(
        budget, "scratch_folder", lambda spark: nullcontext(create_temp_dir(spark))
    )
    selected_rules = run_job(
        learning.budgeted_rule_table, sites_dir, rules_per_day=3
    ).collect()
    assert sum(rule.served_sessions for rule in selected_rules) == SESSION_COUNT
    assert [traffic_df.count() for _, traffic_df in calls] == [len(DAYS)] * 2


def test_persisted_stages_are_published_without_extra_shuffle(spark, study, tmp_path):
    stats_df = study.eligible_stats
    database = Database(Warehouse(spark, tmp_path), "clustered")
    assert (
        count_shuffled_rows(
            spark,
            lambda: database.replace_by_date("stats", stats_df, is_clustered=True),
        )
        == 0
    )
    assert database.table("stats").count() == STATS_ROW_COUNT
    study.nested_scores([ZERO_THRESHOLD_SCORING])
    assert (
        count_shuffled_rows(spark, lambda: study.configs([ZERO_THRESHOLD_SCORING], 2))
        == 0
    )


def test_policy_selection_and_evaluation_share_one_log_scan(
    spark, sites_dir, monkeypatch
):
    calls = record_calls(monkeypatch, WindowedLogs, "win_totals")
    policy_values_df = experiments.off_policy_value(
        spark, sites_dir, policies=["daily"], bidder_counts=[5]
    )
    assert policy_values_df.select("session_count", "matched_sessions").collect() == [
        (2 * SITES, 2 * SITES)
    ]
    assert len(calls) == 1


def test_compaction_shuffles_each_config_at_most_once(spark, study):
    configs_df = study.configs([ZERO_THRESHOLD_SCORING], 1)
    assert (
        count_shuffled_rows(spark, compaction.compact_by_continent(configs_df).collect)
        <= configs_df.count()
    )


def test_calibration_scoring_and_validation_share_one_log_scan(
    spark, sites_dir, monkeypatch
):
    calls = record_calls(monkeypatch, WindowedLogs, "win_totals")
    assert (
        sum(
            row.session_count
            for row in experiments.backtest_calibration(spark, sites_dir).collect()
        )
        == SESSION_COUNT
    )
    assert len(calls) == 1


def test_daily_job_nests_scores_once(spark, sites_dir, monkeypatch):
    calls = record_calls(monkeypatch, scoring, "nest_scores")
    assert (
        publish_daily_configs(spark, sites_dir).select("output_name").distinct().count()
        == 5
    )
    assert len(calls) == 1


def test_stream_shuffles_changed_sessions_before_exploding_masks(
    spark, sites_dir, monkeypatch
):
    calls = record_calls(monkeypatch, table_streams, "_add_to_totals")
    assert (
        table_streams.stream_bidder_stats(spark, sites_dir).count() == STATS_ROW_COUNT
    )
    ((_, _, deltas_df, _),) = calls
    assert count_shuffled_rows(spark, deltas_df.collect) == SESSION_COUNT


def test_backfill_does_not_shuffle_per_bidder_rows(spark, sites_dir):
    backfill = partial(
        statistics.backfill_session_stats, spark, sites_dir, run=Run(days=9)
    )
    assert count_shuffled_rows(spark, backfill) < 10 * SESSION_COUNT


def test_shrinkage_does_not_reshuffle_site_aggregates(spark, study):
    assert (
        count_shuffled_rows(spark, shrinkage.shrink_scores(study.moments()).collect)
        < 1.5 * STATS_ROW_COUNT
    )


@pytest.mark.parametrize(
    "job",
    [
        backtests.compare_strategies,
        backtests.export_revenue_series,
        backtests.backtest_periodic_policies,
        backtests.threshold_uplift_sweep,
        backtests.backtest_thresholds,
        backtests.domain_uplift,
    ],
)
def test_backtest_pricing_joins_on_site_buckets(run_job, sites_dir, monkeypatch, job):
    join_calls = record_calls(monkeypatch, pricing, "share_actuals")
    run_job(job, sites_dir)
    assert join_calls and all(
        get_site_bucket_keys(assigned_df, actuals_df)
        for assigned_df, actuals_df, _ in join_calls
    )


def test_refresh_does_not_shuffle_per_bidder_rows(spark, study, tmp_path):
    window = Run(days=9).window
    warehouse = Warehouse(spark, tmp_path)
    refresh = partial(
        statistics.refresh_days, study.logs.inputs, warehouse, window, window.dates
    )
    assert count_shuffled_rows(spark, refresh) < 10 * SESSION_COUNT


def test_assignment_diff_joins_on_site_buckets(run_job, sites_dir, monkeypatch):
    join_calls = record_calls(monkeypatch, assignment, "join_null_safe")
    run_job(assignments.assignment_diff, sites_dir)
    assert join_calls and all(
        get_site_bucket_keys(left_df, right_df) for left_df, right_df, *_ in join_calls
    )
