"""Experiment analysis jobs: randomisation checks and the effect of calling a bidder on total session revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import TRAFFIC_KEY
from bidslate.functions import money
from bidslate.functions.literals import is_one_of
from bidslate.operators import experiments, masks, off_policy, pricing, sessions
from bidslate.operators.assignment import describe
from bidslate.operators.auctions import parse_auctions
from bidslate.operators.lanes import BUCKET, bucket_by_site
from bidslate.operators.levels import attach_continent
from bidslate.operators.relational import aggregate, with_sql_columns, cross_join_params
from bidslate.operators.skew import PLACEHOLDER_IDS, salted_join_by_group_size
from bidslate.plans.logs import WindowedLogs
from bidslate.plans.replay import StrategyReplay
from bidslate.plans.study import StageBuilder
from bidslate.session import run_concurrently
from bidslate.settings import SMALL_THRESHOLDS, Run, Scoring, Strategy, Thresholds
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import materialize

TEST_GROUPS = ("experiment", "optimised", "control")


def session_totals(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Return total revenue and called bidders for each experiment session, including sessions with no wins."""
    totals = StageBuilder(spark, data_dir, run).session_totals()
    return totals.selectExpr(
        *sessions.SESSION_KEY, "date", "revenue", "client_bidders", "server_bidders"
    )


def mask_balance_check(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Run a weekly chi-square test of whether the random masks call each bidder equally often across device categories."""
    stages = StageBuilder(spark, data_dir, run)
    return experiments.compute_mask_balance(
        stages.session_totals(), stages.logs.codebook.roster_column()
    )


def client_server_lift(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Compute the lift in total session revenue from calling a bidder client-side rather than server-side."""
    return experiments.compute_client_server_lift(
        StageBuilder(spark, data_dir, run).session_totals()
    )


def bidder_pair_interaction(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Estimate the interaction effect of each bidder pair. Backtests assume that bidder revenues are additive."""
    stages = StageBuilder(spark, data_dir, run)
    return experiments.compute_pair_interaction(
        stages.session_totals(), stages.logs.codebook
    )


def revenue_by_test_group(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Compute observed daily rps and its standard error for the experiment, optimised and control groups.

    Placeholder session ids are excluded because each is shared by many visitors and would dominate the variance.
    """
    logs = WindowedLogs(InputReader(spark, data_dir), run.window)
    parsed = parse_auctions(
        logs.read("auctions"), ["fs_auction_id", "fs_testgroup", "fs_session_id"]
    )
    test_group_auctions = parsed.filter(
        f"traffic_gate AND {is_one_of('fs_testgroup', TEST_GROUPS)}"
    )
    auctions = test_group_auctions.filter(
        f"NOT {is_one_of('fs_session_id', PLACEHOLDER_IDS)}"
    )
    auction_revenue = aggregate(
        logs.read("wins"),
        ["auction_id AS fs_auction_id", "placement_id"],
        "sum(cpm) AS revenue_units",
    )
    session_revenue = aggregate(
        logs.with_wins(auctions, auction_revenue, keep_unwon=True),
        ["fs_session_id", "fs_testgroup"],
        "min(date) AS date",
        "coalesce(sum(revenue_units), 0) AS revenue_units",
    )
    count_expr = "count(*)"
    sum_expr = "sum(revenue_units)"
    sum_squares_expr = f"sum({money.squared('revenue_units')})"
    return aggregate(
        sessions.filter_to_window(session_revenue, run.window),
        ["date", "fs_testgroup"],
        f"{count_expr} AS session_count",
        f"{money.revenue(sum_expr)} AS revenue",
        f"{money.rps(sum_expr, count_expr)} AS rps",
        f"{money.rps_standard_error(sum_expr, sum_squares_expr, count_expr)} AS rps_std",
    )


def backtest_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Validate backtest pricing by comparing predicted and observed revenue for the bidders each test group called.

    A session's matched bidders are those called client-side that have a score in its actuals; sessions with none are
    excluded. `matched_revenue` is the revenue from those bidders, and `total_revenue` is the revenue from all bidders.
    """
    stages = StageBuilder(spark, data_dir, run)
    logs = stages.logs
    auctions = logs.auctions(
        f"experiment_gate AND {is_one_of('fs_testgroup', TEST_GROUPS)}"
    )
    auction_wins = logs.pairs(auctions, keep_unwon=True, by=["fs_testgroup"])
    # Aggregate won and unwon auctions separately so the same pass also produces the sessions used for scoring.
    partial_sessions = materialize(
        sessions.aggregate_sessions(
            auction_wins, ["fs_testgroup", "is_unwon", BUCKET]
        ).drop("revenue", BUCKET)
    )
    experiment_sessions = partial_sessions.filter("fs_testgroup = 'experiment'")
    stages.use_sessions(
        sessions.aggregate_sessions(experiment_sessions)
        if run.score_unwon
        else experiment_sessions.filter("NOT is_unwon")
    )
    revenue_by_winner = sessions.aggregate_sessions(
        partial_sessions.repartition(stages.tasks, *sessions.SESSION_KEY),
        ["fs_testgroup"],
    )
    totals = aggregate(
        sessions.filter_to_window(revenue_by_winner, run.window),
        ["fs_testgroup", *sessions.SESSION_KEY],
        "min(date) AS date",
        "sum(revenue_units) AS revenue_units",
        "collect_list(struct(winning_bidder, revenue_units)) AS winners",
    )
    materialized_totals, scores = run_concurrently(
        spark,
        lambda: materialize(totals),
        lambda: stages.nested_scores([Scoring(*actuals)]),
    )
    cohorts = materialize(
        pricing.attach_actuals(
            _count_cohort_sessions(materialized_totals, stages), scores
        )
    )
    scored_sessions = salted_join_by_group_size(
        materialized_totals,
        cohorts,
        TRAFFIC_KEY,
        cohorts,
        "fs_session_id, fs_clientservermask",
    )
    decoded_sessions = with_sql_columns(
        masks.with_called_bidders(scored_sessions, logs.codebook, run.window),
        session_count="1",
    )
    priced_sessions = pricing.compute_revenue(
        with_sql_columns(
            decoded_sessions, bidders="array_intersect(client_bidders, actual_bidders)"
        )
    )
    matched_units_expr = "filter(winners, winner -> array_contains(bidders, winner.winning_bidder)).revenue_units"
    report = aggregate(
        with_sql_columns(
            priced_sessions,
            matched_units=f"aggregate({matched_units_expr}, 0L, (total, units) -> total + units)",
        ),
        ["date", "fs_testgroup", "actuals_level"],
        "count(*) AS session_count",
        "sum(revenue) AS predicted_revenue",
        f"{money.revenue('sum(matched_units)')} AS matched_revenue",
        f"{money.revenue('sum(revenue_units)')} AS total_revenue",
    )
    return with_sql_columns(
        report, calibration_ratio="try_divide(predicted_revenue, matched_revenue)"
    )


def off_policy_value(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    policies: Sequence[str] = ("daily", "coarse", "week"),
    bidder_counts: Sequence[int] = (5, 10),
    scoring: Scoring = Scoring(),
    lag: int = 1,
) -> DataFrame:
    """Use the random masks to estimate rps, with standard errors, when all of a policy's bidders are called.

    Unlike a backtest, this does not assume that bidder revenues are additive. Few masks include any given set of ten
    bidders, so check the effective sample size (`effective_sessions`) before relying on an estimate.
    """
    strategies = [
        Strategy(policy, scoring, lag, max(bidder_counts)) for policy in policies
    ]
    replay = StrategyReplay(
        spark, data_dir, run, strategies, actuals=(), with_sessions=True
    )
    stages = replay.study
    totals = materialize(stages.session_totals().drop("server_bidders", "revenue"))
    cohorts = materialize(_count_cohort_sessions(totals, stages))
    ranked = describe(
        replay.assign_ranked(bucket_by_site(cohorts, stages.tasks)),
        replay.strategies,
        policy=lambda s: s.policy,
    )
    ranked_with_counts = cross_join_params(
        ranked, [{"bidder_count": count} for count in sorted(set(bidder_counts))]
    )
    assignments = with_sql_columns(
        ranked_with_counts, bidders="slice(bidders, 1, int(bidder_count))"
    )
    group_keys = ["policy", "bidder_count"]
    return off_policy.estimate_policy_values(
        materialize(
            off_policy.compute_propensity_weights(
                totals, cohorts, assignments, group_keys
            )
        ),
        group_keys,
    )


def _count_cohort_sessions(totals: DataFrame, stages: StageBuilder) -> DataFrame:
    """Count sessions per date and cohort as `members`, keeping only countries in the country map."""
    return attach_continent(
        aggregate(totals, TRAFFIC_KEY, "count(*) AS members"),
        stages.country_map,
        "inner",
    )
