"""Jobs that backtest bidder selection strategies by estimating their revenue on historical traffic.

A backtest prices the bidders that a strategy would have called using their *actuals*: the unsmoothed scores for the
same date as the traffic, computed with separately configured thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import (
    DAILY_HIERARCHY,
    MONTH,
    QUARTER,
    TRAFFIC_KEY,
    NO_COHORT_LIMIT,
    WEEK,
)
from bidslate.functions import money
from bidslate.functions.dates import case_by_granularity, previous_period_start
from bidslate.functions.literals import columns_equal, is_one_of, literal, translate
from bidslate.operators import pricing
from bidslate.operators.assignment import assign, compare_assignments, describe
from bidslate.operators.lanes import bucket_by_site, get_site_bucket_keys
from bidslate.operators.levels import attach_continent
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    cross_join_params,
    explode_labels,
    pivot,
    union_all,
)
from bidslate.plans.replay import StrategyReplay
from bidslate.plans.study import StageBuilder
from bidslate.session import run_concurrently
from bidslate.settings import (
    ALL_THRESHOLDS,
    BIDDER_COUNT,
    DAILY_POLICIES,
    LAGS,
    MEDIUM_THRESHOLDS,
    PERIODIC_POLICIES,
    SMALL_THRESHOLDS,
    SMOOTHINGS,
    Run,
    Scoring,
    Strategy,
    Thresholds,
    build_export_name,
    validate_choices,
    build_scoring_grid,
)
from bidslate.sources.warehouse import materialize

COMPARED_DAILY_POLICIES = ("daily", "compact", "coarse")
_RESULT_TABLES = ("assignments", "cohort_revenue")


def cohort_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    strategy: Strategy = Strategy(),
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Compute and store a strategy's revenue per date and cohort. Supports any policy."""
    revenue_df = StrategyReplay(
        spark, data_dir, run, [strategy], actuals=[actuals], keep={"cohort_revenue"}
    ).cohort_revenue()
    return pricing.build_revenue_report(revenue_df)


def backtest_daily_policies(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    policies: Sequence[str] = COMPARED_DAILY_POLICIES,
    smoothings: Sequence[int] = SMOOTHINGS,
    lags: Sequence[int] = LAGS,
    bidder_count: int = BIDDER_COUNT,
    thresholds: Thresholds = SMALL_THRESHOLDS,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Return daily revenue per daily policy, smoothing window and lag, and store assignments and cohort revenue."""
    validate_choices("daily policy", policies, DAILY_POLICIES)
    strategies = _build_strategy_grid(
        policies, thresholds, smoothings, lags, bidder_count
    )
    revenue_df = StrategyReplay(
        spark, data_dir, run, strategies, actuals=[actuals], keep=_RESULT_TABLES
    ).daily_revenue()
    labeled_df = describe(
        revenue_df,
        strategies,
        policy=lambda s: s.policy,
        days_smoothing=lambda s: s.scoring.days_smoothing,
        days_match=lambda s: s.lag,
    )
    return labeled_df.selectExpr(
        "policy", "days_smoothing", "days_match", "date", "revenue"
    )


def backtest_periodic_policies(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    granularities: Sequence[str] = PERIODIC_POLICIES,
    week_caps: Sequence[int] = WEEK.caps,
    month_caps: Sequence[int] = MONTH.caps,
    quarter_caps: Sequence[int] = QUARTER.caps,
    bidder_count: int = BIDDER_COUNT,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Return daily revenue for the weekly, monthly and quarterly policies, storing configs, assignments and revenue."""
    validate_choices("granularity", granularities, PERIODIC_POLICIES)
    caps = {"week": week_caps, "month": month_caps, "quarter": quarter_caps}
    strategies = [
        Strategy(period, bidder_count=bidder_count, caps=tuple(caps[period]))
        for period in granularities
    ]
    revenue_df = StrategyReplay(
        spark, data_dir, run, strategies, actuals=[actuals], keep=_RESULT_TABLES
    ).daily_revenue()
    labeled_df = describe(revenue_df, strategies, granularity=lambda s: s.policy)
    return labeled_df.selectExpr("granularity", "date", "revenue", "priced_sessions")


def cohort_cap_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    week_caps: Sequence[int] = WEEK.caps,
    month_caps: Sequence[int] = MONTH.caps,
    quarter_caps: Sequence[int] = QUARTER.caps,
    bidder_count: int = BIDDER_COUNT,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Export the periodic policies' revenue under different cohort caps, to show how many configs are worth keeping.

    The given caps are the `standard` setting. `fifth` and `fivefold` scale them, and `uncapped` removes the limit.
    `config_count` is the number of configs in effect on a date, whether or not any traffic matches them.
    """
    cap_transforms = {
        "fifth": lambda cap: cap // 5,
        "standard": lambda cap: cap,
        "fivefold": lambda cap: cap * 5,
        "uncapped": lambda cap: NO_COHORT_LIMIT,
    }
    caps = {"week": week_caps, "month": month_caps, "quarter": quarter_caps}
    strategies_by_setting = {
        setting: [
            Strategy(
                period,
                bidder_count=bidder_count,
                caps=tuple(map(transform, caps[period])),
            )
            for period in caps
        ]
        for setting, transform in cap_transforms.items()
    }
    replay = StrategyReplay(
        spark,
        data_dir,
        run,
        [s for group in strategies_by_setting.values() for s in group],
        actuals=[actuals],
    )
    revenue_df = with_sql_columns(
        describe(
            replay.daily_revenue(), replay.strategies, granularity=lambda s: s.policy
        ),
        date_config=case_by_granularity("granularity", previous_period_start, "date"),
    )
    config_counts_df = aggregate(
        replay.rules,
        ["rule_set AS strategy", "date AS date_config"],
        "count(*) AS config_count",
    )
    conditions = {
        setting: is_one_of("strategy", (s.key for s in group))
        for setting, group in strategies_by_setting.items()
    }
    key_cols = ["cap_setting", "granularity", "date"]
    report_df = explode_labels(
        revenue_df.join(config_counts_df, ["strategy", "date_config"]),
        "cap_setting",
        conditions,
    )
    export_name = build_export_name(
        "cohort_caps",
        bidder_count,
        actuals,
        *(s.cadence for s in strategies_by_setting["standard"]),
    )
    return replay.warehouse.export_csv(
        export_name,
        report_df.select(*key_cols, "config_count", "revenue", "priced_sessions"),
        key_cols,
    )


def unwon_auction_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    thresholds: Thresholds = SMALL_THRESHOLDS,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Export the effect of excluding auctions with no winner on the daily policy's bidders and revenue.

    Configs are built on two bases, `won` sessions and `all` sessions, and each is priced with the scores of both.
    `changed_sessions` counts the priced sessions that get different bidders, or none, under the other basis.
    Scores and configs are stored separately for each basis.
    """
    strategy = Strategy(scoring=Scoring(*thresholds), bidder_count=bidder_count)
    won_builder = StageBuilder(
        spark,
        data_dir,
        replace(run, score_unwon=False),
        with_traffic=True,
        keep={"bidder_scores"},
    )
    builders = {
        "won": won_builder,
        "all": StageBuilder(
            spark, data_dir, replace(run, score_unwon=True), keep={"bidder_scores"}
        ),
    }
    traffic_df = bucket_by_site(
        attach_continent(won_builder.traffic, won_builder.country_map, "inner"),
        won_builder.tasks,
    )
    builders["all"].use_sessions(won_builder.sessions_with_unwon)

    def build_assignments(builder: StageBuilder) -> DataFrame:
        configs_df = builder.configs([strategy.scoring], bidder_count)
        return assign(
            traffic_df,
            with_sql_columns(configs_df, rule_set=literal(strategy.rule_set)),
            [strategy],
        )

    won_df, all_df = run_concurrently(
        spark, *(partial(build_assignments, builder) for builder in builders.values())
    )
    comparison_df = bucket_by_site(
        compare_assignments(won_df, all_df, ("won", "all")), won_builder.tasks
    )
    actuals_df = union_all(
        with_sql_columns(
            builder.nested_scores([strategy.scoring]), actuals_basis=literal(basis)
        )
        for basis, builder in builders.items()
    )
    scenarios_df = cross_join_params(
        attach_continent(comparison_df, won_builder.country_map),
        [{"actuals_basis": basis} for basis in builders],
    )
    config_structs = ", ".join(
        f"struct('{basis}' AS config_basis, {basis}_bidders AS bidders)"
        for basis in builders
    )
    exploded_df = pricing.attach_actuals(
        scenarios_df, actuals_df, ["actuals_basis"]
    ).selectExpr("*", f"inline(array({config_structs}))")
    key_cols = ["config_basis", "actuals_basis", "date"]
    report_df = aggregate(
        pricing.compute_revenue(exploded_df),
        key_cols,
        "sum(revenue) AS revenue",
        "sum(session_count) AS priced_sessions",
        "sum(IF(differs, session_count, 0)) AS changed_sessions",
    )
    return won_builder.warehouse.export_csv(
        build_export_name("unwon_auction_impact", bidder_count, thresholds),
        report_df,
        key_cols,
    )


def backtest_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    threshold_grid: Sequence[Thresholds] = ALL_THRESHOLDS,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Return the daily policy's revenue per date for each combination of config and actuals thresholds."""
    strategies = [
        Strategy(scoring=Scoring(*thresholds), bidder_count=bidder_count)
        for thresholds in threshold_grid
    ]
    revenue_df = StrategyReplay(
        spark, data_dir, run, strategies, actuals=threshold_grid
    ).daily_revenue()
    actuals_threshold = translate(
        "priced_by",
        {thresholds.label: thresholds.cohort for thresholds in threshold_grid},
    )
    return describe(
        revenue_df, strategies, config_threshold=lambda s: s.scoring.cohort_threshold
    ).selectExpr(
        "config_threshold",
        f"{actuals_threshold} AS actuals_threshold",
        "date",
        "revenue",
        "priced_sessions",
    )


def hierarchy_depth_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Return the daily policy's revenue per date and maximum level, to show whether finer cohorts earn more."""
    base_strategy = Strategy(scoring=scoring, bidder_count=bidder_count)
    strategies = [
        replace(base_strategy, max_level=level) for level in range(len(DAILY_HIERARCHY))
    ]
    revenue_df = StrategyReplay(
        spark, data_dir, run, strategies, actuals=[actuals]
    ).daily_revenue()
    labeled_df = describe(revenue_df, strategies, max_level=lambda s: s.max_level)
    return labeled_df.selectExpr("max_level", "date", "revenue", "priced_sessions")


def compare_strategies(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(reuse=True),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
    actuals: Thresholds = SMALL_THRESHOLDS,
    rivals: Sequence[str] = ("compact", "week"),
    recompute: Sequence[str] = (),
) -> DataFrame:
    """Run the full pipeline, from raw logs to the revenue uplift of each policy in `rivals` over the daily policy.

    Every stage is stored, so an interrupted run resumes with `reuse` unless an input file has changed.
    `recompute` lists the pipeline branches (`daily` or `periodic`) to rebuild while reusing everything else.
    Daily revenue and uplift are also exported as CSV.
    """
    policies = list(dict.fromkeys(["daily", *rivals]))
    strategies = [
        Strategy(policy, scoring, bidder_count=bidder_count) for policy in policies
    ]
    replay = StrategyReplay(
        spark,
        data_dir,
        replace(run, reuse=True) if recompute else run,
        strategies,
        actuals=[actuals],
        keep=("bidder_stats", "bidder_scores", "rules", *_RESULT_TABLES),
        recompute=recompute,
    )
    pivoted_df = pivot(
        replay.daily_revenue(),
        ["date"],
        "strategy",
        "revenue",
        {s.key: s.policy for s in strategies},
    )
    export_params = bidder_count, scoring, actuals
    exported_df = replay.warehouse.export_csv(
        build_export_name("strategy_daily_revenue", *export_params),
        pivoted_df,
        ["date"],
    )
    uplift_df = pricing.strategy_uplift(exported_df, policies, baseline="daily")
    return replay.warehouse.export_csv(
        build_export_name("strategy_uplift", *export_params), uplift_df, ["strategy"]
    )


def strategy_grid_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    policies: Sequence[str] = COMPARED_DAILY_POLICIES + PERIODIC_POLICIES,
    smoothings: Sequence[int] = SMOOTHINGS,
    lags: Sequence[int] = LAGS,
    bidder_counts: Sequence[int] = (5, 8, 9, 10),
    thresholds: Thresholds = SMALL_THRESHOLDS,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Return each strategy's uplift over the unsmoothed next-day policy, with one column per bidder count.

    Traffic is assigned once, using the largest bidder count; smaller configs are prefixes of that ranking. The
    uplift grid and the daily revenue for each bidder count are exported as CSV.
    """
    max_bidders = max(bidder_counts)
    baseline = Strategy(scoring=Scoring(*thresholds), bidder_count=max_bidders)
    strategies = [
        baseline,
        *_build_strategy_grid(policies, thresholds, smoothings, lags, max_bidders),
    ]
    strategy_names = {strategy.key: strategy.name for strategy in strategies}
    replay = StrategyReplay(spark, data_dir, run, strategies, actuals=[actuals])
    revenue_df = materialize(
        pricing.compute_revenue_by_bidder_count(
            replay.ranked_with_actuals(), max_bidders, by=["strategy", "date"]
        )
    )

    def compute_uplift(count: int) -> DataFrame:
        pivoted_df = pivot(
            revenue_df.filter(f"bidder_count = {count}"),
            ["date"],
            "strategy",
            "revenue",
            strategy_names,
        )
        export_name = build_export_name(
            "grid_daily_revenue", count, thresholds, actuals
        )
        exported_df = replay.warehouse.export_csv(export_name, pivoted_df, ["date"])
        totals_df = pricing.strategy_uplift(
            exported_df, list(strategy_names.values()), baseline.name
        )
        return totals_df.selectExpr(
            "strategy", f"{count}L AS bidder_count", "uplift_pct"
        )

    pivot_cols = {count: f"bidder_count_{count}" for count in bidder_counts}
    uplift_df = union_all(
        run_concurrently(
            spark, *(partial(compute_uplift, count) for count in pivot_cols)
        )
    )
    grid_df = pivot(uplift_df, ["strategy"], "bidder_count", "uplift_pct", pivot_cols)
    return replay.warehouse.export_csv(
        build_export_name("grid_uplift", *pivot_cols, thresholds, actuals),
        grid_df,
        ["strategy"],
    )


def threshold_uplift_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    threshold_grid: Sequence[Thresholds] = (SMALL_THRESHOLDS, MEDIUM_THRESHOLDS),
    policies: Sequence[str] = ("daily", "compact", "week"),
    smoothings: Sequence[int] = (1,),
    lags: Sequence[int] = (1,),
    bidder_counts: Sequence[int] = (5, BIDDER_COUNT),
) -> DataFrame:
    """Export uplift per threshold pair, to show how sensitive the strategy ranking is to the thresholds.

    Each strategy is run with every threshold pair (named like `compact_1_1_min100-2`), then priced with every pair.
    The baseline is the unsmoothed next-day policy configured with the same thresholds that are used for pricing.
    """
    max_bidders = max(bidder_counts)
    baselines = {
        thresholds: Strategy(scoring=Scoring(*thresholds), bidder_count=max_bidders)
        for thresholds in threshold_grid
    }
    candidates = [
        s
        for thresholds in baselines
        for s in _build_strategy_grid(
            policies, thresholds, smoothings, lags, max_bidders
        )
    ]
    replay = StrategyReplay(
        spark, data_dir, run, [*baselines.values(), *candidates], actuals=threshold_grid
    )
    strategy_names = {
        s.key: s.name if s.is_periodic else f"{s.name}_{s.scoring.thresholds.label}"
        for s in replay.strategies
    }
    revenue_df = pricing.compute_revenue_by_bidder_count(
        replay.ranked_with_actuals(), max_bidders, ["priced_by", "strategy", "date"]
    )
    key_cols = ["priced_by", "bidder_count", "date"]
    pivoted_df = pivot(
        revenue_df.filter(is_one_of("bidder_count", bidder_counts)),
        key_cols,
        "strategy",
        "revenue",
        strategy_names,
    )
    export_params = *bidder_counts, *threshold_grid
    exported_df = replay.warehouse.export_csv(
        build_export_name("threshold_daily_revenue", *export_params),
        pivoted_df,
        key_cols,
    )

    def compute_uplift(thresholds: Thresholds, count: int) -> DataFrame:
        daily_df = exported_df.filter(
            columns_equal({"priced_by": thresholds.label, "bidder_count": count})
        )
        totals_df = pricing.strategy_uplift(
            daily_df,
            list(strategy_names.values()),
            strategy_names[baselines[thresholds].key],
        )
        return totals_df.selectExpr(
            f"{thresholds.cohort}L AS actuals_threshold",
            f"{count}L AS bidder_count",
            "*",
        )

    uplift_df = union_all(
        compute_uplift(thresholds, count)
        for thresholds in baselines
        for count in set(bidder_counts)
    )
    return replay.warehouse.export_csv(
        build_export_name("threshold_uplift", *export_params),
        uplift_df,
        uplift_df.columns[:3],
    )


def export_revenue_series(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    policies: Sequence[str] = COMPARED_DAILY_POLICIES + PERIODIC_POLICIES,
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Export daily revenue as CSV with one column per policy, and return the data read back from the file."""
    strategies = [
        Strategy(policy, scoring, bidder_count=bidder_count) for policy in policies
    ]
    replay = StrategyReplay(spark, data_dir, run, strategies, actuals=[actuals])
    pivot_cols = {strategy.key: f"rev_{strategy.policy}" for strategy in strategies}
    pivoted_df = pivot(
        replay.daily_revenue(), ["date"], "strategy", "revenue", pivot_cols
    )
    return replay.warehouse.export_csv(
        build_export_name("revenue_series", bidder_count, scoring, actuals),
        pivoted_df,
        ["date"],
    )


def bidder_count_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    max_bidders: int = 20,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Return the daily policy's total and marginal revenue per bidder count and continent."""
    replay = StrategyReplay(
        spark,
        data_dir,
        run,
        [Strategy(scoring=scoring, bidder_count=max_bidders)],
        actuals=[actuals],
    )
    curve_df = pricing.compute_revenue_by_bidder_count(
        replay.ranked_with_actuals(), max_bidders, by=["geo_continent"]
    )
    return curve_df.selectExpr(
        "bidder_count",
        "geo_continent",
        "revenue",
        "marginal_revenue",
        "priced_sessions",
    )


def bidder_removal_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Return the revenue lost by removing each bidder, and how much of it the next-ranked bidder would recover."""
    replay = StrategyReplay(
        spark,
        data_dir,
        run,
        [Strategy(scoring=scoring, bidder_count=bidder_count + 1)],
        actuals=[actuals],
    )
    return pricing.compute_removal_impact(replay.ranked_with_actuals(), bidder_count)


def domain_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
    actuals: Thresholds = SMALL_THRESHOLDS,
) -> DataFrame:
    """Return the daily policy's revenue uplift over the weekly policy per domain, on traffic priced under both."""
    daily, weekly = (
        Strategy(policy, scoring, bidder_count=bidder_count)
        for policy in ("daily", "week")
    )
    revenue_df = StrategyReplay(
        spark, data_dir, run, [daily, weekly], actuals=[actuals]
    ).cohort_revenue()
    pivot_cols = {daily.key: "daily_revenue", weekly.key: "weekly_revenue"}
    pivoted_df = pivot(
        revenue_df,
        [*TRAFFIC_KEY, "session_count", *get_site_bucket_keys(revenue_df)],
        "strategy",
        "revenue",
        pivot_cols,
    )
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("session_count", *pivot_cols.values())
    )
    domain_totals_df = aggregate(
        pivoted_df.filter("daily_revenue IS NOT NULL AND weekly_revenue IS NOT NULL"),
        ["domain"],
        *sum_exprs,
    )
    return with_sql_columns(
        domain_totals_df,
        uplift_pct=money.uplift_percent("daily_revenue", "weekly_revenue"),
    )


def _build_strategy_grid(
    policies: Sequence[str],
    thresholds: Thresholds,
    smoothings: Sequence[int],
    lags: Sequence[int],
    bidder_count: int,
) -> list[Strategy]:
    """Return a strategy for every combination of policy, smoothing window and lag.

    Periodic policies ignore smoothing and lag, so all combinations for such a policy are the same strategy.
    """
    scorings = build_scoring_grid([thresholds], smoothings)
    return [
        Strategy(policy, scoring, lag, bidder_count)
        for policy in policies
        for scoring in scorings
        for lag in lags
    ]
