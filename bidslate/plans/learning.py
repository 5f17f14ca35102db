"""Jobs that fit models to the logs: ratings, portfolios, RTT bands, forecasts, clusters, rule budgets and hierarchies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import COHORT, DAILY_HIERARCHY
from bidslate.functions import money
from bidslate.functions.literals import is_one_of, literal
from bidslate.functions.tags import COHORT_TAGS
from bidslate.models import (
    bands,
    bootstrap,
    budget,
    clusters,
    device_rules,
    fill,
    forecast,
    hierarchy_search,
    incrementality,
    portfolio,
    strengths,
)
from bidslate.operators import masks, scoring as scorer
from bidslate.operators.compaction import COUNTRY_LEVEL
from bidslate.operators.devices import DEVICE_MEASURES, classify_devices
from bidslate.operators.lanes import bucket_by_site
from bidslate.operators.levels import attach_continent, with_wildcards
from bidslate.operators.relational import aggregate, with_sql_columns
from bidslate.plans.logs import WindowedLogs
from bidslate.plans.replay import StrategyReplay
from bidslate.plans.study import StageBuilder
from bidslate.settings import (
    BIDDER_COUNT,
    SMALL_THRESHOLDS,
    Run,
    Scoring,
    Strategy,
    Thresholds,
)
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import Warehouse, materialize
from bidslate.sources.warehouse import materialize

HOLDOUT_DAYS = 7


def bootstrap_top_k_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    thresholds: Thresholds = SMALL_THRESHOLDS,
    bidder_count: int = BIDDER_COUNT,
    replicates: int = 200,
) -> DataFrame:
    """Estimate how consistently each bidder is selected for the global daily config by bootstrapping sessions."""
    stages = StageBuilder(spark, data_dir, run)
    codebook = stages.logs.codebook
    decoded_sessions = masks.with_called_bidders(
        stages.scored_sessions.hint("rebalance", "date"), codebook, stages.window
    )
    replicate_totals = bootstrap.compute_replicate_totals(
        decoded_sessions, codebook.roster(), replicates
    )
    return bootstrap.compute_top_k_shares(
        replicate_totals, stages.level_scores(Scoring(*thresholds), 0), bidder_count
    )


def bidder_choice_strengths(
    spark: SparkSession, data_dir: str, *, run: Run = Run(), iterations: int = 10
) -> DataFrame:
    """Estimate bidder strengths from their wins, adjusting for the competing bidders in each mask."""
    stages = StageBuilder(spark, data_dir, run)
    decoded_sessions = masks.with_called_bidders(
        stages.sessions, stages.logs.codebook, stages.window
    )
    return strengths.fit_choice_strengths(
        decoded_sessions, stages.logs.codebook, iterations
    )


def greedy_bidder_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Greedily select complementary bidders per continent, each time adding the one that wins the most uncovered sessions."""
    stages = StageBuilder(spark, data_dir, run)
    winners = attach_continent(stages.sessions, stages.country_map).filter(
        f"geo_continent IS NOT NULL AND NOT {is_one_of('winning_bidder', ['', *run.excluded_bidders])}"
    )
    return portfolio.select_greedy_portfolio(winners, bidder_count)


def fit_rtt_bands(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Cluster the logged round-trip times into proposed fast, medium and slow bands for each device category."""
    logs = WindowedLogs(InputReader(spark, data_dir))
    counts_by_session = aggregate(
        logs.round_trip_times(), ["fs_session_id", "rtt"], "count(*) AS auction_count"
    )
    return bands.fit_bands(logs.with_device(counts_by_session), iterations)


def bidder_incrementality_model(
    spark: SparkSession, data_dir: str, *, run: Run = Run(), penalty: float = 1.0
) -> DataFrame:
    """Fit and publish the incremental session rps from calling each bidder, holding the other bidders constant."""
    stages = StageBuilder(spark, data_dir, run)
    model = incrementality.fit_added_rps(
        stages.session_totals(), stages.logs.codebook.roster(), penalty
    )
    return stages.warehouse.publish("incrementality_model", model)


def auction_fill_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    held_out_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Fit a model of auction fill probability from cohort and placement, and score the latest days as a holdout set.

    The model is published as `fill_model`, and its holdout log loss is exported alongside a baseline's.
    """
    logs = WindowedLogs(InputReader(spark, data_dir))
    warehouse = Warehouse.open(spark, run).within(run.folder)
    win_counts = aggregate(
        logs.read("wins"),
        ["auction_id AS fs_auction_id", "placement_id"],
        "count(*) AS win_count",
    )
    auctions = logs.with_cohort(logs.auctions(tags=["fs_auction_id", *COHORT_TAGS]))
    fill_counts = materialize(
        aggregate(
            logs.with_wins(auctions, win_counts, keep_unwon=True),
            [
                f"partition_date >= {literal(_get_holdout_start(run, held_out_days))} AS is_held_out",
                *fill.CELL_KEY,
            ],
            "count(*) AS auction_count",
            "count(win_count) AS filled_count",
        )
    )
    train_df = fill_counts.filter("NOT is_held_out")
    holdout_df = fill_counts.filter("is_held_out").drop("is_held_out")
    model = warehouse.publish("fill_model", fill.fit(train_df))
    predictions = warehouse.publish("fill_predictions", fill.predict(holdout_df, model))
    warehouse.export_csv(
        "fill_model_evaluation", fill.evaluate(predictions, train_df), ["auction_count"]
    )
    return predictions


def next_day_rps_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    thresholds: Thresholds = SMALL_THRESHOLDS,
    held_out_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Fit a model of each bidder's next-day rps by country, and forecast the latest days as a holdout set.

    The model is published as `forecast_model`, and its holdout error is exported alongside a baseline's.
    """
    stages = StageBuilder(spark, data_dir, run)
    columns = ["date", "country_code", "bidder", "session_count", "rps"]
    country_scores = stages.level_scores(Scoring(*thresholds), COUNTRY_LEVEL)
    scores = materialize(country_scores.selectExpr(*columns, "rps_std"))
    is_held_out = f"date >= {literal(_get_holdout_start(run, held_out_days))}"

    model_df = spark.createDataFrame(
        [forecast.fit(scores.filter(f"NOT {is_held_out}"))], forecast.BLEND_SCHEMA
    )
    blend_params = forecast.BlendParams(
        *stages.warehouse.publish("forecast_model", model_df.coalesce(1)).first()
    )
    predictions = stages.warehouse.publish(
        "forecasts", forecast.predict(scores, blend_params).filter(is_held_out)
    )
    stages.warehouse.export_csv(
        "forecast_evaluation", forecast.evaluate(predictions), ["row_count"]
    )
    return predictions.selectExpr(*columns, "predicted_rps")


def domain_clusters(
    spark: SparkSession, data_dir: str, *, run: Run = Run(), cluster_count: int = 8
) -> DataFrame:
    """Cluster domains by bidder win share so that small domains can share a config, and store the centroids."""
    stages = StageBuilder(spark, data_dir, run)
    codebook = stages.logs.codebook
    bidders = codebook.roster()
    wins = codebook.decode(
        masks.extract_winning_entries(stages.sessions, codebook, ["date", "domain"])
    )
    eligible_wins = scorer.filter_eligible_bidders(wins, run.excluded_bidders)
    profiles = materialize(
        clusters.build_win_profiles(eligible_wins, codebook.roster_column())
    )
    centroids = clusters.fit_centroids(profiles, cluster_count)
    centroid_rows = [
        (cluster_id, dict(zip(bidders, centroid)))
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    centroids_df = spark.createDataFrame(
        centroid_rows, "cluster bigint, win_shares map<string, double>"
    ).coalesce(1)
    stages.warehouse.replace("domain_cluster_centres", centroids_df)
    return clusters.with_nearest_centroid(profiles, centroids).selectExpr(
        "domain", "wins", "cluster"
    )


def budgeted_rule_table(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
    actuals: Thresholds = SMALL_THRESHOLDS,
    rules_per_day: int = 25,
) -> DataFrame:
    """Prune the compact rule table to a size budget by repeatedly dropping the lowest-value rules, and publish it.

    Each retained rule includes the number of sessions it serves on its own date, their revenue, and the revenue that
    would be lost if it were also dropped.
    """
    replay = StrategyReplay(
        spark,
        data_dir,
        run,
        [Strategy("compact", scoring, 0, bidder_count)],
        actuals=[actuals],
    )
    traffic = bucket_by_site(replay.served_traffic, replay.study.tasks)
    retained_rules = budget.prune_rules_to_budget(
        replay.rules, traffic, replay.actuals, rules_per_day
    )
    rule_table = with_wildcards(retained_rules).selectExpr(
        "config_level",
        "date",
        *COHORT,
        "bidders",
        "served_sessions",
        "revenue",
        "loss_if_dropped",
    )
    return replay.warehouse.publish("budgeted_rules", rule_table)


def learned_cohort_hierarchy(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    thresholds: Thresholds = SMALL_THRESHOLDS,
    bidder_count: int = BIDDER_COUNT,
    max_levels: int = len(DAILY_HIERARCHY),
    held_out_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Learn from backtests which dimensions to segment traffic by, as an alternative to the hand-written levels.

    Returns one row per learned level. A higher `config_level` takes priority, and `step` is the search step that added
    the level. Revenues are for the hierarchy as of that step. The search uses only the training dates, and
    `uplift_pct` compares holdout revenue against the hand-written baseline hierarchy.
    """
    scoring = Scoring(*thresholds)
    replay = StrategyReplay(
        spark, data_dir, run, [Strategy(scoring=scoring)], actuals=[thresholds]
    )
    candidates = hierarchy_search.CANDIDATE_LEVELS
    bidder_rps = scorer.compute_bidder_rps(replay.study.moments(candidates), [scoring])
    configs = materialize(
        scorer.select_top_bidders(scorer.nest_scores(bidder_rps), bidder_count)
    )
    train_backtest, holdout_backtest = hierarchy_search.backtest_candidates(
        bucket_by_site(replay.served_traffic, replay.study.tasks),
        configs,
        replay.actuals,
        _get_holdout_start(run, held_out_days),
    )

    levels_by_step = hierarchy_search.search(train_backtest, max_levels)
    baseline_revenue = holdout_backtest.revenue(
        [candidates.index(dimensions) for dimensions in DAILY_HIERARCHY]
    )
    rows = []
    for step, (previous_levels, levels) in enumerate(
        zip([[], *levels_by_step], levels_by_step), start=1
    ):
        (added_level,) = set(levels) - set(previous_levels)
        revenues = (
            train_backtest.revenue(levels),
            holdout_backtest.revenue(levels),
            baseline_revenue,
        )
        rows.append(
            (
                levels_by_step[-1].index(added_level),
                candidates[added_level],
                step,
                *map(float, revenues),
            )
        )
    hierarchy_df = spark.createDataFrame(
        sorted(rows),
        "config_level bigint, dimensions array<string>, step bigint, training_revenue double, "
        "held_out_revenue double, hand_written_revenue double",
    )
    report = with_sql_columns(
        hierarchy_df.coalesce(1),
        uplift_pct=money.uplift_percent("held_out_revenue", "hand_written_revenue"),
    )
    return replay.warehouse.publish("learned_hierarchy", report)


def learned_device_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    held_out_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Learn and publish a short device rule table from labelled sessions, and evaluate it on the latest days as a holdout.

    The `device_rules` lookup is treated as a black-box classifier and is only used to label the sessions. The
    published table has the same schema and can be used as a drop-in replacement.
    """
    logs = WindowedLogs(InputReader(spark, data_dir))
    warehouse = Warehouse.open(spark, run).within(run.folder)
    is_training = (
        f"min(partition_date) < {literal(_get_holdout_start(run, held_out_days))}"
    )
    page_hits = logs.read("page_hits").filter("session_id IS NOT NULL")
    sessions = aggregate(
        page_hits, ["session_id"], *DEVICE_MEASURES, f"{is_training} AS is_training"
    )
    device_counts = aggregate(
        sessions, [*device_rules.DEVICE_KEY, "is_training"], "count(*) AS sessions"
    )
    examples = materialize(
        classify_devices(device_counts, logs.device_rules).withColumnRenamed(
            "device_category", "label"
        )
    )
    learned_rules = device_rules.learn_rules(examples.filter("is_training"))
    return device_rules.build_rule_report(
        examples, warehouse.publish("learned_device_rules", learned_rules)
    )


def _get_holdout_start(run: Run, held_out_days: int) -> date:
    return run.processing_date - timedelta(held_out_days)
