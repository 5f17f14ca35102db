"""Reporting jobs for bidder ranks, their trends over time and the statistical separation between them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import CONFIG_KEY, COUNTRY, DAILY_HIERARCHY, DEVICE
from bidslate.operators import rank_intervals, ranks, separation
from bidslate.operators.relational import aggregate, pivot, union_all
from bidslate.plans.study import StageBuilder, get_score_partitions
from bidslate.session import run_concurrently
from bidslate.settings import (
    BIDDER_COUNT,
    MEDIUM_THRESHOLDS,
    SMALL_THRESHOLDS,
    SMOOTHINGS,
    Run,
    Scoring,
    Thresholds,
    build_export_name,
    build_scoring_grid,
)
from bidslate.sources.warehouse import materialize

# Levels below this have too few cohorts for a meaningful distribution.
FIRST_REPORTED_LEVEL = 2


def rank_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Return row and session counts by bidder and rank, per level and pooled as level -1."""
    return ranks.summarise_ranks(
        ranks.with_pooled_level(StageBuilder(spark, data_dir, run).scores([scoring]))
    )


def rank_share_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Return each bidder's cumulative share of cohorts, sessions and revenue by rank, and export it pivoted by bidder."""
    builder = StageBuilder(spark, data_dir, run)
    curves = materialize(
        ranks.compute_rank_share_curves(
            ranks.summarise_ranks(ranks.with_pooled_level(builder.scores([scoring])))
        )
    )
    _export_wide(
        builder,
        scoring,
        curves,
        ["config_level", "weight", "rn"],
        {"rank_share_curves": "cum_pct"},
    )
    return curves


def bidder_trend_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Return each bidder's daily mean rank and rps, per level and pooled, and export them pivoted by bidder."""
    builder = StageBuilder(spark, data_dir, run)
    trends = materialize(
        ranks.compute_bidder_trends(ranks.with_pooled_level(builder.scores([scoring])))
    )
    _export_wide(
        builder,
        scoring,
        trends,
        ["config_level", "date"],
        {"rank_trends": "rn_avg", "rps_trends": "rps"},
    )
    return trends


def bidder_trend_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    country: str = "US",
    device: str = "desktop",
) -> DataFrame:
    """Return each bidder's daily mean rank and rps per level, for one country and device category."""
    scores = StageBuilder(spark, data_dir, run).scores([scoring])
    return ranks.compute_bidder_trends(
        ranks.slice_scores(scores, {COUNTRY: country, DEVICE: device})
    )


def bidder_trend_by_continent(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Return each bidder's daily mean rank and rps per level and continent."""
    scores = (
        StageBuilder(spark, data_dir, run)
        .scores([scoring])
        .filter("geo_continent IS NOT NULL")
    )
    return ranks.compute_bidder_trends(scores, by=["config_level", "geo_continent"])


def rank_pair_z(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Return z-scores between bidders up to four ranks apart per day and cohort, sorted by level, gap and rank."""
    pairs = _build_rank_pairs(StageBuilder(spark, data_dir, run), [scoring]).selectExpr(
        *CONFIG_KEY, "rn_1", "rn_1_2", "z_score"
    )
    # Sorting on the full key lets the range partitioner split the many pairs that share a level, gap and rank.
    return materialize(pairs).orderBy("config_level", "rn_1_2", "rn_1", *CONFIG_KEY[1:])


def z_score_cdf(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Return histograms and CDFs of the rank pairs' z-scores, per level, gap and rank."""
    curves = _build_z_score_curves(StageBuilder(spark, data_dir, run), [scoring])
    return curves.selectExpr(
        "config_level", "rn_1_2", "rn_1", "bin", "left_edge", "pair_count", "cdf"
    )


def aligned_z_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Align the z-score CDFs of each level and gap on shared bin edges so that they can be plotted together."""
    curves = materialize(
        _build_z_score_curves(StageBuilder(spark, data_dir, run), [scoring])
    )
    return separation.align_curves(curves).selectExpr(
        "config_level", "rn_1_2", "rn_1", "edge", "cdf"
    )


def separation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    threshold_grid: Sequence[Thresholds] = (SMALL_THRESHOLDS, MEDIUM_THRESHOLDS),
    smoothings: Sequence[int] = SMOOTHINGS,
) -> DataFrame:
    """Return the share of indistinguishable pairs per setting, level, gap and rank, and store the aligned curves."""
    builder = StageBuilder(spark, data_dir, run)
    settings = build_scoring_grid(threshold_grid, smoothings)
    curves = materialize(_build_z_score_curves(builder, settings))
    builder.warehouse.store(
        "aligned_z_curves",
        separation.align_curves(curves),
        get_score_partitions(settings),
    )
    return (
        separation.order_curves(curves)
        .drop("bidder_threshold")
        .withColumnRenamed("cdf_below", "cdf_below_2")
    )


def rank_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(days_smoothing=7),
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return a confidence interval for the rank of every scored bidder.

    Two bidders in a cohort differ only if their z-score is significant after FDR correction over all tests in the run.
    """
    cohorts = materialize(
        rank_intervals.collect_ranked_scores(
            StageBuilder(spark, data_dir, run).scores([scoring])
        )
    )
    cutoff = rank_intervals.find_fdr_cutoff(
        rank_intervals.compute_pairwise_z_scores(cohorts), false_discovery_rate
    )
    return rank_intervals.compute_rank_intervals(cohorts, cutoff)


def top_k_boundary(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(days_smoothing=7),
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Return the rps gap and z-score between each config's last selected bidder and the first excluded one."""
    boundary = separation.compute_rank_boundary(
        StageBuilder(spark, data_dir, run).scores([scoring]), bidder_count
    )
    return boundary.selectExpr(
        *CONFIG_KEY, "last_in", "first_out", "rps_gap", "z_score"
    )


def cohort_count_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    threshold_grid: Sequence[Thresholds] = (SMALL_THRESHOLDS, MEDIUM_THRESHOLDS),
    smoothings: Sequence[int] = SMOOTHINGS,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Export each level's mean daily rule count before and after compaction, with a column per setting.

    Days on which a level has no rules are excluded from its mean.
    """
    builder = StageBuilder(spark, data_dir, run)
    settings = build_scoring_grid(threshold_grid, smoothings)
    tables = {
        "cohorts": builder.configs(settings, bidder_count),
        "compact": builder.compact_configs(settings, bidder_count),
    }
    setting_columns = "cohort_threshold, days_smoothing"
    rules = union_all(
        table.selectExpr(
            "config_level",
            "date",
            f"concat_ws('_', '{name}', {setting_columns}) AS series",
        )
        for name, table in tables.items()
    )
    daily_counts = aggregate(rules, rules.columns, "count(*) AS rules")
    mean_counts = aggregate(
        daily_counts, ["config_level", "series"], "avg(rules) AS rules"
    )
    columns = [
        f"{name}_{s.cohort_threshold}_{s.days_smoothing}"
        for name in tables
        for s in settings
    ]
    pivoted = pivot(
        mean_counts,
        ["config_level"],
        "series",
        "rules",
        {column: column for column in columns},
    )
    levels = spark.range(
        FIRST_REPORTED_LEVEL, len(DAILY_HIERARCHY), numPartitions=1
    ).toDF("config_level")
    export_name = (
        build_export_name("cohort_counts", bidder_count, *threshold_grid)
        + f"_smooth{'-'.join(map(str, smoothings))}"
    )
    return builder.warehouse.export_csv(
        export_name, levels.join(pivoted, "config_level", "left"), ["config_level"]
    )


def _build_rank_pairs(builder: StageBuilder, settings: Sequence[Scoring]) -> DataFrame:
    return separation.compute_rank_pairs(
        builder.scores(settings).filter(f"config_level >= {FIRST_REPORTED_LEVEL}")
    )


def _build_z_score_curves(
    builder: StageBuilder, settings: Sequence[Scoring]
) -> DataFrame:
    return separation.compute_z_distributions(
        materialize(
            _build_rank_pairs(builder, settings).selectExpr(
                *separation.CURVE_KEY, "z_score"
            )
        )
    )


def _export_wide(
    builder: StageBuilder,
    scoring: Scoring,
    report: DataFrame,
    index: Sequence[str],
    values: dict[str, str],
) -> None:
    bidders = [
        bidder
        for bidder in builder.logs.codebook.roster()
        if bidder not in builder.run.excluded_bidders
    ]

    def export(name: str) -> None:
        pivoted = ranks.pivot_by_bidder(report, index, values[name], bidders)
        builder.warehouse.export_csv(build_export_name(name, scoring), pivoted, index)

    run_concurrently(builder.spark, *(partial(export, name) for name in values))
