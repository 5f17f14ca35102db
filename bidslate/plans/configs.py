"""Jobs that select bidder configs, compact them into rule tables, and track their changes over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import (
    COHORT,
    CONFIG_KEY,
    CONTINENT,
    COUNTRY,
    DEVICE,
    DIMENSIONS,
    DOMAIN,
    MONTH,
    QUARTER,
    WEEK,
)
from bidslate.functions.literals import literal
from bidslate.operators import (
    compaction,
    history,
    masks,
    minimal_rules,
    scoring as scorer,
)
from bidslate.operators.levels import attach_continent, with_wildcards
from bidslate.operators.periodic import PERIOD_LEVEL_KEY
from bidslate.operators.relational import aggregate, join_null_safe, union_all
from bidslate.plans.scores import store_dashboard
from bidslate.plans.study import StageBuilder, get_score_partitions
from bidslate.session import run_concurrently
from bidslate.settings import (
    BIDDER_COUNT,
    SCORING_KEY,
    SMALL_THRESHOLDS,
    SMOOTHINGS,
    Run,
    Scoring,
    Strategy,
    Thresholds,
    validate_choices,
    build_scoring_grid,
)
from bidslate.sources.upserts import UpsertTable
from bidslate.sources.warehouse import Warehouse, materialize

PERIOD_COHORT_KEY = (*PERIOD_LEVEL_KEY, CONTINENT, COUNTRY, DOMAIN, DEVICE)
PUBLISHED_SCHEMA = "days_smoothing bigint, output_name string, config_level bigint, row_count bigint, first_date date, last_date date"
HISTORY_KEY = (*history.CONFIG_SERIES_KEY, "valid_from")
HISTORY_SCHEMA = (
    f"config_level bigint, {', '.join(f'{name} string' for name in DIMENSIONS)}, "
    "valid_from date, valid_to date, bidders array<string>, last_date date"
)


def daily_configs(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Store the top bidders for each scored date and cohort, as a sorted array and a comma-separated string."""
    configs_df = StageBuilder(spark, data_dir, run).configs([scoring], bidder_count)
    return configs_df.selectExpr(*CONFIG_KEY, "bidders", "bidders_text")


def compact_configs(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Store the daily configs as a country-keyed rule table, dropping rules that duplicate their inherited config."""
    rules_df = StageBuilder(spark, data_dir, run).compact_configs(
        [scoring], bidder_count
    )
    return rules_df.selectExpr("config_level", "date", *COHORT, "bidders")


def compact_configs_continent(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Store the daily configs as a compact rule table that includes continent-level rules."""
    builder = StageBuilder(spark, data_dir, run)
    rules_df = with_wildcards(
        compaction.compact_by_continent(builder.configs([scoring], bidder_count))
    )
    partitions = get_score_partitions([scoring], bidder_count=bidder_count)
    return builder.warehouse.store(
        "compact_configs_continent", rules_df, partitions
    ).selectExpr(*CONFIG_KEY, "bidders")


def minimal_rule_table(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    thresholds: Thresholds = SMALL_THRESHOLDS,
    smoothings: Sequence[int] = SMOOTHINGS,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Store the smallest rule table per date that assigns every cohort seen in the run the same bidders as the configs.

    Unlike compaction, this may move a rule to another level and is always lossless. Site rules remain site rules.
    The stored table is validated by repeating the lookup, and the job fails if any assignment has changed.
    """
    scorings = build_scoring_grid([thresholds], smoothings)
    group_cols = [*SCORING_KEY, "bidder_count", "date"]
    builder = StageBuilder(spark, data_dir, run, with_traffic=True)
    builder.prepare()
    configs_df, cohorts_df = run_concurrently(
        spark,
        lambda: builder.configs(scorings, bidder_count),
        lambda: materialize(
            minimal_rules.get_known_cohorts(
                attach_continent(builder.traffic, builder.country_map, "inner")
            )
        ),
    )
    site_constraints_df = materialize(
        minimal_rules.build_site_constraints(configs_df, cohorts_df, group_cols)
    )
    general_constraints_df = materialize(
        minimal_rules.build_general_constraints(
            configs_df, cohorts_df, site_constraints_df, group_cols
        )
    )
    hierarchies = (site_constraints_df, minimal_rules.SITE_LEVELS), (
        general_constraints_df,
        minimal_rules.GENERAL_LEVELS,
    )
    rules_df = union_all(
        minimal_rules.find_minimal_rules(constraints_df, levels, group_cols)
        for constraints_df, levels in hierarchies
    )
    stored_df = builder.warehouse.store(
        "minimal_rules",
        rules_df,
        get_score_partitions(scorings, bidder_count=bidder_count),
    )
    if violation := minimal_rules.find_violated_constraints(
        union_all([site_constraints_df, general_constraints_df]), stored_df, group_cols
    ).first():
        raise RuntimeError(f"the stored rules change an assignment: {violation}")
    return stored_df.selectExpr("days_smoothing", *CONFIG_KEY, "bidders_text")


def publish_daily_configs(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    thresholds: Thresholds = SMALL_THRESHOLDS,
    smoothings: Sequence[int] = SMOOTHINGS,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Run the daily pipeline: store scores, nested scores, configs, compact rules and the dashboard; return row counts.

    Each output is partitioned by the parameters it depends on, so a run overwrites only its own partitions.
    Smoothing windows longer than the run are skipped.
    """
    scorings = build_scoring_grid(
        [thresholds], [days for days in smoothings if days <= run.days]
    )
    if not scorings:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    builder = StageBuilder(spark, data_dir, run, keep={"bidder_scores"})
    outputs = {"bidder_scores": builder.scores(scorings)}
    (outputs["nested_scores"], outputs["compact_configs"]), outputs[
        "dashboard_scores"
    ] = run_concurrently(
        spark,
        lambda: (
            builder.nested_scores(scorings),
            builder.compact_configs(scorings, bidder_count),
        ),
        lambda: store_dashboard(builder, scorings),
    )
    outputs["daily_configs"] = builder.configs(scorings, bidder_count)
    combined_df = union_all(
        output_df.selectExpr(
            "days_smoothing", f"'{name}' AS output_name", "config_level", "date"
        )
        for name, output_df in outputs.items()
    )
    return aggregate(
        combined_df,
        ["days_smoothing", "output_name", "config_level"],
        "count(*) AS row_count",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )


def period_top_cohorts(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Return the highest-traffic cohorts with enough experiment data in each week, month and quarter."""
    cohorts_df = StageBuilder(spark, data_dir, run, with_traffic=True).top_cohorts(
        [WEEK, MONTH, QUARTER]
    )
    return cohorts_df.selectExpr(
        *PERIOD_COHORT_KEY, "session_count", "support", "cohort_rank"
    )


def period_bidder_scores(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Return each periodic config's bidder ranking. No per-bidder minimum applies, so small samples are visible."""
    cohorts_df = StageBuilder(spark, data_dir, run, with_traffic=True).top_cohorts(
        [WEEK, MONTH, QUARTER]
    )
    ranked_df = cohorts_df.selectExpr(
        *PERIOD_COHORT_KEY, "posexplode(ranked) AS (offset, score)"
    )
    return ranked_df.selectExpr(
        *PERIOD_COHORT_KEY,
        "score.bidder",
        "score.session_count",
        "score.rps",
        "offset + 1L AS rn",
    )


def weekly_configs(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    bidder_count: int = BIDDER_COUNT,
    caps: Sequence[int] = WEEK.caps,
) -> DataFrame:
    """Store each week's top bidders globally, per continent, and for the highest-traffic countries and sites."""
    configs_df = StageBuilder(spark, data_dir, run, with_traffic=True).periodic_configs(
        [WEEK.with_caps(caps)], bidder_count
    )
    return configs_df.selectExpr(
        "period_start", "config_level", CONTINENT, COUNTRY, DOMAIN, "bidders"
    )


def month_quarter_configs(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    bidder_count: int = BIDDER_COUNT,
    granularities: Sequence[str] = ("month", "quarter"),
    month_caps: Sequence[int] = MONTH.caps,
    quarter_caps: Sequence[int] = QUARTER.caps,
) -> DataFrame:
    """Store each month's and quarter's top bidders for the highest-traffic cohorts of the six-level hierarchy."""
    cadences = {
        "month": MONTH.with_caps(month_caps),
        "quarter": QUARTER.with_caps(quarter_caps),
    }
    validate_choices("granularity", granularities, cadences)
    builder = StageBuilder(spark, data_dir, run, with_traffic=True)
    configs_df = builder.periodic_configs(
        [cadences[period] for period in dict.fromkeys(granularities)], bidder_count
    )
    return configs_df.selectExpr(*PERIOD_COHORT_KEY, "bidders")


def config_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Return the day-over-day change feed of the compact rule table, with the bidders each change adds and removes."""
    return history.compute_rule_changes(
        StageBuilder(spark, data_dir, run).compact_configs([scoring], bidder_count)
    )


def config_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    bidder_count: int = BIDDER_COUNT,
    first_load_days_ago: int = 3,
) -> DataFrame:
    """Incrementally merge new dates into the config history, an SCD Type 2 table with validity ranges.

    The history persists across run windows. If none exists, an initial load runs as of `first_load_days_ago`.
    """
    configs_df = StageBuilder(spark, data_dir, run).configs([scoring], bidder_count)
    table_name = f"config_history/{Strategy(scoring=scoring, bidder_count=bidder_count).rule_set}"
    table = UpsertTable(
        Warehouse.open(spark, run), table_name, HISTORY_SCHEMA, HISTORY_KEY
    )
    if table.newest_version() is None:
        merge_history(
            table, configs_df, run.window.last_date - timedelta(first_load_days_ago)
        )
    merge_history(table, configs_df, run.window.last_date)
    return table.read().drop("last_date")


def merge_history(table: UpsertTable, configs: DataFrame, end_date: date) -> None:
    """Upsert configs up to and including `end_date`, unless already merged. Only open and new rows are written."""
    version = end_date.toordinal()
    if version > (table.newest_version() or 0):
        open_rows_df = table.read().filter("valid_to IS NULL")
        table.commit(
            version,
            history.extend_history(
                open_rows_df, configs.filter(f"date <= {literal(end_date)}")
            ),
        )


def status_override_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    thresholds: Thresholds = SMALL_THRESHOLDS,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Count the configs changed, added or removed by the dated status overrides, per level and date."""
    builder = StageBuilder(spark, data_dir, run)
    corrected_codebook = builder.logs.codebook
    raw_codebook = corrected_codebook.without_overrides()

    def build_configs(codebook: masks.MaskCodebook, output_col: str) -> DataFrame:
        stats_df = masks.compute_bidder_statistics(
            builder.sessions, codebook, tasks=builder.tasks
        )
        moments_df = scorer.aggregate_hierarchy_moments(
            materialize(builder.eligible(stats_df)), tasks=builder.tasks
        )
        nested_df = scorer.nest_scores(
            scorer.compute_bidder_rps(moments_df, [Scoring(*thresholds)])
        )
        return scorer.select_top_bidders(nested_df, bidder_count).selectExpr(
            *CONFIG_KEY, f"bidders AS {output_col}"
        )

    return aggregate(
        join_null_safe(
            build_configs(corrected_codebook, "corrected"),
            build_configs(raw_codebook, "as_logged"),
            CONFIG_KEY,
            "full",
        ),
        ["config_level", "date"],
        "count_if(corrected = as_logged) AS same_count",
        "count_if(corrected != as_logged) AS changed_count",
        "count_if(as_logged IS NULL) AS only_with_count",
        "count_if(corrected IS NULL) AS only_without_count",
    )
