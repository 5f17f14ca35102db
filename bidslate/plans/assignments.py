"""Jobs that assign bidders to each day's traffic under a policy, and that compare those assignments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from bidslate.cohorts import COHORT, TRAFFIC_KEY
from bidslate.functions.bidders import sorted_difference
from bidslate.functions.literals import literal
from bidslate.operators.assignment import (
    ASSIGNMENT_COLUMNS,
    assign,
    compare_assignments,
    describe,
)
from bidslate.operators.compaction import COUNTRY_KEYED_HIERARCHY, parse_served_rules
from bidslate.operators.levels import attach_continent
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    cross_join_params,
    over_clause,
    union_all,
)
from bidslate.plans.replay import StrategyReplay
from bidslate.plans.study import StageBuilder
from bidslate.settings import (
    BIDDER_COUNT,
    MEDIUM_THRESHOLDS,
    PRODUCTION_THRESHOLDS,
    SMALL_THRESHOLDS,
    SMOOTHINGS,
    Run,
    Scoring,
    Strategy,
    Thresholds,
    build_export_name,
    build_scoring_grid,
)
from bidslate.sources.schemas import RULE_FILE_SCHEMA
from bidslate.sources.warehouse import materialize

# Maps each compact policy to the geographic level that its rule table is keyed on.
COMPACT_FORMS = {"compact": "country", "compact_continent": "continent"}


def assign_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    lag: int = 1,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Assign and persist bidders for each day's traffic, using the most specific config from `lag` days earlier."""
    return _assign(spark, data_dir, run, Strategy("daily", scoring, lag, bidder_count))


def assign_coarse(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    lag: int = 1,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Assign and persist bidders using the continent config from `lag` days earlier, falling back to the global one."""
    return _assign(spark, data_dir, run, Strategy("coarse", scoring, lag, bidder_count))


def assign_compact(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    lag: int = 1,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Assign and persist bidders for each day's traffic, using the country-keyed rules from `lag` days earlier."""
    return _assign(
        spark, data_dir, run, Strategy("compact", scoring, lag, bidder_count)
    )


def assign_compact_continent(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    scoring: Scoring = Scoring(),
    lag: int = 1,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Assign and persist bidders for each day's traffic, using the continent-keyed rules from `lag` days earlier."""
    return _assign(
        spark, data_dir, run, Strategy("compact_continent", scoring, lag, bidder_count)
    )


def assign_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Assign and persist bidders using the previous week's site, country, continent or global config."""
    return _assign(spark, data_dir, run, Strategy("week", bidder_count=bidder_count))


def assign_month_quarter(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Assign and persist bidders for each day's traffic, using both the previous month's and quarter's configs."""
    strategies = [
        Strategy(policy, bidder_count=bidder_count) for policy in ("month", "quarter")
    ]
    assigned = StrategyReplay(
        spark, data_dir, run, strategies, actuals=(), keep={"assignments"}
    ).assignments()
    return describe(assigned, strategies, granularity=lambda s: s.policy).selectExpr(
        "granularity", *ASSIGNMENT_COLUMNS
    )


def assign_from_rule_file(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    rule_file: str | None = None,
    scoring: Scoring = Scoring(),
    lag: int = 1,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Assign bidders to each day's traffic using a rule file in the CSV format that ad servers load.

    Pass `rule_file` to test an edited or externally generated file. Otherwise the run's own compact rules are
    exported and read back, which verifies that the CSV round trip is lossless.
    """
    stages = StageBuilder(spark, data_dir, run, with_traffic=rule_file is None)
    key_columns = ["date", "config_level", *COHORT]
    if rule_file is None:
        rules = stages.compact_configs([scoring], bidder_count).selectExpr(
            *key_columns, "bidders_text"
        )
        served = stages.warehouse.export_csv(
            build_export_name("serving_rules", bidder_count, scoring),
            rules,
            key_columns,
        )
    else:
        served = spark.read.csv(
            rule_file,
            RULE_FILE_SCHEMA,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        if invalid_rule := _find_first_invalid_rule(served):
            raise ValueError(
                f"{rule_file} has a repeated or incomplete rule: {invalid_rule}"
            )
    strategy = Strategy("compact", scoring, lag, bidder_count)
    parsed_rules = with_sql_columns(
        parse_served_rules(served), rule_set=literal(strategy.rule_set)
    )
    traffic = attach_continent(stages.traffic, stages.country_map, "inner")
    return assign(
        traffic, parsed_rules, [strategy], [COUNTRY_KEYED_HIERARCHY]
    ).selectExpr(*ASSIGNMENT_COLUMNS)


def verify_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    threshold_grid: Sequence[Thresholds] = (
        SMALL_THRESHOLDS,
        MEDIUM_THRESHOLDS,
        PRODUCTION_THRESHOLDS,
    ),
    smoothings: Sequence[int] = SMOOTHINGS,
    bidder_count: int = 5,
) -> DataFrame:
    """Count and persist the traffic rows whose bidders differ between a compact rule table and the full configs.

    Without smoothing there are no differences. With it, a cohort can be scored on a day when its parent is not, and
    compaction drops such configs.
    """
    settings = build_scoring_grid(threshold_grid, smoothings)
    full_strategies = [
        Strategy("daily", setting, 0, bidder_count) for setting in settings
    ]
    compact_strategies = [
        Strategy(policy, setting, 0, bidder_count)
        for setting in settings
        for policy in COMPACT_FORMS
    ]
    replay = StrategyReplay(
        spark, data_dir, run, full_strategies + compact_strategies, actuals=()
    )

    setting_getters = {
        "cohort_threshold": lambda s: s.scoring.cohort_threshold,
        "bidder_threshold": lambda s: s.scoring.bidder_threshold,
        "days_smoothing": lambda s: s.scoring.days_smoothing,
    }
    case_getters = {**setting_getters, "form": lambda s: COMPACT_FORMS[s.policy]}
    forms = [{"form": form} for form in COMPACT_FORMS.values()]
    compared = compare_assignments(
        cross_join_params(
            describe(
                replay.assignments(full_strategies), full_strategies, **setting_getters
            ),
            forms,
        ),
        describe(
            replay.assignments(compact_strategies), compact_strategies, **case_getters
        ),
        ("full", "compact"),
        by=list(case_getters),
    )
    # Matching rows are only counted, so null out their bidder lists before materializing.
    bidder_list_exprs = {
        name: f"IF(differs, {name}, NULL)"
        for name in ("full_bidders", "compact_bidders")
    }
    compared = materialize(with_sql_columns(compared, **bidder_list_exprs))
    replay.warehouse.replace(
        "compaction_differences", compared.filter("differs").drop("differs")
    )

    cases = [
        {name: getter(strategy) for name, getter in case_getters.items()}
        for strategy in compact_strategies
    ]
    counts = aggregate(
        union_all(
            [compared, cross_join_params(spark.range(1, numPartitions=1), cases)]
        ),
        case_getters,
        "count(differs) AS compared_rows",
        "count_if(differs) AS differing_rows",
        "coalesce(sum(session_count) FILTER (WHERE differs), 0) AS differing_sessions",
    )
    return counts.drop("bidder_threshold")


def assignment_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Return the traffic whose bidders would change when switching from the weekly policy to the daily one."""
    weekly = Strategy("week", bidder_count=strategy.bidder_count)
    replay = StrategyReplay(spark, data_dir, run, [strategy, weekly], actuals=())
    compared = compare_assignments(
        replay.assignments([strategy]),
        replay.assignments([weekly]),
        ("daily", "weekly"),
    )
    return compared.filter("differs").selectExpr(
        *TRAFFIC_KEY,
        "session_count",
        "daily_level",
        "weekly_level",
        f"{sorted_difference('daily_bidders', 'weekly_bidders')} AS only_daily",
        f"{sorted_difference('weekly_bidders', 'daily_bidders')} AS only_weekly",
    )


def fallback_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Compute the share of each day's traffic that is served at each level, matches no config, or is unmapped."""
    replay = StrategyReplay(spark, data_dir, run, [strategy], actuals=())
    mapped_countries = replay.study.country_map.selectExpr(
        "geo_country AS country_code"
    )
    unmapped_traffic = replay.traffic.join(
        mapped_countries, "country_code", "left_anti"
    )
    outcomes = union_all(
        [
            replay.assignments().selectExpr(
                "date",
                "session_count",
                "coalesce(concat('level_', config_level), 'no_config') AS outcome",
            ),
            unmapped_traffic.selectExpr(
                "date", "session_count", "'unmapped' AS outcome"
            ),
        ]
    )
    totals = aggregate(
        outcomes,
        ["date", "outcome"],
        "count(*) AS cohort_count",
        "sum(session_count) AS session_count",
    )
    return with_sql_columns(
        totals,
        session_share=f"session_count / sum(session_count) {over_clause(['date'])}",
    )


def _assign(
    spark: SparkSession, data_dir: str, run: Run, strategy: Strategy
) -> DataFrame:
    replay = StrategyReplay(
        spark, data_dir, run, [strategy], actuals=(), keep={"assignments"}
    )
    return replay.assignments().selectExpr(*ASSIGNMENT_COLUMNS)


def _find_first_invalid_rule(served: DataFrame) -> Row | None:
    """Return the first rule that lacks a date, a valid level or bidders, or has a duplicate traffic key, if any."""
    num_levels = len(COUNTRY_KEYED_HIERARCHY)
    null_checks = [
        f"{column} IS NULL" for column in ("date", "config_level", "bidders_text")
    ]
    incomplete = served.filter(
        " OR ".join([*null_checks, f"config_level NOT BETWEEN 0 AND {num_levels - 1}"])
    )
    duplicates = aggregate(
        parse_served_rules(served), TRAFFIC_KEY, "count(*) AS rules"
    ).filter("rules > 1")
    return incomplete.first() or duplicates.first()
