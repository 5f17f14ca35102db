"""Assign bidders to traffic under one or more strategies, and compare the assignments."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import DAILY_HIERARCHY, DIMENSIONS, TRAFFIC_KEY, Hierarchy
from bidslate.functions.dates import case_by_granularity, previous_period_start
from bidslate.functions.literals import is_one_of, translate
from bidslate.operators.lanes import get_site_bucket_keys
from bidslate.operators.levels import resolve
from bidslate.operators.relational import (
    with_sql_columns,
    cross_join_params,
    join_null_safe,
)
from bidslate.settings import Strategy

ASSIGNMENT_COLUMNS = (
    "date",
    *DIMENSIONS,
    "date_config",
    "session_count",
    "config_level",
    "bidders",
)


def assign(
    traffic: DataFrame,
    rules: DataFrame,
    strategies: Sequence[Strategy],
    hierarchies: Iterable[Hierarchy] = (DAILY_HIERARCHY,),
) -> DataFrame:
    """Return one row per traffic row and strategy, with the assigned `config_level` and `bidders`.

    `rules` holds the configs of all strategies, keyed by `rule_set`; its `date` is the day, or the start of
    the period, that they were selected from. Each strategy looks up exactly one such date. Rows with no matching
    rule on that date are kept, with nulls.
    """
    strategy_params = [
        {"strategy": s.key, "rule_set": s.rule_set, "policy": s.policy, "lag": s.lag}
        for s in strategies
    ]
    previous_period = case_by_granularity("policy", previous_period_start, "date")
    requests = cross_join_params(traffic, strategy_params).selectExpr(
        "* EXCEPT (policy, lag)",
        f"coalesce({previous_period}, date_sub(date, int(lag))) AS date_config",
    )
    strategy_rules = rules.filter(
        is_one_of("rule_set", sorted({strategy.rule_set for strategy in strategies}))
    )
    dated_rules = strategy_rules.withColumnRenamed("date", "date_config")
    resolved = resolve(
        requests,
        dated_rules,
        hierarchies,
        ["rule_set", "date_config"],
        "bidders",
        into="config",
    )
    return resolved.selectExpr(
        "* EXCEPT (rule_set, config)", "config.config_level", "config.bidders"
    )


def describe(
    df: DataFrame,
    strategies: Sequence[Strategy],
    **columns: Callable[[Strategy], object],
) -> DataFrame:
    """Add one column per function in `columns`, holding its result for the row's `strategy`."""
    lookups = {
        name: {strategy.key: getter(strategy) for strategy in strategies}
        for name, getter in columns.items()
    }
    return with_sql_columns(
        df, **{name: translate("strategy", lookup) for name, lookup in lookups.items()}
    )


def compare_assignments(
    first: DataFrame, second: DataFrame, names: tuple[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join two assignments on date and cohort, with each side's `<name>_level` and `<name>_bidders`.

    `differs` is true if the bidders differ, if only one side has bidders, or if only one side has the row.
    """
    join_keys = [*by, *TRAFFIC_KEY]
    bucket_keys = get_site_bucket_keys(first, second)
    suffixes = {
        "session_count": "sessions",
        "config_level": "level",
        "bidders": "bidders",
    }
    left, right = (
        side.selectExpr(
            *join_keys,
            *bucket_keys,
            *(f"{column} AS {name}_{suffix}" for column, suffix in suffixes.items()),
        )
        for side, name in zip((first, second), names)
    )
    a, b = names
    joined = join_null_safe(left, right, join_keys, "full", bucket_keys).drop(
        *bucket_keys
    )
    return joined.selectExpr(
        f"* EXCEPT ({a}_sessions, {b}_sessions)",
        f"coalesce({a}_sessions, {b}_sessions) AS session_count",
        f"{a}_sessions IS NULL OR {b}_sessions IS NULL OR NOT ({a}_bidders <=> {b}_bidders) AS differs",
    )
