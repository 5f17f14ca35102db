"""Prune each day's rule table to a size budget while minimizing revenue loss."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.cohorts import CONFIG_KEY, DIMENSIONS
from bidslate.operators import pricing
from bidslate.operators.compaction import COUNTRY_KEYED_HIERARCHY
from bidslate.operators.lanes import get_site_bucket_keys
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    join_null_safe,
    over_clause,
)
from bidslate.operators.skew import disable_broadcast
from bidslate.sources.warehouse import Warehouse, materialize, scratch_folder

_RULE_KEY = ["date", "rule"]
_RANGE_KEY = ["date", "range_id"]
_RULE_PRIORITY_ORDER = ["rule.config_level != 0", "-round(loss_if_dropped, 12)", "rule"]
_LEVELS = range(len(COUNTRY_KEYED_HIERARCHY))


def prune_rules_to_budget(
    rules: DataFrame, traffic: DataFrame, actuals: DataFrame, budget: int
) -> DataFrame:
    """Return at most `budget` rules per date, with each rule's served sessions, revenue and `loss_if_dropped`.

    When a rule is dropped, its traffic falls back to the next matching rule. A rule's value is the revenue this
    would lose on the same day's `traffic`, priced with `actuals`. The global rule is always kept.

    Dropping a rule changes the value of adjacent rules in the hierarchy, so each pass drops only the lower-value half
    of the excess rules. The number of passes is logarithmic in the table size.
    """
    if budget < 1:
        raise ValueError(
            f"the budget must allow at least the global rule, got {budget}"
        )
    spark = rules.sparkSession
    rules = rules.selectExpr(
        *CONFIG_KEY, "bidders", f"struct(config_level, {', '.join(DIMENSIONS)}) AS rule"
    )
    priced = pricing.price_covering_rules(
        traffic, rules, COUNTRY_KEYED_HIERARCHY, actuals
    )
    with scratch_folder(spark) as folder:
        scratch = Warehouse(spark, folder)
        offers = priced.select(
            *get_site_bucket_keys(priced),
            "cohort",
            "config_level",
            "session_count",
            "revenue",
        )
        retained_rules = rules.select(*_RULE_KEY, "bidders")
        for iteration in count():
            chains = _with_fallback_chain(
                scratch.store(
                    f"traffic_{iteration}", _aggregate_by_covering_rules(offers)
                )
            )
            scored_rules = scratch.store(
                f"pass_{iteration}", _values(retained_rules, chains)
            )
            if (
                aggregate(scored_rules, ["date"], "count(*) AS rules")
                .filter(f"rules > {budget}")
                .isEmpty()
            ):
                return materialize(
                    scored_rules.selectExpr("rule.*", "* EXCEPT (rule, fallbacks)")
                )
            remaining_rules = _run_pruning_pass(
                scored_rules, budget, scratch.within(f"cut_{iteration}")
            )
            retained_rules = scratch.store(
                f"kept_{iteration}", remaining_rules.select(*retained_rules.columns)
            )
            exploded = chains.selectExpr(
                "date", "cohort", "session_count", "inline(chain)"
            )
            offers = with_sql_columns(
                exploded.join(
                    disable_broadcast(retained_rules), _RULE_KEY, "left_semi"
                ),
                config_level="rule.config_level",
            )


def _aggregate_by_covering_rules(offers: DataFrame) -> DataFrame:
    """Aggregate traffic by its set of matching rules, with revenue per level. The result shrinks as rules are pruned."""
    revenue_exprs = (
        f"max(coalesce(revenue, 0D)) FILTER (WHERE config_level = {n}) AS revenue_{n}"
        for n in _LEVELS
    )
    cohorts = aggregate(
        offers,
        [*get_site_bucket_keys(offers), "cohort"],
        "max(session_count) AS session_count",
        *revenue_exprs,
    )

    def null_if_unused(name: str) -> str:
        revenue_columns = (
            f"revenue_{n}" for n in _LEVELS if name in COUNTRY_KEYED_HIERARCHY[n]
        )
        return f"IF(coalesce({', '.join(revenue_columns)}) IS NULL, NULL, cohort.{name}) AS {name}"

    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in ("session_count", *(f"revenue_{n}" for n in _LEVELS))
    )
    return aggregate(
        cohorts, ["cohort.date AS date", *map(null_if_unused, DIMENSIONS)], *sum_exprs
    )


def _with_fallback_chain(grouped_traffic: DataFrame) -> DataFrame:
    """Add `chain`: an array of each matching `rule` and its `revenue`, most specific first."""

    def chain_entry_sql(level: int) -> str:
        level_dimensions = COUNTRY_KEYED_HIERARCHY[level]
        fields = ", ".join(
            name if name in level_dimensions else f"string(NULL) AS {name}"
            for name in DIMENSIONS
        )
        return f"struct(struct({level}L AS config_level, {fields}) AS rule, revenue_{level} AS revenue)"

    chain = f"filter(array({', '.join(map(chain_entry_sql, reversed(_LEVELS)))}), offer -> offer.revenue IS NOT NULL)"
    return with_sql_columns(
        grouped_traffic, cohort=f"struct(date, {', '.join(DIMENSIONS)})", chain=chain
    )


def _values(rules: DataFrame, chains: DataFrame) -> DataFrame:
    """Compute each rule's served sessions, revenue, `fallbacks` and `loss_if_dropped`, assuming only `rules` exist."""
    best_matches = with_sql_columns(
        chains,
        rule="chain[0].rule",
        revenue="chain[0].revenue",
        fallback="coalesce(get(chain, 1).revenue, 0D)",
        fallbacks="slice(chain.rule, 2, size(chain))",
    )
    rule_totals = aggregate(
        best_matches,
        _RULE_KEY,
        "sum(session_count) AS served_sessions",
        "sum(revenue) AS revenue",
        "sum(revenue - fallback) AS loss_if_dropped",
        "array_distinct(flatten(collect_set(fallbacks))) AS fallbacks",
    )
    return rules.join(disable_broadcast(rule_totals), _RULE_KEY, "left").fillna(0)


def _run_pruning_pass(
    scored_rules: DataFrame, budget: int, scratch: Warehouse
) -> DataFrame:
    """Drop up to half of the excess rules, keeping any that is a fallback for another over-budget rule.

    Such a fallback is protected because it appears to have no value while more specific rules shadow it. Ranking is
    range-partitioned so that no task has to hold a whole date. The partitions are materialized because Spark samples
    their boundaries, which can differ between evaluations.
    """
    repartitioned = scored_rules.repartitionByRange(
        "date", *map(F.expr, _RULE_PRIORITY_ORDER)
    )
    ranged = scratch.store(
        "ranged", with_sql_columns(repartitioned, range_id="spark_partition_id()")
    )
    ranked = _with_running_counts(ranged, "TRUE", so_far="place", total="rule_count")
    protected_rules = ranked.filter(f"place > {budget}").selectExpr(
        "date", "explode(fallbacks) AS rule", "TRUE AS is_spared"
    )
    flagged = with_sql_columns(
        ranked.drop("fallbacks").join(
            disable_broadcast(protected_rules.distinct()), _RULE_KEY, "left"
        ),
        can_go=f"place > {budget} AND is_spared IS NULL",
    )
    with_drop_counts = _with_running_counts(
        scratch.store("marked", flagged),
        "can_go",
        so_far="queue_place",
        total="queue_size",
    )
    with_drop_order = with_sql_columns(
        with_drop_counts,
        turn="queue_size - queue_place + 1",
        excess=f"rule_count - {budget}",
    )
    return with_drop_order.filter("NOT can_go OR turn > ceil(excess / 2)")


def _with_running_counts(
    ranged: DataFrame, condition: str, so_far: str, total: str
) -> DataFrame:
    """Add per-date running and total counts of rules matching `condition`. Only subtotals are combined across ranges."""
    offsets = aggregate(ranged, _RANGE_KEY, f"count_if({condition}) AS own").selectExpr(
        *_RANGE_KEY,
        f"sum(own) {over_clause(['date'], 'range_id')} - own AS {so_far}",
        f"sum(own) {over_clause(['date'])} AS {total}",
    )
    count_in_range = f"count_if({condition}) {over_clause(_RANGE_KEY, ', '.join(_RULE_PRIORITY_ORDER), 'ROWS UNBOUNDED PRECEDING')}"
    return with_sql_columns(
        join_null_safe(ranged, F.broadcast(offsets), _RANGE_KEY),
        **{so_far: f"{so_far} + {count_in_range}"},
    )
