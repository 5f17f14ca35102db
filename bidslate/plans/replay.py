"""Replay a run's traffic under a set of strategies."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import cached_property, partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import (
    CADENCES,
    CONFIG_KEY,
    DAILY_HIERARCHY,
    DIMENSIONS,
    Hierarchy,
)
from bidslate.functions import bidders
from bidslate.functions.literals import columns_equal
from bidslate.operators import assignment, compaction, pricing
from bidslate.operators.lanes import SITE_BUCKET, bucket_by_site, get_site_bucket_keys
from bidslate.operators.levels import attach_continent
from bidslate.operators.relational import (
    with_sql_columns,
    cross_join_params,
    explode_labels,
    union_all,
)
from bidslate.plans.study import StageBuilder, get_score_partitions
from bidslate.session import run_concurrently
from bidslate.settings import (
    SCORING_KEY,
    SMALL_THRESHOLDS,
    Run,
    Scoring,
    Strategy,
    Thresholds,
    validate_choices,
    build_scoring_grid,
)

POLICY_GROUPS = ("daily", "periodic")
COMPACT_POLICIES = ("compact", "compact_continent")

# Builds the SQL expression that selects a config's bidders, given the cohort's ranked bidders and a bidder count.
ConfigSelector = Callable[[str, int], str]


class StrategyReplay:
    """Assign and price traffic for several strategies with the same bidder count.

    The logs are scanned once and bidders are scored once per scoring setting, regardless of the number of
    strategies. Downstream stages carry policy and lag as columns. The constructor writes traffic, scores and
    periodic configs to the warehouse.

    Args:
        actuals: Thresholds of the unsmoothed scores used to price assignments.
        keep: Optional stages to persist: any `StageBuilder` stage, plus `rules`, `assignments` and `cohort_revenue`.
        recompute: Policy groups (`daily`, `periodic`) whose stages are recomputed even if the run reuses stored output.
        with_sessions: Whether the caller also reads the builder's sessions. If so, they come from the same scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run: Run,
        strategies: Sequence[Strategy],
        *,
        actuals: Sequence[Thresholds] = (SMALL_THRESHOLDS,),
        keep: Collection[str] = (),
        recompute: Collection[str] = (),
        with_sessions: bool = False,
    ):
        if len({strategy.bidder_count for strategy in strategies}) != 1:
            raise ValueError(
                "a replay needs at least one strategy, and the same bidder count in all"
            )
        validate_choices("half to recompute", recompute, POLICY_GROUPS)
        self.strategies = list(
            {strategy.key: strategy for strategy in strategies}.values()
        )
        self._bidder_count = strategies[0].bidder_count
        self._cadences = {s.rule_set: s.cadence for s in strategies if s.is_periodic}
        self._pricings = {
            setting.thresholds.label: setting
            for setting in build_scoring_grid(actuals, [1])
        }
        self._keep = frozenset(keep)
        self._redone = [
            s
            for s in self.strategies
            if ("periodic" if s.is_periodic else "daily") in recompute
        ]

        settings = sorted(
            {s.scoring for s in strategies if not s.is_periodic}
            | set(self._pricings.values())
        )
        self.study = builder = StageBuilder(
            spark,
            data_dir,
            run,
            with_traffic=True,
            anonymous=not with_sessions,
            keep=keep,
        )
        self.warehouse = builder.warehouse
        builder.prepare()
        self._nested, (self.traffic, self._periodic_configs) = run_concurrently(
            spark,
            lambda: (
                builder.nested_scores(settings, "daily" in recompute)
                if settings
                else None
            ),
            lambda: (builder.traffic, self._choose_periodic("periodic" in recompute)),
        )

    @cached_property
    def served_traffic(self) -> DataFrame:
        """Traffic from countries in the country map. Policies apply only to these rows."""
        return attach_continent(self.traffic, self.study.country_map, "inner")

    @cached_property
    def rules(self) -> DataFrame:
        """The configs of every strategy, labelled with their `rule_set`."""
        return self._rules("rules", bidders.top_n_sorted_by_name)

    @cached_property
    def actuals(self) -> DataFrame:
        """The nested scores used to price traffic."""
        return self._scores(self._pricings.values())

    def assignments(self, strategies: Sequence[Strategy] | None = None) -> DataFrame:
        """Return one row per served traffic row and strategy, for the given strategies (all by default)."""
        strategies = strategies or self.strategies
        return self._per_strategy(
            "assignments", self._assign(self.rules, strategies), strategies, [{}]
        )

    def with_actuals(self, assignments: DataFrame) -> DataFrame:
        """Join assignments to their pricing scores, with one row per threshold setting, labelled in `priced_by`.

        The scores do not depend on the strategy, so they are looked up once per traffic row.
        """
        if len(self.strategies) == 1:
            return self._look_up_actuals(assignments)
        return pricing.share_actuals(
            assignments, self._look_up_actuals(self._dealt_traffic), ["priced_by"]
        )

    def ranked_with_actuals(self) -> DataFrame:
        """Return assignments joined to actuals, with `bidders` in rank order.

        A prefix of `bidders` is what a smaller config would assign. This also holds for compacted tables, since a
        ranked rule is pruned only if its full ordering matches the inherited one, or if it has nothing to inherit.
        """
        return self.with_actuals(self.assign_ranked(self._dealt_traffic))

    def assign_ranked(self, df: DataFrame) -> DataFrame:
        """Assign rank-ordered `bidders` per strategy to any DataFrame with date, continent and cohort columns."""
        rules = self._rules("ranked_rules", bidders.first)
        return assignment.assign(
            df, rules, self.strategies, map(self._hierarchy, self.strategies)
        )

    def cohort_revenue(self) -> DataFrame:
        """Return each strategy's revenue for every traffic row that can be priced."""
        assigned = self.assignments()
        if "assignments" in self._keep and len(self.strategies) > 1:
            # Stored assignments lose their site bucketing, and recomputing them is cheaper than reshuffling them.
            assigned = self._assign(self.rules, self.strategies)
        priced = pricing.compute_revenue(self.with_actuals(assigned))
        revenue = priced.selectExpr(
            "strategy",
            "priced_by",
            *pricing.COHORT_REVENUE_COLUMNS,
            *get_site_bucket_keys(priced),
        )
        pricing_partitions = [{"priced_by": label} for label in self._pricings]
        return self._per_strategy(
            "cohort_revenue", revenue, self.strategies, pricing_partitions
        )

    def daily_revenue(self) -> DataFrame:
        return pricing.daily_revenue(
            self.cohort_revenue(), by=["strategy", "priced_by"]
        )

    @cached_property
    def _dealt_traffic(self) -> DataFrame:
        """Served traffic, bucketed by site if it will be replicated per strategy so that it is shuffled only once."""
        return (
            bucket_by_site(self.served_traffic, self.study.tasks)
            if len(self.strategies) > 1
            else self.served_traffic
        )

    def _look_up_actuals(self, df: DataFrame) -> DataFrame:
        conditions = {
            label: columns_equal(asdict(setting))
            for label, setting in self._pricings.items()
        }
        actuals = explode_labels(self.actuals, "priced_by", conditions)
        return pricing.attach_actuals(
            cross_join_params(df, [{"priced_by": label} for label in conditions]),
            actuals,
            ["priced_by"],
        )

    def _choose_periodic(self, recompute: bool) -> DataFrame | None:
        """Build periodic configs in passes of at most one cap set per granularity. Multiple passes share candidates."""
        by_granularity = (
            [
                cadence
                for cadence in self._cadences.values()
                if cadence.granularity == name
            ]
            for name in CADENCES
        )
        cap_sets = [
            list(filter(None, cadences)) for cadences in zip_longest(*by_granularity)
        ]
        candidates = (
            self.study.period_candidates(self._cadences.values(), recompute)
            if len(cap_sets) > 1
            else None
        )
        passes = [
            partial(
                self.study.periodic_configs,
                cap_set,
                self._bidder_count,
                recompute,
                candidates,
            )
            for cap_set in cap_sets
        ]
        return (
            union_all(run_concurrently(self.study.spark, *passes)) if passes else None
        )

    def _scores(self, settings: Iterable[Scoring]) -> DataFrame:
        return self.warehouse.read(
            "nested_scores", self._nested.schema, get_score_partitions(list(settings))
        )

    def _hierarchy(self, strategy: Strategy) -> Hierarchy:
        if strategy.is_periodic:
            return strategy.cadence.hierarchy
        levels = (
            compaction.COUNTRY_KEYED_HIERARCHY
            if strategy.policy == "compact"
            else DAILY_HIERARCHY
        )
        return levels[: strategy.top_level + 1]

    def _assign(self, rules: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
        return assignment.assign(
            self._dealt_traffic, rules, strategies, map(self._hierarchy, strategies)
        )

    def _rules(self, table_name: str, selector: ConfigSelector) -> DataFrame:
        """Build all rule sets, using `selector` to pick each config's bidders from its ranking."""
        policies = dict.fromkeys(
            strategy.policy for strategy in self.strategies if not strategy.is_periodic
        )
        daily_rules = [self._daily_rules(policy, selector) for policy in policies]
        rules = union_all(
            [*daily_rules, self._periodic_rules(selector)]
            if self._cadences
            else daily_rules
        )
        # Each level's lookup re-evaluates the rules, which is cheap unless they require compaction.
        if table_name not in self._keep and policies.keys().isdisjoint(
            COMPACT_POLICIES
        ):
            return rules
        partitions = [
            {"rule_set": label}
            for label in sorted({strategy.rule_set for strategy in self.strategies})
        ]
        recompute_partitions = [
            {"rule_set": strategy.rule_set} for strategy in self._redone
        ]
        return self.warehouse.store(
            table_name,
            rules.hint("rebalance", "rule_set"),
            partitions,
            recompute_partitions,
            "config_level",
        )

    def _daily_rules(self, policy: str, selector: ConfigSelector) -> DataFrame:
        strategies = [
            strategy for strategy in self.strategies if strategy.policy == policy
        ]
        configs = self._scores(strategy.scoring for strategy in strategies).selectExpr(
            *SCORING_KEY,
            *CONFIG_KEY,
            f"{selector('bidder_rps.bidder', self._bidder_count)} AS bidders",
        )
        if policy == "compact":
            configs = compaction.compact_by_country(configs, self.study.country_map)
        elif policy == "compact_continent":
            configs = compaction.compact_by_continent(configs)
        conditions = {
            s.rule_set: f"{columns_equal(asdict(s.scoring))} AND config_level <= {s.top_level}"
            for s in strategies
        }
        return explode_labels(configs, "rule_set", conditions).drop(*SCORING_KEY)

    def _periodic_rules(self, selector: ConfigSelector) -> DataFrame:
        configs = with_sql_columns(
            self._periodic_configs,
            date="period_start",
            bidders=selector("ranked_bidders", self._bidder_count),
            **{
                name: "string(NULL)"
                for name in DIMENSIONS
                if name not in self._periodic_configs.columns
            },
        )
        conditions = {
            rule_set: columns_equal(
                {"granularity": cadence.granularity, "cohort_caps": cadence.label}
            )
            for rule_set, cadence in self._cadences.items()
        }
        return explode_labels(configs, "rule_set", conditions).selectExpr(
            *CONFIG_KEY, "bidders", "rule_set"
        )

    def _per_strategy(
        self,
        table_name: str,
        df: DataFrame,
        strategies: Sequence[Strategy],
        base_partitions: Sequence[Mapping[str, object]],
    ) -> DataFrame:
        if table_name not in self._keep:
            return df

        def get_partitions(selected: Sequence[Strategy]) -> list[dict[str, object]]:
            return [
                {**partition, "strategy": strategy.key}
                for partition in base_partitions
                for strategy in selected
            ]

        return self.warehouse.store(
            table_name,
            df.drop(SITE_BUCKET),
            get_partitions(strategies),
            get_partitions(self._redone),
        )
