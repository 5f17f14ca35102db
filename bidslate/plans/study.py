"""Pipeline stages from raw logs to configs for one run window, each computed at most once."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from bidslate.cohorts import (
    COHORT,
    COUNTRY,
    DAILY_HIERARCHY,
    NO_COHORT_LIMIT,
    Cadence,
    Hierarchy,
)
from bidslate.functions.literals import literal, translate
from bidslate.operators import compaction, masks, periodic, scoring, sessions
from bidslate.operators.levels import SITE, attach_continent, with_wildcards
from bidslate.operators.relational import with_sql_columns
from bidslate.operators.sessions import filter_to_window
from bidslate.plans.logs import WindowedLogs
from bidslate.session import estimate_task_count
from bidslate.settings import Run, Scoring
from bidslate.sources.daily_ids import IdFrequencySketches
from bidslate.sources.inputs import InputReader
from bidslate.sources.schemas import LOG_SCHEMAS, LOOKUP_SCHEMAS, STATISTICS_SCHEMAS
from bidslate.sources.warehouse import Partition, Warehouse

DataFrameBuilder = Callable[[], DataFrame]
Partitions = Sequence[Partition] | None


def get_score_partitions(
    settings: Sequence[Scoring], **extra_keys: object
) -> list[Partition]:
    """Return one partition spec per scoring setting, for the tables derived from its scores."""
    return [{**asdict(setting), **extra_keys} for setting in settings]


class StageBuilder:
    """Builds pipeline stages on demand and materializes them in the run's warehouse directory.

    Won sessions, traffic and the tables with one row per cohort are always materialized. The other stages are large
    and usually read once: `experiment_sessions_with_unwon`, `bidder_stats` and `bidder_scores` are materialized only
    if listed in `keep`, by jobs that publish or reread them. If `bidder_stats` is not materialized, the subset used
    for scoring is written as `eligible_stats`. Set `with_traffic` when both sessions and traffic are needed, to
    compute them from a single scan of the logs. Also set `anonymous` when sessions are used only for scoring, so
    that the scan can drop session IDs and timestamps.

    Each stage records a fingerprint of its input files, and is reused only while the fingerprint matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run: Run,
        *,
        with_traffic: bool = False,
        anonymous: bool = False,
        keep: Collection[str] = (),
    ):
        self.spark = spark
        self.run = run
        self.window = run.window
        root_warehouse = Warehouse.open(spark, run)
        self.logs = WindowedLogs(
            InputReader(spark, data_dir),
            run.window,
            IdFrequencySketches(root_warehouse),
        )
        self.warehouse = root_warehouse.within(run.folder)
        if run.warehouse:
            fingerprint = self.logs.inputs.fingerprint(
                [*LOG_SCHEMAS, *LOOKUP_SCHEMAS], *filter(None, [run.statistics])
            )
            self.warehouse = self.warehouse.stamped(lambda _: fingerprint)
        is_reusable = self.warehouse.is_reusable
        needs_both = (
            with_traffic
            and not is_reusable("experiment_sessions")
            and not is_reusable("traffic_stats")
        )
        self._shares_scan = not run.score_unwon and (
            needs_both or is_reusable("session_activity")
        )
        can_drop_ids = (
            anonymous and not run.score_unwon and not is_reusable("session_activity")
        )
        self._is_anonymous = can_drop_ids and (
            needs_both or is_reusable("anonymous_activity")
        )
        self._keep = (
            {*keep, "experiment_sessions_with_unwon"} if run.score_unwon else set(keep)
        )
        self._stages: dict[str, DataFrame] = {}
        self._given_sessions: DataFrame | None = None

    @cached_property
    def country_map(self) -> DataFrame:
        return self.logs.inputs.lookup("country_map")

    @cached_property
    def tasks(self) -> int:
        """The task count for steps that explode rows by bidder, level or strategy."""
        if self.run.statistics:
            return estimate_task_count(
                self.spark,
                Warehouse(self.spark, self.run.statistics).size_in_bytes(
                    "bidder_stats"
                ),
            )
        return self.logs.tasks

    @cached_property
    def sessions(self) -> DataFrame:
        """Experiment sessions, one row per winning bidder. Auctions without a winner are excluded."""
        if self._shares_scan:
            won_df = filter_to_window(
                sessions.get_won_sessions(self._activity), self.window
            )
            return self._optional("experiment_sessions", lambda: won_df)
        return self._stored(
            "experiment_sessions",
            lambda: filter_to_window(self.logs.experiment_sessions(), self.window),
        )

    @cached_property
    def sessions_with_unwon(self) -> DataFrame:
        def build() -> DataFrame:
            if self._shares_scan and "unwon_ts" in self._activity.columns:
                return filter_to_window(
                    sessions.get_all_sessions(self._activity), self.window
                )
            return filter_to_window(
                self.logs.experiment_sessions(keep_unwon=True), self.window
            )

        return self._optional("experiment_sessions_with_unwon", build)

    @property
    def scored_sessions(self) -> DataFrame:
        if self._given_sessions is not None:
            return self._given_sessions
        if self._is_anonymous:
            return filter_to_window(
                sessions.get_anonymous_sessions(self._anonymous_activity), self.window
            )
        return self.sessions_with_unwon if self.run.score_unwon else self.sessions

    def use_sessions(self, sessions_df: DataFrame) -> None:
        """Set `scored_sessions` from sessions the caller has already computed, to avoid rescanning the logs."""
        self._given_sessions = filter_to_window(sessions_df, self.window)

    def session_totals(self) -> DataFrame:
        """Return one row per experiment session, won or not, with the distinct client and server bidders it called."""
        totals_df = sessions.session_totals(self.sessions_with_unwon)
        called_df = masks.with_called_bidders(
            totals_df, self.logs.codebook, self.window
        )
        return with_sql_columns(
            called_df,
            **{
                side: f"array_distinct({side})"
                for side in ("client_bidders", "server_bidders")
            },
        )

    @cached_property
    def traffic(self) -> DataFrame:
        if self.run.statistics:
            return self._given("traffic_stats")
        return self._stored(
            "traffic_stats",
            lambda: sessions.count_daily_traffic(
                filter_to_window(self._visits(), self.window)
            ),
        )

    @cached_property
    def bidder_stats(self) -> DataFrame:
        if self.run.statistics:
            return masks.with_revenue(self._given("bidder_stats"))

        def build() -> DataFrame:
            return masks.compute_bidder_statistics(
                self.scored_sessions, self.logs.codebook, tasks=self.tasks
            )

        return self._optional("bidder_stats", build)

    @cached_property
    def eligible_stats(self) -> DataFrame:
        if self.run.statistics or self._is_kept("bidder_stats", None):
            return self.eligible(self.bidder_stats)
        return self._stored("eligible_stats", lambda: self.eligible(self.bidder_stats))

    def prepare(self) -> list[DataFrame]:
        """Build the upstream stages shared by scores, traffic and periodic configs, so those can run concurrently."""
        return (
            [self.eligible_stats]
            if self.run.statistics
            else [self.scored_sessions, self.eligible_stats]
        )

    def eligible(self, stats_df: DataFrame) -> DataFrame:
        """Filter bidder statistics to the rows eligible for scoring, and add the continent."""
        eligible_df = scoring.filter_eligible_bidders(
            stats_df, self.run.excluded_bidders
        )
        return attach_continent(
            eligible_df.drop("status", "wins", "revenue", "revenue_sq"),
            self.country_map,
        )

    def moments(self, hierarchy: Hierarchy = DAILY_HIERARCHY) -> DataFrame:
        num_tasks = self.tasks * math.ceil(len(hierarchy) / len(DAILY_HIERARCHY))
        return scoring.aggregate_hierarchy_moments(
            self.eligible_stats, hierarchy, num_tasks
        )

    def scores(self, settings: Sequence[Scoring], recompute: bool = False) -> DataFrame:
        def build() -> DataFrame:
            return with_sql_columns(
                scoring.score_bidders(self._rated(settings)),
                processing_date=literal(self.window.last_date),
            )

        return self._optional(
            "bidder_scores", build, get_score_partitions(settings), recompute
        )

    def level_scores(self, setting: Scoring, level: int) -> DataFrame:
        """Return the scores for a single hierarchy level, without computing the others."""
        moments_df = scoring.aggregate_hierarchy_moments(
            self._eligible_by(DAILY_HIERARCHY[level]), [DAILY_HIERARCHY[level]]
        )
        return scoring.score_bidders(
            self._rated(
                [setting], with_sql_columns(moments_df, config_level=literal(level))
            )
        )

    def nested_scores(
        self, settings: Sequence[Scoring], recompute: bool = False
    ) -> DataFrame:
        partitions = get_score_partitions(settings)
        return self._stored(
            "nested_scores",
            lambda: self._nest(settings, recompute),
            partitions,
            recompute,
            "config_level",
        )

    def configs(self, settings: Sequence[Scoring], bidder_count: int) -> DataFrame:
        def build() -> DataFrame:
            has_nested_scores = (
                f"nested_scores {get_score_partitions(settings)}" in self._stages
            )
            nested_df = (
                self.nested_scores(settings)
                if has_nested_scores
                else self._nest(settings)
            )
            return scoring.with_bidders_text(
                scoring.select_top_bidders(nested_df, bidder_count)
            )

        return self._stored(
            "daily_configs",
            build,
            get_score_partitions(settings, bidder_count=bidder_count),
        )

    def compact_configs(
        self, settings: Sequence[Scoring], bidder_count: int
    ) -> DataFrame:
        def build() -> DataFrame:
            rules_df = compaction.compact_by_country(
                self.configs(settings, bidder_count), self.country_map
            )
            return with_wildcards(rules_df.drop("geo_continent"))

        return self._stored(
            "compact_configs",
            build,
            get_score_partitions(settings, bidder_count=bidder_count),
        )

    def top_cohorts(self, cadences: Sequence[Cadence]) -> DataFrame:
        traffic_df = attach_continent(self.traffic, self.country_map)
        return periodic.top_cohorts(
            self.eligible_stats, traffic_df, cadences, tasks=self.tasks
        )

    def period_candidates(
        self, cadences: Collection[Cadence], recompute: bool = False
    ) -> DataFrame:
        """Materialize the uncapped candidate cohorts, so they can be reused to evaluate several sets of caps."""
        uncapped = {
            cadence.granularity: cadence.with_caps(
                [NO_COHORT_LIMIT] * len(cadence.caps)
            )
            for cadence in cadences
        }

        def build() -> DataFrame:
            return self.top_cohorts(list(uncapped.values())).drop("cohort_rank")

        return self._stored(
            "period_candidates",
            build,
            [{"granularity": name} for name in uncapped],
            recompute,
        )

    def periodic_configs(
        self,
        cadences: Sequence[Cadence],
        bidder_count: int,
        recompute: bool = False,
        candidates_df: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize configs for the top cohorts by traffic, from `candidates_df` (see `period_candidates`) if given."""
        cap_labels = {cadence.granularity: cadence.label for cadence in cadences}

        def build() -> DataFrame:
            top_df = (
                self.top_cohorts(cadences)
                if candidates_df is None
                else periodic.select_top_cohorts(candidates_df, cadences)
            )
            configs_df = periodic.periodic_configs(top_df, bidder_count)
            return with_sql_columns(
                configs_df, cohort_caps=translate("granularity", cap_labels)
            )

        partitions = [
            {
                "granularity": granularity,
                "cohort_caps": label,
                "bidder_count": bidder_count,
            }
            for granularity, label in cap_labels.items()
        ]
        return self._stored("periodic_configs", build, partitions, recompute)

    @cached_property
    def _activity(self) -> DataFrame:
        return self._stored("session_activity", self.logs.session_activity)

    @cached_property
    def _anonymous_activity(self) -> DataFrame:
        return self._stored("anonymous_activity", self.logs.anonymous_activity)

    def _visits(self) -> DataFrame:
        if self._is_anonymous:
            return sessions.get_anonymous_visits(self._anonymous_activity)
        if self._shares_scan:
            return sessions.traffic_visits(self._activity, seen_at="traffic_ts")
        return self.logs.traffic_visits()

    def _given(self, name: str) -> DataFrame:
        stats_warehouse = Warehouse(self.spark, self.run.statistics)
        if not stats_warehouse.exists(name):
            raise FileNotFoundError(stats_warehouse.path(name))
        return filter_to_window(
            stats_warehouse.read(name, STATISTICS_SCHEMAS[name]), self.window
        )

    def _eligible_by(self, dimensions: Collection[str]) -> DataFrame:
        """Return `eligible_stats`. Unless statistics are materialized, roll up unused dimensions before decoding masks."""
        if self.run.statistics or any(
            self._is_kept(name, None) for name in ("bidder_stats", "eligible_stats")
        ):
            return self.eligible_stats
        unused = dict.fromkeys(set(COHORT) - {COUNTRY, *dimensions}, "string(NULL)")
        return self.eligible(
            masks.compute_bidder_statistics(
                with_sql_columns(self.scored_sessions, **unused), self.logs.codebook
            )
        )

    def _rated(
        self, settings: Sequence[Scoring], moments_df: DataFrame | None = None
    ) -> DataFrame:
        if moments_df is None:
            moments_df = self.moments()
        first_date = (
            self._first_date()
            if any(setting.days_smoothing > 1 for setting in settings)
            else None
        )
        return scoring.compute_bidder_rps(moments_df, settings, first_date)

    def _nest(self, settings: Sequence[Scoring], recompute: bool = False) -> DataFrame:
        if self._is_kept("bidder_scores", get_score_partitions(settings)):
            return scoring.nest_scores(
                self.scores(settings, recompute).repartition(self.tasks, *SITE)
            )
        return scoring.nest_scores(self._rated(settings))

    def _first_date(self) -> Column:
        """Return the earliest date in the bidder statistics, which include every session with a non-empty mask."""
        df = (
            self.bidder_stats
            if self.run.statistics
            else self.scored_sessions.filter("fs_clientservermask != ''")
        )
        return df.selectExpr("min(date)").scalar()

    def _stored(
        self,
        name: str,
        build: DataFrameBuilder,
        partitions: Partitions = None,
        recompute: bool = False,
        split_by: str | None = None,
    ) -> DataFrame:
        cache_key = f"{name} {partitions}"
        if cache_key not in self._stages:
            if partitions is None and self.warehouse.is_reusable(name):
                self._stages[cache_key] = self.warehouse.read_finished(name)
            else:
                partitions_to_recompute = partitions if recompute else ()
                self._stages[cache_key] = self.warehouse.store(
                    name, build(), partitions, partitions_to_recompute, split_by
                )
        return self._stages[cache_key]

    def _optional(
        self,
        name: str,
        build: DataFrameBuilder,
        partitions: Partitions = None,
        recompute: bool = False,
    ) -> DataFrame:
        return (
            self._stored(name, build, partitions, recompute)
            if self._is_kept(name, partitions)
            else build()
        )

    def _is_kept(self, name: str, partitions: Partitions) -> bool:
        """Return whether this job materializes an optional stage or can reuse it from an earlier job."""
        return name in self._keep or all(
            self.warehouse.is_reusable(name, partition)
            for partition in partitions or [None]
        )
