"""Transformations from raw logs to sessions, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from bidslate.functions.dates import utc_midnight
from bidslate.functions.literals import is_one_of
from bidslate.functions.tags import (
    COHORT_TAGS,
    EXPERIMENT_TAGS,
    TRAFFIC_TAGS,
    try_parse_bigint,
)
from bidslate.operators import devices, sessions, skew
from bidslate.operators.auctions import (
    SuffixRules,
    attach_wins,
    merge_win_totals,
    parse_auctions,
    to_single_win_totals,
    win_totals,
    with_host,
)
from bidslate.operators.lanes import BUCKET, IdBucketer
from bidslate.operators.masks import MaskCodebook
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    with_sql_columns_once,
)
from bidslate.operators.sessions import IN_EXPERIMENT, IN_TRAFFIC
from bidslate.session import run_concurrently, estimate_task_count
from bidslate.settings import RunWindow
from bidslate.sources.daily_ids import ID_TAGS, IdFrequencySketches
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import materialize

# Columns that distinguish a session's rows before the device join.
_SESSION_DETAIL_COLUMNS = (
    "fs_clientservermask",
    "country_code",
    "domain",
    "winning_bidder",
)


class WindowedLogs:
    """The three logs restricted to the partitions of `window`, or the full logs if no window is given.

    Results are not filtered to the reporting dates, and only the aggregates of hot ids are materialized. Subclasses
    that process a row in several runs at once set `scope` to the column identifying the run, which is then added to
    every join and grouping key.
    """

    scope: tuple[str, ...] = ()

    def __init__(
        self,
        inputs: InputReader,
        window: RunWindow | None = None,
        counters: IdFrequencySketches | None = None,
    ):
        self.inputs = inputs
        self.window = window
        self.counters = counters

    @property
    def days(self) -> Collection[date] | None:
        """The partition dates to read, or None for all partitions."""
        return self.window and self.window.partitions

    def read(self, name: str) -> DataFrame:
        return self.inputs.log(name, self.window)

    def sample_auctions(self, days: Collection[date] | None) -> DataFrame:
        return self.inputs.sample("auctions", days)

    def parse(self, auctions: DataFrame, tags: Sequence[str]) -> DataFrame:
        return parse_auctions(auctions, tags)

    def set_aside(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    @cached_property
    def codebook(self) -> MaskCodebook:
        return MaskCodebook(
            *map(
                self.inputs.lookup,
                ("bidder_positions", "mask_statuses", "status_overrides"),
            )
        )

    @cached_property
    def suffixes(self) -> SuffixRules:
        return SuffixRules(self.inputs.lookup("public_suffixes"))

    @cached_property
    def device_rules(self) -> DataFrame:
        return self.inputs.lookup("device_rules")

    @cached_property
    def hot_ids(self) -> Sequence[str]:
        """The auction and session ids that are frequent enough in the input to need salting in joins.

        Uses the stored frequency sketches in `counters` where available, and samples the remaining days.
        """
        id_columns, days_to_sample, sketch_hot_ids = (
            list(ID_TAGS.values()),
            self.days,
            [],
        )
        if self.counters and (
            sketch_days := [
                day for day in self.counters.days() if day in days_to_sample
            ]
        ):
            sketch_hot_ids = self.counters.hot_ids(
                sketch_days, skew.get_hot_key_threshold(self.read("auctions"))
            )
            days_to_sample = {*days_to_sample} - {*sketch_days}
        return sorted(
            {
                *sketch_hot_ids,
                *skew.hot_ids(
                    self.parse(self.sample_auctions(days_to_sample), id_columns),
                    id_columns,
                ),
            }
        )

    @cached_property
    def tasks(self) -> int:
        return estimate_task_count(
            self.inputs.spark, self.inputs.size_in_bytes("auctions")
        )

    @cached_property
    def lanes(self) -> IdBucketer:
        return IdBucketer(self.tasks, self.hot_ids)

    def session_devices(self) -> DataFrame:
        return devices.session_devices(
            self.read("page_hits"), self.device_rules, self.scope
        )

    def win_totals(self) -> DataFrame:
        return win_totals(self.read("wins"), self.scope)

    def auctions(
        self, condition: str = "TRUE", tags: Sequence[str] = EXPERIMENT_TAGS
    ) -> DataFrame:
        """Return the parsed auctions that match `condition`, with `domain` and `rtt` added."""
        parsed = self.parse(self.read("auctions"), tags).filter(condition)
        return self.with_domain(
            with_sql_columns(parsed, rtt=try_parse_bigint("floors_rtt"))
        )

    def with_domain(self, df: DataFrame) -> DataFrame:
        return self.suffixes.with_domain(with_host(df))

    def with_device(self, df: DataFrame) -> DataFrame:
        session_devices = skew.disable_broadcast(self.session_devices())
        return devices.attach_device(
            df, session_devices, self.device_rules, self.scope, self.hot_ids
        )

    def with_cohort(self, df: DataFrame) -> DataFrame:
        """Add the remaining cohort columns, the device and round-trip-time categories, to rows from `auctions`."""
        return devices.classify_rtt(
            self.with_device(df), self.inputs.lookup("rtt_bands")
        )

    def with_wins(
        self, auctions: DataFrame, totals: DataFrame, keep_unwon: bool
    ) -> DataFrame:
        """Join auctions to win totals. The join can fan out, so aggregate before the next shuffle."""
        return attach_wins(
            auctions,
            skew.disable_broadcast(totals),
            keep_unwon,
            self.scope,
            self.hot_ids,
        )

    def round_trip_times(self) -> DataFrame:
        """Return the session id, country and `rtt` of every auction."""
        parsed = parse_auctions(self.read("auctions"), COHORT_TAGS)
        return with_sql_columns_once(
            parsed, rtt=try_parse_bigint("floors_rtt")
        ).selectExpr("fs_session_id", "country_code", "rtt")

    def dealt_auctions(self, auctions: DataFrame, bucketer: IdBucketer) -> DataFrame:
        """Bucket auctions by auction id, salting hot ids.

        The salt includes the partition id, which spreads even identical rows and is stable across task retries.
        """
        return bucketer.deal_rows(
            auctions,
            "fs_auction_id",
            "fs_session_id, fs_clientservermask, spark_partition_id()",
        )

    def dealt_wins(self, bucketer: IdBucketer) -> DataFrame:
        wins = self._deal_once(
            to_single_win_totals(self.read("wins"), self.scope),
            self.win_totals(),
            "fs_auction_id",
            bucketer,
        )
        return merge_win_totals(wins, [*self.scope, BUCKET])

    def dealt_devices(self, bucketer: IdBucketer) -> DataFrame:
        hits = self.read("page_hits").select(
            "session_id", *self.scope, "device_class", "os"
        )
        bucketed_hits = self._deal_once(
            hits.filter("session_id IS NOT NULL"),
            self.session_devices(),
            "session_id",
            bucketer,
        )
        return devices.session_devices(
            bucketed_hits, self.device_rules, [*self.scope, BUCKET]
        )

    def pairs(
        self,
        auctions: DataFrame,
        keep_unwon: bool,
        by: Sequence[str] = (),
        won_only: Sequence[str] = (),
    ) -> DataFrame:
        """Join `auctions` to their wins and cohort and pre-aggregate, with `is_unwon` and `by` as extra grouping keys.

        Rows are shuffled by auction and then by session, so all inputs to one session row end up in the same bucket.
        The `won_only` columns are set to null for unwon auctions before the session shuffle.
        """
        bucketer, keys = self.lanes, [*self.scope, BUCKET]
        auctions, *summaries = run_concurrently(
            self.inputs.spark,
            partial(devices.round_rtt, auctions, self.inputs.lookup("rtt_bands")),
            partial(self.dealt_wins, bucketer),
            partial(self.dealt_devices, bucketer),
        )
        totals, session_devices = map(skew.disable_broadcast, summaries)
        joined = attach_wins(
            self.dealt_auctions(auctions, bucketer), totals, keep_unwon, keys
        )
        pre_aggregated = aggregate(
            with_sql_columns(
                joined,
                **{name: f"IF(win_count IS NULL, NULL, {name})" for name in won_only},
            ),
            [
                *keys,
                *by,
                "fs_session_id",
                *_SESSION_DETAIL_COLUMNS,
                "rtt",
                "win_count IS NULL AS is_unwon",
            ],
            "sum(win_count) AS win_count",
            "sum(revenue_units) AS revenue_units",
            "min(ts) AS ts",
        )
        by_session = bucketer.deal_rows(
            pre_aggregated, "fs_session_id", ", ".join(_SESSION_DETAIL_COLUMNS)
        )
        with_device = devices.attach_device(
            by_session, session_devices, self.device_rules, keys
        )
        return devices.classify_rtt(with_device, self.inputs.lookup("rtt_bands"))

    def experiment_sessions(self, keep_unwon: bool = False) -> DataFrame:
        pairs = self.pairs(self.auctions(IN_EXPERIMENT), keep_unwon)
        return sessions.aggregate_sessions(pairs, [*self.scope, BUCKET]).drop(BUCKET)

    def traffic_visits(self) -> DataFrame:
        """Return one row per session and cohort. Auctions are pre-aggregated before the shuffle for the device join."""
        keys = ["fs_session_id", "country_code", "domain", "rtt"]
        pre_aggregated = aggregate(
            self.auctions(IN_TRAFFIC, TRAFFIC_TAGS), keys, "min(ts) AS ts"
        )
        return sessions.traffic_visits(self.with_cohort(pre_aggregated))

    def session_activity(self) -> DataFrame:
        """Compute experiment sessions and traffic together, in a single scan of each log."""
        pairs = self.pairs(
            self._active_auctions(), keep_unwon=True, by=["in_traffic", "in_experiment"]
        )
        return sessions.session_activity(pairs, [*self.scope, BUCKET]).drop(BUCKET)

    def anonymous_activity(self) -> DataFrame:
        """Compute session activity for jobs that only count and sum. Drops ids and times of day, which compress poorly."""
        auctions = with_sql_columns(self._active_auctions(), ts=utc_midnight("date"))
        pairs = self.pairs(
            auctions,
            keep_unwon=True,
            by=["in_traffic"],
            won_only=["fs_clientservermask"],
        )
        return sessions.anonymous_activity(
            pairs, self.lanes.is_spread("fs_session_id"), [*self.scope, BUCKET]
        ).drop(BUCKET)

    def _deal_once(
        self, df: DataFrame, summary: DataFrame, id_column: str, bucketer: IdBucketer
    ) -> DataFrame:
        """Bucket log rows before aggregating them, so that the aggregation and the join share one shuffle.

        Hot ids are replicated to every bucket, so their raw rows are replaced by their pre-aggregated rows from
        `summary`, computed in a separate pass filtered to those ids.
        """
        is_hot = is_one_of(id_column, bucketer.hot)
        hot_summary = self.set_aside(summary.filter(is_hot).select(*df.columns))
        return bucketer.deal_summary(
            df.filter(f"NOT {is_hot}").unionByName(hot_summary), id_column
        )

    def _active_auctions(self) -> DataFrame:
        experiment_only_columns = (
            "fs_auction_id",
            "placement_id",
            "fs_clientservermask",
        )
        return with_sql_columns(
            self.auctions(f"{IN_TRAFFIC} OR {IN_EXPERIMENT}"),
            in_traffic=IN_TRAFFIC,
            in_experiment=IN_EXPERIMENT,
            **{
                name: f"IF({IN_EXPERIMENT}, {name}, NULL)"
                for name in experiment_only_columns
            },
        )
