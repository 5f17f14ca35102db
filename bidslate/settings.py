"""Run parameters: which days to process, how to score, and how to turn scores into a policy."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable
from dataclasses import dataclass, fields
from datetime import date, timedelta
from typing import NamedTuple

from bidslate.cohorts import CADENCES, DAILY_HIERARCHY, Cadence

BIDDER_COUNT = 10
SMOOTHINGS = (1, 7)
LAGS = (0, 1, 2, 7)

# Bidders excluded from ranking and selection, regardless of revenue.
EXCLUDED_BIDDERS = ("quorvane", "preHouseDeal", "marnoq", "ombrask", "thrennix")

DAILY_POLICIES = ("daily", "compact", "compact_continent", "coarse")
PERIODIC_POLICIES = tuple(CADENCES)


def validate_choices(
    option_name: str, values: Iterable[str], choices: Collection[str]
) -> None:
    for value in values:
        if value not in choices:
            raise ValueError(
                f"unknown {option_name} {value!r}; choose from {', '.join(choices)}"
            )


@dataclass(frozen=True)
class RunWindow:
    """A run's reporting date range and the log partitions it reads.

    One partition past the last date is always read, since rows can arrive a day late. `lead_days` adds lookback
    partitions before the first date, so that a session that started earlier is not counted as a new one.
    """

    first_date: date
    last_date: date
    lead_days: int = 0

    def __post_init__(self) -> None:
        if self.first_date > self.last_date or self.lead_days < 0:
            raise ValueError(
                f"a window needs at least one day and no negative lead: {self}"
            )

    @classmethod
    def before(cls, processing_date: date, days: int, lead_days: int = 0) -> RunWindow:
        """Return a window of `days` days ending the day before `processing_date`."""
        return cls(
            processing_date - timedelta(days), processing_date - timedelta(1), lead_days
        )

    @property
    def days(self) -> int:
        return (self.last_date - self.first_date).days + 1

    @property
    def first_partition(self) -> date:
        return self.first_date - timedelta(self.lead_days)

    @property
    def last_partition(self) -> date:
        return self.last_date + timedelta(1)

    @property
    def dates(self) -> list[date]:
        return [self.first_date + timedelta(offset) for offset in range(self.days)]

    @property
    def partitions(self) -> list[date]:
        return RunWindow(self.first_partition, self.last_partition).dates

    def chunks(self, chunk_days: int) -> list[RunWindow]:
        """Split this window into consecutive chunks, newest first. The oldest may be shorter than `chunk_days`."""
        end_dates = [
            self.last_date - timedelta(offset)
            for offset in range(0, self.days, chunk_days)
        ]
        return [
            RunWindow(max(self.first_date, end - timedelta(chunk_days - 1)), end)
            for end in end_dates
        ]


@dataclass(frozen=True)
class Run:
    """Options shared by all jobs.

    Attributes:
        processing_date: The day after the last reported date.
        days: Number of dates to report.
        warehouse: Output directory for the job's tables. Defaults to a temporary directory under
            `spark.checkpoint.dir` that exists for the lifetime of the Spark application.
        reuse: Reuse tables completed by an earlier run with the same parameters and input files, instead of
            overwriting them. Use this to resume an interrupted job.
        statistics: Directory of precomputed `bidder_stats` and `traffic_stats` tables, as written by a backfill or
            refresh. If set, scoring and backtests read these tables instead of the raw logs.
        excluded_bidders: Bidders excluded from ranking and selection.
        score_unwon: Score bidders on all experiment sessions, including those with no auction wins.
    """

    processing_date: date = date(2024, 10, 10)
    days: int = 80
    warehouse: str | None = None
    reuse: bool = False
    statistics: str | None = None
    excluded_bidders: tuple[str, ...] = EXCLUDED_BIDDERS
    score_unwon: bool = False

    def __post_init__(self) -> None:
        if self.score_unwon and self.statistics:
            raise ValueError(
                "stored statistics hold won sessions only, so score_unwon needs the raw logs"
            )

    @property
    def window(self) -> RunWindow:
        return RunWindow.before(self.processing_date, self.days)

    @property
    def variant(self) -> str:
        """A date-independent identifier for the run's window length, excluded bidders and sources."""
        params = (sorted(self.excluded_bidders), self.statistics)
        suffix = (
            ""
            if params == (sorted(EXCLUDED_BIDDERS), None)
            else f"_{zlib.crc32(repr(params).encode()):08x}"
        )
        return f"{self.days}d{suffix}{'_unwon' if self.score_unwon else ''}"

    @property
    def folder(self) -> str:
        """The warehouse subdirectory for the run's tables."""
        return f"{self.processing_date}_{self.variant}"


class Thresholds(NamedTuple):
    """Session counts that a cohort, and each bidder in it, must exceed to be scored."""

    cohort: int
    bidder: int

    def __str__(self) -> str:
        return f"{self.cohort}/{self.bidder}"

    @property
    def label(self) -> str:
        return f"min{self.cohort}-{self.bidder}"


SMALL_THRESHOLDS = Thresholds(100, 2)
MEDIUM_THRESHOLDS = Thresholds(1_000, 10)
PRODUCTION_THRESHOLDS = Thresholds(10_000, 200)
STRICT_THRESHOLDS = Thresholds(100_000, 1_000)
ALL_THRESHOLDS = (
    STRICT_THRESHOLDS,
    PRODUCTION_THRESHOLDS,
    MEDIUM_THRESHOLDS,
    SMALL_THRESHOLDS,
)


@dataclass(frozen=True, order=True)
class Scoring:
    """Bidder scoring parameters. The fields are also the partition columns of the score tables."""

    cohort_threshold: int = SMALL_THRESHOLDS.cohort
    bidder_threshold: int = SMALL_THRESHOLDS.bidder
    days_smoothing: int = 1

    def __post_init__(self) -> None:
        if self.days_smoothing < 1:
            raise ValueError(
                f"days_smoothing must be at least 1, got {self.days_smoothing}"
            )

    @property
    def thresholds(self) -> Thresholds:
        return Thresholds(self.cohort_threshold, self.bidder_threshold)

    @property
    def label(self) -> str:
        return f"{self.thresholds.label}_smooth{self.days_smoothing}"


SCORING_KEY = tuple(field.name for field in fields(Scoring))


def build_export_name(
    name: str, *settings: int | Thresholds | Scoring | Cadence
) -> str:
    """Encode bidder counts, thresholds, smoothing and caps in the name, to avoid overwriting other runs' exports."""
    return "_".join(
        [
            name,
            *(
                f"k{setting}" if isinstance(setting, int) else setting.label
                for setting in settings
            ),
        ]
    )


def build_scoring_grid(
    thresholds: Iterable[Thresholds], smoothings: Iterable[int]
) -> list[Scoring]:
    """Return every distinct combination of threshold pair and smoothing window."""
    smoothings = list(smoothings)
    return list(
        dict.fromkeys(
            Scoring(*pair, days) for pair in thresholds for days in smoothings
        )
    )


@dataclass(frozen=True)
class Strategy:
    """The full set of parameters for assigning bidders to traffic.

    Attributes:
        policy: `daily` uses the configs of all levels, `coarse` uses the global and continent levels, and
            `compact` and `compact_continent` use the two compacted rule tables. `week`, `month` and `quarter` use
            the previous period's configs, and ignore `scoring`, `lag` and `max_level`.
        scoring: Scoring parameters used to select the configs.
        lag: Days between a config's date and the traffic it serves. 0 uses same-day data (look-ahead).
        bidder_count: Maximum number of bidders per config.
        max_level: The highest hierarchy level whose configs are used.
        caps: For a periodic policy, overrides the default number of cohorts per level that get a config.
    """

    policy: str = "daily"
    scoring: Scoring = Scoring()
    lag: int = 1
    bidder_count: int = BIDDER_COUNT
    max_level: int = len(DAILY_HIERARCHY) - 1
    caps: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        validate_choices("policy", [self.policy], DAILY_POLICIES + PERIODIC_POLICIES)
        if self.lag < 0 or self.bidder_count < 1:
            raise ValueError(
                f"a strategy needs at least one bidder and no negative lag: {self}"
            )

    @property
    def is_periodic(self) -> bool:
        return self.policy in PERIODIC_POLICIES

    @property
    def cadence(self) -> Cadence:
        default_cadence = CADENCES[self.policy]
        return default_cadence.with_caps(self.caps or default_cadence.caps)

    @property
    def top_level(self) -> int:
        return min(self.max_level, 1) if self.policy == "coarse" else self.max_level

    @property
    def name(self) -> str:
        """The short name used in reports, such as `coarse_7_2` or `week`."""
        return (
            self.policy
            if self.is_periodic
            else f"{self.policy}_{self.scoring.days_smoothing}_{self.lag}"
        )

    @property
    def rule_set(self) -> str:
        """The lookup key for this strategy's configs, shared by strategies that differ only in lag."""
        label = f"{self.policy}_k{self.bidder_count}"
        if self.is_periodic:
            return (
                label
                if self.cadence == CADENCES[self.policy]
                else f"{label}_caps{self.cadence.label}"
            )
        return f"{label}_{self.scoring.label}_level{self.top_level}"

    @property
    def key(self) -> str:
        """The strategy's unique key in stored tables, encoding all of its parameters."""
        return self.rule_set if self.is_periodic else f"{self.rule_set}_lag{self.lag}"
