"""Traffic dimensions and the hierarchies built from them.

A *cohort* is one combination of dimension values. A *hierarchy* lists each level's dimensions in ascending priority:
when a row matches cohorts at several levels, the highest level takes precedence, even if it has fewer dimensions.
All levels share one long-format table, where `config_level` identifies the level and unused dimensions are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

CONTINENT = "geo_continent"
COUNTRY = "country_code"
DOMAIN = "domain"
DEVICE = "device_category"
RTT = "rtt_category"

COHORT = (COUNTRY, DOMAIN, DEVICE, RTT)
DIMENSIONS = (CONTINENT, *COHORT)

TRAFFIC_KEY = ("date", *COHORT)
CONFIG_KEY = ("config_level", "date", *DIMENSIONS)

Hierarchy = Sequence[tuple[str, ...]]

DAILY_HIERARCHY: Hierarchy = (
    (),
    (CONTINENT,),
    (CONTINENT, COUNTRY),
    (CONTINENT, COUNTRY, DEVICE),
    (CONTINENT, COUNTRY, DEVICE, RTT),
    (CONTINENT, COUNTRY, DOMAIN),
    (CONTINENT, COUNTRY, DOMAIN, DEVICE),
    (CONTINENT, COUNTRY, DOMAIN, DEVICE, RTT),
)

# Maps each daily level to the parent level whose cohorts it subdivides.
DAILY_PARENTS = {1: 0, 2: 1, 3: 2, 4: 3, 5: 2, 6: 5, 7: 6}

WEEKLY_HIERARCHY: Hierarchy = ((), (CONTINENT,), (CONTINENT, COUNTRY), (DOMAIN,))

MONTHLY_HIERARCHY: Hierarchy = (
    (),
    (CONTINENT,),
    (CONTINENT, COUNTRY),
    (CONTINENT, COUNTRY, DEVICE),
    (DOMAIN,),
    (CONTINENT, COUNTRY, DOMAIN),
)

# Sentinel for an unlimited cap: every supported cohort gets a config.
NO_COHORT_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class Cadence:
    """Refresh frequency of a periodic policy, with the maximum number of cohorts per hierarchy level."""

    granularity: str
    hierarchy: Hierarchy
    caps: tuple[int, ...]

    def __post_init__(self) -> None:
        if len(self.caps) != len(self.hierarchy):
            raise ValueError(
                f"{self.granularity} needs {len(self.hierarchy)} cohort caps, got {len(self.caps)}"
            )

    @property
    def label(self) -> str:
        return "-".join(
            "all" if cap == NO_COHORT_LIMIT else str(cap) for cap in self.caps
        )

    def with_caps(self, caps: Sequence[int]) -> Cadence:
        return replace(self, caps=tuple(caps))


WEEK = Cadence("week", WEEKLY_HIERARCHY, (10, 10, 5, 10))
MONTH = Cadence("month", MONTHLY_HIERARCHY, (10, 10, 30, 30, 100, 100))
QUARTER = Cadence("quarter", MONTHLY_HIERARCHY, (10, 10, 50, 50, 200, 200))
CADENCES = {cadence.granularity: cadence for cadence in (WEEK, MONTH, QUARTER)}
