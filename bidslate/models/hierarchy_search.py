"""Learn a hierarchy: the sets of dimensions to segment traffic by, and their priority order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from bidslate.cohorts import (
    CONFIG_KEY,
    CONTINENT,
    COUNTRY,
    DEVICE,
    DOMAIN,
    RTT,
    Hierarchy,
)
from bidslate.functions.literals import literal
from bidslate.operators import pricing
from bidslate.operators.lanes import get_site_bucket_keys
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    over_clause,
    prefix_with_hash,
)

# Every combination of geography, site and device granularity. The first is the global level.
CANDIDATE_LEVELS: Hierarchy = tuple(
    (*geo, *site, *device)
    for geo, site, device in product(
        [(), (CONTINENT,), (CONTINENT, COUNTRY)],
        [(), (DOMAIN,)],
        [(), (DEVICE,), (DEVICE, RTT)],
    )
)

MIN_RELATIVE_GAIN = 1e-4


class BacktestOutcomes:
    """Backtest aggregates that give the revenue of any hierarchy of candidate levels without rescanning traffic.

    The level that serves a row depends only on which candidates have a config for it, so traffic is grouped by that
    set, with revenue per candidate. A config at one level implies one at every coarser level, which leaves
    fewer than 200 possible sets regardless of data size.
    """

    def __init__(self) -> None:
        self._revenue: dict[int, dict[int, float]] = defaultdict(dict)

    def add(self, available_mask: int, candidate: int, revenue: float) -> None:
        self._revenue[available_mask][candidate] = revenue

    def revenue(self, levels: Sequence[int]) -> float:
        """Return the total revenue for `levels`, given in ascending priority."""
        return sum(
            next(
                (
                    revenue_by_level[level]
                    for level in reversed(levels)
                    if level in revenue_by_level
                ),
                0.0,
            )
            for _, revenue_by_level in sorted(self._revenue.items())
        )


def backtest_candidates(
    traffic: DataFrame, configs: DataFrame, actuals: DataFrame, held_out_from: date
) -> tuple[BacktestOutcomes, BacktestOutcomes]:
    """Return the training and held-out outcomes of serving `traffic` with each candidate's previous-day configs."""
    shifted_configs = with_sql_columns(
        configs.selectExpr(*CONFIG_KEY, "bidders"), date="date_add(date, 1)"
    )
    offers = pricing.price_covering_rules(
        traffic, shifted_configs, CANDIDATE_LEVELS, actuals
    )
    cohort_window = over_clause(
        prefix_with_hash(["cohort", *get_site_bucket_keys(offers)])
    )
    # Decimal sums are order-independent, so equally good hierarchies tie exactly and the search is deterministic.
    totals = aggregate(
        with_sql_columns(
            offers,
            available=f"bit_or(shiftleft(1L, int(config_level))) {cohort_window}",
        ),
        [
            f"date >= {literal(held_out_from)} AS is_held_out",
            "available",
            "config_level",
        ],
        "double(sum(CAST(revenue AS decimal(28, 10))))",
    )
    training = BacktestOutcomes()
    held_out = BacktestOutcomes()
    for is_held_out, *outcome in totals.collect():
        (held_out if is_held_out else training).add(*outcome)
    return training, held_out


def search(training: BacktestOutcomes, max_levels: int) -> list[list[int]]:
    """Run greedy forward selection of levels and priorities from the global level, returning each step's hierarchy."""
    steps = [[0]]
    while len(steps) < min(max_levels, len(CANDIDATE_LEVELS)):
        levels = steps[-1]
        candidate_hierarchies = (
            [*levels[:position], candidate, *levels[position:]]
            for candidate in range(len(CANDIDATE_LEVELS))
            if candidate not in levels
            for position in range(1, len(levels) + 1)
        )
        best = max(candidate_hierarchies, key=training.revenue)
        if training.revenue(best) - training.revenue(levels) <= MIN_RELATIVE_GAIN * abs(
            training.revenue(levels)
        ):
            break
        steps.append(best)
    return steps
