"""SQL expressions for revenue and revenue statistics.

Prices arrive as integer *units* of 10^-7 revenue. Sums use integer arithmetic, with squares stored as decimals, and
division happens last. As a result, totals do not depend on partitioning, equal ratios tie exactly, and the variance
of identical values is exactly zero.
"""

from __future__ import annotations

UNITS_PER_REVENUE = 10**7
RPS_SESSIONS = 1000
NOISE_FLOOR = 1e-6


def to_wide_decimal(units: str) -> str:
    """Cast units to a decimal wide enough for the product of two 64-bit integers."""
    return f"CAST({units} AS decimal(38, 0))"


def squared(units: str) -> str:
    return f"({to_wide_decimal(units)} * {units})"


def revenue(units: str) -> str:
    return f"(CAST({units} AS double) / {UNITS_PER_REVENUE})"


def revenue_squared(squared_units: str) -> str:
    return f"(CAST({squared_units} AS double) / {UNITS_PER_REVENUE**2})"


def rps(units: str, sessions: str) -> str:
    """Compute revenue per thousand sessions, or null if there are no sessions."""
    return f"(try_divide(CAST({units} AS double), {sessions}) / {UNITS_PER_REVENUE // RPS_SESSIONS})"


def rps_standard_error(units: str, squared_units: str, sessions: str) -> str:
    """Compute the standard error of `rps` from the population variance.

    The subtraction uses decimals to avoid catastrophic cancellation, falling back to doubles only beyond 38 digits.
    """
    exact = f"try_multiply({squared_units}, {sessions}) - try_multiply({to_wide_decimal(units)}, {units})"
    approximate = (
        f"greatest(CAST({squared_units} AS double) * {sessions} - pow({units}, 2), 0D)"
    )
    return rps(
        f"sqrt(coalesce(CAST({exact} AS double), {approximate}) / {sessions})", sessions
    )


def zero_if_negligible(value: str) -> str:
    """Replace a difference with zero if it is small enough to be floating-point noise."""
    return f"IF(abs({value}) < {NOISE_FLOOR}, 0D, {value})"


def uplift_percent(total: str, baseline: str) -> str:
    """Compute the percentage uplift of `total` over `baseline`, or null if the baseline is zero."""
    return zero_if_negligible(f"(try_divide({total}, {baseline}) - 1) * 100")
