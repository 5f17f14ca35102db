"""SQL expressions for event time and calendar periods. Dates are UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Callable

GRANULARITIES = ("week", "month", "quarter")

# Inclusive epoch millisecond bounds for the years 1 to 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999
_MILLIS_PER_DAY = 86_400_000


def event_timestamp(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null if outside the supported date range."""
    return f"timestamp_millis(IF({millis} BETWEEN {_MIN_EPOCH_MILLIS} AND {_MAX_EPOCH_MILLIS}, {millis}, NULL))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_millis({timestamp}) / {_MILLIS_PER_DAY}) AS int))"


def utc_midnight(day: str) -> str:
    return f"timestamp_millis(unix_date({day}) * {_MILLIS_PER_DAY}L)"


def period_start(day: str, granularity: str) -> str:
    """Truncate a date to the start of its week, month or quarter. Unlike Spark's `trunc`, weeks start on Sunday."""
    if granularity not in GRANULARITIES:
        raise ValueError(
            f"unknown granularity {granularity!r}; choose from {GRANULARITIES}"
        )
    if granularity == "week":
        return f"date_sub({day}, dayofweek({day}) - 1)"
    return f"trunc({day}, '{granularity}')"


def previous_period_start(day: str, granularity: str) -> str:
    return period_start(f"date_sub({period_start(day, granularity)}, 1)", granularity)


def case_by_granularity(
    column: str, build_expr: Callable[[str, str], str], day: str
) -> str:
    """Build a CASE expression that applies `build_expr` for the granularity in `column`, or null if it is unknown."""
    branches = " ".join(
        f"WHEN '{name}' THEN {build_expr(day, name)}" for name in GRANULARITIES
    )
    return f"CASE {column} {branches} END"
