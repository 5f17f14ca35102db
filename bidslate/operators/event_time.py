"""Stateful event-time aggregations of the auction stream, held in Spark's state store until their windows close.

Both assume that the log arrives in `partition_date` order, and accept a row only if it arrives within `ON_TIME_DAYS`
of its event date. Other rows never advance a watermark, so a far-future timestamp cannot close a window early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.cohorts import COUNTRY
from bidslate.functions.dates import utc_midnight
from bidslate.operators.relational import aggregate, with_sql_columns
from bidslate.operators.sessions import VISIT_KEY

ON_TIME_DAYS = 1

OUTCOME_SQL = f"""CASE WHEN NOT traffic_gate OR date IS NULL OR date > partition_date THEN 'rejected'
                   WHEN datediff(partition_date, date) > {ON_TIME_DAYS} THEN 'late' ELSE 'accepted' END"""

DAY_KEY = ("outcome", "date", COUNTRY)

# Observation name for each batch's minimum event time. A value behind the watermark violates the ordering assumption.
ARRIVALS_OBSERVATION = "arrivals"

# The last millisecond of a row's arrival date. No later row is accepted with an event time that is
# `ARRIVAL_WATERMARK_DELAY` or more before it.
ARRIVAL_TIME_SQL = (
    f"timestamp_millis(unix_millis({utc_midnight('date_add(partition_date, 1)')}) - 1)"
)
ARRIVAL_WATERMARK_DELAY = f"{ON_TIME_DAYS + 1} days"


def aggregate_visit_windows(accepted_df: DataFrame, idle_minutes: int) -> DataFrame:
    """Count each session's auctions per `session_window`, which ends after more than `idle_minutes` of inactivity.

    A window is emitted once no accepted row can extend it. That depends only on the arrival date, so every row also
    emits a heartbeat at the end of that date to advance the watermark. Spark drops heartbeats because their gap is zero.
    """
    if idle_minutes < 1:
        raise ValueError("a visit needs an idle time of at least one minute")
    event_and_heartbeat_sql = f"inline(array(struct(ts, {idle_minutes} AS gap), struct({ARRIVAL_TIME_SQL} AS ts, 0 AS gap)))"
    watermarked_df = observe_min_event_time(
        accepted_df.selectExpr(*VISIT_KEY, event_and_heartbeat_sql).withWatermark(
            "ts", ARRIVAL_WATERMARK_DELAY
        )
    )
    return watermarked_df.groupBy(
        *VISIT_KEY, F.session_window("ts", F.make_interval(mins="gap"))
    ).count()


def windows_to_visits(windows_df: DataFrame, idle_minutes: int) -> DataFrame:
    """Convert open or closed windows from `aggregate_visit_windows` to visits with first and last auction times."""
    end_ts_sql = f"session_window.end - INTERVAL {idle_minutes} MINUTES AS end_ts"
    return windows_df.selectExpr(
        *VISIT_KEY,
        "session_window.start AS start_ts",
        end_ts_sql,
        "count AS auction_count",
    )


def aggregate_day_windows(parsed_df: DataFrame) -> DataFrame:
    """Count auctions and distinct sessions per `DAY_KEY` and daily `window`.

    A window is emitted once an accepted row is two days newer. Late and rejected rows only contribute to the auction
    count. They are assigned to their arrival date's window after the watermark is applied, so they neither advance it
    nor fall behind it, and the log is still parsed only once.
    """
    events_df = with_sql_columns(parsed_df, outcome=OUTCOME_SQL).selectExpr(
        "outcome",
        "IF(outcome = 'rejected', NULL, date) AS date",
        COUNTRY,
        "IF(outcome = 'accepted', fs_session_id, NULL) AS fs_session_id",
        f"IF(outcome = 'accepted', {utc_midnight('date')}, NULL) AS ts",
        f"{utc_midnight('partition_date')} AS arrived",
    )
    watermarked_df = events_df.withWatermark("ts", f"{ON_TIME_DAYS} days")
    window_ts = F.coalesce("ts", "arrived").alias(
        "ts", metadata=watermarked_df.schema["ts"].metadata
    )
    observed_df = observe_min_event_time(
        watermarked_df.select(*DAY_KEY, "fs_session_id", window_ts)
    )
    sessions_df = observed_df.groupBy(
        F.window("ts", "1 day"), *DAY_KEY, "fs_session_id"
    ).count()
    agg_exprs = "sum(count) AS auction_count", "count(fs_session_id) AS session_count"
    return aggregate(sessions_df, ["window", *DAY_KEY], *agg_exprs)


def observe_min_event_time(
    df: DataFrame, millis_sql: str = "unix_millis(ts)"
) -> DataFrame:
    """Report each batch's minimum event time as an observed metric under `ARRIVALS_OBSERVATION`."""
    return df.observe(
        ARRIVALS_OBSERVATION, F.expr(f"min({millis_sql})").alias("earliest")
    )
