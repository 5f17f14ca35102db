"""Append-only streams that emit each visit, spell or day once it is complete, and then evict its state.

Unlike the other streams, these require the log to arrive in `partition_date` order. In return, a micro-batch never
rereads earlier auctions, and the state store holds only about the last two days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidslate.functions.dates import utc_date
from bidslate.functions.tags import COHORT_TAGS, try_parse_bigint
from bidslate.operators import devices, event_time, skew, spells
from bidslate.operators.auctions import parse_auctions
from bidslate.operators.relational import aggregate, with_sql_columns, union_all
from bidslate.plans.logs import WindowedLogs
from bidslate.settings import Run
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import Warehouse, scratch_folder
from bidslate.streaming.runner import get_stream_warehouse
from bidslate.streaming.stateful import UNLIMITED_FILES_PER_BATCH, StatefulStream

IDLE_TIMEOUT_MINUTES = 30


def stream_idle_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = UNLIMITED_FILES_PER_BATCH,
    idle_minutes: int = IDLE_TIMEOUT_MINUTES,
) -> DataFrame:
    """Sessionize the auction stream into visits, and append each to a table once no auction can extend it.

    A visit is a sequence of one session's accepted auctions in one cohort, with no gap longer than `idle_minutes`.
    The result includes both published visits and those that are still open.
    """
    logs = WindowedLogs(InputReader(spark, data_dir))
    stream = StatefulStream(
        get_stream_warehouse(spark, run, f"idle_sessions/{idle_minutes}min")
    )
    parsed_df = parse_auctions(
        logs.inputs.stream("auctions", files_per_batch), COHORT_TAGS
    )
    accepted_df = with_sql_columns(
        parsed_df.filter(f"{event_time.OUTCOME_SQL} = 'accepted'"),
        rtt=try_parse_bigint("floors_rtt"),
    )
    hot_session_ids = skew.hot_ids(logs.inputs.sample("page_hits"), ["session_id"])
    with scratch_folder(spark) as scratch_dir:
        devices_df = skew.disable_broadcast(
            Warehouse(spark, scratch_dir).store("devices", logs.session_devices())
        )
        enriched_df = devices.attach_device(
            logs.with_domain(accepted_df),
            devices_df,
            logs.device_rules,
            hot=hot_session_ids,
        )
        windows_df = event_time.aggregate_visit_windows(
            devices.classify_rtt(enriched_df, logs.inputs.lookup("rtt_bands")),
            idle_minutes,
        )
        closed_df = _publish_by_month(
            stream, "visits", event_time.windows_to_visits(windows_df, idle_minutes)
        )
    return closed_df.unionByName(
        event_time.windows_to_visits(
            stream.open_groups(windows_df.schema), idle_minutes
        )
    )


def stream_session_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = UNLIMITED_FILES_PER_BATCH,
    idle_minutes: int = IDLE_TIMEOUT_MINUTES,
) -> DataFrame:
    """Split sessions into spells with a constant test group and mask, to reveal contamination between experiment arms.

    A session is keyed by ID, country and site. Each spell is appended to a table once its session switches treatment
    or is idle for more than `idle_minutes`. The result includes both published spells and those that are still open.
    """
    logs = WindowedLogs(InputReader(spark, data_dir))
    stream = StatefulStream(
        get_stream_warehouse(spark, run, f"session_spells/{idle_minutes}min")
    )
    parsed_df = parse_auctions(
        logs.inputs.stream("auctions", files_per_batch),
        ["fs_session_id", *spells.TREATMENT_COLUMNS],
    )
    accepted_df = logs.with_domain(
        parsed_df.filter(f"{event_time.OUTCOME_SQL} = 'accepted'")
    )
    closed_df = _publish_by_month(
        stream,
        "spells",
        spells.stream_closed_spells(accepted_df, idle_minutes, stream.shard_count()),
    )
    state_df = stream.open_groups(f"groupState struct<{spells.STATE_SCHEMA}>").select(
        "groupState.*"
    )
    return closed_df.unionByName(spells.get_open_spells(state_df, idle_minutes))


def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = UNLIMITED_FILES_PER_BATCH,
) -> DataFrame:
    """Append each day's auction count and exact session count per country to a table once the watermark passes it.

    The result accounts for every log row as `closed`, `open`, `late` or `rejected`. Only closed days have a session
    count, and rejected rows have no date.
    """
    stream = StatefulStream(get_stream_warehouse(spark, run, "closed_days"))
    parsed_df = parse_auctions(
        InputReader(spark, data_dir).stream("auctions", files_per_batch),
        ["fs_session_id"],
    )
    totals_df = (
        event_time.aggregate_day_windows(parsed_df)
        .drop("window")
        .replace("accepted", "closed", "outcome")
    )
    closed_df = stream.publish(
        "day_totals",
        with_sql_columns(
            totals_df, session_count="IF(outcome = 'closed', session_count, NULL)"
        ),
    )
    state_df = stream.open_groups(
        "outcome string, date date, country_code string, count bigint", operator=1
    )
    open_df = state_df.withColumnRenamed("count", "auction_count").replace(
        "accepted", "open", "outcome"
    )
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("auction_count", "session_count")
    )
    return aggregate(union_all([closed_df, open_df]), event_time.DAY_KEY, *sum_exprs)


def _publish_by_month(
    stream: StatefulStream, name: str, closed_df: DataFrame
) -> DataFrame:
    with_month_df = with_sql_columns(
        closed_df, month=f"trunc({utc_date('start_ts')}, 'month')"
    )
    return stream.publish(name, with_month_df, ["month"]).drop("month")
