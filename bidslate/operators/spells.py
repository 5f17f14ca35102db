"""Track each session's test group and mask changes, using keyed state with event-time timeouts.

A *treatment* is a test group and a mask, and a *spell* is a run of consecutive auctions in a session with the same
treatment. Unlike a visit, a spell can be split by a late-arriving row, so a window aggregation cannot compute it.
Rows are buffered in state and merged into spells, in event-time order, only once the watermark has *finalised* them.

Auctions in the same *time slot* of `TIME_SLOT_MILLIS` (the `moment` column) are treated as simultaneous. Tasks
pre-aggregate rows into time slots before the shuffle, which bounds a session's daily shuffle and state size regardless
of its row count. Sessions are hashed into shards, and each shard's time slots are stored as one state value, so Python
is called once per shard rather than once per session.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bidslate.operators.event_time import (
    ARRIVAL_WATERMARK_DELAY,
    ARRIVAL_TIME_SQL,
    observe_min_event_time,
)
from bidslate.operators.relational import with_sql_columns

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Including country and site in the key distributes placeholder ids across all shards.
SESSION_COLUMNS = ("fs_session_id", "country_code", "domain")
TREATMENT_COLUMNS = ("fs_testgroup", "fs_clientservermask")

TIME_SLOT_MILLIS = 10_000
STATE_SCHEMA = "moments binary"

_MAX_WATERMARK = 2**62

# A time slot stores its min and max treatment, and is mixed if they differ. Times are in milliseconds.
_MERGE_AGGREGATIONS = {
    "least": "min",
    "greatest": "max",
    "first": "min",
    "last": "max",
    "auctions": "sum",
    "tick": "max",
}
_TIME_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(("session", "least", "greatest"), pa.string())
    | dict.fromkeys(("moment", "first", "last", "auctions", "tick"), pa.int64())
)
_SPELL_SCHEMA = from_arrow_schema(
    _TIME_SLOT_SCHEMA.append(pa.field("ends_in_switch", pa.bool_()))
)


def stream_closed_spells(
    accepted_auctions: DataFrame, idle_minutes: int, num_shards: int
) -> DataFrame:
    """Emit each spell once no accepted auction can change it. `num_shards` must not change across restarts.

    `ends_in_switch` is true if the session continues under another treatment within `idle_minutes`. Comparisons are
    null-safe. Time slots with multiple treatments form separate spells, with `is_mixed` set and a null treatment.
    """
    if min(idle_minutes, num_shards) < 1:
        raise ValueError(
            "spells need an idle time of at least one minute, and at least one shard"
        )
    auction_slots = accepted_auctions.selectExpr(
        f"to_json(struct({', '.join(SESSION_COLUMNS)})) AS session",
        *(
            f"to_json(struct({', '.join(TREATMENT_COLUMNS)})) AS {name}"
            for name in ("least", "greatest")
        ),
        f"unix_millis(ts) DIV {TIME_SLOT_MILLIS} AS moment",
        *(f"unix_millis(ts) AS {name}" for name in ("first", "last")),
        "1L AS auctions",
        f"unix_millis({ARRIVAL_TIME_SQL}) AS tick",
    )
    time_slots = with_sql_columns(
        auction_slots.mapInArrow(_merge_batches, from_arrow_schema(_TIME_SLOT_SCHEMA)),
        shard=f"pmod(xxhash64(session), {num_shards})",
        arrived="timestamp_millis(tick)",
    )
    watermarked = observe_min_event_time(
        time_slots.withWatermark("arrived", ARRIVAL_WATERMARK_DELAY),
        f"moment * {TIME_SLOT_MILLIS}",
    )
    update_state = partial(_advance, 60_000 * idle_minutes)
    closed_spells = watermarked.groupBy("shard").applyInPandasWithState(
        update_state,
        _SPELL_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return _format_spells(closed_spells)


def get_open_spells(state: DataFrame, idle_minutes: int) -> DataFrame:
    """Return the spells that `stream_closed_spells` would emit from its state if no more auctions arrived."""

    def flush_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialised in batch["moments"]:
                yield from _split_finalised_spells(
                    _deserialise_state(serialised.as_py()),
                    60_000 * idle_minutes,
                    _MAX_WATERMARK,
                )[0].to_batches()

    return _format_spells(state.mapInArrow(flush_state, _SPELL_SCHEMA))


def _format_spells(spells: DataFrame) -> DataFrame:
    def from_json_sql(json_expr: str, field_names: Iterable[str]) -> str:
        return f"from_json({json_expr}, '{', '.join(f'{name} string' for name in field_names)}')"

    treatment = from_json_sql("IF(least = greatest, least, NULL)", TREATMENT_COLUMNS)
    return with_sql_columns(
        spells, session=from_json_sql("session", SESSION_COLUMNS), treatment=treatment
    ).selectExpr(
        "session.*",
        "treatment.*",
        "least <> greatest AS is_mixed",
        "timestamp_millis(first) AS start_ts",
        "timestamp_millis(last) AS end_ts",
        "auctions AS auction_count",
        "ends_in_switch",
    )


def _advance(
    idle: int, shard: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new time slots into a shard's state and emit closed spells. Also runs on timeout, with no new input."""
    time_slots = (
        _deserialise_state(state.get[0])
        if state.exists
        else _TIME_SLOT_SCHEMA.empty_table()
    )
    if not state.hasTimedOut:
        for pdf in arrivals:
            time_slots = _merge_time_slots(
                pa.concat_tables(
                    [
                        time_slots,
                        pa.Table.from_pandas(pdf, _TIME_SLOT_SCHEMA, nthreads=1),
                    ]
                )
            )
    watermark = state.getCurrentWatermarkMs()
    closed_spells, pending = _split_finalised_spells(time_slots, idle, watermark)
    if len(pending):
        state.update((_serialise_state(pending),))
        state.setTimeoutTimestamp(max(pc.min(pending["first"]).as_py(), watermark + 1))
    else:
        state.remove()
    if len(closed_spells):
        yield closed_spells.to_pandas()


def _split_finalised_spells(
    time_slots: pa.Table, idle: int, watermark: int
) -> tuple[pa.Table, pa.Table]:
    """Return the spells closed as of `watermark`, and the pending rows. A spell's finalised slots merge into one row."""
    time_slots = time_slots.sort_by([("session", "ascending"), ("moment", "ascending")])
    treatments = pc.if_else(
        pc.equal(time_slots["least"], time_slots["greatest"]), time_slots["least"], ""
    )
    merges_with_next = (
        _session_continues(time_slots, idle)
        & _equals_next(treatments)
        & _is_next_finalised(time_slots, watermark)
    )
    ends = np.flatnonzero(~merges_with_next)
    starts = np.append(0, ends[:-1] + 1)
    totals = {
        "last": time_slots["last"].take(ends),
        "auctions": np.add.reduceat(time_slots["auctions"].to_numpy(), starts),
    }
    runs = pa.table(
        {name: time_slots[name].take(starts) for name in _TIME_SLOT_SCHEMA.names}
        | totals
    )

    has_next_run = _session_continues(runs, idle)
    is_closed = np.where(
        has_next_run,
        _is_next_finalised(runs, watermark),
        runs["last"].to_numpy() + idle <= watermark,
    )
    return runs.append_column("ends_in_switch", pa.array(has_next_run)).filter(
        is_closed
    ), runs.filter(~is_closed)


def _session_continues(rows: pa.Table, idle: int) -> np.ndarray:
    gaps = np.roll(rows["first"].to_numpy(), -1) - rows["last"].to_numpy()
    return _equals_next(rows["session"]) & (gaps <= idle)


def _equals_next(values: pa.ChunkedArray) -> np.ndarray:
    return np.append(pc.equal(values[:-1], values[1:]).to_numpy(), False)


def _is_next_finalised(rows: pa.Table, watermark: int) -> np.ndarray:
    """Flag rows whose next row is finalised. The watermark is the last instant of a day, so it never splits a slot."""
    return np.append(rows["last"].to_numpy()[1:] <= watermark, False)


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_time_slots(pa.table(batch)).to_batches()


def _merge_time_slots(time_slots: pa.Table) -> pa.Table:
    merged = time_slots.group_by(["session", "moment"], use_threads=False).aggregate(
        list(_MERGE_AGGREGATIONS.items())
    )
    return merged.rename_columns(
        {f"{name}_{agg_func}": name for name, agg_func in _MERGE_AGGREGATIONS.items()}
    ).select(_TIME_SLOT_SCHEMA.names)


def _serialise_state(time_slots: pa.Table) -> bytes:
    return pa.concat_batches(time_slots.to_batches()).serialize().to_pybytes()


def _deserialise_state(serialised: bytes) -> pa.Table:
    return pa.table(
        pa.ipc.read_record_batch(pa.py_buffer(serialised), _TIME_SLOT_SCHEMA)
    )
