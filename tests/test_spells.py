"""Tests that finalising time slots incrementally yields the same spells as one batch pass over sorted auctions."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pyarrow as pa
import pytest

from bidslate.operators import spells
from bidslate.operators.spells import TIME_SLOT_MILLIS

IDLE = 3 * TIME_SLOT_MILLIS
DAY = 12 * TIME_SLOT_MILLIS


def compute_expected_spells(auctions: list[tuple[str, int, str]]) -> list[tuple]:
    expected = []
    for (session, _), slot_rows in groupby(
        sorted(auctions), lambda row: (row[0], row[1] // TIME_SLOT_MILLIS)
    ):
        _, timestamps, treatments = zip(*slot_rows)
        treatment = treatments[0] if len(set(treatments)) == 1 else "mixed"
        is_continuation = (
            bool(expected)
            and expected[-1]["session"] == session
            and timestamps[0] - expected[-1]["last"] <= IDLE
        )
        if is_continuation and expected[-1]["treatment"] == treatment:
            expected[-1].update(
                last=timestamps[-1], count=expected[-1]["count"] + len(timestamps)
            )
            continue
        if is_continuation:
            expected[-1]["switch"] = True
        span = {
            "first": timestamps[0],
            "last": timestamps[-1],
            "count": len(timestamps),
        }
        expected.append(
            {"session": session, **span, "switch": False, "treatment": treatment}
        )
    return [tuple(spell.values()) for spell in expected]


@pytest.mark.parametrize("seed", range(40))
def test_out_of_order_arrivals_up_to_one_day_late_yield_same_spells(seed):
    rng = Random(seed)
    timestamps = [
        rng.randrange(72) * TIME_SLOT_MILLIS + rng.choice([0, 1, TIME_SLOT_MILLIS - 1])
        for _ in range(1 + 5 * seed)
    ]
    auctions = [
        (rng.choice("abc"), timestamp, rng.choice("xxxxy")) for timestamp in timestamps
    ]
    arrival_days = [timestamp // DAY + rng.randrange(2) for timestamp in timestamps]
    pending, emitted = [], []
    for day in range(9):
        for session, timestamp, treatment in (
            row
            for row, arrival_day in zip(auctions, arrival_days)
            if arrival_day == day
        ):
            values = (
                session,
                treatment,
                treatment,
                timestamp // TIME_SLOT_MILLIS,
                timestamp,
                timestamp,
                1,
                day,
            )
            pending.append(dict(zip(spells._TIME_SLOT_SCHEMA.names, values)))
        if pending:
            time_slots = spells._merge_time_slots(
                pa.Table.from_pylist(pending, spells._TIME_SLOT_SCHEMA)
            )
            finalised, pending = (
                table.to_pylist()
                for table in spells._split_finalised_spells(
                    time_slots, IDLE, day * DAY - 1
                )
            )
            emitted += finalised
    assert not pending
    columns = "session", "first", "last", "auctions", "ends_in_switch"
    treatments = [
        row["least"] if row["least"] == row["greatest"] else "mixed" for row in emitted
    ]
    actual = [
        (*map(row.get, columns), treatment)
        for row, treatment in zip(emitted, treatments)
    ]
    assert sorted(actual) == compute_expected_spells(auctions)
