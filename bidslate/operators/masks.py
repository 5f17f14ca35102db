"""Decode bidder masks (one character per bidder position) into per-bidder statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidslate.cohorts import COHORT
from bidslate.functions import money
from bidslate.functions.literals import literal
from bidslate.operators.relational import aggregate, with_sql_columns
from bidslate.operators.rules import label_by_range
from bidslate.settings import RunWindow

STATS_KEY = ("date", "bidder", "status", *COHORT)
STATS_COLUMNS = (*STATS_KEY, "session_count", "revenue", "revenue_sq", "wins")


@dataclass(frozen=True)
class MaskCodebook:
    """Lookup tables used to decode a mask."""

    bidder_positions: DataFrame
    mask_statuses: DataFrame
    status_overrides: DataFrame

    def decode(self, entries: DataFrame) -> DataFrame:
        """Look up `bidder` and `status` from each row's `position`, `mask_value` and `date`; null if unmatched.

        An override replaces the `logged_status` within its date range. Overrides are not applied transitively.
        """
        decoded = entries.join(self.bidder_positions, "position", "left").join(
            self.mask_statuses, "mask_value", "left"
        )
        return self.override(decoded)

    def override(self, df: DataFrame) -> DataFrame:
        """Apply `status` overrides by `bidder` and `date`, keeping the original value as `logged_status`."""
        overrides = self.status_overrides.selectExpr(
            "bidder",
            "from_status AS status",
            "bigint(unix_date(valid_from)) AS lo",
            "bigint(unix_date(valid_to)) AS hi",
            "to_status AS label",
        )
        labelled = label_by_range(
            df, overrides, ["bidder", "status"], "unix_date(date)"
        )
        return labelled.selectExpr(
            "* EXCEPT (status, label)",
            "status AS logged_status",
            "coalesce(label, status) AS status",
        )

    def without_overrides(self) -> MaskCodebook:
        return replace(self, status_overrides=self.status_overrides.limit(0))

    def roster(self) -> list[str]:
        """Return the known bidders sorted by name, for steps that need one column or matrix row per bidder."""
        return self._roster.first()[0]

    def roster_column(self) -> Column:
        """Return the sorted bidder names as an array column, using a scalar subquery on the lookup table."""
        return self._roster.scalar()

    @property
    def _roster(self) -> DataFrame:
        return self.bidder_positions.selectExpr("sort_array(collect_set(bidder))")


def count_mask_exposures(
    sessions: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return one row per mask character with its session count. Identical masks are aggregated before exploding."""
    masks = aggregate(
        sessions.filter("fs_clientservermask != ''"),
        [*keys, "fs_clientservermask"],
        f"sum({weight}) AS session_count",
    )
    exploded = masks.selectExpr(
        "*", "posexplode(split(fs_clientservermask, '')) AS (offset, mask_value)"
    )
    return exploded.selectExpr(
        *keys, "offset + 1L AS position", "mask_value", "session_count"
    )


def extract_winning_entries(
    sessions: DataFrame, codebook: MaskCodebook, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the mask character and revenue of each session's winning bidder. Only these entries have revenue."""
    positions = codebook.bidder_positions.selectExpr(
        "bidder AS winning_bidder", "position"
    )
    winners = sessions.join(positions, "winning_bidder").filter(
        "position BETWEEN 1 AND length(fs_clientservermask)"
    )
    return winners.selectExpr(
        *keys,
        "position",
        "substr(fs_clientservermask, int(position), 1) AS mask_value",
        f"bigint({weight}) AS wins",
        f"{weight} * revenue_units AS revenue_units",
        f"{weight} * {money.squared('revenue_units')} AS revenue_sq_units",
    )


def compute_bidder_statistics(
    sessions: DataFrame,
    codebook: MaskCodebook,
    by: Sequence[str] = (),
    weight: str = "1",
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate sessions, wins, revenue and squared revenue per date, bidder, status and cohort.

    Each session row counts `weight` times. The sums are exact, so a weight of -1 retracts a previously added row.

    If `tasks` is set, sessions are range-partitioned by date and cohort into that many partitions, with no shuffle after
    decoding. Otherwise partial aggregates are shuffled, which moves less data when cohorts are pooled into a few groups.
    """
    keys = [*by, "date", *COHORT]
    df = sessions.filter("fs_clientservermask != ''").selectExpr(
        *keys,
        "fs_clientservermask",
        "winning_bidder",
        "revenue_units",
        f"bigint({weight}) AS weight",
    )
    if tasks:
        df = _aggregate_masks(
            df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys),
            codebook,
            keys,
        )
    else:
        df = with_sql_columns(df, first_position="1L", sessions="weight")
    exploded = df.selectExpr(
        "*", "posexplode(split(fs_clientservermask, '')) AS (offset, mask_value)"
    )
    win_measures = {
        "wins": "1",
        "revenue_units": "revenue_units",
        "revenue_sq_units": money.squared("revenue_units"),
    }
    winner_filter = "FILTER (WHERE bidder = winning_bidder)"
    stats = aggregate(
        codebook.decode(with_sql_columns(exploded, position="offset + first_position")),
        [*by, *STATS_KEY],
        "coalesce(sum(sessions), 0) AS session_count",
        *(
            f"coalesce(sum(weight * {value}) {winner_filter}, 0) AS {name}"
            for name, value in win_measures.items()
        ),
    )
    return with_revenue(stats)


def with_revenue(stats: DataFrame) -> DataFrame:
    """Add `revenue` and `revenue_sq`, converted from the exact sums in revenue units."""
    return with_sql_columns(
        stats,
        revenue=money.revenue("revenue_units"),
        revenue_sq=money.revenue_squared("revenue_sq_units"),
    )


def with_called_bidders(
    sessions: DataFrame, codebook: MaskCodebook, window: RunWindow
) -> DataFrame:
    """Add sorted `client_bidders` and `server_bidders` arrays to sessions dated within `window`.

    A bidder is listed once for each position at which it has that status. To avoid exploding and regrouping every
    mask, each position is decoded once per day into a lookup table. The lookup is broadcast: its size is the number
    of days in the window times the number of bidder positions, regardless of log volume.
    """
    mask_values = codebook.mask_statuses.selectExpr("collect_list(mask_value)").scalar()
    dates_sql = f"sequence({literal(window.first_date)}, {literal(window.last_date)})"
    combinations = (
        codebook.bidder_positions.filter(
            "bidder IS NOT NULL AND try_cast(position AS int) >= 1"
        )
        .selectExpr("position", f"explode({dates_sql}) AS date")
        .withColumn("characters", mask_values)
        .selectExpr("position", "date", "explode(characters) AS mask_value")
    )
    slots = aggregate(
        codebook.decode(combinations),
        ["date", "bidder", "int(position) - 1 AS offset"],
        "collect_list(mask_value) FILTER (WHERE status = 'client') AS client",
        "collect_list(mask_value) FILTER (WHERE status = 'server') AS server",
    )
    daily_lookup = aggregate(
        slots,
        ["date"],
        "sort_array(collect_list(struct(bidder, offset, client, server))) AS slots",
    )
    with_mask = sessions.selectExpr(
        "*", "split(nullif(fs_clientservermask, ''), '') AS mask"
    )
    return with_mask.join(F.broadcast(daily_lookup), "date", "left").selectExpr(
        *sessions.columns,
        *(
            f"coalesce(filter(slots, slot -> array_contains(slot.{side}, get(mask, slot.offset))).bidder, array())"
            f" AS {side}_bidders"
            for side in ("client", "server")
        ),
    )


def _aggregate_masks(
    df: DataFrame, codebook: MaskCodebook, keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate to one row per cohort and mask with its `sessions` count, even if the winning bidders differ.

    Revenue is kept on separate rows, whose mask is just the winning bidder's character, located at `first_position`.
    """
    mask_col = "fs_clientservermask"
    positions = codebook.bidder_positions
    winner_positions = aggregate(
        positions, ["bidder AS winning_bidder"], "collect_set(position) AS places"
    )
    mask_and_winner_rows = df.join(
        winner_positions, "winning_bidder", "left"
    ).selectExpr(
        "*", "explode(array_prepend(coalesce(places, array()), bigint(NULL))) AS place"
    )
    aggregated = aggregate(
        mask_and_winner_rows.filter(
            f"place IS NULL OR place BETWEEN 1 AND length({mask_col})"
        ),
        [
            *keys,
            "place",
            f"IF(place IS NULL, {mask_col}, substr({mask_col}, int(place), 1)) AS {mask_col}",
            *(
                f"IF(place IS NULL, NULL, {name}) AS {name}"
                for name in ("winning_bidder", "revenue_units")
            ),
        ],
        "sum(weight) AS weight",
    )
    return with_sql_columns(
        aggregated,
        first_position="coalesce(place, 1)",
        sessions="IF(place IS NULL, weight, 0)",
    )
