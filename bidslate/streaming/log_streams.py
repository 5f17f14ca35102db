"""Streaming jobs over the raw logs: ingestion, session devices, fill and sliding-window revenue."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from bidslate.functions import money
from bidslate.functions.literals import is_one_of
from bidslate.operators.auctions import PARSED_COLUMNS, parse_auctions, win_totals
from bidslate.operators.devices import DEVICE_MEASURES, classify_devices
from bidslate.operators.event_time import OUTCOME_SQL
from bidslate.operators.relational import aggregate, with_sql_columns, union_all
from bidslate.operators.skew import disable_broadcast
from bidslate.settings import Run
from bidslate.sources.inputs import InputReader
from bidslate.sources.keys import KeySet
from bidslate.sources.upserts import WeeklyPartitioner, UpsertTable
from bidslate.sources.warehouse import Warehouse, scratch_folder
from bidslate.streaming.log_index import placeholder_condition
from bidslate.streaming.runner import (
    FILES_PER_BATCH,
    drain,
    write_batch_by_day,
    get_stream_warehouse,
)

MATCH_WINDOW_DAYS = 1

_MATCH_SCHEMA = (
    "fs_auction_id string, placement_id string, fs_testgroup string, won boolean, bidder string, "
    "row_count bigint, revenue_units decimal(38, 0), partition_date date"
)


def stream_auction_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse incoming auctions into a table and return its row counts by arrival date and outcome.

    The table is partitioned by outcome and then by date. Consumers read `accepted` rows; `late` and `rejected`
    rows are quarantined and retain their raw fields in `raw`, so that they can be repaired and replayed.
    """
    warehouse = get_stream_warehouse(spark, run, "auction_ingest")
    parsed = with_sql_columns(
        parse_auctions(
            InputReader(spark, data_dir).stream("auctions", files_per_batch)
        ),
        outcome=OUTCOME_SQL,
    )
    output_df = parsed.selectExpr(
        *PARSED_COLUMNS,
        "page_url",
        "outcome",
        "IF(outcome = 'accepted', NULL, struct(server_time, kvps)) AS raw",
    )
    writer = output_df.writeStream.format("parquet").partitionBy(
        "outcome", "partition_date"
    )
    drain(writer.option("path", warehouse.path("auctions")), warehouse)
    stored = spark.read.schema(output_df.schema).parquet(warehouse.path("auctions"))
    return aggregate(stored, ["partition_date", "outcome"], "count(*) AS row_count")


def stream_session_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each session's device as page hits arrive. A later hit can change the device category."""
    inputs = InputReader(spark, data_dir)
    warehouse = get_stream_warehouse(spark, run, "session_devices")
    table = UpsertTable(
        warehouse,
        "session_devices",
        "session_id string, device_class string, os string, device_category string, "
        "hit_count bigint, last_partition date",
        keys=["session_id"],
        filing=WeeklyPartitioner(
            f"IF({placeholder_condition('session_id')}, NULL, last_partition)",
            index_by=["session_id"],
        ),
    )
    device_rules = inputs.lookup("device_rules")

    def upsert_batch(hits: DataFrame, batch_id: int) -> None:
        measures = (
            *DEVICE_MEASURES,
            "count(*) AS hit_count",
            "max(partition_date) AS last_partition",
        )
        with scratch_folder(spark) as scratch_dir:
            scratch = Warehouse(spark, scratch_dir)
            updates = scratch.store(
                "arrived",
                aggregate(hits.filter("session_id IS NOT NULL"), table.keys, *measures),
            )
            merged = with_sql_columns(
                table.join_current(
                    updates, batch_id, KeySet(updates, table.keys, scratch)
                ),
                device_class="least(device_class, stored.device_class)",
                os="least(os, stored.os)",
                hit_count="hit_count + coalesce(stored.hit_count, 0)",
                last_partition="greatest(last_partition, stored.last_partition)",
            )
            table.commit(batch_id, classify_devices(merged, device_rules))

    drain(
        inputs.stream("page_hits", files_per_batch).writeStream.foreachBatch(
            upsert_batch
        ),
        warehouse,
    )
    return table.read()


def stream_sliding_bidder_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = FILES_PER_BATCH,
    window_days: int = 7,
) -> DataFrame:
    """Maintain each bidder's wins and revenue over sliding date windows, deduplicating same-day redeliveries.

    Duplicate wins share a date, so each batch is partitioned by date and only the affected dates are reaggregated.
    """
    warehouse = get_stream_warehouse(
        spark, run, f"sliding_bidder_revenue/{window_days}d"
    )
    table = UpsertTable(
        warehouse,
        "window_totals",
        "window_start date, window_end date, bidder string, win_count bigint, revenue double",
        keys=["window_start", "bidder"],
    )
    day_key = ["partition_date", "bidder"]
    max_offset = window_days - 1
    daily_table = UpsertTable(
        warehouse,
        "day_totals",
        "partition_date date, bidder string, wins bigint, units bigint",
        day_key,
    )

    def process_batch(wins: DataFrame, batch_id: int) -> None:
        if not (days := write_batch_by_day(warehouse, wins, batch_id)):
            return
        staged = warehouse.read("arrivals", wins.schema).filter(
            is_one_of("partition_date", days)
        )
        daily_table.commit(
            batch_id,
            aggregate(
                staged.distinct(),
                day_key,
                "count(*) AS wins",
                "coalesce(sum(cpm), 0) AS units",
            ),
        )
        daily_totals = daily_table.read(
            batch_id + 1,
            among=is_one_of(
                "partition_date", _expand_dates(days, max_offset, max_offset)
            ),
        )
        # These windows use calendar dates, so unlike Spark's `window` they do not shift with the time zone.
        exploded = with_sql_columns(
            daily_totals,
            window_start=f"explode(sequence(date_sub(partition_date, {max_offset}), partition_date))",
        )
        totals = aggregate(
            exploded.filter(
                is_one_of("window_start", _expand_dates(days, max_offset, 0))
            ),
            ["window_start", "bidder"],
            "sum(wins) AS win_count",
            f"{money.revenue('sum(units)')} AS revenue",
        )
        table.commit(
            batch_id,
            with_sql_columns(
                totals, window_end=f"date_add(window_start, {max_offset})"
            ),
        )

    drain(
        InputReader(spark, data_dir)
        .stream("wins", files_per_batch)
        .writeStream.foreachBatch(process_batch),
        warehouse,
    )
    return table.read()


def stream_auction_win_join(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join auctions to wins that arrive within a day of them, and aggregate fill and revenue per test group.

    Spark's stream-stream outer join emits an unmatched auction only after the watermark passes, and drops later
    data. Instead, each batch is staged and the affected dates are joined again: an auction counts as unwon until
    its win arrives, however late, and the work per batch is limited to those dates.
    """
    inputs = InputReader(spark, data_dir)
    warehouse = get_stream_warehouse(spark, run, "auction_win_join")
    auctions = parse_auctions(
        inputs.stream("auctions", files_per_batch), ["fs_auction_id", "fs_testgroup"]
    )
    events = union_all(
        [
            auctions.selectExpr(
                "FALSE AS is_win",
                "fs_auction_id AS auction_id",
                "placement_id",
                "fs_testgroup",
                "partition_date",
            ),
            with_sql_columns(inputs.stream("wins", files_per_batch), is_win="TRUE"),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := _expand_dates(write_batch_by_day(warehouse, batch_df, batch_id)):
            staged = warehouse.read("arrivals", batch_df.schema).filter(
                is_one_of("partition_date", _expand_dates(days))
            )
            matches = _join_auctions_with_wins(staged).hint(
                "rebalance", "partition_date"
            )
            warehouse.replace_partitions(
                "matches", matches, [{"partition_date": day} for day in days]
            )

    drain(events.writeStream.foreachBatch(process_batch), warehouse)
    return aggregate(
        warehouse.read("matches", _MATCH_SCHEMA),
        ["partition_date", "fs_testgroup", "won", "bidder"],
        "sum(row_count) AS row_count",
        f"{money.revenue('sum(revenue_units)')} AS revenue",
    )


def _join_auctions_with_wins(events: DataFrame) -> DataFrame:
    """Left join auctions to wins, collapsing identical rows into `row_count`.

    Both sides are pre-aggregated by id, placement and date, so a hot key has no more rows than any other key.
    """
    auctions = aggregate(
        events.filter("NOT is_win"),
        [
            "auction_id AS fs_auction_id",
            "placement_id",
            "partition_date",
            "fs_testgroup",
        ],
        "count(*) AS auctions",
    )
    shift_expr = (
        f"explode(sequence(-{MATCH_WINDOW_DAYS}, {MATCH_WINDOW_DAYS})) AS shift"
    )
    totals = win_totals(events.filter("is_win"), by=["partition_date"]).selectExpr(
        "*", shift_expr
    )
    shifted = with_sql_columns(totals, partition_date="date_add(partition_date, shift)")
    join_keys = ["fs_auction_id", "placement_id", "partition_date"]
    return auctions.join(disable_broadcast(shifted), join_keys, "left").selectExpr(
        *join_keys,
        "fs_testgroup",
        "win_count IS NOT NULL AS won",
        "winning_bidder AS bidder",
        "auctions * coalesce(win_count, 1) AS row_count",
        f"auctions * {money.to_wide_decimal('coalesce(revenue_units, 0)')} AS revenue_units",
    )


def _expand_dates(
    days: Iterable[date],
    before: int = MATCH_WINDOW_DAYS,
    after: int = MATCH_WINDOW_DAYS,
) -> list[date]:
    return sorted(
        {
            day + timedelta(offset)
            for day in days
            for offset in range(-before, after + 1)
        }
    )
