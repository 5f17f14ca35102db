"""Streams that incrementally maintain the traffic table, the bidder statistics and the serving rules.

A session takes its date from its earliest auction and its device from all its page hits, and adds the square of its
total revenue to the statistics, so a new row in any log can change its earlier contribution. Each update therefore
recomputes the affected sessions and upserts those that changed, recording their previous values. The aggregates then
retract the old contributions and add the new ones. Sums are exact, so the resulting tables are identical to those of
a batch run.

One log is streamed, and the others may grow between calls. A stream's storage path does not depend on the processing
date: when that advances, days entering or leaving the window are handled like any other change. Aggregates are stored
for all dates and filtered to the window on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import COHORT, DAILY_HIERARCHY, TRAFFIC_KEY
from bidslate.functions.dates import period_start
from bidslate.functions.literals import literal
from bidslate.operators import compaction, masks, scoring as scorer
from bidslate.operators.history import RULE_KEY
from bidslate.operators.levels import attach_continent, with_wildcards
from bidslate.operators.relational import aggregate, with_sql_columns
from bidslate.operators.sessions import SESSION_ROW_KEY, VISIT_KEY, filter_to_window
from bidslate.settings import (
    BIDDER_COUNT,
    SMALL_THRESHOLDS,
    Run,
    Scoring,
    Strategy,
    Thresholds,
)
from bidslate.sources.inputs import InputReader
from bidslate.sources.keys import KeySet
from bidslate.sources.schemas import STATISTICS_SCHEMAS
from bidslate.sources.upserts import WeeklyPartitioner, UpsertTable
from bidslate.sources.warehouse import Warehouse
from bidslate.streaming.increments import AffectedLogs, SessionChangeFeed
from bidslate.streaming.log_index import placeholder_condition
from bidslate.streaming.runner import FILES_PER_BATCH, get_stream_warehouse

# Masks are random, so they distinguish the many visitors that share a placeholder id and avoid recomputing them all.
_SESSION_MASK_KEY = ("fs_session_id", "fs_clientservermask")

_DATE_PARTITIONER = WeeklyPartitioner("date")
_LAST_DATE_EXPR = "coalesce(date, previous_date)"


def stream_traffic_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the daily traffic table as auctions arrive."""
    warehouse = get_stream_warehouse(spark, run, f"traffic_stats/{run.variant}")
    partitioner = WeeklyPartitioner(
        f"IF({placeholder_condition('fs_session_id')}, NULL, {_LAST_DATE_EXPR})",
        index_by=["fs_session_id"],
    )
    schema = f"{_build_string_schema(VISIT_KEY)}, date date, previous_date date"
    visits = UpsertTable(warehouse, "visits", schema, VISIT_KEY, filing=partitioner)
    traffic = UpsertTable(
        warehouse,
        "traffic_stats",
        STATISTICS_SCHEMAS["traffic_stats"],
        TRAFFIC_KEY,
        filing=_DATE_PARTITIONER,
    )

    def update(logs: AffectedLogs, version: int) -> None:
        joined = visits.join_current(
            logs.traffic_visits(), version, logs.affected, "full"
        )
        changed = with_sql_columns(
            joined.filter("NOT (date <=> stored.date)"), previous_date="stored.date"
        )
        visits.commit(version, changed, deleted="date IS NULL")
        changelog_expr = "inline(array(struct(date, 1L AS weight), struct(previous_date AS date, -1L AS weight)))"
        changelog = (
            visits.changes(version)
            .selectExpr(*COHORT, changelog_expr)
            .filter("date IS NOT NULL")
        )
        deltas = aggregate(changelog, TRAFFIC_KEY, "sum(weight) AS session_count")
        _add_to_totals(
            traffic, version, deltas, KeySet(changelog, TRAFFIC_KEY, logs.scratch)
        )

    feed = SessionChangeFeed(
        InputReader(spark, data_dir),
        run.window,
        warehouse,
        "auctions",
        ["page_hits"],
        update,
    )
    return filter_to_window(traffic.read(feed.catch_up(files_per_batch)), run.window)


def stream_bidder_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the experiment sessions and the daily bidder statistics as wins arrive."""
    warehouse = get_stream_warehouse(spark, run, f"bidder_stats/{run.variant}")
    session_table = _open_session_table(warehouse)
    stats = UpsertTable(
        warehouse,
        "bidder_stats",
        STATISTICS_SCHEMAS["bidder_stats"],
        masks.STATS_KEY,
        filing=_DATE_PARTITIONER,
    )

    def update(logs: AffectedLogs, version: int) -> None:
        _apply_statistics_deltas(
            stats,
            version,
            _upsert_sessions(session_table, version, logs, run),
            logs,
            logs.tasks,
        )

    inputs = InputReader(spark, data_dir)
    feed = SessionChangeFeed(
        inputs,
        run.window,
        warehouse,
        "wins",
        ["auctions", "page_hits"],
        update,
        _SESSION_MASK_KEY,
    )
    window_stats = filter_to_window(
        stats.read(feed.catch_up(files_per_batch)), run.window
    )
    return masks.with_revenue(window_stats).selectExpr(*masks.STATS_COLUMNS)


def stream_serving_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    files_per_batch: int = FILES_PER_BATCH,
    thresholds: Thresholds = SMALL_THRESHOLDS,
    bidder_count: int = BIDDER_COUNT,
) -> DataFrame:
    """Update the serving table as auctions arrive, publishing the compact rules of the latest date that has any.

    Each version's inserts, updates and deletes are committed atomically, so readers never see a partial rule set.
    """
    scoring = Scoring(*thresholds)
    inputs = InputReader(spark, data_dir)
    rule_set = Strategy("compact", scoring, bidder_count=bidder_count).rule_set
    warehouse = get_stream_warehouse(
        spark, run, f"serving_rules/{run.variant}/{rule_set}"
    )
    country_map = inputs.lookup("country_map")
    session_table = _open_session_table(warehouse)
    global_stats = UpsertTable(
        warehouse,
        "worldwide_stats",
        STATISTICS_SCHEMAS["bidder_stats"],
        masks.STATS_KEY,
    )
    serving_table = UpsertTable(
        warehouse,
        "serving_rules",
        f"config_level bigint, {_build_string_schema(COHORT)}, date date, serve_date date, bidders_text string",
        RULE_KEY,
    )

    def compute_scores(stats: DataFrame, levels: int) -> DataFrame:
        eligible = attach_continent(
            scorer.filter_eligible_bidders(stats, run.excluded_bidders), country_map
        )
        moments = scorer.aggregate_hierarchy_moments(eligible, DAILY_HIERARCHY[:levels])
        return scorer.nest_scores(scorer.compute_bidder_rps(moments, [scoring]))

    def update(logs: AffectedLogs, version: int) -> None:
        changelog = _upsert_sessions(session_table, version, logs, run)
        _apply_statistics_deltas(
            global_stats,
            version,
            with_sql_columns(changelog, **dict.fromkeys(COHORT, "string(NULL)")),
            logs,
        )

        # Without smoothing, a date has rules if and only if the global level meets the thresholds.
        # Only the latest such date is scored at every level.
        scored_days = compute_scores(
            filter_to_window(global_stats.read(version + 1), run.window), levels=1
        )
        latest_date = literal(scored_days.selectExpr("max(date)").first()[0])
        latest_date_filter = (
            f"week = {period_start(latest_date, 'week')} AND date = {latest_date}"
        )
        keys = KeySet(
            session_table.read(version + 1, among=latest_date_filter),
            _SESSION_MASK_KEY,
            logs.scratch,
        )
        candidates = session_table.read(version + 1, only=keys)
        bidder_stats = masks.compute_bidder_statistics(
            candidates.filter(f"date = {latest_date}"), logs.codebook
        )
        stats = logs.scratch.store("newest_stats", bidder_stats)
        configs = scorer.with_bidders_text(
            scorer.select_top_bidders(
                compute_scores(stats, len(DAILY_HIERARCHY)), bidder_count
            )
        )
        rules = compaction.compact_by_country(
            logs.scratch.store("newest_configs", configs), country_map
        )
        _sync_rules(
            serving_table,
            version,
            with_sql_columns(with_wildcards(rules), serve_date="date_add(date, 1)"),
        )

    feed = SessionChangeFeed(
        inputs,
        run.window,
        warehouse,
        "auctions",
        ["wins", "page_hits"],
        update,
        _SESSION_MASK_KEY,
    )
    return serving_table.read(feed.catch_up(files_per_batch))


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


def _open_session_table(warehouse: Warehouse) -> UpsertTable:
    value_schema = "revenue_units bigint, ts timestamp, date date, previous_units bigint, previous_date date"
    schema = f"{_build_string_schema(SESSION_ROW_KEY)}, {value_schema}"
    partitioner = WeeklyPartitioner(_LAST_DATE_EXPR, index_by=_SESSION_MASK_KEY)
    return UpsertTable(
        warehouse, "experiment_sessions", schema, SESSION_ROW_KEY, filing=partitioner
    )


def _upsert_sessions(
    table: UpsertTable, version: int, logs: AffectedLogs, run: Run
) -> DataFrame:
    """Upsert the changed sessions and return a changelog of new rows with `weight` 1 and old rows with -1."""
    recomputed = logs.experiment_sessions(run.score_unwon).filter("date IS NOT NULL")
    joined = table.join_current(recomputed, version, logs.affected, "full")
    changed = joined.filter(
        "NOT (ts <=> stored.ts AND revenue_units <=> stored.revenue_units)"
    )
    updates = with_sql_columns(
        changed, previous_units="stored.revenue_units", previous_date="stored.date"
    )
    table.commit(version, updates, deleted="date IS NULL")
    new_row = "struct(date, revenue_units, 1L AS weight)"
    old_row = (
        "struct(previous_date AS date, previous_units AS revenue_units, -1L AS weight)"
    )
    return (
        table.changes(version)
        .selectExpr(*SESSION_ROW_KEY, f"inline(array({new_row}, {old_row}))")
        .filter("date IS NOT NULL")
    )


def _apply_statistics_deltas(
    table: UpsertTable,
    version: int,
    changelog: DataFrame,
    logs: AffectedLogs,
    tasks: int | None = None,
) -> None:
    deltas = masks.compute_bidder_statistics(
        changelog, logs.codebook, weight="weight", tasks=tasks
    )
    _add_to_totals(table, version, deltas, KeySet(changelog, TRAFFIC_KEY, logs.scratch))


def _add_to_totals(
    table: UpsertTable, version: int, deltas: DataFrame, cohorts: KeySet
) -> None:
    """Add `deltas` to the stored totals for their dates and `cohorts`, deleting rows left with no sessions."""
    changed = deltas.filter(" OR ".join(f"{name} != 0" for name in table.values))
    sums = {name: f"{name} + coalesce(stored.{name}, 0)" for name in table.values}
    table.commit(
        version,
        with_sql_columns(table.join_current(changed, version, cohorts), **sums),
        deleted="session_count = 0",
    )


def _sync_rules(table: UpsertTable, version: int, rules: DataFrame) -> None:
    """Commit the inserts, updates and deletes that make the table match `rules`."""
    joined = table.join_current(rules.selectExpr(*table.columns), version, how="full")
    changed = joined.filter(f"NOT (struct({', '.join(table.values)}) <=> stored)")
    table.commit(version, changed, deleted="bidders_text IS NULL")
