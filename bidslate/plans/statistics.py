"""Jobs that build and maintain the session, bidder and traffic base tables used by all downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from bidslate.functions import money
from bidslate.functions.literals import is_between, is_one_of, translate
from bidslate.operators import masks, sessions
from bidslate.operators.relational import aggregate, union_all
from bidslate.plans.logs import WindowedLogs
from bidslate.plans.study import StageBuilder
from bidslate.session import run_concurrently
from bidslate.settings import Run, RunWindow
from bidslate.sources.inputs import InputReader
from bidslate.sources.schemas import LOG_SCHEMAS, STATISTICS_SCHEMAS
from bidslate.sources.warehouse import Partition, Warehouse, scratch_folder

CHUNK_DAYS = 5
MIN_DAYS_FOR_CHUNKING = 10
BACKFILL_TABLES = ("experiment_sessions", "bidder_stats", "traffic_stats")


def experiment_sessions(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Write the experiment sessions: one row per session, mask, cohort and winning bidder, with its revenue."""
    return StageBuilder(
        spark, data_dir, run, keep={"experiment_sessions"}
    ).sessions.selectExpr(*sessions.SESSION_COLUMNS)


def bidder_stats(
    spark: SparkSession, data_dir: str, *, run: Run = Run(), keep_unwon: bool = False
) -> DataFrame:
    """Write daily session counts, wins, revenue and squared revenue per bidder, status and cohort.

    With `keep_unwon`, auctions without a winner are included, and the results are written to separate tables.
    """
    stages = StageBuilder(
        spark,
        data_dir,
        run,
        keep={"experiment_sessions", "experiment_sessions_with_unwon", "bidder_stats"},
    )
    if keep_unwon:
        stats_df = masks.compute_bidder_statistics(
            stages.sessions_with_unwon, stages.logs.codebook, tasks=stages.tasks
        )
        return stages.warehouse.store("bidder_stats_with_unwon", stats_df).selectExpr(
            *masks.STATS_COLUMNS
        )
    return stages.bidder_stats.selectExpr(*masks.STATS_COLUMNS)


def bidder_stats_with_unwon(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Write bidder statistics that include sessions without revenue."""
    return bidder_stats(spark, data_dir, run=run, keep_unwon=True)


def traffic_stats(spark: SparkSession, data_dir: str, *, run: Run = Run()) -> DataFrame:
    """Write daily session counts per cohort for the traffic a policy would serve: the experiment and optimised groups."""
    return StageBuilder(spark, data_dir, run).traffic


def backfill_session_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(days=190, reuse=True),
    chunks_per_pass: int = 4,
) -> DataFrame:
    """Backfill the session, bidder and traffic tables in five-day chunks, and return totals per date.

    Each chunk reads only its own partitions and the next one, so a session that crosses a chunk boundary can be
    counted in both chunks. Each batch of up to `chunks_per_pass` chunks shares one scan of the logs and completes
    together, so an interruption loses at most one batch. Rerun with `reuse` to compute only the chunks that are
    incomplete or whose inputs have changed. The tables are written to the run's `backfill` directory, which later
    runs can pass as `statistics`.
    """
    inputs = InputReader(spark, data_dir)
    chunks = run.window.chunks(
        run.days if run.days < MIN_DAYS_FOR_CHUNKING else CHUNK_DAYS
    )
    lookup_digest, *log_row_counts = run_concurrently(
        spark,
        inputs.lookup_digest,
        *(partial(inputs.row_counts, name, run.window) for name in LOG_SCHEMAS),
    )
    row_counts = {
        c.last_date: sum(
            counts.get(day, 0) for counts in log_row_counts for day in c.partitions
        )
        for c in chunks
    }
    warehouse = Warehouse.open(spark, run).within(f"{run.folder}/backfill")
    warehouse = warehouse.stamped(
        lambda partition: f"{lookup_digest}-{row_counts[partition['chunk_end']]}"
    )
    pending = [
        chunk
        for chunk in chunks
        if not all(
            warehouse.is_reusable(name, {"chunk_end": chunk.last_date})
            for name in BACKFILL_TABLES
        )
    ]
    # Empty chunks add no work, so append them all to the last batch.
    *batches, last_batch = list(
        batched(
            (chunk for chunk in pending if row_counts[chunk.last_date]), chunks_per_pass
        )
    ) or [()]
    last_batch += tuple(chunk for chunk in pending if not row_counts[chunk.last_date])
    for batch in filter(None, [*batches, last_batch]):
        logs = ChunkedLogs(inputs, batch)
        partitions = [{"chunk_end": chunk.last_date} for chunk in batch]
        _overwrite_statistics(
            logs, logs.is_dated_in_own_chunk, warehouse, BACKFILL_TABLES, partitions
        )

    def read_metrics(
        table_name: str, metric_column: str, *select_exprs: str
    ) -> DataFrame:
        df = warehouse.read(
            table_name, f"date date, {metric_column} bigint, chunk_end date"
        )
        return df.selectExpr("date", "chunk_end", *select_exprs)

    metrics_df = union_all(
        [
            read_metrics(
                "experiment_sessions",
                "revenue_units",
                "1 AS session_rows",
                "revenue_units",
            ),
            read_metrics(
                "bidder_stats", "session_count", "session_count AS bidder_sessions"
            ),
            read_metrics(
                "traffic_stats", "session_count", "session_count AS traffic_sessions"
            ),
        ]
    )
    return aggregate(
        metrics_df.fillna(0),
        ["date", "chunk_end"],
        "sum(session_rows) AS session_rows",
        f"{money.revenue('sum(revenue_units)')} AS revenue",
        "sum(bidder_sessions) AS bidder_sessions",
        "sum(traffic_sessions) AS traffic_sessions",
    )


def refresh_recent_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    recent_days: int = 5,
    first_load_days_ago: int = 3,
) -> DataFrame:
    """Incrementally refresh the date-partitioned bidder and traffic tables, and return totals per table and date.

    Late-arriving rows change recent days, so those partitions are recomputed and overwritten; older ones are left
    unchanged. Older partitions missing from the window, on an initial load or after missed runs, are backfilled
    first, as of `first_load_days_ago`. The tables are written to the warehouse's `daily` directory, which later
    runs can pass as `statistics`.
    """
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.open(spark, run).within("daily")
    recent_window = RunWindow.before(run.processing_date, recent_days, lead_days=1)

    def is_loaded(day: date) -> bool:
        return all(
            warehouse.is_finished(name, {"date": day}) for name in STATISTICS_SCHEMAS
        )

    if missing_dates := [
        day
        for day in run.window.dates
        if day < recent_window.first_date and not is_loaded(day)
    ]:
        as_of_date = max(
            missing_dates[-1], run.window.last_date - timedelta(first_load_days_ago)
        )
        lead_days = int(is_loaded(missing_dates[0] - timedelta(1)))
        refresh_days(
            inputs,
            warehouse,
            RunWindow(missing_dates[0], as_of_date, lead_days),
            missing_dates,
        )
    refresh_days(inputs, warehouse, recent_window, recent_window.dates)

    stats_df = union_all(
        warehouse.read(name, schema).selectExpr(f"'{name}' AS table_name", "*")
        for name, schema in STATISTICS_SCHEMAS.items()
    )
    return aggregate(
        stats_df,
        ["table_name", "date"],
        "count(*) AS row_count",
        "sum(session_count) AS session_count",
        f"{money.revenue('sum(revenue_units)')} AS revenue",
    )


def refresh_days(
    inputs: InputReader, warehouse: Warehouse, window: RunWindow, dates: Sequence[date]
) -> None:
    """Overwrite only the given date partitions of the bidder and traffic tables, using the window's logs."""
    partitions = [{"date": day} for day in dates]
    _overwrite_statistics(
        WindowedLogs(inputs, window),
        is_one_of("date", dates),
        warehouse,
        list(STATISTICS_SCHEMAS),
        partitions,
    )


class ChunkedLogs(WindowedLogs):
    """Reads the logs for several chunks at once. Rows in a shared partition are duplicated for each `chunk_end`."""

    scope = ("chunk_end",)

    def __init__(self, inputs: InputReader, chunks: Sequence[RunWindow]):
        super().__init__(inputs)
        self.chunks = chunks

    @property
    def days(self) -> set[date]:
        return {day for chunk in self.chunks for day in chunk.partitions}

    def read(self, name: str) -> DataFrame:
        chunk_ends_by_partition: dict[object, list[object]] = {}
        for chunk in self.chunks:
            for day in chunk.partitions:
                chunk_ends_by_partition.setdefault(day, []).append(chunk.last_date)
        partition_filter = " OR ".join(
            is_between("partition_date", c.first_partition, c.last_partition)
            for c in self.chunks
        )
        log_df = self.inputs.log(name).filter(partition_filter)
        return log_df.selectExpr(
            "*",
            f"explode({translate('partition_date', chunk_ends_by_partition)}) AS chunk_end",
        )

    @property
    def is_dated_in_own_chunk(self) -> str:
        chunk_start = translate(
            "chunk_end", {chunk.last_date: chunk.first_date for chunk in self.chunks}
        )
        return f"date BETWEEN {chunk_start} AND chunk_end"


def _overwrite_statistics(
    logs: WindowedLogs,
    date_filter: str,
    warehouse: Warehouse,
    names: Sequence[str],
    partitions: Sequence[Partition],
) -> None:
    """Overwrite the given partitions of the named tables, using a single scan of the logs."""
    with scratch_folder(warehouse.spark) as temp_dir:
        materialize = partial(Warehouse(warehouse.spark, temp_dir).store, "activity")
        if "experiment_sessions" in names:
            activity = materialize(logs.session_activity())
            won_df, visits_df = sessions.get_won_sessions(
                activity
            ), sessions.traffic_visits(activity, "traffic_ts", logs.scope)
        else:
            activity = materialize(logs.anonymous_activity())
            won_df, visits_df = sessions.get_anonymous_sessions(
                activity
            ), sessions.get_anonymous_visits(activity, logs.scope)
        won_df, visits_df = won_df.filter(date_filter), visits_df.filter(date_filter)
        tables = {
            "experiment_sessions": won_df,
            "bidder_stats": masks.compute_bidder_statistics(
                won_df, logs.codebook, by=logs.scope, tasks=logs.tasks
            ),
            "traffic_stats": sessions.count_daily_traffic(
                visits_df, by=logs.scope
            ).hint("rebalance", *partitions[0]),
        }
        writes = (
            partial(warehouse.replace_partitions, name, tables[name], partitions)
            for name in names
        )
        run_concurrently(warehouse.spark, *writes)
