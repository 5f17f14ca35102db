"""Ingestion jobs that land the raw logs and derive typed columns, domains, devices and cohorts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from bidslate.cohorts import TRAFFIC_KEY
from bidslate.functions.literals import is_between, is_one_of, literal
from bidslate.functions.tags import COHORT_TAGS
from bidslate.operators.auctions import PARSED_COLUMNS, parse_auctions, with_host
from bidslate.operators.relational import aggregate, union_all
from bidslate.plans.logs import WindowedLogs
from bidslate.session import run_concurrently
from bidslate.settings import Run
from bidslate.sources.inputs import InputReader, count_by_day
from bidslate.sources.schemas import LOG_SCHEMAS
from bidslate.sources.warehouse import Warehouse


def parse_auction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each auction row into its event time, five tag values and two completeness flags."""
    return parse_auctions(InputReader(spark, data_dir).log("auctions")).selectExpr(
        *PARSED_COLUMNS
    )


def registered_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each host in the auction log to its registered domain using the public suffix rules."""
    logs = WindowedLogs(InputReader(spark, data_dir))
    hosts = aggregate(
        with_host(logs.read("auctions")), ["host"], "count(*) AS auction_count"
    )
    return logs.suffixes.with_domain(hosts).selectExpr(
        "host", "domain", "auction_count"
    )


def session_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one device class, operating system and device category for each session with page hits."""
    return WindowedLogs(InputReader(spark, data_dir)).session_devices()


def auction_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all auctions by date and cohort (country, domain, device category and round-trip time category)."""
    logs = WindowedLogs(InputReader(spark, data_dir))
    group_keys = ["date", "fs_session_id", "country_code", "domain", "rtt"]
    counts_by_session = aggregate(
        logs.auctions(tags=COHORT_TAGS), group_keys, "count(*) AS auction_count"
    )
    return aggregate(
        logs.with_cohort(counts_by_session),
        TRAFFIC_KEY,
        "sum(auction_count) AS auction_count",
    )


def land_partitioned_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    first_load_through: date = date(2024, 10, 4),
) -> DataFrame:
    """Write each log partitioned by arrival date, and list the partitions, flagging those in the run's window.

    A missing table is created from the rows through `first_load_through`. Later writes are append-only: new partitions
    are written in full, and existing partitions receive only their missing rows. A batch may therefore replay a day,
    extend it or contain only its late-arriving rows; a row identical to a stored row is treated as already loaded.
    Logs with missing or mistyped columns are rejected before any table is modified. The tables have the same names as
    the inputs, so together with the lookup tables they form a valid `data_dir`.
    """
    inputs = InputReader(spark, data_dir)
    batches = {name: inputs.checked_log(name) for name in LOG_SCHEMAS}
    warehouse = Warehouse.open(spark, run).within("logs")
    landed_logs = run_concurrently(
        spark,
        *(
            partial(upsert_log_partitions, warehouse, name, batch, first_load_through)
            for name, batch in batches.items()
        ),
    )
    log_rows = union_all(
        log.selectExpr(f"'{name}' AS log_name", "partition_date")
        for name, log in zip(LOG_SCHEMAS, landed_logs)
    )
    in_window = is_between(
        "partition_date", run.window.first_partition, run.window.last_partition
    )
    return aggregate(
        log_rows, log_rows.columns, "count(*) AS row_count", f"{in_window} AS in_window"
    )


def upsert_log_partitions(
    warehouse: Warehouse, name: str, delivery: DataFrame, first_load_through: date
) -> DataFrame:
    """Create the log table if needed, append the rows of `delivery` that it lacks, and return the updated table."""
    table = f"{name}.parquet"

    def rebalance_by_date(df: DataFrame) -> tuple[DataFrame, list[str]]:
        # Rebalancing keeps the file count per partition low while still splitting partitions too large for one task.
        return df.hint("rebalance", "partition_date"), ["partition_date"]

    def filter_dates(df: DataFrame, dates: Iterable[date]) -> DataFrame:
        return df.filter(is_one_of("partition_date", dates))

    is_first_load = not warehouse.is_finished(table)
    if is_first_load:
        warehouse.replace(
            table,
            *rebalance_by_date(
                delivery.filter(f"partition_date <= {literal(first_load_through)}")
            ),
        )
    existing_df = warehouse.read(table, LOG_SCHEMAS[name])
    incoming_dates = count_by_day(delivery).keys()
    overlapping_dates = incoming_dates & map(
        date.fromisoformat, warehouse.partition_values(table)
    )
    dates_to_compare = [] if is_first_load else overlapping_dates
    changed_dates = {
        day
        for day, _ in _compute_daily_checksums(filter_dates(delivery, dates_to_compare))
        - _compute_daily_checksums(filter_dates(existing_df, dates_to_compare))
    }
    if changed_dates or incoming_dates - overlapping_dates:
        missing_df = filter_dates(delivery, changed_dates).exceptAll(
            filter_dates(existing_df, changed_dates)
        )
        warehouse.append(
            table,
            *rebalance_by_date(
                filter_dates(delivery, incoming_dates - overlapping_dates).union(
                    missing_df
                )
            ),
        )
    return warehouse.read(table, LOG_SCHEMAS[name])


def _compute_daily_checksums(df: DataFrame) -> set[Row]:
    """Sum the row hashes per partition date, so that only partitions that differ are compared row by row."""
    return set(
        aggregate(
            df,
            ["partition_date"],
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38)))",
        ).collect()
    )
