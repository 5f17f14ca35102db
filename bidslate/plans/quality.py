"""Data quality jobs for the raw logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidslate.cohorts import COHORT
from bidslate.functions import money
from bidslate.operators import masks, skew, validation
from bidslate.operators.auctions import parse_auctions, with_event_time
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    over_clause,
    union_all,
)
from bidslate.plans.logs import WindowedLogs
from bidslate.plans.study import StageBuilder
from bidslate.session import run_concurrently
from bidslate.settings import Run
from bidslate.sources.inputs import InputReader
from bidslate.sources.schemas import LOG_SCHEMAS
from bidslate.sources.warehouse import Warehouse, materialize


def validate_logs(spark: SparkSession, data_dir: str, *, run: Run = Run()) -> DataFrame:
    """Split each log into passing and quarantined rows, and count the failures of every check.

    Each row is written once, unchanged and with its `failed_checks`, to the `verdict=passed` or `verdict=quarantined`
    partition of `validated/<log>`.
    """
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.open(spark, run).within("validated")
    raw_logs = {name: inputs.checked_log(name) for name in LOG_SCHEMAS}
    checked_logs = {
        "auctions": validation.check_auctions(
            WindowedLogs(inputs).auctions(), inputs.lookup("country_map")
        ),
        "wins": validation.check_wins(
            raw_logs["wins"], inputs.lookup("bidder_positions")
        ),
        "page_hits": validation.check_page_hits(raw_logs["page_hits"]),
    }

    def write_and_count_failures(name: str) -> DataFrame:
        verdict_expr = "IF(size(failed_checks) = 0, 'passed', 'quarantined') AS verdict"
        df = checked_logs[name].selectExpr(
            *raw_logs[name].columns, "failed_checks", verdict_expr
        )
        warehouse.replace(name, df, partition_by=["verdict"])
        counts = validation.count_failures(
            warehouse.read(name, df.schema), validation.CHECKS[name]
        )
        return counts.selectExpr(
            f"'{name}' AS log_name", "check_name", "row_count", "failed_count"
        )

    return union_all(
        run_concurrently(
            spark, *(partial(write_and_count_failures, name) for name in LOG_SCHEMAS)
        )
    )


def win_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wins by how many auctions they match, to show the revenue that the join drops or double-counts."""
    inputs = InputReader(spark, data_dir)
    auctions = parse_auctions(inputs.log("auctions"), ["fs_auction_id"])
    auction_counts = aggregate(
        auctions,
        ["fs_auction_id AS auction_id", "placement_id"],
        "count(*) AS auctions",
    )
    hot_ids = skew.hot_ids(inputs.sample("wins"), ["auction_id"])
    join_keys = ["auction_id", "placement_id"]
    wins = skew.salted_join_on_id(
        inputs.log("wins"),
        skew.disable_broadcast(auction_counts),
        join_keys,
        "left",
        hot_ids,
    )
    outcome_expr = """CASE WHEN auction_id IS NULL OR placement_id IS NULL THEN 'no_key'
                      WHEN auctions IS NULL THEN 'orphan' WHEN auctions = 1 THEN 'single' ELSE 'multiple' END"""
    paired_units_expr = f"coalesce(sum({money.to_wide_decimal('cpm')} * auctions), 0)"
    return aggregate(
        wins,
        ["partition_date", "bidder", f"{outcome_expr} AS outcome"],
        "count(*) AS win_count",
        f"{money.revenue('coalesce(sum(cpm), 0)')} AS revenue",
        f"{money.revenue(paired_units_expr)} AS paired_revenue",
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late each date's auctions arrived, to check whether one trailing partition is enough."""
    auctions = with_event_time(InputReader(spark, data_dir).log("auctions")).filter(
        "date IS NOT NULL"
    )
    counts = aggregate(
        auctions,
        ["date", "bigint(datediff(partition_date, date)) AS days_late"],
        "count(*) AS row_count",
    )
    cumulative_window = over_clause(["date"], "days_late")
    total_window = over_clause(["date"])
    return with_sql_columns(
        counts,
        arrived_share=f"sum(row_count) {cumulative_window} / sum(row_count) {total_window}",
    )


def mask_decoding_audit(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Report how each mask position and character was decoded, with its session count and date range.

    A null bidder or status means the lookup tables are out of date. Rows where `logged_status` and `status` differ
    show what the overrides changed.
    """
    stages = StageBuilder(spark, data_dir, run)
    return aggregate(
        stages.logs.codebook.decode(
            masks.count_mask_exposures(stages.sessions, ["date"])
        ),
        ["position", "mask_value", "bidder", "logged_status", "status"],
        "sum(session_count) AS session_count",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )


def derive_status_overrides(
    spark: SparkSession, data_dir: str, *, run: Run = Run(), min_wins: int = 3
) -> DataFrame:
    """Propose status overrides for the days on which a bidder logged as disabled kept winning.

    A day is flagged if the bidder's disabled sessions have at least `min_wins` wins and at least half its client-side
    win rate. Each range of consecutive flagged days becomes one proposal, whose `uncovered_days` counts the days that
    the manual overrides miss. Proposals are written to `proposed_status_overrides`, with the schema of the
    `status_overrides` lookup.
    """
    stages = StageBuilder(spark, data_dir, run)
    codebook = stages.logs.codebook
    pooled_sessions = with_sql_columns(
        stages.sessions, **dict.fromkeys(COHORT, "string(NULL)")
    )
    bidder_stats = with_sql_columns(
        masks.compute_bidder_statistics(
            pooled_sessions, codebook.without_overrides()
        ).filter("bidder IS NOT NULL"),
        client_wins=f"sum(IF(status = 'client', wins, 0)) {over_clause(['bidder'])}",
        client_sessions=f"sum(IF(status = 'client', session_count, 0)) {over_clause(['bidder'])}",
    )
    meets_min_win_rate = f"{money.to_wide_decimal('2 * wins')} * client_sessions >= {money.to_wide_decimal('client_wins')} * session_count"
    flagged_days = codebook.override(
        bidder_stats.filter(
            f"status = 'disabled' AND wins >= {min_wins} AND {meets_min_win_rate}"
        )
    )
    date_ranges = aggregate(
        with_sql_columns(
            flagged_days,
            streak=f"date_sub(date, row_number() {over_clause(['bidder'], 'date')})",
        ),
        ["bidder", "streak"],
        "min(date) AS valid_from",
        "date_add(max(date), 1) AS valid_to",
        "sum(session_count) AS session_count",
        "sum(wins) AS wins",
        f"{money.revenue('sum(revenue_units)')} AS revenue",
        "count_if(status != 'client') AS uncovered_days",
    )
    report = materialize(date_ranges.drop("streak"))
    proposed_overrides = with_sql_columns(
        report.select("bidder", "valid_from", "valid_to"),
        from_status="'disabled'",
        to_status="'client'",
    )
    stages.warehouse.replace("proposed_status_overrides", proposed_overrides)
    return report
