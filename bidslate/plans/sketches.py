"""Fast approximate aggregations using fixed-size sketches, which are built map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidslate.cohorts import CONTINENT, COUNTRY, DAILY_HIERARCHY
from bidslate.functions.dates import GRANULARITIES, case_by_granularity, period_start
from bidslate.functions.literals import literal
from bidslate.operators.auctions import parse_auctions, with_host
from bidslate.operators.levels import explode_levels, attach_continent, enumerate_levels
from bidslate.operators.relational import aggregate, with_sql_columns, cross_join_params
from bidslate.operators.sessions import filter_to_window
from bidslate.plans.logs import WindowedLogs
from bidslate.settings import Run
from bidslate.sources.inputs import InputReader
from bidslate.sources.warehouse import Warehouse, materialize

# 2^13 HyperLogLog buckets: at most 8 KB per sketch, and a standard error of about 1.2%.
_SESSION_SKETCH = "hll_sketch_agg(fs_session_id, 13) AS sessions"
_SESSION_ESTIMATE = "hll_sketch_estimate(hll_union_agg(sessions)) AS session_estimate"

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2_000


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions per ingestion date: globally, per continent and per country."""
    inputs = InputReader(spark, data_dir)
    country_sketches = aggregate(
        _read_auctions_with_session_id(inputs),
        ["partition_date", COUNTRY],
        "count(*) AS auctions",
        _SESSION_SKETCH,
    )
    with_continent = attach_continent(country_sketches, inputs.lookup("country_map"))
    return aggregate(
        explode_levels(
            with_continent, enumerate_levels(DAILY_HIERARCHY[:3]), allow_empty=True
        ),
        ["config_level", "partition_date", CONTINENT, COUNTRY],
        "sum(auctions) AS auction_count",
        _SESSION_ESTIMATE,
    )


def approx_period_domain_sessions(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Estimate distinct sessions per domain for weeks, months and quarters by merging stored daily sketches.

    Only daily partitions that are new, or have gained rows since they were sketched, are parsed. Sketches are
    retained after their source log is deleted.
    """
    inputs = InputReader(spark, data_dir)
    suffix_digest = inputs.lookup_digest(["public_suffixes"])
    row_counts = inputs.row_counts("auctions")
    auctions = WindowedLogs(inputs).with_domain(_read_auctions_with_session_id(inputs))
    daily_sketches = aggregate(
        auctions, ["partition_date", "domain"], _SESSION_SKETCH
    ).filter("domain IS NOT NULL")
    fingerprints = {
        day: f"{suffix_digest}-{row_count}" for day, row_count in row_counts.items()
    }
    warehouse = Warehouse.open(spark, run).stamped(
        lambda partition: fingerprints[partition["partition_date"]], reuse=True
    )
    partitions = [{"partition_date": day} for day in row_counts]
    warehouse.update(
        "daily_session_sketches",
        daily_sketches.hint("rebalance", "partition_date"),
        partitions,
    )
    stored_sketches = warehouse.read("daily_session_sketches", daily_sketches.schema)
    period_sketches = with_sql_columns(
        cross_join_params(
            stored_sketches, [{"granularity": name} for name in GRANULARITIES]
        ),
        period_start=case_by_granularity("granularity", period_start, "partition_date"),
    )
    return aggregate(
        period_sketches,
        ["granularity", "period_start", "domain"],
        "count(*) AS active_days",
        _SESSION_ESTIMATE,
    )


def approx_rtt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate round-trip time quantiles per country and device category, for validating the RTT band boundaries."""
    logs = WindowedLogs(InputReader(spark, data_dir))
    return _aggregate_quantiles(
        logs.with_device(logs.round_trip_times().filter("rtt >= 0")),
        [COUNTRY, "device_category"],
        "rtt",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95},
        "count(*) AS auction_count",
    )


def approx_session_revenue_quantiles(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Estimate weekly session revenue quantiles per winning bidder, to detect scores driven by a few sessions."""
    sessions = filter_to_window(
        WindowedLogs(InputReader(spark, data_dir), run.window).experiment_sessions(),
        run.window,
    )
    return _aggregate_quantiles(
        sessions,
        [f"{period_start('date', 'week')} AS week_start", "winning_bidder"],
        "revenue",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        "count(*) AS session_count",
        "max(revenue) AS max_revenue",
    )


def approx_heavy_domains(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Return domains with at least `min_percent` of a week's auctions, as candidates for domain-level configs.

    Counting per host before the shuffle is as cheap here as a frequent-items sketch, so the counts are exact.
    """
    logs = WindowedLogs(InputReader(spark, data_dir))
    week_expr = f"{period_start('partition_date', 'week')} AS week_start"
    host_counts = aggregate(
        with_host(logs.read("auctions")), [week_expr, "host"], "count(*) AS auctions"
    )
    hosts_with_domain = logs.suffixes.with_domain(host_counts).filter(
        "domain IS NOT NULL"
    )
    domain_counts = materialize(
        aggregate(
            hosts_with_domain,
            ["week_start", "domain"],
            "sum(auctions) AS auction_estimate",
        )
    )
    weekly_totals = F.broadcast(
        aggregate(domain_counts, ["week_start"], "sum(auction_estimate) AS week_total")
    )
    heavy_hitters = domain_counts.join(weekly_totals, "week_start").filter(
        f"auction_estimate * 100 >= week_total * {min_percent}"
    )
    return heavy_hitters.selectExpr(
        "week_start", "domain", "week_total", "auction_estimate"
    )


def _read_auctions_with_session_id(inputs: InputReader) -> DataFrame:
    return parse_auctions(inputs.log("auctions"), ["fs_session_id"]).filter(
        "fs_session_id != ''"
    )


def _aggregate_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: Mapping[str, float],
    *exact_aggs: str,
) -> DataFrame:
    percentiles_expr = f"percentile_approx({value}, {literal(list(quantiles.values()))}, {QUANTILE_ACCURACY})"
    return aggregate(
        df,
        keys,
        *exact_aggs,
        *(
            f"{percentiles_expr}[{index}] AS {name}"
            for index, name in enumerate(quantiles)
        ),
    )
