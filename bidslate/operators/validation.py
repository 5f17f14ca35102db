"""Data quality checks for log rows that the statistics would drop or misclassify.

Each `check_*` operator adds a `failed_checks` array column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from bidslate.functions.literals import literal
from bidslate.operators.relational import with_sql_columns

MAX_DAYS_LATE = 7


def _is_blank_sql(column: str) -> str:
    return f"coalesce({column}, '') = ''"


# For each log, maps the check name to the SQL condition that is true for failing rows.
CHECKS = {
    "auctions": {
        "bad_time": f"date IS NULL OR datediff(partition_date, date) NOT BETWEEN 0 AND {MAX_DAYS_LATE}",
        "no_placement": _is_blank_sql("placement_id"),
        "unmapped_country": "is_mapped IS NULL",
        "no_domain": "domain IS NULL",
        "no_session": _is_blank_sql("fs_session_id"),
        "bad_rtt": "rtt IS NULL",
        "experiment_gate": "NOT experiment_gate",
        "traffic_gate": "NOT traffic_gate",
    },
    "wins": {
        "no_key": f"{_is_blank_sql('auction_id')} OR {_is_blank_sql('placement_id')}",
        "unknown_bidder": "is_known IS NULL",
        "bad_cpm": "cpm IS NULL OR cpm < 0",
    },
    "page_hits": {
        "no_session": _is_blank_sql("session_id"),
        "no_device": f"{_is_blank_sql('device_class')} OR {_is_blank_sql('os')}",
    },
}


def check_auctions(auctions: DataFrame, country_map: DataFrame) -> DataFrame:
    """Run the auction checks. `auctions` must already be parsed and have `domain` and `rtt` columns."""
    mapped_countries = country_map.selectExpr(
        "geo_country AS country_code", "TRUE AS is_mapped"
    )
    return _with_failed_checks(
        auctions.join(mapped_countries, "country_code", "left"), CHECKS["auctions"]
    )


def check_wins(wins: DataFrame, bidder_positions: DataFrame) -> DataFrame:
    known_bidders = bidder_positions.selectExpr("bidder", "TRUE AS is_known").distinct()
    return _with_failed_checks(
        wins.join(known_bidders, "bidder", "left"), CHECKS["wins"]
    )


def check_page_hits(page_hits: DataFrame) -> DataFrame:
    return _with_failed_checks(page_hits, CHECKS["page_hits"])


def count_failures(checked_rows: DataFrame, check_names: Iterable[str]) -> DataFrame:
    """Return one row per check with the total and failed row counts, even for an empty log."""
    count_exprs = ", ".join(
        f"{literal(name)}, count_if(array_contains(failed_checks, {literal(name)}))"
        for name in check_names
    )
    totals = checked_rows.selectExpr(
        "count(*) AS row_count", f"map({count_exprs}) AS failures"
    )
    return totals.selectExpr(
        "row_count", "explode(failures) AS (check_name, failed_count)"
    )


def _with_failed_checks(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    failure_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in checks.items()
    )
    return with_sql_columns(df, failed_checks=f"array_compact(array({failure_exprs}))")
