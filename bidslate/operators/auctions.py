"""Parse raw auction rows into typed columns, resolve registered domains and join winning bids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.functions import urls
from bidslate.functions.dates import event_timestamp, utc_date
from bidslate.functions.tags import (
    EXPERIMENT_TAGS,
    TRAFFIC_TAGS,
    has_required_tag_count,
    join_tags,
    extract_tag_value,
)
from bidslate.operators.relational import aggregate, with_sql_columns_once
from bidslate.operators.skew import PLACEHOLDER_IDS, salted_join_on_id

PARSED_COLUMNS = (
    "partition_date",
    "ts",
    "date",
    "placement_id",
    "country_code",
    *EXPERIMENT_TAGS,
    "experiment_gate",
    "traffic_gate",
)


def with_event_time(auctions: DataFrame) -> DataFrame:
    """Add `ts` and its UTC `date`."""
    timestamp = event_timestamp("server_time")
    return auctions.selectExpr(
        "*", f"{timestamp} AS ts", f"{utc_date(timestamp)} AS date"
    )


def parse_auctions(
    auctions: DataFrame, tags: Sequence[str] = EXPERIMENT_TAGS
) -> DataFrame:
    """Add event time, country, the two tag completeness flags and a column for each of the `tags`."""
    flagged = with_event_time(auctions).selectExpr(
        "*",
        "iso AS country_code",
        f"{has_required_tag_count('kvps', EXPERIMENT_TAGS)} AS experiment_gate",
        f"{has_required_tag_count('kvps', TRAFFIC_TAGS)} AS traffic_gate",
    )
    return with_sql_columns_once(
        flagged, **{key: extract_tag_value(join_tags("kvps"), key) for key in tags}
    )


def with_host(df: DataFrame) -> DataFrame:
    """Add `host`, extracted from `page_url`."""
    with_address = df.selectExpr("*", f"{urls.host_and_port('page_url')} AS address")
    return with_sql_columns_once(
        with_address, host=urls.normalize_host("address")
    ).drop("address")


class SuffixRules:
    """Public suffix rules: plain (`co.example`), wildcard (`*.zone.test`) or exception (`!city.zone.test`).

    Rules are indexed by their literal ending. A host probes the index once for each length of ending in the list,
    a handful at most, so resolving domains neither shuffles the log nor needs a table of all its hosts.
    """

    def __init__(self, public_suffixes: DataFrame):
        patterns = public_suffixes.selectExpr(
            "startswith(rule, '!') AS is_exception",
            "regexp_replace(rule, '^!', '') AS pattern",
        ).selectExpr(
            "is_exception",
            f"{urls.label_count('pattern')} AS labels",
            r"pattern RLIKE r'^\*(\.|\z)' AS is_wildcard",
            r"regexp_replace(pattern, r'^\*(\.|\z)', '') AS ending",
            f"pattern = '' OR {urls.has_empty_label('pattern')} AS is_malformed",
        )
        self._depths = sorted(
            patterns.selectExpr(
                "collect_set(labels - CAST(is_wildcard AS int))"
            ).first()[0]
        )
        self._endings = aggregate(
            patterns.filter("NOT is_malformed"),
            ["ending"],
            "max(struct(is_exception, labels)) FILTER (WHERE NOT is_wildcard) AS plain",
            "max(struct(is_exception, labels)) FILTER (WHERE is_wildcard) AS wildcard",
        )

    def with_domain(self, df: DataFrame) -> DataFrame:
        """Add `domain`: the public suffix of `host` plus one label. Exceptions take precedence, then longer rules."""
        input_columns = df.columns
        df = df.selectExpr("*", f"{urls.label_count('host')} AS host_labels")
        matches = []
        for depth in self._depths or [1]:
            suffixes = self._endings.toDF(
                f"ending_{depth}", f"plain_{depth}", f"wildcard_{depth}"
            )
            df = df.join(
                suffixes,
                F.expr(f"{urls.last_labels('host', depth)} = ending_{depth}"),
                "left",
            )
            matches += [
                f"plain_{depth}",
                f"IF(wildcard_{depth}.labels <= host_labels, wildcard_{depth}, NULL)",
            ]
        df = df.selectExpr("*", f"greatest({', '.join(matches)}) AS prevailing")
        label_count = "prevailing.labels + IF(prevailing.is_exception, 0, 1)"
        is_registered = (
            f"{label_count} <= host_labels AND NOT {urls.has_empty_label('host')}"
        )
        return df.selectExpr(
            *input_columns,
            f"IF({is_registered}, {urls.last_labels('host', label_count)}, NULL) AS domain",
        )


def win_totals(wins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per auction, placement and winner, with `win_count` and `revenue_units`.

    Joining auctions to these totals gives the same sums as joining to individual wins, but avoids a many-to-many
    explosion: an id duplicated in both logs costs the sum of its row counts instead of their product.
    """
    return merge_win_totals(to_single_win_totals(wins, by), by)


def to_single_win_totals(wins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each win with non-null auction and placement ids to a `win_totals` row with a count of one."""
    return wins.filter(
        "auction_id IS NOT NULL AND placement_id IS NOT NULL"
    ).selectExpr(
        "auction_id AS fs_auction_id",
        "placement_id",
        *by,
        "bidder AS winning_bidder",
        "1L AS win_count",
        "cpm AS revenue_units",
    )


def merge_win_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate any mix of single wins and partial totals into `win_totals`."""
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in ("win_count", "revenue_units")
    )
    return aggregate(
        totals, ["fs_auction_id", "placement_id", *by, "winning_bidder"], *sum_exprs
    )


def attach_wins(
    auctions: DataFrame,
    totals: DataFrame,
    keep_unwon: bool,
    by: Sequence[str] = (),
    hot_ids: Sequence[str] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Join parsed auctions to their `win_totals`. With `keep_unwon`, auctions without a win are kept with null totals."""
    return salted_join_on_id(
        auctions,
        totals,
        ["fs_auction_id", "placement_id", *by],
        "left" if keep_unwon else "inner",
        hot_ids,
    )
