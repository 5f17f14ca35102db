"""Classify sessions by device and by round-trip time (RTT)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.functions.literals import literal
from bidslate.operators.relational import aggregate, with_sql_columns
from bidslate.operators.rules import join_best_rule, label_by_range
from bidslate.operators.skew import PLACEHOLDER_IDS, salted_join_on_id

UNKNOWN = "unknown"

# Take each column's minimum per session independently, so the result does not depend on the order of the hits.
DEVICE_MEASURES = ("min(device_class) AS device_class", "min(os) AS os")

# Above this many band boundaries, testing them one by one costs more than keeping the exact RTT values.
MAX_ROUNDING_LIMITS = 64


def with_matching_rule(rows: DataFrame, device_rules: DataFrame) -> DataFrame:
    """Add `rule`: the `priority` and `device_category` of the matching rule with the lowest priority, or null."""
    # Bitwise negation reverses the order of the priorities without overflowing.
    rules_df = aggregate(
        device_rules,
        ["device_class", "os"],
        "max(struct(~priority, priority, device_category)) AS rule",
    )
    return join_best_rule(
        rows, rules_df, [("device_class", "os"), ("device_class",), ("os",), ()], "rule"
    )


def classify_devices(rows: DataFrame, device_rules: DataFrame) -> DataFrame:
    """Add `device_category` from the matching rule with the lowest priority. Null in a rule is a wildcard."""
    category_sql = f"coalesce(rule.device_category, '{UNKNOWN}') AS device_category"
    return with_matching_rule(rows, device_rules).selectExpr(
        "* EXCEPT (rule)", category_sql
    )


def session_devices(
    page_hits: DataFrame, device_rules: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per session id and `extra_keys`, with its device class, OS and device category."""
    sessions_df = aggregate(
        page_hits.filter("session_id IS NOT NULL"),
        ["session_id", *extra_keys],
        *DEVICE_MEASURES,
    )
    return classify_devices(sessions_df, device_rules)


def attach_device(
    rows: DataFrame,
    devices: DataFrame,
    device_rules: DataFrame,
    extra_keys: Sequence[str] = (),
    hot: Sequence[str] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Add `device_category` by joining the output of `session_devices` on `fs_session_id`.

    A session without page hits has no device class or OS, so it only matches rules with wildcards for both.
    """
    categories_df = devices.selectExpr(
        "session_id AS fs_session_id", *extra_keys, "device_category"
    )
    joined_df = salted_join_on_id(
        rows, categories_df, ["fs_session_id", *extra_keys], "left", hot
    )
    default_category_df = device_rules.filter(
        "device_class IS NULL AND os IS NULL"
    ).selectExpr(f"coalesce(min_by(device_category, priority), '{UNKNOWN}')")
    return joined_df.withColumn(
        "device_category", F.coalesce("device_category", default_category_df.scalar())
    )


def round_rtt(rows: DataFrame, rtt_bands: DataFrame) -> DataFrame:
    """Round `rtt` down to the nearest band boundary so rows aggregate and compress better. Categories are unaffected."""
    boundaries = (
        rtt_bands.selectExpr("explode(array(lo, hi)) AS rtt")
        .dropna()
        .distinct()
        .take(MAX_ROUNDING_LIMITS + 1)
    )
    if not 0 < len(boundaries) <= MAX_ROUNDING_LIMITS:
        return rows
    cases = (
        f"WHEN rtt >= {literal(boundary)} THEN {literal(boundary)}"
        for (boundary,) in sorted(boundaries, reverse=True)
    )
    return with_sql_columns(rows, rtt=f"CASE {' '.join(cases)} ELSE rtt END")


def classify_rtt(rows: DataFrame, rtt_bands: DataFrame) -> DataFrame:
    """Add `rtt_category` from the band that matches the row's device category and contains its `rtt`."""
    bands_df = rtt_bands.withColumnRenamed("rtt_category", "label")
    labelled_df = label_by_range(rows, bands_df, ["device_category"], "rtt")
    return labelled_df.selectExpr(
        "* EXCEPT (label)", f"coalesce(label, '{UNKNOWN}') AS rtt_category"
    )
