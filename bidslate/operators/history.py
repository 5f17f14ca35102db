"""Track day-to-day config changes. Every window here is partitioned by rule and ordered by date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidslate.cohorts import COHORT, DIMENSIONS
from bidslate.functions.bidders import sorted_difference
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause

RULE_KEY = ("config_level", *COHORT)
CONFIG_SERIES_KEY = ("config_level", *DIMENSIONS)


def compute_rule_changes(rules: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between the rule tables of consecutive calendar days."""
    window = over_clause(RULE_KEY, "date")
    lag_lead_df = with_sql_columns(
        rules.withColumn("latest_date", rules.selectExpr("max(date)").scalar()),
        yesterday=f"IF(lag(date) {window} = date_sub(date, 1), lag(bidders) {window}, NULL)",
        is_gone_tomorrow=f"date < latest_date AND NOT (lead(date) {window} <=> date_add(date, 1))",
    )
    upsert_sql = "struct(date, yesterday AS old, bidders AS new)"
    delete_sql = "struct(date_add(date, 1) AS date, IF(is_gone_tomorrow, bidders, NULL) AS old, NULL AS new)"
    transitions_df = lag_lead_df.selectExpr(
        *RULE_KEY, f"inline(array({upsert_sql}, {delete_sql}))"
    )
    return transitions_df.filter("NOT (old <=> new)").selectExpr(
        "date",
        *RULE_KEY,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
        f"{sorted_difference('new', 'old')} AS added",
        f"{sorted_difference('old', 'new')} AS removed",
    )


def extend_history(open_intervals: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history rows that newer configs extend, close or insert.

    Each row covers consecutive days with the same bidders, from `valid_from` to `last_date`. `valid_to` is the day
    after, or null if the interval reaches the latest date. Configs no newer than `open_intervals` are ignored.
    """
    high_water_mark = open_intervals.selectExpr("max(last_date)").scalar()
    new_days_df = (
        configs.withColumn("merged_through", high_water_mark)
        .filter("merged_through IS NULL OR date > merged_through")
        .selectExpr(
            *CONFIG_SERIES_KEY, "date AS valid_from", "date AS last_date", "bidders"
        )
    )
    intervals_df = new_days_df.unionByName(
        open_intervals.selectExpr(*new_days_df.columns)
    )
    window = over_clause(CONFIG_SERIES_KEY, "valid_from")
    extends_previous = f"lag(last_date) {window} = date_sub(valid_from, 1) AND lag(bidders) {window} = bidders"
    starts_df = with_sql_columns(
        intervals_df, run_start=f"IF({extends_previous}, NULL, valid_from)"
    )
    merged_df = aggregate(
        with_sql_columns(starts_df, run_start=f"max(run_start) {window}"),
        [*CONFIG_SERIES_KEY, "run_start AS valid_from", "bidders"],
        "max(last_date) AS last_date",
    )
    history_df = merged_df.withColumn(
        "latest_date", intervals_df.selectExpr("max(last_date)").scalar()
    )
    return with_sql_columns(
        history_df, valid_to="IF(last_date < latest_date, date_add(last_date, 1), NULL)"
    ).drop("latest_date")
