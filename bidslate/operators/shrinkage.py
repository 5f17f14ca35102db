"""Hierarchical shrinkage for low-traffic cohorts: each estimate is shrunk towards that of its parent cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import COUNTRY, DAILY_PARENTS, DIMENSIONS, DOMAIN
from bidslate.functions import money
from bidslate.functions.literals import is_one_of
from bidslate.operators.relational import (
    with_sql_columns,
    over_clause,
    prefix_with_hash,
)
from bidslate.operators.skew import broadcast_if_small

PRIOR_SESSIONS = 200

_COUNTRY_PATH = (0, 1, 2)
_GENERAL_PATH = (0, 1, 2, 3, 4)
_SITE_PATH = (5, 6, 7)


def shrink_scores(
    moments: DataFrame, prior_sessions: int = PRIOR_SESSIONS
) -> DataFrame:
    """Add `rps` and `shrunk_rps`, which blends in `prior_sessions` pseudo-sessions at the parent's shrunk rps.

    Per bidder and day, the lookup tables bound both the number of non-site cohorts and the number of cohorts within
    one site and country. Each such group is processed in one sorted window partition, and sites get their country's
    prior through a broadcast join if it is small enough. `moments` is scanned once per hierarchy path, so its source
    statistics should be materialized.
    """
    bidder_rps = with_sql_columns(
        moments, rps=money.rps("revenue_units", "session_count")
    )

    def shrink_sql(prior_rps: str) -> str:
        return f"(rps * session_count + {prior_sessions} * {prior_rps}) / (session_count + {prior_sessions})"

    def shrink_along_path(
        df: DataFrame, partition_keys: Sequence[str], path: Sequence[int], root_rps: str
    ) -> DataFrame:
        """Shrink level by level. Nulls sort first, so a row's parent is the last preceding row at the parent level."""
        df = with_sql_columns(
            df.filter(is_one_of("config_level", path)), shrunk_rps=root_rps
        )
        running_window = over_clause(
            prefix_with_hash(partition_keys),
            ", ".join(DIMENSIONS),
            "ROWS UNBOUNDED PRECEDING",
        )
        for level in path[1:]:
            parent_rps = f"last(IF(config_level = {DAILY_PARENTS[level]}, shrunk_rps, NULL), TRUE) {running_window}"
            df = with_sql_columns(
                df,
                shrunk_rps=f"IF(config_level = {level}, {shrink_sql(parent_rps)}, shrunk_rps)",
            )
        return df

    bidder_day_key = ["date", "bidder"]
    non_site_rows = bidder_rps.filter(f"{DOMAIN} IS NULL")
    country_rows = shrink_along_path(
        non_site_rows, bidder_day_key, _COUNTRY_PATH, "rps"
    ).filter(f"config_level = {_COUNTRY_PATH[-1]}")
    priors = broadcast_if_small(
        country_rows.selectExpr(*bidder_day_key, COUNTRY, "shrunk_rps AS country_rps")
    )
    site_rows = bidder_rps.filter(f"{DOMAIN} IS NOT NULL").join(
        priors, [*bidder_day_key, COUNTRY]
    )
    return shrink_along_path(
        non_site_rows, bidder_day_key, _GENERAL_PATH, "rps"
    ).unionByName(
        shrink_along_path(
            site_rows,
            [*bidder_day_key, COUNTRY, DOMAIN],
            _SITE_PATH,
            shrink_sql("country_rps"),
        ).drop("country_rps")
    )
