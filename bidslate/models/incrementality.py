"""Ridge regression of session revenue on which bidders were called."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from bidslate.functions import money
from bidslate.operators.experiments import compute_pair_totals
from bidslate.operators.relational import with_sql_columns

_SCHEMA = (
    "device_category string, bidder string, added_rps double, intercept double, client_sessions bigint, "
    "session_count bigint"
)


def fit_added_rps(
    sessions: DataFrame, roster: Sequence[str], penalty: float
) -> DataFrame:
    """Estimate each bidder's incremental rps per device category. Bidders always or never called are omitted.

    A single pass reduces the sessions to the normal equations, which have one row per bidder and are solved exactly.
    The equations are centred so that the intercept is not penalized.
    """
    rps_per_unit = money.RPS_SESSIONS / money.UNITS_PER_REVENUE

    def solve_ridge(pairs: pd.DataFrame) -> pd.DataFrame:
        session_count = pairs["n_all"].iloc[0]
        rps_sum = pairs["units_all"].iloc[0] * rps_per_unit
        diagonal = pairs[
            (pairs["bidder_a"] == pairs["bidder_b"])
            & pairs["n_both"].between(1, session_count - 1)
        ]
        bidders = diagonal["bidder_a"].to_list()
        call_counts = diagonal["n_both"].to_numpy(float)
        triangular_counts = pairs.pivot(
            index="bidder_a", columns="bidder_b", values="n_both"
        ).loc[bidders, bidders]
        gram_matrix = np.fmax(
            triangular_counts.to_numpy(float), triangular_counts.to_numpy(float).T
        )
        coefficients = np.linalg.solve(
            gram_matrix
            - np.outer(call_counts, call_counts) / session_count
            + penalty * np.eye(len(bidders)),
            diagonal["units_both"].to_numpy() * rps_per_unit
            - call_counts * rps_sum / session_count,
        )
        return pd.DataFrame(
            {
                "device_category": diagonal["segment"],
                "bidder": diagonal["bidder_a"],
                "added_rps": coefficients,
                "intercept": (rps_sum - call_counts @ coefficients) / session_count,
                "client_sessions": diagonal["n_both"],
                "session_count": session_count,
            }
        )

    fitted = (
        compute_pair_totals(sessions, roster, segment="device_category")
        .groupBy("segment")
        .applyInPandas(solve_ridge, _SCHEMA)
    )
    return with_sql_columns(
        fitted,
        added_rps=money.zero_if_negligible("added_rps"),
        intercept=money.zero_if_negligible("intercept"),
    )
