"""One-dimensional k-means on the logarithm of round-trip times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from bidslate.operators.relational import aggregate

MAX_PLAUSIBLE_RTT = 60_000

# Initial centroid of each band, as a round-trip time in milliseconds.
INITIAL_CENTROIDS = {"fast": 100, "medium": 300, "slow": 900}


def fit_bands(rtt_df: DataFrame, iterations: int) -> DataFrame:
    """Cluster round-trip times into bands for each device category, from rows with `rtt` and `auction_count`.

    Times are integer milliseconds, so Spark reduces any number of auctions to an exact histogram of at most
    `MAX_PLAUSIBLE_RTT + 1` rows per category, and k-means runs on that histogram.
    """
    band_names = np.array(list(INITIAL_CENTROIDS))
    initial_centroids = np.log1p(list(INITIAL_CENTROIDS.values()))

    def fit(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("rtt")
        points = np.log1p(histogram["rtt"].to_numpy())
        counts = histogram["auction_count"].to_numpy()
        centroids = initial_centroids
        for _ in range(iterations):
            nearest = np.abs(points[:, None] - centroids).argmin(axis=1)
            cluster_sizes = np.bincount(nearest, counts, len(centroids))
            means = np.bincount(nearest, counts * points, len(centroids)) / np.maximum(
                cluster_sizes, 1
            )
            centroids = np.where(cluster_sizes > 0, means, centroids)
        clustered = histogram.assign(
            rtt_category=band_names[nearest], centre_rtt=np.expm1(centroids)[nearest]
        )
        return clustered.groupby(
            ["device_category", "rtt_category"], as_index=False
        ).agg(
            auction_count=("auction_count", "sum"),
            min_rtt=("rtt", "min"),
            max_rtt=("rtt", "max"),
            centre_rtt=("centre_rtt", "first"),
        )

    valid_df = rtt_df.where(f"rtt BETWEEN 0 AND {MAX_PLAUSIBLE_RTT}")
    histograms_df = aggregate(
        valid_df, ["device_category", "rtt"], "sum(auction_count) AS auction_count"
    )
    return histograms_df.groupBy("device_category").applyInPandas(
        fit,
        "device_category string, rtt_category string, auction_count bigint, min_rtt bigint, max_rtt bigint, "
        "centre_rtt double",
    )
