"""K-means clustering of sites by their win profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from bidslate.functions.literals import matrix_literal
from bidslate.operators.relational import aggregate, with_sql_columns

# Shares are summed as fixed-point integers so that centroids do not depend on row order.
_FIXED_POINT_SCALE = 10**9


def build_win_profiles(wins: DataFrame, roster: Column) -> DataFrame:
    """Return one row per domain with its total `wins` and `profile`, a vector of each roster bidder's win share."""
    valid_wins = wins.filter("domain IS NOT NULL AND wins > 0")
    sites = aggregate(
        aggregate(valid_wins, ["domain", "bidder"], "sum(wins) AS wins"),
        ["domain"],
        "sum(wins) AS wins",
        "map_from_entries(collect_list(struct(bidder, wins))) AS won_by",
    )
    shares = "transform(roster, bidder -> coalesce(try_element_at(won_by, bidder), 0) / wins)"
    return sites.withColumn("roster", roster).selectExpr(
        "domain", "wins", f"{shares} AS profile"
    )


def fit_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, initialized from the sites with the most wins.

    MLlib's k-means does not accept initial centroids, and its random initialization depends on the partitioning.
    """
    seeds = profiles.orderBy(profiles.wins.desc(), "domain").take(num_clusters)
    centroids = np.array([seed.profile for seed in seeds])
    if len(seeds) < num_clusters:
        return centroids
    # Rounding could make the centroids cycle instead of converging, so stop at any repeated state.
    seen_states = set()
    while (state := hash(centroids.tobytes())) not in seen_states:
        seen_states.add(state)
        shares = with_nearest_centroid(profiles, centroids).selectExpr(
            "cluster", "posexplode(profile) AS (axis, share)"
        )
        mean = f"sum(bigint(share * {_FIXED_POINT_SCALE})) / (count(*) * {_FIXED_POINT_SCALE})"
        for cluster, axis, share in aggregate(
            shares, ["cluster", "axis"], mean
        ).collect():
            centroids[cluster, axis] = share
    return centroids


def with_nearest_centroid(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as `cluster` and the squared `distance` to it. Ties go to the lowest index."""
    distance = "aggregate(zip_with(profile, centre, (x, y) -> (x - y) * (x - y)), 0D, (total, term) -> total + term)"
    centroids_sql = matrix_literal(centroids.tolist())
    candidates = f"transform({centroids_sql}, (centre, number) -> struct({distance} AS distance, bigint(number) AS cluster))"
    return with_sql_columns(profiles, nearest=f"array_min({candidates})").selectExpr(
        *profiles.columns, "nearest.*"
    )
