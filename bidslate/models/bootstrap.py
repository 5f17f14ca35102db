"""A Poisson bootstrap of the daily global ranking."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidslate.functions import money
from bidslate.operators.experiments import make_call_counter
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.operators.sessions import SESSION_ROW_KEY


def compute_replicate_totals(
    sessions_df: DataFrame, bidders: Sequence[str], replicate_count: int
) -> DataFrame:
    """Compute weighted sessions and revenue per date, bidder and replicate, from session rows with `client_bidders`.

    A row's weights are seeded by a hash of its key, so they are deterministic regardless of partitioning and task
    retries. All replicates for a batch of rows are computed with two matrix products. Each task emits totals for
    every date in its partition, so rebalancing the input by date reduces the partial output.
    """
    bidder_names = list(bidders)
    count_calls = make_call_counter(bidder_names)
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    cutoffs = (poisson_cdf * 2.0**64).astype(np.uint64)

    def draw_poisson_weights(seeds: np.ndarray) -> np.ndarray:
        # SplitMix64 (Steele, Lea and Flood, 2014), one output per replicate.
        state = (
            seeds.view(np.uint64)[:, None]
            + np.arange(1, replicate_count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
        )
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        return np.searchsorted(cutoffs, state ^ (state >> 31)).astype(np.float64)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for day in pc.unique(batch["date"]):
                rows = batch.filter(pc.equal(batch["date"], day))
                call_counts = count_calls(rows["client_bidders"])
                revenue = (
                    count_calls(rows["client_winner"])
                    * rows["revenue_units"].to_numpy()[:, None]
                )
                weights = draw_poisson_weights(rows["seed"].to_numpy())
                totals[day] = totals.get(day, 0) + np.stack(
                    [call_counts.T @ weights, revenue.T @ weights]
                ).astype(np.int64)
        bidder_indices, replicate_indices = np.divmod(
            np.arange(len(bidder_names) * replicate_count), replicate_count
        )
        for day, (session_counts, revenue_units) in totals.items():
            key_columns = [
                pa.repeat(day, len(bidder_indices)),
                pa.array(bidder_names, pa.string()).take(bidder_indices),
                replicate_indices,
            ]
            yield pa.record_batch(
                [*key_columns, session_counts.ravel(), revenue_units.ravel()],
                names=["date", "bidder", "replicate", "sessions", "units"],
            )

    seeded_df = sessions_df.selectExpr(
        "date",
        "client_bidders",
        "filter(client_bidders, bidder -> bidder = winning_bidder) AS client_winner",
        "revenue_units",
        f"xxhash64(to_json(struct({', '.join(SESSION_ROW_KEY)}))) AS seed",
    )
    partial_totals_df = seeded_df.mapInArrow(
        accumulate,
        "date date, bidder string, replicate bigint, sessions bigint, units bigint",
    )
    return aggregate(
        partial_totals_df,
        ["date", "bidder", "replicate"],
        "sum(sessions) AS sessions",
        "sum(units) AS units",
    )


def compute_top_k_shares(
    totals_df: DataFrame, ranking: DataFrame, bidder_count: int
) -> DataFrame:
    """For each row of a daily `ranking`, compute the share of replicates with its bidder in the top `bidder_count`."""
    order_by = f"coalesce({money.rps('units', 'sessions')}, 0D) DESC, bidder"
    ranked_df = with_sql_columns(
        totals_df.join(ranking.selectExpr("date", "bidder", "rn"), ["date", "bidder"]),
        place=f"row_number() {over_clause(['date', 'replicate'], order_by)}",
    )
    return aggregate(
        ranked_df,
        ["date", "bidder", "rn"],
        f"count_if(place <= {bidder_count}) / count(*) AS top_share",
    )
