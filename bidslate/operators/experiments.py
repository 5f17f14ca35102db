"""Analyse the random bidder masks as an experiment. Inputs are session totals with their client and server bidders."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from bidslate.functions import money
from bidslate.functions.dates import period_start
from bidslate.operators.masks import MaskCodebook
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause

# Session count (n) and revenue units for all sessions, and for those that called bidder a, bidder b, and both.
PAIR_MEASURES = tuple(
    f"{measure}_{subset}"
    for measure in ("n", "units")
    for subset in ("all", "with_a", "with_b", "both")
)


def compute_mask_balance(sessions: DataFrame, roster: Column) -> DataFrame:
    """Compute Pearson's chi-square per week and bidder, testing whether being called depends on device category."""
    # Append a null sentinel to each list to count the session itself.
    exploded_df = sessions.selectExpr(
        f"{period_start('date', 'week')} AS week_start",
        "device_category",
        "explode(array_append(client_bidders, string(NULL))) AS called",
    )
    device_totals_df = aggregate(
        aggregate(exploded_df, exploded_df.columns, "count(*) AS n"),
        ["week_start", "device_category"],
        "sum(n) FILTER (WHERE called IS NULL) AS sessions",
        "map_from_entries(collect_list(struct(called, n)) FILTER (WHERE called IS NOT NULL)) AS calls",
    )
    cells_df = device_totals_df.withColumn("roster", roster).selectExpr(
        "* EXCEPT (roster)", "explode(roster) AS bidder"
    )
    window = over_clause(["week_start", "bidder"])
    counts_df = with_sql_columns(
        cells_df, calls="coalesce(try_element_at(calls, bidder), 0)"
    )
    rates_df = with_sql_columns(
        counts_df, rate=f"sum(calls) {window} / sum(sessions) {window}"
    )
    # With a binary outcome, a device category's two contingency table cells sum to this single term.
    chi_square_term = (
        "try_divide(pow(calls - sessions * rate, 2), sessions * rate * (1 - rate))"
    )
    return aggregate(
        rates_df,
        ["week_start", "bidder"],
        "sum(sessions) AS session_count",
        "sum(calls) AS client_count",
        f"{money.zero_if_negligible(f'sum({chi_square_term})')} AS chi_square",
        "count(*) - 1 AS degrees_of_freedom",
    )


def compute_client_server_lift(sessions: DataFrame) -> DataFrame:
    """Compare whole-session RPS with a bidder client-side versus server-side, per bidder and device category."""
    exploded_df = with_sql_columns(
        sessions,
        squared_units=money.squared("revenue_units"),
        clients="size(client_bidders)",
    ).selectExpr(
        "*", "posexplode(concat(client_bidders, server_bidders)) AS (offset, bidder)"
    )
    n = "count(*)"
    units = "sum(revenue_units)"
    squares = "sum(squared_units)"
    stats_df = aggregate(
        exploded_df,
        ["bidder", "device_category", "offset < clients AS is_client"],
        f"struct({n} AS n, {money.rps(units, n)} AS rps, {money.rps_standard_error(units, squares, n)} AS error) AS side",
    )
    pivoted_df = aggregate(
        stats_df,
        ["bidder", "device_category"],
        "max(side) FILTER (WHERE is_client) AS client",
        "max(side) FILTER (WHERE NOT is_client) AS server",
    )
    return pivoted_df.filter("client IS NOT NULL AND server IS NOT NULL").selectExpr(
        "bidder",
        "device_category",
        "client.n AS client_sessions",
        "server.n AS server_sessions",
        "client.rps AS client_rps",
        "server.rps AS server_rps",
        f"{money.zero_if_negligible('client.rps - server.rps')} AS lift_rps",
        "hypot(client.error, server.error) AS lift_std",
    )


def make_call_counter(roster: Sequence[str]) -> Callable[[pa.ListArray], np.ndarray]:
    """Return a function that converts bidder lists to a rows x roster matrix of occurrence counts.

    It is a closure so that it is pickled by value and executors do not need this package installed.
    """
    bidder_names = list(roster)

    def count_calls(bidder_lists: pa.ListArray) -> np.ndarray:
        row_indices = np.repeat(
            np.arange(len(bidder_lists)), pc.list_value_length(bidder_lists).to_numpy()
        )
        column_indices = pc.index_in(
            bidder_lists.flatten(), pa.array(bidder_names, bidder_lists.type.value_type)
        ).to_numpy()
        counts = np.bincount(
            row_indices * len(bidder_names) + column_indices,
            minlength=len(bidder_lists) * len(bidder_names),
        )
        return counts.reshape(len(bidder_lists), len(bidder_names)).astype(np.float64)

    return count_calls


def compute_pair_totals(
    sessions: DataFrame, roster: Sequence[str], segment: str = "''"
) -> DataFrame:
    """Compute `PAIR_MEASURES` per `segment` for every pair of bidders in the roster, including self-pairs.

    Each task computes the Gram matrix of its sessions' call matrix and emits one upper triangle per segment,
    so sessions are never exploded into pairs and the shuffle size does not grow with the number of sessions.
    """
    bidder_names = list(roster)
    count_calls = make_call_counter(bidder_names)
    output_columns = ["segment", "bidder_a", "bidder_b", *PAIR_MEASURES]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_by_segment: dict[str, np.ndarray] = {}
        for batch in batches:
            for segment_name in pc.unique(batch["segment"]).to_pylist():
                segment_rows = batch.filter(pc.equal(batch["segment"], segment_name))
                call_matrix = np.column_stack(
                    [
                        count_calls(segment_rows["client_bidders"]),
                        np.ones(segment_rows.num_rows),
                    ]
                )
                revenue_matrix = (
                    call_matrix * segment_rows["revenue_units"].to_numpy()[:, None]
                )
                gram = np.stack(
                    [call_matrix.T @ call_matrix, call_matrix.T @ revenue_matrix]
                ).astype(np.int64)
                gram_by_segment[segment_name] = (
                    gram_by_segment.get(segment_name, 0) + gram
                )
        a, b = np.triu_indices(len(bidder_names))
        total_index = np.full_like(a, len(bidder_names))
        bidders = pa.array(bidder_names, pa.string())
        for segment_name, gram in gram_by_segment.items():
            measures = [
                sums[i, j]
                for sums in gram
                for i, j in ((total_index, total_index), (a, a), (b, b), (a, b))
            ]
            key_arrays = [
                pa.array([segment_name] * len(a), pa.string()),
                bidders.take(a),
                bidders.take(b),
            ]
            yield pa.record_batch([*key_arrays, *measures], names=output_columns)

    schema = "segment string, bidder_a string, bidder_b string, " + ", ".join(
        f"{m} bigint" for m in PAIR_MEASURES
    )
    input_df = sessions.selectExpr(
        f"{segment} AS segment", "client_bidders", "revenue_units"
    )
    return aggregate(
        input_df.mapInArrow(aggregate_partition, schema),
        output_columns[:3],
        *(f"sum({m}) AS {m}" for m in PAIR_MEASURES),
    )


def compute_pair_interaction(sessions: DataFrame, codebook: MaskCodebook) -> DataFrame:
    """Compute each bidder pair's interaction: its joint effect on session RPS minus the two individual effects."""
    pairs_df = (
        sessions.sparkSession.range(1, numPartitions=1)
        .select(codebook.roster_column().alias("roster"))
        .selectExpr("roster", "posexplode(roster) AS (offset, bidder_a)")
        .selectExpr(
            "bidder_a", "explode(slice(roster, offset + 2, size(roster))) AS bidder_b"
        )
    )
    totals_df = pairs_df.join(
        compute_pair_totals(sessions, codebook.roster()),
        ["bidder_a", "bidder_b"],
        "left",
    ).fillna(0)
    cell_templates = {
        "both": "{0}_both",
        "a": "({0}_with_a - {0}_both)",
        "b": "({0}_with_b - {0}_both)",
        "neither": "({0}_all - {0}_with_a - {0}_with_b + {0}_both)",
    }
    rps = {
        name: money.rps(template.format("units"), template.format("n"))
        for name, template in cell_templates.items()
    }
    return totals_df.selectExpr(
        "bidder_a",
        "bidder_b",
        *(
            f"{template.format('n')} AS n_{name}"
            for name, template in cell_templates.items()
        ),
        f"{rps['both']} AS rps_both",
        money.zero_if_negligible("{both} - {a} - {b} + {neither}".format(**rps))
        + " AS interaction_rps",
    )
