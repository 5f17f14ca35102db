"""Misra-Gries summaries for finding frequent ids (heavy hitters) with a fixed number of counters.

When there are more than `capacity` counters, the (`capacity` + 1)-th largest count is subtracted from all of them.
Each decrement of an id also decrements `capacity` others, so the total amount subtracted bounds the error. The bound
still holds when summaries are merged (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.operators.relational import aggregate, with_sql_columns, over_clause

BUFFERED_ROWS = 2**19

SUMMARY_SCHEMA = (
    "total bigint, slack bigint, counters array<struct<id string, count bigint>>"
)

Batches = Iterator[pa.RecordBatch]


def build_frequency_summaries(
    df: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Build a summary per `keys`: the `total` of rows with an `id`, and `counters` that undercount by at most `slack`.

    Each task pre-aggregates its own partition, so the shuffle size does not grow with the number of distinct ids.
    """
    unit_counts_df = df.filter("id IS NOT NULL").selectExpr(*keys, "id", "1L AS count")
    partial_df = unit_counts_df.mapInArrow(
        _make_partition_summariser(list(keys), capacity, BUFFERED_ROWS),
        unit_counts_df.schema.toNullable(),
    )
    merged_df = aggregate(partial_df, [*keys, "id"], "sum(count) AS count")
    ranked_df = with_sql_columns(
        merged_df,
        place=f"row_number() {over_clause(keys, 'id IS NULL DESC, count DESC')}",
    )
    top_counters_df = aggregate(
        ranked_df.filter(f"place <= {capacity + 2}"),
        keys,
        "max(count) AS total",
        f"coalesce(max(count) FILTER (WHERE place = {capacity + 2}), 0) AS surplus",
        "collect_list(struct(id, count)) FILTER (WHERE id IS NOT NULL) AS counters",
    )
    decremented_sql = "transform(filter(counters, c -> c.count > surplus), c -> struct(c.id, c.count - surplus AS count))"
    slack_sql = f"aggregate(counters.count, total, (missing, count) -> missing - count) DIV {capacity + 1} AS slack"
    return with_sql_columns(top_counters_df, counters=decremented_sql).selectExpr(
        *keys, "total", slack_sql, "counters"
    )


def find_frequent_ids(
    summaries: DataFrame,
    group_members: DataFrame,
    keys: Sequence[str],
    group: Sequence[str],
    min_percent: float,
) -> DataFrame:
    """Return every `id` that may account for at least `min_percent` of a `group`'s rows, with `total` and `estimate`.

    `group_members` holds the `keys` of the stored summaries in each group, and is broadcast. Estimates never overcount,
    and undercount by less than total / capacity. An id whose count across all summaries is too low for a group is
    pruned before aggregation, so many overlapping groups cost little more than one.
    """
    member_totals_df = group_members.join(summaries.drop("counters"), list(keys))
    group_totals_df = with_sql_columns(
        member_totals_df,
        **{name: f"sum({name}) {over_clause(group)}" for name in ("total", "slack")},
    )
    counters_df = with_sql_columns(
        summaries.selectExpr(*keys, "inline(counters)"),
        overall=f"sum(count) {over_clause(['id'])}",
    )

    def may_reach_threshold_sql(count_column: str) -> str:
        return f"({count_column} + slack) * 100 >= total * {min_percent:.12f}"

    candidates_df = counters_df.join(F.broadcast(group_totals_df), list(keys)).filter(
        may_reach_threshold_sql("overall")
    )
    estimates_df = aggregate(
        candidates_df, [*group, "id", "total", "slack"], "sum(count) AS estimate"
    )
    return estimates_df.filter(may_reach_threshold_sql("estimate")).drop("slack")


def _make_partition_summariser(
    keys: list[str], capacity: int, max_buffered_rows: int
) -> Callable[[Batches], Batches]:
    """Return a `mapInArrow` function that emits a partition's counters, plus its totals under a null id.

    It is a closure so that it is pickled by value and executors do not need this package installed.
    """
    sort_keys = [(key, "ascending") for key in keys]

    def sum_counts(table: pa.Table, group_columns: list[str]) -> pa.Table:
        sums = table.group_by(group_columns, use_threads=False).aggregate(
            [("count", "sum"), ([], "count_all")]
        )
        return sums.rename_columns({"count_sum": "count"})

    def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
        counters = sum_counts(pa.concat_tables(tables), [*keys, "id"]).sort_by(
            [*sort_keys, ("count", "descending")]
        )
        counts = counters["count"].to_numpy()
        group_sizes = (
            sum_counts(counters, keys).sort_by(sort_keys)["count_all"].to_numpy()
        )
        decrements = counts.take(
            np.cumsum(group_sizes) - group_sizes + capacity, mode="clip"
        ) * (group_sizes > capacity)
        remaining = counts - np.repeat(decrements, group_sizes)
        return (
            counters.select([*keys, "id"])
            .append_column("count", [remaining])
            .filter(remaining > 0)
            .cast(tables[0].schema)
        )

    def summarise_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(pa.table(batch))
            totals = sum_counts(buffer[-1], keys)
            null_id_totals = totals.append_column(
                "id", pa.nulls(len(totals), batch["id"].type)
            )
            yield from null_id_totals.select(batch.column_names).cast(
                batch.schema
            ).to_batches()
            if sum(map(len, buffer[1:])) >= max_buffered_rows:
                buffer = [merge_and_prune(buffer)]
        if buffer:
            yield from merge_and_prune(buffer).to_batches()

    return summarise_partition
