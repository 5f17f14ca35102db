"""Wildcard and range lookups in rule tables, implemented as equi-joins without fan-out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.operators.relational import aggregate

_MIN_BIGINT = -(2**63)


def join_best_rule(
    df: DataFrame,
    rules: DataFrame,
    key_sets: Sequence[tuple[str, ...]],
    result_col: str,
    on: Sequence[str] = (),
    partition_filters: Mapping[tuple[str, ...], str] | None = None,
) -> DataFrame:
    """Add the maximum `result_col` among the rules that match each row, or null if none match.

    Each rule specifies the columns of one of the `key_sets` and is null (a wildcard) in the other key columns. It
    matches rows that are equal on its key set and on `on`; a null in a row never matches. `result_col` is a struct
    column of `rules` whose first field is the rule's precedence. Rules must be unique on their join keys.

    Runs one join per key set, which suits broadcast rule tables. `partition_filters` maps each key set to a predicate
    that its rules are known to satisfy, enabling partition pruning.
    """
    input_cols = df.columns
    key_cols = list(dict.fromkeys(column for key_set in key_sets for column in key_set))
    match_cols = [f"match_{index}" for index in range(len(key_sets))]
    for key_set, match_col in zip(key_sets, match_cols):
        null_checks = [
            f"{column} IS {'NOT NULL' if column in key_set else 'NULL'}"
            for column in key_cols
        ]
        join_keys = [*on, *key_set]
        is_candidate = " AND ".join(
            [partition_filters[key_set] if partition_filters else "TRUE", *null_checks]
        )
        candidates = rules.filter(is_candidate).selectExpr(
            *join_keys, f"{result_col} AS {match_col}"
        )
        df = (
            df.join(candidates, join_keys, "left")
            if join_keys
            else df.withColumn(match_col, candidates.scalar())
        )
    return df.selectExpr(
        *input_cols, f"greatest(NULL, {', '.join(match_cols)}) AS {result_col}"
    )


def label_by_range(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the minimum `label` among the ranges that match the row's `keys` and `lo <= value < hi`, or null.

    `ranges` has the key columns, integer bounds `lo` and `hi` (null means unbounded) and `label`. Ranges may overlap:
    they are first split into disjoint intervals, so that each row joins at most one.
    """
    grouped_ranges = aggregate(
        ranges,
        keys,
        f"collect_set(struct(coalesce(lo, {_MIN_BIGINT}L) AS lo, hi, label)) AS spans",
    ).selectExpr(
        "*", "sort_array(array_compact(array_union(spans.lo, spans.hi))) AS cuts"
    )
    min_label = "array_min(filter(spans, span -> span.lo <= cut AND coalesce(cut < span.hi, TRUE)).label)"
    interval_struct = (
        f"struct(cut AS piece_from, get(cuts, i + 1) AS piece_to, {min_label} AS label)"
    )
    intervals = grouped_ranges.selectExpr(
        *(f"{key} AS piece_{key}" for key in keys),
        f"inline(transform(cuts, (cut, i) -> {interval_struct}))",
    )
    keys_match = " AND ".join(f"{key} = piece_{key}" for key in keys)
    in_range = f"{value} >= piece_from AND (piece_to IS NULL OR {value} < piece_to)"
    return df.join(
        intervals, F.expr(f"{keys_match} AND {in_range}"), "left"
    ).selectExpr(*df.columns, "label")
