"""Relational helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.functions.literals import quote_identifier, literal

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def aggregate(frame: DataFrame, keys: Iterable[str], *measures: str) -> DataFrame:
    """Apply `groupBy(keys).agg(measures)` using SQL expressions."""
    return frame.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def with_sql_columns(frame: DataFrame, **columns: str) -> DataFrame:
    """Apply `withColumns` using SQL expressions."""
    return frame.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_sql_columns_once(frame: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once.

    Predicate pushdown inlines a regular column's expression into every filter on it, including filters inferred from
    joins. This does not happen for the output of a generator.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    # Put the generator's input first: Spark drops it by ordinal, which would shift if a preceding struct were pruned.
    packed = frame.selectExpr(f"array(struct({fields})) AS packed", "*")
    return packed.selectExpr("* EXCEPT (packed)", "inline_outer(packed)")


def over_clause(
    partition_by: Iterable[str], order_by: str = "", frame: str = ""
) -> str:
    """Build the `OVER` clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {'ORDER BY' if order_by else ''} {order_by} {frame})"


def prefix_with_hash(keys: Sequence[str]) -> list[str]:
    """Prepend a hash to the grouping keys. Spark sorts by a prefix of the first key, and compares rows only on ties."""
    return [f"xxhash64({', '.join(keys)})", *keys]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_params(
    frame: DataFrame, param_grid: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Cross join with a parameter grid, adding the parameters as columns, so that the grid runs as one query plan."""
    if not param_grid:
        raise ValueError("the parameter grid is empty")
    if len(param_grid) == 1:
        return frame.selectExpr(
            "*",
            *(f"{literal(value)} AS {name}" for name, value in param_grid[0].items()),
        )
    return frame.selectExpr("*", f"inline({literal(list(param_grid))})")


def explode_labels(
    frame: DataFrame, column: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per label whose condition it satisfies, with the label in `column`."""
    labels = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return frame.selectExpr("*", f"explode(array({labels})) AS {column}").filter(
        f"{column} IS NOT NULL"
    )


def repartition_across_cores(frame: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Repartition to the default parallelism before a fan-out step, whose tasks Spark would size by the small input."""
    return frame.repartition(
        frame.sparkSession.sparkContext.defaultParallelism, *map(F.expr, keys)
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join with null-safe equality on `keys` and regular equality on `within`. Join keys appear once in the output."""
    key_struct = f"struct({', '.join(keys)}) AS join_key"
    non_key_cols = f"* EXCEPT ({', '.join(keys)})"
    joined = left.selectExpr(key_struct, non_key_cols).join(
        right.selectExpr(key_struct, non_key_cols), ["join_key", *within], how
    )
    return joined.selectExpr("join_key.*", "* EXCEPT (join_key)")


def pivot(
    frame: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    aliases: Mapping[object, str],
) -> DataFrame:
    """Pivot `value` from long to wide, with one row per `index`. `aliases` maps values of `column` to output column names."""
    agg_exprs = (
        f"max({value}) FILTER (WHERE {column} = {literal(key)}) AS {quote_identifier(name)}"
        for key, name in aliases.items()
    )
    return (
        aggregate(frame, index, *agg_exprs)
        if aliases
        else frame.selectExpr(*index).distinct()
    )
