"""Skew-resistant joins and running totals, for data where a single group may hold a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.llm.tables import Materializer
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.operators.skew import disable_broadcast, get_shuffle_partitions

SPLITS_PER_PARTITION = 4
MIN_ROWS_PER_SPLIT = 16

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def salted_join(
    df: DataFrame, groups_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `groups_df` on `key`, salting skewed keys with a hash of `salt_by` to spread them across tasks.

    `groups_df` is a materialized table with one row per `key` and the group's row count in `members`. The split size
    targets `SPLITS_PER_PARTITION` equal splits per shuffle partition, and a group gets one salt per split it needs.
    Only keys with multiple salts are broadcast, and there are fewer of those than there are splits.
    """
    num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(df)
    split_size = max(
        MIN_ROWS_PER_SPLIT,
        (groups_df.selectExpr("sum(members)").first()[0] or 0) // num_splits + 1,
    )
    groups_df = groups_df.selectExpr(
        f"greatest(ceil(members / {split_size}), 1) AS salts", "* EXCEPT (members)"
    )
    skewed_keys = F.broadcast(groups_df.filter("salts > 1").select(key, "salts"))
    salted = with_sql_columns(
        df.join(skewed_keys, key, "left"),
        salt=f"pmod(xxhash64({salt_by}), coalesce(salts, 1))",
    )
    replicated = with_sql_columns(groups_df, salt="explode(sequence(0L, salts - 1))")
    return (
        salted.drop("salts")
        .join(disable_broadcast(replicated.drop("salts")), [key, "salt"], how)
        .drop("salt")
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, str],
    materialize: Materializer,
) -> DataFrame:
    """Add running totals that exclude the current row, without moving all rows into a single window partition.

    `totals` maps each output name to the column to sum. Rows are range-partitioned and summed within each partition,
    so only one subtotal per partition goes through a single task. The partitioned data is materialized first because
    Spark samples the range boundaries, which can differ between evaluations.
    """
    order_expr = ", ".join(order_by)
    partitioned = materialize(
        with_sql_columns(
            df.repartitionByRange(*map(F.expr, order_by)),
            range_id="spark_partition_id()",
        )
    )
    subtotals = aggregate(
        partitioned,
        ["range_id"],
        *(f"sum({column}) AS {name}" for name, column in totals.items()),
    )
    offsets = subtotals.selectExpr(
        "range_id",
        *(
            f"coalesce(sum({name}) OVER (ORDER BY range_id {PRECEDING_ROWS_FRAME}), 0) AS {name}"
            for name in totals
        ),
    )
    window = over_clause(["range_id"], order_expr, PRECEDING_ROWS_FRAME)
    total_exprs = {
        name: f"{name} + coalesce(sum({column}) {window}, 0)"
        for name, column in totals.items()
    }
    return with_sql_columns(
        partitioned.join(F.broadcast(offsets), "range_id"), **total_exprs
    ).drop("range_id")
