"""Join logs on skewed keys, where a single id may account for a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.functions.literals import is_one_of
from bidslate.operators.lanes import BUCKET
from bidslate.operators.relational import aggregate, with_sql_columns, join_null_safe

# Values that clients log when they have no id. Each accounts for a constant fraction of rows at any data volume.
PLACEHOLDER_IDS = ("", "undefined")

HOT_KEY_SHARE = 0.01
MIN_HOT_SAMPLE_ROWS = 5
SHARES_PER_TASK = 4

MAX_BROADCAST_BYTES = 256 * 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(df: DataFrame) -> float:
    """Return the fraction of rows that makes a key hot: `HOT_KEY_SHARE`, or one shuffle partition's share if smaller."""
    return min(HOT_KEY_SHARE, 1 / get_shuffle_partitions(df))


def hot_ids(sample: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the placeholder ids plus every id whose share of the sample reaches `get_hot_key_threshold`.

    The list only affects how a join is distributed across tasks, never its result.
    """
    threshold = get_hot_key_threshold(sample)
    # Append one null per row, so that the count for null is the sample's row count.
    ids = sample.selectExpr(
        f"explode(array_append(array_compact(array({', '.join(columns)})), string(NULL))) AS id"
    )
    counts = dict(
        ids.groupBy("id")
        .count()
        .orderBy(F.desc("count"))
        .take(math.ceil(len(columns) / threshold) + 1)
    )
    min_count = max(MIN_HOT_SAMPLE_ROWS, threshold * counts.pop(None, 0))
    return sorted(
        {
            *PLACEHOLDER_IDS,
            *(value for value, count in counts.items() if count >= min_count),
        }
    )


def salted_join_on_id(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Sequence[str] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Join log rows to a pre-aggregated `summary` on `keys`, the first of which is the id.

    Rows whose id is null or in `hot_keys` are salted with one salt value per shuffle partition, and the summary rows
    for hot ids are replicated for each salt. The salt is derived from the partition id, so it splits even identical
    rows and is stable across task retries. It also gives the summary a shuffle separate from that of its aggregation,
    which adaptive query execution needs in order to split the skewed partition of an unlisted hot id.

    If `BUCKET` is a join key, both sides come from `IdBucketer`, which has already distributed the hot ids.
    """
    if BUCKET in keys:
        return df.join(summary, list(keys), how)
    is_hot = is_one_of(keys[0], hot_keys)
    num_salts = get_shuffle_partitions(df)
    salted = df.selectExpr(
        "*",
        f"IF({keys[0]} IS NULL OR {is_hot}, spark_partition_id() % {num_salts}, 0) AS salt",
    )
    replicated = summary.selectExpr(
        "*", f"explode(IF({is_hot}, sequence(0, {num_salts - 1}), array(0))) AS salt"
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def salted_join_by_group_size(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    group_sizes: DataFrame,
    salt_by: str,
) -> DataFrame:
    """Null-safe join rows to their group's `summary`, salting large groups by a hash of the `salt_by` columns.

    `group_sizes` is a materialized table with each group's row count in `members`. The total row count is divided
    into `SHARES_PER_TASK` equal shares per shuffle partition, and a group gets one salt per share, rounded up. Only
    groups with multiple salts are broadcast, so the broadcast table has fewer rows than there are shares.
    """
    rows_per_salt = (group_sizes.selectExpr("sum(members)").first()[0] or 0) // (
        SHARES_PER_TASK * get_shuffle_partitions(df)
    ) + 1
    group_hash = f"xxhash64({', '.join(keys)})"
    large_groups = aggregate(
        group_sizes.filter(f"members > {rows_per_salt}"),
        [f"{group_hash} AS hot"],
        f"ceil(max(members) / {rows_per_salt}) AS salts",
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = side.join(
            F.broadcast(large_groups), F.expr(f"{group_hash} = hot"), "left"
        ).fillna(1, "salts")
        return with_sql_columns(with_salt_counts, salt=salt_sql).drop("hot", "salts")

    replicated = disable_broadcast(
        add_salt(summary, "explode(sequence(0L, salts - 1))")
    )
    return join_null_safe(
        add_salt(df, f"pmod(xxhash64({salt_by}), salts)"), replicated, [*keys, "salt"]
    ).drop("salt")


def disable_broadcast(summary: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a summary that grows with a log. Spark can badly underestimate compressed input."""
    return summary.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the rows fit in `MAX_BROADCAST_BYTES` as JSON, and a sort-merge join otherwise."""
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return (
        F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else disable_broadcast(df)
    )
