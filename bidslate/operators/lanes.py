"""Bucket rows so that several steps can share one shuffle.

Rows are hashed into a fixed number of partitions (buckets) and keep their bucket id in a `lane` or `site_lane` column.
Joins, aggregations and windows that include this column in their keys need no further shuffle, whatever their other
keys. Rows can therefore be shuffled while they are few and narrow, then exploded locally per run, level or strategy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bidslate.cohorts import DOMAIN
from bidslate.functions.literals import is_one_of
from bidslate.operators.relational import with_sql_columns

BUCKET = "lane"
SITE_BUCKET = "site_lane"


def bucket_id_sql(keys_sql: str, num_buckets: int) -> str:
    return f"int(pmod(xxhash64({keys_sql}), {num_buckets}))"


def bucket_by_site(df: DataFrame, num_buckets: int) -> DataFrame:
    """Bucket a cohort table by domain. The number of days and the lookup tables bound the cohorts per domain."""
    with_bucket_df = with_sql_columns(
        df, site_lane=bucket_id_sql(DOMAIN, num_buckets)
    ).withMetadata(SITE_BUCKET, {"count": num_buckets})
    return with_bucket_df.repartitionById(num_buckets, SITE_BUCKET)


def copartition_with(df: DataFrame, bucketed_df: DataFrame) -> DataFrame:
    """Bucket `df` by site to match `bucketed_df`, so that joining them neither shuffles nor sorts `bucketed_df`."""
    return bucket_by_site(df, bucketed_df.schema[SITE_BUCKET].metadata["count"]).hint(
        "shuffle_hash"
    )


def get_site_bucket_keys(*dfs: DataFrame) -> list[str]:
    """Return the extra join or grouping keys: `[SITE_BUCKET]` if all inputs share the same site bucketing, else `[]`."""
    bucket_specs = [
        df.schema[SITE_BUCKET].metadata if SITE_BUCKET in df.columns else None
        for df in dfs
    ]
    return (
        [SITE_BUCKET]
        if all(spec and spec == bucket_specs[0] for spec in bucket_specs)
        else []
    )


@dataclass(frozen=True)
class IdBucketer:
    """Co-partitions log rows and the summaries they are joined to into `count` buckets by id.

    Rows with the same id stay adjacent, so their shared values compress well.
    """

    count: int
    hot: Sequence[str]

    def is_spread(self, id_column: str) -> str:
        """Return a SQL predicate matching null and hot ids, whose rows can span several buckets."""
        return f"({id_column} IS NULL OR {is_one_of(id_column, self.hot)})"

    def deal_rows(self, df: DataFrame, id_column: str, salt_sql: str) -> DataFrame:
        """Bucket rows by id, salting null and hot ids across all buckets by a hash of `salt_sql`."""
        bucket_sql = f"IF({self.is_spread(id_column)}, {bucket_id_sql(salt_sql, self.count)}, {bucket_id_sql(id_column, self.count)})"
        return with_sql_columns(df, lane=bucket_sql).repartitionById(self.count, BUCKET)

    def deal_summary(self, summary_df: DataFrame, id_column: str) -> DataFrame:
        """Bucket a summary by id. Rows with hot ids are replicated to every bucket, so there must be few of them."""
        all_buckets = f"sequence(0, {self.count - 1})"
        hash_bucket = f"array({bucket_id_sql(id_column, self.count)})"
        replicated_df = with_sql_columns(
            summary_df,
            lane=f"explode(IF({is_one_of(id_column, self.hot)}, {all_buckets}, {hash_bucket}))",
        )
        return replicated_df.repartitionById(self.count, BUCKET)
