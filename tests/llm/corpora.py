"""Helpers for generating synthetic text and comparing corpus jobs with their reference SQL."""

from __future__ import annotations

from collections import Counter
from random import Random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.compare import assert_same_tables

SYLLABLES = ("ba", "ke", "lo", "mi", "nu", "pé", "ra", "so", "ti", "vü", "da", "fo")


def random_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        name in get_physical_plan(df) for name in ("Python", "InArrow", "InPandas")
    )


def assert_leading_columns_match_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the leading columns of `df` have the same schema and rows as the SQL result."""
    conn = duckdb.connect()
    for name in ("documents", "embeddings", "pages", "benchmark"):
        conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = conn.sql(sql).to_arrow_table()
    leading_df = df.select(df.columns[: expected.num_columns])
    assert (
        leading_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_tables(leading_df.toArrow(), expected)
