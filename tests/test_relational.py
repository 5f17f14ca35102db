"""Tests for the column helpers shared by other operators."""

from __future__ import annotations

from bidslate.operators.relational import with_sql_columns_once
from bidslate.sources.warehouse import materialize


def test_with_sql_columns_once_supports_selecting_struct_fields(spark):
    input_df = materialize(
        spark.range(1).selectExpr(
            "struct(1 AS a, 2 AS b, 3 AS c, 4 AS d) AS parts", "id"
        )
    )
    result_df = with_sql_columns_once(input_df, next_id="id + 1")
    assert result_df.columns == ["parts", "id", "next_id"]
    assert result_df.select("parts.a", "parts.b", "parts.c", "next_id").collect() == [
        (1, 2, 3, 1)
    ]
