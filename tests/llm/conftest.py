from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidslate.llm.jobs import MODEL_NAME


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame of up to three partitions from a DDL schema and rows of any size."""

    def create_df(schema: str, rows) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        table = pa.Table.from_pylist(
            [dict(zip(struct_type.names, row)) for row in rows],
            to_arrow_schema(struct_type),
        )
        return spark.createDataFrame(table, struct_type).coalesce(3)

    return create_df


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts, with `doc_id` starting at 0."""
    return lambda texts: frame("doc_id bigint, text string", enumerate(texts))


@pytest.fixture(scope="session")
def model_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], MODEL_NAME))
