from __future__ import annotations

import os
from dataclasses import replace
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from bidslate import Run, build_session
from bidslate.functions.literals import literal
from tests.awkward_logs import make_edge_case_logs, write_inputs

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session tuned for many small queries. Its time zone is far from UTC to expose time zone bugs."""
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS",
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn400m",
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.buffer.pageSize": "1m",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), make_edge_case_logs())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shared_run(tmp_path_factory):
    """Cache one `Run` per data directory. Its jobs share a warehouse, so each stage is computed once for all tests."""
    return cache(
        lambda data_dir: Run(
            warehouse=str(tmp_path_factory.mktemp("warehouse")), reuse=True
        )
    )


@pytest.fixture(scope="session")
def run_job(spark, shared_run):
    def run(job, data_dir: str, **options) -> DataFrame:
        if default_run := (job.__kwdefaults__ or {}).get("run"):
            options = {
                "run": replace(shared_run(data_dir), days=default_run.days),
                **options,
            }
        return job(spark, data_dir, **options)

    return run


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""

    def create_df(schema: str, *rows: tuple) -> DataFrame:
        values = literal(
            [{f"c{index}": value for index, value in enumerate(row)} for row in rows]
        )
        return spark.range(1, numPartitions=1).selectExpr(
            f"inline(CAST({values} AS array<struct<{schema}>>))"
        )

    return create_df
