"""Tests for saving a job's result as a named table and querying it in SQL from a session where it is not yet registered."""

import pytest

from bidslate import cli
from bidslate.plans.quality_sql import LATE_ARRIVALS
from bidslate.sources.catalog import Database, register_all_tables
from bidslate.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_saved_result_can_be_queried_into_new_table(
    spark, command, awkward_dir, tmp_path
):
    command(
        "late_arrival_report",
        awkward_dir,
        "--warehouse",
        tmp_path,
        "--table",
        "Quality.Arrivals",
    )
    spark.sql("DROP TABLE quality.arrivals")
    command(
        "sql",
        tmp_path,
        "SELECT * FROM quality.arrivals WHERE days_late > 1",
        "--table",
        "alerts.late",
    )
    assert register_all_tables(Warehouse(spark, tmp_path)) == [
        "alerts.late",
        "quality.arrivals",
    ]
    assert not spark.table("alerts.late").isEmpty()
    assert_matches_sql(
        spark.table("alerts.late"),
        awkward_dir,
        f"FROM ({LATE_ARRIVALS}) WHERE days_late > 1",
    )


def test_rejects_existing_or_invalid_table_name_before_running_job(
    spark, command, tmp_path
):
    command(
        "sql",
        tmp_path,
        "SELECT 1 AS `it's k=5`, array(named_struct('rn', 1)) AS ranks",
        "--table",
        "kept.grid",
    )
    job_args = "late_arrival_report", tmp_path / "no logs here"
    for name, error in (
        ("grid", FileExistsError),
        ("definitions", ValueError),
        ("a/b", ValueError),
    ):
        with pytest.raises(error):
            command(*job_args, "--warehouse", tmp_path, "--table", f"kept.{name}")
    with pytest.raises(SystemExit):
        command(*job_args, "--table", "kept.other")
    assert register_all_tables(Warehouse(spark, tmp_path)) == ["kept.grid"]
    assert spark.table("kept.grid").first().asDict(True) == {
        "it's k=5": 1,
        "ranks": [{"rn": 1}],
    }
