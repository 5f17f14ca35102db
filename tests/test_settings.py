from datetime import date

import pytest

from bidslate import Run, RunWindow, Scoring, Strategy, Thresholds, cli
from bidslate.cohorts import DAILY_HIERARCHY, MONTH, QUARTER, WEEK
from bidslate.plans import backtests
from bidslate.session import apply_defaults


def test_constants_shared_with_sql_have_expected_values():
    country = ("geo_continent", "country_code")
    device = ("device_category",)
    rtt = ("rtt_category",)
    geo_levels = ((), country[:1], country)
    site = (*country, "domain")
    device_levels = (country + device, country + device + rtt)
    assert DAILY_HIERARCHY == (
        *geo_levels,
        *device_levels,
        site,
        site + device,
        site + device + rtt,
    )
    assert WEEK.hierarchy == (*geo_levels, ("domain",))
    assert (
        MONTH.hierarchy
        == QUARTER.hierarchy
        == (*geo_levels, country + device, ("domain",), site)
    )
    assert WEEK.caps == (10, 10, 5, 10)
    assert (MONTH.caps, QUARTER.caps) == (
        (10, 10, 30, 30, 100, 100),
        (10, 10, 50, 50, 200, 200),
    )
    assert set(Run().excluded_bidders) == {
        "quorvane",
        "preHouseDeal",
        "marnoq",
        "ombrask",
        "thrennix",
    }
    assert Strategy() == Strategy("daily", Scoring(100, 2, 1), lag=1, bidder_count=10)


def test_window_reads_one_partition_past_last_date():
    window = RunWindow.before(date(2024, 10, 10), 5, lead_days=1)
    assert (window.first_date, window.last_date) == (
        date(2024, 10, 5),
        date(2024, 10, 9),
    )
    assert (window.first_partition, window.last_partition) == (
        date(2024, 10, 4),
        date(2024, 10, 10),
    )


def test_chunks_cover_window_exactly_newest_first():
    chunks = RunWindow.before(date(2024, 10, 13), 12).chunks(5)
    assert [(chunk.first_date.day, chunk.last_date.day) for chunk in chunks] == [
        (8, 12),
        (3, 7),
        (1, 2),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Strategy("hourly"),
        lambda: Strategy(lag=-1),
        lambda: Strategy(bidder_count=0),
        lambda: Scoring(days_smoothing=0),
        lambda: Run(days=0).window,
        lambda: WEEK.with_caps([1, 2]),
        lambda: backtests.backtest_daily_policies(None, "logs", policies=["week"]),
        lambda: backtests.compare_strategies(None, "logs", recompute=["weekly"]),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def test_strategy_key_includes_every_parameter():
    scorings = [
        Scoring(cohort_threshold=7),
        Scoring(bidder_threshold=7),
        Scoring(days_smoothing=7),
    ]
    variants = [
        Strategy(),
        Strategy("compact"),
        Strategy(lag=2),
        Strategy(bidder_count=5),
        Strategy(max_level=3),
    ]
    variants += [Strategy(scoring=scoring) for scoring in scorings]
    assert len({strategy.key for strategy in variants}) == len(variants)
    assert Strategy(lag=2).rule_set == Strategy().rule_set


def test_runs_with_different_outputs_use_different_folders():
    runs = [
        Run(),
        Run(date(2025, 1, 1)),
        Run(days=7),
        Run(excluded_bidders=()),
        Run(statistics="tables"),
    ]
    assert len({run.folder for run in runs}) == len(runs)
    assert Run(warehouse="elsewhere", reuse=True).folder == Run().folder


def test_defaults_do_not_override_existing_session_conf(spark):
    session = spark.newSession()
    configured_key = "spark.sql.pivotMaxValues"
    unset_key = "spark.sql.debug.maxToStringFields"
    session.conf.set(configured_key, "1")
    apply_defaults(session, {configured_key: "2", unset_key: "2"})
    assert (session.conf.get(configured_key), session.conf.get(unset_key)) == ("1", "2")


def parse_job_arguments(command: str) -> dict:
    options = cli.build_parser().parse_args(command.split())
    return cli.build_job_kwargs(cli.JOBS[options.job], options)


def test_cli_defaults_match_job_defaults():
    parser = cli.build_parser()
    for name, job in cli.JOBS.items():
        assert cli.build_job_kwargs(job, parser.parse_args([name, "logs"])) == (
            job.__kwdefaults__ or {}
        )


def test_cli_options_are_parsed_into_typed_arguments():
    kwargs = parse_job_arguments(
        "backtest_thresholds logs --processing-date 2025-01-02 --reuse --threshold-grid 10/1 20/2"
    )
    assert kwargs["run"] == Run(date(2025, 1, 2), reuse=True)
    assert kwargs["threshold_grid"] == (Thresholds(10, 1), Thresholds(20, 2))
    nested_kwargs = parse_job_arguments(
        "cohort_revenue logs --policy compact --lag 2 --days-smoothing 7"
    )
    assert nested_kwargs["strategy"] == Strategy(
        "compact", Scoring(days_smoothing=7), lag=2
    )


def test_cli_runs_job_and_writes_output(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["late_arrival_report", awkward_dir, "--output", str(tmp_path / "report")])
    assert (
        spark.read.parquet(str(tmp_path / "report")).filter("days_late = 8").count() > 0
    )
