"""Check the calibration, unwon-auction and cohort-cap backtests against hand-computed results."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pandas as pd

from bidslate import Run, Thresholds
from bidslate.plans import backtests, experiments
from tests.awkward_logs import make_won_session_logs, write_inputs
from tests.compare import assert_same_rows

ZERO_THRESHOLDS = Thresholds(0, 0)


def october_date(day: int) -> date:
    return date(2024, 10, day)


def read_exported_csv(run: Run, prefix: str) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(Path(run.warehouse).glob(f"*/{prefix}*.csv/part-*")))
    )


def test_calibration_compares_estimated_and_actual_revenue_of_called_bidders(
    spark, tmp_path
):
    """The experiment group estimates revenue per session at 1.5 for `ash` and 0.5 for `Ash`.

    The control group calls only `ash`, which wins one of its two sessions.
    """
    logs = make_won_session_logs(
        [
            (october_date(5), *win)
            for win in (("ash", 3), ("Ash", 1), ("ash", 6), ("birch", 5))
        ],
        "22",
    )
    for row in logs["auctions"][2:]:
        row[4][2:4] = "fs_clientservermask=20", "fs_testgroup=control"
    result = experiments.backtest_calibration(
        spark, write_inputs(tmp_path, logs), actuals=ZERO_THRESHOLDS
    )
    expected = [
        ("experiment", 7, 2, 4.0, 4.0, 4.0, 1.0),
        ("control", 7, 2, 3.0, 6.0, 11.0, 0.5),
    ]
    assert_same_rows(result.drop("date").collect(), expected)


def test_unwon_auctions_can_change_best_bidder(spark, tmp_path):
    """On both days, `ash` earns 3 in one of its three sessions and `Ash` earns 2 in its only session."""
    daily_outcomes = [("ash", 3), ("Ash", 2), (None, 0), (None, 0)]
    logs = make_won_session_logs(
        [(october_date(day), *win) for day in (5, 6) for win in daily_outcomes], "20"
    )
    for row in logs["auctions"][1::4]:
        row[4][2] = "fs_clientservermask=02"
    logs["wins"] = [win for win in logs["wins"] if win[2]]
    data_dir = write_inputs(tmp_path / "data", logs)
    run = Run(warehouse=str(tmp_path / "tables"))
    backtests.unwon_auction_impact(
        spark, data_dir, run=run, thresholds=ZERO_THRESHOLDS, bidder_count=1
    )
    report = read_exported_csv(run, "unwon").set_index(
        ["config_basis", "actuals_basis"]
    )
    assert report.revenue.to_dict() == {
        ("all", "all"): 8,
        ("all", "won"): 8,
        ("won", "all"): 4,
        ("won", "won"): 12,
    }
    assert set(report.changed_sessions) == {4}


def test_cohort_cap_limits_site_level_configs(spark, tmp_path):
    """Each week, `ash` wins 60 sessions on one site and `birch` wins 40 on another, so `ash` ranks first when pooled."""
    logs = make_won_session_logs(
        (october_date(day), "ash" if n < 60 else "birch", 1)
        for day in (1, 8)
        for n in range(100)
    )
    logs["auctions"] = [
        (*row[:3], f"{win[2]}.example", *row[4:])
        for row, win in zip(logs["auctions"], logs["wins"])
    ]
    data_dir = write_inputs(tmp_path / "data", logs)
    run = Run(warehouse=str(tmp_path / "tables"))
    backtests.cohort_cap_backtest(
        spark, data_dir, run=run, week_caps=(5, 5, 5, 5), bidder_count=1
    )
    report = read_exported_csv(run, "cohort_caps").set_index("cap_setting")
    assert report.revenue.to_dict() == {
        "fifth": 60,
        "fivefold": 100,
        "standard": 100,
        "uncapped": 100,
    }
    assert report.config_count.to_dict() == {
        "fifth": 4,
        "fivefold": 5,
        "standard": 5,
        "uncapped": 5,
    }
