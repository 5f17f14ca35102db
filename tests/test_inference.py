"""Test policy values, rank intervals and learned device rules against ground truth and reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from itertools import combinations, product
from random import Random
from statistics import NormalDist

import pytest

from bidslate import Run
from bidslate.cohorts import CONFIG_KEY
from bidslate.operators.rank_intervals import find_fdr_cutoff
from bidslate.plans import backtests, experiments, learning, reports, scores_sql
from bidslate.settings import Strategy
from bidslate.sources.schemas import LOOKUP_SCHEMAS
from tests.awkward_logs import make_won_session_logs, write_inputs
from tests.compare import assert_same_rows, fetch_sql_rows


def test_off_policy_value_recovers_revenue_that_additive_estimate_overstates(
    spark, tmp_path
):
    """Two bidders are substitutes: each earns 4 per session when called, and calling both still earns only 4.

    A third bidder wins the session for 1 when neither is called.
    """
    winners_by_mask = {
        "222": ["ash", "Ash"],
        "202": ["ash"] * 2,
        "022": ["Ash"] * 2,
        "002": ["birch"] * 2,
    }
    sessions = [
        (day, mask, winner)
        for day in (6, 7, 8, 9)
        for mask in winners_by_mask
        for winner in winners_by_mask[mask] * 10
    ]
    logs = make_won_session_logs(
        (date(2024, 10, day), winner, 1 if winner == "birch" else 4)
        for day, _, winner in sessions
    )
    for row, (_, mask, _) in zip(logs["auctions"], sessions):
        row[4][2] = f"fs_clientservermask={mask}"
    data_dir = write_inputs(tmp_path / "data", logs)
    run = Run(warehouse=str(tmp_path / "tables"), reuse=True)

    (estimate,) = experiments.off_policy_value(
        spark, data_dir, run=run, policies=["daily"], bidder_counts=[2]
    ).collect()
    assert estimate[2:] == pytest.approx(
        (240, 60, 60, 4000, 4000 * math.sqrt(3 / 240), 4000, 0)
    )
    revenue_df = backtests.cohort_revenue(
        spark, data_dir, run=run, strategy=Strategy(bidder_count=2)
    )
    assert {row.rps_sum for row in revenue_df.collect()} == {6000}


def reference_fdr_cutoff(scores: list[float], rate: float = 0.05) -> float | None:
    ranked = enumerate(sorted(scores, reverse=True), 1)
    return min(
        (z for k, z in ranked if math.erfc(z / math.sqrt(2)) <= rate * k / len(scores)),
        default=None,
    )


def make_near_threshold_scores(count: int) -> list[float]:
    """Return z-scores just below their Benjamini-Hochberg thresholds, so a coarse histogram cannot prune any."""
    return [
        -NormalDist().inv_cdf(0.025 * k / count) - 1e-9 for k in range(1, count + 1)
    ]


@pytest.mark.parametrize(
    "scores",
    [
        [],
        [0.0, 1.0, 1.9],
        [1e9, 50.0, 0.1],
        [2.5] * 30 + [2.0] * 5 + [0.3] * 40,
        [
            abs(z)
            for mean in (0, 0, 3)
            for z in NormalDist(mean).samples(9000, seed=mean)
        ],
        make_near_threshold_scores(5000),
        [
            z + 2e-9 * (k == 4321)
            for k, z in enumerate(make_near_threshold_scores(5000))
        ],
    ],
)
def test_fdr_cutoff_matches_full_sort_reference(spark, scores):
    assert find_fdr_cutoff(
        spark.createDataFrame(zip(scores), "z double"), 0.05
    ) == reference_fdr_cutoff(scores)


def test_rank_intervals_match_reference_implementation(run_job, sample_dir):
    scores_by_cohort = defaultdict(list)
    for score in sorted(
        fetch_sql_rows(sample_dir, scores_sql.SMOOTHED_BIDDER_SCORES),
        key=lambda row: row["rn"],
    ):
        scores_by_cohort[tuple(map(score.get, CONFIG_KEY))].append(
            score | {"ahead": 0, "behind": 0}
        )
    pairwise_tests = [
        (
            abs(a["rps"] - b["rps"]) / math.sqrt(a["rps_std"] ** 2 + b["rps_std"] ** 2),
            a,
            b,
        )
        for ranked in scores_by_cohort.values()
        for a, b in combinations([score for score in ranked if score["rps_std"] > 0], 2)
    ]
    cutoff = reference_fdr_cutoff([z for z, _, _ in pairwise_tests], 0.2)
    for z, better, worse in pairwise_tests:
        better["behind"] += z >= cutoff
        worse["ahead"] += z >= cutoff
    expected = [
        (
            *key,
            score["bidder"],
            score["rn"],
            1 + score["ahead"],
            len(ranked) - score["behind"],
        )
        for key, ranked in scores_by_cohort.items()
        for score in ranked
    ]
    intervals_df = run_job(
        reports.rank_confidence_intervals, sample_dir, false_discovery_rate=0.2
    )
    assert_same_rows(intervals_df.collect(), expected)


@pytest.mark.parametrize("seed", range(3))
def test_recovers_ground_truth_device_rules(spark, tmp_path, seed):
    rng = Random(seed)
    device_classes = [None, "", "pc", "PC", "tv", "o'pad", "car"]
    os_names = [None, *"abcdefgh"]
    patterns = [(device_class, None) for device_class in device_classes[1:]] + [
        (None, os_name) for os_name in "abc"
    ]
    patterns += zip(device_classes[2:], "adef")
    true_rules = [
        (10 * i, *pattern, rng.choice("vwxyz"))
        for i, pattern in enumerate(rng.sample(patterns, 9))
    ]
    devices = list(product(device_classes, os_names)) + rng.choices(
        list(product(device_classes, os_names)), k=400
    )
    hits = [
        (f"s{n}", *device, date(2024, 10, 2 if n < 300 else 3))
        for n, device in enumerate(devices)
    ]
    # Sessions that start before the holdout period stay in the training set, even if they have later hits.
    hits += [(*hit[:3], date(2024, 10, 9)) for hit in hits[:50]]
    data_dir = write_inputs(
        tmp_path / "data", {"page_hits": hits, "device_rules": true_rules}
    )
    run = Run(warehouse=str(tmp_path / "tables"))

    rules = sorted(learning.learned_device_rules(spark, data_dir, run=run).collect())
    assert [rule.priority for rule in rules] == list(
        range(1, len(rules) + 1)
    ) and rules[-1][1:3] == (None, None)
    assert len(rules) <= len(true_rules) + 3
    assert [sum(column) for column in list(zip(*rules))[4:]] == [300, 163, 163]
    stored_df = spark.read.parquet(f"{run.warehouse}/{run.folder}/learned_device_rules")
    assert ", ".join(map(" ".join, stored_df.dtypes)) == LOOKUP_SCHEMAS["device_rules"]


def test_holdout_sessions_are_excluded_from_training(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, {"page_hits": [("s", "desktop", "win", date(2024, 10, 3))]}
    )
    assert learning.learned_device_rules(spark, data_dir).collect() == [
        (1, None, None, "unknown", 0, 1, 0)
    ]
