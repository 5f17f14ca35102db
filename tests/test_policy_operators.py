"""Unit tests for the scoring, compaction, assignment, pricing and reporting operators."""

from dataclasses import asdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from bidslate import Scoring, Strategy
from bidslate.cohorts import DAILY_HIERARCHY, DIMENSIONS
from bidslate.functions import money
from bidslate.operators import (
    assignment,
    compaction,
    history,
    pricing,
    ranks,
    scoring,
    separation,
)
from bidslate.operators.relational import cross_join_params

DAY = date(2024, 1, 1)
DIMENSION_VALUES = dict(zip(DIMENSIONS, ("EU", "DE", "a.example", "desktop", "fast")))
DIMENSIONS_SCHEMA = ", ".join(f"{name} string" for name in DIMENSIONS)
KEY_SCHEMA = f"config_level bigint, date date, {DIMENSIONS_SCHEMA}"
MOMENTS_SCHEMA = f"{KEY_SCHEMA}, bidder string, session_count bigint, revenue_units bigint, revenue_sq_units decimal(38, 0)"
CONFIGS_SCHEMA = f"{KEY_SCHEMA}, bidders array<string>"


def cohort(level: int, day: int = 0) -> tuple:
    return (
        level,
        DAY + timedelta(day),
        *(
            DIMENSION_VALUES[name] if name in DAILY_HIERARCHY[level] else None
            for name in DIMENSION_VALUES
        ),
    )


def columns(df, *exprs: str) -> list[tuple]:
    return sorted(map(tuple, df.selectExpr(*exprs).collect()))


def test_smoothing_window_is_row_based_and_requires_full_span(table):
    moments = table(
        MOMENTS_SCHEMA,
        *((*cohort(0, day), "a", n, 0, 0) for day, n in [(0, 1), (4, 10), (5, 100)]),
    )
    scores = scoring.score_bidders(
        scoring.compute_bidder_rps(moments, [Scoring(0, 0, 2)], F.lit(DAY))
    )
    assert columns(scores, "day(date)", "session_count") == [(5, 11), (6, 110)]


def test_thresholds_are_exclusive_and_cohort_total_counts_only_eligible_bidders(table):
    counts = {0: (20, 11, 10), 1: (19, 11, 10)}
    moments = table(
        MOMENTS_SCHEMA,
        *(
            (*cohort(0, day), b, n, 0, 0)
            for day in counts
            for b, n in zip("baC", counts[day])
        ),
    )
    scores = scoring.score_bidders(
        scoring.compute_bidder_rps(moments, [Scoring(30, 10)])
    )
    assert columns(scores, "rn", "bidder", "all_bidder_session_count", "date") == [
        (1, "a", 31, DAY),
        (2, "b", 31, DAY),
    ]


def test_computes_bidder_scores_and_rank_pairs(table):
    sums = {"a": (2, 2), "b": (1, 1), "c": (4, 4)}
    moments = table(
        MOMENTS_SCHEMA,
        *(
            (*cohort(2), name, 4, revenue * 10**7, revenue_sq * 10**14)
            for name, (revenue, revenue_sq) in sums.items()
        ),
    )
    scores = scoring.score_bidders(scoring.compute_bidder_rps(moments, [Scoring(0, 0)]))
    assert columns(
        scores, "rn", "rps", "round(rps_std, 6)", "round(rps_z_score, 6)"
    ) == [
        (1, 1000, 0, 0),
        (2, 500, 250, 2),
        (3, 250, 216.506351, 1.154701),
    ]
    assert columns(
        separation.compute_rank_pairs(scores), "rn_1", "rn_1_2", "round(z_score, 6)"
    ) == [(2, 1, 0.755929)]


def test_standard_error_is_exact_for_large_prices(table):
    price = 2**40 + 1
    sums = table(
        "n bigint, units bigint, squares decimal(38, 0)",
        (3, 3 * price, str(3 * price**2)),
        (4, 4 * price + 2, str(2 * price**2 + 2 * (price + 1) ** 2)),
        (10**6, 10**18, str(10**36)),
    )
    equal, nearly_equal, overflowing = columns(
        sums, "n", money.rps_standard_error("units", "squares", "n")
    )
    assert (equal[1], nearly_equal[1]) == (0, 0.25e-4)
    assert overflowing[1] == pytest.approx(1e8)


@pytest.mark.parametrize(
    "inherits_from", [compaction.PRUNED_BY_COUNTRY, compaction.PRUNED_BY_CONTINENT]
)
def test_single_pass_pruning_matches_level_by_level_pruning(spark, inherits_from):
    """Cover every eight-level lookup path, one per day, where each level is absent or holds one of two bidder sets."""
    rows, expected = [], []
    for day, path in enumerate(product([None, "a", "b"], repeat=8)):
        retained = {}
        for level, bidder in enumerate(path):
            inherited = next(
                (
                    retained[ancestor]
                    for ancestor in inherits_from.get(level, ())
                    if ancestor in retained
                ),
                None,
            )
            if bidder and (
                level not in inherits_from or inherited not in (None, bidder)
            ):
                retained[level] = bidder
        rows += [
            (*cohort(level, day), [bidder])
            for level, bidder in enumerate(path)
            if bidder
        ]
        expected += [(DAY + timedelta(day), level) for level in retained]
    pruned = compaction.prune_inherited(
        spark.createDataFrame(rows, CONFIGS_SCHEMA), inherits_from
    )
    assert columns(pruned, "date", "config_level") == expected


def test_continent_rule_expands_to_countries_without_own_rule(table):
    configs = table(CONFIGS_SCHEMA, (*cohort(1), ["a"]), (*cohort(2), ["b"]))
    country_map = table(
        "geo_country string, geo_continent string",
        ("DE", "EU"),
        ("FR", "EU"),
        ("US", "NA"),
    )
    rules = compaction.compact_by_country(configs, country_map)
    assert columns(rules, "config_level", "country_code", "bidders") == [
        (1, "FR", ["a"]),
        (2, "DE", ["b"]),
    ]


def test_assigns_highest_matching_level_without_fallback_to_older_dates(table):
    rules = table(
        CONFIGS_SCHEMA, *((*cohort(level), [str(level)]) for level in (0, 4, 5))
    )
    visits = [
        (1, DIMENSION_VALUES),
        (1, {**DIMENSION_VALUES, "domain": None}),
        (1, {**DIMENSION_VALUES, "country_code": "FR"}),
        (2, DIMENSION_VALUES),
    ]
    traffic = table(
        f"id bigint, date date, {DIMENSIONS_SCHEMA}",
        *(
            (row_id, DAY + timedelta(day), *dimensions.values())
            for row_id, (day, dimensions) in enumerate(visits)
        ),
    )
    assigned = assignment.assign(
        traffic,
        cross_join_params(rules, [{"rule_set": Strategy().rule_set}]),
        [Strategy()],
    )
    assert columns(assigned, "id", "config_level") == [
        (0, 5),
        (1, 4),
        (2, 0),
        (3, None),
    ]


def test_compare_assignments_flags_unmatched_rows(table):
    schema = f"{CONFIGS_SCHEMA}, session_count bigint"
    matched_row = (*cohort(0), ["a"], 1)
    unmatched_row = (*cohort(0, 1), None, 2)
    compared = assignment.compare_assignments(
        table(schema, matched_row),
        table(schema, matched_row, unmatched_row),
        ("old", "new"),
    )
    assert columns(compared, "session_count", "differs") == [(1, False), (2, True)]


def test_revenue_uses_only_best_matching_cohort(table):
    def make_bidder_rps(*rates):
        return [
            {"bidder": bidder, "rps": rps, "rn": rn}
            for rn, (bidder, rps) in enumerate(rates, start=1)
        ]

    actuals = table(
        f"{KEY_SCHEMA}, bidder_rps array<struct<bidder: string, rps: double, rn: bigint>>",
        (*cohort(2), make_bidder_rps(("a", 5.0), ("c", 4.0), ("b", 3.0))),
        (*cohort(0), make_bidder_rps(("x", 9.0))),
    )
    assignments = table(
        f"date date, {DIMENSIONS_SCHEMA}, session_count bigint, bidders array<string>",
        *(
            (DAY, *DIMENSION_VALUES.values(), 2000, bidders)
            for bidders in (["a", "b", "x"], ["x"], None)
        ),
        (DAY + timedelta(1), *DIMENSION_VALUES.values(), 2000, ["a"]),
    )
    revenue_df = pricing.compute_revenue(pricing.attach_actuals(assignments, actuals))
    assert columns(
        revenue_df, "actuals_level", "rps_sum", "bidder_count", "rn_avg", "revenue"
    ) == [(2, 8, 2, 2, 16)]


def test_uplift_counts_only_dates_common_to_all_strategies(table):
    series = table("base double, other double", (100, 110), (100, 120), (100, None))
    uplift = pricing.strategy_uplift(series, ["base", "other"], "base")
    assert columns(
        uplift, "strategy", "day_count", "total_revenue", "round(uplift_pct, 9)"
    ) == [
        ("base", 2, 200, 0),
        ("other", 2, 230, 15),
    ]


def test_rank_share_curves_fill_missing_ranks(table):
    bidder_ranks = [("a", 1)] * 3 + [("a", 3)] + [("b", 2)] * 4
    schema = "config_level bigint, bidder string, rn bigint, session_count bigint, rps double"
    curves = ranks.compute_rank_share_curves(
        ranks.summarise_ranks(
            table(schema, *((0, *rank, 1, 0) for rank in bidder_ranks))
        )
    )
    actual = columns(curves, "weight", "bidder_order", "rn", "bidder", "cum_pct")
    assert [
        (bidder, pct) for weight, _, _, bidder, pct in actual if weight == "row_count"
    ] == list(zip("aaabbb", (75, 75, 100, 0, 100, 100)))
    assert {pct for weight, *_, pct in actual if weight == "revenue"} == {None}


def test_z_score_distributions_are_binned_over_their_own_range(table):
    values = [(1, z) for z in (0, 1, 2, 9)] + [(2, 9)]
    pairs = table(
        "config_level bigint, rn_1_2 bigint, rn_1 bigint, z_score double",
        *((2, 1, *v) for v in values),
    )
    curves = separation.compute_z_distributions(
        cross_join_params(pairs, [asdict(Scoring())]), bins=5
    )
    assert columns(curves, "rn_1", "round(left_edge, 9)", "cdf") == [
        *zip([1] * 5, (0, 0.5, 1, 1.5, 2), (0.25, 0.25, 0.5, 0.5, 1)),
        *zip([2] * 5, (2, 2.2, 2.4, 2.6, 2.8), (0, 0, 1, 1, 1)),
    ]
    assert columns(
        separation.order_curves(curves), "curve_order", "rn_1", "cdf_below"
    ) == [(1, 1, 0.5), (2, 2, 0)]


def test_history_extends_closes_and_reopens_validity_intervals(table):
    open_interval = table(
        f"{CONFIGS_SCHEMA}, last_date date", (*cohort(0), ["a"], DAY + timedelta(1))
    )
    bidder_by_day = {1: "stale", 2: "a", 3: "b", 5: "b", 6: "b"}
    configs = table(
        CONFIGS_SCHEMA,
        *((*cohort(0, day), [bidder]) for day, bidder in bidder_by_day.items()),
    )
    intervals = history.extend_history(
        open_interval.withColumnRenamed("date", "valid_from"), configs
    )
    assert columns(intervals, "day(valid_from)", "day(valid_to)", "bidders[0]") == [
        (1, 4, "a"),
        (4, 5, "b"),
        (6, None, "b"),
    ]
