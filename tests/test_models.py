"""Check model-fitting and iterative jobs against brute-force implementations or baselines on holdout days."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from bidslate.cohorts import COHORT, DAILY_HIERARCHY, DIMENSIONS
from bidslate.models import budget, hierarchy_search
from bidslate.operators.sessions import SESSION_KEY
from bidslate.plans import (
    backtests_sql,
    configs_sql,
    experiments_sql,
    learning,
    scores_sql,
)
from bidslate.plans.assignments_sql import assignment_ctes
from bidslate.plans.ingest_sql import cohort_ctes, with_ctes
from bidslate.plans.statistics_sql import (
    EXPERIMENT_SESSIONS,
    decoded_masks_query,
    statistics_ctes,
)
from bidslate.settings import EXCLUDED_BIDDERS
from bidslate.sources.warehouse import Warehouse, materialize
from tests.awkward_logs import make_edge_case_logs, epoch_millis, write_inputs
from tests.compare import assert_same_rows, fetch_sql_rows

HOLDOUT_START = date(2024, 10, 3)

SESSIONS_WITH_CLIENTS = with_ctes(
    f"""SELECT any_value(date) AS date, device_category, winning_bidder, CAST(any_value(units) AS BIGINT) AS units,
               list(bidder) AS clients
        FROM ({decoded_masks_query("sessions")}) WHERE status = 'client' AND bidder IS NOT NULL
        GROUP BY {", ".join(SESSION_KEY)}, winning_bidder""",
    **statistics_ctes(),
)


def group_rows_by(rows, *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[column] for column in columns)
            )
        ].append(row)
    return groups


def read_first_exported_row(run, name: str) -> pd.Series:
    (part_file,) = Path(run.warehouse, run.folder, f"{name}.csv").glob("part-*")
    return pd.read_csv(part_file).iloc[0]


def test_choice_strengths_match_reference(run_job, awkward_dir):
    expected = []
    for category, rows in group_rows_by(
        fetch_sql_rows(awkward_dir, SESSIONS_WITH_CLIENTS), "device_category"
    ).items():
        contests = [(set(row["clients"]), row["winning_bidder"]) for row in rows]
        contests = [
            (bidders, winner)
            for bidders, winner in contests
            if len(bidders) > 1 and winner in bidders
        ]
        contest_counts, wins = Counter(
            b for bidders, _ in contests for b in bidders
        ), Counter(winner for _, winner in contests)
        strength = dict.fromkeys(contest_counts, 1.0)
        for _ in range(10):
            shares = [
                (bidders, 1 / sum(strength[b] for b in bidders))
                for bidders, _ in contests
            ]
            raw = {
                b: wins[b] / sum(share for bidders, share in shares if b in bidders)
                for b in contest_counts
            }
            strength = {
                b: value * len(raw) / sum(raw.values()) for b, value in raw.items()
            }
        expected += [
            (category, b, contest_counts[b], wins[b], strength[b])
            for b in contest_counts
        ]
    assert_same_rows(
        run_job(learning.bidder_choice_strengths, awkward_dir).collect(), expected
    )


def test_greedy_portfolio_matches_reference(run_job, awkward_dir):
    sql = f"""SELECT * EXCLUDE (ts) FROM ({EXPERIMENT_SESSIONS}) JOIN country_map ON geo_country = country_code
              WHERE geo_continent IS NOT NULL AND winning_bidder NOT IN {("", *EXCLUDED_BIDDERS)}"""
    expected = []
    for continent, rows in group_rows_by(
        fetch_sql_rows(awkward_dir, sql), "geo_continent"
    ).items():
        sessions_by_bidder = {
            bidder: set(group_rows_by(wins, *SESSION_KEY))
            for bidder, wins in group_rows_by(rows, "winning_bidder").items()
        }
        covered = set()
        for pick in range(1, 11):
            best = max(
                sorted(sessions_by_bidder),
                key=lambda bidder: len(sessions_by_bidder[bidder] - covered),
            )
            if added := sessions_by_bidder[best] - covered:
                covered |= added
                expected.append((continent, pick, best, len(added), len(covered)))
    assert_same_rows(
        run_job(learning.greedy_bidder_portfolio, awkward_dir).collect(), expected
    )


def test_rtt_bands_match_reference(run_job, awkward_dir):
    sql = with_ctes(
        "SELECT device_category, rtt FROM placed WHERE rtt BETWEEN 0 AND 60000",
        **cohort_ctes(),
    )
    expected = []
    for category, rows in group_rows_by(
        fetch_sql_rows(awkward_dir, sql), "device_category"
    ).items():
        centroids = {"fast": np.log(101), "medium": np.log(301), "slow": np.log(901)}
        for _ in range(20):
            rtts_by_band = defaultdict(list)
            for row in rows:
                rtts_by_band[
                    min(
                        centroids,
                        key=lambda band: abs(centroids[band] - np.log(1 + row["rtt"])),
                    )
                ].append(row["rtt"])
            centroids |= {
                band: np.log1p(rtts).mean() for band, rtts in rtts_by_band.items()
            }
        expected += [
            (
                category,
                band,
                len(rtts),
                min(rtts),
                max(rtts),
                float(np.exp(centroids[band]) - 1),
            )
            for band, rtts in rtts_by_band.items()
        ]
    assert_same_rows(run_job(learning.fit_rtt_bands, awkward_dir).collect(), expected)


def test_incrementality_matches_ridge_regression(run_job, awkward_dir):
    actual = group_rows_by(
        run_job(learning.bidder_incrementality_model, awkward_dir).collect(),
        "device_category",
        "bidder",
    )
    for category, rows in group_rows_by(
        fetch_sql_rows(awkward_dir, experiments_sql.SESSION_TOTALS), "device_category"
    ).items():
        call_counts = Counter(
            bidder for row in rows for bidder in row["client_bidders"]
        )
        features = [bidder for bidder in call_counts if call_counts[bidder] < len(rows)]
        design_matrix = [
            [*(bidder in row["client_bidders"] for bidder in features), 1]
            for row in rows
        ]
        target = [1000 * row["revenue"] for row in rows] + [0] * len(features)
        *slopes, intercept = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(len(features), len(features) + 1)]), target
        )[0]
        for bidder, slope in zip(features, slopes):
            (row,) = actual.pop((category, bidder))
            assert row[2:] == pytest.approx(
                (slope, intercept, call_counts[bidder], len(rows)), abs=1e-6
            )
    assert not actual


def test_bootstrap_approximates_large_simulation_and_is_deterministic(
    run_job, spark, awkward_dir
):
    result = run_job(learning.bootstrap_top_k_stability, awkward_dir).collect()
    ranking = fetch_sql_rows(
        awkward_dir,
        f"SELECT date, bidder, rn FROM ({scores_sql.BIDDER_SCORES}) WHERE config_level = 0",
    )
    assert_same_rows([row[:3] for row in result], [row.values() for row in ranking])

    sessions = group_rows_by(fetch_sql_rows(awkward_dir, SESSIONS_WITH_CLIENTS), "date")
    errors = []
    for day, rows in group_rows_by(sorted(result), "date").items():
        calls = np.array(
            [[s["clients"].count(row.bidder) for row in rows] for s in sessions[day]]
        )
        revenue = calls * [
            [s["units"] * (s["winning_bidder"] == row.bidder) for row in rows]
            for s in sessions[day]
        ]
        weights = np.random.default_rng(0).poisson(size=(4000, len(calls)))
        order = np.argsort(
            -(weights @ revenue) / np.maximum(weights @ calls, 1), kind="stable"
        )
        errors += list(
            abs((order.argsort() < 10).mean(axis=0) - [row.top_share for row in rows])
        )
        assert sum(row.top_share for row in rows) == pytest.approx(min(10, len(rows)))
    assert max(errors) <= 0.2 and np.mean(errors) <= 0.04
    assert sorted(
        learning.bootstrap_top_k_stability(spark, awkward_dir).collect()
    ) == sorted(result)


@pytest.mark.parametrize("logs", ["awkward_dir", "sample_dir"])
def test_cluster_inertia_is_close_to_converged_k_means(run_job, request, logs):
    data_dir = request.getfixturevalue(logs)
    sql = "SELECT domain, bidder, wins FROM eligible WHERE wins > 0 AND domain IS NOT NULL"
    wins = pd.DataFrame(
        fetch_sql_rows(data_dir, with_ctes(sql, **scores_sql.score_ctes()))
    )
    wins = wins.pivot_table("wins", "domain", "bidder", "sum", fill_value=0)
    totals = wins.sum(axis=1)
    profiles = wins.div(totals, axis=0).to_numpy()
    centroids = profiles[np.argsort(-totals.to_numpy(), kind="stable")[:8]]
    for _ in range(300):
        nearest = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                profiles[nearest == k].mean(axis=0) if k in nearest else c
                for k, c in enumerate(centroids)
            ]
        )

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            ((profiles[labels == k] - profiles[labels == k].mean(axis=0)) ** 2).sum()
            for k in set(labels)
        )

    result = (
        run_job(learning.domain_clusters, data_dir)
        .toPandas()
        .set_index("domain")
        .sort_index()
    )
    assert result["wins"].to_dict() == totals.to_dict() and set(
        result["cluster"]
    ) <= set(range(8))
    assert compute_inertia(result["cluster"].to_numpy()) <= 1.02 * compute_inertia(
        nearest
    )


@pytest.mark.parametrize("logs", ["awkward_dir", "sample_dir"])
def test_fill_model_is_no_worse_than_smoothed_rate_baseline(
    run_job, shared_run, request, logs
):
    data_dir = request.getfixturevalue(logs)
    sql = f"""
        SELECT partition_date >= DATE '{HOLDOUT_START}' AS held_out, {", ".join(COHORT)}, placement_id, count(*) AS n,
               count(auction_id) AS filled
        FROM placed LEFT JOIN (SELECT DISTINCT auction_id, placement_id AS slot FROM wins)
          ON auction_id = fs_auction_id AND slot = placement_id
        GROUP BY ALL"""
    cells = group_rows_by(
        fetch_sql_rows(data_dir, with_ctes(sql, **cohort_ctes())), "held_out"
    )
    result = run_job(learning.auction_fill_model, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in result], [list(cell.values())[1:] for cell in cells[True]]
    )
    assert all(0 < row.fill_probability < 1 for row in result)

    smoothed_rates = {
        key: (sum(cell["filled"] for cell in train_cells) + 1)
        / (sum(cell["n"] for cell in train_cells) + 2)
        for key, train_cells in group_rows_by(
            cells[False], "country_code", "device_category"
        ).items()
    }
    auction_counts = np.array([row.auction_count for row in result])
    filled_counts = np.array([row.filled_count for row in result])
    baseline_loss, model_loss = (
        -(filled_counts @ np.log(p) + (auction_counts - filled_counts) @ np.log1p(-p))
        / auction_counts.sum()
        for p in np.array(
            [
                (
                    smoothed_rates.get((r.country_code, r.device_category), 0.5),
                    r.fill_probability,
                )
                for r in result
            ]
        ).T
    )
    assert model_loss <= baseline_loss
    report = read_first_exported_row(shared_run(data_dir), "fill_model_evaluation")
    assert (report.log_loss, report.baseline_log_loss) == pytest.approx(
        (model_loss, baseline_loss)
    )


@pytest.mark.parametrize("logs", ["awkward_dir", "sample_dir"])
def test_forecast_is_competitive_with_seven_day_mean_baseline(
    run_job, shared_run, request, logs
):
    data_dir = request.getfixturevalue(logs)
    sql = f"""SELECT date, country_code, bidder, session_count, rps FROM ({scores_sql.BIDDER_SCORES})
              WHERE config_level = 2 ORDER BY date"""
    scores = fetch_sql_rows(data_dir, sql)
    result = run_job(learning.next_day_rps_forecast, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in result],
        [s.values() for s in scores if s["date"] >= HOLDOUT_START],
    )

    series = group_rows_by(scores, "country_code", "bidder")

    def compute_trailing_mean(row) -> float:
        recent = [
            s for s in series[row.country_code, row.bidder] if s["date"] < row.date
        ][-7:]
        return (
            np.average(
                [s["rps"] for s in recent], weights=[s["session_count"] for s in recent]
            )
            if recent
            else 0
        )

    errors = [
        (
            (row.rps - row.predicted_rps) ** 2,
            (row.rps - compute_trailing_mean(row)) ** 2,
        )
        for row in result
    ]
    model_mse, baseline_mse = np.average(
        errors, axis=0, weights=[row.session_count for row in result]
    )
    assert model_mse <= 1.01 * baseline_mse
    report = read_first_exported_row(shared_run(data_dir), "forecast_evaluation")
    assert (report.squared_error, report.baseline_squared_error) == pytest.approx(
        (model_mse, baseline_mse)
    )


def test_holdout_labels_do_not_leak_into_predictions(
    run_job, spark, awkward_dir, tmp_path
):
    logs = make_edge_case_logs()
    # Drop some of the last day's wins, except those shared with an earlier auction or a long-lived placeholder session.
    protected_tags = set()
    for millis, *_, tags, arrival_date in logs["auctions"]:
        is_placeholder = not any(
            tag and tag.startswith("fs_session_id=s") for tag in tags or ()
        )
        if (
            is_placeholder
            or arrival_date < HOLDOUT_START
            or (millis or 0) < epoch_millis(date(2024, 10, 9), hour=1)
        ):
            protected_tags.update(tags or ())
    logs["wins"] = [
        win
        for n, win in enumerate(logs["wins"])
        if f"fs_auction_id={win[0]}" in protected_tags or n % 3
    ]
    modified_dir = write_inputs(tmp_path, logs)
    for job, key_length in (
        (learning.auction_fill_model, 5),
        (learning.next_day_rps_forecast, 3),
    ):
        original_rows = {
            row[:key_length]: row for row in run_job(job, awkward_dir).collect()
        }
        row_pairs = [
            (row, original_rows[row[:key_length]])
            for row in job(spark, modified_dir).collect()
        ]
        assert any(new[-2] != old[-2] for new, old in row_pairs)
        assert [new[-1] for new, _ in row_pairs] == pytest.approx(
            [old[-1] for _, old in row_pairs]
        )


def test_budgeted_table_retains_highest_revenue_rules(run_job, awkward_dir):
    retained_rules = [
        row.asDict()
        for row in run_job(
            learning.budgeted_rule_table, awkward_dir, rules_per_day=4
        ).collect()
    ]
    all_rules = fetch_sql_rows(awkward_dir, configs_sql.COMPACT_CONFIGS)
    assert all(
        {column: rule[column] for column in all_rules[0]} in all_rules
        for rule in retained_rules
    )
    assert {
        day: len(rules) for day, rules in group_rows_by(retained_rules, "date").items()
    } == {
        day: min(4, len(rules))
        for day, rules in group_rows_by(all_rules, "date").items()
    }

    sql = f"""SELECT t.*, arg_max(s.bidder_rps, s.config_level) AS actuals FROM served t
              LEFT JOIN ({scores_sql.NESTED_SCORES}) s ON s.date = t.date AND {scores_sql.rule_match_condition("s", "t")}
              GROUP BY ALL"""
    traffic = group_rows_by(
        fetch_sql_rows(awkward_dir, with_ctes(sql, **assignment_ctes())), "date"
    )

    def compute_revenue(rules: list[dict]) -> float:
        total = 0.0
        for day, day_rules in group_rows_by(
            sorted(rules, key=lambda rule: -rule["config_level"]), "date"
        ).items():
            for row in traffic[day]:
                match_columns = (
                    DAILY_HIERARCHY[
                        2 if rule["config_level"] == 1 else rule["config_level"]
                    ][1:]
                    for rule in day_rules
                )
                rule = next(
                    rule
                    for rule, names in zip(day_rules, match_columns)
                    if all(rule[name] == row[name] for name in names)
                )
                total += row["session_count"] * sum(
                    a["rps"] for a in row["actuals"] if a["bidder"] in rule["bidders"]
                )
        return total / 1000

    rules_by_date = group_rows_by(
        sorted(all_rules, key=lambda rule: rule["config_level"]), "date"
    )
    coarsest_rules = [rule for rules in rules_by_date.values() for rule in rules[:4]]
    assert sum(rule["revenue"] for rule in retained_rules) == pytest.approx(
        compute_revenue(retained_rules)
    )
    assert (
        compute_revenue(coarsest_rules)
        < compute_revenue(retained_rules)
        <= compute_revenue(all_rules)
    )
    max_loss_rule = max(
        (rule for rule in retained_rules if rule["config_level"]),
        key=lambda rule: rule["loss_if_dropped"],
    )
    assert compute_revenue(retained_rules) - compute_revenue(
        [r for r in retained_rules if r is not max_loss_rule]
    ) == pytest.approx(max_loss_rule["loss_if_dropped"])


def fit_rules_to_budget(
    spark, rules: dict[tuple, int], rps: dict[tuple, list[float]], max_rules: int
) -> list:
    """Prune one day's rules to `max_rules`. `rules` maps (country, site) to a bidder's index in each site's `rps` list."""
    key_schema = "config_level bigint, date date, " + ", ".join(
        f"{name} string" for name in DIMENSIONS
    )

    def create_df(values: dict[tuple, object], value_schema: str):
        rows = [
            (
                5 if site else 2 if country else 0,
                HOLDOUT_START,
                country and "EU",
                country,
                site,
                None,
                None,
                value,
            )
            for (country, site), value in values.items()
        ]
        return materialize(
            spark.createDataFrame(rows, f"{key_schema}, {value_schema}").coalesce(1)
        )

    scores = {
        site: [(f"b{index}", value) for index, value in enumerate(site_rps)]
        for site, site_rps in rps.items()
    }
    return budget.prune_rules_to_budget(
        create_df(
            {cohort: [f"b{index}"] for cohort, index in rules.items()},
            "bidders array<string>",
        ),
        create_df(dict.fromkeys(rps, 1000), "session_count bigint").drop(
            "config_level"
        ),
        create_df(scores, "bidder_rps array<struct<bidder string, rps double>>"),
        max_rules,
    ).collect()


def test_pruning_retains_fallback_rule_shadowed_by_site_rules(spark):
    rps = {("DE", f"site{index}"): [1.0, 10.0, 10.1] for index in range(300)}
    retained_rules = fit_rules_to_budget(
        spark, {(None, None): 0, ("DE", None): 1, **dict.fromkeys(rps, 2)}, rps, 25
    )
    assert len(retained_rules) == 25 and 2 in {
        rule.config_level for rule in retained_rules
    }
    assert sum(rule.revenue for rule in retained_rules) >= 3000


def test_pruning_pass_range_partitions_each_date_and_drops_lowest_loss_rules(
    spark, tmp_path
):
    rule_losses_df = spark.range(2000).selectExpr(
        "IF(id < 1000, DATE '2024-10-03', NULL) AS date",
        "struct(least(id % 1000, 5) AS config_level, id AS site) AS rule",
        "CAST(id % 10 AS double) AS loss_if_dropped",
        "IF(id = 1, array(struct(5L AS config_level, 990L AS site)), NULL) AS fallbacks",
    )
    expected = set(range(2000))
    for start_id in (0, 1000):
        sites_by_loss = sorted(
            set(range(start_id + 1, start_id + 1000)) - {990},
            key=lambda site: (site % 10, -site),
        )
        expected -= set(sites_by_loss[: (1000 - 30) // 2])

    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(coalesce_conf_key)
    spark.conf.set(coalesce_conf_key, "false")
    try:
        retained_df = budget._run_pruning_pass(
            rule_losses_df, 30, Warehouse(spark, tmp_path)
        )
        rows = retained_df.selectExpr(
            "date", "rule.site", "spark_partition_id() AS task"
        ).collect()
    finally:
        spark.conf.set(coalesce_conf_key, original_value)
    assert sorted(row.site for row in rows) == sorted(expected)
    assert all(
        len({row.task for row in rules}) > 1
        for rules in group_rows_by(rows, "date").values()
    )


def test_batch_pruning_revenue_is_close_to_sequential_greedy_pruning(spark):
    rng = np.random.default_rng(1)
    countries = rng.integers(30, size=3000)
    rps_matrix = rng.lognormal(size=(3000, 1)) * rng.uniform(
        [1, 1.1, 1.1], [1.2, 1.5, 1.9], (3000, 3)
    )
    rps = {
        (f"c{country}", f"site{site}"): rps_matrix[site].tolist()
        for site, country in enumerate(countries)
    }
    rules = {
        (None, None): 0,
        **{(country, None): 1 for country, _ in rps},
        **dict.fromkeys(rps, 2),
    }

    is_retained = np.ones(3030, bool)
    while True:
        fallback_rps = np.where(
            is_retained[3000 + countries], rps_matrix[:, 1], rps_matrix[:, 0]
        )
        if is_retained.sum() == 99:
            break
        loss_by_country = np.bincount(
            countries, (rps_matrix[:, 1] - rps_matrix[:, 0]) * ~is_retained[:3000]
        )
        is_retained[
            np.where(
                is_retained,
                np.append(rps_matrix[:, 2] - fallback_rps, loss_by_country),
                np.inf,
            ).argmin()
        ] = False
    greedy_revenue = np.where(is_retained[:3000], rps_matrix[:, 2], fallback_rps).sum()
    assert (
        sum(rule.revenue for rule in fit_rules_to_budget(spark, rules, rps, 100))
        >= 0.99 * greedy_revenue
    )


def test_learned_hierarchy_evaluation_matches_daily_backtest(run_job, awkward_dir):
    levels = sorted(
        run_job(learning.learned_cohort_hierarchy, awkward_dir).collect(),
        key=lambda row: row.step,
    )
    assert sorted(row.config_level for row in levels) == list(range(len(levels)))
    assert (levels[0].config_level, levels[0].dimensions) == (0, [])
    assert all(
        a.training_revenue < b.training_revenue for a, b in zip(levels, levels[1:])
    )
    sql = f"SELECT sum(revenue) AS total FROM ({backtests_sql.COHORT_REVENUE}) WHERE date >= DATE '{HOLDOUT_START}'"
    assert levels[0].hand_written_revenue == pytest.approx(
        fetch_sql_rows(awkward_dir, sql)[0]["total"]
    )


def test_hierarchy_search_orders_useful_levels_and_excludes_harmful_ones():
    outcomes = hierarchy_search.BacktestOutcomes()
    candidate_revenues = [{0: 10, 1: 20, 3: 5}, {0: 10, 2: 15}, {0: 10, 1: 12, 2: 13}]
    for available, revenues in enumerate(candidate_revenues):
        for candidate, revenue in revenues.items():
            outcomes.add(available, candidate, revenue)
    assert hierarchy_search.search(outcomes, max_levels=8) == [[0], [0, 1], [0, 1, 2]]


@pytest.mark.parametrize(
    "job",
    [
        learning.bidder_choice_strengths,
        learning.greedy_bidder_portfolio,
        learning.domain_clusters,
        learning.auction_fill_model,
        learning.next_day_rps_forecast,
    ],
)
def test_empty_logs_produce_no_rows(run_job, empty_dir, job):
    assert run_job(job, empty_dir).collect() == []
