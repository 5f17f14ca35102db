"""Check the minimal rule table against an exhaustive search and against rule lookups for every cohort."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from itertools import product
from random import Random

import pytest

from bidslate.cohorts import DAILY_HIERARCHY, DIMENSIONS
from bidslate.operators import minimal_rules
from bidslate.plans import assignments_sql, configs
from bidslate.plans.configs_sql import config_ctes
from bidslate.plans.ingest_sql import with_ctes
from bidslate.sources.warehouse import materialize
from tests.awkward_logs import make_won_session_logs, write_inputs
from tests.compare import fetch_sql_rows

COHORT_SCHEMA = ", ".join(f"{name} string" for name in DIMENSIONS)


def get_node_key(row, level: int) -> tuple:
    return level, *(row[name] for name in DAILY_HIERARCHY[level])


def path(cohort) -> list[tuple]:
    """Return the keys of the hierarchy nodes that match a cohort, from the highest level down."""
    return [
        node
        for level in reversed(range(8))
        if all((node := get_node_key(cohort, level))[1:])
    ]


def resolve_rule(rules: dict, nodes: list[tuple]) -> tuple | None:
    return next(
        ((rules[node], node[0] >= 5) for node in nodes if rules.get(node)), None
    )


def group_by_scope(rows, *scope: str) -> dict[tuple, dict]:
    rules_by_scope = defaultdict(dict)
    for row in rows:
        rules_by_scope[tuple(row[name] for name in scope)][
            get_node_key(row, row["config_level"])
        ] = row["bidders_text"]
    return rules_by_scope


def brute_force_minimal_rules(
    input_rules: dict, paths: list[list[tuple]], values: str
) -> dict:
    """Exhaustively search site rules, then general rules, for the smallest table. Ties go to the earliest rules and values."""
    best_rules = {}
    for is_site in (True, False):
        nodes = sorted(
            {node for nodes in paths for node in nodes if (node[0] >= 5) == is_site}
        )
        fixed_rules = (
            best_rules
            if not is_site
            else {node: value for node, value in input_rules.items() if node[0] < 5}
        )
        expected_matches = [
            resolve_rule(input_rules, lookup_path) for lookup_path in paths
        ]
        for choice in sorted(
            product([*values, None], repeat=len(nodes)),
            key=lambda combo: -combo.count(None),
        ):
            candidate = {node: value for node, value in zip(nodes, choice) if value}
            if all(
                resolve_rule(fixed_rules | candidate, lookup_path) == expected
                for lookup_path, expected in zip(paths, expected_matches)
            ):
                best_rules |= candidate
                break
    return best_rules


def test_minimal_rules_match_exhaustive_search(table):
    cohorts = [
        *(
            ("EU", "DE", site, *rest)
            for site in ("a", None)
            for rest in (("pc", "fast"), ("pc", "slow"))
        ),
        *[
            ("EU", "DE", "a", "tv", ""),
            ("EU", "DE", "a", None, "fast"),
            ("EU", "FR", "", "", "fast"),
        ],
    ]
    rng = Random(1)
    paths = [path(dict(zip(DIMENSIONS, cohort))) for cohort in cohorts]
    nodes = sorted(
        {node for nodes in paths for node in nodes}
        | {(2, "EU", "IT"), (5, "EU", "DE", "unseen")}
    )
    rows = [
        (
            case,
            level,
            *map(dict(zip(DAILY_HIERARCHY[level], values)).get, DIMENSIONS),
            rng.choice("Zaab"),
        )
        for case in range(60)
        for level, *values in nodes
        if rng.random() < 0.3 + case / 100
    ]
    input_df = materialize(
        table(
            f"trial bigint, config_level bigint, {COHORT_SCHEMA}, bidders_text string",
            *rows,
        )
    )
    known_cohorts = minimal_rules.get_known_cohorts(table(COHORT_SCHEMA, *cohorts))
    scope = ["trial"]
    site_constraints = materialize(
        minimal_rules.build_site_constraints(input_df, known_cohorts, scope)
    )
    general_constraints = materialize(
        minimal_rules.build_general_constraints(
            input_df, known_cohorts, site_constraints, scope
        )
    )
    site_rules = materialize(
        minimal_rules.find_minimal_rules(
            site_constraints, minimal_rules.SITE_LEVELS, scope
        )
    )
    rules = site_rules.union(
        minimal_rules.find_minimal_rules(
            general_constraints, minimal_rules.GENERAL_LEVELS, scope
        )
    )
    actual = group_by_scope(rules.collect(), "trial")
    for trial, input_rules in group_by_scope(input_df.collect(), "trial").items():
        assert actual[trial] == brute_force_minimal_rules(input_rules, paths, "Zab")
    assert minimal_rules.find_violated_constraints(
        site_constraints, site_rules, scope
    ).isEmpty()
    assert not minimal_rules.find_violated_constraints(
        general_constraints, site_rules, scope
    ).isEmpty()


@pytest.fixture
def orphans_dir(tmp_path) -> str:
    """Write logs that yield a smoothed config with no parent, which pruning drops.

    The logs cover one high-traffic day followed by a week with a single phone session per day.
    """
    days = [date(2024, 10, day) for day in (*range(2, 10), *[1] * 40)]
    phone_hits = [
        (f"s{index}", "phone", "droid", day) for index, day in enumerate(days[:7])
    ]
    return write_inputs(
        tmp_path,
        {
            **make_won_session_logs((day, "ash", 1) for day in days),
            "page_hits": phone_hits,
        },
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "orphans_dir"])
def test_minimal_table_preserves_cohort_bidders_without_redundant_rules(
    run_job, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scope = ("days_smoothing", "date")
    actual = group_by_scope(
        run_job(configs.minimal_rule_table, data_dir).collect(), *scope
    )
    sql = "SELECT *, array_to_string(bidders, ',') AS bidders_text FROM configs"
    input_rules = group_by_scope(
        fetch_sql_rows(data_dir, with_ctes(sql, **config_ctes(smoothings=[1, 7]))),
        *scope,
    )
    paths = {
        tuple(path(cohort))
        for cohort in fetch_sql_rows(data_dir, assignments_sql.DAILY_ASSIGNMENTS)
    }
    assert input_rules and actual.keys() == input_rules.keys()
    for key, rules in actual.items():
        expected = [
            resolve_rule(input_rules[key], lookup_path) for lookup_path in paths
        ]
        assert [resolve_rule(rules, lookup_path) for lookup_path in paths] == expected
        assert all(
            [
                resolve_rule(rules | {removed: None}, lookup_path)
                for lookup_path in paths
            ]
            != expected
            for removed in rules
        )


def test_empty_configs_produce_no_rules(run_job, empty_dir):
    assert run_job(configs.minimal_rule_table, empty_dir).isEmpty()
