"""Learn a compact device rule table from sessions labelled by another classifier.

The table is built as a tree of exceptions. For every device class and OS pattern, with or without wildcards, Spark
counts the device types it would classify correctly and incorrectly. The pattern with the best gain per error becomes
a rule, preceded by recursively learned rules for its errors. Only each step's best pattern is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.functions.literals import literal
from bidslate.operators.devices import UNKNOWN, with_matching_rule
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.sources.schemas import LOOKUP_SCHEMAS

DEVICE_KEY = ("device_class", "os")


class DeviceRule(NamedTuple):
    """A device classification rule. None in `device_class` or `os` is a wildcard."""

    device_class: str | None
    os: str | None
    label: str

    @property
    def matches(self) -> str:
        conditions = (
            f"{name} <=> {literal(value)}"
            for name, value in zip(DEVICE_KEY, self)
            if value is not None
        )
        return f"({' AND '.join(conditions) or 'TRUE'})"

    @property
    def is_pattern(self) -> str:
        return f"(rule_class <=> {literal(self.device_class)} AND rule_os <=> {literal(self.os)})"


_CATCH_ALL_RULE = DeviceRule(None, None, UNKNOWN)


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn a `device_rules` table that predicts every example's `label` and ends with a catch-all rule.

    `examples` is a materialized table with one row per `device_class` and `os`, and their number of `sessions`.
    """
    rules: list[DeviceRule] = []

    def add_covering_rules(
        target_filter: str, excluded_rules: Sequence[DeviceRule]
    ) -> None:
        while best := _find_best_rule(examples, rules, target_filter, excluded_rules):
            rule, error_count = best
            if error_count:
                add_covering_rules(
                    f"{rule.matches} AND label != {literal(rule.label)}",
                    [_CATCH_ALL_RULE, *excluded_rules, rule],
                )
            rules.append(rule)

    add_covering_rules("TRUE", [])
    # Only the last rule's own examples remain unmatched, so it can safely become the catch-all.
    *earlier_rules, last_rule = rules or [_CATCH_ALL_RULE]
    pruned_rules = _prune_redundant_rules(
        examples, [*earlier_rules, _CATCH_ALL_RULE._replace(label=last_rule.label)]
    )
    rows = literal(
        [
            {"priority": priority, **rule._asdict()}
            for priority, rule in enumerate(pruned_rules, 1)
        ]
    )
    table_sql = (
        f"inline(CAST({rows} AS array<struct<{LOOKUP_SCHEMAS['device_rules']}>>))"
    )
    return examples.sparkSession.range(1, numPartitions=1).selectExpr(table_sql)


def build_rule_report(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with the `sessions` it classifies, split by `is_training`, and its correct held-out count."""
    count_filters = {
        "training_sessions": "is_training",
        "held_out_sessions": "NOT is_training",
        "held_out_correct": "NOT is_training AND label = rule.device_category",
    }
    rule_counts = aggregate(
        with_matching_rule(examples, rules),
        ["rule.priority AS priority"],
        *(
            f"sum(sessions) FILTER (WHERE {condition}) AS {name}"
            for name, condition in count_filters.items()
        ),
    )
    return rules.join(rule_counts, "priority", "left").fillna(0, list(count_filters))


def _prune_redundant_rules(
    examples: DataFrame, rules: Sequence[DeviceRule]
) -> list[DeviceRule]:
    """Remove rules whose examples would get the same label from a later rule.

    Examples are deduplicated by their set of matching rules, so the rules bound the number of rows collected.
    """
    match_exprs = ", ".join(
        f"IF({rule.matches}, {index}, NULL)" for index, rule in enumerate(rules)
    )
    match_lists = [
        matches
        for (matches,) in examples.selectExpr(f"array_compact(array({match_exprs}))")
        .distinct()
        .collect()
    ]
    retained_indices = set(range(len(rules)))
    for index in reversed(range(len(rules) - 1)):
        if all(
            rules[min(retained_indices & {*matches} - {index})].label
            == rules[matches[0]].label
            for matches in match_lists
        ):
            retained_indices.remove(index)
    return [rules[index] for index in sorted(retained_indices)]


def _find_best_rule(
    examples: DataFrame,
    rules: Sequence[DeviceRule],
    target_filter: str,
    excluded_rules: Sequence[DeviceRule],
) -> tuple[DeviceRule, int] | None:
    """Return the best next rule for unmatched examples satisfying `target_filter`, and its misclassification count.

    A device with a null class or OS can only be matched by wildcards, so no exception can be added for it. Its most
    specific pattern must therefore use its label.
    """
    unmatched = examples.filter(
        " AND ".join(["TRUE", *(f"NOT {rule.matches}" for rule in rules)])
    )
    patterns = (
        f"struct({a} AS rule_class, {b} AS rule_os)"
        for a in ("device_class", "NULL")
        for b in ("os", "NULL")
    )
    candidates = aggregate(
        unmatched.selectExpr(
            "*", f"inline(array_distinct(array({', '.join(patterns)})))"
        ),
        ["rule_class", "rule_os", "label"],
        f"count_if({target_filter}) AS gained",
        "count(*) AS kinds",
        "sum(sessions) AS sessions",
        "max(IF(device_class <=> rule_class AND os <=> rule_os, label, NULL)) AS forced",
    )
    pattern_window = over_clause(["rule_class", "rule_os"])
    scored = with_sql_columns(
        candidates,
        mistakes=f"sum(kinds) {pattern_window} - kinds",
        forced=f"max(forced) {pattern_window}",
    )
    conditions = [
        "gained > 0",
        "coalesce(forced = label, TRUE)",
        *(f"NOT {rule.is_pattern}" for rule in excluded_rules),
    ]
    sort_order = (
        F.expr("-gained / (1 + mistakes)"),
        "mistakes",
        F.desc("sessions"),
        "rule_os",
        "rule_class",
        "label",
    )
    best = scored.filter(" AND ".join(conditions)).orderBy(*sort_order).first()
    return best and (
        DeviceRule(best.rule_class, best.rule_os, best.label),
        best.mistakes,
    )
