"""Find the smallest rule table equivalent to the configs for all known cohorts, using dynamic programming on trees.

Site rules take precedence over all others, so each date's levels form separate trees: one from the global level down to
round-trip time, and one per country and site. Each known cohort defines a *constraint*: the bidder list it must resolve
to at the deepest node that it has values for.

A bottom-up pass finds each node's *optimal* bidder lists: those that, if inherited, minimise the number of rules needed
in its subtree. Any other list costs exactly one extra rule, at the node itself. The optimal lists are therefore those
that are optimal for the most children, unless a cohort ends at the node and constrains it to one list. A top-down pass
then emits a rule for a node only if the list it inherits is not optimal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import (
    CONTINENT,
    COUNTRY,
    DAILY_HIERARCHY,
    DEVICE,
    DIMENSIONS,
    DOMAIN,
    RTT,
)
from bidslate.operators.levels import dimension_if_used_sql, resolve
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.operators.skew import disable_broadcast

GENERAL_LEVELS = [
    level
    for level, dimensions in enumerate(DAILY_HIERARCHY)
    if DOMAIN not in dimensions
]
SITE_LEVELS = [
    level for level, dimensions in enumerate(DAILY_HIERARCHY) if DOMAIN in dimensions
]

_SITE = DAILY_HIERARCHY[SITE_LEVELS[0]]
_GENERAL_LEAF = DAILY_HIERARCHY[GENERAL_LEVELS[-1]]

# A rule that specifies a dimension must also specify its parent.
_PARENT_DIMENSION = {
    CONTINENT: CONTINENT,
    COUNTRY: CONTINENT,
    DOMAIN: COUNTRY,
    DEVICE: COUNTRY,
    RTT: DEVICE,
}


def get_known_cohorts(traffic: DataFrame) -> DataFrame:
    """Return the distinct cohorts after nulling out dimension values that no rule could match."""
    for name, parent in _PARENT_DIMENSION.items():
        traffic = with_sql_columns(
            traffic, **{name: f"IF({parent} != '', nullif({name}, ''), NULL)"}
        )
    return traffic.select(*DIMENSIONS).distinct()


def build_site_constraints(
    configs: DataFrame, cohorts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the cohorts of each configured site, with the bidders a site rule must return as `wanted`.

    A null `wanted` means that no site rule may match. `scope` lists the columns that identify a rule table, such as the
    date. Sites without a config in a scope need no rule there, so cohorts are not replicated for every date.
    """
    sites = configs.filter(f"{DOMAIN} IS NOT NULL").select(*scope, *_SITE).distinct()
    return _with_served_bidders(
        cohorts.join(disable_broadcast(sites), list(_SITE)), configs, scope, "wanted"
    )


def build_general_constraints(
    configs: DataFrame,
    cohorts: DataFrame,
    site_constraints: DataFrame,
    scope: Sequence[str],
) -> DataFrame:
    """Return constraints for cohorts that match no site rule, with a null domain. The lookup tables bound the row count."""
    scopes = configs.selectExpr(f"collect_set(struct({', '.join(scope)}))").scalar()
    leaves = aggregate(cohorts, _GENERAL_LEAF, "count(*) AS cohorts").withColumn(
        "scopes", scopes
    )
    leaf_counts = leaves.selectExpr("inline(scopes)", *_GENERAL_LEAF, "cohorts")
    site_matches = site_constraints.filter("wanted IS NOT NULL").selectExpr(
        *scope, *_GENERAL_LEAF, "-1L AS cohorts"
    )
    unmatched = aggregate(
        leaf_counts.union(site_matches),
        [*scope, *_GENERAL_LEAF],
        "sum(cohorts) AS cohorts",
    ).filter("cohorts > 0")
    return _with_served_bidders(
        with_sql_columns(unmatched, **{DOMAIN: "string(NULL)"}).drop("cohorts"),
        configs,
        scope,
        "wanted",
    )


def find_minimal_rules(
    constraints: DataFrame, levels: Sequence[int], scope: Sequence[str]
) -> DataFrame:
    """Return the fewest rules on nested `levels` that satisfy the constraints, as `config_level`, dimensions and `bidders_text`.

    Ties between equally small tables are broken by lowest level, then by the first bidder list in code point order.
    Requires a single shuffle, partitioned by tree; the lookup tables bound the size of each tree.
    """
    node_keys = {level: [*scope, *DAILY_HIERARCHY[level]] for level in levels}
    df = constraints.repartition(*node_keys[levels[0]]).selectExpr(
        "*", f"TRUE AS best_{levels[-1]}"
    )
    for level, child_level in reversed(list(zip(levels, levels[1:]))):
        child_col = node_keys[child_level][-1]
        constraint_window = over_clause([*node_keys[level], "wanted"])
        child_count = f"size(collect_set(IF(best_{child_level}, {child_col}, NULL)) {constraint_window})"
        df = with_sql_columns(
            df,
            votes=f"struct(bool_or({child_col} IS NULL) {constraint_window}, {child_count})",
        )
        df = df.selectExpr(
            "* EXCEPT (votes)",
            f"votes = max(votes) {over_clause(node_keys[level])} AS best_{level}",
        )
    inherited = "string(NULL)"
    for level, keys in node_keys.items():
        skip_rule = f"bool_or(wanted IS NULL OR best_{level} AND wanted <=> {inherited}) {over_clause(keys)}"
        first_optimal = f"min(IF(best_{level}, wanted, NULL)) {over_clause(keys)}"
        df = df.selectExpr(
            "*",
            f"IF({keys[-1]} IS NULL OR {skip_rule}, NULL, {first_optimal}) AS rule_{level}",
        )
        inherited = f"coalesce(rule_{level}, {inherited})"
    rule_structs = ", ".join(
        f"struct({level}L AS config_level, rule_{level} AS bidders_text)"
        for level in levels
    )
    rules = df.selectExpr(*scope, *DIMENSIONS, f"inline(array({rule_structs}))").filter(
        "bidders_text IS NOT NULL"
    )
    dimension_exprs = (
        f"{dimension_if_used_sql(name, DAILY_HIERARCHY)} AS {name}"
        for name in DIMENSIONS
    )
    return rules.selectExpr(
        *scope, "config_level", *dimension_exprs, "bidders_text"
    ).distinct()


def find_violated_constraints(
    constraints: DataFrame, rules: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the constraints whose `wanted` bidders differ from the result of a rule lookup, which is added as `found`."""
    return _with_served_bidders(constraints, rules, scope, "found").filter(
        "NOT found <=> wanted"
    )


def _with_served_bidders(
    cohorts: DataFrame, rules: DataFrame, scope: Sequence[str], into: str
) -> DataFrame:
    """Add the bidders that each cohort resolves to as column `into`. Only site rules apply to cohorts with a domain."""
    rule_applies = f"{DOMAIN} IS NULL OR served.config_level >= {SITE_LEVELS[0]}"
    resolved = resolve(
        cohorts, rules, [DAILY_HIERARCHY], scope, "bidders_text", into="served"
    )
    return resolved.selectExpr(
        *cohorts.columns, f"IF({rule_applies}, served.bidders_text, NULL) AS {into}"
    )
