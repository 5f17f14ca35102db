"""Compact daily configs into rule tables that omit rules a lookup would inherit anyway.

These operators read `configs` several times, so pass a materialized table. Any columns beyond the config key and
`bidders` are assumed to identify a parameter set, and each set is compacted independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import (
    COHORT,
    CONFIG_KEY,
    CONTINENT,
    COUNTRY,
    DAILY_HIERARCHY,
    DIMENSIONS,
    DOMAIN,
)
from bidslate.functions.bidders import from_comma_separated
from bidslate.functions.literals import is_one_of
from bidslate.operators.levels import dimension_if_used_sql
from bidslate.operators.relational import (
    with_sql_columns,
    over_clause,
    prefix_with_hash,
)

CONTINENT_LEVEL = 1
COUNTRY_LEVEL = 2

# In the country-keyed table a continent's rule is copied to its countries, so level 1 is also keyed by country.
COUNTRY_KEYED_HIERARCHY = (
    DAILY_HIERARCHY[0],
    DAILY_HIERARCHY[COUNTRY_LEVEL],
    *DAILY_HIERARCHY[COUNTRY_LEVEL:],
)

# Maps each prunable level to the levels it inherits from. Level 5 is never pruned, since its traffic
# would then fall back to levels 3 and 4, which segment it differently.
PRUNED_BY_COUNTRY = {3: (2, 1, 0), 4: (3, 2, 1, 0), 6: (5,), 7: (6, 5)}
PRUNED_BY_CONTINENT = {1: (0,), 2: (1, 0), **PRUNED_BY_COUNTRY}


def compact_by_country(configs: DataFrame, country_map: DataFrame) -> DataFrame:
    """Build the rule table for servers that know a visitor's country but not the continent."""
    pruned_df = prune_inherited(configs, PRUNED_BY_COUNTRY).filter(
        f"config_level != {CONTINENT_LEVEL}"
    )
    return pruned_df.unionByName(expand_continent_configs(configs, country_map))


def compact_by_continent(configs: DataFrame) -> DataFrame:
    """Build the rule table that keeps continent-level rules instead of expanding them to countries."""
    return prune_inherited(configs, PRUNED_BY_CONTINENT)


def parse_served_rules(served_df: DataFrame) -> DataFrame:
    """Parse country-keyed rules from the serving format, which has text wildcards and comma-separated bidders.

    The level determines which dimensions apply, so a real `default` or empty value is not treated as a wildcard.
    """
    return served_df.fillna("").selectExpr(
        "config_level",
        "date",
        f"string(NULL) AS {CONTINENT}",
        *(
            f"{dimension_if_used_sql(name, COUNTRY_KEYED_HIERARCHY)} AS {name}"
            for name in COHORT
        ),
        f"{from_comma_separated('bidders_text')} AS bidders",
    )


def expand_continent_configs(configs: DataFrame, country_map: DataFrame) -> DataFrame:
    """Copy each continent's config to those of its countries that have no country-level config on that date."""
    countries_df = country_map.withColumnRenamed("geo_country", COUNTRY)
    expanded_df = (
        configs.filter(f"config_level = {CONTINENT_LEVEL}")
        .drop(COUNTRY)
        .join(countries_df, CONTINENT)
    )
    join_keys = [*_get_parameter_columns(configs), "date", COUNTRY]
    return expanded_df.join(
        configs.filter(f"config_level = {COUNTRY_LEVEL}").selectExpr(*join_keys),
        join_keys,
        "left_anti",
    )


def prune_inherited(
    configs: DataFrame, ancestors_by_level: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Keep a config at a prunable level only if it has an ancestor rule and its bidders differ from that rule's.

    All levels are evaluated at once. An ancestor that is pruned as redundant has the same bidders as the rule it
    inherits from, so it is enough to compare with the nearest ancestor in the input, provided that one of the
    ancestors belongs to a level that is never pruned.

    A level inherits only from levels that it refines. Nulls sort first, so a row's ancestor at such a level, if any,
    is the last preceding row of that level, and a single sorted window pass finds all ancestors.
    """
    edges = [
        (level, ancestor)
        for level, ancestors in ancestors_by_level.items()
        for ancestor in ancestors
    ]
    can_partition_by_domain = all(
        (DOMAIN in DAILY_HIERARCHY[a]) == (DOMAIN in DAILY_HIERARCHY[b])
        for a, b in edges
    )
    partition_keys = [
        *_get_parameter_columns(configs),
        "date",
        *([DOMAIN] if can_partition_by_domain else []),
    ]
    window = over_clause(
        prefix_with_hash(partition_keys),
        ", ".join([*DIMENSIONS, "config_level"]),
        "ROWS UNBOUNDED PRECEDING",
    )

    def last_config_sql(level: int) -> str:
        config_sql = f"struct({', '.join(['bidders', *DAILY_HIERARCHY[level]])})"
        return f"last(IF(config_level = {level}, {config_sql}, NULL), TRUE) {window}"

    def has_ancestor_sql(level: int) -> str:
        conditions = (
            f"above_{level}.{name} <=> {name}" for name in DAILY_HIERARCHY[level]
        )
        return " AND ".join([f"above_{level} IS NOT NULL", *conditions])

    def should_keep_sql(ancestors: Sequence[int]) -> str:
        ancestor_cases = " ".join(
            f"WHEN {has_ancestor_sql(n)} THEN above_{n}.bidders"
            for n in sorted(ancestors, reverse=True)
        )
        can_inherit = " OR ".join(
            [
                "FALSE",
                *(
                    has_ancestor_sql(n)
                    for n in ancestors
                    if n not in ancestors_by_level
                ),
            ]
        )
        return f"({can_inherit}) AND bidders != CASE {ancestor_cases} END"

    keep_cases = " ".join(
        f"WHEN {level} THEN {should_keep_sql(ancestors)}"
        for level, ancestors in ancestors_by_level.items()
    )
    with_ancestors_df = with_sql_columns(
        configs,
        **{f"above_{ancestor}": last_config_sql(ancestor) for _, ancestor in edges},
    )
    return with_ancestors_df.filter(
        f"CASE config_level {keep_cases} ELSE TRUE END"
    ).selectExpr(*configs.columns)


def _get_parameter_columns(configs: DataFrame) -> list[str]:
    return [
        column
        for column in configs.columns
        if column not in (*CONFIG_KEY, "bidders", "bidders_text")
    ]
