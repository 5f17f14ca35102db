"""Explode rows to the cohorts of each hierarchy level, and join them to the rules defined at those levels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from bidslate.cohorts import (
    COHORT,
    CONFIG_KEY,
    CONTINENT,
    COUNTRY,
    DIMENSIONS,
    DOMAIN,
    Hierarchy,
)
from bidslate.functions.literals import is_one_of
from bidslate.operators.lanes import copartition_with, get_site_bucket_keys
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    cross_join_params,
    join_null_safe,
    union_all,
)
from bidslate.operators.rules import join_best_rule
from bidslate.operators.skew import broadcast_if_small, disable_broadcast

WILDCARD = "default"

# The number of days and the lookup tables bound the cohorts per (country, domain), regardless of log volume.
SITE = (COUNTRY, DOMAIN)

# The columns that label a level's rows, and the dimensions that the level uses.
Level = tuple[Mapping[str, object], Sequence[str]]


def enumerate_levels(hierarchy: Hierarchy, **labels: object) -> list[Level]:
    return [
        ({**labels, "config_level": level}, level_dims)
        for level, level_dims in enumerate(hierarchy)
    ]


def dimension_if_used_sql(
    dimension: str, hierarchy: Hierarchy, level_column: str = "config_level"
) -> str:
    """Return SQL for the dimension's value if the level in `level_column` uses it, else null."""
    matching_levels = [
        level for level, level_dims in enumerate(hierarchy) if dimension in level_dims
    ]
    return f"IF({is_one_of(level_column, matching_levels)}, {dimension}, NULL)"


def attach_continent(
    df: DataFrame, country_map: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `geo_continent`. An inner join drops rows with unmapped countries."""
    return df.join(country_map.withColumnRenamed("geo_country", COUNTRY), COUNTRY, how)


def explode_levels(
    df: DataFrame,
    levels: Sequence[Level],
    allow_empty: bool = False,
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Emit each row once per level whose dimensions it has, setting the dimensions the level does not use to null.

    The `fixed` dimensions are left unchanged: a row only matches levels that use exactly its non-null `fixed` dimensions.
    """
    dimensions = [name for name in DIMENSIONS if name in df.columns]
    level_params = [
        {**labels, **{f"uses_{name}": name in level_dims for name in dimensions}}
        for labels, level_dims in levels
    ]
    conditions = (
        (
            f"uses_{d} = ({d} IS NOT NULL)"
            if d in fixed
            else f"(NOT uses_{d} OR {_is_known_sql(d, allow_empty)})"
        )
        for d in dimensions
    )
    excluded_columns = ", ".join(f"{name}, uses_{name}" for name in dimensions)
    dimension_exprs = (
        d if d in fixed else f"IF(uses_{d}, {d}, NULL) AS {d}" for d in dimensions
    )
    return (
        cross_join_params(df, level_params)
        .filter(" AND ".join(conditions))
        .selectExpr(f"* EXCEPT ({excluded_columns})", *dimension_exprs)
    )


def explode_and_partition_levels(
    df: DataFrame,
    levels: Sequence[Level],
    group_keys: Sequence[str],
    measures: Sequence[str],
    num_partitions: int | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Apply `explode_levels`, partitioned by `SITE`, to rows whose `measures` will be summed per cohort and `group_keys`.

    A row is shuffled once for all levels that use the same subset of `SITE`, and exploded afterwards. Levels with
    few cohorts are pre-aggregated before the shuffle. Downstream per-cohort operations need no further shuffle.
    """
    dimensions = [name for name in DIMENSIONS if name in df.columns]
    site_keys = [name for name in SITE if name in dimensions]
    level_groups: dict[tuple[str, ...], set[str]] = {}
    for _, level_dims in levels:
        level_groups.setdefault(
            tuple(name for name in site_keys if name in level_dims), set()
        ).update(level_dims)

    def project_level_group(
        shared_keys: Sequence[str], used_dims: set[str]
    ) -> DataFrame:
        filtered_df = df.filter(
            " AND ".join(
                ["TRUE", *(_is_known_sql(name, allow_empty) for name in shared_keys)]
            )
        )
        projected_df = filtered_df.selectExpr(
            *group_keys,
            *(d if d in used_dims else f"string(NULL) AS {d}" for d in dimensions),
            *measures,
        )
        if used_dims > {DOMAIN}:
            return projected_df
        return aggregate(
            projected_df,
            [*group_keys, *dimensions],
            *(f"sum({name}) AS {name}" for name in measures),
        )

    combined_df = union_all(
        project_level_group(*level_group) for level_group in level_groups.items()
    )
    if site_keys:
        combined_df = (
            combined_df.repartition(num_partitions, *site_keys)
            if num_partitions
            else combined_df.repartition(*site_keys)
        )
    return explode_levels(combined_df, levels, allow_empty, fixed=site_keys)


def resolve(
    df: DataFrame,
    rules: DataFrame,
    hierarchies: Iterable[Hierarchy],
    join_keys: Sequence[str],
    payload: str,
    into: str,
) -> DataFrame:
    """Add the struct column `into` with the `config_level` and `payload` of each row's highest-level matching rule, or null.

    `rules` come from the given `hierarchies` and hold null in unused dimensions. Site rules grow with log volume, so
    they are never broadcast; all their levels share one shuffle. The other rules are bounded by the lookup tables and
    are broadcast after a size check. Each branch reads only its own levels of `rules`.

    Rows bucketed with `bucket_by_site` are not reshuffled, even if they have been exploded since.
    """
    site_levels, other_levels = {}, {}
    for hierarchy in hierarchies:
        for level, level_dims in enumerate(hierarchy):
            # A country implies its continent, so levels that differ only in including the continent share one lookup.
            key_set = tuple(
                name
                for name in level_dims
                if name != CONTINENT or COUNTRY not in level_dims
            )
            (site_levels if DOMAIN in level_dims else other_levels).setdefault(
                key_set, set()
            ).add(level)
    # Pack the join keys into a struct. As separate keys, a constant column would force a second shuffle of the grouped
    # rules, and a partition column would make Spark plan a dynamic partition pruning subquery for each join, each
    # holding a copy of all preceding joins.
    scope_sql = f"struct({', '.join(join_keys)}) AS scope"
    keyed_rules_df = rules.selectExpr(
        scope_sql,
        "config_level",
        f"IF({COUNTRY} IS NULL, {CONTINENT}, NULL) AS {CONTINENT}",
        *COHORT,
        f"struct(config_level, {payload}) AS rule",
    )
    level_filters = {
        key_set: _in_levels_sql(levels)
        for key_set, levels in (site_levels | other_levels).items()
    }
    matched_df = df.selectExpr("*", scope_sql)
    if not site_levels:
        matched_df = with_sql_columns(matched_df, site_rule="NULL")
    elif bucket_keys := get_site_bucket_keys(df):
        site_rules_df = copartition_with(
            keyed_rules_df.withColumnRenamed("rule", "site_rule"), df
        )
        matched_df = join_best_rule(
            matched_df,
            site_rules_df,
            list(site_levels),
            "site_rule",
            ["scope", *bucket_keys],
            level_filters,
        )
    else:
        matched_df = _with_site_rule(
            matched_df,
            keyed_rules_df.filter(_in_levels_sql(*site_levels.values())),
            list(site_levels),
        )
    other_rules_df = broadcast_if_small(
        keyed_rules_df.filter(
            f"{_in_levels_sql(*other_levels.values())} AND {DOMAIN} IS NULL"
        )
    )
    matched_df = join_best_rule(
        matched_df, other_rules_df, list(other_levels), "rule", ["scope"], level_filters
    )
    return matched_df.selectExpr(*df.columns, f"greatest(site_rule, rule) AS {into}")


def join_level_rules(exploded_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join `explode_levels` output to `rules` on level, date and cohort. Site-bucketed rows are not reshuffled."""
    if not (bucket_keys := get_site_bucket_keys(exploded_df)):
        return join_null_safe(exploded_df, rules, CONFIG_KEY)
    payload_sql = (
        f"struct({', '.join(name for name in rules.columns if name not in CONFIG_KEY)})"
    )
    site_rules_df = rules.filter(f"{DOMAIN} IS NOT NULL").selectExpr(
        *CONFIG_KEY, f"{payload_sql} AS site_rule"
    )
    other_rules_df = rules.filter(f"{DOMAIN} IS NULL").selectExpr(
        *CONFIG_KEY, f"{payload_sql} AS other_rule"
    )
    joined_df = join_null_safe(
        exploded_df,
        copartition_with(site_rules_df, exploded_df),
        CONFIG_KEY,
        "left",
        bucket_keys,
    )
    joined_df = join_null_safe(
        joined_df, broadcast_if_small(other_rules_df), CONFIG_KEY, "left"
    )
    matched_df = with_sql_columns(
        joined_df, own_rule="coalesce(site_rule, other_rule)"
    ).filter("own_rule IS NOT NULL")
    return matched_df.select(*exploded_df.columns, "own_rule.*")


def with_wildcards(df: DataFrame) -> DataFrame:
    """Fill the dimensions that a row's level does not use with `default`, for consumers that cannot handle nulls."""
    return df.fillna(WILDCARD, [name for name in DIMENSIONS if name in df.columns])


def _is_known_sql(dimension: str, allow_empty: bool) -> str:
    return f"{dimension} IS NOT NULL" if allow_empty else f"{dimension} != ''"


def _in_levels_sql(*level_sets: set[int]) -> str:
    return is_one_of("config_level", sorted(set().union(*level_sets)))


def _with_site_rule(
    df: DataFrame, rules: DataFrame, key_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Collect each site's rules into a map, bounded in size by the lookup tables, and probe it once per key set."""
    join_keys = [
        name
        for name in (DOMAIN, COUNTRY)
        if all(name in key_set for key_set in key_sets)
    ] + ["scope"]

    def cohort_key_sql(key_set: Sequence[str]) -> str:
        return f"struct({', '.join(name if name in key_set else f'string(NULL) AS {name}' for name in COHORT)})"

    rule_map_sql = f"map_from_entries(collect_list(struct({cohort_key_sql(COHORT)}, rule))) AS site_rules"
    site_rules_df = aggregate(
        rules.filter(f"{DOMAIN} IS NOT NULL"), join_keys, rule_map_sql
    )
    lookups_sql = ", ".join(
        f"try_element_at(site_rules, {cohort_key_sql(key_set)})" for key_set in key_sets
    )
    joined_df = df.join(disable_broadcast(site_rules_df), join_keys, "left")
    return with_sql_columns(joined_df, site_rule=f"greatest(NULL, {lookups_sql})").drop(
        "site_rules"
    )
