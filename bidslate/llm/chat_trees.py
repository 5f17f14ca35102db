"""Merge conversations that share leading turns into prefix trees.

Sorting conversations by their turn hashes puts them in depth-first order, and each one branches at the first turn that
differs from the previous conversation. The tree structure is computed from hashes alone. Text is shuffled once to
group turns by conversation; after that, only the turns that a branch adds to a shared tree are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidslate.llm.groups import salted_join, add_running_totals
from bidslate.llm.tables import Materializer, materialize_result, temporary_tables
from bidslate.llm.text import NULL_ID_RANK, TEXT_EXPR
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.operators.skew import disable_broadcast

TREE_BYTES = 2**16

# Fixed overhead per turn (for delimiters) and per conversation, so empty turns and duplicates count toward tree size.
ENTRY_BYTES = 16


def build_prefix_trees(turns_df: DataFrame, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into one row per tree: `tree_id` and depth-first `branches`.

    Each branch is a conversation: its `conv_id`, the number of leading turns `shared` with the previous branch, and
    its remaining `turns`. Once a tree reaches `tree_bytes`, the next branch starts a new tree and repeats the shared
    prefix, so a very common first turn is spread across many trees. `tree_id` is the first branch's `conv_id`.
    """
    if tree_bytes < 1:
        raise ValueError("tree_bytes must be at least 1")
    normalized_df = turns_df.selectExpr(
        f"coalesce(CAST(conv_id AS bigint), {NULL_ID_RANK}L) AS conv_rank",
        "struct(turn IS NULL AS is_last, turn, make_valid_utf8(coalesce(role, '')) AS role) AS slot",
        f"make_valid_utf8({TEXT_EXPR}) AS text",
    )
    with temporary_tables(turns_df.sparkSession) as materialize:
        positions_df = materialize_result(
            _assign_tree_positions(
                _shared_prefix_paths(normalized_df, materialize),
                tree_bytes,
                materialize,
            )
        )
    sorted_turns_expr = "transform(sort_array(collect_list(struct(slot, text))), row -> struct(row.slot.role, row.text))"
    conversations_df = aggregate(
        normalized_df, ["conv_rank"], f"{sorted_turns_expr} AS turns"
    ).join(disable_broadcast(positions_df), "conv_rank", "left")
    new_turns_expr = "slice(turns, shared + 1, size(turns)) AS turns"
    branches_df = with_sql_columns(
        conversations_df.fillna(0, "shared"),
        branch=f"struct(nullif(conv_rank, {NULL_ID_RANK}L) AS conv_id, shared, {new_turns_expr})",
    )
    singletons_df = branches_df.filter("tree IS NULL").selectExpr(
        "array(branch) AS branches"
    )
    merged_df = aggregate(
        branches_df.filter("tree IS NOT NULL"),
        ["tree"],
        "sort_array(collect_list(struct(place, branch))).branch AS branches",
    )
    return singletons_df.union(merged_df.select("branches")).selectExpr(
        "branches[0].conv_id AS tree_id", "branches"
    )


def _shared_prefix_paths(turns_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return per-turn hashes and sizes for conversations that share their first turn with another conversation.

    Rows that tie on `slot` can only be ordered by their text, so ties get a hash unique to the conversation.
    """
    step_expr = (
        "struct(slot, unhex(md5(concat(md5(slot.role), text))) AS digest,"
        f" octet_length(slot.role) + octet_length(text) + {ENTRY_BYTES}L AS size)"
    )
    digest_expr = "IF(step.slot <=> get(steps, at + 1).slot, binary(concat('#', conv_rank)), step.digest)"
    paths_df = materialize(
        aggregate(
            with_sql_columns(turns_df, step=step_expr),
            ["conv_rank"],
            "sort_array(collect_list(step)) AS steps",
        )
        .selectExpr(
            "conv_rank",
            f"transform(steps, (step, at) -> {digest_expr}) AS path",
            "steps.size AS sizes",
        )
        .selectExpr("*", "path[0] AS root")
    )
    shared_roots_df = materialize(
        aggregate(paths_df, ["root"], "count(*) AS members").filter("members > 1")
    )
    return materialize(salted_join(paths_df, shared_roots_df, "root", "conv_rank"))


def _assign_tree_positions(
    paths_df: DataFrame, tree_bytes: int, materialize: Materializer
) -> DataFrame:
    """Assign each conversation its `tree`, depth-first index (`place`) and turn count `shared` with the previous one."""
    ordered_df = materialize(
        add_running_totals(
            paths_df, ["root", "path", "conv_rank"], {"place": "1"}, materialize
        )
    )
    previous_df = disable_broadcast(
        ordered_df.selectExpr("place + 1 AS place", "path AS previous")
    )
    matches_expr = "array_append(transform(path, (digest, at) -> digest <=> get(previous, at)), FALSE)"
    branches_df = with_sql_columns(
        ordered_df.join(previous_df, "place", "left"),
        shared=f"int(array_position({matches_expr}, FALSE)) - 1",
    )
    added_bytes_expr = f"aggregate(slice(sizes, shared + 1, size(sizes)), {ENTRY_BYTES}L, (total, size) -> total + size)"
    sizes_df = branches_df.selectExpr(
        "conv_rank", "root", "place", "shared", f"{added_bytes_expr} AS added"
    )
    cumulative_df = materialize(
        add_running_totals(sizes_df, ["place"], {"filled": "added"}, materialize)
    )
    roots_df = materialize(
        aggregate(
            cumulative_df,
            ["root"],
            "min(filled) AS filled_before",
            "count(*) AS members",
        )
    )
    tree_window = over_clause(
        ["root", f"(filled - filled_before) DIV {tree_bytes}"], "place"
    )
    return salted_join(cumulative_df, roots_df, "root", "place").selectExpr(
        "conv_rank",
        "place",
        f"first(place) {tree_window} AS tree",
        f"IF(row_number() {tree_window} = 1, 0, shared) AS shared",
    )
