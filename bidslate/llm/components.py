"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidslate.llm.batches import ship_package
from bidslate.llm.groups import salted_join
from bidslate.llm.tables import Materializer
from bidslate.operators.relational import aggregate, with_sql_columns

BLOCK_LINKS = 2**18


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`), given materialized (`node`, `other`) edges.

    Roots are omitted from the output. Each iteration hash-partitions the edges into blocks of about `BLOCK_LINKS` and
    contracts each block to stars. To connect the blocks, it then sets each node's parent to its smallest neighbor,
    moves both endpoints of all other edges to their parents, and shortcuts each node to its grandparent (Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"). It stops when only disjoint stars remain.
    """
    ship_package(edges_df.sparkSession)
    while True:
        num_blocks = edges_df.count() // BLOCK_LINKS + 1
        partitioned_df = with_sql_columns(
            edges_df, block=f"pmod(xxhash64(node, other), {num_blocks})"
        )
        contracted_df = materialize(
            partitioned_df.groupBy("block").applyInArrow(
                _contract_block, "node bigint, other bigint"
            )
        )
        if num_blocks == 1:
            break
        contracted_df = contracted_df.distinct()
        endpoints_df = contracted_df.selectExpr(
            "inline(array(struct(node, other AS parent), struct(other AS node, other AS parent)))"
        )
        parents_df = materialize(
            aggregate(
                endpoints_df, ["node"], "min(parent) AS parent", "count(*) AS members"
            )
        )
        if parents_df.filter("parent < node AND members > 1").isEmpty():
            break
        other_parents_df = parents_df.selectExpr(
            "node AS other", "parent AS other_parent", "members"
        )
        joined_df = salted_join(
            salted_join(contracted_df, parents_df, "node", "other"),
            other_parents_df,
            "other",
            "node",
        )
        edges_df = materialize(
            joined_df.selectExpr(
                "IF(other = parent, node, parent) AS node", "other_parent AS other"
            ).distinct()
        )
    return contracted_df.selectExpr("node", "other AS root")


def _contract_block(block: pa.Table) -> pa.Table:
    """Link each node directly to the smallest node in its connected component within the block."""
    nodes, endpoints = np.unique(
        [block["node"].to_numpy(), block["other"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]})
