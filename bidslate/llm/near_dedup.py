"""Near-duplicate clustering with weighted MinHash: consistent weighted sampling of TF-IDF shingles, LSH, verification.

Texts with the same key in a band share a bucket. Only pairs whose exact weighted Jaccard similarity reaches the
threshold are linked, and every such pair that shares a bucket ends up in one cluster. Pairs are never enumerated:

1. Exact duplicates are collapsed into one text, which also counts once towards the document frequencies.
2. Each text is compared with the anchor of each of its buckets, the member with the lowest unique-to-shared weight
   ratio (`oddness`). This usually connects a near-duplicate group of any size, at one comparison per member.
3. Texts in clusters that still share a bucket are rebucketed by their rarest shingles (prefix filtering), one of
   which any near-duplicate pair must share. This separates pages that only share a template; the rest are compared.

Comparisons run in tiles of bounded size, and each tile emits only the edges that merge two of its clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from bidslate.functions.literals import literal
from bidslate.llm.batches import Batches, map_batches, to_object_array, slice_batches
from bidslate.llm.components import connected_components
from bidslate.llm.groups import salted_join
from bidslate.llm.shingle_vectors import (
    ROUNDING_TOLERANCE,
    SimilarityConfig,
    build_shingle_vectors,
)
from bidslate.llm.tables import Materializer, materialize_result, temporary_tables
from bidslate.llm.text import NULL_ID_RANK, DOC_RANK_EXPR, TEXT_EXPR
from bidslate.operators.relational import aggregate, with_sql_columns
from bidslate.operators.skew import disable_broadcast

# Target total size of the vectors on each side of a tile; a single large vector can exceed it. When one side is just
# an anchor, splitting the other duplicates almost no data, so it is split into ANCHOR_SPLITS times as many blocks.
TILE_BYTES = 2**19
ANCHOR_SPLITS = 8

_FINGERPRINT_EXPR = f"unhex(md5({TEXT_EXPR})) AS fingerprint"
_PREFIX_SCHEMA = "node bigint, label bigint, size int, shingle bigint, oddness double"


class _TileEntry(NamedTuple):
    """A text assigned to a tile. Probes are compared with all other entries; `label` is the current cluster label."""

    tile: int
    is_probe: bool
    label: int
    weight: float
    oddness: float
    shingles: bytes
    weights: bytes


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows of `doc_id` and `text`, returning `doc_id`, `class_id`, `class_size` and `kept` for each.

    `class_id` is the smallest `doc_id` in the cluster, and that document is the one kept. Case and ASCII punctuation
    are ignored. A text shorter than a shingle forms a single shingle, a text without words matches only its exact
    duplicates, and null is treated as the empty string.

    Null ids rank last, and a cluster with only null ids has a null `class_id`. Ties between different texts with the
    same id are broken by text hash. Duplicate rows all get the same result. Other columns are ignored, and empty
    input yields empty output.
    """
    keyed_docs = docs.selectExpr(
        "doc_id", f"{DOC_RANK_EXPR} AS doc_rank", _FINGERPRINT_EXPR
    )
    return salted_join(
        keyed_docs, _cluster_distinct_texts(docs, similarity), "fingerprint", "doc_rank"
    ).selectExpr(
        "doc_id",
        f"nullif(keeper.doc_rank, {literal(NULL_ID_RANK)}) AS class_id",
        "class_size",
        "struct(doc_rank, fingerprint) = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row, with all its columns, for each cluster found by `near_duplicate_classes`."""
    representatives = (
        _cluster_distinct_texts(docs, similarity)
        .where("fingerprint = keeper.fingerprint")
        .select("keeper.*")
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS doc", f"{DOC_RANK_EXPR} AS doc_rank", _FINGERPRINT_EXPR
    )
    return (
        keyed_docs.join(disable_broadcast(representatives), representatives.columns)
        .dropDuplicates(representatives.columns)
        .select("doc.*")
    )


def drop_original_near_duplicates(
    docs: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Drop documents that were near-duplicates before line deduplication, preserving all columns.

    Line deduplication strips the unchanged lines from a near-duplicate, so the remainder no longer resembles its
    source. Clustering therefore uses the `text` in `originals` for each `doc_id`. Only documents still in `docs` are
    considered, and the smallest id in each cluster is kept.

    An original is used only if it contains every line of the document. Rows with no such original, a null id or a
    null text are kept, and rows that share an id are kept or dropped together. Empty input yields empty output.
    """
    line_hashes_expr = "transform(split(text, '\\n'), line -> xxhash64(line))"
    remaining_lines = aggregate(
        docs.where("text IS NOT NULL"), ["doc_id"], f"min({line_hashes_expr}) AS lines"
    )
    joined = originals.select("doc_id", "text").join(
        disable_broadcast(remaining_lines), "doc_id"
    )
    with temporary_tables(docs.sparkSession) as materialize:
        valid_originals = materialize(
            joined.where(f"size(array_except(lines, {line_hashes_expr})) = 0").drop(
                "lines"
            )
        )
        duplicate_ids = materialize_result(
            near_duplicate_classes(valid_originals, similarity)
            .where("doc_id <> class_id")
            .select("doc_id")
        )
    keyed_docs = docs.selectExpr("struct(*) AS doc", "doc_id")
    return keyed_docs.join(
        disable_broadcast(duplicate_ids), "doc_id", "left_anti"
    ).select("doc.*")


def _cluster_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's `fingerprint`, row count (`members`), and its cluster's `keeper` and `class_size`."""
    with temporary_tables(docs.sparkSession) as materialize:
        keyed_docs = docs.selectExpr(
            f"{DOC_RANK_EXPR} AS doc_rank",
            _FINGERPRINT_EXPR,
            f"make_valid_utf8({TEXT_EXPR}) AS text",
        )
        dedup_aggs = (
            "min(doc_rank) AS doc_rank",
            "count(*) AS copies",
            "first(text) AS text",
        )
        deduplicated = aggregate(keyed_docs, ["fingerprint"], *dedup_aggs)
        texts = materialize(
            with_sql_columns(
                deduplicated,
                node="monotonically_increasing_id()",
                text_bytes="octet_length(text)",
            )
        )
        roots = _find_cluster_roots(
            build_shingle_vectors(texts, similarity, materialize),
            similarity,
            materialize,
        )
        labelled = _add_cluster_labels(
            texts.select("node", "fingerprint", "doc_rank", "copies"), roots
        )
        cluster_aggs = (
            "min(struct(doc_rank, fingerprint)) AS keeper",
            "sum(copies) AS class_size",
            "count(*) AS members",
        )
        clusters = materialize(
            aggregate(labelled, ["label"], *cluster_aggs).where("members > 1")
        )
        return materialize_result(
            salted_join(labelled, clusters, "label", "node", "left").selectExpr(
                "fingerprint",
                "copies AS members",
                "coalesce(keeper, struct(doc_rank, fingerprint)) AS keeper",
                "coalesce(class_size, copies) AS class_size",
            )
        )


def _find_cluster_roots(
    vectors: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    bucket_entries = vectors.selectExpr(
        "node", "oddness", "size", "explode(buckets) AS bucket"
    )
    bucket_aggs = (
        "min(struct(oddness, node)) AS anchor",
        "count(*) AS members",
        "sum(size) AS bucket_size",
    )
    buckets = materialize(
        aggregate(bucket_entries, ["bucket"], *bucket_aggs).where("members > 1")
    )
    joined = salted_join(bucket_entries, buckets, "bucket", "node")
    candidates = joined.where(
        f"oddness + anchor.oddness <= {literal(similarity.max_oddness)}"
    )
    block_count_expr = (
        f"ceil(max(bucket_size) * {ANCHOR_SPLITS} / {TILE_BYTES}) AS blocks"
    )
    anchor_pairs = materialize(
        aggregate(candidates, ["node", "anchor.node AS anchor"], block_count_expr)
    )
    roots = connected_components(
        materialize(_links(_anchor_tile_entries(anchor_pairs), vectors, similarity)),
        materialize,
    )
    anchor_clusters = materialize(
        aggregate(
            _add_cluster_labels(anchor_pairs, roots),
            ["anchor", "label"],
            "count(*) AS texts",
        )
    )
    multi_cluster_anchors = materialize(
        _multi_cluster_groups(anchor_clusters, "anchor")
    )
    if multi_cluster_anchors.isEmpty():
        return roots
    unresolved_clusters = materialize(
        aggregate(
            salted_join(anchor_clusters, multi_cluster_anchors, "anchor", "label"),
            ["label"],
            "max(texts) AS members",
        )
    )
    unresolved_vectors = salted_join(
        _add_cluster_labels(vectors.drop("buckets"), roots),
        unresolved_clusters,
        "label",
        "node",
    )
    tile_entries = _cross_cluster_tile_entries(
        _rebucket_by_prefix(unresolved_vectors, similarity, materialize), materialize
    )
    new_links = materialize(_links(tile_entries, vectors, similarity))
    return (
        roots
        if new_links.isEmpty()
        else connected_components(new_links.union(roots), materialize)
    )


def _add_cluster_labels(frame: DataFrame, roots: DataFrame) -> DataFrame:
    return with_sql_columns(
        frame.join(disable_broadcast(roots), "node", "left"),
        label="coalesce(root, node)",
    ).drop("root")


def _anchor_tile_entries(anchor_pairs: DataFrame) -> DataFrame:
    """Assign tiles so that each text is compared with each of its anchors once, however many buckets they share."""
    tiled = with_sql_columns(
        anchor_pairs.where("node <> anchor"),
        tile="xxhash64(anchor, blocks, pmod(xxhash64(node), blocks))",
    )
    entries_expr = "inline(array(struct(node, FALSE AS is_probe), struct(anchor AS node, TRUE AS is_probe)))"
    return with_sql_columns(
        tiled.selectExpr("tile", entries_expr).distinct(), label="node"
    )


def _multi_cluster_groups(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    groups = aggregate(
        df,
        [key],
        "count(*) AS members",
        "min(label) < max(label) AS is_mixed",
        *agg_exprs,
    )
    return groups.where("is_mixed").drop("is_mixed")


def _rebucket_by_prefix(
    vectors: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Rebucket with an exact prefix filter. Each near-duplicate pair shares a bucket where at least one `is_early`.

    A text's `oddness` at a shingle is the weight of its rarer shingles divided by the remaining weight. Two texts have
    no overlap before their rarest shared shingle, so for a near-duplicate pair the two values there sum to at most
    `max_oddness`, and one is at most half of that (`is_early`). Shingles with the same minimum `is_early` node are
    merged into one bucket, so texts that share many shingles are not replicated for each one.
    """
    prefixes = materialize(
        map_batches(
            vectors,
            lambda batches: _emit_prefixes(batches, similarity.max_oddness),
            _PREFIX_SCHEMA,
        )
    )
    is_early_expr = f"oddness <= {literal(similarity.max_oddness / 2)}"
    bucket_expr = f"min(node) FILTER (WHERE {is_early_expr}) AS bucket"
    shingles = _multi_cluster_groups(
        prefixes, "shingle", bucket_expr, "min(oddness) AS least"
    )
    joined = salted_join(
        prefixes, materialize(shingles.where("bucket IS NOT NULL")), "shingle", "node"
    )
    candidates = joined.where(f"oddness + least <= {literal(similarity.max_oddness)}")
    return materialize(
        aggregate(
            candidates,
            ["bucket", "node", "label", "size"],
            f"any({is_early_expr}) AS is_early",
        )
    )


def _emit_prefixes(batches: Batches, max_oddness: float) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        shingles, prefix_ratios = [], []
        for total_weight, packed_shingles, packed_weights in zip(
            *map(to_object_array, batch.select(["weight", "shingles", "weights"]))
        ):
            ratios = (
                total_weight
                / np.cumsum(
                    np.frombuffer(packed_weights, np.float32)[::-1], dtype=float
                )[::-1]
                - 1
            )
            prefix_ratios.append(ratios[ratios <= max_oddness])
            shingles.append(
                np.frombuffer(packed_shingles, np.int64)[: len(prefix_ratios[-1])]
            )
        exploded = batch.select(["node", "label", "size"]).take(
            np.repeat(np.arange(len(batch)), list(map(len, prefix_ratios)))
        )
        columns = [
            *exploded.columns,
            np.concatenate(shingles),
            np.concatenate(prefix_ratios),
        ]
        yield pa.record_batch(columns, [*exploded.column_names, "shingle", "oddness"])


def _cross_cluster_tile_entries(
    members: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign tiles that pair each block of probes with each block of members, in buckets with multiple clusters.

    Any missing edge has an `is_early` endpoint and an endpoint outside the bucket's largest cluster. Whichever of
    those two sets is smaller is used as the probe side.
    """
    size_aggs = "sum(size) AS size", "sum(IF(is_early, size, 0)) AS early_size"
    buckets = aggregate(
        aggregate(members, ["bucket", "label"], "count(*) AS members", *size_aggs),
        ["bucket"],
        "IF(sum(size) - max(size) <= sum(early_size), max(struct(size, label)).label, NULL) AS home",
        "sum(members) AS members",
        f"ceil(sum(size) / {TILE_BYTES}) AS blocks",
        f"ceil(least(sum(size) - max(size), sum(early_size)) / {TILE_BYTES}) AS probe_blocks",
    )
    multi_cluster_buckets = materialize(buckets.where("probe_blocks > 0"))
    target_tiles_expr = (
        "transform(sequence(0L, probe_blocks - 1),"
        " side -> struct(xxhash64(bucket, side, pmod(xxhash64(node), blocks)) AS tile, FALSE AS is_probe))"
    )
    probe_tiles_expr = (
        "transform(sequence(0L, blocks - 1),"
        " side -> struct(xxhash64(bucket, pmod(xxhash64(node), probe_blocks), side) AS tile, TRUE AS is_probe))"
    )
    entries_expr = f"inline(concat({target_tiles_expr}, IF(coalesce(label <> home, is_early), {probe_tiles_expr}, array())))"
    return salted_join(members, multi_cluster_buckets, "bucket", "node").selectExpr(
        "node", "label", entries_expr
    )


def _links(
    seats: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def emit_links(batches: Batches) -> Batches:
        entries = (
            _TileEntry(*values)
            for batch in batches
            for values in zip(*map(to_object_array, batch.columns))
        )
        tiles = (list(tile) for _, tile in groupby(entries, attrgetter("tile")))
        for links in batched(
            (link for tile in tiles for link in _find_cluster_links(tile, similarity)),
            10_000,
        ):
            yield pa.record_batch(list(np.array(links).T), ["node", "other"])

    tiled_vectors = seats.join(disable_broadcast(vectors), "node").select(
        *_TileEntry._fields
    )
    return map_batches(
        tiled_vectors.repartition("tile").sortWithinPartitions("tile"),
        emit_links,
        "node bigint, other bigint",
    )


def _find_cluster_links(
    tile: list[_TileEntry], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges that merge clusters, comparing each probe with the whole tile in one vectorised pass.

    A probe is skipped if no entry from another cluster could reach the threshold.
    """
    (
        _,
        is_probe,
        labels,
        total_weights,
        unique_ratios,
        packed_shingles,
        packed_weights,
    ) = zip(*tile)
    labels, total_weights, unique_ratios = (
        np.array(labels),
        np.array(total_weights),
        np.array(unique_ratios),
    )
    weights = np.frombuffer(b"".join(packed_weights), np.float32).astype(float)
    offsets = np.cumsum([0, *map(len, packed_weights)]) // 4
    shingle_ids, distinct_shingles = pd.factorize(
        np.frombuffer(b"".join(packed_shingles), np.uint64)
    )
    for probe in np.flatnonzero(is_probe):
        is_candidate = (labels != labels[probe]) & (
            unique_ratios + unique_ratios[probe] <= similarity.max_oddness
        )
        if not is_candidate.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_vector = np.zeros(len(distinct_shingles))
        probe_vector[shingle_ids[probe_slice]] = weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_vector[shingle_ids], weights), offsets[:-1]
        )
        is_match = is_candidate & (
            overlap
            >= (similarity.threshold - ROUNDING_TOLERANCE)
            * (total_weights + total_weights[probe] - overlap)
        )
        matched_labels = np.unique(labels[is_match])
        yield from ((label, labels[probe]) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[probe]
