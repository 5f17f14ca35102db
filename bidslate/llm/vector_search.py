"""Exact top-k inner-product search with a pivot-distance index, based on iDistance (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance from it. A pivot's vectors are hash-partitioned into shards
of bounded size, and each shard is sorted by that distance and split into annuli. By the triangle inequality, a query at
distance d from the pivot is at least |d - r| from any vector at distance r. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2,
this gives an upper bound on the scores in an annulus. A query scans annuli in descending order of upper bound, and
stops at the first whose bound is below its current k-th best score.

The search has two passes. The first scans one shard of the query's nearest pivot to get a lower bound on its k-th best
score. The second routes the query, in a block with others, only to the pivots whose upper bound reaches that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.llm.batches import Batches, map_batches, slice_batches
from bidslate.llm.tables import materialize_result, temporary_tables
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause
from bidslate.operators.skew import disable_broadcast

MAX_PIVOTS = 4096
SAMPLES_PER_PIVOT = 32
PIVOT_FIT_ITERATIONS = 10

SHARD_VALUES = 2**18
BLOCK_VALUES = 2**16
ANNULUS_ROWS = 128

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ROUTED_QUERY_SCHEMA = "pivot int, query_id bigint, floor bigint, vector array<bigint>"


class AnnulusBounds(NamedTuple):
    """The minimum and maximum distance from the pivot, and the maximum squared norm, for each group of vectors."""

    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray

    def limits(self, distances: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return each query's score upper bound per annulus from its pivot distance, padded for rounding error."""
        gaps = np.maximum(np.maximum(self.inner - distances, distances - self.outer), 0)
        squared_norm_sums = _squared_norms(queries)[:, None] + self.square
        return np.maximum(
            (squared_norm_sums - gaps**2) / 2
            + 1e-6 * (squared_norm_sums + (distances + self.outer) ** 2),
            _LOWEST,
        )


class _TopK(NamedTuple):
    """The running top-k results for each query in a block, in descending score order."""

    scores: np.ndarray
    ids: np.ndarray
    is_vacant: np.ndarray

    def offer(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        query_ids: np.ndarray,
    ) -> None:
        is_self_match = ids == query_ids[:, None]
        candidates = (
            np.where(is_self_match, _LOWEST, scores),
            np.broadcast_to(ids, scores.shape),
            is_self_match,
        )
        scores, ids, is_vacant = merged = [
            np.hstack([current[rows], new]) for current, new in zip(self, candidates)
        ]
        order = np.lexsort((ids, ~scores, is_vacant))[:, : self.scores.shape[1]]
        for current, values in zip(self, merged):
            current[rows] = np.take_along_axis(values, order, axis=1)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `embedding` quantized to `vector` as floor(scale * x). Non-finite components become null."""
    value = "CAST(x AS double)"
    component = (
        f"IF(abs({value}) < double('infinity'), floor({int(scale)} * {value}), NULL)"
    )
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {component}) AS vector"
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors, partitioned into `shards` by nearest pivot.

    Rows are dropped if `vec_id` or `vector` is null or the vector contains a null. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range.
    Other columns are ignored. An empty index or an empty set of queries returns no rows.
    """

    shards: DataFrame
    pivots: np.ndarray
    cells: AnnulusBounds
    shard_counts: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, pivot_count: int = 64) -> PivotIndex:
        """Build the index. Pivots are fitted by k-means on `SAMPLES_PER_PIVOT` rows each, and only affect speed."""
        if not 0 < pivot_count <= MAX_PIVOTS:
            raise ValueError(
                f"pivots are sent to every task, so there can be 1 to {MAX_PIVOTS}"
            )
        with temporary_tables(vectors.sparkSession) as materialize:
            valid_df = materialize(_clean_vectors(vectors))
            width = valid_df.selectExpr("greatest(max(size(vector)), 1)").first()[0]
            sample = (
                valid_df.orderBy(F.xxhash64("vec_id"))
                .limit(SAMPLES_PER_PIVOT * pivot_count)
                .toArrow()
            )
            pivots = _fit_pivots(
                _to_matrix(sample["vector"].combine_chunks(), width), pivot_count
            )
            schema = "pivot int, radius double, square double, vec_id bigint, vector array<bigint>"
            keyed_df = materialize(
                map_batches(
                    valid_df, lambda batches: _key_by_pivot(batches, pivots), schema
                )
            )
            rows_per_shard = max(SHARD_VALUES // width, 1)
            agg_exprs = (
                "min(radius)",
                "max(radius)",
                "max(square)",
                f"ceil(count(*) / {rows_per_shard})",
            )
            pivot_stats = np.zeros((len(pivots), len(agg_exprs)))
            for pivot, *values in aggregate(keyed_df, ["pivot"], *agg_exprs).collect():
                pivot_stats[pivot] = values
            shards_df = materialize_result(
                _pack_by_pivot(
                    keyed_df, "vec_id", rows_per_shard, "radius, square, vec_id, vector"
                )
            )
        return cls(
            shards_df,
            pivots,
            AnnulusBounds(*pivot_stats.T[:3]),
            pivot_stats[:, 3].astype(int),
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top `k` inner products, excluding its own id: `query_id`, `rank`, `vec_id`, `score`.

        `queries` has `vec_id` and `vector`, and may be as large as the index. Ties go to the smaller `vec_id`.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        pivots = self.pivots
        cells = self.cells
        has_shards = self.shard_counts > 0
        rows_per_block = max(BLOCK_VALUES // pivots.shape[1], 1)
        shards_df = disable_broadcast(
            self.shards.selectExpr("pivot", "part AS shard", "rows AS members")
        )

        def pack_queries(routed_df: DataFrame) -> DataFrame:
            return _pack_by_pivot(
                routed_df, "query_id", rows_per_block, "query_id, floor, vector"
            )

        with temporary_tables(queries.sparkSession) as materialize:
            nearest_pivot_df = materialize(
                map_batches(
                    _clean_vectors(queries),
                    lambda batches: _route_to_nearest_pivot(
                        batches, pivots, has_shards
                    ),
                    _ROUTED_QUERY_SCHEMA,
                )
            )
            shard_count = F.lit(self.shard_counts)[F.col("pivot")]
            first_pass_df = (
                pack_queries(nearest_pivot_df)
                .withColumn("shard", F.col("part") % shard_count)
                .join(shards_df, ["pivot", "shard"])
            )
            routed_df = materialize(
                map_batches(
                    first_pass_df,
                    lambda batches: _route_to_candidate_pivots(
                        batches, pivots, cells, has_shards, k
                    ),
                    _ROUTED_QUERY_SCHEMA,
                )
            )
            shard_ids = F.explode(F.sequence(F.lit(0), shard_count - 1))
            second_pass_df = (
                pack_queries(routed_df)
                .withColumn("shard", shard_ids)
                .join(shards_df, ["pivot", "shard"])
            )
            candidates_df = map_batches(
                second_pass_df,
                lambda batches: _search_candidate_shards(batches, pivots, k),
                "query_id long, vec_id long, score long",
            )
            ranked_df = with_sql_columns(
                candidates_df,
                rank=f"row_number() {over_clause(['query_id'], 'score DESC, vec_id')}",
            )
            return materialize_result(
                ranked_df.filter(f"rank <= {int(k)}").select(
                    "query_id", "rank", "vec_id", "score"
                )
            )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    )
    return aggregate(valid_df, ["vec_id"], "max(vector) AS vector")


def _pack_by_pivot(
    frame: DataFrame, id_column: str, target_rows: int, fields: str
) -> DataFrame:
    """Pack each pivot's rows into sorted arrays of about `target_rows`. Hashing by id spreads out duplicate vectors."""
    part_counts_df = F.broadcast(
        aggregate(frame, ["pivot"], f"ceil(count(*) / {target_rows}) AS parts")
    )
    bucketed_df = with_sql_columns(
        frame.join(part_counts_df, "pivot"), part=f"pmod(xxhash64({id_column}), parts)"
    )
    return aggregate(
        bucketed_df,
        ["pivot", "part"],
        f"sort_array(collect_list(struct({fields}))) AS rows",
    )


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    pivots = (
        np.unique(sample[:count], axis=0).astype(float)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(PIVOT_FIT_ITERATIONS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
            or pivots
        )
    return pivots


def _key_by_pivot(batches: Batches, pivots: np.ndarray) -> Batches:
    for batch in slice_batches(batches, "vector", BLOCK_VALUES):
        vectors = _to_matrix(batch["vector"], pivots.shape[1])
        nearest = _distances(vectors, pivots).argmin(axis=1).astype(np.int32)
        keys = [
            nearest,
            np.sqrt(_squared_norms(vectors - pivots[nearest])),
            _squared_norms(vectors),
        ]
        yield pa.record_batch(
            [*keys, *batch.columns], ["pivot", "radius", "square", *batch.column_names]
        )


def _route_to_nearest_pivot(
    batches: Batches, pivots: np.ndarray, has_shards: np.ndarray
) -> Batches:
    for batch in slice_batches(batches, "vector", BLOCK_VALUES):
        distances = _distances(_to_matrix(batch["vector"], pivots.shape[1]), pivots)
        nearest = np.where(has_shards, distances, np.inf).argmin(axis=1)
        yield _build_routed_batch(
            nearest, batch["vec_id"], np.full(len(batch), _LOWEST), batch["vector"]
        )


def _route_to_candidate_pivots(
    batches: Batches,
    pivots: np.ndarray,
    cells: AnnulusBounds,
    has_shards: np.ndarray,
    k: int,
) -> Batches:
    for pivot, block, shard in _iter_block_shard_pairs(batches):
        queries = _to_matrix(block.field("vector"), pivots.shape[1])
        floors = _search_shard(block, shard, pivots[pivot], k).scores[:, -1]
        rows, candidate_pivots = np.nonzero(
            has_shards
            & (cells.limits(_distances(queries, pivots), queries) >= floors[:, None])
        )
        for chunk in np.array_split(np.arange(len(rows)), len(rows) // len(block) + 1):
            routed = block.take(rows[chunk])
            yield _build_routed_batch(
                candidate_pivots[chunk],
                routed.field("query_id"),
                floors[rows[chunk]],
                routed.field("vector"),
            )


def _search_candidate_shards(batches: Batches, pivots: np.ndarray, k: int) -> Batches:
    for pivot, block, shard in _iter_block_shard_pairs(batches):
        top_k = _search_shard(block, shard, pivots[pivot], k)
        is_candidate = ~top_k.is_vacant & (
            top_k.scores >= block.field("floor").to_numpy()[:, None]
        )
        query_ids = block.field("query_id").take(np.nonzero(is_candidate)[0])
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": top_k.ids[is_candidate],
                "score": top_k.scores[is_candidate],
            }
        )


def _search_shard(
    block: pa.StructArray, shard: pa.StructArray, pivot: np.ndarray, k: int
) -> _TopK:
    """Return a shard's top k for each query in a block. Queries scanning the same annulus share a matrix product."""
    queries = _to_matrix(block.field("vector"), len(pivot))
    vectors = _to_matrix(shard.field("vector"), len(pivot))
    query_ids = block.field("query_id").to_numpy()
    floors = block.field("floor").to_numpy()
    radii, squared_norms, ids = (
        shard.field(name).to_numpy() for name in ("radius", "square", "vec_id")
    )
    starts = np.arange(0, len(shard), ANNULUS_ROWS)
    annuli = AnnulusBounds(
        radii[starts],
        np.maximum.reduceat(radii, starts),
        np.maximum.reduceat(squared_norms, starts),
    )
    upper_bounds = annuli.limits(_distances(queries, pivot[None]), queries)
    top_k = _TopK(
        np.full((len(block), k), _LOWEST),
        np.zeros((len(block), k), int),
        np.ones((len(block), k), bool),
    )
    for next_annuli in np.argsort(-upper_bounds, axis=1, kind="stable").T:
        is_active = upper_bounds[np.arange(len(block)), next_annuli] >= np.maximum(
            floors, top_k.scores[:, -1]
        )
        if not is_active.any():
            break
        for annulus in np.unique(next_annuli[is_active]):
            rows = np.flatnonzero(is_active & (next_annuli == annulus))
            annulus_slice = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
            top_k.offer(
                rows,
                _inner_products(queries[rows], vectors[annulus_slice]),
                ids[annulus_slice],
                query_ids[rows],
            )
    return top_k


def _iter_block_shard_pairs(
    batches: Batches,
) -> Iterator[tuple[int, pa.StructArray, pa.StructArray]]:
    for batch in batches:
        for pivot, block, shard in zip(batch["pivot"], batch["rows"], batch["members"]):
            yield pivot.as_py(), block.values, shard.values


def _build_routed_batch(
    pivots: np.ndarray, query_ids: pa.Array, floors: np.ndarray, vectors: pa.Array
) -> pa.RecordBatch:
    columns = [pivots.astype(np.int32), query_ids, floors, vectors]
    return pa.record_batch(columns, ["pivot", "query_id", "floor", "vector"])


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `width`. Components beyond the index width would only be multiplied by zero."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats if every partial sum fits in 53 bits and Python integers otherwise."""
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    products = vectors.astype(float) @ pivots.T
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None] + _squared_norms(pivots) - 2 * products, 0
        )
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)
