"""Test the pivot index against brute-force k-nearest-neighbour search."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa

from bidslate.llm import jobs, jobs_sql, vector_search
from bidslate.llm.vector_search import PivotIndex, quantize
from tests.llm.corpora import assert_leading_columns_match_sql, to_multiset

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    def score(left_id: int, right_id: int) -> int:
        return max(
            min(
                sum(a * b for a, b in zip(vectors[left_id], vectors[right_id])),
                2**63 - 1,
            ),
            -(2**63),
        )

    return [
        (query_id, rank, neighbour_id, score(query_id, neighbour_id))
        for query_id in query_ids
        for rank, neighbour_id in enumerate(
            sorted(
                vectors.keys() - {query_id},
                key=lambda vec_id: (-score(query_id, vec_id), vec_id),
            )[:k],
            start=1,
        )
    ]


def test_search_matches_brute_force_with_varying_norms_and_skew_across_shards(
    frame, monkeypatch
):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", 4 * 200)
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 4 * 5)
    rng = Random(1)
    centroids = [[rng.randint(-300, 300) for _ in range(4)] for _ in range(12)]
    vectors = {
        n: [x + rng.randint(-25, 25) for x in rng.choice(centroids)]
        for n in range(2400)
    }
    vectors |= dict.fromkeys(range(0, 2400, 3), centroids[0])
    vectors_df = frame(SCHEMA, vectors.items())
    index = PivotIndex.build(vectors_df, pivot_count=8)
    assert index.shards.selectExpr(
        "max(size(rows)) < 300", "sum(size(rows))"
    ).first() == (True, 2400)
    assert to_multiset(
        index.search(vectors_df.filter("vec_id % 37 = 0"), 7)
    ) == to_multiset(brute_force_knn(vectors, range(0, 2400, 37), 7))


def test_prunes_annuli_that_cannot_contain_top_k_results(monkeypatch):
    angles = np.linspace(0, np.pi, 4000)
    vectors = (10**6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(int)
    pivot = vectors[0].astype(float)
    radii = np.linalg.norm(vectors - pivot, axis=1)
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    shard_rows = pa.StructArray.from_arrays(
        [radii, squared_norms, np.arange(4000), pa.array(vectors.tolist())],
        ["radius", "square", "vec_id", "vector"],
    )
    query_block = pa.array(
        [{"query_id": 0, "floor": -(2**63), "vector": vectors[0].tolist()}]
    )
    scored_counts = []
    original_inner_products = vector_search._inner_products
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda q, v: scored_counts.append(len(v)) or original_inner_products(q, v),
    )
    assert vector_search._search_shard(
        query_block, shard_rows, pivot, 3
    ).ids.tolist() == [[1, 2, 3]]
    assert sum(scored_counts) <= 2 * vector_search.ANNULUS_ROWS


def test_handles_edge_case_vectors(frame):
    valid_embeddings = {
        0: [0.5, -0.001],
        1: [0.0, 0.0],
        2: [],
        3: [1.0],
        4: [1e15, 1e15, 3.0],
        5: [-1e15, 2.0],
        6: [0.5, -0.001],
    }
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [float("nan"), 1.0]),
        (10, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        (*row, "clash")
        for row in [*valid_embeddings.items(), (0, valid_embeddings[0]), *invalid_rows]
    ]
    vectors_df = quantize(
        frame("vec_id bigint, embedding array<double>, vector string", rows), 256
    )
    expected = {
        vec_id: [int(np.floor(256 * x)) for x in values]
        for vec_id, values in valid_embeddings.items()
    }
    assert to_multiset(
        PivotIndex.build(vectors_df).search(vectors_df, 9)
    ) == to_multiset(brute_force_knn(expected, expected, 9))


def test_empty_index_or_queries_return_no_rows(frame):
    empty_df = frame(SCHEMA, [])
    single_row_df = frame(SCHEMA, [(1, [1, 2])])
    assert PivotIndex.build(empty_df).search(single_row_df, 5).isEmpty()
    assert PivotIndex.build(single_row_df).search(empty_df, 5).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.nearest_embeddings(spark, sample_dir),
        sample_dir,
        jobs_sql.NEAREST_EMBEDDINGS,
    )
