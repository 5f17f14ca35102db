"""Test sketch-based BM25 search against a brute-force reference that scores every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bidslate.llm import jobs, jobs_sql, lexical_search
from bidslate.llm.lexical_search import Bm25, SketchIndex
from bidslate.llm.max_sketch import MaxSketch
from bidslate.llm.tables import materialize_result
from tests.llm.corpora import assert_leading_columns_match_sql, to_multiset, random_text

QUERY_SCHEMA = "query_id bigint, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_search(
    docs: list[tuple],
    queries: list[tuple],
    k: int,
    k1_tenths: int = 20,
    b_percent: int = 50,
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    results = []
    for query_id in {query_id for query_id, _ in queries}:
        query_terms, scored_docs = {
            term
            for other_id, text in queries
            if other_id == query_id
            for term in terms(text)
        }, []
        for doc_id, counts in doc_term_counts:
            length_norm = (
                100 - b_percent + b_percent * counts.total() * num_docs // total_terms
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
                )
                * (
                    10**9
                    * counts[term]
                    // (1000 * counts[term] + k1_tenths * length_norm)
                )
                for term in query_terms & counts.keys()
            )
            scored_docs += [(-score, doc_id is None, doc_id)] * (score > 0)
        results += [
            (query_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scored_docs)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("sketch", "most_wrong"), [(MaxSketch(), 0.04), (MaxSketch(1, 1), 0.7)]
)
def test_sketch_never_underestimates_and_rarely_overestimates(sketch, most_wrong):
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**63, size=5000).astype(np.uint64)
    values = rng.integers(1, 256, (6, 5000)) * (
        rng.random((6, 5000)) < np.c_[[0.1, 0, 0.9, 0.001, 0.1, 0.02]]
    )
    vector_indices, key_indices = np.nonzero(values)
    sketches = sketch.fold(
        hashes[key_indices],
        values[vector_indices, key_indices],
        np.bincount(vector_indices),
    )
    upper_bounds = sketch.look_up(sketches, hashes).T
    assert (upper_bounds >= values).all() and 0 < (
        upper_bounds > values
    ).mean() < most_wrong


@pytest.mark.parametrize(
    ("ranking", "sketch", "k"),
    [(Bm25(), MaxSketch(), 5), (Bm25(12, 75), MaxSketch(1, 1), 70)],
)
def test_query_blocks_match_brute_force_with_duplicates_and_common_terms(
    documents, frame, monkeypatch, ranking, sketch, k
):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 200)
    rng = Random(2)
    duplicate_text = random_text(rng, 40)
    texts = [
        duplicate_text if n % 3 == 0 else f"the {random_text(rng, rng.randint(0, 400))}"
        for n in range(900)
    ]
    queries = [
        (0, duplicate_text),
        (1, "THE"),
        *((n, random_text(rng, 15)) for n in range(2, 20)),
    ]
    result_df = SketchIndex.build(documents(texts), ranking, sketch).search(
        frame(QUERY_SCHEMA, queries), k
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_search(
            list(enumerate(texts)), queries, k, ranking.k1_tenths, ranking.b_percent
        )
    )


def test_prunes_most_documents_before_rescoring(documents, frame, monkeypatch):
    rng = Random(3)
    texts = [random_text(rng, 100) for _ in range(3000)]
    index = SketchIndex.build(documents(texts))
    query_terms_df = frame(
        "query_id bigint, term string",
        {(n, term) for n in range(10) for term in terms(texts[n])[:20]},
    )
    block = lexical_search._QueryBlock.of(
        index._weigh(query_terms_df, materialize_result).toArrow()
    )
    rescored = []
    original_scores = lexical_search._Rescorer.scores
    monkeypatch.setattr(
        lexical_search._Rescorer,
        "scores",
        lambda *args: rescored.extend(args[1]) or original_scores(*args),
    )
    (top_k,) = lexical_search._search_partition(
        iter(index.rows.toArrow().to_batches()), block, index.sketch, 3
    )
    assert top_k["doc_rank"].to_pylist()[::3] == list(range(10))
    assert 30 <= len(rescored) < 0.03 * 10 * len(texts)


def test_sampled_score_thresholds_preserve_ties_without_term_broadcast(
    documents, frame, monkeypatch
):
    monkeypatch.setattr(lexical_search, "PILOT_EVERY", 2)
    monkeypatch.setattr(lexical_search, "MAX_BROADCAST_TERM_BYTES", 0)
    rng = Random(5)
    duplicate_text = random_text(rng, 30)
    texts = [
        *(
            duplicate_text if n % 3 == 0 else f"the {random_text(rng, 60)}"
            for n in range(600)
        ),
        "needle",
    ]
    queries = [
        (None, duplicate_text),
        (1, "the"),
        (2, "needle"),
        *((n, random_text(rng, 15)) for n in range(3, 12)),
    ]
    result_df = SketchIndex.build(documents(texts).repartition(16)).search(
        frame(QUERY_SCHEMA, queries), 5
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_search(list(enumerate(texts)), queries, 5)
    )


def test_partition_search_skips_documents_below_score_threshold(
    documents, frame, monkeypatch
):
    texts = ["a a a a", "a a a b", "a a b b", "a b b b", "b b b b"]
    index = SketchIndex.build(documents(texts))
    block = lexical_search._QueryBlock.of(
        index._weigh(
            frame("query_id bigint, term string", [(7, "a")]), materialize_result
        ).toArrow()
    )
    second_best_score = brute_force_search(list(enumerate(texts)), [(7, "a")], 2)[-1][
        -1
    ]
    rescored = []
    thresholded_block = block.with_floors(
        pa.table({"query_id": [7], "score": [second_best_score]})
    )
    original_scores = lexical_search._Rescorer.scores
    monkeypatch.setattr(
        lexical_search._Rescorer,
        "scores",
        lambda *args: rescored.extend(args[1]) or original_scores(*args),
    )
    (top_k,) = lexical_search._search_partition(
        iter(index.rows.toArrow().to_batches(1)), thresholded_block, index.sketch, 4
    )
    assert top_k["doc_rank"].to_pylist() == [0, 1] and len(rescored) == 2


def test_blocks_are_size_bounded_and_never_split_a_query(frame, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 10)
    term_counts = {None: 4, 1: 5, 2: 3, 3: 35, 4: 2, 5: 1, 6: 9}
    terms_df = frame(
        "query_id bigint, term int",
        [
            (query_id, term)
            for query_id, count in term_counts.items()
            for term in range(count)
        ],
    )
    blocks = [
        Counter(row.query_id for row in block.collect())
        for block in lexical_search._blocks(terms_df, materialize_result)
    ]
    assert sorted(blocks, key=Counter.total) == [
        {4: 2, 5: 1},
        {6: 9},
        {None: 4, 1: 5, 2: 3},
        {3: 35},
    ]


def test_handles_edge_case_rows_column_collisions_and_long_texts(frame):
    long_text = f"{random_text(Random(4), 150_000)} needle"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Äpfel, B2"),
        (4, "Äpfel b2"),
        (4, "Äpfel b2"),
        (-5, "äpfel_b2"),
    ]
    docs += [(6, long_text), (7, "a\x00b\xa0c 😀")]
    queries = [
        (1, None),
        (2, ""),
        (3, "unheard"),
        (None, "ÄPFEL b2 b2"),
        (4, "needle"),
        (4, "😀 a"),
        (5, long_text),
    ]
    index = SketchIndex.build(
        frame(
            "doc_id bigint, text string, terms int, score int",
            [(*row, 1, 2) for row in docs],
        )
    )
    result_df = index.search(
        frame(f"{QUERY_SCHEMA}, term int, rank int", [(*row, 1, 2) for row in queries]),
        4,
    )
    assert to_multiset(result_df) == to_multiset(brute_force_search(docs, queries, 4))


@pytest.mark.parametrize(
    ("texts", "queries"), [([], [(1, "a")]), ([None, "-"], [(1, "a")]), (["a"], [])]
)
def test_empty_index_or_queries_return_no_rows(documents, frame, texts, queries):
    assert (
        SketchIndex.build(documents(texts))
        .search(frame(QUERY_SCHEMA, queries), 3)
        .isEmpty()
    )


def test_benchmark_matches_equal_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.benchmark_matches(spark, sample_dir),
        sample_dir,
        jobs_sql.BENCHMARK_MATCHES,
    )
