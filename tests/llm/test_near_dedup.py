"""Test weighted MinHash deduplication against exact pairwise weighted Jaccard similarity."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from bidslate.llm import components, jobs, near_dedup, shingle_vectors
from bidslate.llm.components import connected_components
from bidslate.llm.hashing import mix64
from bidslate.llm.near_dedup import (
    drop_original_near_duplicates,
    drop_near_duplicates,
    near_duplicate_classes,
)
from bidslate.llm.tables import temporary_tables
from bidslate.llm.weighted_minhash import draw_consistent_samples
from tests.llm.corpora import to_multiset, random_text, random_words


def find_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_dedup(texts: dict[int, str]) -> list[tuple]:
    def count_shingles(text: str) -> Counter:
        tokens = re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())
        return Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )

    counts = {text: count_shingles(text) for text in set(texts.values())}
    inverted_index = {}
    for text, shingle_counts in counts.items():
        for shingle in shingle_counts:
            inverted_index.setdefault(shingle, []).append(text)
    totals, overlaps = Counter(), Counter()
    for shingle, postings in inverted_index.items():
        idf = 1 + math.log(
            (1 + 1.05 * len(counts)) / (1 + 0.05 * len(counts) + len(postings))
        )
        for text in postings:
            totals[text] += counts[text][shingle] * idf
        for a, b in combinations(postings, 2):
            overlaps[a, b] += min(counts[a][shingle], counts[b][shingle]) * idf
    min_doc_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    similar_pairs = [
        (min_doc_ids[a], min_doc_ids[b])
        for (a, b), overlap in overlaps.items()
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap)
    ]
    roots = find_connected_components(
        texts,
        [
            *similar_pairs,
            *((doc_id, min_doc_ids[text]) for doc_id, text in texts.items()),
        ],
    )
    cluster_sizes = Counter(roots.values())
    return [
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in roots.items()
    ]


@pytest.mark.parametrize("size", [20, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    collision_rates, similarities = [], []
    for _ in range(20):
        hashes = mix64(rng.integers(2**63, size=size).astype(np.uint64))
        weights_a = rng.uniform(0.5, 12, size)
        weights_b = weights_a * rng.uniform(0.3, 1.8, size)
        collision_rates.append(
            np.mean(
                draw_consistent_samples(hashes, weights_a, 192)
                == draw_consistent_samples(hashes, weights_b, 192)
            )
        )
        similarities.append(
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert np.mean(collision_rates) == pytest.approx(np.mean(similarities), abs=0.025)


def test_clusters_edit_chains_skewed_groups_and_shared_passages_across_chunks_and_tiles(
    documents, monkeypatch
):
    monkeypatch.setattr(shingle_vectors, "CHUNK_BYTES", 30_000)
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 20_000)
    rng = Random(1)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"x{rng.random()}".replace(".", "") if i in positions else word
            for i, word in enumerate(words)
        ]

    frequent_doc = random_words(rng, 200)
    shared_passage = random_words(rng, 60)
    word_lists = []
    for _ in range(6):
        revision = random_words(rng, 150)
        word_lists += [
            revision := replace_random_words(revision, rng.randint(1, 4))
            for _ in range(15)
        ]
    word_lists += [frequent_doc] * 150 + [
        replace_random_words(frequent_doc, rng.randint(1, 3)) for _ in range(80)
    ]
    word_lists += [
        shared_passage + random_words(rng, rng.randint(1, 40)) for _ in range(40)
    ]
    rng.shuffle(word_lists)
    texts = list(map(" ".join, word_lists))
    assert to_multiset(near_duplicate_classes(documents(texts))) == to_multiset(
        brute_force_dedup(dict(enumerate(texts)))
    )


@pytest.mark.parametrize("stub_words", [0, 220])
def test_pages_sharing_a_template_are_not_compared_pairwise(
    documents, monkeypatch, stub_words
):
    """Each page has one near-duplicate. The stub contains only template words, so it is a candidate for any page."""
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 30_000)
    candidate_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, *args: candidate_counts.append(df.count())
        or original_links(df, *args),
    )
    rng = Random(4)
    template = random_text(rng, 300)
    pages = [f"{template} {random_text(rng, 17)}" for _ in range(150)]
    texts = [
        *pages,
        *(f"{page} again" for page in pages),
        " ".join(template.split()[:stub_words]),
    ]
    assert to_multiset(near_duplicate_classes(documents(texts))) == to_multiset(
        brute_force_dedup(dict(enumerate(texts)))
    )
    anchor_pass_count, non_anchor_pass_count = candidate_counts
    assert anchor_pass_count < 32 * len(texts) and non_anchor_pass_count < 2 * len(
        texts
    )


def test_drops_remaining_text_only_when_original_is_near_duplicate(frame):
    rng = Random(5)
    shared_text, other_text, removed_text = (random_text(rng, 200) for _ in range(3))
    originals = [
        (1, shared_text),
        (2, f"{shared_text}\nan edit"),
        (2, None),
        (3, f"{shared_text}\n{other_text}"),
        (4, shared_text),
    ]
    originals += [
        (None, shared_text),
        (0, removed_text),
        (5, f"{removed_text}\nleft"),
        (6, shared_text),
    ]
    expected_rows = [
        (1, shared_text),
        (3, other_text),
        (4, "not from that original"),
        (None, shared_text),
        (5, "left"),
        (6, None),
        (7, ""),
    ]
    docs_df = frame(
        "doc_id bigint, text string, lines int",
        [(*row, 9) for row in [*expected_rows, *[(2, "an edit")] * 2]],
    )
    deduplicated_df = drop_original_near_duplicates(
        docs_df, frame("doc_id bigint, text string", originals)
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, 9) for row in expected_rows
    )


def test_finds_edge_between_non_anchor_members_of_a_bucket(frame, spark):
    def make_vector_row(node: int, shingles: range) -> tuple:
        packed = (
            np.array(shingles, np.uint64).tobytes(),
            np.ones(len(shingles), np.float32).tobytes(),
        )
        return node, float(len(shingles)), 0.0, *packed, [77], 120

    schema = "node long, weight double, oddness double, shingles binary, weights binary, buckets array<long>, size int"
    vectors_df = frame(
        schema,
        map(
            make_vector_row,
            (1, 2, 3, 4),
            (range(10), range(5, 15), range(6, 16), range(50, 60)),
        ),
    )
    with temporary_tables(spark) as materialize:
        assert to_multiset(
            near_dedup._find_cluster_roots(
                vectors_df, shingle_vectors.SimilarityConfig(), materialize
            )
        ) == to_multiset([(3, 2)])


@pytest.mark.parametrize("block_links", [150, 1000])
def test_connected_components_handles_long_paths_and_large_stars(
    frame, spark, monkeypatch, block_links
):
    monkeypatch.setattr(components, "BLOCK_LINKS", block_links)
    rng = Random(2)
    nodes = rng.sample(range(10**6), 400)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], node) for node in nodes[41:]),
        (nodes[0], nodes[0]),
    ]
    with temporary_tables(spark) as materialize:
        roots = dict(
            connected_components(
                frame("node bigint, other bigint", edges), materialize
            ).collect()
        )
    assert roots == {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    long_text = random_text(Random(3), 50_000)
    rows = [
        (5, None, 3),
        (3, "", 3),
        (None, "Just three words", 7),
        (7, "just three, words!", 7),
        (None, "nobody has named this one", None),
        (8, "?!", 8),
        (9, "...", 9),
        (10, long_text, 10),
        (10, long_text, 10),
        (11, long_text + " and an ending", 10),
    ]
    docs_df = frame(
        "doc_id bigint, text string, fingerprint bigint, doc string",
        [(*row, "x") for row in rows],
    )
    cluster_sizes = Counter(root for _, _, root in rows)
    expected = to_multiset(
        (doc_id, root, cluster_sizes[root], doc_id == root) for doc_id, _, root in rows
    )
    assert to_multiset(near_duplicate_classes(docs_df)) == expected
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        {(*row, "x") for row in rows if row[0] == row[2]}
    )


def test_empty_input_returns_no_rows(documents):
    assert near_duplicate_classes(documents([])).isEmpty()


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(jobs.near_duplicates(spark, sample_dir)) == to_multiset(
        brute_force_dedup(texts)
    )
