"""Exact top-k BM25 search that uses hashed max-sketches to prune most documents before scoring.

A term's *impact* is the document-dependent part of its BM25 score. The index has one row per document with its terms,
their impacts, and a max-sketch of the impacts. Looking up a block of queries in the sketches gives an upper bound on
every score. Documents are then scored exactly in descending order of upper bound, until the next bound is below the
current k-th best score.

A pilot pass searches a sample of the index files first, and its k-th best score becomes the minimum score for all other
tasks. Without it, each task would rescore and return its local top k however low the scores, so that work would grow
with the corpus.

The index is not keyed by term, so neither texts nor postings are shuffled, and very common terms do not cause skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidslate.functions.literals import literal
from bidslate.llm.batches import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    map_batches,
    slice_batches,
)
from bidslate.llm.groups import salted_join, add_running_totals
from bidslate.llm.hashing import IS_WORD_BYTE, TokenizedTexts
from bidslate.llm.max_sketch import MAX_LEVEL, MaxSketch
from bidslate.llm.tables import Materializer, materialize_result, temporary_tables
from bidslate.llm.text import NULL_ID_RANK, DOC_RANK_EXPR, TERMS_EXPR, TEXT_EXPR
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    join_null_safe,
    over_clause,
    union_all,
)
from bidslate.operators.skew import disable_broadcast, get_shuffle_partitions
from bidslate.sources.files import Files

MAX_IMPACT = 10**6
QUANTIZATION_STEP = MAX_IMPACT // MAX_LEVEL + 1

# Queries are broadcast in blocks of about BLOCK_TERMS terms. A task looks up LOOKUP_CELLS (terms x documents) at once.
BLOCK_TERMS = 2**15
LOOKUP_CELLS = 2**24
SKETCH_SLICE_BYTES = 2**23
RESCORE_BATCH_SIZE = 32

# The pilot pass samples about one in this many index files.
PILOT_EVERY = 16
MAX_BROADCAST_TERM_BYTES = 2**26

_VALID_TEXT_EXPR = f"make_valid_utf8({TEXT_EXPR}) AS text"
_INDEX_SCHEMA = "doc_rank bigint, terms string, impacts binary, sketch binary"
_MANIFEST_FILE = "index.json"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b lies between 0 and 100 percent"
            )

    def norms(
        self, lengths: np.ndarray, document_count: int, total_length: int
    ) -> np.ndarray:
        """Return the length normalization 1 - b + b * length / mean length, as a percentage.

        Uses Python integers because the intermediate product can overflow 64 bits in a large corpus.
        """
        scaled = (
            lengths.astype(object)
            * (self.b_percent * document_count)
            // max(total_length, 1)
        )
        return 100 - self.b_percent + scaled.astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return tf / (tf + k1 * norm), in millionths."""
        return 1000 * MAX_IMPACT * counts // (1000 * counts + self.k1_tenths * norms)

    @staticmethod
    def weight(doc_freq_expr: str, document_count: int) -> str:
        """Return a SQL expression for a term's inverse document frequency (IDF), in thousandths."""
        return (
            f"floor(1000 * ln({2 * document_count + 2}D / (2 * {doc_freq_expr} + 1)))"
        )


@dataclass(frozen=True)
class SketchIndex:
    """A materialized index with one row for each of the `document_count` documents that have at least one term.

    Terms are runs of ASCII letters, digits and non-ASCII characters in the full text, with A-Z lowercased. Null or
    empty texts have no terms, so they are neither counted nor returned. Duplicate rows are indexed as separate
    documents, and null ids sort last among tied scores. Other columns are ignored.
    """

    rows: DataFrame
    document_count: int
    sketch: MaxSketch

    @classmethod
    def build(
        cls, docs: DataFrame, ranking: Bm25 = Bm25(), sketch: MaxSketch = MaxSketch()
    ) -> SketchIndex:
        """Build an index from the `doc_id` and `text` columns. The sketch dimensions affect only search speed."""
        texts = docs.selectExpr(f"{DOC_RANK_EXPR} AS doc_rank", _VALID_TEXT_EXPR)
        lengths = map_batches(texts.select("text"), _count_terms, "length bigint")
        doc_count, total_length = lengths.selectExpr(
            "count_if(length > 0)", "coalesce(sum(length), 0)"
        ).first()
        index_fn = partial(
            _build_index_batches,
            ranking=ranking,
            sketch=sketch,
            document_count=doc_count,
            total_length=total_length,
        )
        return cls(
            materialize_result(map_batches(texts, index_fn, _INDEX_SCHEMA)),
            doc_count,
            sketch,
        )

    def save(self, folder: str) -> None:
        """Save the index for use by other applications, failing if `folder` already contains one.

        The manifest is written last, so a partially written index cannot be opened.
        """
        self.rows.write.parquet(f"{folder}/rows", compression="zstd")
        manifest = json.dumps(
            {"document_count": self.document_count, "sketch": asdict(self.sketch)}
        )
        Files(self.rows.sparkSession, folder).write_bytes(
            f"{folder}/{_MANIFEST_FILE}", manifest.encode()
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SketchIndex:
        """Load a saved index. The source documents and build settings are not required."""
        manifest = json.loads(
            Files(spark, folder).read_bytes(f"{folder}/{_MANIFEST_FILE}")
        )
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/rows")
        return cls(
            index_df, manifest["document_count"], MaxSketch(**manifest["sketch"])
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` documents for each query as `query_id`, `rank` (1-based), `doc_id` and `score`.

        `queries` needs `query_id` and `text`; other columns are ignored. Rows with the same id, including null, are
        merged into one query, and each term counts once per query. Only positive scores are returned, with ties
        broken by `doc_id`. A query with no indexed terms returns no rows, as does an empty index or empty input.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        texts = queries.selectExpr("query_id", _VALID_TEXT_EXPR)
        with temporary_tables(queries.sparkSession) as materialize:
            terms = materialize(
                texts.selectExpr(
                    "query_id", f"explode({TERMS_EXPR}) AS term"
                ).distinct()
            )
            blocks = _blocks(materialize(self._weigh(terms, materialize)), materialize)
            return union_all(
                materialize_result(self._best(block, k, materialize))
                for block in blocks
            )

    def _weigh(self, terms: DataFrame, materialize: Materializer) -> DataFrame:
        """Add the IDF `weight` to all query terms in one pass over the index, dropping terms that are not indexed.

        If the distinct query terms are too large to broadcast, document frequencies are computed for all indexed terms.
        """
        term_counts = materialize(aggregate(terms, ["term"], "count(*) AS members"))
        postings = self.rows.selectExpr("explode(split(terms, ' ')) AS term")
        if (
            term_counts.selectExpr("coalesce(sum(octet_length(term) + 64), 0)").first()[
                0
            ]
            <= MAX_BROADCAST_TERM_BYTES
        ):
            postings = postings.join(F.broadcast(term_counts.select("term")), "term")
        weights = aggregate(
            postings,
            ["term"],
            f"{Bm25.weight('count(*)', self.document_count)} AS weight",
        )
        return salted_join(
            terms,
            materialize(weights.join(disable_broadcast(term_counts), "term")),
            "term",
            "query_id",
        )

    def _best(
        self, weighted: DataFrame, k: int, materialize: Materializer
    ) -> DataFrame:
        schema = weighted.selectExpr(
            "query_id", "0L AS doc_rank", "0L AS score"
        ).schema.toNullable()
        is_pilot = f"pmod(xxhash64(_metadata.file_name), {PILOT_EVERY}) = 0"
        sketch = self.sketch

        def search_files(file_filter: str, block: _QueryBlock) -> DataFrame:
            block_bc = weighted.sparkSession.sparkContext.broadcast(block)
            return map_batches(
                self.rows.filter(file_filter),
                lambda batches: _search_partition(batches, block_bc.value, sketch, k),
                schema,
            )

        block = _QueryBlock.of(weighted.toArrow())
        pilot_hits = materialize(_merge_top_k(search_files(is_pilot, block), k))
        remaining_hits = search_files(
            f"NOT ({is_pilot})",
            block.with_floors(pilot_hits.filter(f"rank = {k}").toArrow()),
        )
        top_k = _merge_top_k(remaining_hits.unionByName(pilot_hits.drop("rank")), k)
        return top_k.selectExpr(
            "query_id",
            "rank",
            f"nullif(doc_rank, {literal(NULL_ID_RANK)}) AS doc_id",
            "score",
        )


class _QueryBlock(NamedTuple):
    """A block of queries in CSR layout: query i spans `offsets[i]` to `offsets[i + 1]` of `weights` and `terms`.

    `terms` holds indices into `vocabulary`. `floors[i]` is a lower bound on the scores in query i's top k.
    """

    ids: pa.Array
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vocabulary: pa.Array
    hashes: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, weighted: pa.Table) -> _QueryBlock:
        weighted = weighted.sort_by("query_id")
        ids, terms = (
            weighted[name].combine_chunks().dictionary_encode("encode")
            for name in ("query_id", "term")
        )
        offsets = np.searchsorted(
            ids.indices.to_numpy(), np.arange(len(ids.dictionary) + 1)
        )
        weights = weighted["weight"].to_numpy()
        hashes = TokenizedTexts(terms.dictionary).hashes()
        min_scores = np.ones(len(ids.dictionary), np.int64)
        return cls(
            ids.dictionary,
            offsets,
            terms.indices.to_numpy(),
            weights,
            terms.dictionary,
            hashes,
            min_scores,
        )

    def with_floors(self, kth_scores: pa.Table) -> _QueryBlock:
        """Return a copy with `floors` set from `kth_scores`, which holds the k-th best `score` for some `query_id`s."""
        indices = pc.index_in(self.ids, kth_scores["query_id"].combine_chunks())
        return self._replace(
            floors=kth_scores["score"].take(indices).fill_null(1).to_numpy()
        )

    def bounds(self, sketches: pa.Array, sketch: MaxSketch) -> np.ndarray:
        """Return the queries x documents matrix of score upper bounds."""
        levels = sketch.look_up(sketches, self.hashes)
        weights = self.weights.astype(float)
        sums = [
            weights[start:end] @ levels[self.terms[start:end]]
            for start, end in pairwise(self.offsets)
        ]
        return np.array(sums).astype(np.int64) * QUANTIZATION_STEP


class _Rescorer:
    """Computes exact scores from the impacts of a query block's terms in the indexed documents at `doc_indices`."""

    def __init__(
        self, block: _QueryBlock, documents: pa.RecordBatch, doc_indices: np.ndarray
    ):
        term_lists = pc.split_pattern(documents["terms"].take(doc_indices), " ")
        term_ids = (
            pc.index_in(term_lists.flatten(), block.vocabulary).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(term_ids >= 0)
        keys = (
            doc_indices[term_lists.value_parent_indices().to_numpy()[matched]] << 32
            | term_ids[matched]
        )
        order = np.argsort(keys)
        impacts = to_byte_buffer(documents["impacts"].take(doc_indices))[0].view(
            np.int32
        )
        self._block = block
        self._keys = np.append(keys[order], NULL_ID_RANK)
        self._impacts = np.append(impacts[matched[order]], 0)

    def scores(self, query_indices: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return the exact score of each (query, document) pair."""
        block = self._block
        query_lengths = np.diff(block.offsets)[query_indices]
        starts = np.cumsum(query_lengths) - query_lengths
        term_indices = np.arange(query_lengths.sum()) + np.repeat(
            block.offsets[query_indices] - starts, query_lengths
        )
        keys = np.repeat(doc_indices, query_lengths) << 32 | block.terms[term_indices]
        positions = np.searchsorted(self._keys, keys)
        return np.add.reduceat(
            block.weights[term_indices]
            * self._impacts[positions]
            * (self._keys[positions] == keys),
            starts,
        )


def _build_index_batches(
    batches: Batches,
    ranking: Bm25,
    sketch: MaxSketch,
    document_count: int,
    total_length: int,
) -> Batches:
    for batch in slice_batches(batches, "text"):
        terms, lengths = _split_terms(batch["text"])
        token_doc_indices = np.repeat(np.arange(len(batch)), lengths)
        postings, counts = np.unique(
            token_doc_indices << 32 | terms.indices.to_numpy(), return_counts=True
        )
        doc_indices = postings >> 32
        term_ids = postings & 0xFFFFFFFF
        impacts = ranking.impacts(
            counts, ranking.norms(lengths, document_count, total_length)[doc_indices]
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        levels = -(-impacts // QUANTIZATION_STEP)
        columns = {
            "doc_rank": batch["doc_rank"],
            "terms": pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, terms.dictionary.take(term_ids)),
                " ",
            ),
            "impacts": from_byte_buffer(impacts.astype(np.int32), 4 * offsets).cast(
                pa.binary()
            ),
            "sketch": sketch.fold(
                TokenizedTexts(terms.dictionary).hashes()[term_ids],
                levels,
                np.diff(offsets),
            ),
        }
        yield pa.record_batch(columns).filter(lengths > 0)


def _count_terms(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        data, offsets = _space_terminated_bytes(batch["text"])
        starts = _term_boundaries(IS_WORD_BYTE.take(data))[0]
        yield pa.record_batch({"length": np.diff(np.searchsorted(starts, offsets))})


def _split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts the same way as `TERMS_EXPR`, returning the flattened terms and the term count of each text."""
    data, offsets = _space_terminated_bytes(pc.ascii_lower(texts))
    is_term = IS_WORD_BYTE.take(data)
    starts, ends = _term_boundaries(is_term)
    terms = from_byte_buffer(
        data[is_term], np.cumulative_sum(ends - starts, include_initial=True)
    ).cast(pa.string())
    return terms.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


def _space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_byte_buffer(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def _term_boundaries(is_term: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(is_term, prepend=False)).reshape(-1, 2).T


def _blocks(weighted: DataFrame, materialize: Materializer) -> list[DataFrame]:
    """Split a materialized table of query terms into blocks at query boundaries.

    Each block has fewer than `BLOCK_TERMS` terms, not counting its last query.
    """
    if weighted.count() <= BLOCK_TERMS:
        return [weighted]
    query_sizes = aggregate(weighted, ["query_id"], "count(*) AS size")
    query_offsets = add_running_totals(
        query_sizes, ["query_id"], {"start": "size"}, materialize
    )
    assignments = materialize(
        query_offsets.selectExpr("query_id", f"start DIV {BLOCK_TERMS} AS block")
    )
    assigned_terms = materialize(
        join_null_safe(weighted, disable_broadcast(assignments), ["query_id"]).orderBy(
            "block"
        )
    )
    return [
        assigned_terms.filter(f"block = {block_id}")
        for (block_id,) in assignments.select("block").distinct().collect()
    ]


def _search_partition(
    batches: Batches, block: _QueryBlock, sketch: MaxSketch, k: int
) -> Batches:
    """Yield each query's top k within a partition. Thresholds carry over, so later slices need little rescoring."""
    if not len(block.ids):
        return
    scores, ranks = np.zeros((2, len(block.ids), k), np.int64)
    for documents in _lookup_slices(batches, LOOKUP_CELLS // len(block.terms) + 1):
        _update_top_k(
            scores, ranks, block.bounds(documents["sketch"], sketch), block, documents
        )
    is_hit = scores >= block.floors[:, None]
    query_ids = block.ids.take(np.nonzero(is_hit)[0])
    yield pa.record_batch(
        {"query_id": query_ids, "doc_rank": ranks[is_hit], "score": scores[is_hit]}
    )


def _lookup_slices(batches: Batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "sketch", SKETCH_SLICE_BYTES):
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def _update_top_k(
    scores: np.ndarray,
    ranks: np.ndarray,
    upper_bounds: np.ndarray,
    block: _QueryBlock,
    documents: pa.RecordBatch,
) -> None:
    """Rescore candidates in descending order of upper bound, updating `scores` and `ranks` in place.

    A document whose bound equals the threshold is still rescored, since a smaller id wins the tie.
    """
    min_scores = block.floors[:, None]
    candidates = np.flatnonzero(
        (upper_bounds >= np.maximum(scores[:, -1:], min_scores)).any(axis=0)
    )
    rescorer = _Rescorer(block, documents, candidates)
    doc_ranks = documents["doc_rank"].to_numpy()
    sorted_candidates = candidates[np.argsort(-upper_bounds[:, candidates], axis=1)]
    for start in range(0, len(candidates), RESCORE_BATCH_SIZE):
        doc_indices = sorted_candidates[:, start : start + RESCORE_BATCH_SIZE]
        needs_rescore = np.take_along_axis(
            upper_bounds, doc_indices, axis=1
        ) >= np.maximum(scores[:, -1:], min_scores)
        if not needs_rescore.any():
            return
        exact_scores = np.zeros(doc_indices.shape, np.int64)
        exact_scores[needs_rescore] = rescorer.scores(
            np.nonzero(needs_rescore)[0], doc_indices[needs_rescore]
        )
        changed = np.flatnonzero(
            exact_scores.max(axis=1) >= np.maximum(scores[:, -1], block.floors)
        )
        merged = np.hstack([scores[changed], exact_scores[changed]]), np.hstack(
            [ranks[changed], doc_ranks[doc_indices[changed]]]
        )
        top_k_indices = np.lexsort((merged[1], -merged[0]))[:, : scores.shape[1]]
        scores[changed], ranks[changed] = (
            np.take_along_axis(values, top_k_indices, axis=1) for values in merged
        )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-task top-k results in two stages, salting the first so no single task gets all of a query's hits."""
    order_by = "score DESC, doc_rank"
    salted = with_sql_columns(
        hits,
        salt=f"pmod(xxhash64(doc_rank), {round(get_shuffle_partitions(hits) ** 0.5)})",
    )
    partial_top_k = with_sql_columns(
        salted, rank=f"row_number() {over_clause(['query_id', 'salt'], order_by)}"
    ).filter(f"rank <= {k}")
    top_k = with_sql_columns(
        partial_top_k, rank=f"row_number() {over_clause(['query_id'], order_by)}"
    ).filter(f"rank <= {k}")
    return top_k.drop("salt")
