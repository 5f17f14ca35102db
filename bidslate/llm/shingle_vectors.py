"""TF-IDF vectors and LSH band keys for the texts of a corpus, with exact document frequencies.

One row per shingle would be the largest shuffle by far. Instead, texts are processed in chunks, and each chunk's
shingle counts are pre-aggregated and shuffled as packed arrays, one per hash bucket. Each bucket sums the counts and
returns totals to a chunk only for the small fraction of shingles that occur in more than one text.

The number of buckets grows with the corpus, so at scale a chunk would have barely one shingle per bucket. Counts
then go through intermediate aggregation groups (*relays*), each of which merges one wide hash range from many chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from bidslate.llm.batches import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    map_batches,
    slice_batches,
)
from bidslate.llm.tables import Materializer
from bidslate.llm.weighted_minhash import Shingles, compute_band_keys, compute_idf
from bidslate.operators.relational import with_sql_columns

CHUNK_BYTES = 4 * 2**20
CHUNKS_PER_BUCKET = 2

# Maximum number of arrays that a chunk or relay splits its shingles into. At this limit, one level of relays is
# needed above 32 GB of text, and a second level above 128 TB.
MAX_FAN_OUT = 4096

# Weights are stored as 32-bit floats, so a similarity that is exactly at the threshold may come out this much lower.
ROUNDING_TOLERANCE = 1e-6

_COUNTS_SCHEMA = "chunk bigint, bucket bigint, shingles binary, counts binary"
_VECTOR_SCHEMA = "node bigint, weight double, oddness double, shingles binary, weights binary, buckets array<bigint>"
_VECTOR_ARROW_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "weight": pa.float64(),
        "oddness": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    A pair exactly at the default threshold shares a band with probability 1 - (1 - 0.8^6)^32, or 0.99994.

    `smoothing` limits IDF down-weighting to boilerplate, which occurs in a significant fraction of all texts. Without
    it, the more often a text is duplicated the less its shingles weigh relative to each copy's edits, and the largest
    clusters would fragment.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    smoothing: float = 0.05

    def __post_init__(self) -> None:
        if (
            not ROUNDING_TOLERANCE < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold lies above 0 and up to 1, and all sizes are at least 1"
            )

    @property
    def max_oddness(self) -> float:
        """Upper bound on a near-duplicate pair's summed `oddness`, since similarity is at most 1 / (1 + that sum)."""
        return 1 / (self.threshold - ROUNDING_TOLERANCE) - 1


def build_shingle_vectors(
    texts: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Build TF-IDF shingle vectors and LSH band keys from a materialized table of distinct texts.

    `texts` must have `text`, `text_bytes` and a `node` id that is sequential within each file.

    For each `node`, returns the total `weight`, the `shingles` shared with another text and their `weights` (both
    packed rarest first), the band keys as `buckets`, and `oddness`: the ratio of unique to shared shingle weight.
    Texts whose ratio is too high to reach the threshold with any other text are dropped.
    """
    text_count, total_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(text_bytes + 64), 1)"
    ).first()
    chunked = texts.selectExpr(
        f"node DIV {text_count * CHUNK_BYTES // total_bytes + 1} AS chunk",
        "node",
        "text",
    )
    num_buckets = total_bytes // (CHUNKS_PER_BUCKET * CHUNK_BYTES) + 1
    num_ranges = min(num_buckets, MAX_FAN_OUT)
    partial_counts = map_batches(
        chunked,
        lambda batches: _count_shingles_per_chunk(batches, similarity, num_ranges),
        _COUNTS_SCHEMA,
    )
    shared_counts = _count_shared_shingles(
        partial_counts, num_ranges, num_buckets, materialize
    )
    cogrouped = chunked.groupBy("chunk").cogroup(shared_counts.groupBy("chunk"))
    vectors = cogrouped.applyInArrow(
        lambda chunk_texts, answers: _vectorize_chunk(
            chunk_texts, answers, similarity, text_count
        ),
        _VECTOR_SCHEMA,
    )
    return materialize(
        with_sql_columns(vectors, size="octet_length(shingles) + octet_length(weights)")
    )


def _count_shared_shingles(
    partial: DataFrame, num_ranges: int, buckets: int, materialize: Materializer
) -> DataFrame:
    """Return each chunk's shared shingles and their document frequencies, from its counts in `num_ranges` hash ranges.

    If the ranges are too wide for one task, the counts are merged into relays, which act as the chunks of a recursive
    call. The resulting totals are then propagated back to the original chunks.
    """
    if num_ranges >= buckets:
        return materialize(
            partial.groupBy("bucket").applyInArrow(
                _compute_chunk_totals, _COUNTS_SCHEMA
            )
        )
    buckets_per_range = -(-buckets // num_ranges)
    num_subranges = num_ranges * min(buckets_per_range, MAX_FAN_OUT)
    relays = materialize(
        with_sql_columns(
            partial,
            relay=f"bucket * {buckets_per_range} + pmod(xxhash64(chunk), {buckets_per_range})",
        )
    ).groupBy("relay")
    merged = relays.applyInArrow(
        lambda table: _merge_partial_counts(table, num_subranges), _COUNTS_SCHEMA
    )
    relay_totals = _count_shared_shingles(merged, num_subranges, buckets, materialize)
    return materialize(
        relays.cogroup(relay_totals.groupBy("chunk")).applyInArrow(
            _propagate_totals, _COUNTS_SCHEMA
        )
    )


def _count_shingles_per_chunk(
    batches: Batches, similarity: SimilarityConfig, buckets: int
) -> Batches:
    for batch in batches:
        chunk_ids = batch["chunk"].to_numpy()
        for chunk in np.unique(chunk_ids):
            sub_batches = slice_batches([batch.filter(chunk_ids == chunk)], "text")
            hashes = np.concatenate(
                [
                    Shingles.of(sub_batch["text"], similarity.shingle_words).hashes
                    for sub_batch in sub_batches
                ]
            )
            yield _pack_by_bucket(
                chunk, *np.unique(hashes, return_counts=True), buckets
            )


def _merge_partial_counts(partial: pa.Table, buckets: int) -> pa.Table:
    shingles, counts, _ = _unpack_counts(partial)
    distinct_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    return pa.table(
        _pack_by_bucket(
            partial["relay"][0].as_py(),
            distinct_shingles,
            np.bincount(shingle_ids, counts),
            buckets,
        )
    )


def _pack_by_bucket(
    chunk: int, shingles: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket_ids = ((shingles >> 1) // (2**63 // buckets + 1)).astype(np.int64)
    return _pack_counts(np.full(len(shingles), chunk), bucket_ids, shingles, counts)


def _compute_chunk_totals(partial: pa.Table) -> pa.Table:
    shingles, counts, sizes = _unpack_counts(partial)
    shingle_ids, _ = pd.factorize(shingles)
    return _pack_shared_totals(
        partial, shingles, sizes, np.bincount(shingle_ids, counts)[shingle_ids]
    )


def _propagate_totals(partial: pa.Table, answers: pa.Table) -> pa.Table:
    shingles, _, sizes = _unpack_counts(partial)
    return _pack_shared_totals(
        partial, shingles, sizes, _document_frequency_lookup(answers)(shingles)
    )


def _pack_shared_totals(
    partial: pa.Table, shingles: np.ndarray, sizes: np.ndarray, totals: np.ndarray
) -> pa.Table:
    shared_indices = np.flatnonzero(totals > 1)
    chunk_ids, bucket_ids = (
        np.repeat(partial[name].to_numpy(), sizes)[shared_indices]
        for name in ("chunk", "bucket")
    )
    return pa.table(
        _pack_counts(
            chunk_ids, bucket_ids, shingles[shared_indices], totals[shared_indices]
        )
    )


def _document_frequency_lookup(answers: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps shingles to document frequencies, defaulting to 1 for those not in `answers`."""
    shared_shingles, counts, _ = _unpack_counts(answers)
    distinct_shingles, first_indices = np.unique(shared_shingles, return_index=True)
    shingle_index = pd.Index(distinct_shingles)
    frequencies = np.append(counts[first_indices].astype(float), 1)
    return lambda shingles: frequencies[shingle_index.get_indexer(shingles)]


def _vectorize_chunk(
    texts: pa.Table, answers: pa.Table, similarity: SimilarityConfig, text_count: int
) -> pa.Table:
    lookup_frequencies = _document_frequency_lookup(answers)
    vectors = []
    for batch in slice_batches(texts.to_batches(), "text"):
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        frequencies = lookup_frequencies(shingles.hashes)
        weights = (
            shingles.counts * compute_idf(frequencies, text_count, similarity.smoothing)
        ).astype(np.float32)
        total_weights = shingles.sums(weights)
        shared_weights = shingles.sums(weights * (frequencies > 1))
        for row in np.flatnonzero(
            (shared_weights > 0)
            & (
                total_weights - shared_weights
                <= similarity.max_oddness * shared_weights
            )
        ):
            span = slice(shingles.offsets[row], shingles.offsets[row + 1])
            hashes = shingles.hashes[span]
            frequency_order = np.argsort(frequencies[span], kind="stable")
            shared_indices = frequency_order[frequencies[span][frequency_order] > 1]
            vectors.append(
                {
                    "node": batch["node"][row].as_py(),
                    "weight": total_weights[row],
                    "oddness": total_weights[row] / shared_weights[row] - 1,
                    "shingles": hashes[shared_indices].tobytes(),
                    "weights": weights[span][shared_indices].tobytes(),
                    "buckets": compute_band_keys(
                        hashes, weights[span], similarity.bands, similarity.rows
                    ),
                }
            )
    return pa.Table.from_pylist(vectors, _VECTOR_ARROW_SCHEMA)


def _pack_counts(
    chunks: np.ndarray, buckets: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of consecutive entries with the same chunk and bucket into one row."""
    run_starts = np.flatnonzero(
        np.diff(chunks, prepend=-1) | np.diff(buckets, prepend=-1)
    )
    offsets = np.append(run_starts, len(shingles))
    arrays = {
        "shingles": shingles,
        "counts": np.minimum(counts, 2**32 - 1).astype(np.uint32),
    }
    blobs = {
        name: from_byte_buffer(array, offsets * array.itemsize).cast(pa.binary())
        for name, array in arrays.items()
    }
    return pa.record_batch(
        {"chunk": chunks[run_starts], "bucket": buckets[run_starts], **blobs}
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated shingles and counts of all rows, and the number of entries in each row."""
    shingles, offsets = to_byte_buffer(table["shingles"].combine_chunks())
    counts, _ = to_byte_buffer(table["counts"].combine_chunks())
    return shingles.view(np.uint64), counts.view(np.uint32), np.diff(offsets) // 8
