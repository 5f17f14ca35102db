"""Word shingles, their TF-IDF weights, and LSH band keys from improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bidslate.llm.hashing import HASH_BASE, TokenizedTexts, mix64

POOL_BITS = 12
SHINGLES_PER_STEP = 1024


class Shingles(NamedTuple):
    """Distinct, sorted shingle `hashes` and their `counts` per text. Text i spans `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Hash every n-gram of `shingle_size` words. A shorter text has one shingle; a text with no words has none."""
        tokens = TokenizedTexts(texts)
        lengths = np.diff(tokens.offsets)
        padded = np.insert(
            tokens.hashes(), np.repeat(tokens.offsets[1:], shingle_size), 0
        )
        ngram_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            ngram_hashes = (
                ngram_hashes * HASH_BASE + padded[shift : shift + len(ngram_hashes)]
            )
        ngram_hashes = mix64(ngram_hashes)
        starts = tokens.offsets[:-1] + shingle_size * np.arange(len(lengths))
        shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
        sorted_hashes = np.concatenate(
            [
                np.sort(ngram_hashes[start : start + count])
                for start, count in zip(starts, shingle_counts)
            ]
        )
        text_offsets = np.cumulative_sum(shingle_counts, include_initial=True)
        is_run_start = np.ones(len(sorted_hashes) + 1, bool)
        is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
        is_run_start[text_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            sorted_hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, text_offsets),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-shingle `values` for each text."""
        text_count = len(self.offsets) - 1
        return np.bincount(
            np.repeat(np.arange(text_count), np.diff(self.offsets)),
            values,
            minlength=text_count,
        )


def compute_idf(
    doc_frequencies: np.ndarray, text_count: int, smoothing: float
) -> np.ndarray:
    """Compute smoothed IDF, as if `1 + smoothing * text_count` additional texts contained every shingle."""
    pseudocount = 1 + smoothing * text_count
    return 1 + np.log((text_count + pseudocount) / (doc_frequencies + pseudocount))


def compute_band_keys(
    hashes: np.ndarray, weights: np.ndarray, band_count: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH key per band.

    Two texts share a key with probability equal to their weighted Jaccard similarity to the power `rows_per_band`.
    """
    samples = draw_consistent_samples(hashes, weights, band_count * rows_per_band)
    positional_hashes = mix64(samples + np.arange(len(samples), dtype=np.uint64))
    return (
        positional_hashes.reshape(band_count, rows_per_band).sum(axis=1).view(np.int64)
    )


def draw_consistent_samples(
    hashes: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw `count` samples, each a hash of the shingle minimizing ln a = ln c - r (t - beta + 1) and its level t."""
    r_pool, beta_pool, log_c_pool = _generate_variate_pools(count)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    r_beta_rows = (hashes % 2**POOL_BITS).astype(int)
    c_rows = (hashes >> 64 - POOL_BITS).astype(int)
    min_log_a = np.full(count, np.inf)
    samples = np.zeros(count, np.uint64)
    columns = np.arange(count)
    for start, end in pairwise(
        [*range(0, len(hashes), SHINGLES_PER_STEP), len(hashes)]
    ):
        r = r_pool.take(r_beta_rows[start:end], axis=0)
        beta = beta_pool.take(r_beta_rows[start:end], axis=0)
        levels = np.floor(log_weights[start:end] / r + beta)
        log_a = log_c_pool.take(c_rows[start:end], axis=0) - r * (levels - beta + 1)
        min_rows = log_a.argmin(axis=0)
        candidates = (
            hashes[start + min_rows]
            + levels[min_rows, columns].astype(np.int64).view(np.uint64) * HASH_BASE
        )
        samples = np.where(log_a[min_rows, columns] < min_log_a, candidates, samples)
        min_log_a = np.minimum(min_log_a, log_a[min_rows, columns])
    return samples


@cache
def _generate_variate_pools(count: int) -> tuple[np.ndarray, ...]:
    """Generate pools of r ~ Gamma(2), beta ~ Uniform and ln c with c ~ Gamma(2), identical in every process.

    Disjoint bits of a shingle's hash select its row of r and beta and its row of c, avoiding five draws per sample.
    """
    counters = np.arange(1, 5 * 2**POOL_BITS * count + 1, dtype=np.uint64)
    uniform = (((mix64(counters * HASH_BASE) >> 12) + 0.5) / 2**52).reshape(
        5, 2**POOL_BITS, count
    )
    pools = (
        -np.log(uniform[0] * uniform[1]),
        uniform[2],
        np.log(-np.log(uniform[3] * uniform[4])),
    )
    return tuple(pool.astype(np.float32) for pool in pools)
