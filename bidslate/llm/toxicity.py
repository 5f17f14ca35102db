"""Toxicity scoring with a positive-unlabelled (PU) classifier, trained only on confirmed toxic and unlabelled texts.

Features are binary indicators for words and word prefixes. Prefixes generalise to unseen inflections and compounds in
any language. There is no built-in word list. Spark counts the features in both samples and selects those that are
significantly more frequent in toxic texts; `pu_learning` then fits their weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidslate.functions.literals import literal
from bidslate.llm import pu_learning
from bidslate.llm.batches import (
    Batches,
    map_batches,
    ship_package,
    slice_batches,
    slice_array,
)
from bidslate.llm.hashing import TokenizedTexts
from bidslate.llm.pu_learning import SparseExamples
from bidslate.llm.tables import temporary_tables
from bidslate.llm.text import TEXT_EXPR
from bidslate.operators.relational import aggregate, with_sql_columns

STEM_PREFIX_BYTES = (4, 5, 6)
PASSAGE_WORDS = 512
COUNT_SLICE_BYTES = 8 * 2**20
TOXICITY_THRESHOLD = 0.5

# Feature selection thresholds: log-likelihood ratio against equal frequency in both samples, and estimated precision.
MIN_EVIDENCE = 3.0
MIN_PRECISION = 0.5

_LABEL_COLUMNS = ("is_positive", "is_unlabelled")
_VALID_TEXT_EXPR = f"make_valid_utf8({TEXT_EXPR})"


@dataclass(frozen=True)
class SampleLimits:
    """Maximum training sample sizes. Rows are sampled by id hash; the number of selected features is not capped."""

    positives: int = 10_000
    unlabelled: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over hashed features.

    A text gets its maximum passage score, so length neither dilutes nor inflates the result. Passages have
    `PASSAGE_WORDS` words, overlap by half and cover the whole text. Null or empty text has no features and gets the
    lowest score. Scores depend only on `text`, so duplicate rows score the same. Empty input gives an empty DataFrame.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        toxic_df: DataFrame,
        prior: float,
        limits: SampleLimits = SampleLimits(),
    ) -> ToxicityModel:
        """Train on `docs_df`, using the `doc_id`s in `toxic_df` as positives and `prior` as the overall toxic fraction.

        Rows with a null id are ignored, and the rest are deduplicated by id. If no document is confirmed toxic or
        the prior is 0, every score is 0; if the prior is 1, every score is 1.
        """
        if not 0 <= prior <= 1:
            raise ValueError("the prior is a share between 0 and 1")
        with temporary_tables(docs_df.sparkSession) as materialize:
            sample_df = materialize(_sample_training_docs(docs_df, toxic_df, limits))
            sample_sizes = tuple(
                sample_df.selectExpr(
                    "count_if(is_positive)", "count_if(is_unlabelled)"
                ).first()
            )
            if 0 in sample_sizes or prior in (0, 1):
                return cls(
                    np.zeros(0, np.int64),
                    np.zeros(0),
                    np.inf if all(sample_sizes) and prior else -np.inf,
                )
            features = _select_features(sample_df, *sample_sizes, prior)
            features_udf = F.arrow_udf(
                lambda texts: _feature_lists(texts, features), "array<int>"
            )
            examples = (
                sample_df.withColumn("present", features_udf("text"))
                .drop("text")
                .toArrow()
                .sort_by("doc_id")
            )
        positives, unlabelled = (
            _to_sparse_examples(examples["present"].filter(examples[label]))
            for label in _LABEL_COLUMNS
        )
        weights, bias = pu_learning.fit(positives, unlabelled, prior, len(features))
        return cls(features[weights > 0], weights[weights > 0], bias)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` in [0, 1] and `predicted` (1 if score >= `TOXICITY_THRESHOLD`, else 0)."""
        scored_df = docs_df.select("doc_id", self._score_column(docs_df).alias("score"))
        return with_sql_columns(
            scored_df, predicted=f"CAST(score >= {TOXICITY_THRESHOLD} AS int)"
        )

    def drop_toxic(self, docs_df: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving all columns."""
        return docs_df.where(self._score_column(docs_df) < TOXICITY_THRESHOLD)

    def _score_column(self, docs_df: DataFrame) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._worst_passages(chunk) for chunk in slice_array(texts)]
                )
            )

        ship_package(docs_df.sparkSession)
        return F.arrow_udf(score_texts, "double")(F.expr(_VALID_TEXT_EXPR))

    def _worst_passages(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(texts)
        stride = PASSAGE_WORDS // 2
        text_idx, positions, feature_idx = _find_feature_occurrences(
            words, self.features
        )
        passage_offsets = np.cumulative_sum(
            np.diff(words.offsets) // stride + 1, include_initial=True
        )
        passage_idx = np.concatenate(
            [
                passage_offsets[text_idx] + np.maximum(positions // stride - lag, 0)
                for lag in (0, 1)
            ]
        )
        examples = SparseExamples(
            passage_offsets[-1], *_distinct_pairs(passage_idx, np.tile(feature_idx, 2))
        )
        return pu_learning.sigmoid(
            np.maximum.reduceat(
                examples.margins(self.weights, self.bias), passage_offsets[:-1]
            )
        )


def _sample_training_docs(
    docs_df: DataFrame, toxic_df: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample positive and unlabelled documents for training.

    Ids are sampled first and, since their number is bounded, broadcast, so only the sampled texts are shuffled.
    """

    def sample_ids(ids_df: DataFrame, limit: int, is_positive: bool) -> DataFrame:
        return with_sql_columns(
            ids_df.orderBy(F.xxhash64("doc_id")).limit(limit),
            is_positive=literal(is_positive),
        )

    ids_df = docs_df.select("doc_id").where("doc_id IS NOT NULL").distinct()
    positive_ids_df = ids_df.join(
        toxic_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_ids_df = sample_ids(positive_ids_df, limits.positives, True).union(
        sample_ids(ids_df, limits.unlabelled, False)
    )
    texts_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_ids_df), "doc_id"
    )
    label_exprs = (
        "any(is_positive) AS is_positive",
        "any(NOT is_positive) AS is_unlabelled",
    )
    return aggregate(
        texts_df, ["doc_id"], f"min({_VALID_TEXT_EXPR}) AS text", *label_exprs
    )


def _select_features(
    sample_df: DataFrame, n_positives: int, n_unlabelled: int, prior: float
) -> np.ndarray:
    """Return the sorted hashes of the features that meet the log-likelihood ratio and precision thresholds.

    Each must occur in at least two sampled positives, so the positive sample bounds the size of the result.
    """
    partial_counts_df = map_batches(
        sample_df, _count_features, "feature bigint, p bigint, u bigint"
    )
    counts_df = aggregate(partial_counts_df, ["feature"], "sum(p) AS p", "sum(u) AS u")
    pooled_rate = f"((p + u) / {n_positives + n_unlabelled})"
    llr_expr = f"p * ln(p / {n_positives} / {pooled_rate}) + u * ln(greatest(u, 1) / {n_unlabelled} / {pooled_rate})"
    min_precision = literal(max(MIN_PRECISION, float(prior)))
    candidates_df = counts_df.where(
        f"{literal(float(prior))} * p / {n_positives} > {min_precision} * u / {n_unlabelled}"
    )
    selected_df = with_sql_columns(candidates_df, evidence=llr_expr).where(
        f"p > 1 AND evidence >= {MIN_EVIDENCE}"
    )
    return np.sort(selected_df.select("feature").toArrow()["feature"].to_numpy())


def _count_features(batches: Batches) -> Batches:
    """Yield each feature's document frequency in positive (`p`) and unlabelled (`u`) texts, per batch slice."""
    for batch in slice_batches(batches, "text", COUNT_SLICE_BYTES):
        partial_counts = []
        for chunk in slice_batches([batch], "text"):
            words = TokenizedTexts(chunk["text"])
            hashes = _feature_hashes(words)
            codes, features = pd.factorize(hashes.ravel())
            word_to_text = np.repeat(np.arange(len(chunk)), np.diff(words.offsets))
            text_idx, feature_idx = _distinct_pairs(
                np.tile(word_to_text, len(hashes)), codes
            )
            label_masks = (
                chunk[label].to_numpy(zero_copy_only=False)[text_idx]
                for label in _LABEL_COLUMNS
            )
            counts = [
                np.bincount(feature_idx[mask], minlength=len(features))
                for mask in label_masks
            ]
            partial_counts.append(
                pa.record_batch([features, *counts], ["feature", "p", "u"])
            )
        by_feature = pa.Table.from_batches(partial_counts).group_by(
            "feature", use_threads=False
        )
        totals = by_feature.aggregate([("p", "sum"), ("u", "sum")])
        yield from totals.rename_columns({"p_sum": "p", "u_sum": "u"}).select(
            ["feature", "p", "u"]
        ).to_batches()


def _feature_lists(texts: pa.Array, features: np.ndarray) -> pa.Array:
    list_arrays = []
    for chunk in slice_array(texts):
        text_idx, _, feature_idx = _find_feature_occurrences(
            TokenizedTexts(chunk), features
        )
        text_idx, feature_idx = _distinct_pairs(text_idx, feature_idx)
        offsets = np.searchsorted(text_idx, np.arange(len(chunk) + 1))
        list_arrays.append(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), feature_idx.astype(np.int32)
            )
        )
    return pa.concat_arrays(list_arrays)


def _to_sparse_examples(feature_lists: pa.ChunkedArray) -> SparseExamples:
    combined = feature_lists.combine_chunks()
    return SparseExamples(
        len(combined),
        combined.value_parent_indices().to_numpy(),
        combined.flatten().to_numpy(),
    )


def _find_feature_occurrences(
    words: TokenizedTexts, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word position within that text and feature index of every feature occurrence."""
    hashes = _feature_hashes(words)
    feature_idx = pd.Index(features).get_indexer(hashes.ravel()).reshape(hashes.shape)
    feature_type, word_idx = np.nonzero(feature_idx >= 0)
    text_idx = np.searchsorted(words.offsets, word_idx, side="right") - 1
    return (
        text_idx,
        word_idx - words.offsets[text_idx],
        feature_idx[feature_type, word_idx],
    )


def _feature_hashes(words: TokenizedTexts) -> np.ndarray:
    return np.stack(
        [words.hashes(prefix_bytes) for prefix_bytes in (None, *STEM_PREFIX_BYTES)]
    ).view(np.int64)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(first << 32 | second)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF
