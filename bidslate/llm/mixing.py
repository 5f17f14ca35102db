"""Weighted source mixing: each source contributes exactly its budget, sampled in a deterministic random order.

Each document is hashed to a random sort key. A source's key space is split into equal ranges, so sorting is spread
across many tasks regardless of source size. Range totals give each range's starting offset, and a running sum within
the range gives each document's token offset in its source. The budget covers some number of full epochs plus a partial
epoch that ends at a cutoff offset. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bidslate.functions.literals import literal
from bidslate.llm.groups import (
    PRECEDING_ROWS_FRAME,
    SPLITS_PER_PARTITION,
    add_running_totals,
)
from bidslate.llm.tables import Materializer, materialize_result, temporary_tables
from bidslate.llm.text import WHITESPACE, NON_WHITESPACE, WORDS_EXPR, unpack_with_text
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    join_null_safe,
    over_clause,
)
from bidslate.operators.skew import disable_broadcast, get_shuffle_partitions

_KEY_BITS = 62
_WORD_END_PATTERN = f"(?<={NON_WHITESPACE})(?={WHITESPACE})"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much to sample from each source.

    `weights` maps sources to weights, and unlisted sources get zero. A sequence is instead assigned round-robin to the
    sources in code-point order, nulls last. The total budget is `scale` times the corpus size. Each source is capped at
    `max_epochs` times its own size, and any excess budget is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers can be negative"
            )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and the word count as `size`, materialized so the texts are scanned only once."""
    return materialize_result(
        docs.selectExpr("doc_id", "source", f"size({WORDS_EXPR}) AS size")
    )


def plan_mix(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute how much of each document to sample, given its `doc_id`, `source` and `size` in any unit.

    Returns `doc_id`, `size`, `source_size`, the source's `target`, `taken` (summed across epochs) and `source`. For
    each source, `taken` sums to the rounded target and at most one document is truncated.

    Null sources and null ids are treated as ordinary values, and a null size counts as 0. Duplicate rows are separate
    documents, adjacent in the sampling order. Other columns are ignored, and empty input returns an empty result.
    """
    sized_docs = sizes.selectExpr(
        "doc_id", "source", "coalesce(CAST(size AS bigint), 0) AS size"
    )
    return _add_taken_size(sized_docs, mix).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_documents(
    docs: DataFrame, mix: MixConfig, epoch_as: str | None = None
) -> DataFrame:
    """Return the mixed corpus, with one row per document per sampled epoch and sizes measured in words.

    If a budget ends inside a document, that copy's text is truncated after the last sampled word. Documents with no
    words are dropped. Other columns are preserved regardless of name, and `epoch_as` names an output column for the
    zero-based epoch. Otherwise behaves like `plan_mix`.
    """
    sized_docs = docs.selectExpr(
        "struct(*) AS doc",
        "doc_id",
        "source",
        f"CAST(size({WORDS_EXPR}) AS bigint) AS size",
    )
    # Keep `doc` last: Spark drops generator inputs by position, and pruning `doc` would shift any columns after it.
    sampled_docs = (
        _add_taken_size(sized_docs, mix)
        .filter("taken > 0")
        .select("taken", "size", "doc")
    )
    with_epochs = with_sql_columns(
        sampled_docs, epoch="explode(sequence(0L, (taken - 1) DIV size))"
    )
    truncated_text = f"array_join(slice(split(doc.text, {literal(_WORD_END_PATTERN)}), 1, CAST(taken % size AS int)), '')"
    mixed_docs = with_sql_columns(
        with_epochs, text=f"IF((epoch + 1) * size <= taken, doc.text, {truncated_text})"
    )
    return unpack_with_text(mixed_docs, "text", {epoch_as: "epoch"} if epoch_as else {})


def _add_taken_size(sized_docs: DataFrame, mix: MixConfig) -> DataFrame:
    range_width = (
        2**_KEY_BITS // (SPLITS_PER_PARTITION * get_shuffle_partitions(sized_docs)) + 1
    )
    keyed_docs = with_sql_columns(
        sized_docs,
        key=f"shiftrightunsigned(xxhash64({literal(mix.seed)}, doc_id, size), {64 - _KEY_BITS})",
    )
    with_ranges = with_sql_columns(
        keyed_docs, cell=f"struct(source, key DIV {range_width}L AS range_id)"
    )
    with temporary_tables(sized_docs.sparkSession) as materialize:
        range_sizes = materialize(
            with_sql_columns(
                aggregate(with_ranges, ["cell"], "sum(size) AS size"),
                source="cell.source",
            )
        )
        source_sizes = materialize(
            aggregate(range_sizes, ["source"], "sum(size) AS source_size")
        )
        range_offsets = materialize_result(
            join_null_safe(
                range_sizes,
                disable_broadcast(
                    _compute_source_targets(source_sizes, mix, materialize)
                ),
                ["source"],
            ).selectExpr(
                "cell",
                "source_size",
                "target",
                "least(CAST(round(target) AS bigint), floor(cap)) AS budget",
                f"coalesce(sum(size) {over_clause(['source'], 'cell.range_id', PRECEDING_ROWS_FRAME)}, 0) AS cell_start",
            )
        )
    with_offsets = with_sql_columns(
        with_ranges.join(disable_broadcast(range_offsets), "cell"),
        start=f"cell_start + coalesce(sum(size) {over_clause(['cell'], 'key, doc_id, size', PRECEDING_ROWS_FRAME)}, 0)",
        epoch_size="greatest(source_size, 1)",
    )
    partial_epoch_size = "least(size, greatest(budget % epoch_size - start, 0))"
    return with_sql_columns(
        with_offsets, taken=f"size * (budget DIV epoch_size) + {partial_epoch_size}"
    )


def _compute_source_targets(
    source_sizes: DataFrame, mix: MixConfig, materialize: Materializer
) -> DataFrame:
    """Compute targets by water-filling: each source gets its weight times a common level, limited to its cap.

    Sources reach their caps in order of cap / weight. Capping any prefix of that order gives a lower bound on the true
    level, and the correct prefix gives it exactly, so the true level is the maximum over all prefixes.
    """
    with_caps = materialize(
        with_sql_columns(
            _add_source_weights(source_sizes, mix, materialize),
            cap=f"{literal(float(mix.max_epochs))} * source_size",
        )
    )
    total_size, total_weight = with_caps.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()
    running_total_columns = {"earlier_caps": "cap", "earlier_weights": "weight"}
    with_totals = add_running_totals(
        with_caps.filter("weight > 0"),
        ["cap / weight", "source"],
        running_total_columns,
        materialize,
    )
    remaining_budget = f"({literal(float(mix.scale * total_size))} - earlier_caps)"
    level = with_totals.selectExpr(
        f"max({remaining_budget} / greatest({literal(total_weight)} - earlier_weights, weight))"
    ).first()[0]
    return with_sql_columns(
        with_caps, target=f"least(cap, weight * {literal(level or 0.0)})"
    )


def _add_source_weights(
    source_sizes: DataFrame, mix: MixConfig, materialize: Materializer
) -> DataFrame:
    if isinstance(mix.weights, Mapping):
        cases = (
            f"WHEN source <=> {literal(source)} THEN {literal(float(weight))}"
            for source, weight in mix.weights.items()
        )
        return with_sql_columns(
            source_sizes, weight=f"CASE {' '.join(cases)} ELSE 0 END"
        )
    ranked_sources = add_running_totals(
        source_sizes, ["source IS NULL", "source"], {"turn": "1"}, materialize
    )
    weights_array = literal([float(weight) for weight in mix.weights])
    return with_sql_columns(
        ranked_sources,
        weight=f"{weights_array}[CAST(turn % {len(mix.weights)} AS int)]",
    )
