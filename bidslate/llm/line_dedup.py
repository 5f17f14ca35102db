"""Exact and near-duplicate line removal using a deletion-neighborhood join.

A variant of a line has `max_edits` gaps, each replacing zero or one character. Two lines are within the edit distance
threshold if and only if they share a variant. Gap positions are part of the variant, so all lines sharing one are
within the threshold of each other. Each is therefore compared only with the earliest, avoiding pairwise comparison.

A line has twice as many variants as characters, far too many to shuffle for a whole corpus, so the join runs in two
passes. The coarse pass deletes whole blocks of a line. Lines that share a variant also share the coarse variant that
deletes the blocks containing the gaps, so the fine pass can limit gaps to those blocks with no false negatives.

Long lines can also be compared at the word level, with words replacing characters as the edit unit in both passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b
from itertools import combinations, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidslate.llm.batches import (
    Batches,
    to_byte_buffer,
    map_batches,
    to_object_array,
    slice_batches,
)
from bidslate.llm.groups import SPLITS_PER_PARTITION, salted_join
from bidslate.llm.hashing import HASH_BASE, RollingHash, mix64
from bidslate.llm.tables import Materializer, materialize_result, temporary_tables
from bidslate.llm.text import DOC_RANK_EXPR, has_word, unpack_with_text
from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    with_sql_columns_once,
    over_clause,
    union_all,
)
from bidslate.operators.skew import disable_broadcast, get_shuffle_partitions

# Each line has max_edits + EXTRA_BLOCKS blocks. Block widths are rounded so lines of similar length use the same width.
EXTRA_BLOCKS = 3
WIDTH_STEP = 4

VARIANTS_PER_BATCH = 2**17

# Characters consumed from each of the two lines by a substitution, a deletion and an insertion.
_EDIT_STEPS = ((1, 1), (1, 0), (0, 1))

_DOCUMENT_KEY = ["doc_rank", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_number"]
_LINE_KEY_STRUCT = f"struct({', '.join(_LINE_KEY)})"
_LINE_KEY_SCHEMA = "doc_rank bigint, text_hash bigint, line_number int"
_VARIANT_DTYPE = np.dtype(
    [
        ("variant", "<i8"),
        ("doc_rank", "<i8"),
        ("text_hash", "<i8"),
        ("line_number", "<i4"),
    ]
)


class _SegmentedLines(NamedTuple):
    """Lines flattened into tokens, with each line's start index and token count, and a function to hash token ranges."""

    firsts: np.ndarray
    sizes: np.ndarray
    hashes: Callable[[np.ndarray, np.ndarray], np.ndarray]


class _EditUnit(NamedTuple):
    """Edit granularity. `cut` tokenizes a buffer of space-terminated lines; `numbers` encodes one line as integers."""

    name: str
    cut: Callable[[np.ndarray, np.ndarray, RollingHash], _SegmentedLines]
    width_step: int
    numbers: Callable[[str], np.ndarray]
    min_size: int = 0


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    drop_emptied: bool = False,
    count_as: str | None = None,
    long_line_words: int | None = None,
) -> DataFrame:
    """Remove lines that are within `max_edits` character edits of any earlier line in the corpus.

    Lines are split on \\n and ordered by `doc_id`, then by position. The earlier line may itself be removed. All
    input columns are preserved regardless of name, except that `text` and `n_chars` are updated. `count_as` names an
    output column for the number of lines removed, and `drop_emptied` drops documents that lose all their lines. For
    `max_edits` of 2 or more, the cost of a near duplicate grows as its length to the power of `max_edits`.

    A line with at least `long_line_words` words is also removed if it is within `max_edits` word edits of an earlier
    line. Words are separated by runs of whitespace. With `max_edits=0`, only exact duplicates are removed.

    Blank lines are always kept as formatting, and null and empty texts are returned unchanged. Rows with a null id
    sort last. Rows with the same id are ordered by text hash; if that also matches, they are treated as one document
    and get the same result. Empty input returns an empty result.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    units = [_EditUnit("letter", _segment_chars, WIDTH_STEP, _code_points)]
    if long_line_words is not None:
        units.append(
            _EditUnit(
                "word", _segment_words, 1, _word_hashes, long_line_words - max_edits
            )
        )
    keyed_docs = docs.selectExpr(
        "struct(*) AS doc",
        f"{DOC_RANK_EXPR} AS doc_rank",
        "xxhash64(text) AS text_hash",
    )
    texts = keyed_docs.selectExpr(*_DOCUMENT_KEY, "doc.text AS text")
    with temporary_tables(docs.sparkSession) as materialize:
        lines = materialize(_fingerprint_lines(texts, units, max_edits))
        duplicates = _find_exact_duplicates(lines, materialize)
        if max_edits:
            candidate_lines = materialize(
                _find_candidate_lines(texts, lines, units, materialize)
            )
            duplicates = duplicates.union(
                _find_near_duplicates(
                    candidate_lines, units, max_edits, long_line_words
                )
            )
        removals = materialize_result(
            aggregate(duplicates, _DOCUMENT_KEY, "collect_set(line_number) AS removed")
        )
    with_removals = keyed_docs.join(disable_broadcast(removals), _DOCUMENT_KEY, "left")
    with_lines = with_sql_columns(
        with_removals, lines="IF(removed IS NULL, NULL, split(doc.text, '\\n'))"
    )
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    # With a plain projection, predicate pushdown would inline this expression and re-split the text for every line.
    deduplicated = with_sql_columns_once(
        with_lines,
        text=f"IF(removed IS NULL, doc.text, array_join({remaining_lines}, '\\n'))",
    )
    if drop_emptied:
        deduplicated = deduplicated.filter(f"removed IS NULL OR {has_word('text')}")
    extra_columns = (
        {count_as: "CAST(coalesce(array_size(removed), 0) AS bigint)"}
        if count_as
        else {}
    )
    return unpack_with_text(deduplicated, "text", extra_columns)


def _fingerprint_lines(
    texts: DataFrame, units: Sequence[_EditUnit], max_edits: int
) -> DataFrame:
    """Return each non-blank line's key, 128-bit fingerprint and coarse variants per edit unit, without its text."""
    lines = texts.selectExpr(
        *_DOCUMENT_KEY, "posexplode(split(text, '\\n')) AS (line_number, line)"
    )
    fingerprinted = with_sql_columns(
        lines.filter(has_word("line")),
        fingerprint="unhex(md5(line))",
        line="make_valid_utf8(line)",
    )
    if not max_edits:
        return fingerprinted.drop("line")
    coarse_fields = ", ".join(
        f"{unit.name}_coarse array<struct<variant bigint, blocks int>>"
        for unit in units
    )
    schema = f"{_LINE_KEY_SCHEMA}, fingerprint binary, {coarse_fields}"
    return map_batches(
        fingerprinted,
        lambda batches: _emit_coarse_variants(batches, units, max_edits),
        schema,
    )


def _emit_coarse_variants(
    batches: Batches, units: Sequence[_EditUnit], max_edits: int
) -> Batches:
    for batch in slice_batches(batches, "line"):
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(batch["line"].cast(pa.string()), "", " ")
        )
        rolling_hash = RollingHash(data)
        output_batch = batch.drop_columns("line")
        for unit in units:
            variants = _coarse_variants(
                unit.cut(data, offsets, rolling_hash), unit, max_edits
            )
            output_batch = output_batch.append_column(f"{unit.name}_coarse", variants)
        yield output_batch


def _segment_chars(
    data: np.ndarray, offsets: np.ndarray, runs: RollingHash
) -> _SegmentedLines:
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    line_starts = np.searchsorted(char_starts, offsets)
    return _SegmentedLines(
        line_starts,
        np.diff(line_starts) - 1,
        lambda start, end: runs.hashes(char_starts[start], char_starts[end]),
    )


def _segment_words(
    data: np.ndarray, offsets: np.ndarray, runs: RollingHash
) -> _SegmentedLines:
    is_whitespace = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
    )
    line_starts = np.searchsorted(word_starts, offsets)
    return _SegmentedLines(
        line_starts,
        np.diff(line_starts),
        RollingHash(mix64(runs.hashes(word_starts, word_ends))).hashes,
    )


def _block_width(
    sizes: np.ndarray | int, unit: _EditUnit, max_edits: int
) -> np.ndarray:
    return (
        np.maximum(sizes, 0)
        // ((max_edits + EXTRA_BLOCKS) * unit.width_step)
        * unit.width_step
    )


def _coarse_variants(
    segmented: _SegmentedLines, unit: _EditUnit, max_edits: int
) -> pa.ListArray:
    """For each line and combination of deleted blocks, return a hash of the remainder and a bitmask of those blocks.

    Each line is split using its own block width and that of any line up to `max_edits` shorter. The prefix before the
    deleted blocks is anchored to the start of the line and the suffix to the end, so edits do not shift them. Segments
    between two deleted blocks are hashed at every shift the edits could cause.
    """
    widths = _block_width(
        segmented.sizes[:, None] - np.arange(max_edits + 1), unit, max_edits
    )
    is_used = (np.diff(widths, prepend=-1) != 0) & (
        segmented.sizes[:, None] >= unit.min_size
    )
    line_indices = np.nonzero(is_used)[0]
    width = widths[is_used]
    start = segmented.firsts[line_indices]
    size = segmented.sizes[line_indices]
    num_blocks = max_edits + EXTRA_BLOCKS
    variants = []
    masks = []
    for deleted in combinations(range(num_blocks), max_edits):
        prefix = (0, deleted[0] * width)
        suffix = (size - (num_blocks - 1 - deleted[-1]) * width, size)
        for shifts in product(range(1 - max_edits, max_edits), repeat=max_edits - 1):
            inner_segments = [
                ((a + 1) * width + shift, b * width + shift)
                for (a, b), shift in zip(pairwise(deleted), shifts)
            ]
            masks.append(sum(1 << block for block in deleted))
            variant = mix64(width.astype(np.uint64) * HASH_BASE + masks[-1])
            for segment in (prefix, *inner_segments, suffix):
                variant = mix64(
                    variant
                    + segmented.hashes(
                        *(start + np.clip(bound, 0, size) for bound in segment)
                    )
                )
            variants.append(variant)
    fields = np.column_stack(variants).ravel().view(np.int64), np.tile(
        np.int32(masks), len(line_indices)
    )
    offsets = np.searchsorted(line_indices, np.arange(len(segmented.sizes) + 1)).astype(
        np.int32
    ) * len(masks)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["variant", "blocks"])
    )


def _find_exact_duplicates(lines: DataFrame, materialize: Materializer) -> DataFrame:
    fingerprint_counts = aggregate(
        lines,
        ["fingerprint"],
        f"min({_LINE_KEY_STRUCT}) AS earliest",
        "count(*) AS members",
    )
    duplicate_groups = materialize(fingerprint_counts.filter("members > 1"))
    occurrences = salted_join(
        lines.select(*_LINE_KEY, "fingerprint"),
        duplicate_groups,
        "fingerprint",
        _LINE_KEY_STRUCT,
    )
    return occurrences.filter(f"{_LINE_KEY_STRUCT} > earliest").select(*_LINE_KEY)


def _find_candidate_lines(
    texts: DataFrame,
    lines: DataFrame,
    units: Sequence[_EditUnit],
    materialize: Materializer,
) -> DataFrame:
    """Return the first occurrence of each line sharing a coarse variant with a different line, with text and block masks."""
    mask_columns = [f"{unit.name}_blocks" for unit in units]
    candidate_keys = union_all(
        materialize(_find_shared_blocks(lines, unit, materialize)) for unit in units
    )
    keys_by_doc = aggregate(
        candidate_keys,
        _DOCUMENT_KEY,
        f"collect_list(struct(line_number, {', '.join(mask_columns)})) AS wanted",
    )
    with_lines = with_sql_columns(
        texts.join(disable_broadcast(keys_by_doc), _DOCUMENT_KEY),
        lines="split(text, '\\n')",
    )
    exploded = with_lines.selectExpr(*_DOCUMENT_KEY, "lines", "inline(wanted)")
    candidate_lines = exploded.selectExpr(
        *_LINE_KEY, *mask_columns, "make_valid_utf8(lines[line_number]) AS line"
    )
    return aggregate(
        candidate_lines,
        _LINE_KEY,
        "first(line) AS line",
        *(f"bit_or({column}) AS {column}" for column in mask_columns),
    )


def _find_shared_blocks(
    lines: DataFrame, unit: _EditUnit, materialize: Materializer
) -> DataFrame:
    hashed_lines = with_sql_columns(lines, line_hash="xxhash64(fingerprint)")
    coarse_variants = hashed_lines.selectExpr(
        *_LINE_KEY, "fingerprint", "line_hash", f"inline({unit.name}_coarse)"
    )
    variant_counts = aggregate(
        coarse_variants,
        ["variant"],
        "count(*) AS members",
        "min(line_hash) < max(line_hash) AS is_shared",
    )
    shared_variants = materialize(
        variant_counts.filter("is_shared").select("variant", "members")
    )
    matched_lines = salted_join(
        coarse_variants, shared_variants, "variant", _LINE_KEY_STRUCT
    )
    earliest = aggregate(
        matched_lines,
        ["fingerprint"],
        f"min({_LINE_KEY_STRUCT}) AS place",
        "bit_or(blocks) AS blocks",
    )
    return earliest.selectExpr("place.*", f"blocks AS {unit.name}_blocks")


def _find_candidate_pairs(
    candidate_lines: DataFrame, unit: _EditUnit, max_edits: int
) -> DataFrame:
    """For each variant a line shares with earlier lines, pair its key (`place`) with one of theirs (`earliest`).

    Lines that share a variant differ only at its gaps, so for characters the alphabet bounds the group size. Hash
    buckets are therefore balanced, and each is shuffled as a few packed arrays, far cheaper than one row per variant.
    For words the group size is unbounded, so groups are salted to avoid skew: each line is paired with the earliest
    line with the same salt, and only the earliest line per salt is compared in a single task.
    """
    unit_candidates = candidate_lines.selectExpr(
        *_LINE_KEY, "line", f"{unit.name}_blocks AS blocks"
    ).filter("blocks IS NOT NULL")
    num_buckets = SPLITS_PER_PARTITION * get_shuffle_partitions(candidate_lines)

    def generate_variants(batches: Batches) -> Batches:
        return _emit_variants(batches, unit, max_edits)

    if unit.name == "letter":
        bucketed = map_batches(
            unit_candidates,
            lambda batches: _bucket_variants(generate_variants(batches), num_buckets),
            "bucket int, variants binary",
        )
        schema = (
            f"place struct<{_LINE_KEY_SCHEMA}>, earliest struct<{_LINE_KEY_SCHEMA}>"
        )
        return bucketed.groupBy("bucket").applyInArrow(_pair_with_earliest, schema)
    variants = map_batches(
        unit_candidates, generate_variants, f"variant bigint, {_LINE_KEY_SCHEMA}"
    )
    order_and_frame = ", ".join(_LINE_KEY), "ROWS UNBOUNDED PRECEDING"
    salt = f"pmod(xxhash64({_LINE_KEY_STRUCT}), {num_buckets})"
    salted_pairs = with_sql_columns(
        variants,
        earliest=f"first({_LINE_KEY_STRUCT}) {over_clause(['variant', salt], *order_and_frame)}",
    )
    merge_salt = f"IF({_LINE_KEY_STRUCT} = earliest, -1, {salt})"
    pairs = with_sql_columns(
        salted_pairs,
        earliest=f"first(earliest) {over_clause(['variant', merge_salt], *order_and_frame)}",
    )
    return pairs.selectExpr(f"{_LINE_KEY_STRUCT} AS place", "earliest").filter(
        "place > earliest"
    )


def _bucket_variants(batches: Batches, num_buckets: int) -> Batches:
    """Hash-partition each batch's variants, yielding one row of packed `_VARIANT_DTYPE` records per non-empty bucket."""
    for batch in batches:
        records = np.empty(len(batch), _VARIANT_DTYPE)
        for name in _VARIANT_DTYPE.names:
            records[name] = batch[name].to_numpy()
        buckets = (records["variant"] % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        payloads = [
            chunk.tobytes() for chunk in np.split(records.take(order), starts)[1:]
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int32),
                "variants": pa.array(payloads, pa.binary()),
            }
        )


def _pair_with_earliest(bucket: pa.Table) -> pa.Table:
    """Pair each line key (`place`) in a bucket with the `earliest` key sharing its variant, excluding self-pairs."""
    records = np.frombuffer(b"".join(bucket["variants"].to_pylist()), _VARIANT_DTYPE)
    order = np.argsort(records["variant"])
    duplicate_indices = np.flatnonzero(np.diff(records["variant"][order]) == 0)
    shared = records.take(order[np.union1d(duplicate_indices, duplicate_indices + 1)])
    shared = shared.take(
        np.lexsort([shared[name] for name in reversed(_VARIANT_DTYPE.names)])
    )
    earliest = shared.take(np.searchsorted(shared["variant"], shared["variant"]))
    is_later = shared != earliest

    def to_line_keys(rows: np.ndarray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [rows[name][is_later] for name in _LINE_KEY], _LINE_KEY
        )

    return pa.table({"place": to_line_keys(shared), "earliest": to_line_keys(earliest)})


def _find_near_duplicates(
    candidate_lines: DataFrame,
    units: Sequence[_EditUnit],
    max_edits: int,
    long_line_words: int | None,
) -> DataFrame:
    pairs = union_all(
        _find_candidate_pairs(candidate_lines, unit, max_edits) for unit in units
    )
    later_lines = disable_broadcast(
        candidate_lines.selectExpr(f"{_LINE_KEY_STRUCT} AS place", "line")
    )
    earlier_lines = disable_broadcast(
        candidate_lines.selectExpr(
            f"{_LINE_KEY_STRUCT} AS earliest", "line AS earlier_line"
        )
    )
    pairs_with_text = (
        pairs.distinct().join(later_lines, "place").join(earlier_lines, "earliest")
    )
    candidates = pairs_with_text.select("place.*", "line", "earlier_line")
    return map_batches(
        candidates,
        lambda batches: _verify_candidates(batches, max_edits, long_line_words),
        _LINE_KEY_SCHEMA,
    )


def _verify_candidates(
    batches: Batches, max_edits: int, long_line_words: int | None
) -> Batches:
    def is_near_duplicate(line: str, earlier_line: str) -> bool:
        if _is_within_edit_distance(
            _code_points(line), _code_points(earlier_line), max_edits
        ):
            return True
        is_long = (
            long_line_words is not None
            and len(words := _split_words(line)) >= long_line_words
        )
        return is_long and _is_within_edit_distance(
            words, _split_words(earlier_line), max_edits
        )

    for batch in batches:
        duplicate_mask = map(
            is_near_duplicate,
            to_object_array(batch["line"]),
            to_object_array(batch["earlier_line"]),
        )
        yield batch.select(_LINE_KEY).filter(pa.array(duplicate_mask, pa.bool_()))


def _is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check edit distance by trying each edit at the first mismatch. Linear in length, unlike Spark's `levenshtein`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatches = np.flatnonzero(left[: len(right)] != right[: len(left)])
    if not len(mismatches):
        return True
    index = mismatches[0]
    return any(
        _is_within_edit_distance(
            left[index + left_step :], right[index + right_step :], max_edits - 1
        )
        for left_step, right_step in _EDIT_STEPS
    )


def _code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), "<u4")


def _split_words(line: str) -> np.ndarray:
    """Split the line's UTF-8 bytes on ASCII whitespace only, consistent with `_segment_words`."""
    return np.array(line.encode().split(), object)


def _word_hashes(line: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(blake2b(word, digest_size=8).digest() for word in _split_words(line)),
        "<u8",
    )


def _emit_variants(batches: Batches, unit: _EditUnit, max_edits: int) -> Batches:
    def build_output_batch(
        batch: pa.RecordBatch, buffer: list[tuple[int, np.ndarray]]
    ) -> pa.RecordBatch:
        row_indices, hashes = zip(*buffer)
        line_keys = batch.select(_LINE_KEY).take(
            np.repeat(row_indices, list(map(len, hashes)))
        )
        return line_keys.add_column(
            0, "variant", pa.array(np.concatenate(hashes).view(np.int64))
        )

    for batch in batches:
        buffer, num_variants = [], 0
        columns = map(to_object_array, batch.select(["line", "blocks"]))
        for row_index, (line, block_mask) in enumerate(zip(*columns)):
            tokens = unit.numbers(line).astype(np.uint64)
            for hashes in _variant_hashes(
                tokens,
                _gap_positions(len(tokens), block_mask, unit, max_edits),
                max_edits,
            ):
                buffer.append((row_index, hashes))
                if (num_variants := num_variants + len(hashes)) >= VARIANTS_PER_BATCH:
                    yield build_output_batch(batch, buffer)
                    buffer, num_variants = [], 0
        if buffer:
            yield build_output_batch(batch, buffer)


def _gap_positions(
    size: int, block_mask: int, unit: _EditUnit, max_edits: int
) -> np.ndarray:
    """Return the positions in the blocks set in `block_mask`, padded to allow for shifts caused by other edits."""
    num_blocks = max_edits + EXTRA_BLOCKS
    is_gap_allowed = np.zeros(size + 1, bool)
    width = _block_width(size - max_edits, unit, max_edits)
    for block in range(num_blocks):
        if block_mask >> block & 1:
            is_gap_allowed[
                max(block * width - max_edits + 1, 0) : size
                - (num_blocks - 1 - block) * width
                + max_edits
            ] = True
    return np.flatnonzero(is_gap_allowed)


def _variant_hashes(
    tokens: np.ndarray, positions: np.ndarray, num_gaps: int, seed: int = 0
) -> Iterator[np.ndarray]:
    """Hash every placement of `num_gaps` gaps at `positions`. Prefix and suffix sums make each hash a single addition."""
    position_salts = np.arange(1, len(tokens) + 1, dtype=np.uint64) * HASH_BASE
    prefix_sums = (
        np.cumulative_sum(mix64(tokens + position_salts), include_initial=True) + seed
    )
    deletable = positions[positions < len(tokens)]
    starts = np.concatenate([positions, deletable])
    ends = np.concatenate([positions, deletable + 1])
    if num_gaps == 1:
        suffix_sums = np.cumulative_sum(
            mix64(tokens[::-1] - position_salts), include_initial=True
        )[::-1]
        yield prefix_sums[starts] + suffix_sums[ends]
        return
    for prefix_hash, end in zip(mix64(prefix_sums[starts] + HASH_BASE), ends):
        yield from _variant_hashes(
            tokens[end:], positions[positions >= end] - end, num_gaps - 1, prefix_hash
        )
