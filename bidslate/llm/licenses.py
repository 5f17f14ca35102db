"""License text detection using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to the template n-grams. Every hit votes for its diagonal: the
document position minus the template position. An exact copy of a template puts all its votes on one diagonal, while
inserted or deleted words shift later hits to a nearby one, so nearby diagonals are merged into bands. Each band with
enough votes is then aligned with the template to find spans within its maximum word edit distance.

A span with a hit on a diagonal lies within `max_edits` words of the template's position on that diagonal. Each
diagonal carries that window of words as its context, so texts are scanned once and never shuffled in full.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.functions.literals import literal
from bidslate.llm.license_templates import TEMPLATES, LicenseTemplate
from bidslate.llm.text import TEXT_EXPR
from bidslate.operators.relational import aggregate, with_sql_columns, over_clause

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_TEMPLATE_WORDS = 500_000

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_MATCH_TYPE = "struct<first_word bigint, last_word bigint, template bigint, label string, similarity double>"
_NO_MATCHES = f"CAST(array() AS array<{_MATCH_TYPE}>)"
_OVERLAP = (
    "least(own.last_word, rival.last_word) - greatest(own.first_word, rival.first_word)"
)
_IS_COVERED = f"2 * ({_OVERLAP}) > own.last_word - own.first_word"

# Alignment cost is _EDIT_COST per edit plus 1 per word in the span, so ties on edit count go to the shortest span.
_EDIT_COST = f"{2**32}L"


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each row's `text` for licenses and return `doc_id`, `n_words` and `matches` sorted by position.

    Each match has zero-based `first_word` and `last_word` positions, a `template` index, a `label` and a
    `similarity`. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An exact
    template matches every contiguous occurrence of its words. A fuzzy template matches each occurrence once, using
    the shortest of its most similar spans. When fuzzy matches from different templates mostly overlap, only the most
    similar are kept. Matches are compared only with nearby ones, so runtime is linear even for texts with many notices.

    Null or empty text has no words and no matches. Duplicate rows and rows with null ids each produce their own output
    row. Columns other than `doc_id` and `text` are ignored, and empty input returns an empty result.
    """
    catalog_entries = [
        _build_catalog_entry(index, template)
        for index, template in enumerate(templates)
    ]
    if not 0 < sum(entry["size"] for entry in catalog_entries) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates are broadcast, so one scan takes 1 to {MAX_TEMPLATE_WORDS} words of them"
        )
    gram_sizes = sorted({entry["gram_size"] for entry in catalog_entries})
    catalog = docs.sparkSession.createDataFrame(pa.Table.from_pylist(catalog_entries))
    bands = _group_hits_into_bands(_find_ngram_hits(docs, catalog, gram_sizes))
    spans = _align_bands(bands, catalog).selectExpr(
        *_DOCUMENT_KEY,
        "n_words",
        "max_edits > 0 AS is_inexact",
        "IF(template IS NULL, row_count, 0) AS row_count",
        f"explode_outer(IF(max_edits > 0, {_suppress_overlapping_spans('spans')}, spans)) AS own",
    )
    max_span = max(entry["size"] + entry["max_edits"] for entry in catalog_entries)
    neighbor_window = over_clause(
        _DOCUMENT_KEY,
        "own.first_word",
        f"RANGE BETWEEN {max_span} PRECEDING AND {max_span} FOLLOWING",
    )
    ranks_higher = f"{_span_sort_key('rival')} < {_span_sort_key('own')}"
    is_better = f"IF(rival.template = own.template, {ranks_higher}, rival.similarity > own.similarity)"
    is_suppressed = (
        f"is_inexact AND exists(rivals, rival -> {is_better} AND {_IS_COVERED})"
    )
    doc_matches = aggregate(
        with_sql_columns(
            spans, rivals=f"collect_list(IF(is_inexact, own, NULL)) {neighbor_window}"
        ),
        [*_DOCUMENT_KEY, "n_words"],
        f"sort_array(collect_set(IF({is_suppressed}, NULL, own))) AS matches",
        f"sum(row_count) DIV {len(gram_sizes)} AS copies",
    )
    return doc_matches.selectExpr(
        "doc_id", "n_words", "matches", "explode(sequence(1L, copies)) AS copy"
    ).drop("copy")


def _span_sort_key(span: str) -> str:
    """Build a SQL sort key that orders spans by descending similarity, then ascending length."""
    return f"struct(-{span}.similarity AS distance, {span}.last_word - {span}.first_word AS length, {span} AS span)"


def _suppress_overlapping_spans(spans: str) -> str:
    """Build SQL that reduces a band's spans (one per end position) by dropping those a better kept span mostly covers."""
    ranked_spans = (
        f"sort_array(transform({spans}, own -> {_span_sort_key('own')})).span"
    )
    is_duplicate = f"exists(kept, rival -> {_IS_COVERED})"
    return f"aggregate({ranked_spans}, {_NO_MATCHES}, (kept, own) -> IF({is_duplicate}, kept, array_append(kept, own)))"


def _build_catalog_entry(
    template_index: int, template: LicenseTemplate
) -> dict[str, object]:
    """Tokenize a template and compute its matching thresholds.

    Each edit breaks at most `gram_size` n-grams, so the size is chosen to leave at least one intact after `max_edits`.
    """
    words = re.findall(
        WORD_PATTERN,
        template.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    if not words or not 0 < template.min_similarity <= 1:
        raise ValueError(
            f"the template for {template.label} needs words, and a similarity above 0 and up to 1"
        )
    max_edits = math.floor(round((1 - template.min_similarity) * len(words), 9))
    gram_size = min(NGRAM_SIZE, len(words) // (max_edits + 1))
    return {
        "template": template_index,
        "label": template.label,
        "words": words,
        "size": len(words),
        "max_edits": max_edits,
        "gram_size": gram_size,
        "min_votes": len(words) - gram_size + 1 - gram_size * max_edits,
    }


def _ngram_hash(size: int) -> str:
    return f"xxhash64({size}, {', '.join(f'get(words, position + {offset})' for offset in range(size))})"


def _find_ngram_hits(
    docs: DataFrame, catalog: DataFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    """Join document n-grams to template n-grams. Position -1 is a non-matching sentinel that preserves each input row."""
    hash_cases = " ".join(
        f"WHEN {size} THEN {_ngram_hash(size)}" for size in gram_sizes
    )
    template_ngrams = with_sql_columns(
        catalog, position="explode(sequence(0, CAST(size - gram_size AS int)))"
    ).selectExpr(
        f"CASE gram_size {hash_cases} END AS gram",
        "template",
        "size",
        "max_edits",
        "position AS template_position",
    )
    lowercase_text = f"translate({TEXT_EXPR}, '{ascii_uppercase}', '{ascii_lowercase}')"
    tokenized = docs.selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        f"regexp_extract_all({lowercase_text}, {literal(WORD_PATTERN)}, 0) AS words",
    )
    positions = with_sql_columns(
        tokenized, position="explode(sequence(-1, size(words) - 1))"
    )
    doc_ngrams = with_sql_columns(
        positions, gram=f"explode(array({', '.join(map(_ngram_hash, gram_sizes))}))"
    )
    hits = doc_ngrams.join(F.broadcast(template_ngrams), "gram", "left").filter(
        "template IS NOT NULL OR position < 0"
    )
    with_diagonals = with_sql_columns(
        with_sql_columns(hits, diagonal="position - template_position"),
        start="greatest(diagonal - max_edits, 0)",
    )
    return with_diagonals.selectExpr(
        *_DOCUMENT_KEY,
        "CAST(size(words) AS bigint) AS n_words",
        "template",
        "max_edits",
        "diagonal",
        "position",
        "start",
        "slice(words, CAST(start + 1 AS int), CAST(diagonal + size + max_edits - start AS int)) AS context",
    )


def _group_hits_into_bands(hits: DataFrame) -> DataFrame:
    """Return one row per band, merging a template's consecutive diagonals that are at most `max_edits` apart.

    The diagonals' overlapping contexts are merged into the band's `context`: the document's words from `start` on.
    """
    group_keys = [*_DOCUMENT_KEY, "n_words", "template"]
    diagonals = aggregate(
        hits,
        [*group_keys, "max_edits", "diagonal"],
        "size(collect_set(position)) AS votes",
        "first(struct(diagonal, start, context)) AS part",
        "count(*) AS row_count",
    )
    diagonal_window = over_clause(_DOCUMENT_KEY, "template, diagonal")
    with_band_starts = with_sql_columns(
        diagonals, starts_band=f"diagonal - lag(diagonal) {diagonal_window} > max_edits"
    )
    bands = aggregate(
        with_sql_columns(
            with_band_starts, band=f"count_if(starts_band) {diagonal_window}"
        ),
        [*group_keys, "band"],
        "sum(votes) AS votes",
        "sort_array(collect_list(part)) AS parts",
        "sum(row_count) AS row_count",
    )
    slice_length = "CAST(coalesce(get(parts, at + 1).start - part.start, size(part.context)) AS int)"
    context = f"flatten(transform(parts, (part, at) -> slice(part.context, 1, {slice_length})))"
    return bands.selectExpr(
        *group_keys,
        "votes",
        "row_count",
        "parts[0].start AS start",
        f"{context} AS context",
    )


def _align_bands(bands: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `spans`: the best match, if any, ending at each context word. Null for bands with fewer than `min_votes`.

    Cell (i, j) of the dynamic programming table aligns the first i template words with a span that starts anywhere and
    ends after j context words. Each step fills a whole anti-diagonal (i + j), which depends only on the previous two.
    """
    substitution_cost = f"state.before[i - 1] + 1 + IF(words[i - 1] = get(context, step - i - 1), 0, {_EDIT_COST})"
    insertion_cost = f"cost + 1 + {_EDIT_COST}"
    deletion_cost = f"state.costs[i - 1] + {_EDIT_COST}"
    costs = f"transform(state.costs, (cost, i) -> IF(i = 0 OR i >= step, cost, least({substitution_cost}, {insertion_cost}, {deletion_cost})))"
    total_cost = "element_at(state.costs, -1)"
    end = "start + step - 1 - size"
    edits = f"({total_cost} DIV {_EDIT_COST})"
    length = f"{total_cost} % {_EDIT_COST}"
    match = (
        f"struct({end} - {length} AS first_word, {end} - 1 AS last_word, template, label,"
        f" 1 - {edits} / size AS similarity)"
    )
    matches = (
        f"IF({edits} <= max_edits, array_append(state.found, {match}), state.found)"
    )
    initial_costs = f"sequence(0L, size * {_EDIT_COST}, {_EDIT_COST})"
    spans = (
        "aggregate(sequence(1, CAST(size + size(context) + 1 AS int)),"
        f" struct({initial_costs} AS before, {initial_costs} AS costs, {_NO_MATCHES} AS found),"
        f" (state, step) -> struct(state.costs AS before, {costs} AS costs, {matches} AS found)).found"
    )
    with_templates = bands.join(F.broadcast(catalog), "template", "left")
    return with_sql_columns(
        with_templates, spans=f"IF(votes >= min_votes, {spans}, NULL)"
    )
