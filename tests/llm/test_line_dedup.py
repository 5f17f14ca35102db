"""Test line deduplication against a brute-force reference that compares each line with all earlier lines."""

from __future__ import annotations

from itertools import product
from random import Random

import pyarrow as pa
import pytest

from bidslate.llm import jobs, line_dedup
from bidslate.llm.line_dedup import dedup_lines
from tests.llm.corpora import to_multiset, random_text


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_dedup(texts: list[str], max_edits: int) -> list[str]:
    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_within_edit_distance(line, earlier_line, max_edits)
                for earlier_line in seen
            ):
                retained_lines.append(line)
            if line.strip():
                seen.append(line)
        results.append("\n".join(retained_lines))
    return results


def apply_random_edit(rng: Random, line: str) -> str:
    pos = rng.randint(0, len(line))
    return (
        line[:pos] + rng.choice(["", "x", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_exactly_the_lines_within_max_edits_of_an_earlier_line(
    documents, max_edits
):
    rng = Random(max_edits)
    lines = ["", " ", "\t"] * 5
    for length in [*range(1, 45), *range(58, 68), *range(78, 82)] * 2:
        line = random_text(rng, 40)[:length]
        for _ in range(rng.randint(1, 5)):
            lines.append(line)
            for _ in range(rng.randint(1, max_edits + 1)):
                line = apply_random_edit(rng, line)
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    expected = brute_force_dedup(texts, max_edits)
    assert expected != texts and (
        max_edits == 0 or expected != brute_force_dedup(texts, max_edits - 1)
    )
    assert to_multiset(dedup_lines(documents(texts), max_edits)) == to_multiset(
        enumerate(expected)
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_long_lines_are_also_deduplicated_by_word_edit_distance(
    spark, documents, tmp_path, max_edits
):
    # Generate synthetic corrupted lines.
    rng, lines = Random(max_edits), []
    for num_words in [*range(8, 30), 61, 200] * 2:
        words = random_text(rng, num_words).split()
        for _ in range(6):
            lines.append(rng.choice([" ", " ", " \t"]).join(words))
            for _ in range(rng.randint(1, max_edits + 1)):
                pos = rng.choice([0, len(words), *rng.choices(range(len(words)), k=3)])
                words[pos : pos + rng.randint(0, 1)] = rng.choice(
                    [[], ["other"], ["é😀" * 40]]
                )
    lines += [
        f"This page was served to you in record time as visitor {n**5} today"
        for n in range(150)
    ]
    rng.shuffle(lines)

    def is_near_duplicate(line: str, earlier_line: str) -> bool:
        words = line.split()
        return (
            is_within_edit_distance(line, earlier_line, max_edits)
            or len(words) >= 12
            and is_within_edit_distance(words, earlier_line.split(), max_edits)
        )

    expected = [
        "" if any(is_near_duplicate(line, other) for other in lines[:i]) else line
        for i, line in enumerate(lines)
    ]
    assert expected != brute_force_dedup(lines, max_edits)
    documents(lines).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.deduplicated_lines(spark, str(tmp_path), max_edits=max_edits)
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        enumerate(expected)
    )


def test_candidate_verification_matches_levenshtein_distance(frame):
    lines = [
        "".join(chars) for length in range(5) for chars in product("a😀", repeat=length)
    ]
    pairs_df = frame("one string, other string", product(lines, repeat=2))
    for left, right, distance in pairs_df.selectExpr(
        "*", "levenshtein(one, other)"
    ).collect():
        for max_edits in (1, 2, 3):
            assert line_dedup._is_within_edit_distance(
                *map(line_dedup._code_points, (left, right)), max_edits
            ) == (distance <= max_edits)


def test_handles_skew_from_repeated_and_templated_lines_and_long_lines(documents):
    rng = Random(5)
    long_line = random_text(rng, 20_000)
    texts = [
        f"Accept all cookies\nThis page was served in record time to visitor {n**3}"
        for n in range(400)
    ]
    texts += [
        long_line,
        long_line[:70_000] + long_line[70_001:],
        long_line[:500] + "xx" + long_line[500:],
    ]
    assert to_multiset(dedup_lines(documents(texts))) == to_multiset(
        enumerate(brute_force_dedup(texts, 1))
    )


def test_rebuilds_text_with_many_lines_in_linear_time(documents):
    lines = [f"{n} and again {n}" for n in range(40_000)]
    assert to_multiset(
        dedup_lines(documents(["\n".join(lines * 2)]), 0, drop_emptied=True)
    ) == to_multiset([(0, "\n".join(lines))])


def test_handles_edge_case_rows_and_column_collisions(frame):
    schema = "doc_id bigint, text string, n_chars bigint, removed string, doc string, line_number int, gone int"
    rows = [
        (None, "first line\nof nobody", 0),
        (1, None, None),
        (2, "", 0),
        (3, "first line\n\nfirst line\n\nlast", 0),
        (3, "first line\n\nfirst line\n\nlast", 0),
        (4, "first lines\n", 0),
    ]
    docs_df = frame(schema, [(*row, "r", None, 7, 9) for row in rows])
    result_df = dedup_lines(docs_df, count_as="gone")
    assert result_df.columns == docs_df.columns
    expected = [
        (None, "of nobody", 1),
        (1, None, 0),
        (2, "", 0),
        *[(3, "first line\n\n\nlast", 1)] * 2,
        (4, "", 1),
    ]
    assert to_multiset(result_df) == to_multiset(
        (doc_id, text, None if text is None else len(text), "r", None, 7, num_removed)
        for doc_id, text, num_removed in expected
    )
    assert to_multiset(
        dedup_lines(docs_df, 0, drop_emptied=True).select("doc_id")
    ) == to_multiset([(None,), (1,), (2,), (3,), (3,), (4,)])
    assert dedup_lines(docs_df, drop_emptied=True).filter("doc_id = 4").isEmpty()


def test_empty_input_returns_no_rows(documents):
    assert dedup_lines(documents([])).isEmpty()


def test_sample_corpus_preserves_other_columns_and_has_no_duplicate_lines(
    spark, sample_dir
):
    def get_non_blank_lines(text: str) -> list[str]:
        return [line for line in text.split("\n") if line.strip(" \t\v\f\r")]

    input_rows = sorted(jobs.read_table(spark, sample_dir, "documents").collect())
    output_rows = sorted(jobs.deduplicated_lines(spark, sample_dir).collect())
    for old, new in zip(input_rows, output_rows, strict=True):
        assert (new.doc_id, new.lang, new.source, new.n_chars) == (
            old.doc_id,
            old.lang,
            old.source,
            len(new.text),
        )
        assert new.n_removed_lines == len(get_non_blank_lines(old.text)) - len(
            get_non_blank_lines(new.text)
        )
    assert set(
        to_multiset(
            [line] for row in output_rows for line in get_non_blank_lines(row.text)
        ).values()
    ) == {1}


def test_variants_are_packed_into_one_row_per_bucket_and_paired_with_earliest_line():
    ranks = range(999, -1000, -1)
    columns = {"variant": [abs(rank) - 500 for rank in ranks], "doc_rank": ranks}
    batch = pa.record_batch(
        columns | dict.fromkeys(["text_hash", "line_number"], [0] * len(ranks))
    )
    buckets = pa.Table.from_batches(line_dedup._bucket_variants([batch], 4))
    pairs = [
        pair
        for i in range(4)
        for pair in line_dedup._pair_with_earliest(buckets.slice(i, 1)).to_pylist()
    ]
    actual = sorted(
        (pair["place"]["doc_rank"], pair["earliest"]["doc_rank"]) for pair in pairs
    )
    assert len(buckets) == 4 and actual == [(rank, -rank) for rank in range(1, 1000)]
