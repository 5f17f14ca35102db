"""Test license scanning against a brute-force sliding-window reference and on edited notices."""

from __future__ import annotations

import re
import time
from operator import attrgetter
from random import Random

import pytest

from bidslate.llm import jobs, jobs_sql
from bidslate.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from bidslate.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_leading_columns_match_sql,
    to_multiset,
    get_physical_plan,
    random_text,
    uses_python_udf,
)


def split(text: str) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )


def brute_force_best_spans(
    words: list[str], phrase: list[str], max_edits: int
) -> list[tuple[int, int, float]]:
    """Greedily select spans by edit distance, then length, skipping any that lie mostly inside a selected span."""
    candidates, selected = [], []
    for first in range(len(words)):
        distances = list(range(len(phrase) + 1))
        for last in range(first, min(first + len(phrase) + max_edits, len(words))):
            prev_distances = distances
            distances = [distances[0] + 1]
            for i, word in enumerate(phrase):
                distances.append(
                    min(
                        prev_distances[i] + (word != words[last]),
                        prev_distances[i + 1] + 1,
                        distances[i] + 1,
                    )
                )
            if distances[-1] <= max_edits:
                candidates.append((distances[-1], last - first, first, last))
    for distance, length, first, last in sorted(candidates):
        if all(
            2 * (min(last, end) - max(first, start)) <= length
            for start, end, _ in selected
        ):
            selected.append((first, last, 1 - distance / len(phrase)))
    return sorted(selected)


def test_exact_templates_match_every_occurrence(documents):
    rng = Random(1)
    templates = [
        *BASE_PHRASES,
        *(
            LicenseTemplate(text, text)
            for text in ("by", "cc cc cc cc", "by cc by all cc")
        ),
    ]
    parts = [
        "cc",
        "CC",
        "cc",
        "by",
        "BY",
        "all rights",
        "reserved",
        "General Public",
        "LICENSE",
        "lİcense",
        "é",
        "all",
    ]
    texts = [
        "".join(rng.choice(parts) + rng.choice(" -\n_  \xa0") for _ in range(80))
        for _ in range(60)
    ]
    texts += ["cc cc cc cc cc cc", "by cc by all cc", "cc", "all rights"]
    actual = {
        row.doc_id: row for row in scan_licenses(documents(texts), templates).collect()
    }
    for doc_id, words in enumerate(map(split, texts)):
        expected = [
            (
                start,
                start + len(phrase) - 1,
                template_index,
                templates[template_index].label,
                1.0,
            )
            for start in range(len(words))
            for template_index, phrase in enumerate(
                split(template.text) for template in templates
            )
            if words[start : start + len(phrase)] == phrase
        ]
        assert (actual[doc_id].n_words, list(map(tuple, actual[doc_id].matches))) == (
            len(words),
            expected,
        )


def test_finds_edited_notices_across_adjacent_diagonals(documents):
    notices = {template.label: split(template.text) for template in NOTICES}
    mit = notices["mit"]
    filler = random_text(Random(2), 30)
    cases = [
        [*mit[:8], "truly", "now", *mit[8:18], *mit[19:]],
        [*mit[:10], "altered", *mit[11:]],
        mit + mit,
        notices["lgpl"],
        mit[:15],
        mit[15:] + mit[:15],
    ]
    scanned_df = scan_licenses(
        documents([f"{filler} {' '.join(words)} {filler}" for words in cases]), NOTICES
    )
    get_span = attrgetter("label", "first_word", "last_word", "similarity")
    actual = {
        row.doc_id: list(map(get_span, row.matches)) for row in scanned_df.collect()
    }
    mit_length = len(mit)
    assert actual == {
        0: [("mit", 30, 30 + mit_length, pytest.approx(1 - 3 / mit_length))],
        1: [("mit", 30, 29 + mit_length, pytest.approx(1 - 1 / mit_length))],
        2: [
            ("mit", 30, 29 + mit_length, 1.0),
            ("mit", 30 + mit_length, 29 + 2 * mit_length, 1.0),
        ],
        3: [("lgpl", 30, 29 + len(notices["lgpl"]), 1.0)],
        4: [],
        5: [],
    }


def test_similarity_includes_words_outside_matching_ngrams(documents):
    # Synthetic paraphrase of the BSD notice.
    text = (
        "Redistribution and usage in source and binary forms, with or without modification, are permitted "
        "provided that the following terms are met"
    )
    get_span = attrgetter("label", "first_word", "last_word", "similarity")
    assert list(map(get_span, scan_licenses(documents([text])).first().matches)) == [
        ("bsd", 0, 20, 1 - 2 / 21)
    ]


@pytest.mark.parametrize("label", ["apache", "bsd"])
def test_edits_near_both_ends_match_brute_force(documents, label):
    rng = Random(3)
    template = next(notice for notice in NOTICES if notice.label == label)
    phrase = split(template.text)
    max_edits = len(phrase) // 5

    # Generate synthetic corrupted notices.
    def make_edited_notice() -> list[str]:
        words = phrase.copy()
        for _ in range(rng.randint(0, max_edits + 2)):
            pos = rng.choice([*range(-5, 5), *rng.sample(range(len(words)), 4)]) % len(
                words
            )
            words[pos : pos + 1] = rng.choice([[], ["other"], ["other", words[pos]]])
        return split(random_text(rng, rng.choice([0, 0, 2, 9]))) + words

    texts = [
        make_edited_notice() + rng.choice([[], ["end"] * 9, make_edited_notice()])
        for _ in range(150)
    ]
    # The fragments between the two copies merge them into a single band of diagonals.
    texts.append(phrase + phrase[-3:] * 12 + phrase[:3] * 12 + phrase)
    scanned_df = scan_licenses(documents(map(" ".join, texts)), [template])
    get_span = attrgetter("first_word", "last_word", "similarity")
    expected = {
        doc_id: brute_force_best_spans(words, phrase, max_edits)
        for doc_id, words in enumerate(texts)
    }
    assert {
        row.doc_id: list(map(get_span, row.matches)) for row in scanned_df.collect()
    } == expected
    assert set(map(len, expected.values())) == {0, 1, 2}


def test_handles_edge_case_rows_and_long_text(frame, documents):
    long_text = "cc by " * 20_000 + "word " * 100_000 + "All Rights Reserved"
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (None, "x"),
        (3, "cc by"),
        (3, "cc by"),
        (4, long_text),
    ]
    docs_df = frame(
        "doc_id bigint, text string, words int, template int",
        [(*row, 1, 2) for row in rows],
    )
    scanned_df = scan_licenses(docs_df)
    assert not uses_python_udf(scanned_df) and "SortMergeJoin" not in get_physical_plan(
        scanned_df
    )
    assert to_multiset(
        scanned_df.selectExpr(
            "doc_id", "n_words", "size(matches)", "array_max(matches.first_word)"
        )
    ) == to_multiset(
        [
            (1, 0, 0, None),
            (2, 0, 0, None),
            (None, 2, 1, 0),
            (None, 1, 0, None),
            *[(3, 2, 1, 0)] * 2,
        ]
        + [(4, 140_003, 20_001, 140_000)]
    )
    assert scan_licenses(documents([])).isEmpty()


def test_license_report_matches_reference_sql(spark, sample_dir):
    report_df = jobs.license_report(spark, sample_dir)
    assert_leading_columns_match_sql(
        report_df, sample_dir, jobs_sql.BASE_LICENSE_POSITIONS
    )
    rows = report_df.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
    assert {"mit", "apache", "cc-by,cc-by-nc"} <= {row.labels for row in rows}


def test_labels_spdx_tags_abbreviations_and_later_paragraphs(documents):
    cases = {
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "Licensed under GPLv3": "gpl",
        "released as LGPL v2.1": "lgpl",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND': "mit",
        "See the License for the specific language governing rights and limitations under the License.": "apache",
    }
    actual = {
        row.doc_id: {match.label for match in row.matches}
        for row in scan_licenses(documents(cases)).collect()
    }
    assert actual == {doc_id: {label} for doc_id, label in enumerate(cases.values())}


def test_scan_time_is_linear_in_notice_count(documents):
    notice = "redistribution and use in source and binary forms is fine "

    def time_scan(num_copies: int) -> float:
        start = time.perf_counter()
        scanned_df = scan_licenses(
            documents([notice * num_copies]), [LicenseTemplate("bsd", notice, 0.8)]
        )
        assert [match.first_word for match in scanned_df.collect()[0].matches] == list(
            range(0, 10 * num_copies, 10)
        )
        return time.perf_counter() - start

    assert 16 * time_scan(1000) > time_scan(8000)
