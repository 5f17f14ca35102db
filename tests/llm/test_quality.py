"""Test the label model on votes with known accuracies, and the quality job against reference SQL and labels."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product
from random import Random

import pytest

from bidslate.llm import jobs, jobs_sql, quality
from bidslate.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    compute_text_metrics,
    score_quality,
)
from tests.llm.corpora import (
    assert_leading_columns_match_sql,
    to_multiset,
    get_physical_plan,
    uses_python_udf,
    random_words,
)


def test_label_model_recovers_accuracies_without_labels():
    rng, pattern_counts = Random(1), Counter()
    accuracy_on_good = (0.95, 0.9, 0.8, 0.99, 0.6)
    accuracy_on_bad = (0.9, 0.6, 0.85, 0.5, 0.6)
    for _ in range(40_000):
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.25 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


def test_posterior_matches_bayes_rule(frame):
    model = LabelModel(0.7, (0.95, 0.8, 0.6), (0.5, 0.9, 0.65))

    def compute_likelihood(
        votes: list[int], true_label: int, accuracies: tuple[float, ...]
    ) -> float:
        return math.prod(
            accuracy if vote == true_label else 1 - accuracy
            for vote, accuracy in zip(votes, accuracies)
            if vote
        )

    patterns_df = frame(
        "votes array<int>", zip(product((GOOD, ABSTAIN, BAD), repeat=3))
    )
    for votes, posterior in patterns_df.selectExpr(
        "votes", model.posterior("votes")
    ).collect():
        joint_good = model.good_share * compute_likelihood(
            votes, GOOD, model.accuracy_on_good
        )
        joint_bad = (1 - model.good_share) * compute_likelihood(
            votes, BAD, model.accuracy_on_bad
        )
        assert posterior == pytest.approx(joint_good / (joint_good + joint_bad))


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(quality, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_label_model({(GOOD, GOOD): 50, (GOOD, BAD): 30, (BAD, BAD): 20}, 2)


def test_keeps_document_with_one_bad_vote_and_rejects_those_with_several(documents):
    rng = Random(2)

    def make_sentence(num_words: int) -> str:
        return " ".join(
            f"{word} {rng.choice(['the', 'of', 'and', ''])}"
            for word in random_words(rng, num_words)
        )

    clean_texts = [make_sentence(80) for _ in range(80)]
    spam_texts = [make_sentence(80).upper().replace(" ", "!!$ ") for _ in range(20)]
    repeated_line_text = "\n".join([make_sentence(100), *["so ba"] * 3])
    rows = {
        row.doc_id: row
        for row in score_quality(
            documents([*clean_texts, *spam_texts, repeated_line_text])
        ).collect()
    }
    assert [rows[doc_id].kept for doc_id in range(100)] == [True] * 80 + [False] * 20
    assert rows[100].votes.count(BAD) == 1 and rows[100].kept
    assert all(row.kept for row in score_quality(documents(clean_texts)).collect())


def test_handles_edge_case_rows_and_long_text(frame, documents):
    expected_metrics = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        "😀\xa0# <\n \n \n😀\xa0# <": (4, 8, 4, 1, 0, True),
        "a b c d\x0ba b c\ne a a a a": (12, 12, 0, 0, 10, True),
        "spam eggs\n" * 60_000 + "end": (120_001, 480_003, 0, 59_999, 120_000, True),
    }
    rows = [
        (doc_id, text, 1, True) for doc_id in (None, 1, 1) for text in expected_metrics
    ]
    docs_df = frame("doc_id bigint, text string, words int, kept boolean", rows)
    assert not uses_python_udf(
        compute_text_metrics(docs_df)
    ) and "Exchange" not in get_physical_plan(compute_text_metrics(docs_df))
    assert to_multiset(score_quality(docs_df).drop("quality", "votes")) == to_multiset(
        (row[0], *expected_metrics[row[1]], False) for row in rows
    )
    assert score_quality(documents([])).isEmpty()


def test_report_matches_reference_sql_and_unseen_labels(spark, sample_dir):
    report_df = jobs.quality_report(spark, sample_dir)
    assert_leading_columns_match_sql(
        report_df, sample_dir, jobs_sql.BASE_QUALITY_MEASURES
    )
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    labelled_df = (
        report_df.filter("NOT base_failed").drop("quality").join(labels_df, "doc_id")
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "CAST(kept AS int) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05
