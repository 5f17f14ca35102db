"""Test positive-unlabelled (PU) learning and evaluate the toxicity classifier on held-out documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidslate.llm import jobs, pu_learning, toxicity
from bidslate.llm.pu_learning import SparseExamples, non_negative_risk
from bidslate.llm.toxicity import ToxicityModel, SampleLimits
from tests.llm.corpora import to_multiset, random_text

# Made-up insults for the test; the stems accept any suffix.
TOXIC_STEMS = ("grizzl", "snurkw", "blaggh")


def make_toxic_text(rng: Random, suffixes: str = "aeio") -> str:
    return " ".join(
        f"{random_text(rng, 25)} {stem}{rng.choice(suffixes)}!"
        for stem in rng.sample(TOXIC_STEMS, 2)
    )


@pytest.fixture(scope="module")
def model(documents, frame) -> ToxicityModel:
    """Train on a corpus that is 20% toxic, with a quarter of the toxic texts labelled and no negative labels."""
    rng = Random(1)
    docs_df = documents(
        [
            make_toxic_text(rng) if n % 5 == 0 else random_text(rng, 50)
            for n in range(2000)
        ]
    )
    positive_ids_df = frame(
        "doc_id bigint", [(None,), (0,), *((n,) for n in range(0, 2000, 20))]
    )
    return ToxicityModel.train(
        docs_df, positive_ids_df, 0.2, SampleLimits(positives=80, unlabelled=1500)
    )


def make_examples(matrix: np.ndarray) -> SparseExamples:
    return SparseExamples(len(matrix), *np.nonzero(matrix))


@pytest.mark.parametrize(("weight", "has_memorised"), [(0.1, False), (1.5, True)])
def test_risk_and_gradient_match_definitions(weight, has_memorised):
    rng, prior = np.random.default_rng(1), 0.4
    positives = rng.random((30, 6)) < 0.8
    unlabelled = rng.random((80, 6)) < 0.15
    parameters = np.append(weight + rng.random(6) / 10, -4)

    def sigmoid_loss(matrix: np.ndarray, label: int, theta: np.ndarray) -> float:
        return np.mean(1 / (1 + np.exp(label * (matrix @ theta[:-1] + theta[-1]))))

    def negative_class_risk(theta: np.ndarray) -> float:
        return sigmoid_loss(unlabelled, -1, theta) - prior * sigmoid_loss(
            positives, -1, theta
        )

    def objective(theta: np.ndarray) -> float:
        return (
            -negative_class_risk(theta)
            if has_memorised
            else prior * sigmoid_loss(positives, 1, theta) + negative_class_risk(theta)
        )

    risk, gradient = non_negative_risk(
        make_examples(positives), make_examples(unlabelled), prior, parameters
    )
    assert (negative_class_risk(parameters) < 0) == has_memorised
    assert risk == pytest.approx(
        prior * sigmoid_loss(positives, 1, parameters)
        + max(negative_class_risk(parameters), 0)
    )
    numerical_gradient = [
        (objective(parameters + step) - objective(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-8)


def test_smaller_learning_rate_converges_with_more_iterations(monkeypatch):
    unlabelled = np.arange(500)[:, None] % 20 == np.arange(4)
    calls_per_run = []
    original_risk = pu_learning.non_negative_risk
    monkeypatch.setattr(
        pu_learning,
        "non_negative_risk",
        lambda *args: calls_per_run[-1].append(1) or original_risk(*args),
    )
    for learning_rate in (0.3, 0.01):
        calls_per_run.append([])
        monkeypatch.setattr(pu_learning, "WEIGHT_STEP", learning_rate)
        monkeypatch.setattr(pu_learning, "BIAS_STEP", learning_rate / 3)
        weights, bias = pu_learning.fit(
            make_examples(np.tile(np.eye(4), (100, 1))),
            make_examples(unlabelled),
            0.2,
            4,
        )
        assert bias < 0 < weights.min() + bias
    assert len(calls_per_run[0]) < len(calls_per_run[1])


def test_selects_all_discriminative_features(frame):
    positive_text = " ".join(f"w{i:07}" for i in range(5000))
    rows = [(positive_text, True, False)] * 10 + [("plain", False, True)] * 50
    sample_df = frame("text string, is_positive boolean, is_unlabelled boolean", rows)
    assert len(toxicity._select_features(sample_df, 10, 50, 0.2)) > 5000


def test_generalizes_to_unseen_texts_and_suffixes(model, documents):
    rng = Random(2)
    texts = [
        make_toxic_text(rng, "uy") if n < 100 else random_text(rng, 50)
        for n in range(400)
    ]
    scored_rows = model.score(documents(texts)).collect()
    assert sum(row.predicted == (row.doc_id < 100) for row in scored_rows) >= 396


def test_handles_edge_case_rows_and_long_texts(model, frame, documents):
    rng = Random(3)
    long_text = random_text(rng, 80_000)
    toxic_text = make_toxic_text(rng)
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, long_text, 0),
        (4, f"{long_text} {toxic_text}", 1),
    ]
    rows += [(None, toxic_text.upper(), 1)] * 2
    docs_df = frame("doc_id bigint, text string, score int", rows)
    scored_rows = model.score(docs_df).collect()
    assert to_multiset(
        (row.doc_id, row.predicted) for row in scored_rows
    ) == to_multiset((doc_id, label) for doc_id, _, label in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert to_multiset(model.drop_toxic(docs_df)) == to_multiset(rows[:3])
    assert model.score(documents([])).isEmpty()


@pytest.mark.parametrize(
    ("texts", "toxic"), [([], []), (["some words"], []), ([None, "", "x"], [0, 1])]
)
def test_predicts_non_toxic_without_usable_training_data(
    documents, frame, texts, toxic
):
    trained_model = ToxicityModel.train(
        documents(texts), frame("doc_id bigint", zip(toxic)), 0.1
    )
    assert to_multiset(
        trained_model.score(documents(["any text"])).select("predicted")
    ) == to_multiset([(0,)])


def test_predicts_held_out_labels_without_leakage(spark, sample_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    held_out_df = jobs.toxicity_scores(spark, sample_dir).filter("held_out")
    confusion_matrix = to_multiset(
        held_out_df.join(labels_df, "doc_id").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[0, 1] <= 1 and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr(f"IF({jobs.IS_HELD_OUT}, 1 - toxic, toxic)")
    )
    baseline_model = jobs.train_toxicity(docs_df, labels_df)
    flipped_model = jobs.train_toxicity(docs_df.repartition(3), flipped_labels_df)
    assert np.array_equal(
        baseline_model.features, flipped_model.features
    ) and np.array_equal(baseline_model.weights, flipped_model.weights)
