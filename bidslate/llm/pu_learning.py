"""Positive-unlabelled (PU) learning of a linear classifier, using the non-negative risk of Kiryo et al. (2017).

Unlabelled data is a mixture with a known fraction of positives, the class prior. Its risk when labelled negative,
minus the prior times the positives' risk when labelled negative, therefore estimates the risk on the true negatives.
Overfitting the positives drives this estimate below zero, which is impossible for a true risk, so training then
switches to gradient ascent on it.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

WEIGHT_STEP = 0.3
BIAS_STEP = 0.1

# The learning rate is halved whenever an epoch fails to lower the risk by MIN_IMPROVEMENT times the prior. Training
# stops once the learning rate factor drops below FINAL_LEARNING_RATE_FACTOR.
STEPS_PER_EPOCH = 50
MIN_IMPROVEMENT = 0.005
FINAL_LEARNING_RATE_FACTOR = 1 / 8

# Fraction of features dropped at each step, so that a positive is still detected when it has only a few of them.
DROPOUT = 0.4

# L1 penalty per unit of weight, in misclassified positives. A feature must help on several examples to offset it.
SPARSITY = 0.04


class SparseExamples(NamedTuple):
    """A sparse binary matrix of `count` examples in COO format: example `rows[i]` has feature `columns[i]`."""

    count: int
    rows: np.ndarray
    columns: np.ndarray

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.count) + bias

    def thinned(self, rng: np.random.Generator) -> SparseExamples:
        keep_mask = rng.random(len(self.rows)) >= DROPOUT
        return SparseExamples(self.count, self.rows[keep_mask], self.columns[keep_mask])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def non_negative_risk(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk and the update gradient for `parameters` (the weights followed by the bias).

    If the estimated negative-class risk is below zero, its negated gradient is returned instead of the gradient of
    the total risk, so that a descent step raises the estimate again.
    """
    positive_loss, positive_gradient = _mean_loss_and_gradient(positives, parameters)
    unlabelled_loss, unlabelled_gradient = _mean_loss_and_gradient(
        unlabelled, parameters
    )
    negative_risk = unlabelled_loss - prior * positive_loss
    negative_gradient = unlabelled_gradient - prior * positive_gradient
    gradient = (
        negative_gradient - prior * positive_gradient
        if negative_risk >= 0
        else -negative_gradient
    )
    return prior * (1 - positive_loss) + max(negative_risk, 0), gradient


def fit(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the risk under the sigmoid loss, using gradient descent with momentum.

    Weights are constrained to be non-negative, so padding a text with benign words cannot lower its score. They share
    one step size: with per-feature scaling, a feature seen by chance in three positives would grow as fast as a
    predictive one. Training continues while the risk decreases, and must terminate because the risk is non-negative.
    """
    rng = np.random.default_rng(0)
    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    l1_penalty = np.append(np.full(num_features, SPARSITY * prior / positives.count), 0)
    momentum = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    lr_factor = 1.0
    best_risk = np.inf
    epoch_risks = []
    for step in count(1):
        risk, gradient = non_negative_risk(
            positives.thinned(rng), unlabelled.thinned(rng), prior, parameters
        )
        epoch_risks.append(risk + l1_penalty @ parameters)
        momentum = 0.9 * momentum + 0.1 * (gradient + l1_penalty)
        second_moment = 0.99 * second_moment + 0.01 * (gradient + l1_penalty) ** 2
        direction = lr_factor * momentum / (1 - 0.9**step)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters[:-1] = np.maximum(
            parameters[:-1]
            - WEIGHT_STEP * direction[:-1] / scale[:-1].max(initial=1e-12),
            0,
        )
        parameters[-1] -= BIAS_STEP * direction[-1] / scale[-1]
        if len(epoch_risks) == STEPS_PER_EPOCH:
            lr_factor /= (
                1 if np.mean(epoch_risks) < best_risk - MIN_IMPROVEMENT * prior else 2
            )
            best_risk = min(best_risk, np.mean(epoch_risks))
            epoch_risks = []
        if lr_factor < FINAL_LEARNING_RATE_FACTOR:
            return parameters[:-1], float(parameters[-1])


def _mean_loss_and_gradient(
    examples: SparseExamples, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient for negative labels. The loss for positive labels is 1 - loss."""
    scores = sigmoid(examples.margins(parameters[:-1], parameters[-1]))
    margin_gradients = scores * (1 - scores) / examples.count
    weight_gradients = np.bincount(
        examples.columns, margin_gradients[examples.rows], len(parameters) - 1
    )
    return scores.mean(), np.append(weight_gradients, margin_gradients.sum())
