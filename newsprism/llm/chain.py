"""A linear-chain conditional random field with two labels, fitted and applied with numpy.

Each position of a sequence has a fixed number of features, given as indices
into one weight table. Sequences of any length are handled together: they are
laid out position by position, longest first, so that a forward or backward
step is one operation over all sequences that are still running.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


#: Positions whose features or steps are worked on at once while fitting.
POSITIONS_AT_ONCE = 1 << 17


class Chain(NamedTuple):
    weights: np.ndarray      #: evidence for label 1 by feature
    transitions: np.ndarray  #: 2 x 2 log potentials, from row to column


class Layout(NamedTuple):
    place: np.ndarray   #: flat index of every position in step order
    counts: np.ndarray  #: sequences still running at each step
    first: np.ndarray   #: flat start of each step


def layout(lengths: np.ndarray) -> Layout:
    lengths = np.asarray(lengths, np.int64)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    longest = int(lengths.max(initial=0))
    counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))[:longest]
    first = np.cumsum(counts) - counts
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return Layout(first[step] + np.repeat(rank, lengths), counts, first)


def _sweep(evidence: np.ndarray, transitions: np.ndarray, steps: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Odds of label 1 against 0 from the left (own evidence included) and from the right, in step order."""
    t = np.exp(transitions)
    odds = np.exp(np.clip(evidence, -30, 30))
    left, right = odds.copy(), np.ones(len(odds))
    for k in range(1, len(steps.counts)):
        a, n, b = steps.first[k], steps.counts[k], steps.first[k - 1]
        was = left[b: b + n]
        left[a: a + n] *= (t[0, 1] + t[1, 1] * was) / (t[0, 0] + t[1, 0] * was)
    for k in range(len(steps.counts) - 2, -1, -1):
        a, n, b = steps.first[k], steps.counts[k + 1], steps.first[k + 1]
        ahead = right[b: b + n] * odds[b: b + n]
        right[a: a + n] = (t[1, 0] + t[1, 1] * ahead) / (t[0, 0] + t[0, 1] * ahead)
    return left, right


def marginals(transitions: np.ndarray, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Probability of label 1 at every position, by the forward-backward algorithm.

    ``evidence`` is the sum of a position's feature weights.
    """
    if not len(evidence):
        return np.zeros(0)
    steps = layout(lengths)
    ordered = np.empty(len(evidence))
    ordered[steps.place] = evidence
    left, right = _sweep(ordered, transitions, steps)
    odds = (left * right)[steps.place]
    return odds / (1 + odds)


def total_weights(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum of the weights of each position's features."""
    total = weights[features[:, 0]]
    for column in features.T[1:]:
        total += weights[column]
    return total


def _totals_by_feature(features: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of the positions that have a feature."""
    total = np.zeros(size)
    for k in range(0, len(features), POSITIONS_AT_ONCE):
        some = features[k: k + POSITIONS_AT_ONCE]
        np.add.at(total, some.ravel(), np.repeat(values[k: k + POSITIONS_AT_ONCE], some.shape[1]))
    return total


def _joint(t: np.ndarray, left: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Expected number of steps from each label to each, by the odds on both sides of the steps."""
    total = np.zeros((2, 2))
    for k in range(0, len(left), POSITIONS_AT_ONCE):
        a, b = left[k: k + POSITIONS_AT_ONCE], ahead[k: k + POSITIONS_AT_ONCE]
        joint = np.array([[np.full(len(a), t[0, 0]), t[0, 1] * b], [t[1, 0] * a, t[1, 1] * a * b]])
        total += (joint / joint.sum((0, 1))).sum(2)
    return total


def fit(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, size: int,
        rounds: int = 40, rate: float = 0.25, decay: float = 1e-5) -> Chain:
    """Weights of highest likelihood for labelled sequences, by full-batch gradient steps of adapted size."""
    steps = layout(lengths)
    order = np.empty_like(steps.place)
    order[steps.place] = np.arange(len(order))
    features, labels = features[order], np.asarray(labels, np.float64)[order]
    later = np.arange(steps.counts[0], len(labels)) if len(steps.counts) else np.zeros(0, np.int64)
    before = later - np.repeat(steps.counts[:-1], steps.counts[1:]) if len(later) else later
    # gradients are means over positions, so that steps do not depend on the size of the sample
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[before].astype(int), labels[later].astype(int)), 1)
    weights, transitions = np.zeros(size), np.zeros((2, 2))
    moments = [np.zeros(size), np.zeros(size), np.zeros((2, 2)), np.zeros((2, 2))]
    for k in range(1, rounds + 1):
        evidence = total_weights(weights, features)
        left, right = _sweep(evidence, transitions, steps)
        odds = left * right
        p = odds / (1 + odds)
        slope = _totals_by_feature(features, labels - p, size) / len(labels) - decay * weights
        t, ahead = np.exp(transitions), right[later] * np.exp(np.clip(evidence[later], -30, 30))
        joint = _joint(t, left[before], ahead)
        change = (seen - joint) / max(len(labels), 1) - decay * transitions
        for value, gradient, m, v in ((weights, slope, *moments[:2]), (transitions, change, *moments[2:])):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient ** 2 - v)
            value += rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-9)
    return Chain(weights.astype(np.float32), transitions)


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 25) -> np.ndarray:
    """Intercept and weights of a logistic regression by Newton's method; constant labels give the smoothed rate."""
    design = np.c_[np.ones(len(inputs)), inputs]
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = logistic(weights, inputs)
        curve = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + ridge * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, design.T @ (labels - p) - ridge * weights), -5, 5)
    return weights


def logistic(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + inputs @ weights[1:], -35, 35)))
