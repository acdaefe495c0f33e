"""A linear-chain conditional random field over tokens with categorical features.

A labelling of a sequence scores the sum of each token's feature weights and of the weights
between neighbouring labels.  Label 0 means outside.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class ChainField(NamedTuple):
    """``weights[f][v]`` are the label scores of value ``v`` of feature ``f``; ``steps[a, b]`` scores label ``b`` after ``a``."""

    weights: list[np.ndarray]
    steps: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Label scores of tokens, whose features are the last axis."""
        return sum(w[features[..., f]] for f, w in enumerate(self.weights))


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit_chain_field(features: np.ndarray, labels: np.ndarray, sizes: list[int], n_labels: int, rounds: int = 80, rate: float = 0.5, decay: float = 1e-3) -> ChainField:
    """Maximise the likelihood of ``labels`` (sequences by tokens) by adaptive gradient steps.

    ``features`` has one more axis; feature ``f`` takes values below ``sizes[f]``.
    """
    field = ChainField([np.zeros((n, n_labels)) for n in sizes], np.zeros((n_labels, n_labels)))
    count, length = labels.shape
    if not count:
        field.weights[0][:, 0] = 1e3  # nothing seen: everything is outside
        return field
    hot = np.eye(n_labels)[labels]
    squares = [np.full(w.shape, 1e-6) for w in (*field.weights, field.steps)]
    for _ in range(rounds):
        scores = field.scores(features)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + field.steps, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(field.steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        error = hot - np.exp(ahead + behind - total)
        joint = np.exp(ahead[:, :-1, :, None] + field.steps + (scores + behind)[:, 1:, None, :] - total[..., None])
        slopes = [np.stack([np.bincount(features[..., f].ravel(), error[..., k].ravel(), n) for k in range(n_labels)], 1) for f, n in enumerate(sizes)]
        slopes.append(np.einsum("nta,ntb->ab", hot[:, :-1], hot[:, 1:]) - joint.sum(axis=(0, 1)))
        for weight, slope, square in zip((*field.weights, field.steps), slopes, squares, strict=True):
            slope = slope / count - decay * weight
            square += slope**2
            weight += rate * slope / np.sqrt(square)
    return field


def viterbi(field: ChainField, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Best labels of sequences laid end to end, each between outside tokens; ``begins`` holds their first positions."""
    lengths = np.diff(np.append(begins, len(scores)))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    came = np.zeros(scores.shape, np.int64)
    labels = np.zeros(len(scores), np.int64)
    best = field.steps[0] + scores[begins]
    last = best.copy()
    for t in range(1, int(lengths.max(initial=0))):
        alive = int(np.searchsorted(-lengths, -t, side="left"))
        paths = best[:alive, :, None] + field.steps
        came[begins[:alive] + t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[begins[:alive] + t]
        last[:alive] = best
    now = (last + field.steps[:, 0]).argmax(axis=1)
    for t in range(int(lengths.max(initial=0)) - 1, -1, -1):
        alive = int(np.searchsorted(-lengths, -t, side="left"))
        at = begins[:alive] + t
        labels[at] = now[:alive]
        now[:alive] = came[at, now[:alive]]
    return labels
