"""A linear-chain conditional random field over sparse word features, in numpy.

Many chains are handled at once: they are ordered by length, and each step takes the
next word of every chain that still has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each place in a chain, the words that stand there; chains that end first drop out at the end."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    falling = lengths[order]
    for step in range(int(falling[0]) if len(falling) else 0):
        yield starts[: np.searchsorted(-falling, -step, side="left")] + step


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _log_product(x: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The log of exp(x) times ``factors``, as matrices."""
    top = x.max(axis=1, keepdims=True)
    return np.log(np.exp(x - top) @ factors) + top


class ChainModel:
    """Weights of features for each label, and of each label after another.

    Features are 64-bit names; those that were not met in training count for nothing.
    """

    def __init__(self, names: np.ndarray, weights: np.ndarray, follows: np.ndarray):
        self.names, self.weights, self.follows = names, weights, follows

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The score of each label at each word of ``features(words, features)``."""
        total = np.zeros((len(features), self.weights.shape[1]))
        if len(self.names):
            for column in features.T:
                at = np.minimum(np.searchsorted(self.names, column), len(self.names) - 1)
                total += np.where((self.names[at] == column)[:, None], self.weights[at], 0)
        return total

    def best_labels(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of chains whose words follow each other in ``features``."""
        return self.best_path(self.scores(features), lengths)

    def undecided(self, scores: np.ndarray) -> np.ndarray:
        """Whether a word's label depends on the words around it.

        At the others label 0 leads by more than any neighbours could add to another label, so the
        best path takes 0 there. It can be cut at such a word, if each part keeps the word itself.
        """
        into = np.maximum((self.follows - self.follows[:, :1]).max(axis=0), 0)
        onward = np.maximum((self.follows - self.follows[:1]).max(axis=1), 0)
        return (scores[:, 1:] + (into + onward)[1:] >= scores[:, :1]).any(axis=1)

    def best_path(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The labels that add up to most, with ``follows`` between neighbours of a chain, by the Viterbi algorithm."""
        best = scores.copy()
        back = np.zeros(best.shape, np.int8)
        steps = list(_steps(lengths))
        for now in steps[1:]:
            through = best[now - 1][:, :, None] + self.follows
            back[now] = through.argmax(axis=1)
            best[now] += through.max(axis=1)
        labels = best.argmax(axis=1)  # right for last words; the others follow from the next one
        for now in reversed(steps[1:]):
            labels[now - 1] = back[now, labels[now]]
        return labels


def marginals(scores: np.ndarray, follows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """How likely each label is at each word, the expected number of each pair of labels, and the log of all paths' sum."""
    steps, ahead, behind = list(_steps(lengths)), scores.copy(), np.zeros_like(scores)
    factors = np.exp(follows)
    for now in steps[1:]:
        ahead[now] += _log_product(ahead[now - 1], factors)
    for now in reversed(steps[1:]):
        behind[now - 1] = _log_product(scores[now] + behind[now], factors.T)
    whole = _log_sum(ahead + behind, axis=1)
    later = np.concatenate([np.zeros(0, np.int64), *steps[1:]])
    top = ahead[later - 1].max(axis=1, keepdims=True)
    pairs = factors * (np.exp(ahead[later - 1] - top).T @ np.exp(scores[later] + behind[later] + top - whole[later, None]))
    return np.exp(ahead + behind - whole[:, None]), pairs, float(whole[steps[0]].sum()) if steps else 0.0


def fit_chains(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_labels: int, rounds: int = 80, penalty: float = 0.05) -> ChainModel:
    """The model that makes the given labels likeliest, less ``penalty`` times half the squared weights.

    Without any words the model has no weights and always answers label 0.
    """
    names, at = np.unique(features, return_inverse=True)
    at = at.reshape(features.shape)
    order = np.argsort(at, axis=None, kind="stable")
    words, first = order // max(features.shape[1], 1), np.searchsorted(at.ravel()[order], np.arange(len(names)))
    weights, follows = np.zeros((len(names), n_labels)), np.zeros((n_labels, n_labels))
    if not len(names):
        return ChainModel(names, weights, follows)
    truth = np.eye(n_labels)[labels]
    later = np.ones(len(labels), bool)
    later[np.cumsum(lengths) - lengths] = False
    seen = np.zeros_like(follows)
    np.add.at(seen, (labels[np.flatnonzero(later) - 1], labels[later]), 1)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (weights, follows)]
    for turn in range(1, rounds + 1):
        likely, pairs, _ = marginals(weights[at].sum(axis=1), follows, lengths)
        slopes = np.add.reduceat((truth - likely)[words], first, axis=0) - penalty * weights, seen - pairs - penalty * follows
        for w, slope, (mean, square) in zip((weights, follows), slopes, moments):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            w += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return ChainModel(names, weights, follows)
