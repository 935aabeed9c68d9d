"""The chain model against all label sequences tried one by one."""

from itertools import product

import numpy as np

from hearth.llm.chains import ChainModel, fit_chains, marginals

LENGTHS = np.array([3, 1, 5, 5, 2])


def chains(rng, labels=3):
    features = rng.integers(0, 6, size=(LENGTHS.sum(), 2)).astype(np.uint64)
    return features, ChainModel(np.arange(5, dtype=np.uint64), rng.normal(size=(5, labels)), rng.normal(size=(labels, labels)))


def paths(scores, follows):
    for path in product(range(scores.shape[1]), repeat=len(scores)):
        yield path, sum(s[y] for s, y in zip(scores, path)) + sum(follows[a, b] for a, b in zip(path, path[1:]))


def test_best_labels_and_marginals():
    features, model = chains(np.random.default_rng(1))
    scores = model.scores(features)
    labels = model.best_labels(features, LENGTHS)
    likely, pairs, whole = marginals(scores, model.follows, LENGTHS)
    expected_pairs, expected_whole = np.zeros((3, 3)), 0.0
    for end, length in zip(np.cumsum(LENGTHS), LENGTHS):
        own = slice(end - length, end)
        found = list(paths(scores[own], model.follows))
        total = np.log(sum(np.exp(s) for _, s in found))
        assert tuple(labels[own]) == max(found, key=lambda x: x[1])[0]
        share = np.zeros((length, 3))
        for path, s in found:
            share[np.arange(length), path] += np.exp(s - total)
            for a, b in zip(path, path[1:]):
                expected_pairs[a, b] += np.exp(s - total)
        assert np.allclose(likely[own], share)
        expected_whole += total
    assert np.allclose(pairs, expected_pairs) and np.isclose(whole, expected_whole)


def test_learns_an_order_that_words_alone_do_not_show():
    # The second of two equal words is label 2, the first one label 1.
    features = np.array([[7], [5], [5], [7]] * 30, np.uint64)
    labels, lengths = np.array([0, 1, 2, 0] * 30), np.full(30, 4)
    model = fit_chains(features, labels, lengths, 3)
    assert (model.best_labels(features, lengths) == labels).all()


def test_no_words():
    none = np.zeros((0, 2), np.uint64)
    model = fit_chains(none, np.zeros(0, int), np.zeros(0, int), 3)
    assert len(model.best_labels(none, np.zeros(0, int))) == 0
    assert (model.best_labels(np.ones((4, 2), np.uint64), np.array([4])) == 0).all()
