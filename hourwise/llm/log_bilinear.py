"""A log-bilinear model in numpy: the words before a place predict the unit (a word or class of words) at it.

The prediction is a weighted sum of the vectors of the CONTEXT units before. Its inner products with the vectors
of all units would take too long in a large vocabulary, so units lie in about as many groups as a group has
members: one product gives the group, another the unit within it, and both are normalised over all choices.
"""

from __future__ import annotations

import numpy as np

CONTEXT, SIZE = 3, 32
#: Made-up units for each true one in noise-contrastive estimation.
NOISE = 8
#: Places that are scored at once.
BATCH = 2048
#: Rows of a matrix that are multiplied at once: so few that no product starts threads beside those of Spark's tasks.
ROWS = 56


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right, a few rows at a time."""
    whole = len(left) // ROWS * ROWS
    if whole <= ROWS:
        return left @ right
    found = np.empty((len(left), right.shape[1]), np.float32)
    np.matmul(left[:whole].reshape(-1, ROWS, left.shape[1]), right, out=found[:whole].reshape(-1, ROWS, right.shape[1]))
    np.matmul(left[whole:], right, out=found[whole:])
    return found


def _inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left.T @ right, a few rows at a time."""
    whole = len(left) // ROWS * ROWS
    if whole <= ROWS:
        return left.T @ right
    blocks = np.matmul(left[:whole].reshape(-1, ROWS, left.shape[1]).transpose(0, 2, 1), right[:whole].reshape(-1, ROWS, right.shape[1]))
    return blocks.sum(0) + left[whole:].T @ right[whole:]


def grouped(profiles: np.ndarray) -> list[np.ndarray]:
    """Units in groups of equal size with similar profiles, halved again and again across their widest spread."""
    groups = [np.arange(len(profiles))]
    for _ in range(int(round(np.log2(len(profiles)) / 2))):
        halves = []
        for own in groups:
            around = profiles[own] - profiles[own].mean(0)
            widest = np.linalg.eigh(around.T @ around)[1][:, -1]
            halves += np.array_split(own[np.argsort(around @ widest, kind="stable")], 2)
        groups = halves
    return groups


def contexts(units: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The CONTEXT units before each one, nearest first; `end` stands before a text's first unit."""
    place = np.arange(len(units)) - np.repeat(first[:-1], np.diff(first))
    return np.stack([np.where(place < back, end, np.roll(units, back)) for back in range(1, CONTEXT + 1)])


class Model:
    """All numbers lie in one array, `state`, so that copies trained apart can be averaged.

    Units are numbered group by group. `bounds` holds each group's first unit, `share` how frequent each unit is.
    """

    def __init__(self, bounds: np.ndarray, share: np.ndarray, state: np.ndarray | None = None) -> None:
        self.bounds, self.share, self.groups = bounds, share, len(bounds) - 1
        self.group = np.repeat(np.arange(self.groups), np.diff(bounds))
        group_share = np.add.reduceat(share, bounds[:-1])
        self.group_noise = (NOISE * group_share).astype(np.float32)
        self.noise = (NOISE * share / group_share[self.group]).astype(np.float32)
        shapes = [(len(share), SIZE), (CONTEXT, SIZE), (self.groups, SIZE + 1), (len(share), SIZE + 1), (len(share),), (self.groups,), (len(share),)]
        edges = np.cumsum([0, *(int(np.prod(x)) for x in shapes)])
        self.state = np.zeros(edges[-1], np.float32) if state is None else state.copy()
        views = [self.state[a:b].reshape(x) for a, b, x in zip(edges, edges[1:], shapes, strict=False)]
        self.before, self.weights, self.of_groups, self.of_units, *self.squares = views
        if state is None:
            self.before[:] = np.random.default_rng(7).normal(0, 0.1, self.before.shape)
            self.weights[:] = CONTEXT**-0.5
            self.of_groups[:, -1], self.of_units[:, -1] = np.log(self.group_noise / NOISE), np.log(self.noise / NOISE)
            for x in self.squares:
                x[:] = 0.1

    def __reduce__(self) -> tuple:
        return Model, (self.bounds, self.share, self.state)

    def _predicted(self, context: np.ndarray) -> np.ndarray:
        found = np.ones((context.shape[1], SIZE + 1), np.float32)
        found[:, :-1] = sum(self.before.take(x, 0) * by for x, by in zip(context, self.weights, strict=True))
        return found

    @staticmethod
    def _slope(predicted: np.ndarray, vectors: np.ndarray, noise: np.ndarray, true: np.ndarray) -> np.ndarray:
        """How the estimate's objective changes with each score; the mean over all noise is taken exactly."""
        found = _product(predicted, vectors.T)
        found -= np.log(noise)
        np.clip(found, -30, 30, out=found)
        np.negative(found, out=found)
        np.exp(found, out=found)
        found += 1
        np.divide(-noise, found, out=found)
        rows = np.arange(len(true))
        found[rows, true] += 1 + found[rows, true] / noise[true]
        return found

    def _step(self, vectors: np.ndarray, squares: np.ndarray, slope: np.ndarray, rate: float) -> None:
        squares += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        vectors += rate * slope / np.sqrt(squares)[:, None]

    def learn(self, context: np.ndarray, units: np.ndarray, rate: float) -> None:
        """Steps of noise-contrastive estimation, scaled by past slopes; each takes as many places as there are units."""
        size = max(len(self.share), 512)
        for at in range(0, len(units), size):
            order = at + np.argsort(units[at : at + size])
            self._learn_batch(context[:, order], units[order], rate)

    def _learn_batch(self, context: np.ndarray, units: np.ndarray, rate: float) -> None:
        predicted, group = self._predicted(context), self.group[units]
        slope = self._slope(predicted, self.of_groups, self.group_noise, group)
        back = _product(slope, self.of_groups)
        self._step(self.of_groups, self.squares[1], _inner_product(slope, predicted), rate)
        edges = np.searchsorted(group, np.arange(self.groups + 1))
        for i in np.flatnonzero(np.diff(edges)):
            rows, own = slice(edges[i], edges[i + 1]), slice(self.bounds[i], self.bounds[i + 1])
            slope = self._slope(predicted[rows], self.of_units[own], self.noise[own], units[rows] - self.bounds[i])
            back[rows] += _product(slope, self.of_units[own])
            self._step(self.of_units[own], self.squares[2][own], _inner_product(slope, predicted[rows]), rate)
        back = back[:, :-1]
        size = np.einsum("ij,ij->i", back, back) / SIZE
        for x, by in zip(context, self.weights, strict=True):
            np.add.at(self.squares[0], x, size * (by @ by / SIZE))
            change = back * (rate * by)
            change /= np.sqrt(self.squares[0][x])[:, None]
            np.add.at(self.before.reshape(-1), (x[:, None] * SIZE + np.arange(SIZE)).reshape(-1), change.reshape(-1))

    def log_probabilities(self, context: np.ndarray, units: np.ndarray) -> np.ndarray:
        """log10 P(unit | units before) for each place."""
        order = np.argsort(units)
        context, units = context[:, order], units[order]
        group, found = self.group[units], np.empty(len(units))
        edges = np.searchsorted(group, np.arange(self.groups + 1))
        for i in np.flatnonzero(np.diff(edges)):
            own = slice(self.bounds[i], self.bounds[i + 1])
            for at in range(edges[i], edges[i + 1], BATCH):
                rows = slice(at, min(at + BATCH, edges[i + 1]))
                predicted = self._predicted(context[:, rows])
                found[order[rows]] = _normalised(_product(predicted, self.of_groups.T), group[rows]) + _normalised(_product(predicted, self.of_units[own].T), units[rows] - self.bounds[i])
        return found / np.log(10)


def _normalised(scores: np.ndarray, true: np.ndarray) -> np.ndarray:
    scores -= scores.max(1, keepdims=True)
    own = scores[np.arange(len(true)), true]
    np.exp(scores, out=scores)
    return own - np.log(scores.sum(1))
