"""Gradient-boosted trees in numpy, with monotonic constraints, flattened into node arrays for scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 4
TREES = 60
RATE = 0.2
BINS = 32
LEAST_WEIGHT = 2.0  # of the examples in a leaf
SHRINK = 1.0  # added to that weight, which pulls the values of small leaves to zero


@dataclass(frozen=True)
class Trees:
    """Full binary trees of one depth. Node ``i`` has children ``2i + 1`` and, above its threshold, ``2i + 2``."""

    bias: float
    feature: np.ndarray  # tree × inner node
    threshold: np.ndarray
    value: np.ndarray  # tree × leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        margin, row = np.full(len(x), self.bias), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def _grow(binned: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray, signs: np.ndarray):
    """One tree of Newton steps. ``signs`` has +1 where the score may only rise with a feature, -1 where only fall."""
    inner = 2**DEPTH - 1
    feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(gradient), np.int64)
    step = lambda g, h, at: np.clip(-g / (h + SHRINK), low[at], high[at])
    gain = lambda g, h, v: -(2 * g * v + (h + SHRINK) * v**2)
    for level in range(DEPTH):
        first, count = 2**level - 1, 2**level
        at = np.arange(first, first + count)[:, None]
        best = np.full(count, 1e-6)
        for f in range(binned.shape[1]):
            cell = (node - first) * BINS + binned[:, f]
            g, h = (np.bincount(cell, w, count * BINS).reshape(count, BINS) for w in (gradient, weight))
            gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
            gr, hr = g.sum(1)[:, None] - gl, h.sum(1)[:, None] - hl
            vl, vr = step(gl, hl, at), step(gr, hr, at)
            whole = gain(gl + gr, hl + hr, step(gl + gr, hl + hr, at))
            better = gain(gl, hl, vl) + gain(gr, hr, vr) - whole
            allowed = (hl >= LEAST_WEIGHT) & (hr >= LEAST_WEIGHT) & (signs[f] * (vr - vl) >= 0)
            allowed &= np.arange(BINS - 1) < len(edges[f])
            better = np.where(allowed, better, 0)
            cut = better.argmax(1)
            for i in np.flatnonzero(better.max(1) > best):
                best[i], n = better[i, cut[i]], first + i
                feature[n], threshold[n] = f, edges[f][cut[i]]
                middle = (vl[i, cut[i]] + vr[i, cut[i]]) / 2
                # What lies below keeps to its side of the middle, so that the order holds for whole subtrees.
                for child, side in ((2 * n + 1, signs[f]), (2 * n + 2, -signs[f])):
                    low[child] = max(low[n], middle) if side < 0 else low[n]
                    high[child] = min(high[n], middle) if side > 0 else high[n]
        for n in range(first, first + count):
            if np.isinf(threshold[n]):
                low[2 * n + 1 : 2 * n + 3], high[2 * n + 1 : 2 * n + 3] = low[n], high[n]
        cuts = np.array([np.searchsorted(edges[feature[n]], threshold[n]) if threshold[n] < np.inf else BINS for n in range(first, first + count)])
        node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cuts[node - first])
    g, h = (np.bincount(node - inner, w, inner + 1) for w in (gradient, weight))
    value[:] = step(g, h, np.arange(inner, 2 * inner + 1))
    return feature, threshold, value


def fit(x: np.ndarray, labels: np.ndarray, signs: list[int]) -> Trees:
    """Boost trees on the rows of ``x`` and their 0/1 labels. Without rows every score is 0.5."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    margin, grown = np.full(len(x), bias), []
    if len(x):
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
        binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(x.shape[1])], 1)
    for _ in range(TREES if len(x) else 0):
        p = 1 / (1 + np.exp(-margin))
        feature, threshold, value = _grow(binned, edges, p - labels, p * (1 - p), np.asarray(signs))
        grown.append((feature, threshold, RATE * value))
        one = Trees(0.0, *(np.array([part]) for part in grown[-1]))
        score = one.score(x)
        margin += np.log(score / (1 - score))
    empty = np.zeros((0, 2**DEPTH - 1)), np.zeros((0, 2**DEPTH - 1)), np.zeros((0, 2**DEPTH))
    return Trees(bias, *(np.array([t[i] for t in grown]) if grown else empty[i] for i in range(3)))
