"""Gradient-boosted trees for a yes/no label, with monotonic constraints.

Training runs in numpy on a bounded sample. The fitted trees are flattened
into arrays of equal shape, one row per tree, so scoring walks all rows down
one level of a tree at a time instead of visiting nodes one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BINS = 48


@dataclass(frozen=True)
class BoostedTrees:
    """``features`` and ``thresholds`` hold inner nodes in level order, ``leaves`` the last level."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of a positive label for each row; a missing value (NaN) goes left."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


@dataclass
class _Split:
    gain: float
    feature: int
    bin: int
    left: float
    right: float


def _leaf(gradient, hessian, low, high, ridge):
    return np.clip(-gradient / (hessian + ridge), low, high)


def _best_split(binned, gradient, hessian, n_bins, signs, low, high, ridge, min_weight):
    best = None
    total_g, total_h = gradient.sum(), hessian.sum()

    def loss(value, g, h):
        return g * value + 0.5 * (h + ridge) * value * value

    whole = loss(_leaf(total_g, total_h, low, high, ridge), total_g, total_h)
    for f, sign in enumerate(signs):
        g = np.bincount(binned[:, f], gradient, n_bins).cumsum()[:-1]
        h = np.bincount(binned[:, f], hessian, n_bins).cumsum()[:-1]
        left, right = _leaf(g, h, low, high, ridge), _leaf(total_g - g, total_h - h, low, high, ridge)
        gain = whole - loss(left, g, h) - loss(right, total_g - g, total_h - h)
        allowed = (h >= min_weight) & (total_h - h >= min_weight) & (sign * (right - left) >= 0)
        gain = np.where(allowed, gain, 0.0)
        at = int(gain.argmax())
        if gain[at] > 1e-6 and (best is None or gain[at] > best.gain):
            best = _Split(float(gain[at]), f, at, float(left[at]), float(right[at]))
    return best


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: tuple[int, ...],
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    ridge: float = 1.0,
    min_weight: float = 2.0,
) -> BoostedTrees:
    """Fit trees on ``rows`` (one column per feature) and 0/1 ``labels``.

    ``monotone`` has one sign per feature: with +1 the score never falls as
    the feature grows, with -1 it never rises, with 0 it is free. A split on a
    constrained feature also bounds everything below it, so the constraint
    holds for whole trees. With a single class, or no rows, there are no trees.
    """
    labels = labels.astype(float)
    share = (labels.sum() + 1) / (len(labels) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    features, thresholds, leaves = [], [], []
    if len(labels) and 0 < labels.sum() < len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, MAX_BINS)[:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)], axis=1)
        scores = np.full(len(labels), base)
        for _ in range(n_trees):
            chance = 1 / (1 + np.exp(-scores))
            gradient, hessian = chance - labels, chance * (1 - chance)
            feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
            leaf, update = np.zeros(inner + 1), np.zeros(len(labels))
            todo = [(0, np.arange(len(labels)), -np.inf, np.inf)]
            while todo:
                node, members, low, high = todo.pop()
                g, h = gradient[members], hessian[members]
                if node >= inner:
                    leaf[node - inner] = rate * _leaf(g.sum(), h.sum(), low, high, ridge)
                    update[members] = leaf[node - inner]
                    continue
                split = _best_split(binned[members], g, h, MAX_BINS + 1, monotone, low, high, ridge, min_weight)
                if split is None:
                    todo.append((2 * node + 1, members, low, high))
                    continue
                feature[node] = split.feature
                at = cuts[split.feature]
                threshold[node] = at[split.bin] if split.bin < len(at) else np.inf
                right = binned[members, split.feature] > split.bin
                sign, middle = monotone[split.feature], (split.left + split.right) / 2
                todo.append((2 * node + 1, members[~right], middle if sign < 0 else low, middle if sign > 0 else high))
                todo.append((2 * node + 2, members[right], middle if sign > 0 else low, middle if sign < 0 else high))
            scores += update
            features.append(feature)
            thresholds.append(threshold)
            leaves.append(leaf)
    shape = (len(leaves), inner)
    return BoostedTrees(
        base,
        np.array(features, dtype=np.int64).reshape(shape),
        np.array(thresholds, dtype=float).reshape(shape),
        np.array(leaves, dtype=float).reshape(len(leaves), inner + 1),
    )
