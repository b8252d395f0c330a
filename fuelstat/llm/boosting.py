"""Small gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """All trees in shared arrays: the children of a split node are ``left`` and ``left + 1``; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float


def score(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row, all rows and trees walking down together."""
    node = np.broadcast_to(forest.roots, (len(rows), len(forest.roots)))
    line = np.arange(len(rows))[:, None]
    for _ in range(forest.depth):
        split = forest.left[node] != node
        right = split & (rows[line, forest.feature[node]] > forest.threshold[node])
        node = forest.left[node] + right
    return 1 / (1 + np.exp(-forest.base - forest.value[node].sum(axis=1)))


def fit(
    rows: np.ndarray,
    classes: np.ndarray,
    monotone: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    n_bins: int = 64,
    l2: float = 1.0,
    least_rows: int = 10,
) -> Forest:
    """Trees for logistic loss; ``monotone`` holds +1, -1 or 0 per feature: the score may only rise, only fall, or do both.

    A split on a constrained feature must order its two leaves, and the middle
    between them bounds everything below, so the whole score keeps the order.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    share = np.clip(classes.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    raw = np.full(len(rows), base)
    nodes: list[list[float]] = []  # feature, threshold, left, value
    roots = []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = classes - p, p * (1 - p)
        leaf_value = lambda g, h: g / (h + l2)
        roots.append(len(nodes))
        nodes.append([0, 0.0, len(nodes), 0.0])
        open_nodes = [(roots[-1], np.arange(len(rows)), -np.inf, np.inf, 0)]
        while open_nodes:
            at, members, low, high, level = open_nodes.pop()
            g, h = slope[members], curve[members]
            value = float(np.clip(leaf_value(g.sum(), h.sum()), low, high))
            nodes[at][3] = rate * value
            best = None
            for f, cuts in enumerate(edges if level < depth else []):
                if not len(cuts):
                    continue
                b = binned[members, f]
                sums = [np.cumsum(np.bincount(b, w, len(cuts) + 1)) for w in (g, h, None)]
                (gl, gr), (hl, hr), (nl, nr) = [(s[:-1], s[-1] - s[:-1]) for s in sums]
                vl, vr = np.clip(leaf_value(gl, hl), low, high), np.clip(leaf_value(gr, hr), low, high)
                gain = 2 * vl * gl - vl**2 * (hl + l2) + 2 * vr * gr - vr**2 * (hr + l2)
                fair = (nl >= least_rows) & (nr >= least_rows) & (monotone[f] * (vr - vl) >= 0)
                gain = np.where(fair, gain, -np.inf)
                k = int(gain.argmax())
                if gain[k] > 1e-6 + 2 * value * g.sum() - value**2 * (h.sum() + l2) and (best is None or gain[k] > best[0]):
                    best = (gain[k], f, k, vl[k], vr[k])
            if best is None:
                raw[members] += rate * value
                continue
            _, f, k, vl, vr = best
            left = len(nodes)
            nodes[at][:3] = [f, edges[f][k], left]
            nodes += [[0, 0.0, left, 0.0], [0, 0.0, left + 1, 0.0]]
            middle = (vl + vr) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            right = binned[members, f] > k
            for child, inside, (lo, hi) in zip((left, left + 1), (~right, right), bounds[int(monotone[f])]):
                open_nodes.append((child, members[inside], lo, hi, level + 1))
    feature, threshold, left, value = zip(*nodes)
    return Forest(
        np.array(roots), np.array(feature, int), np.array(threshold), np.array(left, int), np.array(value), depth, base
    )
