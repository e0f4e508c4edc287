"""Small-sample learners fitted inside Spark tasks.

The feature-set search fits thousands of models on matrices of a few dozen
rows. Spark spreads those fits over tasks (one task per feature set, model
and replicate); inside a task these NumPy routines fit the folds:

* ``fit_logistic``: L2-penalised logistic regression, objective
  0.5 * |w|^2 + C * sum log(1 + exp(-y' (b + w.x))) with an unpenalised
  intercept, solved by Newton's method with step halving.
* ``fit_forest``: a random forest of Gini classification trees, each grown
  on a bootstrap sample with sqrt(p) candidate features per split; the
  probability is the mean of the trees' leaf class-1 shares.
"""

from __future__ import annotations

import numpy as np


def _log1pexp(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def fit_logistic(X: np.ndarray, y: np.ndarray, C: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-10) -> np.ndarray:
    """Coefficients [w..., b] of the penalised logistic regression."""
    n, p = X.shape
    Xa = np.hstack([X, np.ones((n, 1))])
    s = np.where(y > 0, 1.0, -1.0)
    reg = np.full(p + 1, 1.0 / C)
    reg[-1] = 0.0
    beta = np.zeros(p + 1)

    def objective(b):
        return 0.5 * np.sum(reg * b * b) + np.sum(_log1pexp(-s * (Xa @ b)))

    current = objective(beta)
    for _ in range(max_iter):
        z = Xa @ beta
        prob = 1.0 / (1.0 + np.exp(-z))
        grad = reg * beta + Xa.T @ (prob - (y > 0))
        hess = (Xa * (prob * (1.0 - prob))[:, None]).T @ Xa + np.diag(reg + 1e-12)
        step = np.linalg.solve(hess, grad)
        t = 1.0
        while True:
            candidate = beta - t * step
            value = objective(candidate)
            if value <= current or t < 1e-10:
                break
            t *= 0.5
        beta, current = candidate, value
        if np.max(np.abs(t * step)) < tol:
            break
    return beta


def predict_logistic(beta: np.ndarray, X: np.ndarray) -> np.ndarray:
    """Class-1 probabilities."""
    z = X @ beta[:-1] + beta[-1]
    return 1.0 / (1.0 + np.exp(-z))


class Forest:
    """Trees stored as complete binary trees: node k has children 2k+1 and 2k+2.

    ``feature[t, k]`` is -1 at a leaf; ``value[t, k]`` is the node's class-1
    share of the (bootstrap-weighted) training rows.
    """

    def __init__(self, n_trees: int, max_depth: int):
        size = 2 ** (max_depth + 1) - 1
        self.max_depth = max_depth
        self.feature = np.full((n_trees, size), -1, dtype=np.int64)
        self.threshold = np.zeros((n_trees, size))
        self.value = np.zeros((n_trees, size))

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Mean over trees of the leaf class-1 share."""
        n_trees = self.feature.shape[0]
        node = np.zeros((n_trees, len(X)), dtype=np.int64)
        trees = np.arange(n_trees)[:, None]
        rows = np.arange(len(X))[None, :]
        for _ in range(self.max_depth):
            feat = self.feature[trees, node]
            inner = feat >= 0
            go_right = X[rows, np.where(inner, feat, 0)] > self.threshold[trees, node]
            node = np.where(inner, 2 * node + 1 + go_right, node)
        return self.value[trees, node].mean(axis=0)


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 100, max_depth: int = 5,
               seed: int = 42, max_cells: int = 1_000_000) -> tuple[Forest, np.ndarray]:
    """Random forest of Gini trees; returns the forest and normalised importances.

    Trees are grown in blocks whose working arrays (eight or so of trees x
    rows) stay below ``max_cells`` elements, so that they fit the processor's cache. Each tree has a
    generator of its own, so the blocks do not change the forest.
    """
    X = np.asarray(X, dtype=float)
    n, p = X.shape
    per_tree = 8 * max(n, 1)
    block = int(max(1, min(n_trees, max_cells // per_tree)))
    forest = Forest(n_trees, max_depth)
    raw = np.zeros((n_trees, p))
    columns = np.ascontiguousarray(X.T)
    ranked = _ranked(columns)
    for start in range(0, n_trees, block):
        stop = min(n_trees, start + block)
        part, imp = _grow_block(columns, ranked, y, max_depth, [np.random.default_rng([seed, t]) for t in range(start, stop)])
        forest.feature[start:stop], forest.threshold[start:stop], forest.value[start:stop] = \
            part.feature, part.threshold, part.value
        raw[start:stop] = imp
    per = raw.sum(axis=1, keepdims=True)
    normalised = np.where(per > 0, raw / np.where(per > 0, per, 1.0), 0.0)
    total_imp = normalised.sum(axis=0)
    if total_imp.sum() > 0:
        total_imp = total_imp / total_imp.sum()
    return forest, total_imp


def _ranked(columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each feature's values in order without repeats, and each row's place among them.

    Nothing is split off above the largest finite value, so whatever lies there shares its place.
    """
    values, ranks = [], np.zeros(columns.shape, dtype=np.int64)
    for column, places in zip(columns, ranks):
        order = np.argsort(column)
        ordered = column[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
        values.append(ordered[new & (ordered < np.inf)])
        places[order] = np.minimum(np.cumsum(new) - 1, max(len(values[-1]) - 1, 0))
    return values, ranks


def _grow_block(columns: np.ndarray, ranked: tuple[list[np.ndarray], np.ndarray], y: np.ndarray, max_depth: int,
                rngs: list[np.random.Generator]) -> tuple[Forest, np.ndarray]:
    """Grow one tree per generator together; returns them with raw per-tree impurity decreases.

    All trees grow together, one depth level at a time. For each candidate
    feature of a level, the rows of all open nodes are sorted once, by node and
    value; running class counts then give the weighted Gini of both children
    at every split. So a level costs the same however many nodes it has.
    """
    y = (np.asarray(y) > 0).astype(float)
    (p, n), n_trees = columns.shape, len(rngs)
    values, ranks = ranked
    max_features = max(1, int(np.sqrt(p)))
    draws = np.stack([rng.integers(0, n, n) for rng in rngs])
    weights = np.bincount((draws + n * np.arange(n_trees)[:, None]).ravel(), minlength=n_trees * n)
    drawn = np.flatnonzero(weights)
    # the drawn rows of each tree that are in a node of the current level, and which node that is
    t, row = np.divmod(drawn, n)
    w = weights[drawn].astype(float)
    packed_w = (w * 2 + y[row]).astype(np.int64)
    position = np.zeros(len(drawn), dtype=np.int64)
    drawn_bits, rank_bits = int(packed_w.max()).bit_length(), int(n).bit_length()
    shifted = {kind: (ranks << drawn_bits).astype(kind).ravel() for kind in (np.int32, np.int64)
               if kind is np.int64 or rank_bits + drawn_bits < 31}
    forest = Forest(n_trees, max_depth)
    importance = np.zeros((n_trees, p))
    for depth in range(max_depth + 1):
        first = 2 ** depth - 1
        level = np.arange(first, 2 * first + 1)
        node = t * len(level) + position - first
        in_nodes = lambda amount: np.bincount(node, amount, n_trees * len(level)).reshape(n_trees, len(level))
        total, positive, distinct = in_nodes(w), in_nodes(w * y[row]), in_nodes(None)
        forest.value[:, level] = np.where(total > 0, positive / np.maximum(total, 1e-300), 0.0)
        if depth == max_depth:
            break
        keys = np.stack([rng.random((len(level), p)) for rng in rngs])
        open_t, open_k = np.nonzero((total > 0) & (positive > 0) & (positive < total) & (distinct >= 2))
        if len(open_t) == 0:
            break
        order = np.argsort(keys[open_t, open_k], axis=1)
        tot, pos = total[open_t, open_k], positive[open_t, open_k]
        best_child = np.full(len(open_t), np.inf)
        best_feat = np.full(len(open_t), -1)
        best_thr = np.zeros(len(open_t))
        place = np.full(n_trees * len(level), -1)
        place[open_t * len(level) + open_k] = np.arange(len(open_t))
        for start in range(0, p, max_features):
            todo = best_feat < 0
            if not todo.any():
                break
            slot = place[node]
            used = (slot >= 0) & todo[slot]
            slot, rows, packed_rows = slot[used], row[used], packed_w[used]
            # node, value, times drawn and class as one number, as plain numbers sort fastest
            kind = np.int32 if len(open_t) << rank_bits + drawn_bits < 2 ** 31 else np.int64
            base = (slot << rank_bits + drawn_bits | packed_rows).astype(kind)
            sizes = np.bincount(slot, minlength=len(open_t))
            shown = np.flatnonzero(sizes)
            sizes = sizes[shown]
            starts = np.cumsum(sizes) - sizes
            each = lambda a: np.repeat(a, sizes)
            # whatever the feature, the sorted rows of a node take the same places: all drawn before it and up to its end
            n_end, p_end = np.cumsum(tot[shown]), np.cumsum(pos[shown])
            n_before, p_before, n_end, p_end = (each(a) for a in (n_end - tot[shown], p_end - pos[shown], n_end, p_end))
            for feats in order[:, start:start + max_features].T:
                packed = shifted[kind].take((feats * n)[slot] + rows)
                packed |= base
                packed.sort()
                ws = packed >> 1 & (1 << drawn_bits - 1) - 1
                n_run, p_run = (np.cumsum(a, dtype=float) for a in (ws, ws * (packed & 1)))
                child = _impurity(n_run - n_before, p_run - p_before)
                with np.errstate(divide="ignore", invalid="ignore"):
                    child += _impurity(np.subtract(n_end, n_run, out=n_run), np.subtract(p_end, p_run, out=p_run))
                np.copyto(child[:-1], np.inf, where=(packed[1:] ^ packed[:-1]) < 1 << drawn_bits)
                child[starts + sizes - 1] = np.inf
                least = np.minimum.reduceat(child, starts)
                better = least < best_child[shown]
                at = np.flatnonzero(child == each(np.where(better, least, np.nan)))
                hit, k = np.unique(packed[at] >> rank_bits + drawn_bits, return_index=True)
                at, f = at[k], feats[hit]
                best_child[hit], best_feat[hit] = child[at], f
                low, high = (packed[i] >> drawn_bits & (1 << rank_bits) - 1 for i in (at, at + 1))
                best_thr[hit] = [0.5 * (values[c][a] + values[c][b]) for c, a, b in zip(f, low, high)]
        best_gain = 2.0 * pos * (tot - pos) / tot - best_child
        split = best_feat >= 0
        t_s, k_s = open_t[split], level[open_k[split]]
        f_s, thr_s = best_feat[split], best_thr[split]
        forest.feature[t_s, k_s] = f_s
        forest.threshold[t_s, k_s] = thr_s
        np.add.at(importance, (t_s, f_s), best_gain[split])
        moving = forest.feature[t, position] >= 0
        t, row, w, packed_w, position = (a[moving] for a in (t, row, w, packed_w, position))
        right = columns.ravel().take(forest.feature[t, position] * n + row) > forest.threshold[t, position]
        position = 2 * position + 1 + right
    return forest, importance


def _impurity(count: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weighted Gini impurity of nodes with ``count`` rows, ``positive`` of them of class 1; uses up ``positive``."""
    result = count - positive
    result *= positive
    result *= 2.0
    result /= count
    return result


def predict_forest(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Mean over trees of the leaf class-1 share."""
    return forest.predict(np.asarray(X, dtype=float))
