"""Whitened vectors: uncorrelated components of unit variance, from a distributed covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.vectors import usable
from fraglens.session import persist_table, ship_package

COMPONENTS = 16
ROUNDS = 16
#: How many times the error bound eigenvalues must lie apart to be corrected one by one.
APART = 16
ROWS_AT_ONCE = 1 << 13
#: Share of the total variance below which a component counts as having none.
NO_VARIANCE = 1e-13


def eigenvectors(matrix: np.ndarray, depth: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Eigenvectors in single precision are corrected by products of matrices in extended precision, which
    doubles the right digits each round (Ogita and Aishima's iteration). Where eigenvalues lie too close for that
    correction, the vectors are turned inside the space that they span by solving the small matrix there,
    scaled to its own size.
    """
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(a))
    for _ in range(ROUNDS):
        r, s = one - x.T @ x, x.T @ (a @ x)
        # the two halves must agree to the last digit, as small gaps magnify their difference
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = s.diagonal() / (1 - r.diagonal())
        off = s - np.diag(values)
        limit = 2 * APART * (np.linalg.norm(off.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
        gap = values - values[:, None]
        close = np.abs(gap) <= limit
        change = np.where(close, r / 2, (s + values * r) / np.where(close, 1, gap))
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        turned = 0.0
        for group in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > limit) + 1):
            if len(group) > 1 and depth:
                inner = x[:, group].T @ (a @ x[:, group])
                inner = (inner + inner.T) / 2 - np.eye(len(group)) * values[group].mean()
                if np.abs(inner - np.diag(inner.diagonal())).max() > np.finfo(float).eps / 64:
                    x[:, group] = x[:, group] @ eigenvectors(inner, depth - 1)[1]
                    turned = 1.0
        if max(turned, np.abs(change).max()) < np.finfo(float).eps / 16:
            break
    for _ in range(2):  # turning equal eigenvalues may leave angles that are not quite right
        x = x @ (3 * one - x.T @ x) / 2
    values = (x * (a @ x)).sum(axis=0) / (x * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), (x / np.sqrt((x * x).sum(axis=0)))[:, order].astype(float)


@dataclass
class Whitening:
    """Count and sums of the vectors that were fitted, and their leading components."""

    count: int
    sums: np.ndarray
    axes: np.ndarray = None
    variances: np.ndarray = None
    explained: np.ndarray = None
    identity_error: float = 0.0

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Count times the difference from the mean, which is exact for whole numbers."""
        return rows * self.count - self.sums

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components; NaN where the fitted vectors have no variance."""
        spread = np.where(self.variances > 0, self.variances, np.nan)
        return self.deviations(rows) / self.count @ self.axes / np.sqrt(spread)


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for width, part in batch.groupby(batch["vector"].map(len)):
            for k in range(0, len(part), ROWS_AT_ONCE):
                yield width, part.iloc[k:k + ROWS_AT_ONCE], np.stack(part["vector"].iloc[k:k + ROWS_AT_ONCE].to_numpy())


def _totals(vectors: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vectors the sum of what ``measure`` gives for their rows, added up in tasks first."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for width, _, rows in _batches(batches):
            totals[width] = totals.get(width, 0) + measure(width, rows)
        for width, total in totals.items():
            yield pd.DataFrame({"width": width, "at": range(len(total)), "total": total})
    found = vectors.mapInPandas(add, "width int, at int, total double").groupBy("width", "at").agg(F.sum("total").alias("total"))
    return {int(width): part["total"].to_numpy() for width, part in found.toPandas().sort_values("at").groupby("width")}


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Mean and leading components of the distinct vectors, for each length that occurs.

    Takes ``vector`` (array of numbers); vectors that are null, empty or hold null or non-finite components take
    no part. Tasks add up the sums and the products of centred vectors, so the driver gets one matrix as wide
    as a vector is long, whatever the number of rows. The covariance of the result is measured on the vectors themselves.
    """
    ship_package(vectors.sparkSession)
    distinct = persist_table(vectors.where(usable("vector")).select(F.col("vector").cast("array<double>")).distinct(), "distinct_vectors")
    found = {width: Whitening(int(total[0]), total[1:]) for width, total in _totals(
        distinct, lambda width, rows: np.concatenate([[len(rows)], rows.sum(axis=0)])).items()}

    def products(width: int, rows: np.ndarray) -> np.ndarray:
        centred = found[width].deviations(rows) / found[width].count
        return (centred.T @ centred).ravel()
    for width, total in _totals(distinct, products).items():
        fit, covariance = found[width], total.reshape(width, width) / found[width].count
        variances, axes = eigenvectors(covariance)
        trace = covariance.trace()
        fit.axes, fit.variances = axes[:, :components], np.where(variances > NO_VARIANCE * trace, variances, 0)[:components]
        fit.explained = fit.variances / trace if trace else fit.variances

    def moments(width: int, rows: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(found[width].project(rows))
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
    for width, total in _totals(distinct, moments).items():
        fit, k = found[width], len(found[width].variances)
        mean = total[:k] / fit.count
        fit.identity_error = float(np.abs(total[k:].reshape(k, k) / fit.count - np.outer(mean, mean) - np.diag(fit.variances > 0)).max())
    return found


def whiten(vectors: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """Whitened form of every vector that can be used.

    Takes ``node`` and ``vector``; other columns are ignored. Returns, for each row whose vector is present, finite
    and of a fitted length: ``node``, ``n`` (vectors fitted), ``deviation`` (sum over dimensions of the squares of
    n times the difference from the mean, exact for whole numbers; null if it does not fit a long), and the
    arrays ``whitened`` and ``explained`` by component, the one of most variance first, with ``identity_error``,
    the largest difference of the whitened covariance from the identity. Components without variance are null in ``whitened``
    and zero in ``explained``. Repeated rows stay. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    kind = vectors.schema["node"].dataType.simpleString()

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for width, part, rows in _batches(batches):
            if width in fitted:
                fit = fitted[width]
                exact = fit.deviations(rows)
                fits = (exact ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                squares = (np.where(fits[:, None], exact, 0).astype(np.int64) ** 2).sum(axis=1)
                yield pd.DataFrame({"node": part["node"], "n": fit.count, "deviation": pd.array(squares, "Int64").copy()}).assign(
                    deviation=lambda x: x["deviation"].mask(~fits), whitened=list(fit.project(rows)),
                    explained=[fit.explained] * len(rows), identity_error=fit.identity_error)
    found = (vectors.where(usable("vector")).select("node", F.col("vector").cast("array<double>"))
             .mapInPandas(project, f"node {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"))
    return found.withColumn("whitened", F.transform("whitened", lambda x: F.when(~F.isnan(x), x)))
