"""Distributed linear models from a tall-skinny QR factorisation.

Each partition factors its block of ``[1, X, y]`` with NumPy inside ``mapInPandas`` and
returns only its small triangular factor R (``(p + 2)^2`` numbers); the driver stacks
the factors and factors them again (TSQR). The model rows never leave the executors:
only p-by-p summaries do, and scoring ships coefficients back as broadcast constants.
QR keeps the conditioning of X itself instead of squaring it as normal equations would,
which matters because the feature set holds exactly dependent columns (hour, minute and
hourmin; percent, energy and MW of one curve).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Singular values below this fraction of the largest are treated as zero (rank cut).
RANK_TOLERANCE = 1e-10


def _r_factors(features: Sequence[str], target: str):
    cols = list(features) + [target]
    width = len(cols) + 1

    def run(batches):
        # Fold each Arrow batch into the running factor: memory stays O(batch + p^2).
        r = None
        for b in batches:
            if not len(b):
                continue
            a = np.hstack([np.ones((len(b), 1)), b[cols].to_numpy(dtype=float)])
            r = np.linalg.qr(a if r is None else np.vstack([r, a]), mode="r")
        if r is None:
            return
        # Pad short blocks so every factor is width x width.
        if r.shape[0] < width:
            r = np.vstack([r, np.zeros((width - r.shape[0], width))])
        yield pd.DataFrame({"row": np.arange(width), "vals": list(r)})

    return run


# At most this many R factors reach the driver; more are first combined on executors.
MAX_FACTORS_TO_DRIVER = 32


def _combine_factors(width: int):
    def run(batches):
        rows = [np.stack(b["vals"].to_numpy()) for b in batches if len(b)]
        if not rows:
            return
        r = np.linalg.qr(np.vstack(rows), mode="r")
        if r.shape[0] < width:
            r = np.vstack([r, np.zeros((width - r.shape[0], width))])
        yield pd.DataFrame({"row": np.arange(width), "vals": list(r)})
    return run


def tsqr(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """Upper-triangular R of ``[1, X, y]`` over all rows of ``df``.

    Every partition is factored where it lies. The small factors are then dealt to at most
    :data:`MAX_FACTORS_TO_DRIVER` partitions and combined there, so the driver receives a bounded
    number of (p + 2)-square factors however many partitions the data has.
    """
    schema = T.StructType([T.StructField("row", T.IntegerType()),
                           T.StructField("vals", T.ArrayType(T.DoubleType()))])
    width = len(features) + 2
    factors = df.select(*features, target).mapInPandas(_r_factors(features, target), schema)
    factors = factors.repartition(MAX_FACTORS_TO_DRIVER).mapInPandas(_combine_factors(width), schema)
    parts = factors.collect()
    if not parts:
        return np.zeros((width, width))
    stacked = np.array([p["vals"] for p in parts], dtype=float)
    return np.linalg.qr(stacked, mode="r")


def tsqr_cells(df: DataFrame, features: Sequence[str], target: str, cell: str) -> dict[str, np.ndarray]:
    """The factor of :func:`tsqr` for each value of the text column ``cell``, all in one pass.

    A sample made of several cells has the factor of their factors, so all folds of a
    cross-validation follow from one pass. Cells are few: one for each fold or block.
    """
    cols, width = [*features, target], len(features) + 2

    def factor(batches):
        found: dict[str, np.ndarray] = {}
        for b in batches:
            for name, part in b.groupby(cell):
                a = np.hstack([np.ones((len(part), 1)), part[cols].to_numpy(dtype=float)])
                found[name] = np.linalg.qr(np.vstack([found[name], a]) if name in found else a, mode="r")
        for name, r in found.items():
            yield pd.DataFrame({cell: name, "vals": list(r)})

    def combine(batches):
        found: dict[str, np.ndarray] = {}
        for b in batches:
            for name, part in b.groupby(cell):
                a = np.stack(part["vals"].to_numpy())
                found[name] = np.linalg.qr(np.vstack([found[name], a]) if name in found else a, mode="r")
        for name, r in found.items():
            yield pd.DataFrame({cell: name, "vals": list(r)})

    schema = f"`{cell}` string, vals array<double>"
    parts = (df.select(*[F.col(c).cast("double").alias(c) for c in cols], cell).mapInPandas(factor, schema)
             .repartition(cell).mapInPandas(combine, schema).collect())
    found: dict[str, list] = {}
    for part in parts:
        found.setdefault(part[cell], []).append(part["vals"])
    return {name: joined_factor([np.array(rows)], width) for name, rows in found.items()}


def joined_factor(factors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """The factor of all rows behind ``factors``, as a square matrix."""
    r = np.linalg.qr(np.vstack(factors), mode="r") if factors else np.zeros((0, width))
    return np.vstack([r, np.zeros((width - len(r), width))])


@dataclass
class LinearFit:
    """Least-squares fit with intercept; ``coef[0]`` is the intercept."""
    coef: np.ndarray
    rank: int
    n: int
    sse: float
    # Maps a design row [1, x] to its leverage: h = || x @ lev ||^2.
    lev: np.ndarray


def ols(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Minimum-norm least squares; unique fitted values even for dependent features."""
    return least_squares(tsqr(df, features, target))


def least_squares(r: np.ndarray) -> LinearFit:
    """The fit of :func:`ols` from the factor of its rows."""
    k = len(r) - 1
    rx, z = r[:k, :k], r[:k, k]
    u, s, vt = np.linalg.svd(rx)
    keep = s > RANK_TOLERANCE * (s[0] if s.size else 0.0)
    rank = int(keep.sum())
    coef = vt[keep].T @ ((u[:, keep].T @ z) / s[keep])
    # Residual sum of squares: what R's last diagonal and the dropped directions leave.
    sse = float(r[k, k] ** 2 + np.sum((u[:, ~keep].T @ z) ** 2))
    n = _rows(r)
    lev = vt[keep].T / s[keep]
    return LinearFit(coef=coef, rank=rank, n=n, sse=sse, lev=lev)


def _rows(r: np.ndarray) -> int:
    """Rows behind a factor: its first column comes from a column of ones."""
    return round(float(r[0, 0] ** 2))


def linear_predict(df: DataFrame, features: Sequence[str], coef: np.ndarray,
                   name: str = "prediction") -> DataFrame:
    """``coef[0] + x . coef[1:]`` as a column expression (stays in codegen)."""
    expr = F.lit(float(coef[0]))
    for c, w in zip(features, coef[1:]):
        if w != 0.0:
            expr = expr + F.col(c).cast("double") * F.lit(float(w))
    return df.withColumn(name, expr)


def leverage(df: DataFrame, features: Sequence[str], fit: LinearFit) -> DataFrame:
    """Adds ``leverage``: the diagonal of the hat matrix, from the broadcast factor."""
    cols = list(features)
    lev = fit.lev

    def run(batches):
        for b in batches:
            x = np.hstack([np.ones((len(b), 1)), b[cols].to_numpy(dtype=float)])
            h = np.sum((x @ lev) ** 2, axis=1)
            yield b.assign(leverage=h)

    schema = T.StructType(df.schema.fields + [T.StructField("leverage", T.DoubleType())])
    return df.mapInPandas(run, schema)


# ---------------------------------------------------------------------------
# Bayesian ridge (evidence maximisation, MacKay 1992)
# ---------------------------------------------------------------------------

@dataclass
class BayesRidgeFit:
    coef: np.ndarray
    alpha: float
    lam: float
    iterations: int


def _centered_gram(r: np.ndarray):
    """X'X, X'y, y'y of the centred data and the means, from the factor of the rows."""
    k, n = len(r) - 1, _rows(r)
    # [1, X, y]'[1, X, y] = R'R; centre it with the first row (the column sums).
    g = r.T @ r
    sums = g[0, 1:]
    means = sums / max(n, 1)
    cross = g[1:, 1:] - np.outer(sums, sums) / max(n, 1)
    xtx, xty, yty = cross[:k - 1, :k - 1], cross[:k - 1, k - 1], cross[k - 1, k - 1]
    return xtx, xty, yty, means[:k - 1], means[k - 1], n


def bayesian_ridge(df: DataFrame, features: Sequence[str], target: str) -> BayesRidgeFit:
    """Ridge regression that sets its own penalty, see :func:`evidence`."""
    return evidence(tsqr(df, features, target))


def evidence(r: np.ndarray, max_iter: int = 300, tol: float = 1e-3, a1: float = 1e-6, a2: float = 1e-6,
             l1: float = 1e-6, l2: float = 1e-6) -> BayesRidgeFit:
    """Weight-prior precision ``lam`` and noise precision ``alpha`` by evidence updates.

    Features are centred and scaled on the rows given, since one prior serves the weights of all;
    the coefficients are for the features as they are. Updates run on the eigen-decomposition of
    the small X'X, so each iteration is O(p^2).
    """
    xtx, xty, yty, xmean, ymean, n = _centered_gram(r)
    spread = np.sqrt(np.clip(np.diag(xtx), 0.0, None) / max(n, 1))
    # What is left of a constant feature after centring is rounding error.
    spread[spread <= 1e-9 * np.abs(xmean)] = np.inf
    spread[spread == 0] = np.inf
    xtx, xty = xtx / np.outer(spread, spread), xty / spread
    p = xtx.shape[0]
    eig, vec = np.linalg.eigh(xtx)
    eig = np.clip(eig, 0.0, None)
    var_y = yty / max(n, 1)
    alpha = 1.0 / (var_y + 1e-12) if var_y > 0 else 1.0
    lam = 1.0
    proj = vec.T @ xty
    coef = np.zeros(p)
    it = 0
    for it in range(1, max_iter + 1):
        coef_new = vec @ (proj / (eig + lam / alpha))
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        sse = float(yty - 2 * coef_new @ xty + coef_new @ xtx @ coef_new)
        sse = max(sse, 0.0)
        lam = (gamma + 2 * l1) / (float(coef_new @ coef_new) + 2 * l2)
        alpha = (n - gamma + 2 * a1) / (sse + 2 * a2)
        done = it > 1 and np.sum(np.abs(coef_new - coef)) < tol
        coef = coef_new
        if done:
            break
    coef = coef / spread
    intercept = ymean - float(xmean @ coef)
    return BayesRidgeFit(coef=np.concatenate([[intercept], coef]), alpha=alpha, lam=lam,
                         iterations=it)
