"""Splits, folds, scores, cross-validation and stacking over the model rows.

Row assignment to sides and folds is a seeded hash of the row's time key, so it never
depends on row order, partitioning or reruns. A fold is a sample, a column of row weights:
tree ensembles fit all samples in one job over rows binned once, and least-squares models
get all samples from one factorisation pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.ml import models as M
from gridspark.ml.ensembles import BinnedRows, TreeModel
from gridspark.ml.linear import evidence, joined_factor, least_squares, tsqr_cells
from gridspark.plans.base_tables import regression_scores

SEED = 123
TRAIN_SHARE = 0.70
TIME = "utc_settlement_datetime"
TARGET = M.TARGET
# Most fits run at once: as many as the cluster has task slots, up to this many.
PARALLEL_FITS = 32
_HASH_BUCKETS = 1_000_000_000


def unit_hash(key: Column, seed: int = SEED) -> Column:
    """A seeded pseudo-uniform number in [0, 1) from a row key."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))


def holdout_side(df: DataFrame, share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``split``: 'train' with probability ``share`` per row, else 'holdout'."""
    return df.withColumn("split", F.when(unit_hash(F.col(TIME), seed) < share, F.lit("train"))
                         .otherwise(F.lit("holdout")))


def shuffled_folds(df: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` 1..k: rows dealt round-robin in seeded hash order (near-equal sizes).

    The ordering pass runs over model rows, which are calendar-bounded (48 a day).
    """
    w = Window.orderBy(F.xxhash64(F.col(TIME).cast("string"), F.lit(seed)), F.col(TIME))
    return df.withColumn("fold", (F.pmod(F.row_number().over(w) - 1, F.lit(k)) + 1).cast("int"))


def time_blocks(df: DataFrame, k: int) -> DataFrame:
    """Adds ``block`` 1..k: consecutive runs of near-equal row count in time order."""
    n = df.count()
    w = Window.orderBy(TIME)
    return df.withColumn("block", (F.floor((F.row_number().over(w) - 1) * k / F.lit(max(n, 1))) + 1).cast("int"))


def run_parallel(tasks: Sequence[Callable], workers: int = PARALLEL_FITS) -> list:
    slots = SparkSession.active().sparkContext.defaultParallelism
    with ThreadPoolExecutor(max_workers=min(workers, slots)) as pool:
        return list(pool.map(lambda t: t(), tasks))


def scores(df: DataFrame, pred: str = "prediction") -> dict:
    r = regression_scores(df, TARGET, pred).first()
    return {k: (None if r[k] is None else (int(r[k]) if k == "n" else float(r[k])))
            for k in ("n", "mae", "mse", "rmse", "r2")}


PREDICTED = ("model", "sample", "key", "weight", "y", "prediction")


def _least_squares_predictions(models: Sequence[str], data: DataFrame, features: Sequence[str],
                               samples: Sequence[Column]) -> DataFrame:
    """Predictions of ordinary and Bayesian least squares for all samples, which weigh rows 0 or 1."""
    used = F.array(*[F.coalesce(w.cast("double"), F.lit(0.0)) for w in samples])
    rows = data.select(F.col(TIME).alias("key"), F.col(TARGET).cast("double").alias("y"), used.alias("used"),
                       F.array_join(used, ",").alias("cell"), *[F.col(c).cast("double").alias(c) for c in features])
    cells = tsqr_cells(rows, features, "y", "cell")
    solve = {"linear": lambda r: least_squares(r).coef, "bayesian_ridge": lambda r: evidence(r).coef}
    coefs = []
    for i in range(len(samples)):
        r = joined_factor([f for cell, f in cells.items() if float(cell.split(",")[i])], len(features) + 2)
        coefs += [(m, i, solve[m](r)) for m in models]
    names = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x, weights = b[names].to_numpy(dtype=float), np.array(b["used"].tolist(), dtype=float)
            for m, i, coef in coefs:
                yield pd.DataFrame({"model": m, "sample": i, "key": b["key"], "weight": weights[:, i], "y": b["y"],
                                    "prediction": coef[0] + x @ coef[1:]})

    kind = data.schema[TIME].dataType.simpleString()
    return rows.mapInPandas(run, f"model string, sample int, key {kind}, weight double, y double, prediction double")


def named_fits(found: DataFrame, names: Sequence[str]) -> DataFrame:
    """Predictions of tree ensembles with the model's name instead of its number."""
    return found.withColumn("model", F.element_at(F.array(*map(F.lit, names)), F.col("fit") + 1)).select(*PREDICTED)


def predictions(models: Sequence[str], data: DataFrame, features: Sequence[str], samples: Sequence[Column]) -> DataFrame:
    """``model, sample, key, weight, y, prediction``: every model fitted on every sample, for all rows.

    Rows of weight 0 in a sample are those that its fits have not seen.
    """
    def tree_part(names: list[str]) -> DataFrame:
        rows = BinnedRows(data, features, samples, TIME, TARGET)
        return named_fits(rows.predictions([M.TREE_PRESETS[m] for m in names]), names)

    def penalised_part(name: str, i: int) -> DataFrame:
        weight = F.coalesce(samples[i].cast("double"), F.lit(0.0))
        fitted = M.fit(name, data.where(weight > 0), features)
        return fitted.predict(data.withColumn("weight", weight)).select(
            F.lit(name).alias("model"), F.lit(i).alias("sample"), F.col(TIME).alias("key"), "weight", F.col(TARGET).alias("y"), "prediction")

    trees = [m for m in models if m in M.TREE_PRESETS]
    exact = [m for m in models if m in ("linear", "bayesian_ridge")]
    tasks: list[Callable] = [lambda: tree_part(trees)] if trees else []
    tasks += [lambda: _least_squares_predictions(exact, data, features, samples)] if exact else []
    tasks += [(lambda m=m, i=i: penalised_part(m, i)) for m in models if m not in trees + exact for i in range(len(samples))]
    return reduce(DataFrame.unionByName, run_parallel(tasks))


def sample_scores(predicted: DataFrame, key: str = "model") -> DataFrame:
    """``key, fold, part, n, mae, mse, rmse, r2``: errors on the rows fitted and on the others, by sample."""
    e = F.col("y") - F.col("prediction")
    part = F.when(F.col("weight") > 0, "train").when(F.col("weight") == 0, "validation")
    found = predicted.groupBy(key, (F.col("sample") + 1).alias("fold"), part.alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.var_pop("y").alias("_var"))
    return found.select(key, "fold", "part", "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                        # Undefined (NULL) when the actual values do not vary.
                        (F.lit(1.0) - F.try_divide("mse", "_var")).alias("r2"))


def cross_validate(models: Sequence[str], data: DataFrame, features: Sequence[str], k: int = 6) -> DataFrame:
    """Shuffled k-fold scores per model, fold and part (train / validation)."""
    folded = shuffled_folds(data, k)
    return sample_scores(predictions(models, folded, features, [F.col("fold") != f for f in range(1, k + 1)]))


def forward_validate(models: Sequence[str], data: DataFrame, features: Sequence[str], k: int = 6) -> DataFrame:
    """Forward chaining: fit on blocks 1..f, validate on block f + 1, f = 1..k-1."""
    blocked = time_blocks(data, k)
    samples = [F.col("block") <= f for f in range(1, k)]
    predicted = predictions(models, blocked, features, samples)
    after = blocked.select(F.col(TIME).alias("key"), "block")
    return sample_scores(predicted.join(after, "key").where((F.col("weight") > 0) | (F.col("block") == F.col("sample") + 2)))


# ---------------------------------------------------------------------------
# Stacking (Wolpert 1992)
# ---------------------------------------------------------------------------

STACK_FOLDS = 5
META_MODEL = "gbt_leafwise"


class Stack:
    """Base models refitted on all rows plus a meta-model over their predictions and the
    original features (trained on out-of-fold predictions)."""

    def __init__(self, bases, meta, features, oof_mae=None):
        self.bases, self.meta, self.features = bases, meta, list(features)
        # Out-of-fold mean absolute error of each base model.
        self.oof_mae = oof_mae or {}

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        out = df
        for b in self.bases:
            out = b.predict(out, f"pred_{b.name}")
        return self.meta.predict(out, name).drop(*[f"pred_{b.name}" for b in self.bases])


def fit_stack(train: DataFrame, features: Sequence[str], bases: Sequence[str] = M.BASE_MODELS,
              meta: str = META_MODEL, k: int = STACK_FOLDS) -> Stack:
    folded = shuffled_folds(train, k)
    samples = [F.col("fold") != f for f in range(1, k + 1)]
    trees = [m for m in bases if m in M.TREE_PRESETS]
    others = [m for m in bases if m not in trees]
    # One more sample, all rows, gives the models that predict later.
    rows = BinnedRows(folded, features, [*samples, F.lit(1.0)], TIME, TARGET)
    presets = [M.TREE_PRESETS[m] for m in trees]
    seen_less, grown, exact, *fitted = run_parallel([
        lambda: named_fits(rows.predictions(presets, range(k)), trees), lambda: rows.trees(presets, [k]).collect(),
        lambda: predictions(others, folded, features, samples), *[(lambda m=m: M.fit(m, train, features)) for m in others]])
    by_name = {f.name: f for f in fitted} | {
        m: M.Fitted(m, list(features), trees=TreeModel([t.asDict() for t in grown if t["fit"] == i], features)) for i, m in enumerate(trees)}
    fitted = [by_name[m] for m in bases]
    unseen = seen_less.unionByName(exact).where("weight = 0")
    by_model = unseen.groupBy(F.col("key").alias(TIME)).agg(
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(f"pred_{m}") for m in bases])
    meta_rows = train.join(by_model, TIME).checkpoint()
    meta_fit = M.fit(meta, meta_rows, [*features, *[f"pred_{m}" for m in bases]])
    errs = meta_rows.agg(*[F.avg(F.abs(F.col(TARGET) - F.col(f"pred_{m}"))).alias(m) for m in bases]).first()
    return Stack(fitted, meta_fit, features, {m: errs[m] for m in bases})
