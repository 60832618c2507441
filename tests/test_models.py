"""Model building blocks on synthetic rows built here: exact algebra against NumPy,
split laws, and planted-signal recovery."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.ml import models as M
from gridspark.ml import validation as V
from gridspark.ml.linear import bayesian_ridge, leverage, ols

TIME, TARGET = "utc_settlement_datetime", "battery_output"


def _frame(spark, n, seed=1, noise=0.1):
    rng = np.random.RandomState(seed)
    x1, x2, x3 = rng.normal(size=n), rng.normal(size=n), rng.uniform(0, 5, size=n)
    y = 0.5 + 2.0 * x1 - 1.0 * x2 + 0.3 * x3 + noise * rng.normal(size=n)
    t0 = dt.datetime(2022, 1, 1)
    rows = [(t0 + dt.timedelta(minutes=30 * i), float(a), float(b), float(c), float(2 * a + b), float(d))
            for i, (a, b, c, d) in enumerate(zip(x1, x2, x3, y))]
    # x4 = 2 x1 + x2 is an exact linear dependence, like percent/energy/MW columns.
    return spark.createDataFrame(rows, f"{TIME} timestamp_ntz, x1 double, x2 double, x3 double, x4 double, {TARGET} double")


FEATS = ["x1", "x2", "x3", "x4"]


def test_ols_matches_numpy_and_residual_laws(spark):
    # More partitions than factors allowed to reach the driver: exercises the combine step.
    df = _frame(spark, 400).repartition(40)
    fit = ols(df, FEATS, TARGET)
    pdf = df.toPandas()
    x = np.hstack([np.ones((len(pdf), 1)), pdf[FEATS].to_numpy()])
    y = pdf[TARGET].to_numpy()
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(x @ fit.coef, x @ want, atol=1e-9)
    resid = y - x @ fit.coef
    assert abs(resid.sum()) < 1e-8
    assert np.allclose(x.T @ resid, 0, atol=1e-7)
    assert fit.rank == 4
    lev = leverage(df.select(*FEATS), FEATS, fit).toPandas()["leverage"].to_numpy()
    assert lev.sum() == pytest.approx(fit.rank)


def test_bayesian_ridge_recovers_signal(spark):
    df = _frame(spark, 600, seed=3)
    fit = bayesian_ridge(df, ["x1", "x2", "x3"], TARGET)
    assert fit.coef[1:] == pytest.approx([2.0, -1.0, 0.3], abs=0.05)
    assert np.isfinite(fit.alpha) and np.isfinite(fit.lam)


def test_holdout_is_stable_and_near_share(spark):
    df = _frame(spark, 4000, seed=5)
    a = V.holdout_side(df).select(TIME, "split")
    b = V.holdout_side(df.repartition(9).orderBy(F.desc(TIME))).select(TIME, "split")
    assert a.exceptAll(b).count() == 0
    share = a.where("split = 'train'").count() / 4000
    assert abs(share - 0.7) <= 3 * np.sqrt(0.21 / 4000)


def test_folds_near_equal(spark):
    folded = V.shuffled_folds(_frame(spark, 100), 6)
    sizes = sorted(r["count"] for r in folded.groupBy("fold").count().collect())
    assert sizes[-1] - sizes[0] <= 1 and sum(sizes) == 100


def test_penalised_sparsity(spark):
    df = _frame(spark, 300, seed=11)
    ridge = M.fit("ridge", df, FEATS).extra["coefficients"]
    lasso = M.fit("lasso", df, FEATS).extra["coefficients"]
    assert np.sum(np.abs(lasso) > 1e-12) <= np.sum(np.abs(ridge) > 1e-12)


def test_power_transform_grid_matches_numpy(spark):
    from gridspark.plans.forecasting import _yeo_johnson

    x = np.array([-3.0, -0.5, 0.0, 0.2, 1.0, 4.0, 9.0])
    df = spark.createDataFrame([(float(v),) for v in x], "x double").withColumn(
        "_i", F.explode(F.sequence(F.lit(0), F.lit(40))))
    df = df.withColumn("_lam", (F.col("_i") - 20) / F.lit(10.0))
    got = df.withColumn("y", _yeo_johnson(F.col("x"), F.col("_lam"), F.col("_i"))).toPandas()
    for _, r in got.iterrows():
        lam, v = r["_lam"], r["x"]
        if v >= 0:
            want = np.log1p(v) if abs(lam) < 1e-12 else ((v + 1) ** lam - 1) / lam
        else:
            want = -np.log1p(-v) if abs(lam - 2) < 1e-12 else -((1 - v) ** (2 - lam) - 1) / (2 - lam)
        assert r["y"] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_leafwise_preset_beats_mean_on_planted_signal(spark):
    df = V.holdout_side(_frame(spark, 1800, seed=21, noise=0.05))
    train, hold = df.where("split = 'train'").drop("split"), df.where("split = 'holdout'").drop("split")
    fitted = M.fit("gbt_leafwise", train, FEATS)
    pred = fitted.predict(hold)
    mae = V.scores(pred)["mae"]
    mean = train.agg(F.avg(TARGET)).first()[0]
    base = hold.agg(F.avg(F.abs(F.col(TARGET) - F.lit(mean)))).first()[0]
    assert np.isfinite(mae) and mae < base


def test_one_hot_follows_frequency_rank(spark):
    from gridspark.plans.forecasting import one_hot_categoricals

    df = spark.createDataFrame([(i, v) for i, v in enumerate([3, 3, 3, 1, 1, 2])], "i int, hour int")
    out = {r["i"]: r["hour_onehot"].toArray().tolist() for r in one_hot_categoricals(df, ("hour",)).collect()}
    assert out[0] == [1.0, 0.0, 0.0] and out[3] == [0.0, 1.0, 0.0] and out[5] == [0.0, 0.0, 1.0]


def test_pca_projection_variance_order(spark):
    from gridspark.plans.forecasting import pca_project

    df = _frame(spark, 300, seed=13)
    comps = np.array([r["pca"].toArray() for r in pca_project(df, 2).select("pca").collect()])
    var = comps.var(axis=0)
    assert comps.shape == (300, 2) and var[0] >= var[1] > 0
