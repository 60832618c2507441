"""Save and load fitted models, so a stopped forecasting run can resume from them."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import SparkSession

from gridspark.ml.ensembles import TreeModel
from gridspark.ml.models import Fitted


def save_fitted(spark: SparkSession, fitted: Fitted, path: str) -> None:
    meta = {"name": fitted.name, "features": fitted.features}
    if fitted.constant is not None:
        meta.update(kind="constant", constant=fitted.constant)
    elif fitted.coef is not None:
        meta.update(kind="coef", coef=[float(x) for x in fitted.coef])
    elif fitted.trees is not None:
        meta.update(kind="trees")
        fitted.trees.save(spark, f"{path}/trees")
    else:
        meta.update(kind="spark")
        fitted.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")


def load_fitted(spark: SparkSession, path: str) -> Fitted:
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    if meta["kind"] == "constant":
        return Fitted(meta["name"], meta["features"], constant=meta["constant"])
    if meta["kind"] == "coef":
        return Fitted(meta["name"], meta["features"], coef=np.array(meta["coef"]))
    if meta["kind"] == "trees":
        return Fitted(meta["name"], meta["features"], trees=TreeModel.load(spark, f"{path}/trees", meta["features"]))
    return Fitted(meta["name"], meta["features"], model=LinearRegressionModel.load(f"{path}/model"))
