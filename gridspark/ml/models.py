"""Regressor presets for the battery-output model and a uniform fit/predict interface.

Tree ensembles are those of :mod:`gridspark.ml.ensembles`; least-squares models are the
TSQR-based fits of :mod:`gridspark.ml.linear`; penalised linear models are Spark ML
``LinearRegression`` with penalties scaled to match the usual objective definitions. Every model
maps a feature table to the same table plus a ``prediction`` column, so stacking treats them alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.ml.ensembles import Preset, TreeModel
from gridspark.ml.linear import bayesian_ridge, linear_predict, ols
from gridspark.ml.trees import Growth

SEED = 123
TARGET = "battery_output"

KEY = "utc_settlement_datetime"

# Tuned leaf-wise boosting preset of the battery model.
LEAFWISE = Preset(trees=299, learning_rate=0.025770968863290385, feature_fraction=0.5073337434152808,
                  growth=Growth(leaves=149, min_rows=71, min_gain=0.04263967056800268,
                                l1=1.4572034433187538e-07, l2=7.524019133093036e-06), seed=SEED)
# Tuned depth-wise boosting preset.
DEPTHWISE = Preset(trees=270, learning_rate=0.07885051584357601, feature_fraction=0.7152711949378981,
                   row_fraction=0.7157796582340025, growth=Growth(depth=7, min_weight=2, l2=5.793719570818451), seed=SEED)
# Fully grown trees on bootstrap samples.
FOREST = Preset(trees=100, seed=SEED)
TREE_PRESETS = {"gbt_leafwise": LEAFWISE, "gbt_depthwise": DEPTHWISE, "random_forest": FOREST}
HUBER_EPSILON = 1.35

BASE_MODELS = ("gbt_leafwise", "gbt_depthwise", "bayesian_ridge", "random_forest", "linear")
ALL_MODELS = BASE_MODELS + ("ridge", "lasso", "elastic_net", "huber")


def penalised(kind: str, n_rows: int) -> LinearRegression:
    """Ridge (squared penalty 1 on the sum of squared errors), lasso and elastic net
    (penalty 1 on the mean, as half mean squared error + penalty) and Huber (threshold
    1.35, squared penalty 1e-4 on the summed loss); no feature standardisation."""
    n = max(n_rows, 1)
    common = dict(labelCol=TARGET, featuresCol="features", fitIntercept=True,
                  standardization=False, maxIter=500, tol=1e-8)
    if kind == "ridge":
        return LinearRegression(regParam=1.0 / n, elasticNetParam=0.0, **common)
    if kind == "lasso":
        return LinearRegression(regParam=1.0, elasticNetParam=1.0, **common)
    if kind == "elastic_net":
        return LinearRegression(regParam=1.0, elasticNetParam=0.5, **common)
    if kind == "huber":
        return LinearRegression(loss="huber", epsilon=HUBER_EPSILON, regParam=1e-4 / n,
                                elasticNetParam=0.0, **common)
    raise ValueError(kind)


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features",
                           handleInvalid="keep").transform(df)


@dataclass
class Fitted:
    """A fitted model that scores any table holding the feature columns."""
    name: str
    features: list[str]
    model: object = None
    trees: TreeModel | None = None
    coef: object = None
    constant: float | None = None
    extra: dict = field(default_factory=dict)

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        if self.constant is not None:
            return df.withColumn(name, F.lit(float(self.constant)))
        if self.coef is not None:
            return linear_predict(df, self.features, self.coef, name)
        if self.trees is not None:
            return self.trees.predict(df, name)
        scored = self.model.transform(assemble(df, self.features))
        return scored.drop("features").withColumnRenamed("prediction", name) \
            if name != "prediction" else scored.drop("features")


def fit(name: str, train: DataFrame, features: Sequence[str], target: str = TARGET) -> Fitted:
    """Fit one named model on ``train``. Linear models of no rows give 0."""
    features = list(features)
    if name in TREE_PRESETS:
        return Fitted(name, features, trees=TreeModel.fit(train, features, TREE_PRESETS[name], KEY, target))
    if name == "linear":
        return Fitted(name, features, coef=ols(train, features, target).coef)
    if name == "bayesian_ridge":
        return Fitted(name, features, coef=bayesian_ridge(train, features, target).coef)
    n = train.count()
    if not n:
        return Fitted(name, features, constant=0.0)
    model = penalised(name, n).fit(assemble(train.select(*features, target), features))
    return Fitted(name, features, model=model, extra={"coefficients": model.coefficients.toArray()})
