"""Battery-output model jobs over the model rows of :func:`training_table`.

Screening statistics (variances, correlations, covariances, eigenvalues) come from one
distributed aggregate or factorisation each and are reduced to p-by-p summaries on the
driver; per-row work (scores, z-scores, transforms, predictions) runs as column
expressions or Arrow-batched NumPy on the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.ml import models as M
from gridspark.ml import validation as V
from gridspark.ml.linear import RANK_TOLERANCE, leverage, ols, tsqr
from gridspark.plans import model_table as mt
from gridspark.session import fresh_dir

TIME, TARGET = mt.TIME, mt.TARGET
CATEGORICAL = mt.CATEGORICAL
# Removal threshold of near-constant features (population variance).
LOW_VARIANCE = 0.05
# Pairs above this absolute correlation keep only the feature closer to the target.
COLLINEAR = 0.9
# Share of model rows dropped as most anomalous.
OUTLIER_FRACTION = 0.1
TOP_FEATURES = 15
# Yeo-Johnson power grid: -2.0, -1.9, ..., 2.0.
POWER_GRID = [round(-2.0 + 0.1 * i, 1) for i in range(41)]
DEPENDENCE_FEATURES = ("disp_ffr_percent_sum", "disp_dch_percent_sum", "disp_ffr_percent_mean")
LEARNING_FRACTIONS = [round(0.1 * i, 1) for i in range(1, 11)]


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.training_table(spark, data_dir)


def _features(df: DataFrame) -> list[str]:
    return mt.feature_names(df)


def _long(df: DataFrame, cols, value: str = "x", cast: str = "double") -> DataFrame:
    """(time, column_name, value) rows for the given columns."""
    return df.select(TIME, *[F.col(c).cast(cast).alias(c) for c in cols]).unpivot(
        TIME, list(cols), "column_name", value)


def _variances(df: DataFrame, cols) -> dict[str, float]:
    r = df.agg(*[F.var_pop(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (0.0 if r[c] is None else float(r[c])) for c in cols}


def _frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Splits and encodings
# ---------------------------------------------------------------------------

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split by the hash of each row's time key."""
    return V.holdout_side(model_rows(spark, data_dir)).select(TIME, "split")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each categorical value: rank by descending frequency, then by value."""
    rows = model_rows(spark, data_dir)
    long = _long(rows, CATEGORICAL, "value", "bigint")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("_n"), F.asc("value"))
    index = counts.select("column_name", "value",
                          (F.row_number().over(w) - 1).cast("int").alias("category_index"))
    # One row per distinct categorical value: small, bounded by the calendar fields.
    return long.join(F.broadcast(index), ["column_name", "value"]).select(
        TIME, "column_name", "value", "category_index")


def drop_low_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance per feature and whether it passes the 0.05 threshold."""
    rows = model_rows(spark, data_dir)
    var = _variances(rows, _features(rows))
    return _frame(spark, [{"column_name": c, "variance": v, "kept": v > LOW_VARIANCE}
                          for c, v in var.items()],
                  "column_name string, variance double, kept boolean")


def _correlations(df: DataFrame, cols) -> np.ndarray:
    vec = M.assemble(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols)
    return Correlation.corr(vec, "features", "pearson").first()[0].toArray()


def collinear_screen(df: DataFrame) -> list[dict]:
    """Greedy walk by descending |corr with target|, dropping features too close to a
    kept one; only features with non-zero variance are considered."""
    feats = [c for c, v in _variances(df, _features(df)).items() if v > 0]
    if not feats:
        return []
    corr = _correlations(df, feats + [TARGET])
    target_corr = np.nan_to_num(np.abs(corr[:-1, -1]))
    order = sorted(range(len(feats)), key=lambda i: (-target_corr[i], feats[i]))
    kept: list[int] = []
    out = []
    for i in order:
        ok = all(not (abs(corr[i, j]) > COLLINEAR) for j in kept)
        if ok:
            kept.append(i)
        out.append({"column_name": feats[i], "abs_corr_target": float(target_corr[i]), "kept": ok})
    return out


def drop_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features kept or dropped by the greedy 0.9 correlation screen."""
    rows = collinear_screen(model_rows(spark, data_dir))
    return _frame(spark, rows, "column_name string, abs_corr_target double, kept boolean")


def drop_outlier_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared Mahalanobis distance with the pseudo-inverse covariance; the top tenth
    (ties: later time first) is dropped."""
    rows = model_rows(spark, data_dir)
    feats = [r["column_name"] for r in collinear_screen(rows) if r["kept"]]
    n = rows.count()
    if not feats or n < 2:
        scored = rows.select(TIME, F.lit(0.0).alias("score"))
    else:
        # Rows lie in the range of the covariance, so scaling the features first leaves the
        # score unchanged and keeps small-valued features above the rank tolerance.
        r = tsqr(rows, feats, TARGET)
        width = len(feats) + 1
        xmean = r[0, 1:width] / r[0, 0]
        factor = r[1:width, 1:width] / math.sqrt(n - 1)
        spread = np.linalg.norm(factor, axis=0)
        _, s, vt = np.linalg.svd(factor / spread)
        real = s > RANK_TOLERANCE * s[0]
        whiten = (vt[real].T / s[real]) / spread[:, None]
        cols = list(feats)

        def run(batches):
            for b in batches:
                z = (b[cols].to_numpy(dtype=float) - xmean) @ whiten
                yield b[[TIME]].assign(score=np.square(z).sum(axis=1))

        schema = T.StructType([rows.schema[TIME], T.StructField("score", T.DoubleType())])
        scored = rows.select(TIME, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(run, schema)
    cut = math.floor(OUTLIER_FRACTION * n)
    # Model rows are calendar-bounded, so one ordered pass ranks them.
    w = Window.orderBy(F.desc("score"), F.desc(TIME))
    return scored.withColumn("_rank", F.row_number().over(w)).select(
        TIME, "score", (F.col("_rank") > cut).alias("kept"))


def _numeric_features(df: DataFrame) -> list[str]:
    return [c for c in _features(df) if c not in CATEGORICAL]


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the numeric, non-categorical features per model row."""
    rows = model_rows(spark, data_dir)
    cols = _numeric_features(rows)
    long = _long(rows, cols)
    stats = long.groupBy("column_name").agg(F.avg("x").alias("_m"), F.stddev_samp("x").alias("_s"))
    # One row per feature: broadcast.
    z = F.when(F.col("_s") != 0, (F.col("x") - F.col("_m")) / F.col("_s"))
    return long.join(F.broadcast(stats), "column_name").select(TIME, "column_name", z.alias("z"))


def _yeo_johnson(x, lam, i):
    pos = F.when(i == 20, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(i == 40, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yeo-Johnson power per feature maximising the profile log-likelihood on a grid.

    Each (feature, power) pair is one group of a single aggregation over the long table;
    the grid is a 41-entry literal, so the fan-out per row is fixed.
    """
    rows = model_rows(spark, data_dir)
    cols = [c for c, v in _variances(rows, _numeric_features(rows)).items() if v > 0]
    if not cols:
        return _frame(spark, [], "column_name string, lambda double, log_likelihood double")
    long = _long(rows, cols).withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(40))))
    lam = (F.col("_i") - 20) / F.lit(10.0)
    long = long.withColumn("_lam", lam).withColumn("_y", _yeo_johnson(F.col("x"), F.col("_lam"), F.col("_i")))
    agg = long.groupBy("column_name", "_i", "_lam").agg(
        F.count(F.lit(1)).alias("_n"), F.var_pop("_y").alias("_v"),
        F.sum(F.signum("x") * F.log1p(F.abs("x"))).alias("_s"))
    ll = -(F.col("_n") / 2) * F.log(F.col("_v")) + (F.col("_lam") - 1) * F.col("_s")
    scored = agg.withColumn("log_likelihood", ll).where(F.col("log_likelihood").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.desc("log_likelihood"), F.abs(F.col("_lam")), "_lam")
    best = scored.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return best.select("column_name", F.round("_lam", 1).alias("lambda"), "log_likelihood")


def pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues and explained variance of the standardised numeric features."""
    rows = model_rows(spark, data_dir)
    cols = [c for c, v in _variances(rows, _numeric_features(rows)).items() if v > 0]
    if not cols:
        return _frame(spark, [], "component int, eigenvalue double, explained_variance_ratio double, cumulative_ratio double")
    corr = np.nan_to_num(_correlations(rows, cols))
    eig = np.sort(np.linalg.eigvalsh(corr))[::-1]
    p = len(cols)
    ratios = eig / p
    out = [{"component": i + 1, "eigenvalue": float(e), "explained_variance_ratio": float(r),
            "cumulative_ratio": float(c)} for i, (e, r, c) in enumerate(zip(eig, ratios, np.cumsum(ratios)))]
    return _frame(spark, out, "component int, eigenvalue double, explained_variance_ratio double, cumulative_ratio double")


# ---------------------------------------------------------------------------
# Fits on the training side, predictions on the holdout side
# ---------------------------------------------------------------------------

def _split_rows(spark: SparkSession, data_dir: str):
    rows = V.holdout_side(model_rows(spark, data_dir))
    return rows, _features(rows.drop("split")), rows.where("split = 'train'").drop("split"), \
        rows.where("split = 'holdout'").drop("split")


def _holdout_predictions(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    _, feats, train, holdout = _split_rows(spark, data_dir)
    fitted = M.fit(model, train, feats)
    return fitted.predict(holdout).select(TIME, TARGET, "prediction")


def fit_gbt_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-wise boosting preset fitted on the training side, holdout predictions."""
    return _holdout_predictions(spark, data_dir, "gbt_leafwise")


def fit_gbt_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-wise boosting preset fitted on the training side, holdout predictions."""
    return _holdout_predictions(spark, data_dir, "gbt_depthwise")


def fit_bayesian_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian ridge fitted on the training side, predictions for the holdout side."""
    return _holdout_predictions(spark, data_dir, "bayesian_ridge")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 trees fitted on the training side, holdout predictions."""
    return _holdout_predictions(spark, data_dir, "random_forest")


def fit_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, lasso, elastic net and Huber fits, holdout predictions per model."""
    _, feats, train, holdout = _split_rows(spark, data_dir)
    kinds = ("ridge", "lasso", "elastic_net", "huber")
    fitted = V.run_parallel([(lambda k=k: M.fit(k, train, feats)) for k in kinds])
    parts = [f.predict(holdout).select(F.lit(k).alias("model"), TIME, TARGET, "prediction")
             for k, f in zip(kinds, fitted)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on all model rows; fitted values per row."""
    rows = model_rows(spark, data_dir)
    feats = _features(rows)
    return M.fit("linear", rows, feats).predict(rows).select(TIME, TARGET, "prediction")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values, residuals, leverage and Cook's distance of least squares."""
    rows = model_rows(spark, data_dir)
    feats = _features(rows)
    fit = ols(rows, feats, TARGET)
    scored = M.Fitted("linear", feats, coef=fit.coef).predict(rows.select(TIME, TARGET, *feats), "fitted")
    with_h = leverage(scored.select(TIME, TARGET, "fitted", *[F.col(c).cast("double") for c in feats]), feats, fit)
    dof = fit.n - fit.rank
    s2 = fit.sse / dof if dof > 0 else None
    resid = F.col(TARGET) - F.col("fitted")
    h = F.col("leverage")
    cooks = F.lit(None).cast("double") if not s2 else F.when(
        h < 1 - 1e-9, resid * resid / (fit.rank * s2) * h / ((1 - h) * (1 - h)))
    return with_h.select(TIME, "fitted", resid.alias("residual"), "leverage", cooks.alias("cooks_distance"))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top features by the random forest's share of impurity reduction."""
    _, feats, train, _ = _split_rows(spark, data_dir)
    fitted = M.fit("random_forest", train, feats)
    imp = fitted.trees.importance()
    ranked = sorted(zip(feats, imp), key=lambda t: (-t[1], t[0]))[:TOP_FEATURES]
    return _frame(spark, [{"rank": i + 1, "column_name": c, "importance": float(v)}
                          for i, (c, v) in enumerate(ranked)], "rank int, column_name string, importance double")


def feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain shares of the leaf-wise model and partial dependence on three features.

    Dependence replicates the training rows once per grid value (a fixed 10-entry
    literal), scores them in one pass, and averages per grid value.
    """
    _, feats, train, _ = _split_rows(spark, data_dir)
    fitted = M.fit("gbt_leafwise", train, feats)
    imp = fitted.trees.importance()
    rows = [{"kind": "importance", "column_name": c, "grid_value": None, "value": float(v)}
            for c, v in zip(feats, imp)]
    out = _frame(spark, rows, "kind string, column_name string, grid_value double, value double")
    qs = [round(0.05 + 0.1 * i, 2) for i in range(10)]
    for c in DEPENDENCE_FEATURES:
        grid = train.agg(F.percentile(F.col(c).cast("double"), qs).alias("g")).first()["g"]
        if grid is None:
            continue
        rep = train.withColumn("_g", F.explode(F.array(*[
            F.struct(F.lit(i).alias("at"), F.lit(float(g)).alias("value")) for i, g in enumerate(grid)])))
        rep = rep.withColumn(c, F.col("_g.value"))
        dep = fitted.predict(rep).groupBy("_g").agg(F.avg("prediction").alias("value"))
        out = out.unionByName(dep.select(F.lit("dependence").alias("kind"), F.lit(c).alias("column_name"),
                                         F.col("_g.value").alias("grid_value"), "value"))
    return out


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-wise model on nested seeded samples of the training side."""
    _, feats, train, holdout = _split_rows(spark, data_dir)
    u = V.unit_hash(F.concat(F.lit("sample "), F.col(TIME).cast("string")), V.SEED)
    rows = train.withColumn("_u", u).unionByName(holdout.withColumn("_u", F.lit(None).cast("double")))
    samples = [F.col("_u") < fraction if fraction < 1 else F.col("_u").isNotNull() for fraction in LEARNING_FRACTIONS]
    found = V.predictions(["gbt_leafwise"], rows, feats, samples).join(
        holdout.select(F.col(TIME).alias("key"), F.lit(True).alias("held")), "key", "left")
    e = F.abs(F.col("y") - F.col("prediction"))
    fraction = F.element_at(F.array(*map(F.lit, LEARNING_FRACTIONS)), F.col("sample") + 1)
    return found.groupBy(fraction.alias("fraction")).agg(
        F.count_if(F.col("weight") > 0).alias("n_train"), F.avg(F.when(F.col("weight") > 0, e)).alias("train_mae"),
        F.avg(F.when(F.col("held"), e)).alias("holdout_mae"))


# ---------------------------------------------------------------------------
# Validation, comparison, stacking and scoring
# ---------------------------------------------------------------------------

def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-fold shuffled cross-validation scores of the five base models."""
    _, feats, train, _ = _split_rows(spark, data_dir)
    return V.cross_validate(M.BASE_MODELS, train, feats, 6)


def cross_validate_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-chaining validation of the five base models over six time blocks."""
    rows = model_rows(spark, data_dir)
    return V.forward_validate(M.BASE_MODELS, rows, _features(rows), 6)


def compare_models(spark: SparkSession, data_dir: str, keep: int = 7) -> DataFrame:
    """Nine candidate regressors ranked by 6-fold cross-validated MAE; the best seven."""
    _, feats, train, _ = _split_rows(spark, data_dir)
    scores = V.cross_validate(M.ALL_MODELS, train, feats, 6)
    means = scores.where("part = 'validation'").groupBy("model").agg(
        *[F.avg(c).alias(c) for c in ("mae", "mse", "rmse", "r2")])
    w = Window.orderBy(F.asc_nulls_last("mae"), "model")
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= keep).select("rank", "model", "mae", "mse", "rmse", "r2")


def fit_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack of the five base models under a boosted meta-model, holdout predictions."""
    _, feats, train, holdout = _split_rows(spark, data_dir)
    stack = V.fit_stack(train, feats)
    return stack.predict(holdout).select(TIME, TARGET, "prediction")


def predict_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked model fitted on all model rows, scored on the test feature rows."""
    rows = model_rows(spark, data_dir)
    feats = _features(rows)
    stack = V.fit_stack(rows, feats)
    test = mt.test_features(spark, data_dir)
    return stack.predict(test).select("id", F.col("prediction").alias("prediction_label"))


def submission(predictions: DataFrame) -> DataFrame:
    return predictions.select("id", F.col("prediction_label").alias("battery_output"))


def write_submission(df: DataFrame, path: str) -> str:
    """A headed CSV of id and battery_output in ascending id order."""
    df.repartition(1).sortWithinPartitions("id").write.mode("overwrite").option("header", True).csv(path)
    return path


def submission_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the submission CSV (id, battery_output, ascending id) and returns it."""
    out = submission(predict_test(spark, data_dir))
    path = write_submission(out, f"{fresh_dir(spark, 'submission')}/submission")
    return spark.read.option("header", True).schema("id bigint, battery_output double").csv(path)


# ---------------------------------------------------------------------------
# Iterative imputation
# ---------------------------------------------------------------------------

# Small boosted trees per incomplete column; rounds of simultaneous updates.
IMPUTE_TREES, IMPUTE_DEPTH, IMPUTE_ROUNDS = 20, 4, 1
_NUMERIC_TYPES = ("double", "float", "int", "bigint", "smallint")


def impute_missing(merged: DataFrame, rounds: int = IMPUTE_ROUNDS) -> DataFrame:
    """Long table (time, column_name, imputed) of every NULL numeric feature cell.

    Start from column means; each round predicts every incomplete column from the other
    columns' current values with a small boosted-tree regressor fitted on the rows where
    that column was observed, then all predictions replace the imputed cells at once.
    Imputed values are clipped to the column's observed range. Observed cells never
    change. The per-column fits of a round are independent, so they run concurrently.
    """
    from pyspark.ml.regression import GBTRegressor

    numeric = [c for c, t in merged.dtypes if t in _NUMERIC_TYPES and c not in (TARGET, "id")]
    aggs = []
    for c in numeric:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}"),
                 F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    stats = merged.agg(F.count(F.lit(1)).alias("_rows"), *aggs).first()
    rows = stats["_rows"]
    incomplete = [c for c in numeric if 0 < stats[f"n_{c}"] < rows]
    if not incomplete:
        return merged.sparkSession.createDataFrame([], f"{TIME} timestamp_ntz, column_name string, imputed double")
    cur = merged.select(
        TIME, *[F.coalesce(F.col(c).cast("double"), F.lit(stats[f"m_{c}"])).alias(c) for c in numeric],
        *[F.col(c).isNull().alias(f"_miss_{c}") for c in incomplete]).checkpoint()
    for _ in range(rounds):
        def fit_one(c):
            others = [o for o in numeric if o != c]
            train = M.assemble(cur.where(~F.col(f"_miss_{c}")).select(*others, F.col(c).alias("_label")), others)
            est = GBTRegressor(labelCol="_label", featuresCol="features", maxIter=IMPUTE_TREES,
                               maxDepth=IMPUTE_DEPTH, seed=V.SEED)
            return c, others, est.fit(train)

        fitted = V.run_parallel([(lambda c=c: fit_one(c)) for c in incomplete])
        nxt = cur
        for c, others, model in fitted:
            scored = model.transform(M.assemble(nxt, others)).drop("features")
            clipped = F.least(F.greatest(F.col("prediction"), F.lit(stats[f"lo_{c}"])), F.lit(stats[f"hi_{c}"]))
            nxt = scored.withColumn(f"_new_{c}", clipped).drop("prediction")
        cur = nxt.select(TIME, *[F.when(F.col(f"_miss_{c}"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                                 if c in incomplete else F.col(c) for c in numeric],
                         *[f"_miss_{c}" for c in incomplete]).checkpoint()
    cells = cur.select(TIME, *[F.when(F.col(f"_miss_{c}"), F.col(c)).alias(c) for c in incomplete])
    return cells.unpivot(TIME, incomplete, "column_name", "imputed").where(F.col("imputed").isNotNull())


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed values of every missing numeric feature cell of the merged table."""
    return impute_missing(mt.merge_sources(spark, data_dir))


# ---------------------------------------------------------------------------
# Parameter search and boosting
# ---------------------------------------------------------------------------

def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search over the leaf-wise booster, scored by cross-validated MAE."""
    from gridspark.ml.search import tune

    _, feats, train, _ = _split_rows(spark, data_dir)
    rows = [{k: v for k, v in r.items() if k != "_preset"} for r in tune(train, feats)]
    return _frame(spark, rows, "trial int, params string, mae double, chosen boolean")


def boost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original tuned booster against 10 rounds of AdaBoost.R2 over it, by cross-validated MAE."""
    from gridspark.ml.search import boost_compare, tune

    _, feats, train, _ = _split_rows(spark, data_dir)
    chosen = next(r for r in tune(train, feats) if r["chosen"])["_preset"]
    return _frame(spark, boost_compare(train, feats, chosen), "variant string, mae double, chosen boolean")


# ---------------------------------------------------------------------------
# Feature transforms for model inputs
# ---------------------------------------------------------------------------

def one_hot_categoricals(rows: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Adds ``{col}_onehot`` vectors: one slot per category, ordered by descending
    frequency then value (the index of :func:`encode_categoricals`), none dropped."""
    from pyspark.ml.feature import OneHotEncoder

    indexed = rows
    for c in cols:
        counts = rows.groupBy(F.col(c).cast("bigint").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        w = Window.orderBy(F.desc("_n"), F.asc("_v"))
        # One row per distinct value of a calendar or counter column: broadcast.
        index = counts.select("_v", (F.row_number().over(w) - 1).cast("double").alias(f"{c}_index"))
        indexed = indexed.join(F.broadcast(index), F.col(c).cast("bigint") == F.col("_v"), "left").drop("_v")
    enc = OneHotEncoder(inputCols=[f"{c}_index" for c in cols], outputCols=[f"{c}_onehot" for c in cols],
                        dropLast=False, handleInvalid="error")
    return enc.fit(indexed).transform(indexed).drop(*[f"{c}_index" for c in cols])


def pca_project(rows: DataFrame, k: int) -> DataFrame:
    """Adds ``pca``: the first ``k`` principal components of the standardised numeric
    features (Spark ML ``StandardScaler`` then ``PCA``)."""
    from pyspark.ml.feature import PCA, StandardScaler

    cols = [c for c, v in _variances(rows, _numeric_features(rows)).items() if v > 0]
    vec = M.assemble(rows.select("*", *[F.col(c).cast("double").alias(f"_d_{c}") for c in cols]),
                     [f"_d_{c}" for c in cols])
    scaled = StandardScaler(inputCol="features", outputCol="_z", withMean=True, withStd=True).fit(vec).transform(vec)
    model = PCA(k=min(k, len(cols)), inputCol="_z", outputCol="pca").fit(scaled)
    return model.transform(scaled).drop("features", "_z", *[f"_d_{c}" for c in cols])
