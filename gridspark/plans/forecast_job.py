"""The whole battery-output forecasting job, restartable step by step.

Steps, each written to its own folder under ``out_dir`` and skipped when a previous run
already completed it (a ``_SUCCESS`` marker), so a job stopped at any step resumes from
the written tables and saved models:

1. prepared base tables, half-hourly frequency features, half-hourly auction table and
   the day-ahead price table (written for reference; the model does not join it);
2. the training and test feature tables built from those written inputs;
3. the five base models and the stacked model, fitted on all training rows and saved,
   with the bases' out-of-fold mean absolute errors;
4. test predictions and the submission CSV (id, battery_output), in ascending id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.ml import models as M
from gridspark.ml import validation as V
from gridspark.ml.persist import load_fitted, save_fitted
from gridspark.operators.upsert import path_exists
from gridspark.plans import base_tables as bt
from gridspark.plans import model_table as mt
from gridspark.plans.forecasting import submission, write_submission
from gridspark.plans.market import auction_rows, half_hourly_auction, half_hourly_day_ahead
from gridspark.session import fresh_dir
from gridspark.sources.tables import read_table


def _done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _step(spark: SparkSession, path: str, build) -> DataFrame:
    """Write ``build()`` to ``path`` unless a completed copy is already there."""
    if not _done(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _models(spark: SparkSession, train: DataFrame, out: str) -> V.Stack:
    done = f"{out}/_SUCCESS"
    names = list(M.BASE_MODELS)
    if path_exists(spark, done):
        bases = [load_fitted(spark, f"{out}/base_{n}") for n in names]
        meta = load_fitted(spark, f"{out}/meta")
        return V.Stack(bases, meta, bases[0].features)
    feats = mt.feature_names(train)
    stack = V.fit_stack(train, feats)
    for b in stack.bases:
        save_fitted(spark, b, f"{out}/base_{b.name}")
    save_fitted(spark, stack.meta, f"{out}/meta")
    spark.createDataFrame([(m, float(e) if e is not None else None) for m, e in stack.oof_mae.items()],
                          "model string, oof_mae double").coalesce(1).write.mode("overwrite").parquet(f"{out}/cv_mae")
    _touch(spark, done)
    return stack


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def run_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Run (or resume) every step; returns the submission CSV folder."""
    base = _step(spark, f"{out_dir}/prepared_base", lambda: bt.pruned_base(spark, data_dir))
    freq = _step(spark, f"{out_dir}/frequency_features", lambda: mt.frequency_model_features(spark, data_dir))
    auction = _step(spark, f"{out_dir}/auction",
                    lambda: half_hourly_auction(auction_rows(spark, data_dir)))
    _step(spark, f"{out_dir}/day_ahead",
          lambda: half_hourly_day_ahead(read_table(spark, data_dir, "day_ahead_prices")))
    merged = mt.merge_prepared(base, freq, auction)
    train_dir = f"{out_dir}/training"
    if not _done(spark, f"{train_dir}/rows"):
        _write_training(spark, data_dir, train_dir, merged)
    train = spark.read.parquet(f"{train_dir}/rows")
    test = _step(spark, f"{out_dir}/test_features", lambda: mt.test_features(spark, data_dir, merged))
    stack = _models(spark, train, f"{out_dir}/models")
    preds = _step(spark, f"{out_dir}/predictions", lambda: stack.predict(test).select(
        "id", F.col("prediction").alias("prediction_label")))
    sub_path = f"{out_dir}/submission"
    if not _done(spark, sub_path):
        write_submission(submission(preds), sub_path)
    return sub_path


def _write_training(spark: SparkSession, data_dir: str, train_dir: str, merged: DataFrame) -> None:
    complete = f"{train_dir}/complete"
    if not _done(spark, complete):
        mt.complete_training_rows(spark, data_dir, merged).write.mode("overwrite").parquet(complete)
    mt.filter_training_rows(spark.read.parquet(complete)).write.mode("overwrite").parquet(f"{train_dir}/rows")


def forecast_battery_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole job into a fresh folder and returns the submission (id, battery_output)."""
    path = run_forecast(spark, data_dir, fresh_dir(spark, "forecast"))
    return spark.read.option("header", True).schema("id bigint, battery_output double").csv(path)
