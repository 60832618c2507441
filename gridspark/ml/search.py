"""Random parameter search and AdaBoost.R2 boosting for the leaf-wise booster.

Both score candidates by the mean validation MAE of the shuffled folds used for model
validation. Candidates share one binned copy of the rows, and all folds of a candidate grow side
by side. Finished trials are written to a table, so that a stopped search goes on where it ended.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.ml import models as M
from gridspark.ml import validation as V
from gridspark.ml.ensembles import BinnedRows, Preset
from gridspark.operators.upsert import path_exists
from gridspark.session import fresh_dir

TRIALS = 100
CV_FOLDS = 6
# Search ranges: trees, learning rate (log scale), leaves, rows per leaf, feature fraction.
RANGES = dict(n_trees=(10, 300), learning_rate=(1e-3, 0.5), num_leaves=(2, 256),
              min_rows_per_leaf=(1, 100), feature_fraction=(0.4, 1.0))
BOOST_ROUNDS = 10
#: Trials of one job, in task slots: what a stopped search can lose.
SLOTS_PER_JOB = 4
TRIAL_TABLE = "trial int, params string, mae double"


def draw_trials(n: int = TRIALS, seed: int = V.SEED) -> list[Preset]:
    """Seeded random presets from :data:`RANGES`; what is not searched stays as in the leaf-wise preset."""
    rng = np.random.RandomState(seed)
    out = []
    for _ in range(n):
        trees = int(rng.randint(RANGES["n_trees"][0], RANGES["n_trees"][1] + 1))
        rate = float(np.exp(rng.uniform(*np.log(RANGES["learning_rate"]))))
        leaves = int(rng.randint(RANGES["num_leaves"][0], RANGES["num_leaves"][1] + 1))
        rows = int(rng.randint(RANGES["min_rows_per_leaf"][0], RANGES["min_rows_per_leaf"][1] + 1))
        share = float(rng.uniform(*RANGES["feature_fraction"]))
        out.append(replace(M.LEAFWISE, trees=trees, learning_rate=rate, feature_fraction=share,
                           growth=replace(M.LEAFWISE.growth, leaves=leaves, min_rows=rows)))
    return out


def params_text(p: Preset) -> str:
    return (f"n_trees={p.trees}, learning_rate={p.learning_rate}, num_leaves={p.growth.leaves}, "
            f"min_rows_per_leaf={p.growth.min_rows}, feature_fraction={p.feature_fraction}")


def fold_rows(train: DataFrame, features: Sequence[str]) -> BinnedRows:
    """The rows with one sample for each fold of the cross-validation, without that fold."""
    folded = V.shuffled_folds(train, CV_FOLDS)
    return BinnedRows(folded, features, [F.col("fold") != f for f in range(1, CV_FOLDS + 1)], V.TIME, M.TARGET)


def fold_mae(rows: BinnedRows, presets: Sequence[Preset]) -> DataFrame:
    """``fit, mae``: mean over the folds of each preset's error on rows it has not seen."""
    found = V.sample_scores(rows.predictions(presets), "fit").where("part = 'validation'")
    return found.groupBy("fit").agg(F.aggregate(F.sort_array(F.collect_list("mae")), F.lit(0.0), lambda a, b: a + b,
                                                lambda total: total / F.lit(CV_FOLDS)).alias("mae"))


def tune(train: DataFrame, features: Sequence[str], trials: int = TRIALS, table: str | None = None) -> list[dict]:
    """Incumbent (trial 0) and seeded random trials with their mean validation MAE.

    ``table`` is the folder of the trial table. Trials found there are not run again.
    """
    spark = train.sparkSession
    table = table or fresh_dir(spark, "trials")
    candidates = [M.LEAFWISE, *draw_trials(trials)]
    step = SLOTS_PER_JOB * spark.sparkContext.defaultParallelism
    rows, found = None, {}
    for start in range(0, len(candidates), step):
        group, path = candidates[start:start + step], f"{table}/{start}-{start + step}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            rows = rows or fold_rows(train, features)
            texts = F.array(*[F.lit(params_text(p)) for p in group])
            (fold_mae(rows, group).select((F.col("fit") + start).alias("trial"), F.element_at(texts, F.col("fit") + 1).alias("params"), "mae")
             .coalesce(1).write.mode("overwrite").parquet(path))
        found |= {r["trial"]: r["mae"] for r in spark.read.schema(TRIAL_TABLE).parquet(path).collect()}
    out = [{"trial": i, "params": params_text(p), "mae": found.get(i), "_preset": p} for i, p in enumerate(candidates)]
    best = min(out, key=lambda r: (float("inf") if r["mae"] is None else r["mae"], r["trial"]))
    return [{**r, "chosen": r is best} for r in out]


def boost_compare(train: DataFrame, features: Sequence[str], preset: Preset, rounds: int = BOOST_ROUNDS) -> list[dict]:
    """Mean validation MAE of a preset and of its AdaBoost.R2 version over the CV folds."""
    found = fold_mae(fold_rows(train, features), [preset, replace(preset, rounds=rounds)])
    mae = {r["fit"]: r["mae"] for r in found.collect()}
    o, b = mae.get(0), mae.get(1)
    boosted_wins = b is not None and (o is None or b < o)
    return [{"variant": "original", "mae": o, "chosen": not boosted_wins},
            {"variant": "boosted", "mae": b, "chosen": boosted_wins}]
