"""Model features on small made-up half-hours, with exact values."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gridspark.functions.stats import bin_stats
from gridspark.operators.timeseries import floor_time
from gridspark.plans import forecasting, frequency
from gridspark.plans.model_table import LAG_INPUTS, with_lag_features

START = dt.datetime(2022, 7, 1)


def test_frames_count_complete_rows_and_must_be_full(spark):
    # Row 10 has no reading: it is left out, and the frames run over the rows around it.
    rows = [(i, "train", START + dt.timedelta(minutes=30 * i), 1.0, *[None if i == 10 else float(i)] * len(LAG_INPUTS))
            for i in range(60)]
    merged = spark.createDataFrame(rows, "id long, split string, utc_settlement_datetime timestamp_ntz, "
                                   "battery_output double, " + ", ".join(f"{c} double" for c in LAG_INPUTS))
    got = {r["id"]: r for r in with_lag_features(merged).collect()}
    c = LAG_INPUTS[0]
    assert 10 not in got and len(got) == 59
    assert (got[11][f"{c}_lag30m"], got[11][f"{c}_lag1h"], got[11][f"{c}_diff1"]) == (9, 8, 2)
    assert got[47][f"{c}_daily_sum_lag24h"] is None
    assert got[48][f"{c}_daily_sum_lag24h"] == sum(range(49)) - 10


def test_outlier_scores_keep_small_valued_features(spark, monkeypatch):
    rng = np.random.RandomState(4)
    x = rng.normal(size=(200, 3)) * [1e-8, 1.0, 3e7]
    rows = [(START + dt.timedelta(minutes=30 * i), *map(float, v), float(i % 7)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "utc_settlement_datetime timestamp_ntz, a double, b double, c double, "
                               "battery_output double")
    monkeypatch.setattr(forecasting, "model_rows", lambda spark, data_dir: df)
    got = forecasting.drop_outlier_fraction(spark, "").orderBy("utc_settlement_datetime").toPandas()
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    want = np.einsum("ij,jk,ik->i", z, np.linalg.inv(np.corrcoef(z.T)), z)
    assert np.allclose(got["score"], want) and (~got["kept"]).sum() == 20


def test_derived_statistics_equal_direct_ones(spark, sf0001):
    valid = frequency.load_valid(spark, sf0001).where("minute(dtm) < 2")
    measured = frequency.with_containment(valid).groupBy("meter_id", floor_time(F.col("dtm")).alias("dtm"))
    direct = measured.agg(*[a for m in frequency.FEATURE_MEASURES for a in bin_stats(m)])
    derived = frequency.with_derived_stats(measured.agg(
        F.count(F.lit(1)).alias("_n"), *[a for m in frequency.BASE_MEASURES for a in bin_stats(m)]))
    want = direct.orderBy("meter_id", "dtm").toPandas()
    got = derived.orderBy("meter_id", "dtm").toPandas()
    names = want.columns[2:]
    assert len(want) and np.allclose(got[names].astype(float), want[names].astype(float), atol=1e-9, equal_nan=True)


def test_first_test_rows_look_back_on_training_rows(spark):
    rows = [(i, "train" if i < 50 else "test", START + dt.timedelta(minutes=30 * i), 1.0 if i < 50 else None, *[float(i)] * len(LAG_INPUTS))
            for i in range(55)]
    merged = spark.createDataFrame(rows, "id long, split string, utc_settlement_datetime timestamp_ntz, "
                                   "battery_output double, " + ", ".join(f"{c} double" for c in LAG_INPUTS))
    got = {r["id"]: r for r in with_lag_features(merged).collect()}
    c = LAG_INPUTS[0]
    assert got[50][f"{c}_daily_sum_lag24h"] == sum(range(3, 51)) and got[50][f"{c}_lag30m"] == 49
