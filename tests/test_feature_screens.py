"""Feature screens and encodings against NumPy on small made-up model rows."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from gridspark.plans import forecasting

START = dt.datetime(2022, 7, 1)
NAMES = ["month", "a", "near_a", "flat", "still"]


@pytest.fixture
def table(spark, monkeypatch):
    rng = np.random.default_rng(5)
    a = rng.normal(size=60)
    x = np.column_stack([rng.integers(1, 5, 60), a, a + 0.05 * rng.normal(size=60), 0.1 * rng.normal(size=60), np.full(60, 2.0)])
    target = a + 0.3 * rng.normal(size=60)
    rows = [(START + dt.timedelta(minutes=30 * i), *map(float, v), float(y)) for i, (v, y) in enumerate(zip(x, target))]
    df = spark.createDataFrame(rows, "utc_settlement_datetime timestamp_ntz, " + ", ".join(f"{c} double" for c in NAMES)
                               + ", battery_output double")
    monkeypatch.setattr(forecasting, "model_rows", lambda spark, data_dir: df)
    monkeypatch.setattr(forecasting, "CATEGORICAL", ("month",))
    return x, target


def test_categories_are_numbered_by_frequency_then_value(spark, table):
    values = table[0][:, 0].astype(int).tolist()
    counts = Counter(values)
    order = sorted(counts, key=lambda v: (-counts[v], v))
    got = forecasting.encode_categoricals(spark, "").orderBy("utc_settlement_datetime").collect()
    assert [(r["value"], r["category_index"]) for r in got] == [(v, order.index(v)) for v in values]


def test_low_variance_features_are_marked(spark, table):
    got = {r["column_name"]: r for r in forecasting.drop_low_variance(spark, "").collect()}
    assert np.allclose([got[c]["variance"] for c in NAMES], table[0].var(axis=0))
    assert [got[c]["kept"] for c in NAMES] == [True, True, True, False, False]


def test_of_two_collinear_features_the_better_one_stays(spark, table):
    x, target = table
    strength = {c: abs(np.corrcoef(x[:, i], target)[0, 1]) for i, c in enumerate(NAMES[:4])}
    got = {r["column_name"]: r for r in forecasting.drop_collinear(spark, "").collect()}
    assert set(got) == set(strength)
    assert all(np.isclose(got[c]["abs_corr_target"], s) for c, s in strength.items())
    worse = min("a", "near_a", key=strength.get)
    assert [c for c in got if not got[c]["kept"]] == [worse]


def test_normalized_features_are_scores_and_constant_ones_are_null(spark, table):
    x = table[0]
    got = forecasting.normalize_features(spark, "").orderBy("utc_settlement_datetime").collect()
    for i, c in enumerate(NAMES[1:4], 1):
        z = [r["z"] for r in got if r["column_name"] == c]
        assert np.allclose(z, (x[:, i] - x[:, i].mean()) / x[:, i].std(ddof=1))
    assert all(r["z"] is None for r in got if r["column_name"] == "still")
    assert len(got) == 240
