"""Frequency jobs against their reference SQL, on the scaled tables and the odd copy."""

from __future__ import annotations

import pytest

from gridspark.plans import frequency as fq
from gridspark.plans.frequency_sql import FREQUENCY_SQL

from oracle import assert_same

JOBS = {
    "validate_frequency": lambda s, d: fq.load_valid(s, d).select("reading_id", "meter_id", "dtm", "f"),
    "containment_dispatch": fq.containment_dispatch,
    "containment_dispatch_rounded": fq.containment_dispatch_rounded,
    "moderation_regulation_dispatch": fq.moderation_regulation_dispatch,
    "dispatch_symmetric": fq.dispatch_symmetric,
    "halfhour_dispatch_mw": fq.halfhour_dispatch_mw,
    "halfhour_frequency_stats": fq.halfhour_frequency_stats,
    "efa_counters": fq.efa_counters,
    "efa_block_frequency_mean": fq.efa_block_frequency_mean,
    "lagged_features": fq.lagged_features,
    "frequency_halfhour_features": lambda s, d: fq.frequency_features(fq.load_valid(s, d)),
    "frequency_excursions": fq.frequency_excursions,
    "daily_dispatch_energy": fq.daily_dispatch_energy,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, FREQUENCY_SQL[name], rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_odd(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), odd_dir, FREQUENCY_SQL[name])


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_validation_job_partitions_every_record(spark, request, where):
    from gridspark.session import fresh_dir
    from gridspark.sources.tables import read_table

    data_dir = request.getfixturevalue(where)
    out = fresh_dir(spark, "validate-test")
    counts = fq.run_validate_frequency(spark, data_dir, out)
    total = read_table(spark, data_dir, "freq_readings").count()
    assert counts["valid"] + counts["repeat"] + counts["reject"] == total
    assert_same(fq.read_validated(spark, out), data_dir, FREQUENCY_SQL["validate_frequency"])
    rejects = fq.read_rejects(spark, out)
    assert rejects.count() == counts["reject"]
    assert {r[0] for r in rejects.select("reason").distinct().collect()} <= {"time", "value"}


def test_lagged_features_with_full_frames(spark):
    # Only the larger tables hold meters with more than 48 half-hours, so frames fill.
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = fq.lagged_features(spark, data_dir)
    assert df.count() > 0
    assert_same(df, data_dir, FREQUENCY_SQL["lagged_features"])
