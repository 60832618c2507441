"""Plan shape of the per-second jobs: no Python row functions, no window over raw
records, and scans that read only the columns the job needs."""

from __future__ import annotations

import pytest

from gridspark.plans import frequency as fq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    fq.containment_dispatch, fq.halfhour_dispatch_mw, fq.halfhour_frequency_stats,
    fq.efa_block_frequency_mean, fq.frequency_percentiles_approx, fq.frequency_excursions,
])
def test_per_second_jobs_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "received_at" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_validation_window_never_sees_raw_records_unkeyed(spark, sf0001):
    plan = _plan(fq.load_valid(spark, sf0001))
    assert "Window" not in plan  # de-duplication is a hash aggregate
    assert plan.count("Scan parquet") == 1


def test_features_reduce_before_ordering(spark, sf0001):
    plan = fq.frequency_features(fq.load_valid(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    # The only window runs above the half-hour aggregate.
    window_at = plan.find("Window")
    assert window_at != -1 and plan.find("HashAggregate") > window_at
