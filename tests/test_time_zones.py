"""Results must not depend on the session time zone: every time here is zone-less."""

from __future__ import annotations

import pytest

from gridspark.plans import base_tables, contracts, frequency, market


@pytest.mark.parametrize("job", [
    frequency.halfhour_dispatch_mw, frequency.efa_block_frequency_mean, market.prepare_auction,
    market.market_results_by_service, base_tables.period_flag_dx, contracts.contract_hourly_counts,
])
def test_same_result_in_any_session_zone(spark, sf0001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        london = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == london
