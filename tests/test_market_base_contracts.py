"""Market, base-table and contract jobs against their reference SQL."""

from __future__ import annotations

import pytest

from gridspark.plans import base_tables as bt
from gridspark.plans import contracts as ct
from gridspark.plans import market as mk
from gridspark.plans.base_tables_sql import BASE_SQL
from gridspark.plans.contracts_sql import CONTRACTS_SQL
from gridspark.plans.market_sql import MARKET_SQL, PREPARE_GENERATION_SQL

from oracle import assert_same, duck

JOBS = {
    "market_results_by_service": (mk.market_results_by_service, MARKET_SQL),
    "prepare_auction": (mk.prepare_auction, MARKET_SQL),
    "prepare_day_ahead": (mk.prepare_day_ahead, MARKET_SQL),
    "generation_latest_revision": (mk.generation_latest_revision, MARKET_SQL),
    "auction_daily_summary": (mk.auction_daily_summary, MARKET_SQL),
    "prepare_base": (bt.prepare_base, BASE_SQL),
    "datetime_features": (bt.datetime_features, BASE_SQL),
    "calendar_features_corrected": (bt.calendar_features_corrected, BASE_SQL),
    "period_flag_dx": (bt.period_flag_dx, BASE_SQL),
    "sigma_clip_outputs": (bt.sigma_clip_outputs, BASE_SQL),
    "regression_metrics": (bt.regression_metrics, BASE_SQL),
    "profile_table": (bt.profile_table, BASE_SQL),
    "contract_ledger": (ct.contract_ledger, CONTRACTS_SQL),
    "contract_daily_counts": (ct.contract_daily_counts, CONTRACTS_SQL),
    "contract_hourly_counts": (ct.contract_hourly_counts, CONTRACTS_SQL),
    "contract_daily_volume": (ct.contract_daily_volume, CONTRACTS_SQL),
    "unit_tenders": (ct.unit_tenders, CONTRACTS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = JOBS[name]
    assert_same(job(spark, sf001), sf001, sql[name], rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_odd(spark, odd_dir, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd_dir), odd_dir, sql[name], rel=1e-9, abs_tol=1e-9)


def _map_rows(pdf, col):
    out = {}
    for t, m in zip(pdf["local_datetime"], pdf[col]):
        items = m.items() if isinstance(m, dict) else zip(m["key"], m["value"])
        out[t.to_pydatetime() if hasattr(t, "to_pydatetime") else t] = sorted(
            (k, round(float(v), 9)) for k, v in items)
    return out


def test_prepare_generation_map(spark, sf001):
    got = _map_rows(mk.prepare_generation(spark, sf001).toPandas(), "unit_quantity")
    want = _map_rows(duck(sf001, PREPARE_GENERATION_SQL), "unit_quantity")
    assert got == want
