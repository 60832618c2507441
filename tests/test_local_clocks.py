"""Sources kept by local time on the days of both clock changes (made-up values)."""

import datetime as dt

import pytest

from gridspark.plans.model_table import join_day_ahead, join_generation


@pytest.mark.parametrize("day, hours", [
    (dt.datetime(2022, 3, 27), [0, 2, 3, 4]),  # clocks go forward: no hour 1
    (dt.datetime(2022, 10, 30), [1, 1, 2, 3]),  # clocks go back: hour 1 comes twice
])
def test_local_sources_follow_the_clock(spark, day, hours):
    at = [day + dt.timedelta(hours=h) for h in range(5)]
    base = spark.createDataFrame([(i, t) for i, t in enumerate(at[:4])], "id long, utc_settlement_datetime timestamp_ntz")
    generation = spark.createDataFrame([(t, {"U": 10.0 * h}) for h, t in enumerate(at)],
                                       "local_datetime timestamp_ntz, unit_quantity map<string,double>")
    prices = spark.createDataFrame([(t, float(h)) for h, t in enumerate(at)], "date_time timestamp_ntz, value double")
    got = join_day_ahead(join_generation(base, generation), prices).orderBy("id").collect()
    assert [r["day_ahead_price"] for r in got] == hours
    assert [r["unit_quantity"]["U"] for r in got] == [10 * h / hours.count(h) for h in hours]
