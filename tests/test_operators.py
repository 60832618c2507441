"""Operators and column builders on small frames built here, with odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridspark.functions import dispatch as D
from gridspark.functions.parsing import day_first_or_serial_date, iso_second, slash_minute
from gridspark.functions.stats import adjusted_skew
from gridspark.operators.timeseries import floor_time, interpolate_linear, resample_ffill
from gridspark.plans.base_tables import calendar_parts
from gridspark.plans.contracts import contracts_in_force_daily, contracts_in_force_hourly

# Worked curve values for given deviations d (Hz).
CURVE_CASES = [
    (-0.6, dict(dcl=100, dch=0, dml=100, dmh=0, drl=100, drh=0, ffr=100)),
    (-0.2, dict(dcl=5.04, dch=0, dml=100, dmh=0, drl=100, drh=0, ffr=38.1452)),
    (-0.1, dict(dcl=2.3, dch=0, dml=5, dmh=0, drl=45.946, drh=0, ffr=17.5262)),
    (0.0, dict(dcl=0, dch=0, dml=0, dmh=0, drl=0, drh=0, ffr=0)),
    (0.1, dict(dcl=0, dch=-2.3, dml=0, dmh=-5, drl=0, drh=-45.946, ffr=-17.5262)),
    (0.3, dict(dcl=0, dch=-36.71, dml=0, dmh=-195, drl=0, drh=-154.0542, ffr=-58.7642)),
    (0.6, dict(dcl=0, dch=100, dml=0, dmh=-100, drl=0, drh=-316.2165, ffr=-120.6212)),
]


def test_curves(spark):
    df = spark.createDataFrame([(d,) for d, _ in CURVE_CASES] + [(None,)], "d double")
    names = ("dcl", "dch", "dml", "dmh", "drl", "drh", "ffr")
    rows = df.select("d", *[D.curve(n, F.col("d")).alias(n) for n in names]).collect()
    got = {r["d"]: r for r in rows}
    for d, want in CURVE_CASES:
        for n in names:
            assert got[d][n] == pytest.approx(want[n], abs=1e-9), (d, n)
    assert all(got[None][n] is None for n in names)


def test_mirrored_high_sides_cap_at_minus_100(spark):
    df = spark.createDataFrame([(0.6,), (-0.6,), (0.1,)], "d double")
    r = {x["d"]: x for x in df.select("d", D.mirrored_high("dcl", F.col("d")).alias("h"),
                                        D.ffr_symmetric(F.col("d")).alias("s")).collect()}
    assert r[0.6]["h"] == -100 and r[-0.6]["h"] == 0
    assert r[0.6]["s"] == -100 and r[-0.6]["s"] == 100
    assert r[0.1]["s"] == pytest.approx(-17.5262)


def test_half_precision(spark):
    df = spark.createDataFrame([("49.984",), ("50.015",), ("50.016",)], "f string")
    got = [r[0] for r in df.select(D.half_precision_hz(F.col("f").cast("decimal(18,9)"))).collect()]
    assert got == [49.96875, 50.0, 50.03125]


def test_adjusted_skew(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 9.0), (2, 3.0), (2, 3.0), (2, 3.0),
                                (3, 1.0), (3, 2.0), (4, None)], "g int, v double")
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(adjusted_skew(F.col("v")).alias("s")).collect()}
    assert got[1] == pytest.approx(1.3309377322)
    assert got[2] == 0.0 and got[3] is None and got[4] is None


def test_parsers(spark):
    # Made-up landed text, including junk and impossible dates.
    texts = ["2022-04-01T00:00:01.000", " 2022-04-01 00:00:02 ", "2022-04-01T00:00:03", "NaT", "",
             "null", "2022-13-45 00:00:00", "0000-00-00 00:00:00", "2022-02-30 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_second(F.col("t"))).collect()]
    assert got[:3] == [dt.datetime(2022, 4, 1, 0, 0, s) for s in (1, 2, 3)]
    assert got[3:] == [None] * 7
    d = spark.createDataFrame([("01/09/2021",), ("44470",), (" 31/08/2021",), ("bad",), (None,)], "t string")
    assert [r[0] for r in d.select(day_first_or_serial_date(F.col("t"))).collect()] == [
        dt.date(2021, 9, 1), dt.date(2021, 10, 1), dt.date(2021, 8, 31), None, None]
    s = spark.createDataFrame([("4/1/2022 0:30",), ("13/1/2022 0:30",)], "t string")
    assert [r[0] for r in s.select(slash_minute(F.col("t"), day_first=False)).collect()] == [
        dt.datetime(2022, 4, 1, 0, 30), None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 13, 30),), (dt.datetime(2021, 1, 3, 0, 0),)],
                               "t timestamp_ntz")
    parts = calendar_parts(F.col("t"))
    rows = df.select(*[v.alias(k) for k, v in parts.items()]).collect()
    assert rows[0]["dayofweek"] == 0 and rows[0]["is_lunch_hr"] == 1 and rows[0]["is_working_hr"] == 1
    assert rows[1]["week_of_year"] == 53 and rows[1]["is_wknd"] == 1
    assert rows[0]["season"] == 1 and rows[0]["is_winter"] == 0


def test_interpolate_linear(spark):
    vals = [None, 1.0, None, None, 7.0, None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "k int, i int, v double")
    got = [r["v"] for r in interpolate_linear(df, ["k"], ["i"], "v").orderBy("i").collect()]
    assert got == [None, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_resample_ffill(spark):
    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m)
    df = spark.createDataFrame([(0, t(0, 10), 1.0), (0, t(1, 0), None), (0, t(2, 10), 3.0)],
                               "k int, ts timestamp_ntz, v double")
    got = [(r["ts"], r["v"]) for r in resample_ffill(df, ["k"], "ts", ["v"]).orderBy("ts").collect()]
    assert got == [(t(0, 0), None), (t(0, 30), 1.0), (t(1, 0), None), (t(1, 30), None), (t(2, 0), None)]


def test_floor_time_efa_blocks(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 3, 31, 23, 0),), (dt.datetime(2022, 4, 1, 2, 59),),
                                (dt.datetime(2022, 4, 1, 3, 0),), (dt.datetime(2022, 3, 27, 1, 45),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(floor_time(F.col("t"), 14400, 10800)).collect()]
    assert got == [dt.datetime(2022, 3, 31, 23), dt.datetime(2022, 3, 31, 23), dt.datetime(2022, 4, 1, 3),
                   dt.datetime(2022, 3, 26, 23)]


def _random_contracts(n, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = dt.datetime(2022, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 40))
        end = start + dt.timedelta(hours=rng.randint(-5, 24 * 9))  # some reversed
        rows.append((rng.choice(["FFR", "DCL", "DCH", "DRL"]), start, end))
    rows.append(("DCH", dt.datetime(2022, 1, 5), dt.datetime(2022, 1, 5)))  # zero length
    rows.append(("DCH", dt.datetime(2022, 1, 5), dt.datetime(2022, 1, 5)))  # repeated
    rows.append(("FFR", None, dt.datetime(2022, 1, 5)))                     # open start
    return rows


def _brute(rows, step):
    counts = {}
    for svc, s, e in rows:
        if s is None or e is None or s > e:
            continue
        t = s
        while t <= e:
            key = t.date() if step == "day" else t
            counts.setdefault(key, {}).setdefault(svc, 0)
            counts[key][svc] += 1
            t += dt.timedelta(days=1) if step == "day" else dt.timedelta(hours=1)
    return counts


@pytest.mark.parametrize("step", ["day", "hour"])
def test_sweep_counts_equal_brute_force(spark, step):
    rows = _random_contracts(60, 7)
    df = spark.createDataFrame(rows, "service string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    out = contracts_in_force_daily(df) if step == "day" else contracts_in_force_hourly(df)
    key = "date" if step == "day" else "hour"
    got = {r[key]: {s: r[s] for s in ("FFR", "DCL", "DCH", "DRL") if r[s] is not None} for r in out.collect()}
    assert got == _brute(rows, step)


def test_halfhour_mw_independent_of_partitioning(spark, sf0001):
    from gridspark.plans.frequency import dispatch_mw_per_halfhour, valid_readings
    from gridspark.sources.tables import read_table

    raw = read_table(spark, sf0001, "freq_readings")
    a = dispatch_mw_per_halfhour(valid_readings(raw.repartition(1))).collect()
    b = dispatch_mw_per_halfhour(valid_readings(raw.repartition(7, "reading_id"))).collect()
    def key(r):
        return (r["meter_id"], r["dtm"])
    a, b = sorted(a, key=key), sorted(b, key=key)
    assert [key(r) for r in a] == [key(r) for r in b]
    for x, y in zip(a, b):
        assert x["n_readings"] == y["n_readings"]
        assert math.isclose(x["disp_ffr_MW"], y["disp_ffr_MW"], rel_tol=1e-12, abs_tol=1e-12)


def test_cleaning_and_rows(spark, tmp_path):
    from gridspark.operators.cleaning import sanitize_column_names, sentinel_to_null
    from gridspark.operators.rows import tail_rows, warmup_prefix
    from gridspark.sources.csv_files import csv_scan, csv_sink

    df = spark.createDataFrame([(1, "a"), (2, " - "), (3, None)], "`E_AB-1` int, `v.x` string")
    assert sanitize_column_names(df).columns == ["E_AB1", "vx"]
    with pytest.raises(ValueError):
        sanitize_column_names(spark.createDataFrame([(1, 2)], "`a-b` int, `ab` int"))
    assert [r[0] for r in df.select(sentinel_to_null(F.col("`v.x`"))).collect()] == ["a", None, None]

    train = spark.createDataFrame([(i, float(i)) for i in range(10)], "t int, y double")
    assert [r["t"] for r in tail_rows(train, [], "t", 3).orderBy("t").collect()] == [7, 8, 9]
    test = spark.createDataFrame([(10,), (11,)], "t int")
    warm = warmup_prefix(train, test, "t", 2, "y").orderBy("t").collect()
    assert [(r["t"], r["is_warmup"]) for r in warm] == [(8, True), (9, True), (10, False), (11, False)]

    path = str(tmp_path / "csv")
    csv_sink(spark.createDataFrame([("0", 1.5, "x"), ("1", None, "y")], "_index string, a double, b string"),
             path, single_file=True)
    back = csv_scan(spark, path, spark.createDataFrame([], "a double, b string").schema, index_column=True)
    assert sorted(back.collect(), key=lambda r: r["b"]) == [(1.5, "x"), (None, "y")]


def test_blocked_forward_fill_equals_plain(spark):
    from gridspark.operators.timeseries import forward_fill, forward_fill_blocked

    rng = random.Random(3)
    rows = [(k, i, None if rng.random() < 0.7 else float(i), None if i < 5 else (None if rng.random() < 0.9 else 1.0))
            for k in (0, 1) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, i int, a double, b double")
    plain = forward_fill(df, ["k"], ["i"], ["a", "b"]).collect()
    blocked = forward_fill_blocked(df, ["k"], "i", ["a", "b"], F.floor(F.col("i") / 16)).collect()
    want = sorted((r["k"], r["i"], r["a"], r["b"]) for r in plain)
    got = sorted((r["k"], r["i"], r["a"], r["b"]) for r in blocked)
    assert got == want


def test_landed_national_readings_come_before_the_archive(spark):
    from decimal import Decimal

    from gridspark.plans.frequency import merge_national

    t = dt.datetime(2022, 4, 1)
    landed = spark.createDataFrame(
        [("NAT-0001", t, Decimal("50.1")), ("FM_X", t + dt.timedelta(seconds=3), Decimal("50.3"))],
        "meter_id string, dtm timestamp_ntz, f_exact decimal(18,9)")
    archive = spark.createDataFrame([(t, [50000, None, 49812, 0]), (None, [50000])],
                                    "minute_start timestamp_ntz, f_mhz array<int>")
    got = {r["dtm"].second: r["f"] for r in merge_national(landed, archive).collect()}
    assert got == {0: 50.1, 2: 49.812}


def test_events_run_across_midnight_and_end_at_gaps(spark):
    from decimal import Decimal

    from gridspark.plans.frequency import excursion_events

    midnight = dt.datetime(2022, 4, 2)
    values = {-3: "49.7", -2: "49.6", -1: "49.7", 0: "49.79", 1: "49.8", 2: "50.3", 4: "50.4", 5: "50.2", 6: "49.1"}
    rows = [("A", midnight + dt.timedelta(seconds=s), Decimal(v), float(v)) for s, v in values.items()]
    found = excursion_events(spark.createDataFrame(
        rows, "meter_id string, dtm timestamp_ntz, f_exact decimal(18,9), f double")).collect()
    got = sorted(((r["start_ts"] - midnight).total_seconds(), r["direction"], r["seconds"], r["extreme_f"]) for r in found)
    assert got == [(-3, "low", 4, 49.6), (2, "high", 1, 50.3), (4, "high", 1, 50.4), (6, "low", 1, 49.1)]


def test_blocked_row_frames_and_interpolation_equal_plain(spark):
    from gridspark.operators.blocked import interpolate_linear_blocked, row_frame_features_blocked
    from gridspark.operators.timeseries import row_frame_features

    rng = random.Random(9)
    rows = [(k, i, None if rng.random() < 0.4 else float(rng.randint(-50, 50)))
            for k in (0, 1) for i in range(0, 700, rng.choice([1, 1, 2]))]
    rows += [(2, 0, None), (2, 1, 4.0)]  # a short series with a leading gap
    df = spark.createDataFrame(rows, "k int, i int, v double")
    spec = (("_l1", "lag", 1), ("_l2", "lag", 2), ("_a8", "avg", 8), ("_m48", "max", 48),
            ("_s24", "sum", 24), ("_d2", "diff", 2))
    coarse = F.floor(F.col("i") / 37)
    plain = row_frame_features(df, ["k"], ["i"], ["v"], spec).collect()
    blocked = row_frame_features_blocked(df, ["k"], "i", ["v"], spec, coarse, block_rows=50).collect()
    assert sorted(map(tuple, plain), key=repr) == sorted(map(tuple, blocked), key=repr)

    plain_i = interpolate_linear(df, ["k"], ["i"], "v").collect()
    blocked_i = interpolate_linear_blocked(df, ["k"], "i", "v", coarse, block_rows=50).collect()
    def norm(rs):
        return sorted(((r["k"], r["i"], None if r["v"] is None else round(r["v"], 9)) for r in rs), key=repr)

    assert norm(plain_i) == norm(blocked_i)


def test_tender_folder_without_byte_order_mark(spark, tmp_path):
    from gridspark.sources.tender_files import read_tender_folder

    # Made-up report files: UTF-8 with BOM and CRLF, UTF-16LE without a BOM, and junk bytes.
    header = ["Tender Ref", "Status", "Company Name", "Tendered Unit \n(BMU/Unit ID)", "Start Date"]
    plain_header = ["Tender Ref", "Status", "Company Name", "Tendered Unit", "Start Date"]
    rows = [["301.1", "Accepted", "Acme", "E_A-1", "01/08/2021"], ["301.2", "Rejected", "Acme", "E_A-2", "44470"]]
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbf" + "\r\n".join(
        ",".join(f'"{c}"' for c in r) for r in [header] + rows[:1]).encode() + b"\r\n")
    (tmp_path / "b.csv").write_bytes("\n".join("\t".join(r) for r in [plain_header] + rows[1:]).encode("utf-16-le")
                                     + "\n".encode("utf-16-le"))
    (tmp_path / "c.csv").write_bytes(b"\x80\x81\x82 junk \xff")
    bids, rejects = read_tender_folder(spark, str(tmp_path))
    got = sorted((r["tender_ref"], r["status"], r["tendered_unit"], r["start_date"], r["source_file"])
                 for r in bids.collect())
    assert got == [("301.1", "Accepted", "E_A-1", "01/08/2021", "a.csv"),
                   ("301.2", "Rejected", "E_A-2", "44470", "b.csv")]
    assert [r["path"].rsplit("/", 1)[-1] for r in rejects.collect()] == ["c.csv"]
