"""Per-second grid frequency: validation, dispatch curves and half-hourly features.

Plan shape at scale: one Parquet scan with column pruning, row-local parsing and curve
evaluation inside whole-stage codegen, then a single hash aggregation per output grain
(second for de-duplication, half-hour or EFA block for statistics) with map-side partial
aggregation. A hot meter holds many distinct seconds and bins, so its rows still spread
over many reducers. Everything ordered (shift, counters, lags) runs after the 1,800-to-1
reduction to half-hours.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import dispatch as D
from gridspark.functions.parsing import decimal_text, iso_second
from gridspark.functions.stats import STATS, adjusted_skew, bin_stats
from gridspark.operators.timeseries import (
    bin_index, densify, epoch_seconds, floor_time, row_frame_features,
)
from gridspark.session import fresh_dir
from gridspark.sources.tables import read_table

# Accepted frequency range, Hz, inclusive.
F_MIN_HZ, F_MAX_HZ = 45, 55
EXACT = "decimal(18,9)"


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------

def check_readings(raw: DataFrame) -> DataFrame:
    """Parse each raw record; ``reason`` is NULL for a valid record, else 'time' or 'value'.

    Adds ``dtm_ts`` (the reading second) and ``f_exact`` (the reading as an exact decimal).
    """
    dtm_ts = iso_second(F.col("dtm"))
    f_parsed = decimal_text(F.col("f"))
    f_ok = f_parsed.between(F.lit(F_MIN_HZ), F.lit(F_MAX_HZ))
    reason = (F.when(dtm_ts.isNull(), F.lit("time"))
              .when(f_parsed.isNull() | ~f_ok, F.lit("value")))
    return raw.withColumns({
        "dtm_ts": dtm_ts,
        "f_exact": F.when(f_ok, f_parsed).cast(EXACT),
        "reason": reason,
    })


def valid_readings(raw: DataFrame) -> DataFrame:
    """One row per meter and second: the valid record with the smallest ``reading_id``.

    Columns: reading_id, meter_id, dtm, f_exact (decimal), f (double). Hash aggregation
    with ``min_by`` keeps map-side combining; no sort and no window are needed.
    """
    checked = check_readings(raw.select("reading_id", "meter_id", "dtm", "f"))
    # Rejected records are masked rather than filtered: a filter would be pushed into
    # the scan with the parse inlined, parsing every record twice.
    valid_id = F.when(F.col("reason").isNull(), F.col("reading_id"))
    return (
        checked.groupBy("meter_id", F.col("dtm_ts").alias("dtm"))
        .agg(F.min(valid_id).alias("reading_id"), F.min_by("f_exact", valid_id).alias("f_exact"))
        .where(F.col("reading_id").isNotNull())
        .withColumn("f", F.col("f_exact").cast("double"))
        .select("reading_id", "meter_id", "dtm", "f_exact", "f")
    )


def classify_readings(raw: DataFrame) -> DataFrame:
    """Every raw record with ``outcome`` valid, repeat or reject, and its ``reason``.

    One shuffle on (meter, second): a row number among the valid records of a second
    separates the kept reading from its repeats. Keys are seconds, so no group is large.
    """
    checked = check_readings(raw)
    # Rejected records need no rank; keying them by their own id keeps unparseable
    # records of one meter from piling into a single (meter, NULL) partition.
    valid = F.col("reason").isNull()
    w = Window.partitionBy("meter_id", F.when(valid, F.col("dtm_ts")),
                           F.when(~valid, F.col("reading_id"))).orderBy("reading_id")
    rank = F.when(valid, F.row_number().over(w))
    return checked.withColumn(
        "outcome",
        F.when(F.col("reason").isNotNull(), F.lit("reject"))
        .when(rank == 1, F.lit("valid")).otherwise(F.lit("repeat")),
    )


def run_validate_frequency(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write ``out_dir/checked`` partitioned by outcome, and the counts to ``out_dir/counts``.

    ``outcome=valid`` holds the readings table, ``outcome=reject`` the quarantined
    records with every source column and their reason, ``outcome=repeat`` the repeats.
    Writing once and deriving counts from the written table avoids a second pass over
    the raw feed.
    """
    raw = read_table(spark, data_dir, "freq_readings")
    classified = classify_readings(raw).select(
        *raw.columns, F.col("dtm_ts").alias("dtm_parsed"),
        F.col("f_exact").cast("double").alias("f_value"), "reason", "outcome")
    classified.write.mode("errorifexists").partitionBy("outcome").parquet(f"{out_dir}/checked")
    (spark.read.parquet(f"{out_dir}/checked").groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
     .coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/counts"))
    counts = {r["outcome"]: r["n"] for r in spark.read.parquet(f"{out_dir}/counts").collect()}
    return {k: int(counts.get(k, 0)) for k in ("valid", "repeat", "reject")}


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid readings table written by :func:`run_validate_frequency`."""
    return spark.read.parquet(f"{out_dir}/checked/outcome=valid").select(
        "reading_id", "meter_id", F.col("dtm_parsed").alias("dtm"), F.col("f_value").alias("f"))


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/checked/outcome=reject").drop("dtm_parsed", "f_value")


def validate_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated readings (reading_id, meter_id, dtm, f).

    Runs the validation job into a fresh folder under the checkpoint root (valid,
    repeat and reject partitions) and returns the valid readings table.
    """
    out = fresh_dir(spark, "validate_frequency")
    run_validate_frequency(spark, data_dir, out)
    return read_validated(spark, out)


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(read_table(spark, data_dir, "freq_readings"))


NATIONAL_METER = "NAT-0001"


def merge_national(landed: DataFrame, archive: DataFrame) -> DataFrame:
    """One valid reading per second of the national feed: the landed one, else the archive's.

    ``landed`` holds valid readings of any meters, ``archive`` packed minutes. Columns:
    meter_id, dtm, f_exact (decimal), f (double).
    """
    packed = archive.select("minute_start", F.posexplode("f_mhz").alias("_second", "_mhz"))
    unpacked = packed.select(
        F.timestamp_add("SECOND", F.col("_second"), F.col("minute_start")).alias("dtm"),
        (F.col("_mhz") * F.lit(Decimal("0.001"))).cast(EXACT).alias("_archived"))
    unpacked = unpacked.where(F.col("dtm").isNotNull() & F.col("_archived").between(F_MIN_HZ, F_MAX_HZ))
    national = landed.where(F.col("meter_id") == NATIONAL_METER).select("dtm", F.col("f_exact").alias("_landed"))
    merged = national.unionByName(unpacked, allowMissingColumns=True).groupBy("dtm").agg(
        F.coalesce(F.max("_landed"), F.max("_archived")).alias("f_exact"))
    return merged.select(F.lit(NATIONAL_METER).alias("meter_id"), "dtm", "f_exact",
                         F.col("f_exact").cast("double").alias("f"))


def system_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national system frequency per second, from landed readings and the archive."""
    return merge_national(load_valid(spark, data_dir), read_table(spark, data_dir, "national_frequency"))


# ---------------------------------------------------------------------------
# Dispatch per reading
# ---------------------------------------------------------------------------

def with_containment(valid: DataFrame) -> DataFrame:
    """Adds delta_freq and the DCL, DCH and FFR percentages and per-second energies."""
    d = D.deviation(F.col("f_exact"))
    out = valid.withColumn("delta_freq", d)
    d = F.col("delta_freq")
    out = out.withColumns({
        "disp_dcl_percent": D.curve("dcl", d),
        "disp_dch_percent": D.curve("dch", d),
        "disp_ffr_percent": D.curve("ffr", d),
    })
    return out.withColumns({
        f"disp_{s}_percent_kWh_per_kW": D.energy_per_kw(F.col(f"disp_{s}_percent"))
        for s in ("dcl", "dch", "ffr")
    })


def containment_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation, DCL/DCH/FFR dispatch percentages and per-second energy per reading."""
    out = with_containment(load_valid(spark, data_dir))
    return out.select(
        "meter_id", "dtm", "delta_freq", "disp_dcl_percent", "disp_dch_percent",
        "disp_ffr_percent", "disp_dcl_percent_kWh_per_kW", "disp_dch_percent_kWh_per_kW",
        "disp_ffr_percent_kWh_per_kW")


def containment_dispatch_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containment and firm-response dispatch on frequency held at half precision.

    Narrow storage near 50 Hz keeps multiples of 1/32 Hz, wider than the 0.015 Hz
    dead band, so 50.015 Hz reads as 50 Hz and dispatches nothing.
    """
    valid = load_valid(spark, data_dir)
    f16 = D.half_precision_hz(F.col("f_exact"))
    out = valid.withColumn("f16", f16).withColumn("delta_freq", F.col("f16") - F.lit(50.0))
    d = F.col("delta_freq")
    return out.select(
        "meter_id", "dtm", "f16", "delta_freq",
        D.curve("dcl", d).alias("disp_dcl_percent"),
        D.curve("dch", d).alias("disp_dch_percent"),
        D.curve("ffr", d).alias("disp_ffr_percent"))


def moderation_regulation_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """DML, DMH, DRL and DRH dispatch percentages and per-second energy per reading."""
    valid = load_valid(spark, data_dir)
    d = D.deviation(F.col("f_exact"))
    services = ("dml", "dmh", "drl", "drh")
    out = valid.withColumns({f"disp_{s}_percent": D.curve(s, d) for s in services})
    return out.select(
        "meter_id", "dtm", *[f"disp_{s}_percent" for s in services],
        *[D.energy_per_kw(F.col(f"disp_{s}_percent")).alias(f"disp_{s}_percent_kWh_per_kW")
          for s in services])


def dispatch_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected high sides mirrored from the low-side curves, capped at -100."""
    valid = load_valid(spark, data_dir)
    d = D.deviation(F.col("f_exact"))
    return valid.select(
        "meter_id", "dtm",
        D.mirrored_high("dcl", d).alias("disp_dch_sym"),
        D.mirrored_high("dml", d).alias("disp_dmh_sym"),
        D.mirrored_high("drl", d).alias("disp_drh_sym"),
        D.ffr_symmetric(d).alias("disp_ffr_sym"))


# ---------------------------------------------------------------------------
# Half-hourly aggregation
# ---------------------------------------------------------------------------

def dispatch_mw_per_halfhour(valid: DataFrame) -> DataFrame:
    """MW a 32 MW battery would dispatch per meter and non-empty half-hour."""
    measured = with_containment(valid).withColumn("dtm", floor_time(F.col("dtm")))
    return measured.groupBy("meter_id", "dtm").agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[D.contracted_mw(F.sum(f"disp_{s}_percent")).alias(f"disp_{s}_MW")
          for s in ("ffr", "dcl", "dch")],
    )


def halfhour_dispatch_mw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry job: battery MW dispatched per meter and half-hour under FFR, DCL and DCH."""
    return dispatch_mw_per_halfhour(load_valid(spark, data_dir))


def halfhour_frequency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hourly statistics of the deviation per meter, empty half-hours included."""
    valid = load_valid(spark, data_dir)
    measured = valid.select("meter_id", floor_time(F.col("dtm")).alias("dtm"),
                            D.deviation(F.col("f_exact")).alias("delta_freq"))
    binned = measured.groupBy("meter_id", "dtm").agg(
        F.count(F.lit(1)).alias("n_readings"), *bin_stats("delta_freq"))
    values = [c for c in binned.columns if c not in ("meter_id", "dtm")]
    dense = densify(binned, ["meter_id"], "dtm", values)
    return dense.select(
        "meter_id", "dtm",
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        F.coalesce("delta_freq_sum", F.lit(0.0)).alias("delta_freq_sum"),
        *[f"delta_freq_{s}" for s in STATS[1:]],
    )


FEATURE_MEASURES = (
    "f", "delta_freq", "disp_dcl_percent", "disp_dch_percent", "disp_ffr_percent",
    "disp_dcl_percent_kWh_per_kW", "disp_dch_percent_kWh_per_kW", "disp_ffr_percent_kWh_per_kW",
)
# Frequency is the deviation plus 50 Hz and energy a share of the percentage, so only these
# measures are aggregated per second.
BASE_MEASURES = FEATURE_MEASURES[1:5]
SKEW_NOT_OUTPUT = ("disp_dcl_percent_skew", "disp_dch_percent_skew", "disp_ffr_percent_skew")


def feature_columns() -> list[str]:
    names = [f"{m}_{s}" for m in FEATURE_MEASURES for s in STATS]
    names = [n for n in names if n not in SKEW_NOT_OUTPUT]
    return names + ["disp_ffr_MW", "disp_dcl_MW", "disp_dch_MW"]


def efa_positional(i) -> tuple:
    """EFA counters by bin position as the feature table defines them (block 5 and
    half-hours 6, 7 for the first two bins; then cycles of 8 half-hours over 12 blocks)."""
    block = F.when(i < 2, F.lit(5)).otherwise(F.floor((i - 2) / 8) % 12).cast("int")
    hh = F.when(i == 0, F.lit(6)).when(i == 1, F.lit(7)).otherwise(F.pmod(i - 2, F.lit(8))).cast("int")
    return block, hh


def with_derived_stats(binned: DataFrame) -> DataFrame:
    """Adds the statistics of frequency and energy from those of deviation and percentage."""
    nominal = F.lit(float(D.NOMINAL_HZ))
    shift = {"sum": nominal * F.col("_n"), "mean": nominal, "max": nominal, "min": nominal}
    derived = {f"f_{s}": F.col(f"delta_freq_{s}") + shift.get(s, F.lit(0.0)) for s in STATS}
    for m in BASE_MEASURES[1:]:
        derived |= {f"{m}_kWh_per_kW_{s}": F.col(f"{m}_{s}") if s == "skew" else D.energy_per_kw(F.col(f"{m}_{s}"))
                    for s in STATS}
    return binned.withColumns(derived)


def frequency_features(valid: DataFrame) -> DataFrame:
    """The 50 shifted half-hourly features per meter with positional EFA counters.

    Row ``t`` describes the previous half-hour ``[t - 30 min, t)``. Rows whose previous
    half-hour is empty or holds fewer than three readings would carry NULL statistics
    and are dropped, so only bins followed by a later bin of the same meter are
    relabelled 30 minutes on; one window over each meter's bins (48 a day) supplies the
    successor and the first bin for the counters. No dense grid is materialised.
    """
    measured = with_containment(valid).withColumn("dtm", floor_time(F.col("dtm")))
    binned = with_derived_stats(measured.groupBy("meter_id", "dtm").agg(
        F.count(F.lit(1)).alias("_n"), *[a for m in BASE_MEASURES for a in bin_stats(m)]))
    feats = [n for n in feature_columns() if not n.endswith("_MW")]
    w = Window.partitionBy("meter_id").orderBy("dtm")
    whole = Window.partitionBy("meter_id")
    staged = binned.select(
        "meter_id", "dtm", *feats,
        F.lead("dtm").over(w).alias("_next"), F.min("dtm").over(whole).alias("_first"))
    shifted = staged.where(F.col("_next").isNotNull()).withColumn(
        "dtm", F.timestamp_add("MINUTE", F.lit(30), F.col("dtm")))
    block, hh = efa_positional(bin_index(F.col("dtm"), F.col("_first")))
    mw = {f"disp_{s}_MW": F.col(f"disp_{s}_percent_kWh_per_kW_sum") / F.lit(100.0) * F.lit(float(D.BATTERY_MW))
          for s in ("ffr", "dcl", "dch")}
    out = shifted.select("meter_id", "dtm", *feats, *[v.alias(k) for k, v in mw.items()],
                         block.alias("EFA_Block_Count"), hh.alias("EFA_HH_Count"))
    return out.na.drop("any")


def run_frequency_features(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    path = f"{out_dir}/frequency_features"
    frequency_features(load_valid(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return path


def frequency_halfhour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the half-hourly feature table and returns it."""
    path = run_frequency_features(spark, data_dir, fresh_dir(spark, "frequency_features"))
    return spark.read.parquet(path)


def efa_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional and clock-based EFA block and half-hour counters per meter grid bin."""
    valid = load_valid(spark, data_dir)
    bins = valid.groupBy("meter_id", floor_time(F.col("dtm")).alias("dtm")).agg(
        F.lit(True).alias("_seen"))
    grid = densify(bins, ["meter_id"], "dtm", [])
    first = F.min("dtm").over(Window.partitionBy("meter_id"))
    i = bin_index(F.col("dtm"), first)
    block, hh = efa_positional(i)
    hour, minute = F.hour("dtm"), F.minute("dtm")
    return grid.select(
        "meter_id", "dtm", i.alias("bin_index"),
        block.alias("EFA_Block_Count"), hh.alias("EFA_HH_Count"),
        (F.floor(F.pmod(hour + 1, F.lit(24)) / 4) + 1).cast("int").alias("efa_block"),
        (F.pmod(hour + 1, F.lit(4)) * 2 + F.floor(minute / 30)).cast("int").alias("efa_hh"),
    )


# Four-hour EFA blocks start at 23:00, 03:00, ... : width 4 h, edges offset by 3 h.
EFA_BLOCK_SECONDS, EFA_OFFSET_SECONDS = 4 * 3600, 3 * 3600


def efa_block_frequency_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean frequency and DCL/DCH dispatch per meter and four-hour EFA block."""
    measured = with_containment(load_valid(spark, data_dir))
    block = floor_time(F.col("dtm"), EFA_BLOCK_SECONDS, EFA_OFFSET_SECONDS)
    out = measured.groupBy("meter_id", block.alias("block_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("f").alias("f_mean"),
        F.avg("disp_dcl_percent").alias("disp_dcl_percent_mean"),
        F.avg("disp_dch_percent").alias("disp_dch_percent_mean"),
    )
    efa_date = F.to_date(F.timestamp_add("HOUR", F.lit(1), F.col("block_start")))
    return out.select("meter_id", "block_start", efa_date.alias("efa_date"), "n_readings",
                      "f_mean", "disp_dcl_percent_mean", "disp_dch_percent_mean")


# Relative accuracy of the quantile sketch: error about 1/10,000 of the group's rows.
PERCENTILE_ACCURACY = 10000


def frequency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily 1st, 50th and 99th percentiles of frequency per meter.

    ``percentile_approx`` is a mergeable sketch, so each task summarises its share of a
    meter-day and only the sketches are shuffled, however large the day is.
    """
    valid = load_valid(spark, data_dir)
    q = F.percentile_approx("f", [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    out = valid.groupBy("meter_id", F.to_date("dtm").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
    return out.select("meter_id", "day", "n_readings",
                      F.col("_q")[0].alias("f_p01"), F.col("_q")[1].alias("f_p50"),
                      F.col("_q")[2].alias("f_p99"))


# Row-frame feature spec: suffix, kind, rows. Half-hour rows: 2 = 1 h, 8 = 4 h, 48 = 24 h.
LAG_SPEC = (
    ("_lag30m", "lag", 1), ("_lag1h", "lag", 2),
    ("_daily_avg_lag24h", "avg", 48), ("_daily_max_lag24h", "max", 48),
    ("_daily_min_lag24h", "min", 48), ("_daily_sum_lag24h", "sum", 48),
    ("_avg_lag4h", "avg", 8), ("_sum_lag4h", "sum", 8),
    ("_avg_lag12h", "avg", 24), ("_sum_lag12h", "sum", 24),
    ("_diff1", "diff", 1), ("_diff2", "diff", 2),
)
MW_COLUMNS = ("disp_ffr_MW", "disp_dcl_MW", "disp_dch_MW")


def lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-based lag, rolling and difference features over each meter's MW series."""
    series = halfhour_dispatch_mw(spark, data_dir).select("meter_id", "dtm", *MW_COLUMNS)
    # One window per meter over its half-hours (48 a day): the blocked variant would
    # re-run the per-second reduction for each of its branches.
    out = row_frame_features(series, ["meter_id"], ["dtm"], MW_COLUMNS, LAG_SPEC)
    return out.na.drop("any")


# Operational and statutory frequency limits around 50 Hz, Hz.
OPERATIONAL_LIMIT_HZ, STATUTORY_LIMIT_HZ = 0.2, 0.5


def frequency_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: valid seconds, seconds beyond the operational (0.2 Hz) and
    statutory (0.5 Hz) limits, and the largest deviation either way."""
    valid = load_valid(spark, data_dir)
    d = D.deviation(F.col("f_exact"))
    dev = F.abs(d)
    return valid.groupBy("meter_id", F.to_date("dtm").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(dev > OPERATIONAL_LIMIT_HZ, 1)).alias("n_beyond_operational"),
        F.count(F.when(dev > STATUTORY_LIMIT_HZ, 1)).alias("n_beyond_statutory"),
        F.min(d).alias("min_deviation"), F.max(d).alias("max_deviation"))


EVENT_LOW_HZ, EVENT_HIGH_HZ = Decimal("49.8"), Decimal("50.2")


def excursion_events(readings: DataFrame) -> DataFrame:
    """Unbroken runs of seconds below 49.8 Hz or above 50.2 Hz, one row per run.

    Runs are found within each meter's day. Only runs that touch midnight, at most two a
    day, are then ordered per meter and joined across it; every other run is final.
    """
    direction = F.when(F.col("f_exact") < EVENT_LOW_HZ, "low").when(F.col("f_exact") > EVENT_HIGH_HZ, "high")
    beyond = readings.select("meter_id", direction.alias("direction"), "dtm", "f").where("direction IS NOT NULL")
    daily = Window.partitionBy("meter_id", "direction", F.to_date("dtm")).orderBy("dtm")
    numbered = beyond.withColumn("_run", epoch_seconds(F.col("dtm")) - F.row_number().over(daily))
    measures = lambda start, end, seconds, low, high: (
        F.min(start).alias("start_ts"), F.max(end).alias("end_ts"), seconds.alias("seconds"),
        F.min(low).alias("_low"), F.max(high).alias("_high"))
    runs = numbered.groupBy("meter_id", "direction", F.to_date("dtm").alias("_day"), "_run").agg(
        *measures("dtm", "dtm", F.count(F.lit(1)), "f", "f"))
    inner = (F.to_date(F.timestamp_add("SECOND", F.lit(-1), F.col("start_ts"))) == F.col("_day")) & \
        (F.to_date(F.timestamp_add("SECOND", F.lit(1), F.col("end_ts"))) == F.col("_day"))
    runs = runs.withColumn("_alone", F.when(inner, F.col("start_ts")))
    across = Window.partitionBy("meter_id", "direction", "_alone").orderBy("start_ts")
    follows = F.lag("end_ts").over(across) == F.timestamp_add("SECOND", F.lit(-1), F.col("start_ts"))
    first = runs.withColumn("_first", F.when(~F.coalesce(follows, F.lit(False)), F.col("start_ts")))
    joined = first.withColumn("_event", F.last("_first", ignorenulls=True).over(across))
    return joined.groupBy("meter_id", "direction", "_event").agg(
        *measures("start_ts", "end_ts", F.sum("seconds"), "_low", "_high")).select(
        "meter_id", "direction", "start_ts", "end_ts", "seconds",
        F.when(F.col("direction") == "low", F.col("_low")).otherwise(F.col("_high")).alias("extreme_f"))


def frequency_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every excursion beyond the operational limit, for site loggers and the system feed."""
    valid = load_valid(spark, data_dir)
    sites = valid.where(F.col("meter_id") != NATIONAL_METER).select("meter_id", "dtm", "f_exact", "f")
    return excursion_events(sites.unionByName(system_feed(spark, data_dir)))


def daily_dispatch_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: MWh the 32 MW battery would have delivered under FFR, DCL and
    DCH (half-hourly MW times half an hour, summed over the day's half-hours)."""
    mw = halfhour_dispatch_mw(spark, data_dir)
    return mw.groupBy("meter_id", F.to_date("dtm").alias("day")).agg(
        F.count(F.lit(1)).alias("n_halfhours"),
        *[(F.sum(f"disp_{s}_MW") * F.lit(0.5)).alias(f"disp_{s}_MWh") for s in ("ffr", "dcl", "dch")])


__all__ = [
    "adjusted_skew", "check_readings", "valid_readings", "classify_readings",
    "run_validate_frequency", "validate_frequency", "containment_dispatch",
    "containment_dispatch_rounded", "moderation_regulation_dispatch", "dispatch_symmetric",
    "dispatch_mw_per_halfhour", "halfhour_dispatch_mw", "halfhour_frequency_stats",
    "frequency_features", "frequency_halfhour_features", "efa_counters",
    "efa_block_frequency_mean", "frequency_percentiles_approx", "lagged_features",
    "frequency_excursions", "daily_dispatch_energy", "merge_national", "system_feed",
    "excursion_events", "frequency_events",
]
