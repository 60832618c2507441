"""Frequency-response contracts: tender bids and dynamic-service awards.

Interval tabulations use a sweep line rather than exploding every contract into every
day or hour it covers: each contract emits a +1 (or +MW) event where its coverage starts
and a matching negative event one step after it ends; events are summed per step, and a
running sum over a dense calendar of steps gives the in-force totals. Work grows with
contracts plus calendar length, not with contracts times duration, and the only ordered
pass runs over the calendar (one row per day or hour per service).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import dispatch as D
from gridspark.functions.parsing import day_first_or_serial_date
from gridspark.operators.timeseries import epoch_seconds
from gridspark.session import fresh_dir
from gridspark.sources.csv_files import split_sink
from gridspark.plans.frequency import system_feed
from gridspark.sources.tables import RESPONSE_COLUMNS, read_table
from gridspark.sources.tender_files import read_tender_folder

SERVICES = ("FFR", "DCL", "DCH", "DML", "DMH", "DRL", "DRH")
# The unit followed across tender rounds.
TRACKED_UNIT = "E_HLDN-1"


def unit_bids(tenders: DataFrame, unit: str = TRACKED_UNIT) -> DataFrame:
    """All bids of one unit, repeats and duplicated files kept, columns unchanged."""
    return tenders.where(F.col("tendered_unit") == F.lit(unit))


def run_unit_tenders(spark: SparkSession, data_dir: str, out_dir: str,
                     unit: str = TRACKED_UNIT) -> str:
    """Write the unit's bids split by status into ``out_dir/status=Accepted|Rejected``.

    ``out_dir`` is the caller's output folder, never the folder the reports came from.
    """
    bids = unit_bids(read_table(spark, data_dir, "tender_reports"), unit)
    return split_sink(bids.where(F.col("status").isin("Accepted", "Rejected"))
                      .withColumn("_status", F.col("status")), out_dir, "_status")


def unit_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit's bids over all rounds; accepted and rejected bids written separately."""
    tenders = read_table(spark, data_dir, "tender_reports")
    run_unit_tenders(spark, data_dir, fresh_dir(spark, "unit_tenders"))
    return unit_bids(tenders)


LEDGER_COLUMNS = ("source", "tender_ref", "status", "company_name", "bmu_unit_id", "start_ts",
                  "end_ts", "filename", "service", *RESPONSE_COLUMNS, "dc_volume")


def ledger(tenders: DataFrame, awards: DataFrame) -> DataFrame:
    """FFR tender bids with parsed dates stacked with accepted dynamic-service awards."""
    start = day_first_or_serial_date(F.col("start_date"))
    end = day_first_or_serial_date(F.col("end_date"))
    ffr = tenders.where(F.col("start_date").isNotNull()).select(
        F.lit("FFR").alias("source"), "tender_ref", "status", "company_name",
        F.col("tendered_unit").alias("bmu_unit_id"),
        start.cast("timestamp_ntz").alias("start_ts"), end.cast("timestamp_ntz").alias("end_ts"),
        F.col("source_file").alias("filename"), F.lit("FFR").alias("service"),
        *RESPONSE_COLUMNS,
    ).where(F.col("start_ts").isNotNull())
    dc = awards.select(
        F.lit("DC").alias("source"), F.lit("Accepted").alias("status"),
        F.col("company").alias("company_name"), F.col("unit_name").alias("bmu_unit_id"),
        "service", F.col("delivery_start").alias("start_ts"), F.col("delivery_end").alias("end_ts"),
        F.col("cleared_volume").alias("dc_volume"))
    return ffr.unionByName(dc, allowMissingColumns=True).select(*LEDGER_COLUMNS)


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger(read_table(spark, data_dir, "tender_reports"),
                  read_table(spark, data_dir, "dc_awards"))


def contract_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the combined ledger table and returns it."""
    path = f"{fresh_dir(spark, 'contract_ledger')}/ledger"
    load_ledger(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def report_ledger(spark: SparkSession, folder: str, awards: DataFrame, out_dir: str) -> DataFrame:
    """The ledger built from a folder of published tender reports and the awards.

    Writes under ``out_dir``: ``reports`` (all reports stacked, with every column of every
    file), ``unreadable`` (path and reason of files that cannot be read) and ``ledger``.
    """
    bids, unreadable = read_tender_folder(spark, folder)
    bids.write.parquet(f"{out_dir}/reports")
    unreadable.write.parquet(f"{out_dir}/unreadable")
    ledger(spark.read.parquet(f"{out_dir}/reports"), awards).write.parquet(f"{out_dir}/ledger")
    return spark.read.parquet(f"{out_dir}/ledger")


# ---------------------------------------------------------------------------
# Awards: delivered energy and revenue
# ---------------------------------------------------------------------------

MARKET_ZONE = "Europe/London"
LOW_SERVICES = ("DCL", "DML", "DRL")
HIGH_SERVICES = {"DCH": "dcl", "DMH": "dml", "DRH": "drl"}


def energy_under_awards(awards: DataFrame, readings: DataFrame) -> DataFrame:
    """MWh each award had to deliver (positive) or absorb (negative) given the frequency.

    Awards share few delivery blocks, so the response is summed once per distinct block and
    service, through an equality join on the hour, and then scaled by each award's volume.
    """
    utc = lambda c: F.convert_timezone(F.lit(MARKET_ZONE), F.lit("UTC"), F.col(c))
    once = awards.dropDuplicates(["award_id"]).select(
        "award_id", "unit_name", "service", "cleared_volume",
        utc("delivery_start").alias("_start"), utc("delivery_end").alias("_end"))
    hour = lambda c: F.floor(epoch_seconds(F.col(c)) / 3600)
    blocks = once.where("_start < _end").select("_start", "_end").distinct().withColumn(
        "_hour", F.explode(F.sequence(hour("_start"), hour("_end"))))
    d = D.deviation(F.col("f_exact"))
    percent = {s: D.curve(s.lower(), d) for s in LOW_SERVICES} | \
        {s: D.mirrored_high(low, d) for s, low in HIGH_SERVICES.items()}
    seconds = readings.select("dtm", hour("dtm").alias("_hour"), *[p.alias(s) for s, p in percent.items()])
    response = seconds.join(blocks, "_hour").where("dtm >= _start AND dtm < _end").groupBy("_start", "_end").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(s).alias(s) for s in percent])
    total = F.coalesce(*[F.when(F.col("service") == s, F.coalesce(F.col(s), F.lit(0.0))) for s in percent])
    return once.join(response, ["_start", "_end"], "left").select(
        "award_id", "unit_name", "service", F.coalesce("_n", F.lit(0)).alias("seconds_read"),
        (total / 100 * F.col("cleared_volume") / 3600).alias("response_mwh"))


def award_response_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy each battery owed under each dynamic-service award, from the system frequency."""
    return energy_under_awards(read_table(spark, data_dir, "dc_awards"), system_feed(spark, data_dir))


OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def revenue_by_company(awards: DataFrame) -> DataFrame:
    """Awards, MW hours, revenue and revenue share per month, service and company.

    Names that differ in case or outer white space are one company. An award without a
    volume counts as an award and earns nothing.
    """
    hours = (epoch_seconds(F.col("delivery_end")) - epoch_seconds(F.col("delivery_start"))) / 3600
    mw_hours = F.coalesce(F.col("cleared_volume") * hours, F.lit(0.0))
    totals = awards.dropDuplicates(["award_id"]).groupBy(
        F.to_date(F.date_trunc("month", "delivery_start")).alias("month"), "service",
        F.lower(F.regexp_replace("company", OUTER_SPACE, "")).alias("company"),
    ).agg(F.count(F.lit(1)).alias("awards"), F.sum(mw_hours).alias("mw_hours"),
          F.sum(mw_hours * F.coalesce("clearing_price", F.lit(0.0))).alias("revenue_gbp"))
    market = F.sum("revenue_gbp").over(Window.partitionBy("month", "service"))
    return totals.withColumn("revenue_share", F.try_divide(F.col("revenue_gbp"), market))


def company_award_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who earns from the dynamic services, per month and service."""
    return revenue_by_company(read_table(spark, data_dir, "dc_awards"))


# ---------------------------------------------------------------------------
# Sweep-line tabulation
# ---------------------------------------------------------------------------

def _step_sweep(events: DataFrame, step: Column, group: list[str]) -> DataFrame:
    """Running totals over a dense run of steps per group from summed +/- events.

    ``events`` holds ``group`` columns, ``at`` (step instant) and ``delta`` columns
    prefixed ``d_``. Returns one row per group and step between the group's first and
    last event with running sums named without the prefix.
    """
    deltas = [c for c in events.columns if c.startswith("d_")]
    summed = events.groupBy(*group, "at").agg(*[F.sum(c).alias(c) for c in deltas])
    bounds = summed.groupBy(*group).agg(F.min("at").alias("_lo"), F.max("at").alias("_hi"))
    grid = bounds.select(*group, F.explode(F.sequence("_lo", "_hi", step)).alias("at"))
    dense = grid.join(summed, [*group, "at"], "left")
    w = Window.partitionBy(*group).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(*group, "at", *[F.sum(F.coalesce(c, F.lit(0))).over(w).alias(c[2:])
                                        for c in deltas])


def _count_pivot(running: DataFrame, key: str) -> DataFrame:
    covered = running.where(F.col("n") > 0)
    return covered.groupBy(F.col("at").alias(key)).pivot("service", list(SERVICES)) \
        .agg(F.first("n")).select(key, *[F.col(s).cast("long").alias(s) for s in SERVICES])


def contracts_in_force_daily(contracts: DataFrame) -> DataFrame:
    """Per date, contracts of each service covering it (dates start, start + 1 day, ...
    up to end); NULL where a service has none. Reversed or open rows are left out."""
    valid = contracts.where(F.col("start_ts") <= F.col("end_ts"))
    start = F.to_date("start_ts")
    # Last covered date: start date plus the whole days that fit before end_ts.
    whole_days = F.floor((epoch_seconds(F.col("end_ts")) - epoch_seconds(F.col("start_ts"))) / 86400)
    last = F.date_add(start, whole_days.cast("int"))
    ev = valid.select("service", start.alias("s"), F.date_add(last, 1).alias("e"))
    events = ev.select("service", F.col("s").alias("at"), F.lit(1).alias("d_n")).unionByName(
        ev.select("service", F.col("e").alias("at"), F.lit(-1).alias("d_n")))
    running = _step_sweep(events, F.expr("INTERVAL 1 DAY"), ["service"])
    return _count_pivot(running, "date")


def contracts_in_force_hourly(contracts: DataFrame) -> DataFrame:
    """Per instant start, start + 1 h, ... up to and including end: contracts in force.

    Instants keep the contract's offset within the hour, so sweeps run per offset; with
    hour-aligned starts there is a single offset.
    """
    valid = contracts.where(F.col("start_ts") <= F.col("end_ts"))
    secs = epoch_seconds(F.col("end_ts")) - epoch_seconds(F.col("start_ts"))
    hours = F.floor(secs / 3600)
    start = F.col("start_ts")
    after_last = F.timestamp_add("HOUR", (hours + 1).cast("int"), start)
    phase = F.pmod(epoch_seconds(start), F.lit(3600))
    ev = valid.select("service", phase.alias("phase"), start.alias("s"), after_last.alias("e"))
    events = ev.select("service", "phase", F.col("s").alias("at"), F.lit(1).alias("d_n")).unionByName(
        ev.select("service", "phase", F.col("e").alias("at"), F.lit(-1).alias("d_n")))
    running = _step_sweep(events, F.expr("INTERVAL 1 HOUR"), ["service", "phase"])
    return _count_pivot(running, "hour")


def contract_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts in force per date and service (any status), from the ledger."""
    return contracts_in_force_daily(load_ledger(spark, data_dir))


def contract_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts in force per hour and service, end instant included."""
    return contracts_in_force_hourly(load_ledger(spark, data_dir))


# Calendar of the daily volume table, inclusive.
SPINE_FROM, SPINE_TO = dt.date(2021, 7, 1), dt.date(2023, 12, 31)
VOLUME_COLUMNS = (*RESPONSE_COLUMNS, "dc_volume")
# Exact running sums: MW values are added and removed in decimal so uncovered days are 0.
VOLUME_DECIMAL = "decimal(38,10)"


def accepted_volume_daily(contracts: DataFrame, spine_from: dt.date = SPINE_FROM,
                          spine_to: dt.date = SPINE_TO) -> DataFrame:
    """Accepted MW in force at 00:00 of every calendar date, 0 where nothing counts.

    A contract counts on date D when ``start_ts <= D 00:00 <= end_ts``: from the first
    midnight at or after its start through the date of its end.
    """
    acc = contracts.where(F.col("status") == "Accepted")
    first = F.when(F.col("start_ts") == F.to_date("start_ts").cast("timestamp_ntz"),
                   F.to_date("start_ts")).otherwise(F.date_add(F.to_date("start_ts"), 1))
    last = F.to_date("end_ts")
    staged = acc.select(first.alias("s"), last.alias("l"),
                        *[F.coalesce(F.col(c), F.lit(0.0)).cast(VOLUME_DECIMAL).alias(c)
                          for c in VOLUME_COLUMNS]).where(F.col("s") <= F.col("l"))
    # Events before the spine are moved to its first date, so earlier contracts still
    # in force carry into it; events after its last date never reach it.
    lo = F.lit(spine_from)
    plus = staged.select(F.greatest(F.col("s"), lo).alias("at"),
                         *[F.col(c).alias(f"d_{c}") for c in VOLUME_COLUMNS])
    minus = staged.select(F.greatest(F.date_add("l", 1), lo).alias("at"),
                          *[(-F.col(c)).alias(f"d_{c}") for c in VOLUME_COLUMNS])
    summed = plus.unionByName(minus).groupBy("at").agg(
        *[F.sum(f"d_{c}").alias(f"d_{c}") for c in VOLUME_COLUMNS])
    spark = contracts.sparkSession
    n_days = (spine_to - spine_from).days + 1
    # Calendar spine from a range: one row per date, generated in parallel.
    spine = spark.range(n_days).select(F.date_add(lo, F.col("id").cast("int")).alias("date"))
    dense = spine.join(summed, spine["date"] == summed["at"], "left").drop("at")
    # The spine is a fixed calendar (hundreds of rows), so one ordered pass is small.
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(VOLUME_DECIMAL)
    return dense.select("date", *[F.sum(F.coalesce(f"d_{c}", zero)).over(w).cast("double").alias(c)
                                  for c in VOLUME_COLUMNS])


def contract_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted MW in force at 00:00 of every calendar date, 0 where none."""
    return accepted_volume_daily(load_ledger(spark, data_dir))
