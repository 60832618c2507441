"""Balancing-market inputs: auction results, day-ahead prices and unit generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.parsing import iso_date, iso_second, ntz_literal, number_text, slash_minute, wall_clock
from gridspark.operators.cleaning import time_split
from gridspark.operators.blocked import interpolate_linear_blocked
from gridspark.operators.timeseries import resample_ffill
from gridspark.operators.upsert import latest_per_key, read_versions, upsert_partitions
from gridspark.session import fresh_dir
from gridspark.sources.tables import read_table

# ---------------------------------------------------------------------------
# Auction results
# ---------------------------------------------------------------------------

# Delivery range of the market pull, wall-clock: one auction year from 23:00 on 31 December.
MARKET_FROM = dt.datetime(2021, 12, 31, 23, 0)
MARKET_TO = dt.datetime(2022, 12, 31, 19, 0)


def auction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auction results, published copies removed, times as local wall clock."""
    raw = read_table(spark, data_dir, "auction_results").dropDuplicates()
    return raw.select(
        "service", iso_date(F.col("efa_date")).alias("efa_date"), "efa", "auction_id",
        wall_clock(F.col("delivery_start")).alias("delivery_start"),
        wall_clock(F.col("delivery_end")).alias("delivery_end"),
        "cleared_volume", "clearing_price")


def market_results_by_service(spark: SparkSession, data_dir: str,
                              lo: dt.datetime = MARKET_FROM,
                              hi: dt.datetime = MARKET_TO) -> DataFrame:
    """Auction rows delivering within ``[lo, hi]`` with a running EFA day number.

    The day number is the dense rank of ``efa_date`` over all kept rows. Ranking runs on
    the distinct dates only (one row per calendar day), which is then joined back, so no
    window ever sees the auction rows themselves.
    """
    rows = auction_rows(spark, data_dir).where(
        F.col("delivery_start").between(ntz_literal(lo),
                                        ntz_literal(hi)))
    days = rows.select("efa_date").distinct()
    numbered = days.withColumn(
        "date_number", (F.dense_rank().over(Window.orderBy("efa_date")) - 1).cast("int"))
    # One row per calendar day: bounded by the time range, safe to broadcast.
    out = rows.join(F.broadcast(numbered), "efa_date")
    return out.select("service", "efa_date", "efa", "delivery_start", "delivery_end",
                      "cleared_volume", "clearing_price", "date_number")


AUCTION_VALUES = ("cleared_volume", "clearing_price")


def half_hourly_auction(auctions: DataFrame, services=("DCL", "DCH")) -> DataFrame:
    """Each service's block results carried forward onto its own half-hour grid.

    Output is one row per grid point of the first service, with the other services'
    values at the same time (NULL outside their grids) suffixed by service; then NULL
    becomes 0.
    """
    picked = auctions.where(F.col("service").isin(*services)).select(
        "service", "delivery_start", *AUCTION_VALUES)
    grid = resample_ffill(picked, ["service"], "delivery_start", AUCTION_VALUES)
    frames = []
    for s in services:
        frames.append(grid.where(F.col("service") == s).select(
            "delivery_start", *[F.col(c).alias(f"{c}_{s.lower()}") for c in AUCTION_VALUES]))
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, "delivery_start", "left")
    return out.na.fill(0.0)


def prepare_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the half-hourly DCL/DCH auction table and returns it."""
    path = f"{fresh_dir(spark, 'prepared_auction')}/auction_half_hourly"
    half_hourly_auction(auction_rows(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select(
        "delivery_start", "cleared_volume_dcl", "clearing_price_dcl",
        "cleared_volume_dch", "clearing_price_dch")


# ---------------------------------------------------------------------------
# Day-ahead prices
# ---------------------------------------------------------------------------

# Training range ends with the 23:30 half-hour of 10 November 2022; test runs to 5 June 2023.
TRAIN_END = dt.datetime(2022, 11, 10, 23, 30)
TEST_END = dt.datetime(2023, 6, 5, 23, 30)


def half_hourly_day_ahead(prices: DataFrame, train_end: dt.datetime = TRAIN_END,
                          test_end: dt.datetime = TEST_END) -> DataFrame:
    """Hourly price text to a gap-free half-hourly series labelled train or test.

    Repeated clock hours keep the larger price. Interpolation and upsampling work on row
    positions by month-long pieces, so no step needs the whole series in one task.
    """
    parsed = prices.select(
        slash_minute(F.col("date_time"), day_first=True).alias("date_time"),
        number_text(F.col("value")).alias("value"),
    ).where(F.col("date_time").isNotNull())
    hourly = parsed.groupBy("date_time").agg(F.max("value").alias("value"))
    month = F.year("date_time") * 100 + F.month("date_time")
    filled = interpolate_linear_blocked(hourly, [], "date_time", "value", month)
    grid = resample_ffill(filled, [], "date_time", ["value"], coarse=month)
    split = time_split(F.col("date_time"), train_end, test_end)
    return grid.select("date_time", "value", split.alias("split")).where(F.col("split").isNotNull())


def prepare_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the training and test ranges as separate tables and returns both."""
    out = fresh_dir(spark, "prepared_day_ahead")
    half_hourly_day_ahead(read_table(spark, data_dir, "day_ahead_prices")) \
        .write.partitionBy("split").parquet(out)
    parts = [spark.read.parquet(f"{out}/split={s}").withColumn("split", F.lit(s))
             for s in ("train", "test")]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Unit generation
# ---------------------------------------------------------------------------

GENERATION_KEYS = ("ngc_bm_unit_id", "settlement_date", "settlement_period")


def revision_order():
    """Winner per key: highest revision, then latest publication, then latest landing."""
    return (F.desc("doc_revision"), F.desc("published_at"), F.desc("record_id"))


# Unit names become column-like keys: characters outside A-Z, a-z, 0-9 and _ are deleted.
UNIT_NAME_JUNK = r"[^A-Za-z0-9_]"

GENERATION_TABLE = T.StructType([
    T.StructField("ngc_bm_unit_id", T.StringType()),
    T.StructField("settlement_period", T.IntegerType()),
    T.StructField("local_datetime", T.TimestampNTZType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("doc_revision", T.IntegerType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("settlement_date", T.DateType()),
])


def typed_generation(raw: DataFrame) -> DataFrame:
    return raw.select(
        "ngc_bm_unit_id", iso_date(F.col("settlement_date")).alias("settlement_date"),
        "settlement_period", iso_second(F.col("local_datetime")).alias("local_datetime"),
        number_text(F.col("quantity")).alias("quantity"), "doc_revision",
        "published_at", "record_id")


def latest_revisions(raw: DataFrame) -> DataFrame:
    """One row per unit and settlement period: the latest revision."""
    return latest_per_key(typed_generation(raw), GENERATION_KEYS, revision_order())


def unit_quantity_map(latest: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per period with every unit's kept quantity in a map, 0 where absent.

    The default map holds one entry per unit of the raw ``feed`` and is joined as a single
    row, so no period x unit product is ever materialised.
    """
    named = latest.withColumn("unit", F.regexp_replace("ngc_bm_unit_id", UNIT_NAME_JUNK, ""))
    ids = feed.select("ngc_bm_unit_id").distinct().select(
        "ngc_bm_unit_id", F.regexp_replace("ngc_bm_unit_id", UNIT_NAME_JUNK, "").alias("unit"))
    clashes = ids.groupBy("unit").agg(F.count("ngc_bm_unit_id").alias("n")).where("n > 1").limit(5).collect()
    if clashes:
        raise ValueError(f"unit ids collide after cleaning: {[r['unit'] for r in clashes]}")
    units = F.sort_array(F.collect_set("unit"))
    zeros = ids.agg(F.map_from_arrays(units, F.transform(units, lambda _: F.lit(0.0))).alias("_zeros"))
    # When the clocks go back, a unit has two periods with one local time: they are added up.
    summed = named.groupBy("local_datetime", "unit").agg(F.sum(F.coalesce("quantity", F.lit(0.0))).alias("q"))
    per_period = summed.groupBy("local_datetime").agg(
        F.map_from_entries(F.collect_list(F.struct("unit", "q"))).alias("_m"))
    filled = F.map_zip_with("_zeros", "_m", lambda k, z, q: F.coalesce(q, z))
    return per_period.join(F.broadcast(zeros)).select("local_datetime", filled.alias("unit_quantity"))


def prepare_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per settlement period, every unit's corrected metered output (0 where absent)."""
    feed = read_table(spark, data_dir, "unit_generation")
    return unit_quantity_map(latest_revisions(feed), feed)


def upsert_generation(spark: SparkSession, target: str, batch_raw: DataFrame) -> None:
    """Merge one batch of raw generation rows into the keyed table at ``target``."""
    batch = typed_generation(batch_raw)
    upsert_partitions(spark, target, batch, GENERATION_TABLE, GENERATION_KEYS,
                      revision_order(), "settlement_date")


def read_generation_table(spark: SparkSession, target: str) -> DataFrame:
    return read_versions(spark, target, GENERATION_TABLE).select(
        "ngc_bm_unit_id", "settlement_date", "settlement_period", "local_datetime",
        "quantity", "doc_revision", "published_at", "record_id")


def generation_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metered output month by month of publication; the latest revision wins.

    Batches follow publication order.
    """
    raw = read_table(spark, data_dir, "unit_generation")
    pub_month = F.to_date(F.date_format("published_at", "yyyy-MM-01"))
    months = sorted(r[0] for r in raw.select(pub_month.alias("m")).distinct().collect())
    target = f"{fresh_dir(spark, 'generation_latest')}/generation"
    for m in months:
        upsert_generation(spark, target, raw.where(pub_month == F.lit(m)))
    return read_generation_table(spark, target)


def auction_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and EFA date: blocks published, total cleared MW, and the
    volume-weighted mean clearing price over blocks with a price (NULL if none)."""
    rows = auction_rows(spark, data_dir)
    priced = F.col("clearing_price").isNotNull()
    vol = F.when(priced, F.col("cleared_volume"))
    return rows.groupBy("service", "efa_date").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum("cleared_volume").alias("cleared_volume_total"),
        F.try_divide(F.sum(vol * F.col("clearing_price")), F.sum(vol)).alias("clearing_price_vwap"))
