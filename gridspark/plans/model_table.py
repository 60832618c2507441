"""Model rows for the battery-output forecast: merged sources and engineered features.

* :func:`merge_sources` left-joins the prepared base table, the half-hourly frequency
  features and the half-hourly auction table on the settlement time.
* :func:`training_table` adds calendar and period flags, lag and rolling features, and
  removes rows with gaps, extreme targets, the flat-lined target band and the excluded
  date range.
* :func:`test_features` builds the same features for the test range, carrying the base
  row id.

Frequency features come from the national system feed. Half-hours with a missing value are
dropped first; lag and rolling features then count the rows that are left, and a row whose
frame is not full is dropped too. Model rows are bounded by the calendar (48 a day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.plans import base_tables as bt
from gridspark.plans import frequency as fq
from gridspark.operators.cleaning import exclude_time_range, exclude_value_band
from gridspark.plans.market import (
    auction_rows, half_hourly_auction, half_hourly_day_ahead, prepare_generation,
)
from gridspark.operators.timeseries import row_frame_features
from gridspark.operators.upsert import path_exists
from gridspark.session import fresh_dir
from gridspark.sources.tables import read_table, table_path

TARGET = "battery_output"
TIME = "utc_settlement_datetime"
LOCAL_ZONE = "Europe/London"  # clock of metered generation and day-ahead prices
AUCTION_COLUMNS = ("cleared_volume_dcl", "clearing_price_dcl", "cleared_volume_dch",
                   "clearing_price_dch")
# Inputs of the lag and rolling features, as configured for the battery model.
LAG_INPUTS = ("disp_ffr_percent_sum", "disp_dcl_percent_sum", "disp_dch_percent_sum",
              "delta_freq_sum", "disp_ffr_percent_mean", "disp_ffr_percent_max",
              "disp_ffr_percent_min", "cleared_volume_dcl", "cleared_volume_dch")
# Row-frame features per input: suffix, kind, rows (half-hours).
MODEL_LAG_SPEC = (
    ("_lag1h", "lag", 2), ("_lag30m", "lag", 1),
    ("_daily_avg_lag24h", "avg", 48), ("_daily_max_lag24h", "max", 48),
    ("_daily_min_lag24h", "min", 48), ("_daily_sum_lag24h", "sum", 48),
    ("_avg_lag4h", "avg", 8), ("_sum_lag4h", "sum", 8),
    ("_avg_lag12h", "avg", 24), ("_sum_lag12h", "sum", 24),
    ("_diff1", "diff", 1), ("_diff2", "diff", 2),
)
# Training-row filters: clip width, flat-lined target band and excluded dates.
CLIP_SIGMAS = 4
FLAT_BAND = (0.022, 0.03)
EXCLUDED_RANGE = (dt.datetime(2022, 4, 30), dt.datetime(2022, 6, 1))

CATEGORICAL = ("year", "season", "is_winter", "month", "week_of_year", "day", "dayofweek",
               "hour", "minute", "is_wknd", "is_working_hr", "is_lunch_hr",
               "EFA_Block_Count", "EFA_HH_Count", "in_dx")


def frequency_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted half-hourly frequency features of the system feed, keyed by ``dtm``."""
    return fq.frequency_features(fq.system_feed(spark, data_dir)).drop("meter_id")


def merge_prepared(base: DataFrame, freq: DataFrame, auction: DataFrame) -> DataFrame:
    """Left-join prepared frequency features (keyed ``dtm``) and half-hourly auction
    values (keyed ``delivery_start``) onto prepared base rows (time column ``t``)."""
    base = base.drop(TIME).withColumnRenamed("t", TIME)
    merged = base.join(freq.withColumnRenamed("dtm", TIME), TIME, "left") \
        .join(auction.withColumnRenamed("delivery_start", TIME), TIME, "left")
    return merged.na.fill(0.0, list(AUCTION_COLUMNS))


def local_time(utc: Column) -> Column:
    """The local clock at a zone-free UTC time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), utc)


def join_generation(merged: DataFrame, generation: DataFrame) -> DataFrame:
    """Adds ``unit_quantity`` of the half-hour on the local clock.

    When the clocks go back, an hour of local time comes twice and ``generation`` holds the sum of
    both; each of the two gets half of it.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    local, utc = local_time(F.col(TIME)), F.col(TIME)
    twice = (local_time(utc - hour) == local) | (local_time(utc + hour) == local)
    joined = merged.withColumn("_local", local).join(
        generation.select(F.col("local_datetime").alias("_local"), "unit_quantity"), "_local", "left")
    halved = F.transform_values("unit_quantity", lambda _, quantity: quantity / 2)
    return joined.withColumn("unit_quantity", F.when(twice, halved).otherwise(F.col("unit_quantity"))).drop("_local")


def join_day_ahead(merged: DataFrame, prices: DataFrame) -> DataFrame:
    """Adds ``day_ahead_price`` of the half-hour on the local clock."""
    named = prices.select(F.col("date_time").alias("_local"), F.col("value").alias("day_ahead_price"))
    return merged.withColumn("_local", local_time(F.col(TIME))).join(named, "_local", "left").drop("_local")


def merge_sources(spark: SparkSession, data_dir: str, auction: bool = True,
                  generation: bool = False, day_ahead: bool = False) -> DataFrame:
    """Base rows of both tables joined with the chosen sources; nothing dropped.

    Columns: ``id``, ``split``, ``utc_settlement_datetime`` (parsed), the kept weather
    columns, ``battery_output`` (NULL on test rows), the frequency features and EFA
    counters (NULL where the feed has no data), and the auction columns (0 where absent or
    not asked for). ``generation`` adds ``unit_quantity`` (metered output by unit) and
    ``day_ahead`` adds ``day_ahead_price``, both NULL where absent. Those two are kept by local time.
    """
    prices = half_hourly_auction(auction_rows(spark, data_dir))
    merged = merge_prepared(bt.pruned_base(spark, data_dir), frequency_model_features(spark, data_dir),
                            prices if auction else prices.limit(0))
    if generation:
        merged = join_generation(merged, prepare_generation(spark, data_dir))
    if day_ahead:
        merged = join_day_ahead(merged, half_hourly_day_ahead(read_table(spark, data_dir, "day_ahead_prices")))
    return merged


def with_lag_features(merged: DataFrame) -> DataFrame:
    """Lag, rolling and difference features over the complete rows in time order.

    Training and test rows are one series: the last training rows fill the frames of the first
    test rows, which otherwise would have no features for a day.
    """
    features = _feature_order(merged)
    complete = merged.na.drop("any", subset=features).where((F.col("split") == "test") | F.col(TARGET).isNotNull())
    return row_frame_features(complete, [], [TIME], LAG_INPUTS, MODEL_LAG_SPEC)


def _featured(spark: SparkSession, data_dir: str, merged: DataFrame) -> DataFrame:
    """All rows with their features; see :func:`complete_training_rows` for those of training alone."""
    feats = bt.with_datetime_features(merged, TIME, bt.holiday_dates(spark, data_dir))
    return with_lag_features(feats.withColumn("in_dx", bt.period_flag(F.col(TIME))))


def _feature_order(df: DataFrame) -> list[str]:
    skip = {"id", "split", TIME, TARGET}
    return [c for c in df.columns if c not in skip]


def complete_training_rows(spark: SparkSession, data_dir: str,
                           merged: DataFrame | None = None) -> DataFrame:
    """Training half-hours whose features and target are all present."""
    # Nothing comes before the training rows, so the test rows can be left out from the start.
    merged = merge_sources(spark, data_dir) if merged is None else merged
    featured = _featured(spark, data_dir, merged.where(F.col("split") == "train"))
    cols = _feature_order(featured)
    return featured.select(TIME, *cols, TARGET).na.drop("any")


def filter_training_rows(complete: DataFrame) -> DataFrame:
    """4-sigma target clip, then the flat-lined band and the excluded date range."""
    clipped = bt.sigma_clip(complete, TARGET, CLIP_SIGMAS).drop("clip_mean", "clip_std")
    return exclude_time_range(exclude_value_band(clipped, TARGET, *FLAT_BAND), TIME, *EXCLUDED_RANGE)


def write_training_table(spark: SparkSession, data_dir: str, out_dir: str,
                         merged: DataFrame | None = None) -> str:
    """Materialise complete rows once, then filter them; both steps start from Parquet.

    The clip's statistics are a scalar subquery over the complete rows, so reading
    them from a written table keeps the feature plan from running twice.
    """
    complete_path, rows_path = f"{out_dir}/complete", f"{out_dir}/rows"
    complete_training_rows(spark, data_dir, merged).write.mode("errorifexists").parquet(complete_path)
    filter_training_rows(spark.read.parquet(complete_path)).write.mode("errorifexists").parquet(rows_path)
    return rows_path


MODEL_INPUTS = ("base_train", "base_test", "freq_readings", "national_frequency", "auction_results", "bank_holidays")
_WRITTEN: dict[tuple, str] = {}


def _input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Path, size and modification time of every input table file (any file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = [data_dir]
    for name in MODEL_INPUTS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        for st in fs.listStatus(path):
            sig.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return tuple(sig)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model rows: one per training half-hour with complete features, written once.

    Writing the table cuts the long feature lineage, so every model fitted on it starts
    from a plain Parquet scan. Within one application the written table is reused while
    the input files are unchanged (same paths, sizes and modification times).
    """
    key = (spark.sparkContext.applicationId, _input_signature(spark, data_dir))
    path = _WRITTEN.get(key)
    if path is None or not path_exists(spark, f"{path}/_SUCCESS"):
        path = write_training_table(spark, data_dir, fresh_dir(spark, "training_table"))
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def test_features(spark: SparkSession, data_dir: str, merged: DataFrame | None = None) -> DataFrame:
    """Test-range rows with complete features, carrying the base table ``id``."""
    featured = _featured(spark, data_dir, merge_sources(spark, data_dir) if merged is None else merged)
    featured = featured.where(F.col("split") == "test")
    cols = _feature_order(featured)
    return featured.select("id", TIME, *cols).na.drop("any")


def feature_names(df: DataFrame) -> list[str]:
    """Every column of a model table except its time key, target and row id."""
    return [c for c in df.columns if c not in (TIME, TARGET, "id", "split")]
