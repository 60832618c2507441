"""Half-hourly base tables: pruning, gap filling, calendar features and simple scores.

The base tables are calendar-bounded (48 rows per day), so series-ordered steps here are
small per series; the per-row feature work is plain column arithmetic.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.parsing import ntz_literal, slash_minute
from gridspark.operators.timeseries import forward_fill_blocked
from gridspark.session import fresh_dir
from gridspark.sources.tables import read_table

# Column-name fragments removed from the base tables (case-sensitive substrings). 'id'
# also removes the row id and the relative-humidity and mid-level cloud columns.
DROP_SUBSTRINGS = ("id", "Brackwell", "Tullan", "timezone", "utc_offset", "longitude",
                   "latitude", "elevation", "generationtime", "price")
TIME_COLUMN = "utc_settlement_datetime"
# Rows per piece when forward-filling a table in id order (about six weeks of half-hours).
FILL_BLOCK_ROWS = 2048


def drop_columns_like(df: DataFrame, substrings, keep=()) -> DataFrame:
    """Drop every column whose name contains any of ``substrings`` (case-sensitive)."""
    kept = [c for c in df.columns if c in keep or not any(s in c for s in substrings)]
    return df.select(*kept)


def base_time(split: str) -> Column:
    """Training text is month-first, test text day-first."""
    return slash_minute(F.col(TIME_COLUMN), day_first=(split == "test"))


def base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both base tables stacked with ``split`` and parsed time ``t`` (test has no target)."""
    train = read_table(spark, data_dir, "base_train").withColumn("split", F.lit("train")) \
        .withColumn("t", base_time("train"))
    test = read_table(spark, data_dir, "base_test").withColumn("split", F.lit("test")) \
        .withColumn("t", base_time("test"))
    return train.unionByName(test, allowMissingColumns=True)


def pruned_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept weather columns and target, forward-filled in id order within each table."""
    rows = base_rows(spark, data_dir)
    pruned = drop_columns_like(rows, DROP_SUBSTRINGS, keep=("id", "split"))
    fill = [c for c in pruned.columns if c not in ("id", "split", TIME_COLUMN, "t")]
    filled = forward_fill_blocked(pruned, ["split"], "id", fill, F.floor(F.col("id") / FILL_BLOCK_ROWS))
    return filled.select("split", TIME_COLUMN, *fill, "id", "t")


def prepare_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the prepared training and test tables and returns both."""
    out = fresh_dir(spark, "prepared_base")
    pruned_base(spark, data_dir).drop("t").write.partitionBy("split").parquet(out)
    parts = [spark.read.parquet(f"{out}/split={s}").withColumn("split", F.lit(s))
             for s in ("train", "test")]
    both = parts[0].unionByName(parts[1])
    cols = [c for c in both.columns if c not in ("split", TIME_COLUMN, "id")]
    return both.select("split", TIME_COLUMN, *cols)


# ---------------------------------------------------------------------------
# Calendar features
# ---------------------------------------------------------------------------

HOLIDAY_REGION = "ENG"


def holiday_dates(spark: SparkSession, data_dir: str, region: str = HOLIDAY_REGION) -> DataFrame:
    """Distinct public-holiday dates of one region (a few per year)."""
    return read_table(spark, data_dir, "bank_holidays").where(F.col("region") == region) \
        .select(F.col("holiday_date").alias("_hdate")).distinct()


def calendar_parts(t: Column) -> dict[str, Column]:
    """Calendar columns as written: Monday is 0, ISO weeks, September-November winter."""
    month = F.month(t)
    season = (F.pmod(month, F.lit(12)) / 3).cast("int") + 1
    hour, minute = F.hour(t), F.minute(t)
    hourmin = hour + minute / F.lit(60.0)
    day = F.dayofmonth(t)
    return {
        "year": F.year(t),
        "season": season.cast("int"),
        "is_winter": (season == 4).cast("int"),
        "month": month,
        "week_of_year": F.weekofyear(t),
        "day": day,
        "dayofweek": F.weekday(t),
        "hour": hour,
        "minute": minute,
        "is_wknd": (F.weekday(t) >= 5).cast("int"),
        "is_working_hr": hour.between(8, 19).cast("int"),
        "is_lunch_hr": (hour == 13).cast("int"),
        "hourmin": hourmin,
        # Angles in degrees passed on as radians, as the feature set defines them.
        "hour_x": F.sin(F.lit(15.0) * hourmin),
        "hour_y": F.cos(F.lit(15.0) * hourmin),
        "day_x": F.sin(F.lit(360.0 / 31) * day),
        "day_y": F.cos(F.lit(360.0 / 31) * day),
        "month_x": F.sin(F.lit(30.0) * month),
        "month_y": F.cos(F.lit(30.0) * month),
    }


DATETIME_COLUMNS = ("year", "season", "is_winter", "month", "week_of_year", "day",
                    "dayofweek", "hour", "minute", "is_wknd", "is_working_hr", "is_lunch_hr",
                    "Holiday", "hourmin", "hour_x", "hour_y", "day_x", "day_y", "month_x",
                    "month_y")


def with_datetime_features(df: DataFrame, t: str, holidays: DataFrame) -> DataFrame:
    """Adds the calendar, holiday and cyclical columns for time column ``t``.

    Holidays join as a broadcast of distinct dates: a handful per year, bounded by the
    calendar span, never by the fact table.
    """
    parts = calendar_parts(F.col(t))
    out = df.withColumns(parts)
    out = out.join(F.broadcast(holidays), F.to_date(F.col(t)) == F.col("_hdate"), "left") \
        .withColumn("Holiday", F.col("_hdate").isNotNull().cast("int")).drop("_hdate")
    return out


def datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, holiday and cyclical time features per base row, as the model uses them."""
    rows = base_rows(spark, data_dir).select("id", "t")
    out = with_datetime_features(rows, "t", holiday_dates(spark, data_dir))
    return out.select("id", *DATETIME_COLUMNS)


def calendar_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter as December-February and true cyclical encodings (radians, month length)."""
    rows = base_rows(spark, data_dir).select("id", "t")
    t = F.col("t")
    month, day = F.month(t), F.dayofmonth(t)
    hourmin = F.hour(t) + F.minute(t) / F.lit(60.0)
    n_days = F.dayofmonth(F.last_day(t))
    two_pi = F.lit(2 * math.pi)
    return rows.select(
        "id",
        month.isin(12, 1, 2).cast("int").alias("is_winter"),
        F.sin(two_pi * hourmin / 24).alias("hour_x"), F.cos(two_pi * hourmin / 24).alias("hour_y"),
        F.sin(two_pi * day / n_days).alias("day_x"), F.cos(two_pi * day / n_days).alias("day_y"),
        F.sin(two_pi * month / 12).alias("month_x"), F.cos(two_pi * month / 12).alias("month_y"))


# Dynamic-service periods of the modelled battery, (first date, last date).
DX_PERIODS = (
    (dt.date(2022, 8, 5), dt.date(2022, 8, 31)),
    (dt.date(2022, 11, 1), dt.date(2022, 11, 30)),
    (dt.date(2023, 2, 2), dt.date(2023, 2, 28)),
    (dt.date(2023, 6, 1), dt.date(2023, 7, 1)),
)


def period_flag(t: Column, periods=DX_PERIODS, whole_last_day: bool = False) -> Column:
    """1 when ``t`` falls in any period, else 0; a short parameter list, so no join.

    As written a period ends at 00:00 of its last date; ``whole_last_day`` includes the
    whole last date.
    """
    cond = F.lit(False)
    for start, end in periods:
        if whole_last_day:
            cond = cond | F.to_date(t).between(F.lit(start), F.lit(end))
        else:
            lo, hi = ntz_literal(start), ntz_literal(end)
            cond = cond | t.between(lo, hi)
    return cond.cast("int")


def period_flag_dx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic-service period flags per base row, as written and whole-day."""
    rows = base_rows(spark, data_dir).select("id", "t")
    return rows.select("id", period_flag(F.col("t")).alias("in_dx"),
                       period_flag(F.col("t"), whole_last_day=True).alias("in_dx_whole_day"))


# ---------------------------------------------------------------------------
# Target clipping, scores and profiles
# ---------------------------------------------------------------------------

# Clip width in sample standard deviations, as used for the training rows.
CLIP_SIGMAS = 4


def sigma_clip(df: DataFrame, col: str, k: float = CLIP_SIGMAS) -> DataFrame:
    """Keep rows within mean +/- k sample deviations (inclusive); NULL targets drop.

    Mean and deviation are scalar subqueries of one global aggregate, so the whole
    operator stays one lazy plan with a single partial-aggregating pass for the stats.
    """
    stats = df.agg(F.struct(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).alias("ms"))
    ms = stats.select("ms").scalar()
    m, s = ms.getField("m"), ms.getField("s")
    kept = df.where(F.col(col).between(m - F.lit(k) * s, m + F.lit(k) * s))
    return kept.withColumns({"clip_mean": m, "clip_std": s})


def sigma_clip_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows within four sample deviations of the mean target."""
    base = read_table(spark, data_dir, "base_train").select("id", "battery_output")
    return sigma_clip(base, "battery_output").select("id", "battery_output", "clip_mean", "clip_std")


def regression_scores(df: DataFrame, y: str, p: str) -> DataFrame:
    """n, MAE, MSE, RMSE and R squared over rows where both values are present."""
    both = df.where(F.col(y).isNotNull() & F.col(p).isNotNull())
    e = F.col(y) - F.col(p)
    agg = both.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"), F.var_pop(y).alias("_var"))
    return agg.select(
        "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        # Undefined (NULL) when the actual values do not vary.
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n"))).alias("r2"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the persistence forecast: each half-hour predicted by the one before.

    The previous row is found by an equi-join on ``id = id + 1``, so no global ordering
    is needed.
    """
    base = read_table(spark, data_dir, "base_train").select("id", "battery_output")
    prev = base.select((F.col("id") + 1).alias("id"), F.col("battery_output").alias("p"))
    return regression_scores(base.join(prev, "id"), "battery_output", "p")


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, row and NULL counts and numeric summary statistics.

    All statistics come from one aggregate over the table; the wide result row is then
    unpivoted into one row per column.
    """
    numeric = {"bigint", "int", "double", "float", "smallint", "tinyint"}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"n{i}"))
        if f.dataType.simpleString() in numeric:
            v = c.cast("double")
            aggs += [F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                     F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        t = f.dataType.simpleString()
        if t in numeric:
            stats = [F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]
        else:
            stats = [F.lit(None).cast("double")] * 4
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(t).alias("data_type"),
            F.col("__rows").alias("n_rows"), F.col(f"n{i}").alias("n_null"),
            stats[0].alias("mean"), stats[1].alias("stddev"), stats[2].alias("min"),
            stats[3].alias("max")))
    return wide.select(F.inline(F.array(*entries)))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the training base table."""
    return profile(read_table(spark, data_dir, "base_train"))
