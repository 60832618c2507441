"""Structured Streaming jobs over arriving frequency records.

Both jobs read landed record files (``freq_readings`` columns) as a stream and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off.

* :func:`start_ingest` appends each distinct valid reading once to a day-partitioned
  readings table. Every micro-batch is written idempotently: repeats are removed against
  the readings already stored for the batch's days (an anti-join pruned to those
  partitions), and rejects are written to a partition named by the batch id, so a batch
  replayed after a failure changes nothing.
* :func:`start_dispatch` emits, once per meter and half-hour, the MW a 32 MW battery
  would have dispatched, counting a reading only if its first arrival came at most one
  hour after its half-hour closed. Event time is the arrival time ``received_at``; a
  half-hour is final once the arrival watermark passes its deadline. Per-bin state keeps
  one entry per second, so it is bounded by 1,800 entries whatever the feed volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridspark.functions import dispatch as D
from gridspark.operators.timeseries import epoch_seconds, from_epoch_seconds
from gridspark.operators.upsert import path_exists
from gridspark.plans.frequency import check_readings
from gridspark.sources.tables import FREQ_READINGS

READINGS_TABLE = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("dtm", T.TimestampNTZType()),
    T.StructField("f", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def read_landed(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream landed record files in arrival order, a bounded number per micro-batch."""
    return (spark.readStream.schema(FREQ_READINGS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def spread_records(landed: DataFrame) -> DataFrame:
    """Deal records over all tasks before they are parsed; a landed file may be one task's share."""
    return landed.repartition("reading_id")


# ---------------------------------------------------------------------------
# Ingest: exactly one row per valid reading
# ---------------------------------------------------------------------------

# Files that a batch adds to a day of the readings table, at most.
FILES_PER_DAY = 4


def _ingest_batch(out_dir: str):
    readings = f"{out_dir}/readings"
    rejects = f"{out_dir}/rejects"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Kept, so that each record is parsed once for both tables.
        checked = check_readings(spread_records(batch)).persist()
        valid = checked.where(F.col("reason").isNull())
        days = [r[0] for r in valid.select(F.to_date("dtm_ts")).distinct().collect()]
        (checked.where(F.col("reason").isNotNull())
         .select(*FREQ_READINGS.fieldNames(), "reason", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(rejects))
        new = (valid.groupBy("meter_id", F.col("dtm_ts").alias("dtm"))
               .agg(F.min("reading_id").alias("reading_id"),
                    F.min_by("f_exact", "reading_id").alias("f_exact"))
               .select("reading_id", "meter_id", "dtm",
                       F.col("f_exact").cast("double").alias("f"),
                       F.to_date("dtm").alias("day")))
        if days and path_exists(spark, readings):
            stored = (spark.read.schema(READINGS_TABLE).parquet(readings)
                      .where(F.col("day").isin(days)).select("meter_id", "dtm"))
            new = new.join(stored, ["meter_id", "dtm"], "left_anti")
        # Few files a day: otherwise every task adds one to each day, and later batches read them all.
        share = F.pmod(F.xxhash64("meter_id", "dtm"), F.lit(FILES_PER_DAY))
        new.repartition("day", share).write.mode("append").partitionBy("day").parquet(readings)
        checked.unpersist()

    return run


def start_ingest(source: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Validate arriving records and append each distinct valid reading once."""
    return (source.writeStream.foreachBatch(_ingest_batch(out_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(READINGS_TABLE).parquet(f"{out_dir}/readings").select(
        "reading_id", "meter_id", "dtm", "f")


def read_ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects")


# ---------------------------------------------------------------------------
# Dispatch: half-hours emitted once, after their lateness deadline
# ---------------------------------------------------------------------------

# A reading counts only if it arrives within an hour of its half-hour closing.
ALLOWED_LATENESS_MINUTES = 60
BIN_SECONDS = 1800
# Event-time slack: records sharing the previous batch's last arrival second still count.
WATERMARK_DELAY = "1 minute"
NON_COUNTING_SPREAD = 64

_BIN_OUT = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("bin_s", T.LongType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("ffr_sum", T.DoubleType()),
    T.StructField("dcl_sum", T.DoubleType()),
    T.StructField("dch_sum", T.DoubleType()),
    T.StructField("seconds", T.ArrayType(T.LongType())),
])
_BIN_STATE = T.StructType([
    T.StructField("sec", T.ArrayType(T.LongType())),
    T.StructField("rid", T.ArrayType(T.LongType())),
    T.StructField("ffr", T.ArrayType(T.DoubleType())),
    T.StructField("dcl", T.ArrayType(T.DoubleType())),
    T.StructField("dch", T.ArrayType(T.DoubleType())),
])
_STATE_COLS = ("sec", "rid", "ffr", "dcl", "dch")


def _close_bins(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per (meter, half-hour): keep the first arrival of each second; emit once at timeout.

    Groups without a half-hour (negative keys: invalid or late records, end-of-feed
    markers) only carry arrival time and keep no state.
    """
    meter_id, bin_s = key
    if state.hasTimedOut:
        sec, rid, ffr, dcl, dch = state.get
        state.remove()
        yield pd.DataFrame({"meter_id": [meter_id], "bin_s": [int(bin_s)], "n_readings": [len(sec)],
                            "ffr_sum": [float(sum(ffr))], "dcl_sum": [float(sum(dcl))],
                            "dch_sum": [float(sum(dch))],
                            "seconds": [[int(x) for x in sec]]})
        return
    if meter_id is None or bin_s is None or pd.isna(bin_s) or bin_s < 0:
        for _ in batches:
            pass
        return
    frames = [b[list(_STATE_COLS)] for b in batches if len(b)]
    if state.exists:
        frames.append(pd.DataFrame(dict(zip(_STATE_COLS, state.get))))
    if not frames:
        return
    merged = pd.concat(frames, ignore_index=True).sort_values("rid").drop_duplicates("sec")
    state.update(tuple(merged[c].tolist() for c in _STATE_COLS))
    deadline = int((bin_s + BIN_SECONDS + ALLOWED_LATENESS_MINUTES * 60) * 1000)
    # Where the arrival clock went back, the deadline may have passed: close with the next batch.
    state.setTimeoutTimestamp(max(deadline, state.getCurrentWatermarkMs() + 1))


def dispatch_stream(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(final half-hour rows, late valid readings) from a stream of raw records.

    Event time is the arrival second, read from the zone-less ``received_at`` without a
    time zone. Every record reaches the stateful step, because a filter placed before it
    would be pushed below the watermark and stop arrivals of discarded records from
    advancing event time; records that do not count simply carry no half-hour. Records
    with a NULL ``meter_id`` are end-of-feed markers that only advance event time.
    """
    arrivals = spread_records(source).withColumn(
        "arrival", F.timestamp_seconds(epoch_seconds(F.col("received_at")))
    ).withWatermark("arrival", WATERMARK_DELAY)
    checked = check_readings(arrivals).withColumn("sec", epoch_seconds(F.col("dtm_ts")))
    # A row made by a generator: a later filter would otherwise be moved before the parsing and
    # repeat it for every use of a parsed value.
    parsed = checked.select("meter_id", "arrival", F.inline(F.array(F.struct(
        (F.col("reason").isNull() & F.col("meter_id").isNotNull()).alias("ok"), "received_at", "sec",
        (F.col("sec") - F.pmod("sec", F.lit(BIN_SECONDS))).alias("bin"),
        F.col("reading_id").alias("rid"), D.deviation(F.col("f_exact")).alias("d")))))
    deadline = from_epoch_seconds(F.col("bin") + BIN_SECONDS + ALLOWED_LATENESS_MINUTES * 60)
    on_time = F.col("ok") & (F.col("received_at") <= deadline)
    # Records that do not count are spread over negative pseudo-bins (ignored by the
    # state function) so one meter's junk or late records never form a single group.
    spread = -(F.pmod(F.col("rid"), F.lit(NON_COUNTING_SPREAD)) + 1)
    staged = parsed.select(
        "meter_id", "arrival", F.when(on_time, F.col("bin")).otherwise(F.coalesce(spread, F.lit(-1))).alias("bin_s"),
        "sec", "rid", *[D.curve(s, F.col("d")).alias(s) for s in ("ffr", "dcl", "dch")], "ok", on_time.alias("on_time"))
    bins = staged.groupBy("meter_id", "bin_s").applyInPandasWithState(
        _close_bins, _BIN_OUT, _BIN_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    final = bins.select(
        "meter_id", from_epoch_seconds(F.col("bin_s")).alias("dtm"), "n_readings",
        *[D.contracted_mw(F.col(f"{s}_sum")).alias(f"disp_{s}_MW") for s in ("ffr", "dcl", "dch")], "seconds")
    late = staged.where(F.col("ok") & ~F.col("on_time")).select(
        "meter_id", from_epoch_seconds(F.col("sec")).alias("dtm"), "rid")
    return final, late


def start_dispatch(source: DataFrame, out_dir: str, checkpoint: str) -> list[StreamingQuery]:
    """Run the half-hour stream and the late-arrival log; both sinks are exactly-once."""
    final, late = dispatch_stream(source)
    q1 = (final.writeStream.format("parquet").outputMode("append")
          .option("path", f"{out_dir}/halfhours").option("checkpointLocation", f"{checkpoint}/halfhours")
          .trigger(availableNow=True).start())
    q2 = (late.writeStream.format("parquet").outputMode("append")
          .option("path", f"{out_dir}/late").option("checkpointLocation", f"{checkpoint}/late")
          .trigger(availableNow=True).start())
    return [q1, q2]


def read_dispatch(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/halfhours").drop("seconds")


def late_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings dropped because they first arrived after their half-hour's deadline, per meter.

    Late copies of readings that a final half-hour counted are not dropped readings.
    """
    second = epoch_seconds(F.col("dtm"))
    late = spark.read.parquet(f"{out_dir}/late").select(
        "meter_id", (second - F.pmod(second, F.lit(BIN_SECONDS))).alias("bin"), second.alias("second")).distinct()
    # Only the seconds that came late as well are listed one by one, not all that were counted.
    bins = late.groupBy("meter_id", "bin").agg(F.collect_list("second").alias("late_seconds"))
    counted = (spark.read.parquet(f"{out_dir}/halfhours").select("meter_id", second.alias("bin"), "seconds")
               .join(bins, ["meter_id", "bin"])
               .select("meter_id", F.explode(F.array_intersect("late_seconds", "seconds")).alias("second")))
    return late.join(counted, ["meter_id", "second"], "left_anti").groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("late_readings"))
