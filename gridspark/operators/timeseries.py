"""Time-series operators over zone-less timestamps.

Conventions:

* Series are identified by ``keys`` columns and ordered by ``order`` columns; every
  window is partitioned by the keys, so each series is one task's work and many series
  spread across the cluster. The row-based operators here run after the 1,800-to-1
  half-hour reduction, so a series holds 48 rows per day, however many raw readings fed it.
* Bins are clock-aligned ``[t, t + width)`` and labelled ``t``; labels are computed with
  integer second arithmetic on ``TIMESTAMP_NTZ`` so no session time zone is involved.
* Dense grids are built per series from its aggregated bounds with ``sequence``; nothing
  is generated on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALF_HOUR_SECONDS = 1800


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the date and clock fields, which read a ``TIMESTAMP_NTZ`` without any
    time zone; a difference of zoned timestamps would gain or lose an hour across
    daylight-saving changes of the session zone.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, _epoch())


def floor_time(ts: Column, width_seconds: int = HALF_HOUR_SECONDS,
               offset_seconds: int = 0) -> Column:
    """Start of the clock-aligned bin of ``width_seconds`` holding ``ts``.

    ``offset_seconds`` shifts the bin edges, e.g. 4-hour blocks starting at 23:00 use a
    width of 14,400 s and an offset of 10,800 s (03:00).
    """
    s = epoch_seconds(ts)
    return from_epoch_seconds(s - F.pmod(s - F.lit(offset_seconds), F.lit(width_seconds)))


def bin_index(ts: Column, first: Column, width_seconds: int = HALF_HOUR_SECONDS) -> Column:
    """Zero-based position of bin ``ts`` counted from bin ``first``."""
    return F.floor((epoch_seconds(ts) - epoch_seconds(first)) / F.lit(width_seconds)).cast("long")


def dense_grid(df: DataFrame, keys: Sequence[str], ts: str,
               step_seconds: int = HALF_HOUR_SECONDS) -> DataFrame:
    """Every bin label from each series' first to last bin, one row per key and label.

    One aggregate per series gives the bounds; ``sequence`` then expands each series'
    span in parallel. The expansion is proportional to time span, not to input rows.
    """
    bounds = df.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))
    return bounds.select(
        *keys, F.explode(F.sequence("_lo", "_hi", step)).alias(ts)
    )


def densify(binned: DataFrame, keys: Sequence[str], ts: str, value_cols: Sequence[str],
            step_seconds: int = HALF_HOUR_SECONDS) -> DataFrame:
    """Dense grid of each series from its first to its last bin, in one pass.

    Every non-empty bin emits itself and the empty bins up to its successor (``lead``
    over the series' bins), so no bounds aggregate, second scan or join is needed. The
    value columns are NULL on the emitted empty bins; ``_filled`` marks the original rows.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    nxt = F.lead(ts).over(w)
    last = F.when(nxt.isNull(), F.col(ts)).otherwise(
        F.timestamp_add("SECOND", F.lit(-step_seconds), nxt))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))
    staged = binned.select(*keys, ts, *value_cols, last.alias("_last"))
    exploded = staged.select(*keys, *value_cols, F.col(ts).alias("_own"),
                             F.explode(F.sequence(ts, "_last", step)).alias(ts))
    own = F.col(ts) == F.col("_own")
    return exploded.select(*keys, ts, *[F.when(own, F.col(c)).alias(c) for c in value_cols],
                           own.alias("_filled"))


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 cols: Sequence[str]) -> DataFrame:
    """Each NULL takes the nearest earlier non-NULL value of its series; leading NULLs stay."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def forward_fill_blocked(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                         block: Column) -> DataFrame:
    """:func:`forward_fill` for long series, without one task per series.

    ``block`` cuts each series into consecutive pieces along ``order`` (e.g. the row id
    divided by a block length). Pieces fill themselves in parallel; each piece then takes,
    for values still missing, the last non-NULL value of the pieces before it, found
    from a small table of one row per piece.
    """
    staged = df.withColumn("_blk", block)
    w_local = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumns({c: F.last(c, ignorenulls=True).over(w_local) for c in cols})
    # Last non-NULL value of each piece (NULL ordering values are ignored by max_by).
    tails = staged.groupBy(*keys, "_blk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_t_{c}") for c in cols])
    w_before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, "_blk", *[F.last(f"_t_{c}", ignorenulls=True).over(w_before).alias(f"_c_{c}")
                                          for c in cols])
    joined = local.join(carry, [*keys, "_blk"], "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_c_{c}")) for c in cols}) \
        .drop("_blk", *[f"_c_{c}" for c in cols])


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       col: str) -> DataFrame:
    """Fill NULLs linearly by row position between the nearest non-NULL neighbours.

    Row spacing, not time spacing, sets the weights. Leading NULLs stay NULL; trailing
    NULLs take the last value. Uses a row number and the last non-NULL (position, value)
    pair looking back and forward, so each series is handled in one sorted pass.
    """
    w_order = Window.partitionBy(*keys).orderBy(*order)
    back = w_order.rowsBetween(Window.unboundedPreceding, 0)
    # "Next non-NULL" as a running frame in reverse order: a frame reaching to the end of
    # the partition would be re-aggregated for every row.
    ahead = Window.partitionBy(*keys).orderBy(*[F.col(o).desc() for o in order]) \
        .rowsBetween(Window.unboundedPreceding, 0)
    pos = "_pos"
    out = df.withColumn(pos, F.row_number().over(w_order))
    known = F.when(F.col(col).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(col).alias("v")))
    out = out.withColumn("_prev", F.last(known, ignorenulls=True).over(back)) \
             .withColumn("_next", F.last(known, ignorenulls=True).over(ahead))
    prev_p, prev_v = F.col("_prev.p"), F.col("_prev.v")
    next_p, next_v = F.col("_next.p"), F.col("_next.v")
    filled = (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
        .when(F.col("_next").isNull(), prev_v)
        .otherwise(prev_v + (next_v - prev_v) * (F.col(pos) - prev_p) / (next_p - prev_p))
    )
    return out.withColumn(col, filled).drop(pos, "_prev", "_next")


def resample_ffill(df: DataFrame, keys: Sequence[str], ts: str, value_cols: Sequence[str],
                   step_seconds: int = HALF_HOUR_SECONDS, coarse: Column | None = None) -> DataFrame:
    """Backward as-of upsampling onto a clock-aligned grid, without a join.

    Each grid point from the first row's bin to the last row's bin takes the whole row
    (NULLs included) of the latest input time at or before it. Every input row emits the
    grid points in ``[ts, next_ts)``; the last row emits only its own grid point. A first
    row that is off the grid yields a leading grid point with NULL values. Input times
    must be unique per series. With ``coarse`` (a column monotone in ``ts`` cutting each
    series into pieces), the successor comes from row positions and an equi-join rather
    than from a window over the whole series.
    """
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))
    own_grid = floor_time(F.col(ts), step_seconds)
    on_grid = own_grid == F.col(ts)
    if coarse is None:
        w = Window.partitionBy(*keys).orderBy(ts)
        nxt, is_first = F.lead(ts).over(w), F.lag(ts).over(w).isNull()
    else:
        from gridspark.operators.blocked import next_by_position

        df = next_by_position(df, keys, ts, coarse)
        nxt, is_first = F.col("_next"), F.col("_is_first")
    # From: this row's grid point; an off-grid row starts one step later, except the
    # first row, whose preceding grid point is emitted with NULL values.
    start = F.when(on_grid | is_first, own_grid).otherwise(own_grid + step)
    # To: the last grid point before the next row, or this row's own bin for the last row.
    end = F.when(nxt.isNull(), own_grid).otherwise(
        floor_time(F.timestamp_add("MICROSECOND", F.lit(-1), nxt), step_seconds))
    staged = df.select(*keys, F.col(ts).alias("_t"), *value_cols, start.alias("_from"), end.alias("_to"))
    exploded = staged.where(F.col("_from") <= F.col("_to")).select(
        *keys, "_t", *value_cols, F.explode(F.sequence("_from", "_to", step)).alias(ts))
    before = F.col(ts) < F.col("_t")
    return exploded.select(*keys, ts, *[F.when(~before, F.col(c)).alias(c) for c in value_cols])


def full_frame(agg: Column, c: str, frame, n: int) -> Column:
    """A rolling aggregate that is NULL unless its frame holds ``n`` non-NULL values."""
    return F.when(F.count(c).over(frame) == n, agg.over(frame))


def row_frame_features(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       cols: Sequence[str], spec: Sequence[tuple]) -> DataFrame:
    """Row-based lag, rolling and difference features in one ``select``.

    ``spec`` lists ``(suffix, kind, n)`` with kind ``lag`` (value ``n`` rows earlier),
    ``diff`` (value minus the value ``n`` rows earlier) or an aggregate
    ``avg/max/min/sum`` over the current and ``n - 1`` previous rows. All windows share
    one partitioning and ordering, so Catalyst sorts each series once.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    exprs = []
    for c in cols:
        for suffix, kind, n in spec:
            name = f"{c}{suffix}"
            if kind == "lag":
                e = F.lag(c, n).over(w)
            elif kind == "diff":
                e = F.col(c) - F.lag(c, n).over(w)
            else:
                frame = w.rowsBetween(-(n - 1), 0)
                fn = {"avg": F.avg, "max": F.max, "min": F.min, "sum": F.sum}[kind]
                e = full_frame(fn(c), c, frame, n)
            exprs.append(e.alias(name))
    return df.select("*", *exprs)
