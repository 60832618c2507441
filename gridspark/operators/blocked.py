"""Ordered operators over long series without a single task per series.

A series is first cut into coarse pieces along its order (any column that is monotone
in the order, such as the month of a timestamp). Row counts per piece, prefix-summed in
a small table with one row per piece, give every row its global position, so position
blocks of a fixed length can be processed in parallel:

* row frames copy the last ``halo`` rows of each block into the next one, compute, and
  drop the copies;
* interpolation carries the nearest known (position, value) pairs across blocks from a
  per-block summary.

Results equal the single-window versions in :mod:`gridspark.operators.timeseries`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.timeseries import row_frame_features

BLOCK_ROWS = 4096


def with_positions(df: DataFrame, keys: Sequence[str], order: str, coarse: Column) -> DataFrame:
    """Adds ``_pos``: the zero-based row position of each row within its series."""
    staged = df.withColumn("_coarse", coarse)
    counts = staged.groupBy(*keys, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_coarse", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*keys, "_coarse").orderBy(order)
    ranked = staged.withColumn("_local", F.row_number().over(local) - 1)
    # One row per piece: small, joined back on the piece key.
    return ranked.join(offsets, [*keys, "_coarse"]).withColumn(
        "_pos", F.col("_off") + F.col("_local")).drop("_coarse", "_off", "_local")


def row_frame_features_blocked(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                               spec: Sequence[tuple], coarse: Column,
                               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """:func:`row_frame_features` computed per position block with a halo of the rows
    the longest frame looks back over."""
    halo = max(n for _, _, n in spec)
    if block_rows < halo:
        raise ValueError("blocks must be at least as long as the longest frame")
    pos = with_positions(df, keys, order, coarse).withColumn("_blk", F.floor(F.col("_pos") / block_rows))
    own = pos.withColumn("_halo", F.lit(False))
    copies = pos.where(F.pmod(F.col("_pos"), F.lit(block_rows)) >= block_rows - halo) \
        .withColumn("_blk", F.col("_blk") + 1).withColumn("_halo", F.lit(True))
    both = own.unionByName(copies)
    out = row_frame_features(both, [*keys, "_blk"], ["_pos"], cols, spec)
    return out.where(~F.col("_halo")).drop("_blk", "_halo", "_pos")


def interpolate_linear_blocked(df: DataFrame, keys: Sequence[str], order: str, col: str,
                               coarse: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """:func:`interpolate_linear` per position block, with known values carried across."""
    pos = with_positions(df, keys, order, coarse).withColumn("_blk", F.floor(F.col("_pos") / block_rows))
    known = F.when(F.col(col).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(col).alias("v")))
    inner = Window.partitionBy(*keys, "_blk").orderBy("_pos")
    back = inner.rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*keys, "_blk").orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = pos.withColumn("_k", known) \
        .withColumn("_prev", F.last("_k", ignorenulls=True).over(back)) \
        .withColumn("_next", F.last("_k", ignorenulls=True).over(ahead))
    summary = local.groupBy(*keys, "_blk").agg(
        F.max_by("_k", F.when(F.col("_k").isNotNull(), F.col("_pos"))).alias("_last_k"),
        F.min_by("_k", F.when(F.col("_k").isNotNull(), F.col("_pos"))).alias("_first_k"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_blk",
        F.last("_last_k", ignorenulls=True).over(earlier).alias("_cp"),
        F.last("_first_k", ignorenulls=True).over(later).alias("_cn"))
    joined = local.join(carry, [*keys, "_blk"], "left").withColumns({
        "_prev": F.coalesce("_prev", "_cp"), "_next": F.coalesce("_next", "_cn")})
    pp, pv, np_, nv = F.col("_prev.p"), F.col("_prev.v"), F.col("_next.p"), F.col("_next.v")
    filled = (F.when(F.col(col).isNotNull(), F.col(col))
              .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
              .when(F.col("_next").isNull(), pv)
              .otherwise(pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp)))
    return joined.withColumn(col, filled).drop("_pos", "_blk", "_k", "_prev", "_next", "_cp", "_cn")


def next_by_position(df: DataFrame, keys: Sequence[str], order: str, coarse: Column) -> DataFrame:
    """Adds ``_next`` (the following row's ``order`` value) and ``_is_first`` using row
    positions and an equi-join on position + 1, so no window spans a whole series."""
    pos = with_positions(df, keys, order, coarse)
    following = pos.select(*keys, (F.col("_pos") - 1).alias("_pos"), F.col(order).alias("_next"))
    return pos.join(following, [*keys, "_pos"], "left").withColumn(
        "_is_first", F.col("_pos") == 0).drop("_pos")
