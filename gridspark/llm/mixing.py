"""Mixing sources to target shares by weighted sampling without replacement.

Each source gets a word budget. A budget above the source's size is met by whole passes over
the source first; what is left is filled by an Efraimidis-Spirakis sample: every document
draws an exponential key divided by its quality weight, and documents are taken in key order
until their running size meets the budget. Running sizes are built from sums over narrow key
ranges, so a source of any size spreads over many tasks.

Null texts have size 0, a source of such texts adds nothing, a null source is a source of its own, a missing or non-positive
weight counts as the least weight, and repeated rows are drawn one by one. An empty table
gives an empty mix. Draws depend only on the id and the seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.tables import read, saved, word_count

LEAST_WEIGHT = 0.05
ROWS_PER_RANGE = 20_000
FEWEST_RANGES = 256


def text_weight(text: Column) -> Column:
    """Quality weight in 0.05..1: falls with the share of characters that are symbols."""
    symbols = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]"))
    return F.greatest(F.lit(LEAST_WEIGHT), 1 - 4 * symbols / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Word budget per source from ``(source, source_size)``, one row per source.

    Sources in code point order (null last) take the ``weights`` in turn and divide
    ``share`` times the total size. A budget stops at ``most`` times its source's size and
    the excess goes to the others by weight. Sources ordered by how soon they fill up make
    the full ones a prefix, so two running sums give the final level directly.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(ordered) - 1) % len(weights)
    weighed = sizes.withColumn("share", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("source_size") / F.col("share"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = most * F.col("source_size")
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("share").over(onward))
    return (weighed.withColumn("level", level)
            .withColumn("open", cap > F.col("share") * F.col("level"))
            .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("share"), "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.when(F.col("open"), F.col("share") * F.col("level")).otherwise(cap).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: int = 2, seed: int = 17, carried: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document of ``(doc_id, source, size, weight)``.

    Returns ``doc_id, size, source_size, target, times`` and the ``carried`` columns.
    """
    weight = F.greatest(F.coalesce(F.nanvl(F.col("weight"), F.lit(0.0)), F.lit(0.0)), F.lit(LEAST_WEIGHT))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(1 << 53)
    drawn = saved(docs.select("doc_id", "source", "size", (-F.log(chance) / weight).alias("key"), *carried), "mix")
    ranges = max(FEWEST_RANGES, drawn.count() // ROWS_PER_RANGE)
    drawn = drawn.withColumn("range", F.floor(F.col("key") / (1 + F.col("key")) * ranges))

    summed = saved(drawn.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix-ranges")
    targets = source_targets(summed.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0))
    plan = (summed.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
            .withColumnRenamed("source", "of").withColumnRenamed("range", "at")
            .join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
            .withColumn("passes", F.least(passes, F.lit(most)))
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    joined = drawn.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    upto = F.col("before") + F.sum("size").over(
        Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *carried)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (F.col("rest") > 0.5) & (upto - F.col("size") / 2 <= F.col("rest")) & (F.col("passes") < most)
    return joined.select("doc_id", "size", "source_size", "target",
                         (F.col("passes") + picked.cast("long")).alias("times"), *carried)


def sized(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The columns that :func:`mix_sources` needs, from documents, and the ``carried`` ones."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       text_weight(F.col("text")).alias("weight"), *carried)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's budget."""
    mixed = mix_sources(sized(read(spark, data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("times") * F.col("size")).alias("taken"))
