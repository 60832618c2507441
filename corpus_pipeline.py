"""Corpus preparation: score, de-duplicate, decontaminate, mix and encode documents.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before
it kept. All but the last return the columns of ``documents``; every result is written to
Parquet and read again as the next stage's input. Rows are told apart by a key of their own, so
documents without an id, or with the id of another, are treated like all others.

A stage starts by deleting the intermediate tables of the one before, so that result has to be
written by then, as :func:`run` does.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import decontamination, mixing, near_duplicates, quality, token_files
from gridspark.llm.tables import read, release, saved, written
from gridspark.session import fresh_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


_left = [0, 0]


def stage(step: Stage) -> Stage:
    """A stage that frees the disk of what the one before left."""
    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        release(spark, *_left)
        _left[0] = len(written)
        found = step(spark, docs, data_dir)
        _left[1] = len(written)
        return found

    return run_step


@stage
def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is good."""
    model = quality.quality_model(docs, read(spark, data_dir, "labels"))
    return quality.filter_quality(docs, model)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key ``row``, written out so that it stays the same for every reader."""
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 of 100 shingles, that with the smallest id."""
    rows = numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), similar=(80, 100))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
            .groupBy("component_id").agg(F.min_by("row", first).alias("row")))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


@stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = numbered(docs)
    found = decontamination.find_contamination(rows.select(F.col("row").alias("doc_id"), "text"), read(spark, data_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(docs.columns)


@stage
def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows = numbered(docs)
    times = mixing.mix_sources(mixing.sized(rows, ["row"]), carried=["row"]).filter("times > 0").select("row", "times")
    return (rows.join(times, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
            .select(docs.columns))


@stage
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and what they hold for each document."""
    return token_files.token_streams(spark, data_dir, docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_by_source),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = read(spark, data_dir, "documents")
    for name, step in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        step(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
