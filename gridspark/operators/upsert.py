"""Keyed upserts into a partitioned Parquet table, latest version wins.

Each upsert writes the partitions that its batch touches into a new ``upsert_version=N`` folder and
never changes a stored file. A version counts once Spark has marked it complete, and readers
take every partition from its newest complete version. A batch that stops half-way therefore
leaves the table as it was, and applying a batch twice gives the same rows. Older versions
stay until the table's owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (all descending sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def _versions(spark: SparkSession, target: str) -> list[int]:
    return sorted(int(n.removeprefix("upsert_version=")) for n in _folders(spark, target) if n.startswith("upsert_version="))


def read_versions(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The table at ``target``: every partition from its newest complete version."""
    newest = {}
    for v in _versions(spark, target):
        version = f"{target}/upsert_version={v}"
        if path_exists(spark, f"{version}/_SUCCESS"):
            newest |= {name: f"{version}/{name}" for name in _folders(spark, version)}
    if not newest:
        return spark.createDataFrame([], schema)
    # Folder names come back decoded; the glob characters that may remain are quoted.
    paths = [p.translate({ord(c): f"\\{c}" for c in "{}[]*?\\"}) for p in newest.values()]
    return spark.read.schema(schema).option("basePath", target).parquet(*paths).select(schema.fieldNames())


def upsert_partitions(spark: SparkSession, target: str, batch: DataFrame, schema: T.StructType,
                      keys: Sequence[str], order: Sequence[Column], partition_col: str) -> None:
    """Merge ``batch`` into the table at ``target`` as its next version."""
    batch = batch.select(schema.fieldNames())
    touched = batch.select(F.col(partition_col).alias("_touched")).distinct()
    stored = read_versions(spark, target, schema).join(
        touched, F.col(partition_col).eqNullSafe(F.col("_touched")), "left_semi")
    version = max(_versions(spark, target), default=0) + 1
    merged = latest_per_key(stored.unionByName(batch), keys, order)
    # Few files for each partition; a large partition is still split over several tasks.
    merged.hint("rebalance", F.col(partition_col)).write.partitionBy(partition_col).parquet(
        f"{target}/upsert_version={version}")
