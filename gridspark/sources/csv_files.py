"""Headed CSV sources and sinks with declared schemas.

Hand-offs between jobs are Parquet; CSV is for exchanging prepared tables with people
and spreadsheets. Reading never infers a schema (no extra pass over the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, index_column: bool = False,
             multiline: bool = False) -> DataFrame:
    """Read headed CSV with ``schema``; ``index_column`` drops a leading unnamed index."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if index_column:
        full = T.StructType([T.StructField("_index", T.StringType())] + list(schema.fields))
        return reader.schema(full).csv(path).drop("_index")
    return reader.schema(schema).csv(path)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a headed CSV folder; ``single_file`` funnels it through one task, so use it
    only for outputs of bounded size (reports, submissions)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def split_sink(df: DataFrame, path: str, by: str | Sequence[str]) -> str:
    """Write one Parquet folder per value of ``by`` (e.g. accepted and rejected bids)."""
    cols = [by] if isinstance(by, str) else list(by)
    df.write.mode("overwrite").partitionBy(*cols).parquet(path)
    return path
