"""Landed JSON responses of the frequency feed: ``result.records[]`` of text readings.

Responses are read with a declared nested schema (no inference pass over the folder) and
flattened with ``inline``, so each record becomes a row inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.parsing import iso_second, number_text

RECORD = T.StructType([T.StructField("dtm", T.StringType()), T.StructField("f", T.StringType())])
RESPONSE = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("result", T.StructType([T.StructField("records", T.ArrayType(RECORD))])),
])


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """One row per response document (JSON lines) under ``path``."""
    return spark.read.schema(RESPONSE).json(path)


def flatten_records(responses: DataFrame) -> DataFrame:
    """Typed readings: one row per record whose time parses and whose value is a finite
    number; repeated records stay (the result is a multiset)."""
    recs = responses.select("meter_id", "resource_id", F.inline(F.col("result.records")))
    return recs.select(
        "meter_id", "resource_id", iso_second(F.col("dtm")).alias("dtm"),
        number_text(F.col("f")).alias("f"),
    ).where(F.col("dtm").isNotNull() & F.col("f").isNotNull())


def read_frequency_json(spark: SparkSession, path: str) -> DataFrame:
    return flatten_records(read_responses(spark, path))
