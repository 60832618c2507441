"""Row-selection operators over ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tail_rows(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """The last ``n`` rows of each series by ``order`` (a per-series top-k)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order)) if keys else Window.orderBy(F.desc(order))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def warmup_prefix(train: DataFrame, test: DataFrame, order: str, n: int, target: str) -> DataFrame:
    """Test rows preceded by the last ``n`` training rows (target removed), flagged with
    ``is_warmup`` so they fill the look-back windows and are dropped before scoring."""
    warm = tail_rows(train, [], order, n).drop(target).withColumn("is_warmup", F.lit(True))
    return warm.unionByName(test.withColumn("is_warmup", F.lit(False)), allowMissingColumns=True)
