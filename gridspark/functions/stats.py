"""Aggregate ``Column`` builders with the statistics conventions of the feature tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATS = ("sum", "mean", "max", "min", "std", "skew")


def adjusted_skew(c: Column) -> Column:
    """Bias-adjusted sample skewness ``sqrt(n(n-1))/(n-2) * m3 / m2^1.5``.

    NULL below three values, 0 when every value is equal (Spark's population skewness
    is NULL there), otherwise Spark's partial-aggregating ``skewness`` rescaled.
    """
    n = F.count(c).cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.max(c) == F.min(c), F.lit(0.0))
        .otherwise(F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2))
    )


def bin_stats(col_name: str, stats=STATS) -> list[Column]:
    """Aggregates ``{col}_{stat}``; all are mergeable partial aggregates."""
    c = F.col(col_name)
    builders = {
        "sum": lambda: F.sum(c),
        "mean": lambda: F.avg(c),
        "max": lambda: F.max(c),
        "min": lambda: F.min(c),
        "std": lambda: F.stddev_samp(c),
        "skew": lambda: adjusted_skew(c),
    }
    return [builders[s]().alias(f"{col_name}_{s}") for s in stats]
