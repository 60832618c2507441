"""Row and column cleaning operators used by the jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.parsing import ntz_literal

NAME_JUNK = re.compile(r"[^A-Za-z0-9_]")


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Delete characters outside ``[A-Za-z0-9_]`` from column names; two columns that
    would end up with the same name raise instead of silently merging."""
    names = [NAME_JUNK.sub("", c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after cleaning: {clashes}")
    return df.toDF(*names)


def sentinel_to_null(col: Column, token: str = "-") -> Column:
    """Treat a marker text (after trimming) as missing."""
    return F.nullif(F.trim(col), F.lit(token))


def exclude_value_band(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Remove rows whose value lies in the closed band ``[lo, hi]``; NULL values go too."""
    return df.where(~F.col(col).between(lo, hi))


def exclude_time_range(df: DataFrame, ts: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Remove rows with ``lo <= ts <= hi``."""
    return df.where(~F.col(ts).between(ntz_literal(lo), ntz_literal(hi)))


def time_split(ts: Column, train_end: dt.datetime, test_end: dt.datetime) -> Column:
    """'train' up to and including ``train_end``, 'test' up to ``test_end``, else NULL."""
    return (F.when(ts <= ntz_literal(train_end), F.lit("train"))
            .when(ts <= ntz_literal(test_end), F.lit("test")))


def split_by_service(df: DataFrame, services: Sequence[str]) -> DataFrame:
    """Keep the listed services; ``service`` stays a key column rather than one table each."""
    return df.where(F.col("service").isin(*services))
