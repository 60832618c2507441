"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import fresh_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Bytes on disk up to which one task takes a whole intermediate table.
SMALL = 2 << 20
#: Files for each task slot, at most, of tables that may be small.
FILES = 4
#: Folders that :func:`saved` has made in this process.
written: list[str] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint location and read back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs one task's work and nothing upstream runs twice.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gathered(df: DataFrame, name: str) -> DataFrame:
    """:func:`saved` in few files, and with a table of up to :data:`SMALL` bytes read as one partition.

    Small tables are then grouped and joined with each other where they lie. Otherwise every such
    step costs a task and a file for each shuffle partition, however few rows there are.
    """
    table = saved(df.coalesce(FILES * df.sparkSession.sparkContext.defaultParallelism), name)
    return table.coalesce(1) if small(df.sparkSession, written[-1]) else table


def small(spark: SparkSession, folder: str) -> bool:
    """Whether the table in ``folder`` has up to :data:`SMALL` bytes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength() <= SMALL


def release(spark: SparkSession, start: int, stop: int) -> None:
    """Delete the tables number ``start`` up to ``stop`` of :data:`written`.

    For jobs of several steps, once the result of a step is written: nothing that was built on
    those tables can be read afterwards.
    """
    for folder in written[start:stop]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and 0x09-0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def bucket(doc_id: Column, n: int) -> Column:
    """``crc32`` of the id written as text, modulo ``n``: the fixed fold of a document."""
    return F.crc32(doc_id.cast("string")) % n
