"""Connected components of a distributed set of links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm import tables
from gridspark.llm.groups import Forest
from gridspark.llm.tables import gathered


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` ``(a, b)``; the smallest id names a component.

    In each step every component with a smaller neighbour joins the smallest one, and links
    are rewritten between what is left. Moves are followed four deep, so a chain of links shrinks
    to a quarter in each step. Each step is written
    out; its joins see plain tables on both sides, so busy ids can be split. Once the links left
    are a small table, one task joins them all, which saves the many short jobs of the last steps.
    """
    spark = links.sparkSession
    edges = gathered(_downward(links), "links")
    named = None
    while not tables.small(spark, tables.written[-1]) and not edges.isEmpty():
        moves = gathered(edges.groupBy("a").agg(F.min("b").alias("to")), "moves")
        for _ in range(2):
            moves = _renamed(moves, "to", moves)
        if named is None:
            ids = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            named = ids.select("id", F.col("id").alias("component"))
        named = gathered(_renamed(named, "component", moves), "components")
        edges = gathered(_downward(_renamed(_renamed(edges, "a", moves), "b", moves)).distinct(), "links")
    last = gathered(edges.coalesce(1).mapInArrow(_joined, "id long, component long"), "components")
    return last if named is None else gathered(_renamed(named, "component", last), "components")


def _downward(links: DataFrame) -> DataFrame:
    """Links between different ids, from the greater to the smaller one."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every id of the links with the smallest one it is connected to."""
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            forest.join(a, b)
    ids, named = forest.links()
    leaders = list(set(named))
    yield pa.RecordBatch.from_arrays([pa.array(ids + leaders, pa.int64()), pa.array(named + leaders, pa.int64())],
                                     ["id", "component"])


def _renamed(table: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``table`` with the ids in ``column`` replaced by where they moved."""
    to = moves.toDF("moved_from", "moved_to")
    return (table.join(to, F.col(column) == F.col("moved_from"), "left")
            .withColumn(column, F.coalesce("moved_to", column)).drop("moved_from", "moved_to"))
