"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors are rotated and cut into blocks of few dimensions. When two vectors lie within the
squared distance that the cosine allows, at least one block holds no more than its share of it.
Each block is therefore range-joined alone: vectors are binned by the block's first coordinate,
neighbouring bins meet, and pairs within the block's share are checked exactly. A pair counts
in the first block that brings it together, so no pair counts twice.

Only vectors of the same label and length are compared. Crowded bins are cut into tiles and the
tiles meet pair by pair, so a task holds two tiles whatever the data; tasks return link counts
and set leaders, never the pairs. Vectors that are null or zero, hold null or non-finite
components, or have no label link with nothing. Repeated rows count as one vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.components import components
from gridspark.llm.groups import whole_groups
from gridspark.llm.tables import read, saved

BLOCK_DIMS = 16
TILE = 2048


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def blocks_of(size: int) -> list[tuple[int, int]]:
    """Column ranges of the blocks; the last takes what is left."""
    return [(a, min(a + BLOCK_DIMS, size)) for a in range(0, size, BLOCK_DIMS)]


def _unit(embeddings: pa.Array, size: int) -> np.ndarray:
    values = embeddings.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _bins(least: float):
    """Bins of every vector: one per block, as wide as the block's share of the distance."""
    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                turned = _unit(rows["embedding"], size) @ rotation(size)
                found = [np.floor(turned[:, a] / (np.sqrt(2 * (1 - least) * (b - a) / size) * (1 + 1e-9) + 1e-12))
                         for a, b in blocks_of(size)]
                flat = pa.array(np.stack(found, axis=1).astype(np.int32).ravel())
                offsets = pa.array(np.arange(0, len(flat) + 1, len(found)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("vec_id", "label", "size", "embedding")), pa.ListArray.from_arrays(offsets, flat)],
                    ["vec_id", "label", "size", "embedding", "bins"])
    return binned


def _leaders(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected to."""
    leader = np.arange(n)
    while True:
        before = leader.copy()
        np.minimum.at(leader, i, leader[j])
        np.minimum.at(leader, j, leader[i])
        leader = leader[leader]
        if (leader == before).all():
            return leader


def _linked(least: float):
    """Link counts and leaders within each pair of tiles."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "meeting"):
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                group = table.slice(a, b - a)
                size, block = group["size"][0].as_py(), group["block"][0].as_py()
                ids, places = group["vec_id"].to_numpy(), group["place"].to_numpy()
                unit = _unit(group["embedding"], size)
                turned = unit @ rotation(size)
                parts = blocks_of(size)
                shares = [2 * (1 - least) * (q - p) / size * (1 + 1e-9) + 1e-12 for p, q in parts]
                p, q = parts[block]
                own, lengths = turned[:, p:q], (turned[:, p:q] ** 2).sum(axis=1)
                crossing = places.min() != places.max()
                left, right = [], []
                for at in range(0, len(ids), 512):
                    gaps = lengths[at:at + 512, None] + lengths - 2 * own[at:at + 512] @ own.T
                    i, j = np.nonzero(gaps <= shares[block] + 1e-9)
                    i += at
                    keep = (i < j) & (ids[i] != ids[j]) & ((places[i] != places[j]) | (not crossing))
                    i, j = i[keep], j[keep]
                    apart = np.stack([((turned[i, x:y] - turned[j, x:y]) ** 2).sum(axis=1) for x, y in parts[:block + 1]])
                    first = apart[block] <= shares[block]
                    for earlier in range(block):
                        first &= apart[earlier] > shares[earlier]
                    i, j = i[first], j[first]
                    near = (unit[i] * unit[j]).sum(axis=1) >= least
                    left.append(i[near])
                    right.append(j[near])
                i, j = np.concatenate(left), np.concatenate(right)
                links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                rows = np.flatnonzero(links)
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[rows]), pa.array(links[rows]), pa.array(ids[_leaders(len(ids), i, j)[rows]])],
                        ["vec_id", "n_links", "leader"])
    return linked


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for ``(vec_id, embedding, label)``.

    Vectors link at a cosine of ``least`` or more. A component is named after its smallest id.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.filter("vec_id is not null and label is not null and embedding is not null").filter(whole)
              .filter(F.exists("embedding", lambda x: x != 0))
              .select("vec_id", "label", F.size("embedding").alias("size"), "embedding").dropDuplicates())
    kind = vectors.schema["embedding"].dataType.simpleString()
    binned = saved(usable.mapInArrow(_bins(least), f"vec_id long, label int, size int, embedding {kind}, bins array<int>"), "binned")

    spread = binned.select("vec_id", "label", "size", F.posexplode("bins").alias("block", "bin"))
    cell = ["label", "size", "block", "bin"]
    tiles = saved(spread.groupBy(cell).agg(F.ceil(F.count("*") / TILE).alias("tiles")), "tiles")
    below = tiles.select("label", "size", "block", (F.col("bin") + 1).alias("bin"), F.col("tiles").alias("below"))
    above = tiles.select("label", "size", "block", (F.col("bin") - 1).alias("bin"), F.col("tiles").alias("above"))
    around = saved(tiles.join(below, cell, "left").join(above, cell, "left").na.fill(0), "tiles-around")

    def place(bin_, tile):
        return F.struct(bin_.cast("int").alias("bin"), tile.cast("long").alias("tile"))

    def others(step: int, tiles_there: str):
        n = F.col(tiles_there)
        return F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda t: place(F.col("bin") + step, t))
                      ).otherwise(F.array().cast("array<struct<bin:int,tile:bigint>>"))

    placed = (spread.join(around, cell)
              .withColumn("own", place(F.col("bin"), F.pmod(F.xxhash64("vec_id"), F.col("tiles"))))
              .withColumn("other", F.explode(F.concat(others(-1, "below"), others(0, "tiles"), others(1, "above"))))
              .select("vec_id", "label", "size", "block", F.xxhash64("own.bin", "own.tile").alias("place"),
                      F.xxhash64("label", "size", "block", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")))
    meeting = (placed.join(binned.select("vec_id", "label", "size", "embedding"), ["vec_id", "label", "size"])
               .select("meeting", "place", "vec_id", "size", "block", "embedding")
               .repartition("meeting").sortWithinPartitions("meeting"))
    found = saved(meeting.mapInArrow(_linked(least), "vec_id long, n_links long, leader long"), "vector-links")
    named = components(found.select(F.col("vec_id").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("id", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (vectors.select("vec_id").distinct().join(counts, "vec_id", "left").join(named, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(read(spark, data_dir, "embeddings"))
