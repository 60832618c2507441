"""Merkle manifest of a dataset: a digest for every document, every source and the whole table.

Documents are leaves, ordered by id within their source; runs of 16 nodes are hashed into their
parent until one is left for each source, and the sources' digests likewise give the root. A
document can then be proved to belong to a root by the siblings on its way up.

The trees are stored in van Emde Boas order. A tree of any height is cut into aligned subtrees
of three levels of parents over up to 4,096 nodes, each one row of the manifest; the roots of
these blocks are the leaves of the next tier, and so on. Within a block the nodes lie in the
same order again: the upper half of the levels first, then each lower subtree as a whole, so a
way from a leaf to the root touches few pages of memory whatever their size. Addresses follow
from a node's depth and place alone and serve both building and reading.

A source of any size spreads over many tasks, since a task holds single blocks. Null fields have
a digest of their own, a null source is a source, documents with equal ids are ordered by their
digests, and an empty table has no rows. Extra columns do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.tables import bucket, read, saved

FAN = 16
#: Levels of parents in a block, and the leaves it can have.
BLOCK_LEVELS = 3
BLOCK = FAN ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Siblings on the way up, lowest level first: the joined digests before and after the node.
WAY = "array<struct<before string, after string>>"


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a document's fields, each as its length in bytes, a colon and its value."""
    parts = []
    for name in FIELDS:
        value = fields.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Place in the van Emde Boas order of each node of a full tree, by depth."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    top = levels // 2
    upper, lower = addresses(top), addresses(levels - top)
    above, below = (sum(map(len, half)) for half in (upper, lower))
    starts = above + below * np.arange(FAN ** top)
    return (*upper, *((starts[:, None] + depth).ravel() for depth in lower))


def build_block(leaves: list[str], levels: int) -> bytes:
    """The digests of a tree of ``levels`` levels of parents, in van Emde Boas order."""
    where = addresses(levels + 1)
    nodes = np.zeros((sum(map(len, where)), 32), np.uint8)
    for depth in range(levels, -1, -1):
        nodes[where[depth][:len(leaves)]] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        leaves = [sha256("".join(leaves[i:i + FAN]).encode()).hexdigest() for i in range(0, len(leaves), FAN)]
    return nodes.tobytes()


def ways(nodes: bytes, levels: int, count: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, the siblings before and after on each level up to its root."""
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    where, sizes = addresses(levels + 1), [count]
    for _ in range(levels):
        sizes.append(-(-sizes[-1] // FAN))
    steps = []
    for up in range(levels):
        digests = stored[where[levels - up][:sizes[up]]].tobytes().hex()
        runs = [digests[i:i + 64 * FAN] for i in range(0, len(digests), 64 * FAN)]
        steps.append([(runs[i // FAN][:i % FAN * 64], runs[i // FAN][i % FAN * 64 + 64:]) for i in range(sizes[up])])
    return [[steps[up][leaf // FAN ** up] for up in range(levels)] for leaf in range(count)]


def fold(digest: str, way: list[tuple[str, str]]) -> str:
    """The root that a node and its siblings lead to."""
    for before, after in way:
        digest = sha256(f"{before}{digest}{after}".encode()).hexdigest()
    return digest


def ranked(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """``rows`` written in order, with their ``rank`` from 0 within each ``tree``.

    Ranks are a row's place among its tree's rows in one file part plus the tree's rows in
    earlier parts; those counts are one row for each part and tree.
    """
    stored = saved(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                   .withColumn("place", F.monotonically_increasing_id()), name)
    stored = stored.withColumn("file_part", F.shiftright("place", 33))
    counts = stored.groupBy(F.col(tree).alias("of"), F.col("file_part").alias("at")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("of", "at", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("rows").over(Window.partitionBy("of")).alias("total"))
    return (stored.join(starts, F.col(tree).eqNullSafe(F.col("of")) & (F.col("file_part") == F.col("at")))
            .withColumn("rank", F.col("place") + F.col("shift")).drop("place", "file_part", "of", "at", "shift"))


def tier(nodes: DataFrame, name: str) -> DataFrame:
    """Blocks of ``(tree, total, rank, digest, entry)``: one row for each 4,096 nodes of a tree."""
    grouped = nodes.groupBy("tree", "total", F.floor(F.col("rank") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "digest", "entry"))).alias("leaves"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels, stored, roots = [], [], []
            for total, leaves in zip(batch["total"].to_pylist(), batch["digests"].to_pylist()):
                # A tree of one block is as high as it needs to be, all blocks of others are full.
                levels.append(next(h for h in range(BLOCK_LEVELS + 1) if FAN ** h >= min(total, BLOCK)))
                stored.append(build_block(leaves, levels[-1]))
                roots.append(stored[-1][:32].hex())
            yield pa.RecordBatch.from_arrays(
                [batch["tree"], batch["total"], batch["block"], pa.array(levels, pa.int32()), pa.array(stored, pa.binary()),
                 pa.array(roots, pa.string()), batch["entries"]],
                ["tree", "total", "block", "levels", "nodes", "digest", "entries"])

    lists = grouped.select("tree", "total", "block", F.col("leaves")["digest"].alias("digests"), F.col("leaves")["entry"].alias("entries"))
    types = {f.name: f.dataType.simpleString() for f in lists.schema}
    return saved(lists.mapInArrow(build, f"tree {types['tree']}, total long, block long, levels int, nodes binary, "
                                         f"digest string, entries {types['entries']}"), name)


def tiers(nodes: DataFrame, name: str) -> list[DataFrame]:
    """All tiers of blocks over ``nodes``, the last with one block for each tree."""
    built = [tier(nodes, name)]
    while built[-1].filter(F.col("total") > BLOCK).limit(1).count():
        below = built[-1].filter(F.col("total") > BLOCK)
        built.append(tier(below.select("tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("rank"),
                                       "digest", F.lit(None).cast("string").alias("entry")), name))
    return built


def descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, rank, way, top``: each leaf's siblings up to the root, from those of its block."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                onward = [(step["before"], step["after"]) for step in row["way"]]
                found = [way + onward for way in ways(row["nodes"], row["levels"], row["size"])]
                first = row["block"] * BLOCK
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(found), batch["tree"].type), pa.array(range(first, first + len(found)), pa.int64()),
                     pa.array([[{"before": b, "after": a} for b, a in way] for way in found],
                              pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))],
                    ["tree", "rank", "way"])

    joined = _with_ways(blocks, above).select("tree", "block", "levels", "nodes", F.size("entries").alias("size"), "way")
    return joined.mapInArrow(place, f"tree {blocks.schema['tree'].dataType.simpleString()}, rank long, way {WAY}")


def _with_ways(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``blocks`` with the way of each block's root; ``above`` is ``tree, rank, way``."""
    up = above.select(F.col("tree").alias("of"), F.col("rank").alias("at"), "way")
    return blocks.join(up, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")


def manifest(docs: DataFrame, changed: Column | None = None) -> DataFrame:
    """Digests and proofs of all documents.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. ``changed`` is
    another leaf digest to check against the root, such as that of a copy received from
    elsewhere; null where there is none, so that the document's own is checked.
    """
    leaves = docs.select(F.col("source").alias("tree"), leaf_digest({}).alias("digest"), "doc_id",
                         (F.lit(None).cast("string") if changed is None else changed).alias("changed"))
    leaves = ranked(leaves, "tree", ["doc_id", "digest"], "manifest-leaves")
    sources = tiers(leaves.withColumn("entry", F.struct("doc_id", "changed")), "manifest")
    subroots = sources[0].filter(F.col("total") <= BLOCK)
    for upper in sources[1:]:
        subroots = subroots.select("tree", "digest").unionByName(upper.filter(F.col("total") <= BLOCK).select("tree", "digest"))
    named = ranked(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("source"), "digest"), "all", ["source"], "manifest-sources")
    dataset = tiers(named.select(F.col("all").alias("tree"), "total", "rank", "digest", F.col("source").alias("entry")), "manifest")

    top = dataset[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string").alias("root")
    nothing = F.array().cast(WAY)
    found = dataset[-1].select("tree", F.lit(0).cast("long").alias("rank"), nothing.alias("way"))
    for blocks in reversed(dataset):
        found = descend(blocks, found)
    # A source's way to the root starts at its highest block; lower blocks of it go on from there.
    found = found.join(named.select("rank", "source", F.col("digest").alias("subroot")), "rank").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("rank"), "way", "subroot")
    subroot = found.select(F.col("tree").alias("named"), "subroot")
    ways_up = found.drop("subroot")
    for blocks in reversed(sources[1:]):
        lower = descend(blocks, ways_up)
        ways_up = lower.unionByName(ways_up.join(blocks.select(F.col("tree").alias("of")).distinct(),
                                                 F.col("tree").eqNullSafe(F.col("of")), "left_anti"))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                onward = [(step["before"], step["after"]) for step in row["way"]]
                entries, levels = row["entries"], row["levels"]
                stored = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
                own = stored[addresses(levels + 1)[levels][:len(entries)]].tobytes().hex()
                digests = [own[i:i + 64] for i in range(0, len(own), 64)]
                rest = "".join(before + after for before, after in onward)
                proofs, folded = [], []
                for leaf, entry, way in zip(digests, entries, ways(row["nodes"], levels, len(entries))):
                    proofs.append(sha256(("".join(b + a for b, a in way) + rest).encode()).hexdigest())
                    folded.append(fold(entry["changed"] or leaf, way + onward))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([e["doc_id"] for e in entries], ids), pa.array(digests), pa.array([row["subroot"]] * len(entries)),
                     pa.array([row["root"]] * len(entries)), pa.array(proofs), pa.array(folded),
                     pa.array([x == row["root"] for x in folded])],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    id_type = docs.schema["doc_id"].dataType
    ids = pa.string() if id_type.simpleString() == "string" else pa.int64()
    return (_with_ways(sources[0], ways_up).join(subroot, F.col("tree").eqNullSafe(F.col("named")))
            .select("levels", "nodes", "entries", "way", "subroot", root)
            .mapInArrow(prove, f"doc_id {'string' if id_type.simpleString() == 'string' else 'long'}, leaf string, subroot string, "
                               "root string, proof_sha256 string, folded_root string, verified boolean"))


def document_proofs(spark: SparkSession, data_dir: str, every: int = 5) -> DataFrame:
    """Digests and proofs of all documents; of one in five, a copy in lower case is checked."""
    lowered = leaf_digest({"text": F.translate("text", UPPER, LOWER)})
    return manifest(read(spark, data_dir, "documents"), F.when(bucket(F.col("doc_id"), every) == 0, lowered))
