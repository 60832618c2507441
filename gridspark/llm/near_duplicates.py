"""Near-duplicate documents by a chosen-path similarity join of their shingle sets.

Documents are branched into nodes by one minwise shingle at a time: those whose least shingle
under a node's hash function agrees stay together. Small nodes are compared exhaustively,
large ones branch again, and independent trees repeat this until a pair at the threshold is
missed with a chance below one in a thousand. Each branching loses some pairs, so documents that
share much with very many others get further trees, with fresh hashes, until that holds for them
too. Sketches pick the pairs worth checking; every link is then confirmed on the full shingle sets.

Equal sets are joined first and only one of them goes through the trees. Within a node, pairs
that are already connected aren't compared again, so a family of copies costs its members, not
its pairs. Documents without words, and rows without an id, link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.components import components
from gridspark.llm.groups import Forest, pairs_within, whole_groups
from gridspark.llm.shingles import shingle_sets
from gridspark.llm.tables import gathered, read, saved

HASHES = 64  # minwise hashes per document: the paths' branches and the sketch for estimates
TREES = 12  # grown at a time
DEPTH = 24  # branchings after which a node's documents agree almost entirely
STEPS = (4, 12, DEPTH)  # branchings made after each step; most documents part in the first
NODE = 512  # documents compared exhaustively
MISSED = 0.001  # chance to miss a pair at the threshold, at most
SLOTS = 1 << 20  # bounds the table that says which texts to move
SIMILAR = (85, 100)  # shared over all shingles, as a fraction

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, minwise array<int>"


def _identity(own: np.ndarray) -> tuple[int, int]:
    """128 bits that tell a set from others."""
    return tuple(np.array([own.sum(dtype=np.uint64), (own * (own >> np.uint64(31))).sum(dtype=np.uint64)]).view(np.int64).tolist())


def _minwise(own: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    block = (1 << 20) // len(multipliers)
    for at in range(0, len(own), block):
        np.minimum(least, (own[at:at + block, None] * multipliers).min(axis=0), out=least)
    return (least >> np.uint64(24)).astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame, width: int = 5, hashes: int = HASHES, seed: int = 3) -> DataFrame:
    """Set size, identity and minwise hashes of every document."""
    multipliers = np.random.default_rng(seed).integers(1, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, minwise = [], [], []
            for own in shingle_sets(batch["text"], width):
                sizes.append(len(own))
                ids.append(_identity(own))
                minwise.append(_minwise(own, multipliers))
            if sizes:
                a, b = zip(*ids)
                flat = pa.ListArray.from_arrays(pa.array(np.arange(0, len(sizes) * hashes + 1, hashes), pa.int32()),
                                                pa.array(np.concatenate(minwise)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), flat],
                    ["doc_id", "n_shingles", "set_a", "set_b", "minwise"])

    return docs.select("doc_id", "text").mapInArrow(sketched, SKETCH)


def leaves(sets: DataFrame, share: float) -> tuple[DataFrame, DataFrame | None]:
    """``(doc_id, tree, node)`` of the nodes small enough to compare, for nodes with company.

    ``sets`` holds ``doc_id``, ``minwise`` and ``known``, the component that a document is known to
    belong to. Nodes of one component are done. The second table, ``(doc_id, branchings)``, counts those
    after the first over all trees, for documents that have any. A block of a node that no branching makes
    small counts as the branchings that would separate a pair at ``share`` as often.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    active = sets.select("doc_id", "known", "minwise", tree.alias("tree")).select(
        "doc_id", "known", "tree", F.xxhash64("tree", F.get("minwise", F.col("tree"))).alias("node"))
    sizes = gathered(active.groupBy("node").agg(F.count("*").alias("members"), F.min("known").alias("least"), F.max("known").alias("most"))
                  .filter("least < most").select("node", "members"), "nodes")
    done, deep = [active.join(sizes.filter(F.col("members") <= NODE), "node").select("doc_id", "tree", "node")], []
    large = sizes.filter(F.col("members") > NODE).select("node")
    if large.isEmpty():
        return done[0], None
    # A branch only has to differ where the minwise hashes do, so a byte of each is carried on.
    path = F.transform(F.sequence(F.lit(1), F.lit(DEPTH)), lambda d: F.pmod(
        F.get("minwise", ((F.col("tree") + TREES * d + F.floor(d / 6)) % F.size("minwise")).cast("int")), F.lit(256)).cast("short"))
    active = gathered(active.join(large, "node").join(sets.select("doc_id", "minwise"), "doc_id")
                   .select("doc_id", "known", "tree", "node", path.alias("path")), "branches")
    for start, stop in zip((0, *STEPS), STEPS):
        deep.append(active.select("doc_id", F.lit(1.0).alias("branchings")))
        way = [F.col("node")]
        for level in range(start, stop):
            way.append(F.xxhash64(way[-1], F.get("path", F.lit(level))))
        # Documents that take the same way are counted once for all nodes on it.
        ends = gathered(active.groupBy(way[-1].alias("end")).agg(
            F.first(F.array(*way[1:])).alias("way"), F.count("*").alias("members"), F.min("known").alias("least"), F.max("known").alias("most")), "nodes")
        # A way's end is a node of its own, so only the nodes before it are summed up.
        shared = F.col("least") < F.col("most")
        passed = ends.select("end", "members", "least", "most", F.posexplode_outer(F.slice("way", 1, stop - start - 1)).alias("level", "node"))
        sizes = passed.groupBy("node").agg(F.sum("members").alias("size"), F.min("least").alias("from"), F.max("most").alias("to"))
        places = (passed.join(sizes.filter(F.col("from") < F.col("to")).select("node", "size"), "node", "left")
                  .groupBy("end").agg(F.count_if(F.col("size") > NODE).alias("large"),
                                      F.min(F.when(F.col("size") <= NODE, F.struct("level", "node"))).alias("leaf"),
                                      F.first(F.when(shared, F.col("members"))).alias("members"))
                  .select("end", (F.col("large") + F.when(F.col("members") > NODE, 1).otherwise(0)).alias("large"),
                          F.coalesce("leaf.node", F.when(F.col("members") <= NODE, F.col("end"))).alias("leaf"))
                  .filter("large > 0 or leaf is not null"))
        placed = gathered(active.withColumn("end", way[-1]).drop("node").join(places, "end"), "branches")
        done.append(placed.filter("leaf is not null").select("doc_id", "tree", F.col("leaf").alias("node")))
        deep.append(placed.select("doc_id", F.least("large", F.lit(stop - start - 1)).cast("double").alias("branchings")))
        active = placed.filter(F.col("large") == stop - start).select("doc_id", "known", "tree", F.col("end").alias("node"), "path")
        if active.isEmpty():
            break
    else:
        # Documents that agree on every branch: blocks of them, each with the node's first one.
        whole = gathered(active.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("members"),
                                                 F.min("known").alias("least"), F.max("known").alias("most"))
                      .filter("least < most").drop("least", "most"), "nodes")
        blocks = F.ceil(F.col("members") / (NODE // 2))
        split = active.join(whole, "node").withColumn("node", F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "tree"), blocks)))
        done.append(split.select("doc_id", "tree", "node"))
        done.append(split.select(F.col("first").alias("doc_id"), "tree", "node").distinct())
        deep.append(split.select("doc_id", (F.log(blocks) / -log(share)).alias("branchings")))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    counted = deep[0]
    for more in deep[1:]:
        counted = counted.unionByName(more)
    return found, counted.groupBy("doc_id").agg(F.sum("branchings").alias("branchings"))


def _candidates(table: pa.RecordBatch, starts: np.ndarray, similar: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of a node that may reach the threshold, aren't connected yet and met in no earlier tree, with agreement."""
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
    sizes = table["n_shingles"].to_numpy()
    trees = table["tree"].to_numpy()
    nodes = np.array(table["nodes"].to_pylist(), dtype=np.int64).reshape(-1, TREES)
    known = table["known"].to_numpy()
    share = similar[0] / similar[1]
    least = HASHES * share - 4.2 * np.sqrt(HASHES * share * (1 - share))
    for i, j in pairs_within(starts):
        near = np.minimum(sizes[i], sizes[j]) * similar[1] >= np.maximum(sizes[i], sizes[j]) * similar[0]
        i, j = i[near], j[near]
        agree = (sketch[i] == sketch[j]).sum(axis=1)
        near = (agree >= least) & (known[i] != known[j])
        i, j, agree = i[near], j[near], agree[near]
        met = (nodes[i] == nodes[j]) & (nodes[i] != 0) & (np.arange(TREES) < trees[i][:, None])
        new = ~met.any(axis=1)
        yield i[new], j[new], agree[new]


def _promising(batches: Iterator[pa.RecordBatch], similar: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The members of nodes that have a pair to check."""
    for table, starts in whole_groups(batches, "node"):
        wanted = np.zeros(table.num_rows, dtype=bool)
        for i, j, _ in _candidates(table, starts, similar):
            wanted[i] = wanted[j] = True
        if wanted.any():
            yield table.filter(pa.array(wanted))


def _confirmed(batches: Iterator[pa.RecordBatch], similar: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` that join what the node's confirmed pairs connect."""
    for table, starts in whole_groups(batches, "node"):
        own = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["shingles"]]
        forest = Forest()
        found = [np.concatenate(x) for x in zip(*_candidates(table, starts, similar))]
        if not found:
            continue
        order = np.argsort(-found[2], kind="stable")
        for i, j in zip(found[0][order].tolist(), found[1][order].tolist()):
            if forest.find(i) != forest.find(j):
                shared = len(np.intersect1d(own[i], own[j], assume_unique=True))
                if shared * similar[1] >= (len(own[i]) + len(own[j]) - shared) * similar[0]:
                    forest.join(i, j)
        rows, leaders = forest.links()
        yield pa.RecordBatch.from_arrays([table["doc_id"].take(pa.array(rows, pa.int64())),
                                          table["doc_id"].take(pa.array(leaders, pa.int64()))], ["a", "b"])


def _slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts of the wanted documents and a few others, without moving any.

    Most texts are dropped where they lie: only those stay whose id falls into a slot of a wanted one.
    """
    slots = F.broadcast(wanted.select(_slot(F.col("doc_id")).alias("slot")).distinct())
    return docs.select("doc_id", "text").withColumn("slot", _slot(F.col("doc_id"))).join(slots, "slot", "left_semi").drop("slot")


def _links(docs: DataFrame, sets: DataFrame, known: DataFrame, found: DataFrame, width: int, similar: tuple[int, int]) -> DataFrame:
    """Confirmed links ``(a, b)`` within the nodes ``found``."""
    low_bytes = F.transform("minwise", lambda x: F.lpad(F.hex(x.bitwiseAND(255)), 2, "0"))
    met = (found.groupBy("doc_id").agg(F.array(*(
        F.coalesce(F.max(F.when(F.col("tree") == t, F.col("node"))), F.lit(0)) for t in range(TREES))).alias("nodes"))
        .join(sets.select("doc_id", "n_shingles", "set_a", F.unhex(F.array_join(low_bytes, "")).alias("sketch")), "doc_id")
        .join(known.select("doc_id", "known"), "doc_id"))
    members = found.distinct().join(met, "doc_id").repartition("node").sortWithinPartitions("node")
    promising = gathered(members.mapInArrow(lambda batches: _promising(batches, similar), members.schema), "promising")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, own in enumerate(shingle_sets(batch["text"], width)):
                if len(own) and _identity(own)[0] == batch["set_a"][at].as_py():
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, 1), pa.array([own.tobytes()])], ["doc_id", "shingles"])

    wanted = promising.select("doc_id", "set_a").distinct()
    full = saved(_texts(docs, wanted).join(wanted, "doc_id")
                 .mapInArrow(shingled, "doc_id long, shingles binary"), "full-sets")
    checked = promising.join(full, "doc_id").repartition("node").sortWithinPartitions("node")
    return gathered(checked.mapInArrow(lambda batches: _confirmed(batches, similar), "a long, b long"), "confirmed")


def near_duplicates(docs: DataFrame, width: int = 5, similar: tuple[int, int] = SIMILAR) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Two documents link when at least ``similar``, 85 of 100, shingles in either are in both. A component is
    named after its smallest id, and that document is the one to keep.
    """
    sketched = saved(sketches(docs, width), "sketches")
    sets = saved(sketched.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
                 .agg(F.min("doc_id").alias("doc_id"), F.first("minwise").alias("minwise")), "distinct-sets")
    share = similar[0] / similar[1]
    # Documents to grow trees for, with the logarithm of the chance to have missed a partner so far.
    growing = sets.select("doc_id", "set_a", "minwise", F.col("doc_id").alias("known"), F.lit(0.0).alias("before"))
    links, seed, hashes = None, 3, HASHES
    while True:
        found, deep = leaves(growing, share)
        new = _links(docs, sets, growing, gathered(found, "leaves"), width, similar)
        if links is None or not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            named = components(links).withColumnRenamed("id", "doc_id")
        if deep is None:
            break
        # A pair at the threshold stays together through a tree's usual depth or not; trees that share
        # hashes, because there are fewer than branchings, count as fewer trees.
        depth = 1 + F.col("branchings") / TREES
        chance = F.col("before") + F.least(F.lit(float(TREES)), hashes / depth) * F.log(1 - F.pow(F.lit(share), depth))
        again = gathered(growing.drop("minwise", "known").join(deep, "doc_id").withColumn("before", chance).drop("branchings")
                      .filter(F.col("before") > log(MISSED)).join(named, "doc_id", "left")
                      .select("doc_id", "set_a", "before", F.coalesce("component", "doc_id").alias("known")), "unsure")
        if again.isEmpty():
            break
        seed, hashes = seed + 1, TREES * (DEPTH + 1) + DEPTH // 6
        fresh = sketches(_texts(docs, again), width, hashes, seed)
        growing = gathered(fresh.select("doc_id", "set_a", "minwise").dropDuplicates(["doc_id", "set_a"])
                        .join(again, ["doc_id", "set_a"]), "fresh-sketches")
    groups = saved(sets.join(named, "doc_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "groups")
    return (sketched.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(groups, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
