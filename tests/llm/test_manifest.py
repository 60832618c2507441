"""Merkle manifest against a plain tree. All documents here are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.llm import manifest

DOCS = "tree int, doc_id long, source string, lang string, n_chars long, text string, rank string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        run = level[at // 16 * 16:at // 16 * 16 + 16]
        found += run[:at % 16] + run[at % 16 + 1:]
        at //= 16
    return found


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    # One level a block: sources of 300 documents then need three tiers of blocks.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** levels)
    sizes = {None: 17, "": 1, "a": 300, "é": 256, "b": 2, **{f"s{i:02d}": 1 for i in range(15)}}
    rows = [(1, 1000 * k + i, source, None if i % 3 else "en", i, None if i % 7 == 1 else f"Text {i} é" * (i % 4), None)
            for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    other = F.when(F.col("doc_id") % 2 == 0, manifest.leaf_digest({"text": F.lower("text")}))
    found = {r.doc_id: r for r in manifest.manifest(docs, other).collect()}
    assert len(found) == len(rows)

    def leaf(row: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[1], row[2], row[3], row[4], row[5])))

    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {name: [leaf(r) for r in rows if r[2] == name] for name in names}
    trees = {name: tree(leaves[name]) for name in names}
    whole = tree([trees[name][-1][0] for name in names])
    for name in names:
        for i, row in enumerate(r for r in rows if r[2] == name):
            got = found[row[1]]
            assert (got.leaf, got.subroot, got.root) == (leaves[name][i], trees[name][-1][0], whole[-1][0])
            assert got.proof_sha256 == digest(*siblings(trees[name], i), *siblings(whole, names.index(name)))
            assert got.verified == (row[1] % 2 == 1 or not row[5]) == (got.folded_root == got.root)


def test_addresses_keep_subtrees_together():
    where = manifest.addresses(4)
    assert sorted(np.concatenate(where)) == list(range(sum(16 ** d for d in range(4))))
    # Two levels on top, then each lower subtree as one run: a node of depth 2 and its 16 children.
    assert where[0][0] == 0 and list(where[1]) == list(range(1, 17))
    assert list(where[3][:16]) == list(range(where[2][0] + 1, where[2][0] + 17))


def test_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], DOCS)).collect() == []
