"""Near duplicates among many pages of one template (made-up words)."""

from pyspark.sql import functions as F

from gridspark.llm import near_duplicates, tables


def test_pairs_are_found_among_pages_that_share_most_words(spark, monkeypatch):
    # All pages share 320 words; two neighbours share 32 more and have 28 of their own each.
    monkeypatch.setattr(near_duplicates, "NODE", 8)
    shared = [f"t{k}" for k in range(320)]
    pages = [(i, " ".join(shared + [f"p{i // 2}x{k}" for k in range(32)] + [f"o{i}x{k}" for k in range(28)]))
             for i in range(300)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert len(got) == 300
    assert all(r["component_id"] in (r["doc_id"], r["doc_id"] // 2 * 2) for r in got)
    assert sum(r["component_id"] == r["doc_id"] - 1 for r in got if r["doc_id"] % 2) >= 149


def test_nodes_do_not_depend_on_the_levels_made_at_a_time(spark, monkeypatch):
    """Also bounds the tables written for pages that agree on most branches (made-up words)."""
    monkeypatch.setattr(near_duplicates, "NODE", 8)
    shared = [f"t{k}" for k in range(320)]
    pages = spark.createDataFrame([(i, " ".join([*shared, f"o{i}"])) for i in range(60)], "doc_id long, text string")
    sets = tables.saved(near_duplicates.sketches(pages).withColumn("known", F.col("doc_id")), "sets")
    found = []
    for steps in (near_duplicates.STEPS, tuple(range(1, near_duplicates.DEPTH + 1))):
        monkeypatch.setattr(near_duplicates, "STEPS", steps)
        before = len(tables.written)
        nodes, deep = near_duplicates.leaves(sets, 0.85)
        assert len(steps) > 3 or len(tables.written) - before <= 10
        found.append((sorted(map(tuple, nodes.distinct().collect())), {i: round(n, 6) for i, n in deep.collect()}))
    assert found[0] == found[1]
    assert len(found[0][0]) > 60
