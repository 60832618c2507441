"""How similar documents the pipeline takes for copies. All texts are made up for the tests."""

import corpus_pipeline


def test_copies_with_82_of_100_shingles_are_dropped(spark, sf0001):
    words = [f"word{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:91], *(f"new{i}" for i in range(9))]))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf0001)
    assert [r.doc_id for r in kept.collect()] == [1]
