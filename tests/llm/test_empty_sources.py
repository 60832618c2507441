"""Mixing with a source that holds no words. All texts are made up for the tests."""

from gridspark.llm import mixing


def test_source_without_words_leaves_the_mix_whole(spark):
    rows = [(i, "one two three", "a") for i in range(40)] + [(40, None, "b"), (41, "", "b"), (42, " ", "b")]
    found = mixing.mix_sources(mixing.sized(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()
    assert len(found) == 43 and sum(r.times * r.size for r in found) == 180
    assert {r.times for r in found if r.doc_id >= 40} == {0}
