"""Pipeline stages on documents without an id or with a repeated one. All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def test_stages_keep_documents_with_null_and_repeated_ids(spark, sf0001):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choice("abcdeinorst") for _ in range(5)) for _ in range(40)) for _ in range(8)]
    rows = [(i, text, "a") for i, text in zip((None, None, 1, 1, 1, 2, 3, None), texts)]
    docs = spark.createDataFrame([*rows, (9, texts[6], "a"), (None, texts[5], "a")], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    assert Counter(map(tuple, kept.collect())) == Counter(rows)
    single = spark.createDataFrame(rows, docs.schema)
    assert Counter(map(tuple, corpus_pipeline.drop_contaminated(spark, single, sf0001).collect())) == Counter(rows)
    mixed = Counter(map(tuple, corpus_pipeline.mix_by_source(spark, single, sf0001).collect()))
    assert set(mixed) == set(rows) and sum(mixed.values()) == 12 and max(mixed.values()) == 2
