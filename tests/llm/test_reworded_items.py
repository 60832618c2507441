"""Benchmark items whose rare words were replaced. All texts are made up for the tests."""

import random

from gridspark.llm import decontamination


def test_items_with_replaced_rare_words_are_found(spark):
    rng = random.Random(3)
    common = [f"common{i}" for i in range(22)]
    item = common[:]
    for i, at in enumerate((2, 5, 8, 11, 14, 17)):
        item.insert(at, f"rare{i}")
    copy = [f"other{w}" if w in {f"rare{i}" for i in range(4)} else w for w in item]
    texts = [" ".join(rng.sample(common, 11)) for _ in range(200)] + [" ".join(copy)]
    found = decontamination.find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                               spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(200, 7)]
