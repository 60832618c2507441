"""Passages that very many documents share. All texts are made up for the tests."""

import random
from collections import Counter

from gridspark.llm import repeated_text


def test_stretches_too_common_for_one_task_are_removed(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 2_000)
    rng = random.Random(13)
    line, *own = ("".join(rng.choice("abcdeinorst ") for _ in range(n)) for n in (260, *[300] * 60))
    texts = [text + line + (own[i - 1][:40] if i % 3 == 0 else "") for i, text in enumerate(own)]
    texts += [own[0][-90:] + line[:150], own[1][-30:] + line[:190]]
    seen = Counter(text[i:i + 200] for text in texts for i in range(len(text) - 199))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_text.remove_repeated(rows).collect():
        text = texts[r.doc_id]
        gone = {i + k for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for k in range(200)}
        assert bytes(r.kept).decode() == "".join(c for i, c in enumerate(text) if i not in gone)
