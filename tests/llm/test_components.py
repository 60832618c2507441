"""Connected components of small and large sets of links."""

from __future__ import annotations

import random

import pytest

from gridspark.llm import components, tables

CHAIN = [(i, i + 1) for i in range(1, 14)] + [(99, 98), (7, 7), (None, 3)]
NAMED = {**{i: 1 for i in range(1, 15)}, 98: 98, 99: 98}


@pytest.mark.parametrize("small", [0, tables.SMALL])
def test_links_are_joined_in_steps_and_at_once(spark, monkeypatch, small):
    monkeypatch.setattr(tables, "SMALL", small)
    links = CHAIN[:]
    random.Random(4).shuffle(links)
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(NAMED) and dict(found) == NAMED
    assert components.components(spark.createDataFrame([(7, 7)], "a long, b long")).collect() == []


def test_small_tables_of_links_take_few_jobs(spark):
    links = spark.createDataFrame(CHAIN, "a long, b long")
    spark.sparkContext.setJobGroup("few-jobs", "components of a short chain")
    try:
        components.components(links)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few-jobs")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 4
