"""Text operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridspark.llm import (
    components, decontamination, mixing, near_duplicates, pseudonyms, quality, repeated_text,
    simple8b, tables, token_files, toxicity, url_filter, vector_duplicates,
)

DOCS = "text string, extra int, doc_id long, source string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Plain texts, near and exact copies, and odd rows."""
    rng = random.Random(4)
    base = [sentence(rng, 120) for _ in range(12)]
    rows = [*base, base[0], base[1] + " one more", base[2].replace(" ", "  ", 3), base[3][:600] + " " + base[4][:500],
            None, "", " \n ", "one two", "ONE two", "a" * 900, "a" * 700 + base[5], "é" * 150 + base[6]]
    return [(t, None, i, ("b", "a", None)[i % 3]) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {r[2]: shingles(r[0]) for r in texts}
    leader = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    leader[a] = leader[b] = min(leader[a], leader[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), leader[i], leader[i] == i) for i, s in sets.items()}


def test_large_family_of_near_copies_stays_whole(spark):
    page = sentence(random.Random(8), 1_500)
    pages = spark.range(6_100).select(F.col("id").alias("doc_id"), F.concat(F.lit(page + " unique"), "id").alias("text"))
    found = near_duplicates.near_duplicates(pages)
    assert [tuple(r) for r in found.groupBy("component_id").count().collect()] == [(0, 6_100)]


def test_repeated_text_matches_brute_force(docs, texts):
    data = {r[2]: (r[0] or "").encode() for r in texts}
    seen: dict[bytes, int] = {}
    for b in data.values():
        for i in range(len(b) - 199):
            seen[b[i:i + 200]] = seen.get(b[i:i + 200], 0) + 1
    for r in repeated_text.remove_repeated(docs).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b) + 1, dtype=bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (r.n_bytes, bytes(r.kept)) == (len(b), kept)
        assert r.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 24))
    x[20:40] = x[:20] + rng.normal(size=(20, 24)) * rng.uniform(0, 0.6, (20, 1))
    x[50:] = x[50] * rng.uniform(1, 9, (10, 1))
    rows = [(i, v.tolist(), i % 2 if i < 20 else (i - 20) % 2 if i < 40 else 0) for i, v in enumerate(x)]
    odd = [(100, None, 0), (101, [0.0] * 24, 0), (102, [float("nan")] * 24, 0), (103, x[0].tolist(), None),
           (104, [None] * 24, 0), (105, [1.0, 2.0], 0)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    found = {r.vec_id: r for r in vector_duplicates.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i].n_links for i in range(60)] == (near.sum(axis=1) - 1).tolist()
    assert {found[i].component_id for i in range(50, 60)} == {50}
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(99, 98), (7, 7)], "a long, b long")
    found = dict(components.components(links).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 98: 98, 99: 98}


def test_simple8b_round_trip():
    rng = np.random.default_rng(2)
    for values in ([], [0] * 500, [2**64 - 1, 2**60, 15 << 60, 0, 1], rng.integers(0, 50_000, 5_000),
                   rng.integers(0, 2**62, 300) >> rng.integers(0, 62, 300)):
        values = np.array(values, dtype=np.uint64)
        assert (simple8b.decode(simple8b.encode(values)) == values).all()


def test_token_files_hold_the_tokenizers_ids(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    special = docs.union(spark.createDataFrame([("It's <|endoftext|> x,, y. É.", 1, 90, "a")], DOCS))
    token_files.write_token_files(special, path, str(tmp_path / "tokens"))
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        text = {**{t[2]: t[0] for t in texts}, 90: "It's <|endoftext|> x,, y. É."}[r.doc_id]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_mix_meets_targets(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 5}", i % 40, 1.0 if i % 3 else None) for i in range(3_000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long, weight double"))
    assert found.count() == 3_000 and found.agg(F.max("times")).first()[0] <= 2
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, source string, size long, weight double"))
    assert sorted(found.collect()) == sorted(again.collect())
    total = sum(r[2] for r in rows)
    per = found.groupBy("source_size", "target").agg(F.sum(F.col("times") * F.col("size")).alias("taken")).collect()
    assert abs(sum(r.target for r in per) - 1.5 * total) < 1e-6 * total
    assert all(abs(r.taken - r.target) <= 20 and r.target <= 2 * r.source_size for r in per)


def test_pseudonyms_keep_formats_and_links(spark):
    rows = [(1, "card 4111 1111 1111 1111, call +1 (988) 555-2485"), (2, "4111111111111111 on 2024-02-29 from 10.1.2.3"),
            (3, "mail a.b@example.com password=abcdef123456"), (4, None), (5, ""), (6, "1234567890123456 and 2021-02-30, 999.1.1.1")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    first, second = re.sub(r"\D", "", found[1].text.split(",")[0]), found[2].text.split()[0]
    assert first == second != "4111111111111111"
    assert re.fullmatch(r"card (\d{4} ){3}\d{4}, call \+1 \(988\) \d{3}-\d{4}", found[1].text)
    assert re.fullmatch(r"\d{16} on 20\d\d-\d\d-\d\d from (\d+\.){3}\d+", found[2].text)
    assert "a.b@example.com" not in found[3].text and "abcdef123456" not in found[3].text
    assert (found[4].text, found[5].text, found[6].text) == (None, "", rows[5][1])


def test_permutation_is_one_to_one(spark):
    moved = spark.range(15 * 7).select(pseudonyms.permute(F.col("id"), F.lit(15), F.lit(7), "k", "t").alias("x"))
    assert sorted(r.x for r in moved.collect()) == list(range(105))


def test_url_rules_and_model(spark):
    urls = ["http://A.Example.org/es/1", "https://example.org/en/12?x", "http://x.com/de/", "http://x.com/fr/#a", "no url", None,
            "http://best-casino-slots.net/en/9", "http://www.village-library.net/en/9", "http://notexample.org"]
    found = {r.page_id: r for r in url_filter.filter_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filter.labelled_hosts(spark)).collect()}
    assert [found[i].rule for i in range(4)] == ["example.org/es/", "example.org/en/1", "com/de/", "com/fr/"]
    assert (found[0].host, found[1].path, found[4].host, found[5].path) == ("a.example.org", "/en/12", "", "")
    assert [found[i].verdict for i in range(8)] == ["block", "block", "block", "allow", "allow", "allow", "block", "allow"]
    assert found[8].rule is None


def test_toxicity_learns_words_and_folds_disguises(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 40) + (" zorbag mufflik " * 2 if i % 5 == 0 else ""), float(i % 5 == 0)) for i in range(300)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string, label double"))
    new = [(1, sentence(rng, 30) + " Z0RBAG, muffl1k!"), (2, sentence(rng, 30)), (3, None), (4, "")]
    scores = dict(toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), lexicon).collect())
    assert scores[1] > 0.5 and max(scores[2], scores[3], scores[4]) < toxicity.TOXIC
    assert toxicity.fit_lexicon(spark.createDataFrame([], "doc_id long, text string, label double")).chance(0.0) == 0


def test_quality_separates_junk(spark):
    rng = random.Random(6)
    rows = [(i, "BUY!! " * rng.randint(20, 90) if i % 4 == 0 else sentence(rng, rng.randint(20, 90)), float(i % 4 != 0))
            for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = quality.fit_quality(frame.filter("doc_id < 300"))
    scores = dict(quality.score_quality(frame.filter("doc_id >= 300"), model).collect())
    assert np.mean([(scores[i] >= quality.GOOD) == (y == 1) for i, _, y in rows[300:]]) > 0.97
    assert 0 <= quality.score_quality(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().score <= 1


def test_contamination_finds_whole_and_reworded_items(spark, docs):
    rng = random.Random(7)
    items = [(i, sentence(rng, 15 + 8 * i)) for i in range(8)] + [(90, ""), (91, None)]
    words = items[3][1].split()
    words[5], words[14] = "instead", "other"
    planted = [(f"{sentence(rng, 50)} {items[2][1]} {sentence(rng, 9)}", 1, 200, "a"), (" ".join(words), 1, 201, "a")]
    found = decontamination.find_contamination(docs.union(spark.createDataFrame(planted, DOCS)),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(200, 2), (201, 3)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeated(none).count() == 0
    assert mixing.mix_sources(mixing.sized(none)).count() == 0
    assert decontamination.find_contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert vector_duplicates.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_stages_keep_columns(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and found.count() > 0


def test_small_tables_are_joined_where_they_lie(spark, monkeypatch):
    rows = spark.range(1000).repartition(50)
    small = tables.gathered(rows, "rows")
    assert small.rdd.getNumPartitions() == 1
    assert "Exchange hashpartitioning" not in small.groupBy("id").count()._jdf.queryExecution().toString()
    assert small.agg({"id": "sum"}).first()[0] == 499500
    monkeypatch.setattr(tables, "SMALL", 0)
    assert tables.gathered(rows, "rows").rdd.getNumPartitions() > 1
