"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages, weighted by TF-IDF with document frequencies counted
over the whole corpus, and a randomised SVD of the passages gives a latent space. Every
document is read in overlapping windows; a window that has a high enough cosine with a passage
and holds enough of its weight is a candidate. A candidate counts when the longest common subsequence of words covers most of
the item and of its ending, the answer, so reworded copies are caught and shared phrases aren't.

Words are runs of letters and digits, A-Z lower-cased. Null and empty texts contain nothing;
items without words match nothing. The benchmark's vocabulary and latent vectors are held by
every task: about a kilobyte a word, so large benchmarks are best passed in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.shingles import SIGNS, hashed_words, text_blocks
from gridspark.llm.tables import read

STEP = 16  # words; a window has two steps
PIECE = 1 << 15  # words of a document searched at a time
PASSAGE = 48  # most words of a benchmark passage
LEAST_COSINE = 0.45
LEAST_HELD = 0.2  # of the passage's length in latent space: the cosine squared, if a window holds nothing else
LEAST_SHARED = 0.7  # of the item's words, in order
LEAST_ANSWER = 0.6  # of the item's last words, in order
MATCHES = "doc_id long, item_id long, similarity double, shared double, answer_shared double"


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_blocks(column):
        yield row, *hashed_words(data, offsets, SIGNS)


def _places(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions in the sorted vocabulary; ``len(vocabulary)`` for other words."""
    at = np.searchsorted(vocabulary, words)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == words, at, len(vocabulary)) if len(vocabulary) else at


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each word of the vocabulary."""
    size = len(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            held[size] += batch.num_rows
            for _, words, rows in _words(batch["text"]):
                places = _places(vocabulary, words)
                hits = np.flatnonzero(places < size)
                doc = np.searchsorted(rows, hits, side="right")
                held[:size] += np.bincount(np.unique(doc * size + places[hits]) % size, minlength=size)[:size]
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["word", "n"])

    total = np.zeros(size + 1, dtype=np.int64)
    for row in docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[row["word"]] = row["n"]
    return int(total[size]), total[:size]


def latent_directions(passages: DataFrame, size: int, rank: int, rounds: int = 2, seed: int = 9) -> np.ndarray:
    """The leading right singular vectors of sparse rows ``(words, weights)``: ``size`` by ``rank``.

    A random subspace is multiplied by the matrix and its transpose; partitions sum their
    share of each product, so rows are never gathered.
    """
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, min(rank, size))))[0]

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in batches:
            for words, weights in zip(batch["words"], batch["weights"]):
                at, value = words.values.to_numpy(), weights.values.to_numpy()
                total[at] += np.outer(value, value @ basis[at])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    for _ in range(rounds):
        parts = passages.mapInArrow(product, "total binary").toLocalIterator()
        basis = np.linalg.qr(sum(np.frombuffer(r["total"]).reshape(basis.shape) for r in parts))[0]
    return basis


@dataclass
class BenchmarkIndex:
    """What a task needs to search documents for benchmark items."""

    vocabulary: np.ndarray  # sorted word hashes
    latent: np.ndarray  # a weighted latent vector per word, and zeros for all others
    passages: np.ndarray  # unit latent vectors
    lengths: np.ndarray  # of the passages before they were made unit vectors
    item_of: np.ndarray  # the item of each passage
    items: list[tuple[int, np.ndarray]]  # id and words

    def candidates(self, places: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``(first word, item, cosine)`` of a document's windows that resemble a passage."""
        for start in range(0, max(1, len(places) - STEP), PIECE):
            piece = places[start:start + PIECE + STEP]
            steps = np.add.reduceat(self.latent[piece], np.arange(0, len(piece), STEP), axis=0)
            windows = steps[:-1] + steps[1:] if len(steps) > 1 else steps
            lengths = np.sqrt((windows ** 2).sum(axis=1))
            along = windows @ self.passages.T
            enough = np.maximum(LEAST_COSINE * lengths[:, None], LEAST_HELD * self.lengths)
            for window, passage in np.argwhere(along >= enough).tolist():
                yield start + window * STEP, int(self.item_of[passage]), float(along[window, passage] / lengths[window])


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, by bit-parallel row updates."""
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & where.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def build_index(items: DataFrame, docs: DataFrame, rank: int = 128) -> BenchmarkIndex:
    """Index ``(item_id, text)`` with word weights from all of ``docs``."""
    rows = items.select("item_id", "text").filter("item_id is not null").toArrow()
    texts = [(i, words[a:b]) for batch in rows.to_batches() for row, words, first in _words(batch["text"])
             for i, a, b in zip(batch["item_id"][row:].to_pylist(), first[:-1].tolist(), first[1:].tolist()) if b > a]
    vocabulary = np.unique(np.concatenate([w for _, w in texts])) if texts else np.zeros(0, np.uint64)
    n, held = document_frequencies(docs, vocabulary)
    weight = np.log((n + 1) / (held + 1)) + 0.1

    cut, item_of = [], []
    for item, (_, words) in enumerate(texts):
        places = _places(vocabulary, words)
        for part in np.array_split(places, -(-len(places) // PASSAGE)):
            at, times = np.unique(part, return_counts=True)
            cut.append((at.tolist(), (times * weight[at]).tolist()))
            item_of.append(item)
    if not cut:
        return BenchmarkIndex(vocabulary, np.zeros((1, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), np.zeros(0, int), [])
    passages = items.sparkSession.createDataFrame(cut, "words array<long>, weights array<double>")
    directions = latent_directions(passages, len(vocabulary), rank)
    found = np.array([np.array(w) @ directions[at] for at, w in cut])
    lengths = np.maximum(np.linalg.norm(found, axis=1), 1e-6)
    found /= lengths[:, None]
    latent = np.vstack([directions * weight[:, None], np.zeros((1, directions.shape[1]))])
    return BenchmarkIndex(vocabulary, latent.astype(np.float32), found.astype(np.float32), lengths.astype(np.float32), np.array(item_of), texts)


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item: one row per document and item.

    ``similarity`` is the best window's cosine; ``shared`` and ``answer_shared`` are the parts
    of the item and of its last quarter found in order.
    """
    index = docs.sparkSession.sparkContext.broadcast(build_index(items, docs))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        items = [(item, own.tolist(), set(own.tolist())) for item, own in known.items]
        for batch in batches:
            found = []
            for row, words, first in _words(batch["text"]) if known.items else ():
                places = _places(known.vocabulary, words)
                for doc, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()), row):
                    best: dict[int, tuple[float, float, float]] = {}
                    text: list[int] = []
                    for at, item, cosine in known.candidates(places[a:b]) if b > a else ():
                        text = text or words[a:b].tolist()
                        _, own, distinct = items[item]
                        near = text[max(0, at - len(own)):at + 2 * STEP + len(own)]
                        if (len(own) - len(distinct.difference(near))) / len(own) < LEAST_SHARED:
                            continue  # too many of the item's words are missing for any order
                        shared = common_subsequence(own, near) / len(own)
                        if shared >= LEAST_SHARED:
                            answer = own[-max(3, len(own) // 4):]
                            best[item] = max(best.get(item, (0.0, 0.0, 0.0)),
                                             (cosine, shared, common_subsequence(answer, near) / len(answer)))
                    found += [(batch["doc_id"][doc].as_py(), items[item][0], *scores)
                              for item, scores in best.items() if scores[2] >= LEAST_ANSWER]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*found), [pa.int64()] * 2 + [pa.float64()] * 3)],
                    ["doc_id", "item_id", "similarity", "shared", "answer_shared"])

    return docs.select("doc_id", "text").mapInArrow(searched, MATCHES)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain a benchmark item, with the item."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
