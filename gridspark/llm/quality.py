"""Text quality scores: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of a text. Each
partition sums its share of the normal equations; their solution gives a raw score, which
isotonic regression on held-back labels turns into the chance that a text is good.

Every text is read whole. Null and empty texts have the statistics of an empty text and are
scored like any other. Without labels of both kinds every score is the share of good labels,
or 0.5 when there are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.labelled import training_sample
from gridspark.llm.shingles import hashed_words, text_blocks
from gridspark.llm.tables import bucket, read, saved

GOOD = 0.3  # a score from here on counts as good

_CLASSES = np.zeros((256, 8), dtype=np.float32)  # letters, capitals, digits, commas and stops, other signs, spaces, line ends, non-ASCII
_CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = 1
_CLASSES[65:91, 1] = 1
_CLASSES[48:58, 2] = 1
_CLASSES[[ord(c) for c in ".,;:'-?"], 3] = 1
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'-?"], 4] = 1
_CLASSES[32, 5] = 1
_CLASSES[10, 6] = 1
_CLASSES[128:, 7] = 1


def document_stats(column: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    rows = []
    for _, data, offsets in text_blocks(column):
        words, first = hashed_words(data, offsets)
        for a, b, w, x in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
            counts = np.bincount(data[a:b], minlength=256).astype(np.float32)
            shares = counts @ _CLASSES / max(1, b - a)
            own = words[w:x]
            _, copies = np.unique(own, return_counts=True)
            n = max(1, x - w)
            rows.append((*shares, np.log1p(b - a), (b - a) / n, len(copies) / n ** 0.8,
                         (own[1:] == own[:-1]).mean() if x - w > 1 else 0.0,
                         copies.max() / n if len(copies) else 0.0, (copies > 1).sum() / max(1, len(copies))))
    return np.array(rows, dtype=np.float64).reshape(len(rows), 14)


class KernelRidge:
    """Random Fourier features and their ridge weights; calibrated by :func:`fit_quality`."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = rng.normal(0, 1 / width, (len(mean), features))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights
        return np.clip(raw if self.steps is None else np.interp(raw, *self.steps), 0.0, 1.0)


def _partition_sums(model: KernelRidge):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.weights)
        gram, target = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            x = model.features(np.array(batch["stats"].to_pylist()))
            gram += x.T @ x
            target += x.T @ batch["label"].to_numpy()
        yield pa.RecordBatch.from_pydict({"sums": [np.vstack([gram, target]).tobytes()]})
    return sums


def fit_quality(sample: DataFrame, features: int = 256, width: float = 3.0, penalty: float = 1e-3,
                partitions: int = 8, seed: int = 5) -> KernelRidge:
    """Fit the score on a bounded sample ``(doc_id, text, label)``.

    A quarter of the sample, chosen by a hash of the id, is kept for the calibration.
    """
    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(list(document_stats(batch["text"])), pa.list_(pa.float64()))],
                ["doc_id", "label", "stats"])

    table = (sample.mapInArrow(stats, "doc_id long, label double, stats array<double>")
             .repartition(partitions, "doc_id"))
    table = saved(table, "document-stats")
    moments = table.select("label", F.posexplode("stats")).groupBy("pos").agg(
        F.avg("col"), F.stddev_pop("col"), F.avg("label")).orderBy("pos").collect()
    if not moments or moments[0][3] in (0.0, 1.0):
        model = KernelRidge(np.zeros(14), np.ones(14), features, width, seed)
        model.weights[-1] = moments[0][3] if moments else 0.5
        return model
    model = KernelRidge(np.array([r[1] for r in moments]), np.array([r[2] for r in moments]), features, width, seed)
    held = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4)) == 0
    parts = table.filter(~held).mapInArrow(_partition_sums(model), "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]).reshape(-1, len(model.weights)) for r in parts)
    gram, target = total[:-1], total[-1]
    model.weights = np.linalg.solve(gram + penalty * max(1.0, gram[-1, -1]) * np.eye(len(target)), target)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.features(np.array(batch["stats"].to_pylist())) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(scores), batch["label"]], ["raw", "label"])

    scored = table.filter(held).mapInArrow(raw, "raw double, label double")
    if not scored.isEmpty():
        curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
        model.steps = (curve.boundaries.toArray(), curve.predictions.toArray())
    return model


def score_quality(docs: DataFrame, model: KernelRidge) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.score(document_stats(batch["text"])), pa.float64())],
                ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def filter_quality(docs: DataFrame, model: KernelRidge) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores as good."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(document_stats(batch["text"])) >= GOOD, pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def trained_on(doc_id: Column) -> Column:
    """Labels of these documents train the score; the other fifth stays unseen."""
    return bucket(doc_id, 5) != 0


def quality_model(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> KernelRidge:
    """The score fitted on at most ``most_labelled`` labelled documents."""
    return fit_quality(training_sample(docs, labels, "quality", trained_on(F.col("doc_id")), most_labelled))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out of training."""
    docs = read(spark, data_dir, "documents")
    model = quality_model(docs, read(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(~trained_on(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
