"""Boosted and bagged regression trees, many fits at a time over one binned copy of the rows.

Features are cut once into at most 64 bins. A fit is a preset and a sample, and a sample is a
weight column: the folds of a cross-validation, the steps of a learning curve or the rows of a
holdout split are samples of the same rows, and rows of weight 0 are predicted as well. So one
job returns the out-of-sample predictions of all candidates and folds.

Up to ``BLOCK_ROWS`` rows (11 years of half-hours) form one block, and the fits spread over the
tasks. Larger tables are dealt into blocks, one for each task of a barrier stage; the tasks add up
their histograms at every level, so no task holds more than its block and all grow the same trees.
Such an exchange takes about a second. Rows are ordered by their key, hence reruns give the same
trees. A lost task or barrier stage starts over.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.ml.trees import BINS, Growth, Tree, grow, grow_fully, leaves
from gridspark.session import fresh_dir

BLOCK_ROWS = 200_000
#: Trees of a forest that one task grows.
FOREST_SHARE = 13
#: Ranks of the bins' bounds are off by at most one row in this many.
ACCURACY = 10_000


@dataclass(frozen=True)
class Preset:
    """How an ensemble is grown. Without a ``learning_rate`` it is a forest of bootstrapped trees.

    ``rounds`` above 1 boost the whole ensemble again by AdaBoost.R2 over reweighted rows.
    """
    trees: int
    learning_rate: float | None = None
    feature_fraction: float = 1.0
    row_fraction: float = 1.0
    growth: Growth = field(default_factory=Growth)
    seed: int = 123
    rounds: int = 1


@dataclass(frozen=True)
class Fit:
    """One preset on some samples; ``first`` is the first tree of a forest's share."""
    number: int
    preset: Preset
    samples: tuple[int, ...]
    first: int = 0


class Shares:
    """What the tasks of a fit know together. Alone, a task's share is the whole."""

    def __init__(self, part: int = 0, parts: int = 1) -> None:
        self.part, self.parts = part, parts
        self.merge = self.sum if parts > 1 else None

    def sum(self, values: np.ndarray) -> np.ndarray:
        if self.parts == 1:
            return values
        sent = BarrierTaskContext.get().allGather(b64encode(np.ascontiguousarray(values, np.float64).tobytes()).decode())
        return np.sum([np.frombuffer(b64decode(share)).reshape(values.shape) for share in sent], axis=0)

    def max(self, values: np.ndarray) -> np.ndarray:
        placed = np.zeros((self.parts, *values.shape))
        placed[self.part] = values
        return self.sum(placed).max(axis=0)


def draw(dice: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """A number in [0, 1) for each row and tree, from the row's hash."""
    mixed = (dice ^ np.uint64(seed * 1_000_003 + tree)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(11)) / float(1 << 53)


def same_columns(bins: np.ndarray) -> np.ndarray:
    """A number for each column, shared by equal ones."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(column.tobytes(), i) for i, column in enumerate(bins.T)], int)


def boost(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, dice: np.ndarray, preset: Preset, shares: Shares,
          keep: Callable[[int, np.ndarray, Tree], None] | None = None) -> np.ndarray:
    """Gradient boosting on squared error: predictions by (sample, row). ``keep`` receives each tree."""
    mean = shares.sum((weight * y).sum(axis=1)) / np.maximum(shares.sum(weight.sum(axis=1)), 1e-12)
    found = np.repeat(mean[:, None], len(y), axis=1)
    if keep:
        keep(-1, np.arange(0), Tree(*(np.full(len(mean), x) for x in (-1, 0, 0)), mean, np.zeros(len(mean))))
    width = max(1, round(preset.feature_fraction * bins.shape[1]))
    alike = np.arange(bins.shape[1]) if shares.parts > 1 else same_columns(bins)
    for number in range(preset.trees):
        chosen = np.sort(np.random.default_rng([preset.seed, number]).choice(bins.shape[1], width, replace=False))
        # Of features with the same bins the first wins every split, so the others needn't be looked at.
        chosen = chosen[np.sort(np.unique(alike[chosen], return_index=True)[1])]
        used = weight if preset.row_fraction == 1 else weight * (draw(dice, preset.seed, number) < preset.row_fraction)
        tree, leaf = grow(bins[:, chosen], (y - found) * used, used, preset.growth, shares.merge)
        tree.value *= preset.learning_rate
        found += tree.value[leaf]
        if keep:
            keep(number, chosen, tree)
    return found


def boost_again(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, dice: np.ndarray, preset: Preset, shares: Shares) -> np.ndarray:
    """AdaBoost.R2 with the linear loss over :func:`boost`, all samples in step.

    A sample stops at the round whose weighted loss reaches one half, without it unless it is the
    first. Rounds are combined by the weighted median.
    """
    used = weight > 0
    size = shares.sum(used.sum(axis=1).astype(float))
    mass, going = weight.copy(), np.ones(len(weight), bool)
    found, votes = [], []
    for number in range(preset.rounds):
        mass *= (size / np.maximum(shares.sum(mass.sum(axis=1)), 1e-300))[:, None]
        got = boost(bins, y, mass, dice, preset, shares)
        error = np.abs(y - got) * used
        worst = shares.max(error.max(axis=1, initial=0.0))
        loss = error / np.where(worst > 0, worst, 1)[:, None]
        average = shares.sum((mass * loss).sum(axis=1)) / np.maximum(size, 1e-300)
        beta = average / np.maximum(1 - average, 1e-300)
        vote = np.where(beta > 0, -np.log(np.maximum(beta, 1e-300)), 1.0)
        if number == 0:
            vote = np.where(average < 0.5, vote, 1.0)
        found.append(got)
        votes.append(np.where(going & ((average < 0.5) | (number == 0)), vote, 0.0))
        going &= (average < 0.5) & (beta > 0)
        if not going.any():
            break
        mass = np.where(going[:, None], mass * np.maximum(beta, 1e-300)[:, None] ** (1 - loss), mass)
    return weighted_median(np.array(found), np.array(votes))


def weighted_median(values: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Median over the first axis of (round, sample, row), with votes by (round, sample)."""
    order = np.argsort(values, axis=0, kind="stable")
    weights = np.take_along_axis(np.broadcast_to(votes[:, :, None], values.shape), order, axis=0)
    heard = np.cumsum(weights, axis=0)
    middle = (heard >= 0.5 * heard[-1]).argmax(axis=0)
    return np.take_along_axis(np.take_along_axis(values, order, axis=0), middle[None], axis=0)[0]


def forest(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, fit: Fit,
           keep: Callable[[int, np.ndarray, Tree], None] | None = None) -> np.ndarray:
    """Mean prediction of a forest's share of trees on one sample, by row."""
    preset, rows = fit.preset, np.flatnonzero(weight)
    last = min(preset.trees, fit.first + FOREST_SHARE)
    found = np.zeros(len(y))
    for number in range(fit.first, last):
        drawn = np.random.default_rng([preset.seed, number]).integers(0, len(rows), len(rows))
        tree = grow_fully(bins, y, np.bincount(rows[drawn], minlength=len(y)).astype(float))
        found += tree.value[leaves(bins, tree.feature, tree.cut, tree.left)] / preset.trees
        if keep:
            tree.value /= preset.trees
            keep(number, np.arange(bins.shape[1]), tree)
    return found


# ---------------------------------------------------------------------------
# Spark jobs
# ---------------------------------------------------------------------------

def bounds(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Upper bounds of each feature's bins but the last: distinct quantiles, by one aggregation."""
    values = F.posexplode(F.array(*[F.col(c).cast("double") for c in features])).alias("feature", "x")
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.select(values).groupBy("feature").agg(F.percentile_approx("x", shares, ACCURACY).alias("bounds")).collect()
    edges = {row["feature"]: np.unique(row["bounds"]) for row in found if row["bounds"]}
    return [edges.get(i, np.zeros(0)) for i in range(len(features))]


def binned(rows: DataFrame, features: Sequence[str], key: str, target: str, samples: Sequence[Column],
           edges: list[np.ndarray]) -> DataFrame:
    """``key, y, weights, dice, bins``: a byte for each feature instead of a number."""
    names = [f"f{i}" for i in range(len(features))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.empty((batch.num_rows, len(names)), np.uint8)
            for i, name in enumerate(names):
                found[:, i] = np.searchsorted(edges[i], batch[name].to_numpy(zero_copy_only=False))
            packed = pa.array([row.tobytes() for row in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch[name] for name in ("key", "y", "weights", "dice")] + [packed],
                                             ["key", "y", "weights", "dice", "bins"])

    plain = rows.select(F.col(key).alias("key"), F.col(target).cast("double").alias("y"),
                        F.array(*[w.cast("double") for w in samples]).alias("weights"), F.xxhash64(key).alias("dice"),
                        *[F.col(c).cast("double").alias(n) for c, n in zip(features, names)])
    kind = rows.schema[key].dataType.simpleString()
    return plain.mapInArrow(cut, f"key {kind}, y double, weights array<double>, dice long, bins binary")


PREDICTIONS = "fit int, sample int, key {key}, weight double, y double, prediction double"
TREES = "fit int, sample int, number int, feature array<int>, cut array<double>, left array<int>, value array<double>, gain array<double>"


def _trainer(groups: list[list[Fit]], parts: int, edges: list[np.ndarray], want_trees: bool) -> Callable:
    """The task: all fits of its group over its rows."""
    def tables(fit: Fit, run: Callable) -> list[dict]:
        found = []

        def keep(number: int, chosen: np.ndarray, tree: Tree) -> None:
            inner = tree.feature >= 0
            feature = np.full(len(inner), -1)
            feature[inner] = chosen[tree.feature[inner]]
            bound = np.zeros(len(inner))
            bound[inner] = [edges[f][c] for f, c in zip(feature[inner], tree.cut[inner])]
            found.append({"fit": fit.number, "sample": fit.samples[0], "number": number, "feature": feature.tolist(),
                          "cut": bound.tolist(), "left": tree.left.tolist(), "value": tree.value.tolist(), "gain": tree.gain.tolist()})
        run(keep)
        return found

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held and parts == 1:
            return
        shares = Shares(BarrierTaskContext.get().partitionId(), parts) if parts > 1 else Shares()
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0] if held else None
        group = groups[table["deal"][0].as_py()] if parts == 1 else groups[0]
        y = table["y"].to_numpy() if held else np.zeros(0)
        weights = np.array(table["weights"].to_pylist()).T if held else np.zeros((1 + max(max(f.samples) for f in group), 0))
        dice = table["dice"].to_numpy().view(np.uint64) if held else np.zeros(0, np.uint64)
        bins = (np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(len(y), -1) if held
                else np.zeros((0, len(edges)))).astype(np.int64)
        for fit in group:
            weight = weights[list(fit.samples)]

            def run(keep: Callable | None = None) -> np.ndarray:
                if fit.preset.learning_rate is None:
                    return forest(bins, y, weight[0], fit, keep)[None]
                if fit.preset.rounds > 1:
                    return boost_again(bins, y, weight, dice, fit.preset, shares)
                return boost(bins, y, weight, dice, fit.preset, shares, keep)

            if want_trees:
                grown = tables(fit, run)
                if shares.part == 0:
                    yield pa.RecordBatch.from_pylist(grown, ARROW_TREES)
                continue
            for sample, weighed, found in zip(fit.samples, weight, run()):
                if held:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(y), fit.number, np.int32)), pa.array(np.full(len(y), sample, np.int32)), table["key"],
                         pa.array(weighed), table["y"], pa.array(found)], ["fit", "sample", "key", "weight", "y", "prediction"])

    return train


ARROW_TREES = pa.schema([("fit", pa.int32()), ("sample", pa.int32()), ("number", pa.int32()), ("feature", pa.list_(pa.int32())),
                         ("cut", pa.list_(pa.float64())), ("left", pa.list_(pa.int32())), ("value", pa.list_(pa.float64())),
                         ("gain", pa.list_(pa.float64()))])


def _effort(fit: Fit, rows: int) -> float:
    """A rough measure of a fit's time: histogram cells of all trees."""
    p = fit.preset
    nodes = min(p.growth.leaves, 2 ** min(p.growth.depth, 30), rows / max(p.growth.min_rows, p.growth.min_weight, 1))
    return p.trees * p.rounds * p.feature_fraction * (nodes + 4) * len(fit.samples)


def _grouped(presets: Sequence[Preset], samples: Sequence[int], slots: int,
             want_trees: bool, rows: int) -> list[list[Fit]]:
    """Fits by task: a preset's samples stay together unless they would keep one slot busy for too long."""
    fits = [Fit(number, preset, tuple(samples)) for number, preset in enumerate(presets) if preset.learning_rate is not None]
    fair = sum(_effort(fit, rows) for fit in fits) / (4 * slots)
    groups = []
    for fit in fits:
        if want_trees or _effort(fit, rows) > fair:
            groups += [[Fit(fit.number, fit.preset, (s,))] for s in samples]
        else:
            groups.append([fit])
    groups += [[Fit(number, preset, (s,), first)] for number, preset in enumerate(presets) if preset.learning_rate is None
               for s in samples for first in range(0, preset.trees, FOREST_SHARE)]
    # The longest first, so that no slot starts one when the others are done.
    return sorted(groups, key=lambda g: -_effort(g[0], rows))


class BinnedRows:
    """Rows written in bins once, for any number of fits.

    ``samples`` are row weights; a missing or zero weight keeps a row out of a fit, but it is
    predicted all the same.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str], samples: Sequence[Column], key: str, target: str) -> None:
        self.spark, self.samples = rows.sparkSession, len(samples)
        self.edges = bounds(rows, features)
        path = fresh_dir(self.spark, "binned-rows")
        weights = [F.coalesce(w.cast("double"), F.lit(0.0)) for w in samples]
        binned(rows, features, key, target, weights, self.edges).write.parquet(path)
        self.rows = self.spark.read.parquet(path)
        self.slots = self.spark.sparkContext.defaultParallelism
        self.count = self.rows.count()
        self.parts = min(-(-self.count // BLOCK_ROWS), self.slots)

    def _run(self, presets: Sequence[Preset], samples: Sequence[int] | None, want_trees: bool) -> DataFrame:
        samples = range(self.samples) if samples is None else samples
        schema = TREES if want_trees else PREDICTIONS.format(key=self.rows.schema["key"].dataType.simpleString())
        out = fresh_dir(self.spark, "fits")
        if self.parts <= 1:
            groups = _grouped(presets, samples, self.slots, want_trees, self.count)
            dealt = self.rows.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1))))
            dealt = dealt.repartitionById(len(groups), "deal").sortWithinPartitions("key")
        else:
            if any(preset.learning_rate is None for preset in presets):
                raise ValueError(f"forests take up to {BLOCK_ROWS} rows")
            groups = [[Fit(n, preset, (s,)) for n, preset in enumerate(presets) for s in samples]]
            dealt = self.rows.withColumn("deal", F.pmod("dice", F.lit(self.parts)).cast("int"))
            dealt = dealt.repartitionById(self.parts, "deal").sortWithinPartitions("key")
        trainer = _trainer(groups, max(self.parts, 1), self.edges, want_trees)
        dealt.mapInArrow(trainer, schema, barrier=self.parts > 1).write.parquet(out)
        return self.spark.read.schema(schema).parquet(out)

    def trees(self, presets: Sequence[Preset], samples: Sequence[int] | None = None) -> DataFrame:
        """The trees of every preset and sample (or of the numbered ``samples`` only)."""
        return self._run(presets, samples, True)

    def predictions(self, presets: Sequence[Preset], samples: Sequence[int] | None = None) -> DataFrame:
        """``fit, sample, key, weight, y, prediction`` of every preset, sample and row."""
        found = self._run(presets, samples, False)
        if all(preset.learning_rate for preset in presets):
            return found
        # A forest's shares are added in a fixed order.
        return found.groupBy("fit", "sample", "key", "weight", "y").agg(F.aggregate(
            F.sort_array(F.collect_list("prediction")), F.lit(0.0), lambda a, b: a + b).alias("prediction"))


class TreeModel:
    """A fitted ensemble: its trees, which it sends to the tasks that predict."""

    def __init__(self, trees: list[dict], features: Sequence[str]) -> None:
        self.trees, self.features = sorted(trees, key=lambda t: t["number"]), list(features)

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str], preset: Preset, key: str, target: str,
            weight: Column | None = None) -> TreeModel:
        stored = BinnedRows(rows, features, [F.lit(1.0) if weight is None else weight], key, target)
        return cls([row.asDict() for row in stored.trees([preset]).collect()], features)

    def importance(self) -> np.ndarray:
        """Each feature's share of the loss that all splits save."""
        saved = np.zeros(len(self.features))
        for tree in self.trees:
            feature = np.array(tree["feature"], int)
            np.add.at(saved, feature[feature >= 0], np.array(tree["gain"])[feature >= 0])
        return saved / (saved.sum() or 1.0)

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """``df`` with the prediction of every row."""
        arrays = [tuple(np.array(tree[part]) for part in ("feature", "cut", "left", "value")) for tree in self.trees]
        sent = df.sparkSession.sparkContext.broadcast(arrays)
        inputs = [f"_x{i}" for i in range(len(self.features))]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in inputs], axis=1).astype(float)
                found = np.zeros(len(x))
                for feature, cut, left, value in sent.value:
                    found += value[leaves(x, feature, cut, left)]
                kept = batch.select([c for c in batch.schema.names if c not in inputs])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found)], [*kept.schema.names, name])

        given = df.drop(name)
        schema = given.schema.add(name, "double")
        return given.select("*", *[F.col(c).cast("double").alias(x) for c, x in zip(self.features, inputs)]).mapInArrow(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([tuple(tree[name] for name in ARROW_TREES.names) for tree in self.trees], TREES).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> TreeModel:
        return cls([row.asDict() for row in spark.read.parquet(path).collect()], features)
