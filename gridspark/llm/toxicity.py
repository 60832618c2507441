"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents off, look-alike letters and digits used as
letters put back. An Aho-Corasick automaton then finds all lexicon entries in one pass. An
entry is a whole word or the beginning of one; a phrase in which an entry is harmless is an
exception with the opposite weight. The sum, normalised by length, passes through a logistic
curve.

The lexicon, its weights and the exceptions are learned from labelled documents; an entry must
mark toxic documents beyond chance, and near copies count once.

Every text is matched whole. Null and empty texts hold no entry and get the score of a clean
text. Without toxic labels the lexicon is empty and every score is 0.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.labelled import training_sample
from gridspark.llm.tables import bucket, read, saved

TOXIC = 0.3  # a score from here on counts as toxic

#: Letters of other scripts, digits and signs that stand for a Latin letter.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s",
    "7": "t", "@": "a", "$": "s", "!": "i"}
PREFIXES = (4, 5, 6)


def _folding() -> dict[int, str]:
    """Latin letters with accents by their plain letter, and the look-alikes."""
    plain = {c: unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x250) if chr(c).isalpha()}
    return plain | {ord(a): b for a, b in LOOKALIKES.items()}


_FOLD = _folding()
_BREAKS = re.compile(r"[\W\d_]+")
_ENDING_SIGNS = re.compile(r"[!$@]+(?!\w)")


def fold(text: str | None) -> str:
    """The folded words of a text, each with a space on both sides."""
    text = _ENDING_SIGNS.sub(" ", (text or "").lower())
    return f" {_BREAKS.sub(' ', text.translate(_FOLD)).strip()} "


def entries(folded: str) -> set[str]:
    """Candidate entries of a folded text: ``" word "`` and ``" beginning"``."""
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) > n}


@dataclass
class Lexicon:
    """Entries and exception phrases with their weights, and the logistic curve's two numbers."""

    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        found.make_automaton()
        return found

    def chance(self, raw: float) -> float:
        if not self.weights:
            return 0.0
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * raw + self.offset))))


def raw_score(automaton: ahocorasick.Automaton | None, folded: str) -> float:
    """Summed weights over the logarithm of the length in words."""
    if automaton is None:
        return 0.0
    return sum(weight for _, weight in automaton.iter(folded)) / math.log(10 + folded.count(" "))


def _choose(counted: list, n_toxic: float, n_clean: float) -> dict[str, float]:
    """Log-odds weights of the entries that mark toxic documents beyond chance.

    ``counted`` rows hold ``entry``, ``clean`` and ``toxic``. A beginning that owes its
    count to one word gives way to that word, and words under a chosen beginning are covered.
    """
    base = n_toxic / (n_toxic + n_clean)
    seen, weights = {}, {}
    for row in counted:
        odds = math.log((row["toxic"] + 0.5) / (n_toxic + 1)) - math.log((row["clean"] + 0.5) / (n_clean + 1))
        if odds > 1.5 and row["toxic"] * -math.log(base) - row["clean"] > 9:
            seen[row["entry"]], weights[row["entry"]] = row["toxic"], odds
    largest: dict[str, float] = {}
    for entry in weights:
        for n in range(min(PREFIXES) + 1, min(max(PREFIXES) + 1, len(entry.rstrip()) - 1) + 1):
            largest[entry[:n]] = max(largest.get(entry[:n], 0), seen[entry])
    for entry in [e for e in weights if largest.get(e, 0) >= 0.8 * seen[e]]:
        del weights[entry]
    return {e: w for e, w in weights.items() if not any(e[:n] in weights for n in range(5, len(e)))}


def _phrases(automaton: ahocorasick.Automaton, folded: str) -> set[str]:
    """The two-word phrases that hold an entry."""
    found = set()
    for end, _ in automaton.iter(folded):
        start = folded.rfind(" ", 0, end)
        stop = folded.find(" ", start + 1)
        before, after = folded.rfind(" ", 0, max(0, start)), folded.find(" ", stop + 1)
        if start > 0:
            found.add(folded[before:stop + 1])
        if after > 0:
            found.add(folded[start:after + 1])
    return found


def _logistic(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps with a small penalty."""
    x, beta = np.column_stack([raw, np.ones(len(raw))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), x.T @ (label - p) - 1e-2 * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit_lexicon(sample: DataFrame, fewest: int = 3) -> Lexicon:
    """Learn a lexicon from a bounded sample ``(doc_id, text, label)``.

    Toxic documents that share their least hashed entry are near copies and count once.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(entries(fold(t.as_py()))) for t in batch["text"]]
            least = [min((zlib.crc32(e.encode()) for e in doc), default=0) for doc in found]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(least, pa.int64()), pa.array(found, pa.list_(pa.string()))],
                ["label", "least", "entries"])

    docs = saved(sample.mapInArrow(listed, "label double, least long, entries array<string>"), "lexicon-entries")
    totals = docs.agg(F.countDistinct(F.when(F.col("label") == 1, F.col("least"))).alias("toxic"),
                      F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals["toxic"]:
        return Lexicon()
    counted = (docs.select("label", "least", F.explode("entries").alias("entry")).groupBy("entry")
               .agg(F.size(F.collect_set(F.when(F.col("label") == 1, F.col("least")))).alias("toxic"),
                    F.sum(1 - F.col("label")).alias("clean"))
               .filter((F.col("toxic") >= fewest) & (F.col("toxic") > F.col("clean"))).collect())
    lexicon = Lexicon(_choose(counted, totals["toxic"], totals["clean"] + 1))
    if not lexicon.weights:
        return lexicon

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [sorted(_phrases(automaton, fold(t.as_py()))) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.string()))], ["label", "phrases"])

    harmless = (sample.mapInArrow(contexts, "label double, phrases array<string>")
                .select("label", F.explode("phrases").alias("phrase")).groupBy("phrase")
                .agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
                .filter((F.col("toxic") == 0) & (F.col("all") >= fewest)).collect())
    lexicon.weights |= {r["phrase"]: -sum(w for e, w in lexicon.weights.items() if e in r["phrase"]) for r in harmless}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            raw = [raw_score(automaton, fold(t.as_py())) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(raw, pa.float64()), batch["label"]], ["raw", "label"])

    pairs = np.array(sample.mapInArrow(scored, "raw double, label double").collect())
    lexicon.slope, lexicon.offset = _logistic(pairs[:, 0], pairs[:, 1])
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [lexicon.chance(raw_score(automaton, fold(t.as_py()))) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def trained_on(doc_id: Column) -> Column:
    """Labels of these documents train the lexicon; the other quarter stays unseen."""
    return bucket(doc_id, 4) != 2


def toxicity_scores(spark: SparkSession, data_dir: str, most_labelled: int = 10_000) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    docs = read(spark, data_dir, "documents")
    sample = training_sample(docs, read(spark, data_dir, "labels"), "toxic", trained_on(F.col("doc_id")), most_labelled)
    return score_toxicity(docs, fit_lexicon(sample)).select(
        "doc_id", F.coalesce(~trained_on(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
