"""Exact removal of long passages that occur more than once, by ranks of synchronised positions.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts anywhere else in
the corpus. Ranking all positions, as a suffix array does, would move many times the corpus,
so ranks are kept for synchronised positions only: of the grams inside each window of
``LENGTH`` bytes the one with the least hash is its anchor. Equal windows have equal anchors
at equal places, and about one position in sixty is one.

Ranks of unique grams are dropped first; anchors whose whole surroundings agree are repeated
throughout. The rest, at the ends of repeated passages, are grouped by the stretch that their
windows share, and stretches that occur once are dropped. Windows are then compared whole: within
a task for small groups, and by counts over all tasks for stretches that very many documents
share. Ranks are 64-bit fingerprints of the strings.

Null texts are empty. Texts shorter than ``LENGTH`` lose nothing. Repeated rows repeat each
other's text. Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.groups import whole_groups
from gridspark.llm.shingles import mix, powers, text_blocks
from gridspark.llm.tables import read, saved

LENGTH = 200
GRAM = 50
GROUP_BYTES = 1 << 24  # fingerprints of a shared stretch that one task compares

_MULTIPLIER = 0xD6E8FEB86659FD93
_UP, _DOWN = np.uint64(_MULTIPLIER), np.uint64(pow(_MULTIPLIER, -1, 1 << 64))
_CODES = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)
_LEVELS = np.array([0, *(1 + i.bit_length() - 1 for i in range(1, LENGTH - GRAM + 1))])
_NEAREST = np.array([0, *(1 << level for level in range(8))])  # least and most bytes before the anchor, by level
_FARTHEST = np.minimum(np.array([0, *((2 << level) - 1 for level in range(8))]), LENGTH - GRAM)


class Hashes:
    """Fingerprints of any substrings of a run of bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * powers(_UP, len(data)), out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * powers(_DOWN, len(self.total))[start])


def anchors(hashes: Hashes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first window, last window)`` over all windows that lie within one row."""
    n = len(hashes.total) - 1
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    place = np.arange(n - GRAM + 1, dtype=np.int32)
    least = hashes.of(place, place + GRAM)
    width, reach = 1, LENGTH - GRAM + 1
    while width < reach:  # the leftmost least gram among twice as many in each step
        step = min(width, reach - width)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    row = np.zeros(n + 1, dtype=np.int32)
    np.add.at(row, offsets[1:-1], 1)
    row = np.cumsum(row[:-1])
    windows = np.flatnonzero(row[:n - LENGTH + 1] == row[LENGTH - 1:])
    if not len(windows):
        return (windows,) * 3
    chosen = place[windows].astype(np.int64)
    first = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (np.diff(windows) != 1)))
    return chosen[first], windows[first], windows[np.append(first[1:], len(windows)) - 1]


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with the fingerprints of their gram and of all their windows together."""
    for batch in batches:
        docs = batch["doc"].to_numpy()
        for row, data, offsets in text_blocks(batch["text"]):
            hashes = Hashes(data)
            at, first, last = anchors(hashes, offsets)
            own = np.searchsorted(offsets, first, side="right") - 1
            around = hashes.of(first, last + LENGTH) + mix((at - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.of(at, at + GRAM).view(np.int64)), pa.array(around.view(np.int64)), pa.array(docs[row + own]),
                 *(pa.array((x - offsets[own]).astype(np.int32)) for x in (at, first, last))],
                ["gram", "around", "doc", "at", "first", "last"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each open anchor and level, the fingerprints of its windows under what they share."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            hashes = Hashes(data)
            for doc, start in enumerate(offsets[:-1].tolist(), row):
                open_ones = batch["open"][doc].values
                at, first, last = (open_ones.field(name).to_numpy().astype(np.int64) for name in ("at", "first", "last"))
                counts = last - first + 1
                which = np.repeat(np.arange(len(at)), counts)
                window = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + first[which]
                level = _LEVELS[at[which] - window]
                runs = np.flatnonzero(np.append(True, (which[1:] != which[:-1]) | (level[1:] != level[:-1])))
                near, far = _NEAREST[level[runs]], _FARTHEST[level[runs]]
                center = at[which[runs]] + start
                shared = hashes.of(center - near, center - far + LENGTH) + mix(level[runs].astype(np.uint64))
                whole = hashes.of(window + start, window + start + LENGTH)
                offsets_out = pa.py_buffer((np.append(runs, len(which)) * 8).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shared.view(np.int64)), pa.array(np.full(len(runs), batch["doc"][doc].as_py())),
                     pa.array(window[runs].astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(runs), [None, offsets_out, pa.py_buffer(whole)])],
                    ["shared", "doc", "first", "windows"])


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows whose fingerprint occurs more than once."""
    for table, _ in whole_groups(batches, "shared"):
        parts = table["windows"].to_pylist()
        counts = np.array([len(x) // 8 for x in parts])
        whole = np.frombuffer(b"".join(parts), dtype=np.uint64)
        _, kind, times = np.unique(whole, return_inverse=True, return_counts=True)
        which = np.repeat(np.arange(len(parts)), counts)
        window = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + table["first"].to_numpy()[which]
        again = np.flatnonzero(times[kind] > 1)
        if len(again):
            which, window = which[again], window[again]
            runs = np.flatnonzero(np.append(True, (which[1:] != which[:-1]) | (np.diff(window) != 1)))
            yield pa.RecordBatch.from_arrays(
                [table["doc"].take(pa.array(which[runs])), pa.array(window[runs].astype(np.int32)),
                 pa.array(window[np.append(runs[1:], len(window)) - 1].astype(np.int32))], ["doc", "first", "last"])


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window with its fingerprint."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1 << 12):
            part = batch.slice(at, 1 << 12)
            windows = part["windows"].to_pylist()
            counts = np.array([len(x) // 8 for x in windows])
            which = np.repeat(np.arange(len(windows)), counts)
            place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + part["first"].to_numpy()[which]
            yield pa.RecordBatch.from_arrays(
                [part["doc"].take(pa.array(which)), pa.array(place.astype(np.int32)),
                 pa.array(np.frombuffer(b"".join(windows), dtype=np.int64))], ["doc", "first", "whole"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes under their repeated windows."""
    for batch in batches:
        rows = []
        for text, runs in zip(batch["text"].cast(pa.large_binary()), batch["runs"]):
            data = text.as_py() or b""
            kept, at, spans = [], 0, 0
            for first, last in sorted(zip(*(runs.values.field(x).to_pylist() for x in ("first", "last")))) if runs.is_valid else ():
                if first > at or not spans:
                    kept.append(data[at:first])
                    spans += 1
                at = max(at, last + LENGTH)
            kept.append(data[at:])
            rows.append((len(data), spans, b"".join(kept)))
        if rows:
            n_bytes, spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_spans", "kept"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept`` for ``(doc_id, text)``.

    ``kept`` holds the remaining bytes and ``n_spans`` counts the runs removed.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    found = keyed.select("doc", "text").mapInArrow(_anchored, "gram long, around long, doc long, at int, first int, last int")
    grams = saved(found.groupBy("gram").count().filter("count > 1").select("gram"), "repeated-grams")
    left = saved(found.join(grams, "gram"), "repeated-anchors")

    anchor = F.struct("doc", "at", "first", "last")
    kinds = saved(left.groupBy("gram", "around").agg(F.count("*").alias("times"), F.min(anchor).alias("one")), "surroundings")
    several = saved(kinds.groupBy("gram").count().filter("count > 1").select("gram"), "open-grams")
    throughout = left.join(kinds.filter("times > 1").select("gram", "around"), ["gram", "around"]).select("doc", "first", "last")

    def listed(rows: DataFrame, name: str, *fields: Column | str) -> DataFrame:
        return rows.groupBy("doc").agg(F.collect_list(F.struct(*fields)).alias(name))

    ends = listed(kinds.join(several, "gram").select("one.*"), "open", "at", "first", "last")
    extended = saved(keyed.select("doc", "text").join(ends, "doc").select("doc", "text", "open")
                     .mapInArrow(_extended, "shared long, doc long, first int, windows binary"), "extended")
    sizes = saved(extended.groupBy("shared").agg(F.count("*").alias("times"), F.sum(F.length("windows")).alias("bytes"))
                  .filter("times > 1").select("shared", "bytes"), "shared-stretches")
    small = extended.join(sizes.filter(F.col("bytes") <= GROUP_BYTES).select("shared"), "shared")
    partly = (small.repartition("shared").sortWithinPartitions("shared")
              .mapInArrow(_matched, "doc long, first int, last int"))
    large = sizes.filter(F.col("bytes") > GROUP_BYTES).select("shared")
    if not large.isEmpty():
        windows = saved(extended.join(F.broadcast(large), "shared").select("doc", "first", "windows")
                        .mapInArrow(_single, "doc long, first int, whole long"), "windows")
        again = saved(windows.groupBy("whole").count().filter("count > 1").select("whole"), "repeated-windows")
        partly = partly.unionByName(windows.join(again, "whole").select("doc", "first", F.col("first").alias("last")))
    runs = saved(listed(throughout.unionByName(partly), "runs", "first", "last"), "repeated-runs")
    return (keyed.join(runs, "doc", "left").select("doc_id", "text", "runs")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_spans long, kept binary"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    return remove_repeated(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
