"""Token files: documents encoded to token ids, packed and written in id order.

A dataset is a folder of Parquet files. Each row is one block: a run of whole documents in
ascending ``doc_id`` order with all their ids packed by Simple-8b coding, which unpacks in a
few vector operations. ``part`` and ``part_offset`` (ids before the block in its part) place
the block in the token stream, and the documents' sizes place each document in its block.

Null and empty texts have the end id only. Repeated ids stay, in no particular order among
themselves; documents without an id come first. An empty table gives an empty dataset.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridspark.llm import simple8b
from gridspark.llm.tables import read
from gridspark.session import fresh_dir

END = 2
BLOCK_IDS = 1 << 16  # a block is closed once it holds so many ids
BLOCKS = "part int, part_offset long, doc_ids array<long>, doc_sizes array<long>, words binary"
_LONGS = pa.list_(pa.int64())


class _Words(dict):
    """Ids of words as bytes; a word not seen before is encoded when it is looked up."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class WordEncoder:
    """Encodes texts word by word with a ``tokenizers`` file, remembering words already seen.

    For tokenizers that drop white space and ignore case, where a text's ids are those of its
    words in turn. Other tokenizers, and texts that spell out a special token, encode each text
    as a whole.
    """

    LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x250)]))
    SIGNS = r"[!-/:-@\[-`{-~]*"

    def __init__(self, path: str, most_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words
        self.known = _Words(self._new)
        self.letters = self._model_letters()
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)({self.SIGNS})") if self.letters else None
        sample = "Some words, \n and others. One,two ...end. \u00c9t\u00e9!? na\u00efve'' it's"
        self.whole = self._by_word(sample.encode().lower()).tolist() != self._ids(sample)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_letters(self) -> dict[int, str]:
        """What the tokenizer's model reads for each Latin letter; empty if that depends on the letters around it."""
        normalizer, splitter, found = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, {}
        for letter in self.LETTERS:
            normal = normalizer.normalize_str(letter) if normalizer else letter
            pieces = [x for x, _ in splitter.pre_tokenize_str(normal)] if splitter else [normal]
            if len(pieces) == 1:
                found[ord(letter)] = pieces[0]
        same = all([t.id for t in self.tokenizer.model.tokenize(word.translate(found))] == self._ids(word)
                   for word in ("some", "\u00c9t\u00e9s"))
        return found if same else {}

    def _new(self, word: bytes) -> bytes:
        """Ids of an unseen word; letters, with or without signs after them, need no normalising or splitting."""
        text = word.decode()
        if self.plain and (parts := self.plain.fullmatch(text)):
            if parts[2]:
                return self.known[parts[1].encode()] + self.known[parts[2].encode()]
            ids = [t.id for t in self.tokenizer.model.tokenize(text.translate(self.letters))]
        else:
            ids = self._ids(text)
        return array("I", ids).tobytes()

    def _by_word(self, folded: bytes) -> np.ndarray:
        if len(self.known) > self.most_words:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, folded.split())), dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text."""
        folded = text.encode().lower()  # A-Z only
        if self.whole or any(token in folded for token in self.special):
            return np.array(self._ids(text), dtype=np.uint32)
        return self._by_word(folded)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Encode ``(doc_id, text)`` with a tokenizer file and write the dataset to ``path``.

    The tokenizer is broadcast, so executors need no copy of its file and a Python worker
    keeps the words it has seen from one task to the next.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, doc_ids, run, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([doc_ids], _LONGS),
                 pa.array([[len(ids) for ids in run]], _LONGS),
                 pa.array([simple8b.encode(np.concatenate(run)).tobytes()], pa.binary())],
                ["part", "part_offset", "doc_ids", "doc_sizes", "words"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.value.encode(text.as_py() or ""), np.uint32(end))
                doc_ids.append(doc_id)
                run.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    before, doc_ids, run, size = before + size, [], [], 0
        if run:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned
    32-bit numbers. Only the parts' sizes, one row per written partition, are broadcast.
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum(size).alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    placed = stored.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("part_offset")).alias("start"), "doc_ids", "doc_sizes", "words")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, words in zip(batch["start"].to_pylist(), batch["doc_ids"], batch["doc_sizes"], batch["words"]):
                ids = simple8b.decode(np.frombuffer(words.as_buffer(), dtype=np.uint64)).astype("<u4")
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                binary = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start + ends - sizes), pa.array(sizes), binary],
                    ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_streams(spark: SparkSession, data_dir: str, docs: DataFrame | None = None,
                  tokenizer: str | None = None) -> DataFrame:
    """Write all documents (or ``docs``) as token files and return what the files hold.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = fresh_dir(spark, "token-files")
    write_token_files(read(spark, data_dir, "documents") if docs is None else docs,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
