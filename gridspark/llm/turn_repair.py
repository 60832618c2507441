"""Repair of conversation structure by weighted parsing.

A sound conversation has an optional system turn followed by pairs of a user and an assistant
turn. Turns can be kept, given another role, deleted, and missing ones inserted, each at a
price; blank and repeated turns must go, truncated ones cost a little if they stay. The cheapest
repair is found by CYK parsing with a weighted grammar in Chomsky normal form. Its symbols are
pairs of states (what the last turn was, before and after a span), and its rules
``(p, r) -> (p, q) (q, r)`` join neighbouring spans. A single turn derives a pair through one
edit, closed under insertions on both sides. Each cell keeps the least (cost, audit), the audit
being the edits' initials, so ties go to the audit that is first in code order.

Any way to bracket a span gives the same cells, since joining is associative. So spans double in
length from level to level, one split serves each span, and a long conversation is parsed in
blocks of 256 turns whose cells are then joined, 16 at a time. A conversation of any length thus
spreads over many tasks; only its digest is read in order, by one task that holds one row.

Turns are ordered by turn number (null first), then role and text. Null roles and texts count as
one space; a null conversation id is a conversation. Repeated rows are faults like any others,
conversations without turns have an empty repair, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.tables import read, saved

SPACES = " \t\n\x0b\x0c\r"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: States: nothing yet, after a system, a user and an assistant turn; the turns that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SOUND_ENDS = (START, ASSISTANT)
#: Pairs of initials that may stand next to each other.
LEGAL = ("su", "ua", "au")

BLOCK_SHIFT = 8
FAN = 16

Cells = dict[tuple[int, int], tuple[int, str]]
CELL = "start: int, stop: int, cost: long, audit: string"
ARROW_CELLS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
READ = ("conv_id", "kind", "cost", "audit", "turn", "role", "text", "fault")
RESULT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def better(cells: Cells, pair: tuple[int, int], cost: int, audit: str) -> None:
    if pair not in cells or (cost, audit) < cells[pair]:
        cells[pair] = (cost, audit)


def join(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together."""
    both: Cells = {}
    for (p, q), (cost, audit) in left.items():
        for (start, r), (more, rest) in right.items():
            if start == q:
                better(both, (p, r), cost + more, audit + rest)
    return both


def insertions() -> Cells:
    """Cells of an empty span: the cheapest insertions from each state to each other."""
    one: Cells = {(p, p): (0, "") for p in range(4)}
    for (p, role), q in NEXT.items():
        if role != "s":
            better(one, (p, q), INSERT_COST, INSERT)
    return reduce(join, [one] * 3)


@lru_cache
def turn(code: str) -> Cells:
    """Cells of one turn. Its code is ``x`` if it must go, else its role's initial, upper-case if truncated."""
    edits: Cells = {(p, p): (DELETE_COST, DELETE) for p in range(4)}
    if code != "x":
        extra = TRUNCATED_COST * code.isupper()
        for (p, role), q in NEXT.items():
            if role == code.lower():
                better(edits, (p, q), extra, KEEP)
            if role != "s":
                better(edits, (p, q), extra + REROLE_COST, REROLE)
    return join(join(insertions(), edits), insertions())


def combine(spans: list[Cells]) -> Cells:
    """Cells of a whole run of spans, bottom-up by span length."""
    while len(spans) > 1:
        spans = [join(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache(maxsize=100_000)
def parse(codes: str) -> Cells:
    return combine([turn(code) for code in codes])


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the best repair of a whole conversation."""
    return min(cells[START, end] for end in SOUND_ENDS if (START, end) in cells)


def damaged(turns: DataFrame) -> DataFrame:
    """Made-up faults: by a hash of conversation and turn, a twentieth of the turns each is dropped,
    emptied, stripped of sentence ends, repeated, and given to the user."""
    value = {name: F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("conv_id", "turn", "role", "text")}
    fate = F.crc32(F.concat(value["conv_id"], F.lit(":"), value["turn"])) % 20
    text = (F.when(fate == 1, "").when(fate == 2, F.regexp_replace(value["text"], "[.!?]", "")).otherwise(value["text"]))
    times = F.when(fate == 0, 0).when(fate == 3, 2).otherwise(1)
    return (turns.select("conv_id", "turn", F.when(fate == 4, "user").otherwise(value["role"]).alias("role"), text.alias("text"),
                         F.explode(F.array_repeat(F.lit(0), times)).alias("copy")).drop("copy"))


def coded(turns: DataFrame) -> DataFrame:
    """``turns`` written in order, with each one's ``place`` and ``fault``: b(lank), t(runcated) or none."""
    order = ["conv_id", "turn", "role", "text"]
    text = F.coalesce("text", F.lit(" "))
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t").otherwise("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), fault.alias("fault"))
    # Equal rows may be many; a number of their own spreads them.
    rows = (rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
            .sortWithinPartitions(*order, "row").drop("row"))
    return saved(rows.withColumn("place", F.monotonically_increasing_id()), "turns")


def marked(rows: DataFrame) -> DataFrame:
    """``conv_id, place, code, repeated`` of each row of :func:`coded`, without its text."""
    rows = rows.withColumn("same", F.struct(F.xxhash64("role", "text"), F.xxhash64("text", F.lit(1), "role")))
    firsts = rows.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(False).alias("repeated"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*ROLES), initial).otherwise("o")
    repeated = F.coalesce("repeated", F.lit(True))
    code = F.when((F.col("fault") == "b") | repeated, "x").when(F.col("fault") == "t", F.upper(initial)).otherwise(initial)
    return saved(rows.select("conv_id", "place", "role", "fault").join(firsts, "place", "left")
                 .select("conv_id", "place", code.alias("code"), repeated.alias("repeated")), "turn-codes")


def repairs(codes: DataFrame) -> DataFrame:
    """``conv_id, cost, audit`` of the cheapest repair of each conversation of :func:`marked`."""
    conv = codes.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv}, block long, of long, cells array<struct<{CELL}>>, cost long, audit string"

    def filled(batch: pa.RecordBatch, spans: list[Cells]) -> pa.RecordBatch:
        # Cells are only needed while a conversation has other parts.
        cells = [[{"start": p, "stop": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in span.items()] if of > 1 else []
                 for span, of in zip(spans, batch["of"].to_pylist())]
        best = [cheapest(span) for span in spans]
        return pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["block"], batch["of"], pa.array(cells, ARROW_CELLS), pa.array([cost for cost, _ in best], pa.int64()),
             pa.array([audit for _, audit in best], pa.string())], ["conv_id", "block", "of", "cells", "cost", "audit"])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield filled(batch, [parse(found) for found in batch["codes"].to_pylist()])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield filled(batch, [combine([{(c["start"], c["stop"]): (c["cost"], c["audit"]) for c in part} for part in parts])
                                 for parts in batch["parts"].to_pylist()])

    def numbered(spans: DataFrame) -> DataFrame:
        """Blocks numbered from 0 in each conversation: one row for 256 turns or more."""
        whole = Window.partitionBy("conv_id")
        return spans.withColumn("of", F.count(F.lit(1)).over(whole)).withColumn(
            "block", F.row_number().over(whole.orderBy("block")).cast("long") - 1)

    turns = F.sort_array(F.collect_list(F.struct("place", "code")))
    blocks = codes.groupBy("conv_id", F.shiftright("place", BLOCK_SHIFT).alias("block")).agg(turns.alias("turns"))
    spans = saved(numbered(blocks.select("conv_id", "block", F.array_join(F.col("turns")["code"], "").alias("codes")))
                  .mapInArrow(parsed, schema), "spans")
    done = spans.filter("of = 1")
    while not (spans := spans.filter("of > 1")).isEmpty():
        parts = F.sort_array(F.collect_list(F.struct("block", "cells")))
        spans = saved(spans.groupBy("conv_id", F.floor(F.col("block") / FAN).alias("block"), F.ceil(F.col("of") / FAN).alias("of"))
                      .agg(parts.alias("parts")).withColumn("parts", F.col("parts")["cells"]).mapInArrow(joined, schema), "spans")
        done = done.unionByName(spans.filter("of = 1"))
    return done.select("conv_id", "cost", "audit")


class Repair:
    """One conversation read turn by turn: its faults, and the digest of its repaired turns."""

    def __init__(self, conv_id: object, cost: int | None, audit: str | None) -> None:
        self.conv_id, self.cost, self.audit = conv_id, cost or 0, audit or ""
        self.at, self.state, self.before = 0, START, None
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = None
        self.digest = sha256()

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.state != START else ''}{role}:{text}".encode())
        self.state = NEXT[self.state, role[0]]

    def _new_role(self) -> str:
        return ROLES["a" if self.state == USER else "u"]

    def insert(self) -> None:
        """Write the turns that the audit inserts here."""
        while self.audit[self.at:self.at + 1] == INSERT:
            self._write(self._new_role(), "")
            self.at += 1

    def add(self, turn: int | None, role: str, text: str, fault: str, repeated: bool) -> None:
        self.blank += fault == "b"
        self.duplicate += repeated and fault != "b"
        self.truncated += fault == "t" and not repeated
        self.illegal += self.before is not None and self.before + role[:1] not in LEGAL
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            self._write(role if edit == KEEP else self._new_role(), text)

    def row(self) -> tuple:
        self.insert()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, self.audit,
                self.digest.hexdigest())


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of each conversation.

    ``turns`` is ``(conv_id, turn, role, text)``; ``conversations`` may name more ids, for those
    that have no turn left. Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit, repaired_sha256``.
    """
    rows = coded(turns)
    codes = marked(rows)
    named = (rows if conversations is None else conversations).select("conv_id").distinct()
    found = repairs(codes).withColumnRenamed("conv_id", "of")
    heads = named.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", F.lit(-1).cast("long").alias("place"), F.lit(0).alias("kind"), "cost", "audit")
    stream = (heads.unionByName(codes.filter("repeated").select("conv_id", "place", F.lit(1).alias("kind")), allowMissingColumns=True)
              .unionByName(rows.withColumn("kind", F.lit(2)), allowMissingColumns=True))

    def read_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, repeated = None, False
        for batch in batches:
            done = []
            for conv_id, kind, cost, audit, turn, role, text, fault in zip(*(batch[name].to_pylist() for name in READ)):
                if kind == 0:
                    if now:
                        done.append(now.row())
                    now = Repair(conv_id, cost, audit)
                elif kind == 1:
                    repeated = True
                else:
                    now.add(turn, role, text, fault, repeated)
                    repeated = False
            yield table(done)
        yield table([now.row()] if now else [])

    conv = rows.schema["conv_id"].dataType.simpleString()
    id_type = pa.string() if conv == "string" else pa.int64()

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 9
        types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], RESULT)

    return (stream.repartition("conv_id").sortWithinPartitions("conv_id", "place", "kind").select(*READ)
            .mapInArrow(read_turns, f"conv_id {'string' if conv == 'string' else 'long'}, gaps long, blank long, duplicate long, "
                                    "truncated long, illegal long, cost long, audit string, repaired_sha256 string"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults and cheapest repair of every conversation, after made-up damage."""
    turns = read(spark, data_dir, "conversations")
    return repair(damaged(turns), turns)
