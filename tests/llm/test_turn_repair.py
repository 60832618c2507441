"""Repair of conversations against a search over all edits. All turns here are made up for the tests."""

import random
import re
from hashlib import sha256

from gridspark.llm import turn_repair

TURNS = "place int, text string, turn long, role string, conv_id long"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str, str]], most: int = 3) -> tuple[int, str, str]:
    """Cost, audit and lines of the best repair with at most ``most`` insertions in a row, by trying all."""
    found = []

    def search(at: int, cost: int, audit: str, lines: list[str], inserted: int) -> None:
        initials = "".join(line[0] for line in lines)
        if not any(SOUND.fullmatch(initials + rest) for rest in ("", "a", "ua", "u" + "a")):
            return
        if at == len(turns) and SOUND.fullmatch(initials):
            found.append((cost, audit, "\n".join(lines)))
        if inserted < most:
            for role in ("user", "assistant"):
                search(at, cost + 2, audit + "I", [*lines, role + ":"], inserted + 1)
        if at < len(turns):
            role, text, fault = turns[at]
            search(at + 1, cost + 3, audit + "D", lines, 0)
            if fault not in ("b", "d"):
                extra = fault == "t"
                search(at + 1, cost + extra, audit + "K", [*lines, f"{role}:{text}"], 0)
                for new in ("user", "assistant"):
                    search(at + 1, cost + 2 + extra, audit + "R", [*lines, f"{new}:{text}"], 0)

    search(0, 0, "", [], 0)
    return min(found)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\r\v\f")[-1:]
        found.append("b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def test_repairs_match_a_search_over_all_edits(spark, monkeypatch):
    # Tiny blocks, so that most conversations are joined from several.
    monkeypatch.setattr(turn_repair, "BLOCK_SHIFT", 1)
    monkeypatch.setattr(turn_repair, "FAN", 2)
    rng = random.Random(7)
    conversations = {None: [("user", "Hi."), ("assistant", "Yes.")]}
    for conv in range(60):
        conversations[conv] = [(rng.choice(("system", "user", "user", "assistant", "assistant", "tool", " ")),
                                rng.choice(("Hello.", "Well", "Fine! ", "", "\t", "Why?", "Go on."))) for _ in range(rng.randint(1, 5))]
    rows = [(None, text, turn, role, conv) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    result = turn_repair.repair(spark.createDataFrame(rows, TURNS)).collect()
    assert len(result) == len(conversations)
    for row in result:
        turns = conversations[row.conv_id]
        found = faults(turns)
        cost, audit, lines = cheapest([(*turn, fault) for turn, fault in zip(turns, found)])
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, sha256(lines.encode()).hexdigest())
        assert (row.blank, row.duplicate, row.truncated) == tuple(found.count(fault) for fault in "bdt")
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert row.gaps == 0


def test_odd_turns(spark):
    long = "word " * 100_000 + "end."
    rows = [(1, "One.", None, "user", 1), (1, None, 4, None, 1), (1, long, 7, "assistant", 1), (1, "Same.", None, "user", 2)]
    rows += [(1, "Same.", 3, "user", 3)] * 600
    turns = spark.createDataFrame(rows, TURNS)
    more = spark.createDataFrame([(9,), (1,)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair(turns, turns.select("conv_id").union(more)).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 0, 0, 2, 3, "KDK")
    assert found[1].repaired_sha256 == sha256(f"user:One.\nassistant:{long}".encode()).hexdigest()
    assert (found[2].gaps, found[2].audit) == (0, "KI")
    assert (found[3].duplicate, found[3].cost, found[3].audit) == (599, 599 * 3 + 2, "K" + "D" * 599 + "I")
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())


def test_empty_table(spark):
    assert turn_repair.repair(spark.createDataFrame([], TURNS)).collect() == []
