"""Dialogue repair against a search over all edits, on dialogues made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from cellpulse.llm import dialogue_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, piece int"


def cheapest(turns):
    """Cost, letters and lines of the best edits, found by trying all of them."""
    seen, faults = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, last, inserts):
        options = [(0, "", ())] if at == len(turns) and last in ("", "assistant") else []
        other = "assistant" if last == "user" else "user"

        def add(cost, letter, line, rest):
            if rest:
                options.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserts < 3:
            add(3, "I", (f"{other}:",), best(at, other, inserts + 1))
        if at < len(turns):
            role, text = turns[at]
            add(4, "D", (), best(at + 1, last, 0))
            if faults[at] in ("", "truncated"):
                extra = 3 if faults[at] else 0
                add(3 + extra, "R", (f"{other}:{text}",), best(at + 1, other, 0))
                if role == other or (role == "system" and not last):
                    add(extra, "K", (f"{role}:{text}",), best(at + 1, role, 0))
        return min(options, key=lambda o: o[:2]) if options else None

    cost, letters, lines = best(0, "", 0)
    legal = {("system", "user"), ("user", "assistant"), ("assistant", "user")}
    illegal = sum((a[0], b[0]) not in legal for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def audited(spark, dialogues, **more):
    rows = [(conv, i, role, text, "x", 1) for conv, turns in dialogues.items() for i, (role, text) in enumerate(turns)]
    found = dialogue_repair.audit(spark.createDataFrame(rows, SCHEMA).repartition(5), **more).collect()
    return {r.conv_id: tuple(r)[2:] for r in found}


def test_random_dialogues_get_the_cheapest_edits_also_across_pieces(spark, monkeypatch):
    monkeypatch.setattr(dialogue_repair, "PIECE_TURNS", 4)
    draw = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \t", "Why?", "Fine. "] + [f"Line {i}." for i in range(20)]
    dialogues = {c: [(draw.choice(["user", "assistant", "assistant", "user", "system"]), draw.choice(texts))
                     for _ in range(draw.choice([1, 2, 5, 9, 40]))] for c in range(120)}
    assert audited(spark, dialogues) == {c: cheapest(turns) for c, turns in dialogues.items()}


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hello.", "x", 1), (1, 7, "assistant", "Hi.", "x", 1), (1, 9, None, None, "x", 1),
            (2, None, "user", "Hm.", "x", 1), (None, 1, "user", "Lost?", "x", 1), (None, 1, "user", "Lost?", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in dialogue_repair.audit(turns, spark.createDataFrame([(1,), (3,)], "conv_id long")).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit) == (1, 1, "KKD")
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "KI", 3)
    assert (found[None].duplicate, found[None].audit) == (1, "KDI")
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 1, "assistant", "First.", "x", 1), (1, 2, "assistant", "Second.", "x", 1)]
    found = dialogue_repair.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("piece", "line").collect()
    assert [(r.edit, r.role, r.text) for r in found] == [("R", "user", "First."), ("K", "assistant", "Second.")]


def test_no_turns_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dialogue_repair.audit(empty).collect() == []
    assert dialogue_repair.repair(empty).collect() == []
