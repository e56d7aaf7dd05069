"""Cheapest repair of damaged dialogues, so that user and assistant take turns again.

A repaired dialogue is an optional system turn and then pairs of a user's and an
assistant's turn. Turns are kept, given the other role or deleted, and empty turns are
inserted. Which edits are made is a shortest path over the turns, and a path's weight is
one integer: its high digits are the cost, its low digits the letters of the edits, the
first edit highest, with zeros after the last. The least integer is therefore the
cheapest path and, of equally cheap ones, the one whose letters come first.

Dialogues are cut in pieces of neighbouring turns. Each piece is solved by itself for
every role that may come before and after it, and the solutions are joined per dialogue.
Equally cheap edits of the same turns never continue one another (further edits cost
more), so the best of a piece stays the best within the whole.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain, groupby, zip_longest
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.staging import stage

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
#: Added for each kept or rerolled turn that breaks off.
BROKEN_OFF = 3
#: Turns of a piece, a power of two.
PIECE_TURNS = 256
VISIBLE = r"[^\x20\x09-\x0D]"
#: By the last role written (- for none yet): whose turn is next.
NEXT = {"-": "u", "s": "u", "u": "a", "a": "u"}
ENDS = "-a"
ROLES = {"u": "user", "a": "assistant"}
#: Edits as digits, in the order of their letters; 0 stands after the last edit.
DIGITS = "-DIKR"


def _least(turns: str, end: str) -> dict[str, tuple[int, str]]:
    """Cost and letters of the cheapest edits, by the last role before the turns, if ``end`` is the last one after.

    A turn is the initial of its role, in upper case if it breaks off, or ``-`` if it must go.
    """
    width = 4 * (len(turns) + 1)  # more than three inserts in a row lead back to where they began
    high = 3 * width
    low = (1 << high) - 1
    never = 1 << (high + 62)

    def edit(letter: str, cost: int, rest: int) -> int:
        return (rest - (rest & low)) + (cost << high) + (DIGITS.index(letter) << (high - 3)) + ((rest & low) >> 3)

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        for _ in range(3):
            best = {role: min(weight, edit("I", INSERT, best[NEXT[role]])) for role, weight in best.items()}
        return best

    best = with_inserts({role: 0 if role == end else never for role in NEXT})
    for turn in reversed(turns):
        own, extra, now = turn.lower(), BROKEN_OFF if turn.isupper() else 0, {}
        for role, rest in best.items():
            now[role] = edit("D", DELETE, rest)
            if turn != "-":
                now[role] = min(now[role], edit("R", REROLE + extra, best[NEXT[role]]))
                if own == NEXT[role] or (own == "s" and role == "-"):
                    now[role] = min(now[role], edit("K", KEEP + extra, best[own]))
        best = with_inserts(now)
    return {role: (weight >> high, "".join(DIGITS[(weight >> at) & 7] for at in range(high - 3, -1, -3)).rstrip("-"))
            for role, weight in best.items() if weight < never}


@lru_cache(100_000)
def _ways(turns: str) -> list[dict]:
    """All cheapest ways through a piece: the last role before and after it, cost and letters."""
    return [{"before": before, "after": after, "cost": cost, "letters": letters}
            for after in NEXT for before, (cost, letters) in _least(turns, after).items()]


WAYS = "array<struct<before:string,after:string,cost:long,letters:string>>"
_WAYS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("letters", pa.string())]))


def _solve(batches):
    for batch in batches:
        ways = pa.array([_ways(turns) for turns in batch.column("turns").to_pylist()], _WAYS)
        yield pa.RecordBatch.from_arrays([*batch.columns, ways], [*batch.schema.names, "ways"])


def _letters(path):
    """The letters of a path (cost, way, rest of the path), piece by piece."""
    while path[1]:
        yield path[1]["letters"]
        path = path[2]


def _better(path, other) -> bool:
    if other is None or path[0] != other[0]:
        return other is None or path[0] < other[0]
    pairs = zip_longest(chain.from_iterable(_letters(path)), chain.from_iterable(_letters(other)), fillvalue="")
    return next((a < b for a, b in pairs if a != b), False)


def _path(pieces: list[dict]) -> list[dict]:
    """The way through each piece of one dialogue."""
    best = {role: (0, None, None) for role in ENDS}
    for piece in reversed(pieces):
        now = {}
        for way in piece["ways"]:
            if way["after"] in best:
                rest = best[way["after"]]
                path = (way["cost"] + rest[0], way, rest)
                if _better(path, now.get(way["before"])):
                    now[way["before"]] = path
        best = now
    path, chosen = best["-"], []
    while path[1]:
        chosen.append(path[1])
        path = path[2]
    return chosen


def _lines(way: dict, initials: str) -> list[dict]:
    """What each edit of a piece does: to which of its turns (null: a new one), and the role that it gives."""
    last, turn, lines = way["before"], 0, []
    for letter in way["letters"]:
        role = None
        if letter in "IR":
            last = NEXT[last]
            role = ROLES[last]
        elif letter == "K":
            last = initials[turn]
        lines.append({"edit": letter, "turn": None if letter == "I" else turn, "role": role})
        turn += letter != "I"
    return lines


LINES = "array<struct<edit:string,turn:long,role:string>>"
_LINES = pa.list_(pa.struct([("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string())]))


def _rows(batches):
    for batch in batches:
        yield from batch.to_pylist()


def _choose(batches):
    """For sorted pieces: their cost, letters and lines, and how many turns cannot follow the one before."""
    first = next(batches, None)
    if first is None:
        return
    fields = pa.schema([first.schema.field("conv_id"), ("piece", pa.int64()), ("cost", pa.int64()), ("illegal", pa.int64()),
                        ("letters", pa.string()), ("lines", _LINES)])
    out = []
    for conv_id, pieces in groupby(_rows(chain([first], batches)), itemgetter("conv_id")):
        pieces, before = list(pieces), ""
        for piece, way in zip(pieces, _path(pieces)):
            initials = before + piece["initials"]
            illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
            out.append({"conv_id": conv_id, "piece": piece["piece"], "cost": way["cost"], "illegal": illegal,
                        "letters": way["letters"], "lines": _lines(way, piece["initials"])})
            before = initials[-1]
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, fields)
                out = []
    yield pa.RecordBatch.from_pylist(out, fields)


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns in order, dealt to tasks by ranges, so that one long dialogue takes several; ``at`` grows in that order."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The last two tell apart texts with one beginning, and spread equal rows.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text"), "row"]
    return stage(turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order)
                 .sortWithinPartitions(*order).drop("row").withColumn("at", F.monotonically_increasing_id()), "dialogue-turns")


def _faults(ordered: DataFrame) -> DataFrame:
    """conv_id, at, initial and fault (blank, duplicate, truncated or null) of each turn."""
    content = ordered.select("conv_id", "at", "role", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"),
                             F.rlike("text", F.lit(VISIBLE)).alias("visible"),
                             F.rlike("text", F.lit(rf"[.!?][\x20\x09-\x0D]*\z")).alias("ended"))
    first = content.groupBy("conv_id", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(~F.col("visible"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ended"), "truncated"))
    initial = F.substring("role", 1, 1)
    return (content.join(first, "at", "left")
            .select("conv_id", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault")))


def _joined(column: str):
    """The texts of a piece's turns in order, as one."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", column))), lambda x: x[column]), "")


def _plan(faults: DataFrame) -> DataFrame:
    """For each piece of a dialogue: the cheapest edits."""
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial"))
            .otherwise(F.col("initial")))
    pieces = (faults.withColumn("code", code).groupBy("conv_id", F.floor(F.col("at") / PIECE_TURNS).alias("piece"))
              .agg(_joined("code").alias("turns"), _joined("initial").alias("initials")))
    kind = pieces.schema["conv_id"].dataType.simpleString()
    solved = pieces.mapInArrow(_solve, f"conv_id {kind}, piece long, turns string, initials string, ways {WAYS}")
    return (solved.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(_choose, f"conv_id {kind}, piece long, cost long, illegal long, letters string, lines {LINES}"))


def _repaired(ordered: DataFrame, faults: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns that the edits leave: conv_id, piece, line (in this order), edit, role and text."""
    # A piece's turns are counted from its first one, which need not be the first of its block of places.
    begin = faults.groupBy("conv_id", F.floor(F.col("at") / PIECE_TURNS).alias("piece")).agg(F.min("at").alias("begin"))
    same = plan["conv_id"].eqNullSafe(begin["conv_id"]) & (plan["piece"] == begin["piece"])
    lines = (plan.join(begin, same).select(plan["conv_id"], plan["piece"], "begin", F.posexplode("lines").alias("line", "what"))
             .filter("what.edit != 'D'")
             .select("conv_id", "piece", "line", "what.edit", F.col("what.role").alias("new_role"),
                     (F.col("begin") + F.col("what.turn")).alias("at")))
    return (lines.join(ordered.select("at", "role", "text"), "at", "left")
            .select("conv_id", "piece", "line", "edit", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def _digest(batches):
    """The SHA-256 of each dialogue's ``role:text`` lines; sorted turns pass through one at a time."""
    names, ids, digests = None, [], []
    current, running = None, None
    for batch in batches:
        names = batch.schema.field("conv_id")
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if running is None or conv_id != current:
                if running is not None:
                    ids.append(current), digests.append(running.hexdigest())
                current, running = conv_id, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
    if running is not None:
        ids.append(current), digests.append(running.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, names.type), pa.array(digests)], ["conv_id", "repaired_sha256"])


def repair(turns: DataFrame) -> DataFrame:
    """The dialogues ``turns`` (conv_id, turn, role, text) repaired: conv_id, piece, line, edit, role and text.

    ``piece`` and ``line`` give the order within a dialogue; ``edit`` is K (kept), R (other
    role) or I (inserted, without text). Faults and odd rows are treated as in ``audit``.
    """
    ordered = _ordered(turns)
    faults = stage(_faults(ordered), "dialogue-faults")
    return _repaired(ordered, faults, stage(_plan(faults), "dialogue-edits"))


def audit(turns: DataFrame, dialogues: DataFrame | None = None) -> DataFrame:
    """One row per dialogue of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Returns conv_id; gaps (missing turn numbers between the least and the greatest); blank,
    duplicate and truncated (turns by their first fault: nothing visible, role and text seen
    earlier, or not ended by ``.``, ``!`` or ``?``); illegal (neighbours whose roles cannot
    follow each other); cost and audit (the edits' letters: Delete, Insert, Keep, Rerole); and
    repaired_sha256 of the repaired ``role:text`` lines.

    Turns are taken by number, those without one first, then by role and text. Null roles and
    texts count as empty; rows without a conv_id are one dialogue. Turns that repeat an earlier
    one are deleted. Other columns are ignored. ``dialogues`` (conv_id) adds dialogues that may
    have no turns: they get zeros, no edits and the digest of an empty text.
    """
    ordered = _ordered(turns)
    faults = stage(_faults(ordered), "dialogue-faults")
    plan = stage(_plan(faults), "dialogue-edits")
    digests = (_repaired(ordered, faults, plan).repartition("conv_id").sortWithinPartitions("conv_id", "piece", "line")
               .select("conv_id", "role", "text")
               .mapInArrow(_digest, f"conv_id {plan.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"))
    numbers = ordered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).cast("long").alias("gaps"))
    kinds = ("blank", "duplicate", "truncated")
    counts = faults.groupBy("conv_id").agg(*[F.count(F.when(F.col("fault") == k, 1)).alias(k) for k in kinds])
    edits = plan.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "letters"))), lambda x: x["letters"]), "").alias("audit"))
    parts = [numbers, counts, edits, digests] + ([dialogues.select("conv_id")] if dialogues is not None else [])
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    longs = ("gaps", *kinds, "illegal", "cost")
    return found.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in longs], F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
