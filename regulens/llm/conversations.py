"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. Each turn is kept (K), given the other role (R) or deleted
(D), and empty turns may be inserted (I). The cheapest edits win, of equal ones
those whose letters come first in the alphabet.

Turns shrink to one letter each, and the letters of up to ``PIECE`` neighbouring
turns form a piece. The search works out a piece for every state in which a
conversation may enter and leave it; pieces are then chained. So one conversation
may hold any share of all turns: only its letters meet in one task.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import written
from .manifest import row_digest

PIECE = 4096
SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States: nothing yet, after a system turn, after a user's, after an assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
WANTED = {0: "u", 1: "u", 2: "a", 3: "u"}
SOUND_ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
INITIALS, FAULTS = "sua?", ("none", "blank", "duplicate", "truncated")
NEVER = 1 << 40
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def turn_letter(initial: str, fault: str) -> str:
    """The letter that stands for a turn with this role initial and this fault."""
    return chr(97 + 4 * INITIALS.index(initial) + FAULTS.index(fault))


_TURNS = {turn_letter(i, f): (i, f) for i in INITIALS for f in FAULTS}


def _edits(letter: str, state: int):
    """Edits of a turn in ``state``, in the order of their letters: (letter, cost, next state)."""
    initial, fault = _TURNS[letter]
    yield "D", DELETE, state
    if fault in ("none", "truncated"):
        extra = CUT_OFF if fault == "truncated" else 0
        if (state, initial) in NEXT:
            yield "K", extra, NEXT[state, initial]
        yield "R", extra + REROLE, NEXT[state, WANTED[state]]


_EDITS = {(letter, state): tuple(_edits(letter, state)) for letter in _TURNS for state in range(4)}


def _bounds(turns: str, ends) -> list[list[int]]:
    """Least cost from each place and state to one of ``ends``, worked out from the last turn back."""
    rows, after = [], [0 if state in ends else NEVER for state in range(4)]
    for k in range(len(turns), -1, -1):
        if k < len(turns):
            after = [min(cost + after[to] for _, cost, to in _EDITS[turns[k], state]) for state in range(4)]
        for _ in range(3):  # inserted turns lead through all states within three steps
            after = [min(after[state], INSERT + after[NEXT[state, WANTED[state]]]) for state in range(4)]
        rows.append(after)
    return rows[::-1]


def cheapest_edits(turns: str, start: int = 0, ends=SOUND_ENDS, bounds=None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from state ``start`` to one of ``ends``.

    Depth-first branch and bound. The bounds are exact in cost, so only equally
    cheap edits are ever compared; None if no edits lead there.
    """
    bounds = bounds or _bounds(turns, ends)
    best = (bounds[0][start], "~")  # no cost is lower; every audit comes before "~"
    if best[0] >= NEVER:
        return None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        place, state, cost, audit = stack.pop()
        if (cost + bounds[place][state], audit) >= best or reached.get((place, state), (NEVER, "")) <= (cost, audit):
            continue
        reached[place, state] = cost, audit
        if place == len(turns) and state in ends:
            best = cost, audit
            continue
        edits = [(place, NEXT[state, WANTED[state]], cost + INSERT, audit + "I")]
        if place < len(turns):
            edits += [(place + 1, to, cost + more, audit + letter) for letter, more, to in _EDITS[turns[place], state]]
        stack += sorted(edits, key=lambda e: e[3], reverse=True)
    return best


@lru_cache(maxsize=50_000)
def _solved(turns: str) -> str:
    """Cheapest edits of a piece for each pair of states before and after it, as one text."""
    table = []
    for end in range(4):
        bounds = _bounds(turns, (end,))
        for start in range(4):
            found = cheapest_edits(turns, start, (end,), bounds)
            table.append(f"{found[0]}:{found[1]}" if found else "-")
    return " ".join(table)


@lru_cache(maxsize=50_000)
def _illegal(turns: str) -> int:
    initials = "".join(_TURNS[x][0] for x in turns)
    return sum(initials[k:k + 2] not in ("su", "ua", "au") for k in range(len(initials) - 1))


def order_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, written with their place ``at`` among all turns.

    Turns come by number, nulls first; ties by role and text. Null roles and texts count as empty.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("same", row_digest("conv_id", "role", "text"))
    keys = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "same")]
    return written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "turns")


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``order_turns``.

    ``gaps`` counts missing turn numbers. Each turn has one fault at most: it is
    blank, or repeats an earlier turn's role and text, or ends without a full
    stop, exclamation or question mark. ``illegal`` counts neighbours whose roles
    may not follow each other. ``audit`` has the letters of the edits.
    """
    repeated = written(ordered.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first"), "repeated")
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(ending == "", 1).when(F.col("at") > F.col("first"), 2).when(~ending.isin(".", "!", "?"), 3).otherwise(0)
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS[:3]))
    initial = F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1)
    letters = (ordered.withColumn("ending", ending).join(repeated, "same", "left")
               .select("conv_id", "turn", "at", F.floor(F.col("at") / PIECE).alias("piece"), F.chr(97 + 4 * initial + fault).alias("letter")))
    pieces = letters.groupBy("conv_id", "piece").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda x: x.letter), "").alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"))

    @F.pandas_udf("string")
    def solve(turns):
        return turns.map(_solved)

    def chain(batches):
        state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != state["conv_id"]:
                    done += [_report(state)] if state else []
                    state = {"conv_id": row["conv_id"], "turns": "", "counts": [0] * 4, "illegal": 0, "low": None, "high": None, "numbers": 0, "best": {0: (0, "")}}
                _extend(state, row)
            yield from _batch(done, schema)
        if state:
            yield from _batch([_report(state)], schema)

    schema = ordered.select("conv_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in _REPORT.split(", "))]).schema
    return pieces.withColumn("table", solve("turns")).repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(chain, schema)


def _extend(state: dict, piece: dict) -> None:
    """Carry a conversation's cheapest edits, for each state it may be in, over one more piece."""
    table = [None if x == "-" else x.split(":") for x in piece["table"].split(" ")]
    best = {}
    for end in range(4):
        found = [(cost + int(step[0]), audit + step[1]) for start, (cost, audit) in state["best"].items() if (step := table[4 * end + start])]
        if found:
            best[end] = min(found)
    turns = piece["turns"]
    state["best"] = best
    state["illegal"] += _illegal(turns) + (_illegal(state["turns"] + turns[0]) if state["turns"] else 0)
    state["turns"] = turns[-1]
    state["counts"] = [n + sum(turns.count(turn_letter(i, f)) for i in INITIALS) for n, f in zip(state["counts"], FAULTS, strict=True)]
    if piece["low"] is not None:
        state["numbers"] += piece["numbers"] - (piece["low"] == state["high"])
        state["low"] = piece["low"] if state["low"] is None else state["low"]
        state["high"] = piece["high"]


def _report(state: dict) -> dict:
    cost, audit = min(state["best"][end] for end in SOUND_ENDS if end in state["best"])
    gaps = 0 if state["low"] is None else state["high"] - state["low"] + 1 - state["numbers"]
    return {"conv_id": state["conv_id"], "gaps": gaps, **dict(zip(FAULTS[1:], state["counts"][1:], strict=True)), "illegal": state["illegal"], "cost": cost, "audit": audit}


def _batch(rows: list[dict], schema):
    if rows:
        from pyspark.sql.pandas.types import to_arrow_schema
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))


def _with_plans(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's turns in order behind a row that holds its plan."""
    plan = plans.select("conv_id", F.lit(-1).cast("long").alias("at"), F.struct("*").alias("plan"))
    return (ordered.select("conv_id", "at", "role", "text").unionByName(plan, allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "at"))


def _edited(batches):
    """For each batch the repaired turns ``(plan, place, role, text)`` that it completes.

    A conversation begins with ``(plan, 0, None, None)``. Turns inserted behind
    its last one are told when the next conversation begins.
    """
    plan, done, state, place = None, 0, 0, 0

    def inserts():
        nonlocal done, state, place
        while plan and plan["audit"][done:done + 1] == "I":
            role, done, place = WANTED[state], done + 1, place + 1
            state = NEXT[state, role]
            yield plan, place, ROLES[role], ""

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["at"] < 0:
                out += inserts()
                plan, done, state, place = row["plan"], 0, 0, 0
                out.append((plan, 0, None, None))
                continue
            out += inserts()
            edit, done = plan["audit"][done], done + 1
            if edit != "D":
                role = row["role"] if edit == "K" else ROLES[WANTED[state]]
                state, place = NEXT[state, role[0]], place + 1
                out.append((plan, place, role, row["text"]))
        yield out
    yield list(inserts())


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits: conv_id, place (from 1), role, text."""
    schema = ordered.select("conv_id", F.lit(1).alias("place"), "role", "text").schema

    def edit(batches):
        for turns in _edited(batches):
            yield from _batch([{"conv_id": p["conv_id"], "place": k, "role": r, "text": t} for p, k, r, t in turns if k], schema)

    return _with_plans(ordered, plans).mapInArrow(edit, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` of each conversation, and the SHA-256 of its repaired ``role:text`` lines.

    A digest takes a conversation's turns one after the other, so one task reads
    them all, a batch at a time. An empty table has no rows.
    """
    ordered = order_turns(turns)
    plans = written(plan_repairs(ordered), "plans")
    schema = plans.withColumn("repaired_sha256", F.lit("")).schema

    def digest(batches):
        last, running = None, None
        for turns in _edited(batches):
            done = []
            for plan, place, role, text in turns:
                if not place:
                    done += [{**last, "repaired_sha256": running.hexdigest()}] if last else []
                    last, running = plan, hashlib.sha256()
                else:
                    running.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            yield from _batch(done, schema)
        if last:
            yield from _batch([{**last, "repaired_sha256": running.hexdigest()}], schema)

    return _with_plans(ordered, plans).mapInArrow(digest, schema)
