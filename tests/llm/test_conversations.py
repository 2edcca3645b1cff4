"""All conversations here are made up for the tests."""

import hashlib
import itertools
import random

from regulens.llm import conversations as cv

SOUND = {"".join(p) for p in ("", *("s" * s + "ua" * k for s in (0, 1) for k in range(1, 5)))}


def every_edit(turns, most_inserts=2):
    """All ways to edit short conversations into sound ones, as (cost, letters)."""
    for letters in itertools.product("DKR", repeat=len(turns)):
        for inserts in itertools.product(range(most_inserts + 1), repeat=len(turns) + 1):
            if sum(inserts) > most_inserts:
                continue
            cost, audit, choices = 5 * sum(inserts), "I" * inserts[0], ["ua"] * inserts[0]
            for turn, letter, more in zip(turns, letters, inserts[1:], strict=True):
                initial, fault = cv._TURNS[turn]
                if letter != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": 2, "K": 0, "R": 1}[letter] + (5 if fault == "truncated" and letter != "D" else 0)
                choices += {"D": [], "K": [initial], "R": ["ua"]}[letter] + ["ua"] * more
                audit += letter + "I" * more
            else:
                if any("".join(p) in SOUND for p in itertools.product(*choices)):
                    yield cost, audit


def test_search_finds_the_cheapest_edits():
    rng = random.Random(5)
    for _ in range(150):
        turns = "".join(rng.choice(list(cv._TURNS)) for _ in range(rng.randint(0, 4)))
        assert cv.cheapest_edits(turns) == min(every_edit(turns)), turns


def test_long_conversations_are_searched_at_once():
    rng = random.Random(6)
    turns = "".join(rng.choice(list(cv._TURNS)) for _ in range(4096))
    cost, audit = cv.cheapest_edits(turns)
    assert cost < 2 * len(turns) and len(audit.replace("I", "")) == len(turns)


def plain_report(rows):
    """One conversation's report, from its ordered (turn, role, text), in one piece."""
    seen, letters, faults = set(), "", []
    for _, role, text in rows:
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.rstrip()[-1] not in ".!?" else "none"
        seen.add((role, text))
        faults.append(fault)
        letters += cv.turn_letter(role[0] if role[:1] in tuple("sua") else "?", fault)
    cost, audit = cv.cheapest_edits(letters)
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    out, left = [], list(rows)
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else left.pop(0)
        if letter in "IR":
            role = "assistant" if out and out[-1][0] == "user" else "user"
        if letter != "D":
            out.append((role, text))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), out


def test_conversations_over_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(cv, "PIECE", 7)
    rng = random.Random(8)
    talks = {c: [(t if rng.random() < 0.9 else None, rng.choice(["user", "assistant", "assistant", "system", "tool", ""]), rng.choice(["", " ", f"Text {t}.", f"Text {t}", "Yes!", "Yes!\n"]))
                 for t in range(n)] for c, n in enumerate([1, 2, 3, 5, 40, 300])}
    talks = {c: list({r[0]: r for r in rows}.values()) for c, rows in talks.items()}  # no two turns share a number
    table = spark.createDataFrame([(c, *r, 1) for c, rows in talks.items() for r in rows], "conv_id long, turn long, role string, text string, piece int").repartition(4)
    ordered = cv.order_turns(table)
    plans = cv.plan_repairs(ordered)
    turns = {}
    for r in sorted(cv.repaired_turns(ordered, plans).collect()):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: tuple(r)[1:] for r in cv.repair_report(table).collect()}
    for c, rows in talks.items():
        report, repaired = plain_report(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)))
        assert turns.get(c, []) == repaired
        assert got[c] == (*report, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."), (1, None, None, None), (1, None, None, None)]
    got = {r.conv_id: r.audit for r in cv.repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: "KK", 1: "DD"}
    assert cv.repair_report(spark.createDataFrame([], schema)).count() == 0
