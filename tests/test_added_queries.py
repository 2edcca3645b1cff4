"""County rates, state grades and state inspection series against brute-force Python versions."""

import math
from collections import defaultdict

from pyspark.sql import functions as F
from regulens.plans import jobs
from regulens.plans.workspace import Workspace

FOCUS = 2024
RATE_TYPES = {"inspection": ("CAA", "CWA", "RCRA"), "violation": ("CAA", "RCRA")}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_state_grades_follow_ranks(spark, tiny_dir):
    ranks = jobs.state_ranks(spark, tiny_dir).collect()
    got = {(r.state, r.program, r.metric): (r.score, r.has_data, r.grade)
           for r in jobs.state_grades(spark, tiny_dir).collect()}
    assert len(got) == len(ranks)
    for r in ranks:
        score = round(r.rank) if r.rank is not None else 0
        grade = next((g for t, g in ((40, "F"), (30, "D"), (20, "C"), (10, "B")) if score >= t), "A")
        assert got[(r.state, r.program, r.metric)] == (score, r.rank is not None, grade)


def test_yearly_inspections_state_fills_its_own_gaps(spark, tiny_dir):
    totals = Workspace(spark, tiny_dir).totals(("inspection",)).where("event_type = 'inspection'")
    sums = defaultdict(int)
    for r in totals.collect():
        sums[(r.state, r.program, r.year)] += r.events
    spans = defaultdict(list)
    for (state, program, year) in sums:
        spans[(state, program)].append(year)
    expected = set()
    for (state, program), years in spans.items():
        for y in range(min(years), max(years) + 1):
            if y >= 2001:
                expected.add((state, program, y, sums.get((state, program, y), 0)))
    got = {(r.state, r.program, r.year, r.inspections)
           for r in jobs.yearly_inspections_state(spark, tiny_dir).collect()}
    assert got == expected
