"""Sections of the scorecards against the jobs that compute one figure each."""

import pytest

from regulens.plans import jobs
from regulens.plans.scorecards import region_scorecards


@pytest.fixture(scope="module")
def cards(spark, small_dir):
    rows = region_scorecards(spark, small_dir).collect()
    assert len({(r.level, r.state, r.district) for r in rows}) == len(rows)
    return rows


def entries(cards, section, *fields, level=None):
    return sorted(((c.state, c.district, *[x[f] for f in fields]) for c in cards if c[section] and level in (None, c.level) for x in c[section]), key=repr)


def plain(job, *fields):
    return sorted(((r.state, r.district or "", *[r[f] for f in fields]) for r in job.collect()), key=repr)


@pytest.mark.parametrize(("section", "job", "fields", "where"), [
    ("facilities", "facility_rollup", ("program", "facilities"), "level != 'nation'"),
    ("rates_per_1000", "rate_per_1000", ("program", "event_type", "rate"), "level != 'nation'"),
    ("recurring", "recurring_share", ("program", "violators", "percent"), "level != 'nation'"),
])
def test_sections_of_all_levels(spark, small_dir, cards, section, job, fields, where):
    assert entries(cards, section, *fields) == plain(getattr(jobs, job)(spark, small_dir).where(where), *fields)


@pytest.mark.parametrize(("section", "job", "fields"), [
    ("grades", "district_grades", ("program", "metric", "score", "grade")),
    ("worst_facilities", "top_with_overflow", ("program", "position", "registry_id", "quarters", "more_ties")),
    ("emissions", "yearly_emissions", ("year", "amount")),
    ("penalties", "real_penalties", ("program", "year", "real_thousands")),
    ("changes", "period_change", ("program", "measure", "earlier", "change", "verdict")),
])
def test_sections_of_districts(spark, small_dir, cards, section, job, fields):
    got = entries(cards, section, *fields, level="district")
    assert got and got == plain(getattr(jobs, job)(spark, small_dir), *fields)


def test_states_have_grades_sums_and_people(spark, small_dir, cards):
    grades = sorted((r.state, "", r.program, r.metric, r.grade) for r in jobs.state_grades(spark, small_dir).collect())
    assert entries(cards, "grades", "program", "metric", "grade", level="state") == grades
    sums = {}
    for c in cards:
        for x in c.emissions or ():
            sums[c.level, c.state, x.year] = sums.get((c.level, c.state, x.year), 0) + x.amount
    assert sums
    assert all(abs(v - sums.get(("district", s, y), 0)) < 0.01 for (level, s, y), v in sums.items() if level == "state")
    assert any(c.level == "state" and len(c.legislators or ()) == 2 and c.committees for c in cards)
