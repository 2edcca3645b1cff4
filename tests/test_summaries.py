import datetime as dt

import pytest
from pyspark.sql import functions as F

from regulens.operators import compliance_summaries as cs
from regulens.operators import rankings as rk
from regulens.operators import series as se
from regulens.operators import trends as tr
from regulens.operators.events import feed_events
from regulens.plans.quality import count_drift
from regulens.sources.tables import SCHEMAS

TOTALS = "state string, district string, program string, event_type string, year int, events long, " \
         "amount double, rows long"


def totals(spark, rows):
    return spark.createDataFrame(rows, TOTALS)


def test_gap_fill_before_year_floor(spark):
    # Events in 1999, 2003 and 2004; gaps filled first, then years before 2001 dropped.
    t = totals(spark, [("AB", "01", "CAA", "inspection", 1999, 1, None, 1),
                       ("AB", "01", "CAA", "inspection", 2003, 1, None, 1),
                       ("AB", "01", "CAA", "inspection", 2004, 2, None, 2)])
    got = [(r.year, r.events) for r in se.yearly_counts(t, "inspection").orderBy("year").collect()]
    assert got == [(2001, 0), (2002, 0), (2003, 1), (2004, 2)]


def _gap_fill_by_hand(rows):
    """Brute-force gap fill: every year between a series' bounds, values summed per year, else 0."""
    series = {}
    for key, year, value in rows:
        if year is not None:
            series.setdefault(key, []).append((year, value))
    out = []
    for key, points in series.items():
        years = [y for y, _ in points]
        for y in range(min(years), max(years) + 1):
            hits = [v for yy, v in points if yy == y]
            out += [(key, y, v if v is not None else 0) for v in hits] or [(key, y, 0)]
    return sorted(out)


def test_gap_fill_matches_brute_force(spark):
    # Odd rows: a repeated year, a NULL value, a NULL year, a one-year series, a wide gap.
    rows = [("a", 2001, 5), ("a", 2004, 1), ("a", 2004, 2), ("a", 2005, None), ("a", None, 7),
            ("b", 1990, 3), ("c", 2010, 1), ("c", 2020, 4)]
    df = spark.createDataFrame(rows, "k string, year int, v long")
    got = sorted((r.k, r.year, r.v) for r in se.fill_year_gaps(df, ["k"], ["v"]).collect())
    assert got == _gap_fill_by_hand(rows)


def test_effluent_sum_and_window(spark):
    ts = dt.datetime(2025, 1, 1)
    rows = [("N1", "R1", 20211, 1, None, 2, 0, ts), ("N1", "R1", 20214, 0, 1, 0, 0, ts),
            ("N1", "R1", 20231, 1, 0, 0, 0, ts), ("N1", "R1", 20241, 9, 0, 0, 0, ts),
            ("N1", "R1", 20241, 9, 0, 0, 0, ts)]
    ev = feed_events(spark.createDataFrame(rows, SCHEMAS["effluent_reports"]), "effluent")
    t = (ev.groupBy("program", "event_type", "year").agg(F.sum("n").alias("events"))
         .select(F.lit("AB").alias("state"), F.lit("01").alias("district"), "program", "event_type",
                 "year", "events", F.lit(None).cast("double").alias("amount"),
                 F.lit(1).cast("long").alias("rows")))
    got = [(r.year, r.violations) for r in se.yearly_effluent_violations(t, 2023).orderBy("year").collect()]
    assert got == [(2021, 4), (2023, 1)]


def test_penalty_amount_adds_state_part_for_cwa_only(spark):
    ts = dt.datetime(2025, 1, 1)
    rows = [("C1", "R1", "CWA", "S", "1/1/2020", None, 50.0, ts),
            ("C2", "R1", "CWA", "S", "1/2/2020", 100.0, None, ts),
            ("C3", "R1", "CWA", "S", "1/3/2020", None, None, ts),
            ("C4", "R1", "CAA", "S", "1/3/2020", 10.0, 99.0, ts)]
    ev = feed_events(spark.createDataFrame(rows, SCHEMAS["penalty_records"]), "enforcement")
    got = {r.program: (r.a, r.n) for r in ev.groupBy("program").agg(
        F.sum("amount").alias("a"), F.count("*").alias("n")).collect()}
    assert got == {"CWA": (150.0, 3), "CAA": (10.0, 1)}


def test_enforcement_per_facility_window(spark):
    t = totals(spark, [("AB", "01", "CAA", "enforcement", y, 1, 100.0, 1) for y in (2020, 2021, 2022, 2023)])
    counts = spark.createDataFrame([("AB", "01", "CAA", 2)], "state string, district string, "
                                   "program string, facilities long")
    r = se.enforcement_per_facility(t, counts, 2023).collect()[0]
    assert (r.cases_per_facility, r.amount_per_facility, r.facilities) == (1.5, 150.0, 2)


def test_rate_ratio_of_sums(spark):
    regions = spark.createDataFrame([("AB", "01"), ("AB", "02"), ("AB", "03")], "state string, district string")
    t = totals(spark, [("AB", "01", "CAA", "violation", 2024, 1, None, 1),
                       ("AB", "02", "CAA", "violation", 2024, 9, None, 9)])
    counts = spark.createDataFrame([("AB", "01", "CAA", 10), ("AB", "02", "CAA", 30), ("AB", "03", "CAA", 0)],
                                   "state string, district string, program string, facilities long")
    rates = se.focus_year_rates(t, counts, regions, 2024, (("violation", ("CAA",)),))
    got = {(r.level, r.district): r.rate for r in rates.collect()}
    assert got == {("district", "01"): 100.0, ("district", "02"): 300.0, ("district", "03"): None,
                   ("state", None): 250.0, ("nation", None): 250.0}


def test_mean_tie_rank_and_percentile(spark):
    vals = [1.0, 1.0, 3.0, float("inf"), None]
    df = spark.createDataFrame([(str(i), "CAA", "m", v) for i, v in enumerate(vals)],
                               "state string, program string, metric string, value double")
    r = rk.region_percentiles(df, ["state"]).orderBy("state").collect()
    assert [x.percentile for x in r] == [0.375, 0.375, 0.75, 1.0, None]
    g = rk.grades(spark.createDataFrame([("a", "CAA", "m", 0.796), ("b", "CAA", "m", 0.794),
                                         ("c", "CAA", "m", None)],
                                        "state string, program string, metric string, percentile double"),
                  ["state"]).orderBy("state").collect()
    assert [(x.score, x.has_data, x.grade) for x in g] == [(80, True, "F"), (79, True, "D"), (0, False, "A")]


def test_inflation_factors(spark):
    rates = spark.createDataFrame([(2020, 9.9), (2021, 7.0), (2022, 6.5), (2023, 3.4), (2024, 2.0)],
                                  "year int, rate double")
    got = {r.year: r.factor for r in tr.inflation_factors(rates, 2023).collect()}
    assert got[2023] == 1.0 and 2024 not in got
    assert got[2022] == pytest.approx(1.034)
    assert got[2021] == pytest.approx(1.10121)
    assert got[2020] == pytest.approx(1.1782947)


def test_period_change_words(spark):
    regions = spark.createDataFrame([("AB", "01")], "state string, district string")
    rows = []
    for y in range(2001, 2024):
        rows.append(("AB", "01", "CAA", "violations", y, 10.0 if y <= 2020 else 20.0))
        rows.append(("AB", "01", "CAA", "inspections", y, 10.0))
        rows.append(("AB", "01", "CAA", "cases", y, 0.0 if y <= 2020 else 5.0))
    yearly = spark.createDataFrame(rows, "state string, district string, program string, measure string, "
                                         "year int, value double")
    out = tr.period_change(yearly, regions, ("CAA",)).where(F.col("earlier") == "2001-2020")
    got = {r.measure: (r.change, r.direction, r.much, r.verdict) for r in out.collect()}
    assert got["violations"] == (100, "increase", True, "worse")
    assert got["inspections"] == (0, "same", False, "same")
    assert got["cases"] == (None, None, None, None)
    assert got["fines"] == (None, None, None, None)


MEMBERS = "state string, district string, registry_id string, program string, enrolled boolean, " \
          "history string, formal_actions int, quarters int, name string, url string, lat double, lon double"


def test_recurring_counts_unenrolled_violators(spark):
    regions = spark.createDataFrame([("AB", "01"), ("AB", "02")], "state string, district string")
    m = spark.createDataFrame([
        ("AB", "01", "1", "CAA", True, "SSV", 0, 3, "a", "u", 0.0, 0.0),
        ("AB", "01", "2", "CAA", False, "VVV", 0, 3, "b", "u", 0.0, 0.0),
        ("AB", "02", "3", "CAA", False, "VVV", 0, 3, "c", "u", 0.0, 0.0)], MEMBERS)
    got = {(r.district, r.program): (r.violators, r.facilities)
           for r in cs.recurring_violators(m, regions).collect()}
    assert got[("01", "CAA")] == (2, 1)
    assert got[("02", "CAA")] == (0, 0)
    share = {(r.level, r.district): r.percent for r in cs.recurring_share(m, regions).collect()
             if r.program == "CAA"}
    assert share[("district", "01")] == 200.0 and share[("district", "02")] == -1.0


def test_top_with_overflow_counts_unshown_ties(spark):
    rows = [("AB", "01", f"{i:02d}", "CAA", True, "S" * 12, None, 12, "N" * 40, "u", 0.0, 0.0)
            for i in range(12)]
    m = spark.createDataFrame(rows, MEMBERS)
    out = cs.top_with_overflow(m).collect()
    assert len(out) == 10
    assert {r.more_ties for r in out} == {2}
    assert {len(r.short_name) for r in out} == {30}
    assert [r.registry_id for r in sorted(out, key=lambda r: r.position)][:3] == ["00", "01", "02"]


def test_top_violators_nulls_last_then_zero(spark):
    rows = [("AB", "01", "1", "CAA", True, None, None, None, "a", "u", 0.0, 0.0),
            ("AB", "01", "2", "CAA", True, "S", 2, 1, "b", "u", 0.0, 0.0),
            ("AB", "01", "3", "CAA", True, "S", None, 1, "c", "u", 0.0, 0.0),
            ("AB", "01", "4", "CAA", False, "SSSS", 9, 4, "d", "u", 0.0, 0.0)]
    out = cs.top_violators(spark.createDataFrame(rows, MEMBERS)).orderBy("rank").collect()
    assert [(r.registry_id, r.quarters, r.actions) for r in out] == [("2", 1, 2), ("3", 1, 0), ("1", 0, 0)]


def test_count_drift_flags(spark):
    prev = spark.createDataFrame([("A", "1", "CAA", 29), ("A", "2", "CAA", 100), ("A", "3", "CAA", 100),
                                  ("A", "4", "CAA", 30)], "state string, district string, program string, "
                                                          "facilities long")
    cur = spark.createDataFrame([("A", "1", "CAA", 0), ("A", "2", "CAA", 140), ("A", "3", "CAA", 141)],
                                "state string, district string, program string, facilities long")
    got = {r.district: r.flagged for r in count_drift(prev, cur).collect()}
    assert got == {"1": False, "2": False, "3": True, "4": True}
