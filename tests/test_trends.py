"""Trend tables and yearly series from hand-made totals."""

import pytest

from regulens.operators import trends as tr

TOTALS = "state string, district string, program string, event_type string, year int, events bigint, amount double, rows bigint"
COUNTS = "state string, district string, program string, facilities bigint"


def _rates(spark):
    return spark.createDataFrame([(2022, 5.0), (2023, 10.0), (2024, 50.0)], "year int, rate double")


def test_trend_comparison_in_every_scope(spark):
    totals = spark.createDataFrame([
        ("AB", "01", "CAA", "inspection", 2020, 6, None, 6), ("AB", "02", "CAA", "inspection", 2022, 3, None, 3),
        ("AB", "01", "CAA", "inspection", 2025, 9, None, 9),
        ("AB", "01", "CWA", "violation", 2022, 8, None, 2),
        ("AB", "01", "CAA", "enforcement", 2023, 2, 4000.0, 2), ("AB", "01", "CAA", "enforcement", 2001, 1, 4000.0, 1),
    ], TOTALS)
    counts = spark.createDataFrame([("AB", "01", "CAA", 2), ("AB", "02", "CAA", 1), ("CD", "00", "CAA", 0),
                                    ("AB", "01", "CWA", 4), ("AB", "01", "GHG", 4)], COUNTS)
    got = {(r.program, r.measure, r.year, r.scope): r.per_facility
           for r in tr.trend_comparison(totals, counts, _rates(spark)).collect()}
    inspections = {k[2:]: v for k, v in got.items() if k[1] == "inspections"}
    assert inspections == {
        (2020, "nation"): 2, (2020, "AB"): 2, (2020, "AB-01"): 3, (2020, "AB-02"): 0, (2020, "CD"): None, (2020, "CD-00"): None,
        (2022, "nation"): 1, (2022, "AB"): 1, (2022, "AB-01"): 0, (2022, "AB-02"): 3, (2022, "CD"): None, (2022, "CD-00"): None}
    assert {k[3]: v for k, v in got.items() if k[1] == "violations"} == {"nation": 2, "AB": 2, "AB-01": 2}
    assert got["CAA", "cases", 2023, "AB-01"] == 1
    assert got["CAA", "fines", 2023, "AB-01"] == pytest.approx(4 * 1.5 / 2)
    # No inflation rate is known for 2001, so no scope has a figure.
    assert {v for k, v in got.items() if k[1:3] == ("fines", 2001)} == {None}


def test_series_fill_gaps_except_for_discharge_reports(spark):
    totals = spark.createDataFrame([
        (*place, year, 4, 100.0, 1) for place in (("AB", "01", "CAA", "violation"), ("AB", "01", "CWA", "violation"), ("AB", "01", "CWA", "enforcement"))
        for year in (2022, 2024)], TOTALS)
    got = {}
    for r in tr.change_series(totals, _rates(spark)).collect():
        got.setdefault((r.program, r.measure), {})[r.year] = r.value
    assert got["CAA", "violations"] == {2022: 4, 2023: 0, 2024: 4}
    assert got["CWA", "violations"] == {2022: 4, 2024: 4}
    assert got["CWA", "cases"] == {2022: 1, 2023: 0, 2024: 1}
    assert got["CWA", "fines"][2022] == pytest.approx(110)
