from pyspark.sql import functions as F

from regulens.functions.compliance import flag_is_yes, noncompliant_quarters
from regulens.functions.dates import mdy_reason, mdy_year, ordinal_long_date, short_date, yearqtr_year
from regulens.functions.ratios import ranking_ratio


def test_noncompliant_quarters_counts_upper_case_only(spark):
    df = spark.createDataFrame([("SV_vS",), ("____",), (None,), ("svSV",)], "h string")
    got = [r[0] for r in df.select(noncompliant_quarters("h")).collect()]
    assert got == [3, 0, None, 2]


def test_flag_is_exactly_y(spark):
    df = spark.createDataFrame([("Y",), ("y",), ("N",), (None,)], "f string")
    assert [r[0] for r in df.select(flag_is_yes("f")).collect()] == [True, False, False, False]


def test_month_day_year_dates(spark):
    rows = [("1/5/2020", 2020, None), ("02/30/2020", None, "impossible"),
            ("01/05/0201", None, "range"), ("2020-01-05", None, "format"),
            (None, None, "missing"), ("2/29/2024", 2024, None), ("12/31/2261", 2261, None),
            ("1/1/1677", None, "range")]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    got = df.select(mdy_year("d"), mdy_reason("d")).collect()
    assert [tuple(r) for r in got] == [(r[1], r[2]) for r in rows]


def test_yearqtr_takes_first_four_digits(spark):
    df = spark.createDataFrame([(20013,), (20195,), (2020,)], "q int")
    assert [r[0] for r in df.select(yearqtr_year("q")).collect()] == [2001, 2019, 2020]


def test_date_formats(spark):
    df = spark.createDataFrame([("2019-01-03",), ("2013-01-22",), ("2020-03-02",), ("2021-06-11",)],
                               "d string").select(F.to_date("d").alias("d"))
    got = df.select(ordinal_long_date("d"), short_date("d")).collect()
    assert [tuple(r) for r in got] == [("January 3rd, 2019", "Jan 3, 2019"),
                                       ("January 22nd, 2013", "Jan 22, 2013"),
                                       ("March 2nd, 2020", "Mar 2, 2020"),
                                       ("June 11th, 2021", "Jun 11, 2021")]


def test_ranking_ratio_infinity_and_null(spark):
    df = spark.createDataFrame([(1, 2), (3, 0), (0, 0), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(ranking_ratio("n", "d")).collect()]
    assert got == [0.5, float("inf"), None, 0.0]
