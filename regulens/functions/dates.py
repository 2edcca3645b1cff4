"""Column expressions for the date fields of the event feeds.

Event dates arrive as text. Only month/day/year text with a one- or two-digit
month and day and a four-digit year that names a real calendar day in
1678-2261 yields a year; everything else is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years a date may carry: the range of a nanosecond timestamp, which is what
# the published summaries were built with.
MIN_YEAR = 1678
MAX_YEAR = 2261

MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mdy_shape_ok(c) -> Column:
    return _col(c).rlike(MDY_PATTERN)


def mdy_date(c) -> Column:
    """The date named by month/day/year text, or NULL (bad shape, no such day, out of range)."""
    c = _col(c)
    parsed = F.try_to_date(c, "M/d/yyyy")
    year = F.year(parsed)
    return F.when(mdy_shape_ok(c) & year.between(MIN_YEAR, MAX_YEAR), parsed)


def mdy_year(c) -> Column:
    """Year of a valid month/day/year date, else NULL."""
    return F.year(mdy_date(c))


def mdy_reason(c) -> Column:
    """Why a date gives no year: missing, format, impossible or range; NULL when good."""
    c = _col(c)
    parsed = F.try_to_date(c, "M/d/yyyy")
    return (F.when(c.isNull(), F.lit("missing"))
            .when(~mdy_shape_ok(c), F.lit("format"))
            .when(parsed.isNull(), F.lit("impossible"))
            .when(~F.year(parsed).between(MIN_YEAR, MAX_YEAR), F.lit("range")))


def yearqtr_year(c) -> Column:
    """Year of a YYYYQ quarter code: its first four digits, even when the quarter digit is bad."""
    return F.substring(_col(c).cast("string"), 1, 4).cast("int")


def yearqtr_reason(c) -> Column:
    """'quarter' for a five-digit code whose last digit is not 1-4, else NULL."""
    text = _col(c).cast("string")
    return F.when((F.length(text) == 5) & ~F.substring(text, 5, 1).isin("1", "2", "3", "4"),
                  F.lit("quarter"))


def quarter_end(c) -> Column:
    """Last day of the quarter that a YYYYQ code names, else NULL."""
    text = _col(c).cast("string")
    good = text.rlike("^[0-9]{4}[1-4]$")
    month = F.when(good, F.substring(text, 5, 1).cast("int") * 3)
    return F.last_day(F.make_date(F.when(good, F.substring(text, 1, 4).cast("int")), month, F.lit(1)))


def ordinal_long_date(d) -> Column:
    """Format a date as 'January 3rd, 2019'."""
    d = _col(d)
    day = F.dayofmonth(d)
    suffix = (F.when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
              .when(day.isin(3, 23), "rd").otherwise("th"))
    return F.concat(F.date_format(d, "MMMM"), F.lit(" "), day.cast("string"), suffix,
                    F.lit(", "), F.date_format(d, "yyyy"))


def short_date(d) -> Column:
    """Format a date as 'Jan 3, 2019'."""
    return F.date_format(_col(d), "MMM d, yyyy")
