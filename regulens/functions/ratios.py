"""Division rules used by the rate, ranking and change measures.

ANSI mode raises on division by zero, so every quotient states its rule for a
zero denominator explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio_or_null(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when den is 0; NULL numerators count as 0."""
    return F.coalesce(ratio_or_null(F.coalesce(_c(num), F.lit(0)), den), F.lit(0.0))


def ranking_ratio(num, den) -> Column:
    """num / den for ranking: x/0 with x > 0 is +infinity, 0/0 is NULL.

    Infinity ranks above every finite value; NULL stays unranked. NaN never
    appears, since Spark would order it above infinity.
    """
    num, den = _c(num).cast("double"), _c(den).cast("double")
    return (F.when(den > 0, num / den)
            .when(num > 0, F.lit(float("inf"))))


def percent_change(later, earlier) -> Column:
    """100 x (later - earlier) / earlier, NULL when earlier is 0 or NULL."""
    later, earlier = _c(later).cast("double"), _c(earlier).cast("double")
    return F.when(earlier != 0, F.lit(100.0) * (later - earlier) / earlier)
