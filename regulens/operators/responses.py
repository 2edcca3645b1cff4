"""What follows what at one facility: enforcement after violations, violations around penalties.

Event rows are first counted per facility, program and day. However many rows a
facility has, it then holds at most one row a day, so windows over one
facility's days stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import mdy_date, quarter_end
from .events import FEEDS, distinct_rows, effluent_total, penalty_amount

SITE = ["registry_id", "program"]
YEAR_DAYS = 365
EFFECT_DAYS = 1095
EFFECT_YEARS = (2001, 2021)


def violation_rows(violations: DataFrame, effluent: DataFrame) -> DataFrame:
    """``(registry_id, program, day)`` of each distinct violation that can be dated.

    A discharge report that counts a violation is one of the water program, on
    the last day of its quarter.
    """
    dated = distinct_rows(violations, FEEDS["violation"]).select(*SITE, mdy_date("violation_date").alias("day"))
    reports = distinct_rows(effluent, FEEDS["effluent"]).where(effluent_total() > 0)
    return dated.unionByName(reports.select("registry_id", F.lit("CWA").alias("program"), quarter_end("yearqtr").alias("day"))).where("day is not null")


def enforcement_response(violations: DataFrame, effluent: DataFrame, penalties: DataFrame, registry: DataFrame) -> DataFrame:
    """How often and how soon an enforcement case follows a violation, per state, program and year.

    A violation's answer is the facility's first case of the same program settled
    on or after its day; violations may share a case.
    """
    per_day = violation_rows(violations, effluent).groupBy(*SITE, "day").agg(F.count("*").alias("n"))
    cases = penalties.select(*SITE, mdy_date("settlement_date").alias("day")).where("day is not null").distinct()
    days = per_day.withColumn("settled", F.lit(None).cast("date")).unionByName(cases.select(*SITE, "day", F.lit(0).cast("long").alias("n"), F.col("day").alias("settled")))
    # Walking back in time, the earliest case met so far is the next one after the day.
    later = Window.partitionBy(*SITE).orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    waits = (days.withColumn("answer", F.min("settled").over(later)).where("n > 0")
             .groupBy("registry_id", "program", F.year("day").alias("year"), F.date_diff("answer", "day").alias("wait")).agg(F.sum("n").alias("n")))
    per_state = waits.join(registry.select("registry_id", F.col("fac_state").alias("state")), "registry_id")
    answered = F.col("wait").isNotNull()
    return per_state.groupBy("state", "program", "year").agg(
        F.sum("n").alias("violations"), F.sum(F.when(answered, F.col("n")).otherwise(0)).alias("answered"),
        F.sum(F.when(F.col("wait") <= YEAR_DAYS, F.col("n")).otherwise(0)).alias("within_year"), F.percentile("wait", 0.5, F.col("n")).alias("median_days"))


def penalty_effect(violations: DataFrame, effluent: DataFrame, penalties: DataFrame, years=EFFECT_YEARS, days: int = EFFECT_DAYS) -> DataFrame:
    """Violations in the ``days`` before and after enforcement cases, with and without a fine.

    One row per program, year of settlement and whether a fine was set;
    ``repeaters`` counts the cases that a violation followed.
    """
    cases = (distinct_rows(penalties, FEEDS["enforcement"]).select(*SITE, mdy_date("settlement_date").alias("day"), (penalty_amount() > 0).alias("fined"))
             .where(F.year("day").between(*years)).groupBy(*SITE, "day").agg(F.count_if("fined").alias("with_fine"), F.count_if(~F.col("fined")).alias("without")))
    per_day = violation_rows(violations, effluent).groupBy(*SITE, "day").agg(F.count("*").alias("n"))
    nothing = F.lit(0).cast("long")
    both = (per_day.select(*SITE, "day", "n", nothing.alias("with_fine"), nothing.alias("without"))
            .unionByName(cases.select(*SITE, "day", nothing.alias("n"), "with_fine", "without"))
            .groupBy(*SITE, "day").agg(*[F.sum(c).alias(c) for c in ("n", "with_fine", "without")]).withColumn("number", F.unix_date("day")))
    near = Window.partitionBy(*SITE).orderBy("number")
    around = both.select("program", F.year("day").alias("year"), "with_fine", "without",
                         F.coalesce(F.sum("n").over(near.rangeBetween(-days, -1)), nothing).alias("before"), F.coalesce(F.sum("n").over(near.rangeBetween(1, days)), nothing).alias("after"))
    kinds = F.inline(F.array(F.struct(F.lit(True).alias("fined"), F.col("with_fine").alias("cases")), F.struct(F.lit(False).alias("fined"), F.col("without").alias("cases"))))
    return (around.select("program", "year", "before", "after", kinds).where("cases > 0").groupBy("program", "year", "fined")
            .agg(F.sum("cases").alias("cases"), F.sum(F.col("cases") * F.col("before")).alias("violations_before"), F.sum(F.col("cases") * F.col("after")).alias("violations_after"),
                 F.sum(F.when(F.col("after") > 0, F.col("cases")).otherwise(0)).alias("repeaters")))
