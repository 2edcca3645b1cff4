"""Inflation adjustment, trend tables and period comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ratios import percent_change
from .events import exact_sum
from .regional import with_values
from .series import EVENT_PROGRAMS, FIRST_YEAR, FOCUS_YEAR, fill_year_gaps

# Presidential administrations as (label, first year, last year); None is open-ended.
ADMINISTRATIONS = (("to 2008", None, 2008), ("2009-2016", 2009, 2016),
                   ("2017-2020", 2017, 2020), ("from 2021", 2021, None))

# Earlier periods compared against the later period, as (label, first, last).
EARLIER_PERIODS = (("2001-2020", 2001, 2020), ("2017-2019", 2017, 2019))
LATER_PERIOD = (2021, 2023)
CHANGE_MEASURES = ("violations", "inspections", "cases", "fines")
MUCH_CHANGE = 100


def inflation_factors(rates: DataFrame, base_year: int = FOCUS_YEAR) -> DataFrame:
    """Factor turning each year's dollars into base-year dollars.

    factor(base) is 1 and factor(y) the product of (1 + rate(k)/100) over table
    years y < k <= base. The window runs over one row per year (a few dozen
    rows), so it needs no partitioning.
    """
    w = Window.orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, -1)
    growth = F.lit(1.0) + F.col("rate") / F.lit(100.0)
    return (rates.where(F.col("year") <= base_year)
            .select("year", F.coalesce(F.product(growth).over(w), F.lit(1.0)).alias("factor")))


def real_penalties(totals: DataFrame, rates: DataFrame, base_year: int = FOCUS_YEAR,
                   first_year: int = 2001) -> DataFrame:
    """Nominal penalty totals per district, program and year, in base-year dollars and thousands."""
    nominal = (totals.where((F.col("event_type") == "enforcement")
                            & F.col("year").between(first_year, base_year))
               .select("state", "district", "program", "year", F.col("amount").alias("nominal")))
    factors = inflation_factors(rates, base_year)
    real = F.col("nominal") * F.col("factor")
    return (nominal.join(factors, "year", "left")
            .select("state", "district", "program", "year", "nominal", real.alias("real"),
                    F.bround(real / F.lit(1000.0), 2).alias("real_thousands")))


def administration(year_col) -> F.Column:
    expr = None
    for label, first, last in ADMINISTRATIONS:
        cond = F.lit(True)
        if first is not None:
            cond = cond & (year_col >= first)
        if last is not None:
            cond = cond & (year_col <= last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def yearly_by_administration(yearly: DataFrame) -> DataFrame:
    """Totals and yearly means per event type and administration period.

    ``yearly`` has event_type, year and events (one row per event type and year).
    """
    return (yearly.withColumn("period", administration(F.col("year")))
            .groupBy("event_type", "period")
            .agg(F.sum("events").cast("long").alias("events"),
                 F.count_distinct("year").alias("years"))
            .withColumn("per_year", F.col("events") / F.col("years")))


def yearly_measures(totals: DataFrame) -> DataFrame:
    """``(state, district, program, year, measure, value)`` rows from yearly event totals.

    Violations and inspections count events (for effluent reports, their
    violation counters); enforcement gives cases and fines in nominal dollars.
    """
    def measure(name: str, event_type: str, value: str) -> F.Column:
        return F.struct(F.lit(name).alias("measure"),
                        F.when(F.col("event_type") == event_type, F.col(value).cast("double")).alias("value"))

    measures = F.array(measure("violations", "violation", "events"), measure("inspections", "inspection", "events"),
                       measure("cases", "enforcement", "rows"), measure("fines", "enforcement", "amount"))
    return (totals.select("state", "district", "program", "year", F.inline(measures))
            .where(F.col("value").isNotNull()))


def trend_comparison(totals: DataFrame, counts: DataFrame, rates: DataFrame,
                     target_year: int = FOCUS_YEAR) -> DataFrame:
    """Yearly measures per current facility for the nation, states and districts side by side.

    Scopes are 'nation', each state code and each 'STATE-DD' district; larger
    scopes sum their districts. Fines are in thousands of ``target_year``
    dollars, NULL in years without an inflation rate. Each program and measure
    has the nation's event years up to ``target_year`` in every scope: 0 where
    the scope has no event, NULL where it has no facilities.
    """
    scopes = F.explode(F.array(F.lit("nation"), F.col("state"), F.concat_ws("-", "state", "district"))).alias("scope")
    per_scope = (yearly_measures(totals.where(F.col("year") <= target_year))
                 .select("program", "measure", "year", "value", scopes)
                 .groupBy("program", "measure", "year", "scope").agg(exact_sum("value", 3).alias("total")))
    facilities = (counts.where(F.col("program").isin(list(EVENT_PROGRAMS)))
                  .select("program", "facilities", scopes)
                  .groupBy("program", "scope").agg(F.sum("facilities").alias("facilities")))
    # Years and scopes are both small dimensions, whatever the number of events.
    years = per_scope.where(F.col("scope") == "nation").select("program", "measure", "year")
    cells = (years.join(facilities, "program")
             .join(per_scope, ["program", "measure", "year", "scope"], "left")
             .join(inflation_factors(rates, target_year), "year", "left"))
    total = F.coalesce("total", F.lit(0.0))
    value = F.when(F.col("measure") == "fines", total * F.col("factor") / F.lit(1000.0)).otherwise(total)
    return cells.select("program", "measure", F.col("year").cast("int").alias("year"), "scope",
                        F.when(F.col("facilities") > 0, value / F.col("facilities")).alias("per_facility"))


def trend_long(wide: DataFrame, id_column: str = "year") -> DataFrame:
    """Unpivot a wide trend table into (year, variable, value), keeping NULL cells."""
    value_cols = [c for c in wide.columns if c != id_column]
    return wide.unpivot([id_column], value_cols, "variable", "value")


def period_change(yearly: DataFrame, regions: DataFrame, programs=("CAA", "CWA", "RCRA")) -> DataFrame:
    """Percent change of a district's mean yearly measures between periods, with direction words.

    ``yearly`` has state, district, program, measure, year, value: gap-filled
    series where a year is present between a series' first and last year.
    Means are over the years present in each period.
    """
    later_lo, later_hi = LATER_PERIOD
    aggs = [F.avg(F.when(F.col("year").between(later_lo, later_hi), F.col("value"))).alias("later")]
    for label, lo, hi in EARLIER_PERIODS:
        aggs.append(F.avg(F.when(F.col("year").between(lo, hi), F.col("value"))).alias(label))
    means = yearly.groupBy("state", "district", "program", "measure").agg(*aggs)
    stacked = means.select(
        "state", "district", "program", "measure", "later",
        F.inline(F.array(*[F.struct(F.lit(label).alias("earlier"), F.col(f"`{label}`").alias("earlier_mean"))
                           for label, _, _ in EARLIER_PERIODS])))
    grid = with_values(with_values(with_values(regions, "program", programs),
                                   "measure", CHANGE_MEASURES),
                       "earlier", [label for label, _, _ in EARLIER_PERIODS])
    full = grid.join(stacked, ["state", "district", "program", "measure", "earlier"], "left")
    change = F.bround(percent_change(F.col("later"), F.col("earlier_mean")), 0).cast("long")
    full = full.withColumn("change", change)
    c = F.col("change")
    direction = F.when(c == 0, "same").when(c > 0, "increase").when(c < 0, "decrease")
    worse_up = F.col("measure") == "violations"
    verdict = (F.when(c == 0, "same")
               .when((c > 0) & worse_up, "worse").when(c > 0, "better")
               .when((c < 0) & worse_up, "better").when(c < 0, "worse"))
    return full.select("state", "district", "program", "measure", "earlier", "change",
                       direction.alias("direction"), (F.abs(c) >= MUCH_CHANGE).alias("much"),
                       verdict.alias("verdict"))


def change_series(totals: DataFrame, rates: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Yearly measures per district and program for :func:`period_change`, fines in constant dollars.

    Years missing within a series are 0, except for water violations: a year
    without discharge reports says nothing about violations.
    """
    keys = ["state", "district", "program", "event_type"]
    filled = fill_year_gaps(totals.withColumn("amount", F.coalesce("amount", F.lit(0.0))), keys, ["events", "rows", "amount"])
    unknown = (F.col("program") == "CWA") & (F.col("event_type") == "violation") & (F.col("rows") == 0)
    series = yearly_measures(filled.where((F.col("year") >= first_year) & ~unknown))
    factors = inflation_factors(rates, LATER_PERIOD[1])
    value = F.when(F.col("measure") == "fines", F.col("value") * F.col("factor")).otherwise(F.col("value"))
    return series.join(factors, "year", "left").withColumn("value", value).drop("factor")
