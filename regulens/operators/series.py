"""Yearly event series per district, and the rates built on them.

Inputs are ``district_event_totals`` rows (state, district, program,
event_type, year, events, amount, rows) and facility counts per district.
Higher levels always sum their districts: a facility on a border counts in
each district and therefore twice in its state's sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from .regional import with_values

FIRST_YEAR = 2001
FOCUS_YEAR = 2024
EVENT_PROGRAMS = ("CAA", "CWA", "RCRA")
VIOLATION_PROGRAMS = ("CAA", "RCRA")
RATE_TYPES = (("inspection", ("CAA", "CWA", "RCRA")), ("violation", ("CAA", "RCRA")))


def fill_year_gaps(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Add zero rows for years missing between each series' own first and last year.

    One window pass: ordered by year within a series, each row emits itself
    and a zero row for every year up to the next year present. No year table,
    self-join or cross join is needed, so the input plan runs once; a window
    partition holds one series (one row per year), so its size is bounded by
    the span of years, not by the data volume.
    """
    nxt = F.lead("year").over(Window.partitionBy(*keys).orderBy("year"))
    ordered = df.select(*keys, "year", *values, nxt.alias("_next"))
    last = F.greatest(F.coalesce(F.col("_next") - 1, F.col("year")), F.col("year"))
    spread = ordered.select(*keys, F.col("year").alias("_own"), *values,
                            F.explode(F.sequence(F.col("year"), last)).alias("year"))
    own = F.col("year") == F.col("_own")
    return spread.select(*keys, "year",
                         *[F.coalesce(F.when(own, F.col(v)), F.lit(0)).alias(v) for v in values])


def yearly_counts(totals: DataFrame, event_type: str, programs=None,
                  first_year: int = FIRST_YEAR) -> DataFrame:
    """Yearly event counts per district and program, gaps filled, then from ``first_year``."""
    rows = totals.where(F.col("event_type") == event_type)
    if programs:
        rows = rows.where(F.col("program").isin(list(programs)))
    series = rows.select("state", "district", "program", "year", "events")
    filled = fill_year_gaps(series, ["state", "district", "program"], ["events"])
    return (filled.where(F.col("year") >= first_year)
            .select("state", "district", "program", "year",
                    F.col("events").cast("long").alias("events")))


def yearly_counts_by_state(totals: DataFrame, event_type: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """Yearly event counts per state and program: the sums of the state's districts.

    The state series is gap-filled on its own span (first to last year with
    events in any of its districts), then cut at ``first_year``, so a year in
    which no district has a row still appears as 0 between the state's bounds.
    """
    per_state = (totals.where(F.col("event_type") == event_type)
                 .groupBy("state", "program", "year").agg(F.sum("events").alias("events")))
    filled = fill_year_gaps(per_state, ["state", "program"], ["events"])
    return (filled.where(F.col("year") >= first_year)
            .select("state", "program", "year", F.col("events").cast("long").alias("events")))


def yearly_effluent_violations(totals: DataFrame, focus_year: int = FOCUS_YEAR,
                               first_year: int = FIRST_YEAR) -> DataFrame:
    """CWA effluent violations per district and year, ``first_year`` to the focus year, no gap rows."""
    return (totals.where((F.col("event_type") == "violation") & (F.col("program") == "CWA")
                         & F.col("year").between(first_year, focus_year))
            .select("state", "district", "year", F.col("events").cast("long").alias("violations")))


def yearly_enforcements(totals: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Enforcement cases and nominal penalty per district, program and year, gaps filled."""
    series = (totals.where(F.col("event_type") == "enforcement")
              .select("state", "district", "program", "year",
                      F.col("rows").alias("cases"), "amount"))
    filled = fill_year_gaps(series, ["state", "district", "program"], ["cases", "amount"])
    return (filled.where(F.col("year") >= first_year)
            .select("state", "district", "program", "year",
                    F.col("cases").cast("long").alias("cases"),
                    F.col("amount").cast("double").alias("amount")))


def yearly_emissions(totals: DataFrame) -> DataFrame:
    """Greenhouse gas emissions per district and year, gaps filled with 0, no year floor."""
    series = (totals.where(F.col("event_type") == "emission")
              .groupBy("state", "district", "year")
              .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0.0)).cast("decimal(38,3)"))
                   .cast("double").alias("amount")))
    filled = fill_year_gaps(series, ["state", "district"], ["amount"])
    return filled.select("state", "district", "year", F.col("amount").cast("double").alias("amount"))


def events_per_facility(totals: DataFrame, counts: DataFrame,
                        focus_year: int = FOCUS_YEAR, first_year: int = FIRST_YEAR) -> DataFrame:
    """Focus-year inspections or violations per enrolled active facility.

    A series is a district's gap-filled yearly counts from ``first_year``; it
    exists exactly when its last event year is at least ``first_year``, so
    one aggregate over the totals decides it without filling gaps. No row
    without facilities or without a series; 0 when the series lacks the focus
    year, except CWA violations, which then get no row.
    """
    cwa_viol = (F.col("program") == "CWA") & (F.col("event_type") == "violation")
    wanted = F.lit(False)
    for event_type, programs in RATE_TYPES:
        wanted = wanted | ((F.col("event_type") == event_type) & F.col("program").isin(list(programs)))
    rows = totals.where(wanted | (cwa_viol & F.col("year").between(first_year, focus_year)))
    keys = ["state", "district", "program", "event_type"]
    per_series = rows.groupBy(*keys).agg(
        F.max("year").alias("last_year"),
        F.sum(F.when(F.col("year") == focus_year, F.col("events"))).alias("focus_events"))
    present = F.when(cwa_viol, F.col("focus_events").isNotNull()).otherwise(F.col("last_year") >= first_year)
    joined = (per_series.where(present)
              .join(counts.where(F.col("facilities") > 0), ["state", "district", "program"]))
    return joined.select(*keys, F.lit(focus_year).alias("year"),
                         (F.coalesce("focus_events", F.lit(0)).cast("double")
                          / F.col("facilities")).alias("per_facility"))


def enforcement_per_facility(totals: DataFrame, counts: DataFrame,
                             focus_year: int = FOCUS_YEAR, window: int = 3) -> DataFrame:
    """Enforcement cases and dollars over the last ``window`` years per enrolled facility."""
    yearly = yearly_enforcements(totals)
    first = focus_year - window + 1
    in_window = (yearly.where(F.col("year").between(first, focus_year))
                 .groupBy("state", "district", "program")
                 .agg(F.sum("cases").alias("cases"),
                      F.sum(F.col("amount").cast("decimal(38,3)")).cast("double").alias("amount")))
    joined = in_window.join(counts, ["state", "district", "program"], "left")
    fac = F.coalesce(F.col("facilities"), F.lit(0))
    return joined.select(
        "state", "district", "program", F.lit(focus_year).alias("year"),
        F.when(fac > 0, F.col("cases") / fac).otherwise(F.lit(0.0)).alias("cases_per_facility"),
        F.when(fac > 0, F.col("amount") / fac).otherwise(F.lit(0.0)).alias("amount_per_facility"),
        fac.cast("long").alias("facilities"))


def focus_year_rates(totals: DataFrame, counts: DataFrame, regions: DataFrame,
                     focus_year: int = FOCUS_YEAR, types=RATE_TYPES) -> DataFrame:
    """District, state and nation rates per 1000 enrolled facilities in the focus year.

    A district with facilities and no events gets 0; a level without any
    event row for the program gets NULL; no facilities gives NULL.
    """
    grid = None
    for event_type, programs in types:
        g = with_values(regions, "program", programs).withColumn(
            "event_type", F.lit(event_type))
        grid = g if grid is None else grid.unionByName(g)
    events = (totals.where(F.col("year") == focus_year)
              .select("state", "district", "program", "event_type", "events"))
    cells = (grid.join(events, ["state", "district", "program", "event_type"], "left")
             .join(counts, ["state", "district", "program"], "left"))
    rolled = (cells.groupingSets(
        [["state", "district", "program", "event_type"], ["state", "program", "event_type"],
         ["program", "event_type"]], "state", "district", "program", "event_type")
        .agg(F.sum("events").alias("events"),
             F.sum(F.coalesce("facilities", F.lit(0))).alias("facilities"),
             F.grouping("state").alias("g_state"), F.grouping("district").alias("g_district")))
    level = (F.when(F.col("g_district") == 0, "district").when(F.col("g_state") == 0, "state")
             .otherwise("nation"))
    fac = F.col("facilities")
    district_rate = F.when(fac > 0, F.lit(1000.0) * F.coalesce("events", F.lit(0)) / fac)
    upper_rate = F.when(fac > 0, F.lit(1000.0) * F.col("events") / fac)
    return rolled.select(level.alias("level"), "state", "district", "program", "event_type",
                         F.when(F.col("g_district") == 0, district_rate).otherwise(upper_rate)
                         .alias("rate"))


def event_series(totals: DataFrame, base_year: int = 2024, first_year: int = FIRST_YEAR,
                 types=("inspection", "violation", "enforcement")) -> DataFrame:
    """Yearly totals at district, state and nation level, per program and for all programs."""
    rows = totals.where(F.col("event_type").isin(list(types))
                        & F.col("year").between(first_year, base_year))
    sets = [["state", "district", "program"], ["state", "district"], ["state", "program"],
            ["state"], ["program"], []]
    rolled = (rows.groupingSets([s + ["event_type", "year"] for s in sets],
                                "state", "district", "program", "event_type", "year")
              .agg(F.sum("events").alias("events"),
                   F.sum(F.col("amount").cast("decimal(38,3)")).cast("double").alias("amount"),
                   F.grouping("state").alias("g_state"), F.grouping("district").alias("g_district"),
                   F.grouping("program").alias("g_program")))
    level = (F.when(F.col("g_district") == 0, "district").when(F.col("g_state") == 0, "state")
             .otherwise("nation"))
    return rolled.where(F.col("events") > 0).select(
        level.alias("level"), "state", "district",
        F.when(F.col("g_program") == 1, F.lit("All")).otherwise(F.col("program")).alias("program"),
        "event_type", "year", F.col("events").cast("long").alias("events"),
        F.when(F.col("event_type") == "enforcement", F.col("amount")).alias("amount"))
