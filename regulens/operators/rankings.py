"""Rates per 1000 facilities over years, and the ranks and percentiles built on them.

Ranking windows see one row per region (a few hundred districts or a few
thousand counties) per program and metric, so they stay small however large
the event tables grow.

Each ranking metric is one division of integer totals, computed the same way
everywhere, so equal ratios tie exactly. ``x/0`` with ``x > 0`` is +infinity
(ranked highest) and ``0/0`` is NULL (unranked).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ratios import ranking_ratio
from .regional import with_values
from .series import EVENT_PROGRAMS, FIRST_YEAR, FOCUS_YEAR

MATRIX_TYPES = ("inspection", "violation", "enforcement")
# States and territories left out of the state rankings and five-year state rates.
EXCLUDED_STATES = ("AS", "MX", "GM", "MB")
METRICS = ("viol_rate", "viol_per_insp", "viol_per_enf")
# Letter grade thresholds on a 0-100 score: at least 80 is F, 60 D, 40 C, 20 B, else A.
GRADE_THRESHOLDS = ((80, "F"), (60, "D"), (40, "C"), (20, "B"))
# Letter grade thresholds on a state's rank among states: at least 40 is F, 30 D, 20 C, 10 B, else A.
RANK_GRADE_THRESHOLDS = ((40, "F"), (30, "D"), (20, "C"), (10, "B"))


def _district_grid(regions: DataFrame) -> DataFrame:
    g = with_values(regions, "program", EVENT_PROGRAMS)
    return with_values(g, "event_type", MATRIX_TYPES)


def rate_matrix(totals: DataFrame, counts: DataFrame, regions: DataFrame,
                first_year: int = FIRST_YEAR, last_year: int = 2025) -> DataFrame:
    """Rate per 1000 current facilities for every district and state, program, type and year.

    Missing events or zero facilities give 0. States sum their districts'
    events and facilities before dividing.
    """
    grid = _district_grid(regions).withColumn(
        "year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    events = (totals.where(F.col("year").between(first_year, last_year)
                           & F.col("event_type").isin(list(MATRIX_TYPES)))
              .select("state", "district", "program", "event_type", "year", "events"))
    cells = (grid.join(events, ["state", "district", "program", "event_type", "year"], "left")
             .join(counts, ["state", "district", "program"], "left"))
    rolled = (cells.groupingSets(
        [["state", "district", "program", "event_type", "year"],
         ["state", "program", "event_type", "year"]],
        "state", "district", "program", "event_type", "year")
        .agg(F.sum(F.coalesce("events", F.lit(0))).alias("events"),
             F.sum(F.coalesce("facilities", F.lit(0))).alias("facilities"),
             F.grouping("district").alias("g")))
    return rolled.select(
        F.when(F.col("g") == 0, "district").otherwise("state").alias("level"),
        "state", "district", "program", "event_type", "year",
        F.when(F.col("facilities") > 0, F.lit(1000.0) * F.col("events") / F.col("facilities"))
        .otherwise(F.lit(0.0)).alias("rate"))


def window_totals(totals: DataFrame, counts: DataFrame, regions: DataFrame,
                  focus_year: int = FOCUS_YEAR, years: int = 5) -> DataFrame:
    """Event totals over the ``years`` ending in the focus year, per district, with facilities.

    One row per numeric district, program (CAA, CWA, RCRA) and event type.
    """
    events = (totals.where(F.col("year").between(focus_year - years + 1, focus_year)
                           & F.col("event_type").isin(list(MATRIX_TYPES)))
              .groupBy("state", "district", "program", "event_type")
              .agg(F.sum("events").alias("events")))
    return (_district_grid(regions)
            .join(events, ["state", "district", "program", "event_type"], "left")
            .join(counts, ["state", "district", "program"], "left")
            .select("state", "district", "program", "event_type",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("facilities", F.lit(0)).cast("long").alias("facilities")))


def five_year_rates(totals: DataFrame, counts: DataFrame, regions: DataFrame,
                    focus_year: int = FOCUS_YEAR, years: int = 5) -> DataFrame:
    """Mean yearly rate per 1000 current facilities over five years, districts and states."""
    wt = window_totals(totals, counts, regions, focus_year, years)
    rolled = (wt.groupingSets([["state", "district", "program", "event_type"],
                               ["state", "program", "event_type"]],
                              "state", "district", "program", "event_type")
              .agg(F.sum("events").alias("events"), F.sum("facilities").alias("facilities"),
                   F.grouping("district").alias("g")))
    level = F.when(F.col("g") == 0, "district").otherwise("state")
    return (rolled.where((F.col("g") == 0) | ~F.col("state").isin(list(EXCLUDED_STATES)))
            .select(level.alias("level"), "state", "district", "program", "event_type",
                    F.when(F.col("facilities") > 0,
                           F.lit(1000.0) * F.col("events") / (F.col("facilities") * years))
                    .otherwise(F.lit(0.0)).alias("rate")))


def ranking_metrics(wide_totals: DataFrame, keys: list[str], years: int = 5) -> DataFrame:
    """The three ranking metrics per region and program from window totals.

    ``wide_totals`` has ``keys``, program, event_type, events and facilities
    (one facility count per region and program).
    """
    piv = wide_totals.groupBy(*keys, "program").agg(
        F.sum(F.when(F.col("event_type") == "violation", F.col("events"))).alias("violations"),
        F.sum(F.when(F.col("event_type") == "inspection", F.col("events"))).alias("inspections"),
        F.sum(F.when(F.col("event_type") == "enforcement", F.col("events"))).alias("cases"),
        F.max("facilities").alias("facilities"))
    metrics = F.array(
        F.struct(F.lit("viol_rate").alias("metric"),
                 ranking_ratio(F.lit(1000) * F.col("violations"), F.col("facilities") * years)
                 .alias("value")),
        F.struct(F.lit("viol_per_insp").alias("metric"),
                 ranking_ratio(F.col("violations"), F.col("inspections")).alias("value")),
        F.struct(F.lit("viol_per_enf").alias("metric"),
                 ranking_ratio(F.col("violations"), F.col("cases")).alias("value")))
    return piv.select(*keys, "program", F.inline(metrics))


def mean_tie_rank(df: DataFrame, partition: list[str], value: str = "value") -> DataFrame:
    """Add ``rank`` (ascending, ties at their mean 1-based position) and ``ranked`` (non-NULL count).

    NULL values get a NULL rank and are not counted.
    """
    order = Window.partitionBy(*partition).orderBy(F.col(value).asc_nulls_last())
    ties = Window.partitionBy(*partition, value)
    whole = Window.partitionBy(*partition)
    first = F.rank().over(order)
    n_ties = F.count(F.lit(1)).over(ties)
    return (df.withColumn("rank", F.when(F.col(value).isNotNull(),
                                         first + (n_ties - 1) / F.lit(2.0)))
            .withColumn("ranked", F.count(value).over(whole)))


def state_ranks(totals: DataFrame, counts: DataFrame, regions: DataFrame,
                focus_year: int = FOCUS_YEAR, years: int = 5) -> DataFrame:
    """Rank states on the three metrics per program, ties at their mean position."""
    wt = window_totals(totals, counts, regions, focus_year, years)
    states = wt.groupBy("state", "program", "event_type").agg(
        F.sum("events").alias("events"), F.sum("facilities").alias("facilities"))
    m = ranking_metrics(states.where(~F.col("state").isin(list(EXCLUDED_STATES))), ["state"], years)
    return mean_tie_rank(m, ["program", "metric"]).select(
        "state", "program", "metric", "value", "rank")


def region_percentiles(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Mean-tie rank over the number of non-NULL values, nationwide per program and metric."""
    r = mean_tie_rank(metrics, ["program", "metric"])
    return r.select(*keys, "program", "metric", "value",
                    (F.col("rank") / F.col("ranked")).alias("percentile"))


def district_percentiles(totals: DataFrame, counts: DataFrame, regions: DataFrame,
                         focus_year: int = FOCUS_YEAR, years: int = 5) -> DataFrame:
    wt = window_totals(totals, counts, regions, focus_year, years)
    return region_percentiles(ranking_metrics(wt, ["state", "district"], years),
                              ["state", "district"])


def letter_grade(score, thresholds=GRADE_THRESHOLDS) -> F.Column:
    """First grade whose threshold the score reaches, checked from the worst grade down; else A."""
    expr = None
    for threshold, grade in thresholds:
        expr = (F.when(score >= threshold, F.lit(grade)) if expr is None
                else expr.when(score >= threshold, F.lit(grade)))
    return expr.otherwise(F.lit("A"))


def grades(percentiles: DataFrame, keys: list[str]) -> DataFrame:
    """Whole-number scores 0-100 with letter grades; a missing value scores 0 with has_data false."""
    score = F.coalesce(F.bround(F.col("percentile") * 100, 0).cast("long"), F.lit(0).cast("long"))
    return percentiles.select(*keys, "program", "metric", score.alias("score"),
                              F.col("percentile").isNotNull().alias("has_data"),
                              letter_grade(score).alias("grade"))


def state_grades(ranks: DataFrame) -> DataFrame:
    """Letter grades of states from their ranks among states (a higher rank is worse).

    The score is the rank rounded half-even to a whole number; a state without
    a rank (no ratio) scores 0 with ``has_data`` false, which grades A.
    """
    score = F.coalesce(F.bround(F.col("rank"), 0).cast("long"), F.lit(0).cast("long"))
    return ranks.select("state", "program", "metric", score.alias("score"),
                        F.col("rank").isNotNull().alias("has_data"),
                        letter_grade(score, RANK_GRADE_THRESHOLDS).alias("grade"))
