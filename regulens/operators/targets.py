"""Which facilities are likely to violate in the coming year, learned from past years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .facilities import active_registry, facility_programs
from .ordering import numbered
from .regional import with_values
from .series import EVENT_PROGRAMS

LOOK_BACK = 5
# Years whose violations are learned from, counted back from the year to foresee.
LEARN_YEARS = 5
# A record seen this many times counts as much as the program's overall share.
PRIOR_ROWS = 50.0


def _record_before(year: Column) -> list[Column]:
    """What is known of a facility at the start of ``year``, as a few coarse values.

    ``violation_years`` and ``inspection_years`` are the sorted years with such events.
    """
    back = F.filter("violation_years", lambda y: (y < year) & (y >= year - LOOK_BACK))
    watched = F.filter("inspection_years", lambda y: (y < year) & (y >= year - LOOK_BACK))
    return [F.size(back).alias("bad_years"), F.coalesce(year - F.array_max(back), F.lit(0)).alias("last_bad"), F.least(F.size(watched), F.lit(2)).alias("watched_years")]


def inspection_targets(registry: DataFrame, known: DataFrame, outcome: DataFrame, year: int) -> DataFrame:
    """Active facilities ranked in each of their programs by their chance of violating in ``year``.

    ``known`` are yearly totals per facility from records loaded before ``year``;
    ``outcome`` has the facilities and programs that did violate in it. The chance
    is the share of violators among all facilities that had the same record at the
    start of an earlier year; rare records lean on their program's share. Returns
    ``risk``, ``position`` (from 1, ties by id) and ``violated``.
    """
    record = ["program", "bad_years", "last_bad", "watched_years"]
    sites = (facility_programs(active_registry(registry)).where(F.col("enrolled") & F.col("program").isin(*EVENT_PROGRAMS)).select("registry_id", "program"))
    years = lambda kind: F.array_sort(F.collect_set(F.when((F.col("event_type") == kind) & (F.col("events") > 0), F.col("year"))))
    histories = known.where(F.col("year") < year).groupBy("registry_id", "program").agg(years("violation").alias("violation_years"), years("inspection").alias("inspection_years"))
    none = F.array().cast("array<int>")
    sites = sites.join(histories, ["registry_id", "program"], "left").select(
        "registry_id", "program", *[F.coalesce(c, none).alias(c) for c in ("violation_years", "inspection_years")])
    past = with_values(sites, "past", range(year - LEARN_YEARS, year)).select(
        "program", *_record_before(F.col("past")), F.array_contains("violation_years", F.col("past")).cast("double").alias("bad"))
    shares = past.groupBy(*record).agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    overall = shares.groupBy("program").agg((F.sum("bad") / F.sum("n")).alias("share"))
    risks = shares.join(overall, "program").select(*record, ((F.col("bad") + PRIOR_ROWS * F.col("share")) / (F.col("n") + PRIOR_ROWS)).alias("risk"))
    scored = (sites.select("registry_id", "program", *_record_before(F.lit(year))).join(risks, record, "left").join(overall, "program")
              .join(outcome.select("registry_id", "program", F.lit(True).alias("violated")), ["registry_id", "program"], "left")
              .select("registry_id", "program", F.coalesce("risk", "share").alias("risk"), F.coalesce("violated", F.lit(False)).alias("violated")))
    ranked = numbered(scored, F.col("program"), [F.col("risk").desc(), F.col("registry_id")])
    return ranked.select("registry_id", "program", "risk", (F.col("pos") + 1).alias("position"), "violated")
