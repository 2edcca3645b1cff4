"""Enforcement records by who represents a place: legislators, committees, old and new districts.

All of these build on yearly totals per district, or per facility where districts
are cut anew. Such totals have a few rows per district and year, however many
events there are, so who represents what is joined to small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .legislators import current_seats, legislators
from .regional import enrolled_members, with_values
from .series import EVENT_PROGRAMS, FOCUS_YEAR

RECORD = ("inspections", "violations", "cases")
_KINDS = {"inspections": "inspection", "violations": "violation", "cases": "enforcement"}


def record_sums(prefix: str = "") -> list[Column]:
    """Sums of inspections, violations and enforcement cases over rows with ``event_type`` and ``events``."""
    return [F.sum(F.when(F.col("event_type") == kind, F.col("events"))).alias(prefix + name) for name, kind in _KINDS.items()]


def _or_zero(*names: str) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names]


def tenure_record(docs: DataFrame, totals: DataFrame, last_year: int = FOCUS_YEAR) -> DataFrame:
    """Events in each legislator's district or state since the current tenure began.

    ``totals`` are yearly district totals. Senators answer for all districts of
    their state. Legislators without a start date are left out.
    """
    seats = (legislators(docs).where("since_year is not null").select("bioguide_id", F.col("since_year").cast("int").alias("since_year"))
             .join(current_seats(docs).select("bioguide_id", "seat"), "bioguide_id"))
    per_seat = (totals.where(F.col("year") <= last_year)
                .select(F.explode(F.array(F.col("state"), F.concat("state", "district"))).alias("seat"), "program", "year", "event_type", "events")
                .groupBy("seat", "program", "year").agg(*record_sums()))
    rows = with_values(seats, "program", EVENT_PROGRAMS)
    since = (rows.join(per_seat, ["seat", "program"]).where("year >= since_year")
             .groupBy("bioguide_id", "program").agg(*[F.sum(c).alias(c) for c in RECORD]))
    return rows.join(since, ["bioguide_id", "program"], "left").select("bioguide_id", "program", "seat", "since_year", *_or_zero(*RECORD))


def committee_scorecard(committees: DataFrame, docs: DataFrame, totals: DataFrame, counts: DataFrame, regions: DataFrame,
                        last_year: int = FOCUS_YEAR, years: int = 5) -> DataFrame:
    """Facilities and events of all districts that each committee's own members represent.

    A district counts once for a committee, also if its representative and a
    senator of its state are both members.
    """
    seats = current_seats(docs).select("bioguide_id", "seat")
    members = committees.select(F.col("thomas_id").alias("committee_id"), F.explode("members.bioguide").alias("bioguide_id")).join(seats, "bioguide_id")
    places = regions.select("state", "district", F.explode(F.array(F.col("state"), F.concat("state", "district"))).alias("seat"))
    covered = members.join(places, "seat").select("committee_id", "state", "district").distinct()
    events = (totals.where(F.col("year").between(last_year - years + 1, last_year)).groupBy("state", "district", "program").agg(*record_sums()))
    districts = counts.where(F.col("program").isin(*EVENT_PROGRAMS)).join(events, ["state", "district", "program"], "left")
    sums = covered.join(districts, ["state", "district"]).groupBy("committee_id", "program").agg(
        F.count("*").alias("districts"), F.sum("facilities").alias("facilities"), *[F.sum(c).alias(c) for c in RECORD])
    rows = with_values(committees.select(F.col("thomas_id").alias("committee_id")), "program", EVENT_PROGRAMS)
    return rows.join(sums, ["committee_id", "program"], "left").select("committee_id", "program", *_or_zero("districts", "facilities", *RECORD))


def redistricted_record(members: DataFrame, registry: DataFrame, totals: DataFrame, last_year: int = FOCUS_YEAR, years: int = 5) -> DataFrame:
    """How each old district's facilities and their recent events are spread over the new districts.

    ``members`` are facilities in their new districts and ``totals`` yearly totals
    per facility. The registry records the old district. ``share`` is a new
    district's part of the old one's facilities.
    """
    old = registry.where("fac_derived_cd113 is not null").select("registry_id", F.col("fac_derived_cd113").alias("old_district"))
    recent = totals.where(F.col("year").between(last_year - years + 1, last_year)).groupBy("registry_id", "program").agg(*record_sums())
    parts = (enrolled_members(members).where(F.col("program").isin(*EVENT_PROGRAMS)).join(old, "registry_id").join(recent, ["registry_id", "program"], "left")
             .groupBy("state", "old_district", F.col("district").alias("new_district"), "program").agg(F.count("*").alias("facilities"), *[F.sum(c).alias(c) for c in RECORD]))
    whole = parts.groupBy("state", "old_district", "program").agg(F.sum("facilities").alias("all"))
    return parts.join(whole, ["state", "old_district", "program"]).select(
        "state", "old_district", "new_district", "program", "facilities", (F.col("facilities") / F.col("all")).alias("share"), *_or_zero(*RECORD))


def grade_corrections(published: DataFrame, current: DataFrame) -> DataFrame:
    """District grades that differ between two gradings of the same districts (see ``rankings.grades``)."""
    key = ["state", "district", "program", "metric"]
    then = published.select(*key, F.col("score").alias("published_score"), F.col("grade").alias("published_grade"))
    now = current.select(*key, F.col("score").alias("current_score"), F.col("grade").alias("current_grade"))
    return then.join(now, key).where("published_grade != current_grade").select(*key, "published_score", "current_score", "published_grade", "current_grade")
