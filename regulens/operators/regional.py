"""Facilities and events placed in regions.

``district_members`` is the shared backbone of the district summaries: one row
per active facility, district and program. ``district_event_totals`` attaches
events to it: an event counts for a district only when its facility is there,
is active and is enrolled in the event's program; a facility on a border
counts in each of its districts.

Events are aggregated per facility first (see
:func:`~regulens.operators.events.facility_event_totals`), so the join with the
members is between two frames keyed by ``(registry_id, program)`` that hold at
most a few rows per key; no raw event row is multiplied by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.compliance import noncompliant_quarters
from .events import facility_event_totals
from .facilities import active_registry, facility_programs
from .spatial import DEFAULT_BAND_HEIGHT, facility_districts

KEY = ["state", "district"]


def with_values(df: DataFrame, name: str, values) -> DataFrame:
    """Repeat each row once per value of a short literal list (no join)."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def active_located(registry: DataFrame) -> DataFrame:
    return active_registry(registry).select(
        "registry_id", F.col("fac_state").alias("state"),
        F.col("fac_long").alias("lon"), F.col("fac_lat").alias("lat"))


def district_members(registry: DataFrame, shapes: DataFrame,
                     band_height: float | None = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """One row per active facility, assigned district and program.

    Columns: state, district, registry_id, program, enrolled, history,
    formal_actions, quarters, name, url, lat, lon.
    """
    return region_members(registry, facility_districts(active_located(registry), shapes, band_height))


def region_members(registry: DataFrame, places: DataFrame) -> DataFrame:
    """Members of any region scheme from placements ``(registry_id, state, district)``.

    The county scheme passes its county name in the ``district`` column, so
    every summary operator serves both schemes. Placements join the facility
    rows first (one row per facility, matched on id and state, so a filter on
    state reaches both scans) and the programs are unpivoted after the join.
    """
    facilities = active_registry(registry).withColumnRenamed("fac_state", "state")
    placed = places.join(facilities, ["registry_id", "state"])
    return facility_programs(
        placed, extra_columns=("state", "district", "fac_name", "dfr_url", "fac_lat", "fac_long"),
    ).select("state", "district", "registry_id", "program", "enrolled", "history", "formal_actions",
             noncompliant_quarters("history").alias("quarters"),
             F.col("fac_name").alias("name"), F.col("dfr_url").alias("url"),
             F.col("fac_lat").alias("lat"), F.col("fac_long").alias("lon"))


def enrolled_members(members: DataFrame, *more: str) -> DataFrame:
    """``(state, district, registry_id, program)`` of enrolled members, and the columns named in ``more``.

    Facility counts and event totals both start from this same narrow frame
    (with the same not-null guards the event join implies), so a plan that
    needs both places the facilities once and reuses that shuffle.
    """
    return (members.where(F.col("enrolled") & F.col("registry_id").isNotNull()
                          & F.col("program").isNotNull())
            .select(*more, "state", "district", "registry_id", "program"))


def district_facility_counts(members: DataFrame, regions: DataFrame,
                             programs=("CAA", "CWA", "RCRA", "GHG")) -> DataFrame:
    """Enrolled active facilities per region ``(state, district)`` and program; 0 for empty cells."""
    # count(registry_id) equals count(*) here (the id is never NULL) and keeps
    # the id column, so this branch matches the event-total branch.
    counts = (enrolled_members(members).where(F.col("program").isin(list(programs)))
              .groupBy("state", "district", "program").agg(F.count("registry_id").alias("facilities")))
    grid = with_values(regions, "program", programs)
    return (grid.join(counts, ["state", "district", "program"], "left")
            .select("state", "district", "program",
                    F.coalesce("facilities", F.lit(0)).cast("long").alias("facilities")))


def district_event_totals(events: DataFrame, members: DataFrame) -> DataFrame:
    """Yearly events per district, program and event type, from canonical events.

    Columns: state, district, program, event_type, year, events, amount, rows.
    """
    return region_event_totals(facility_event_totals(events), members)


def region_event_totals(per_facility: DataFrame, members: DataFrame, *more: str) -> DataFrame:
    """Attach per-facility yearly totals to the regions their facility is enrolled in.

    Columns of ``members`` named in ``more`` tell regions apart too: members of
    several schemes get their totals from one pass over the events.
    """
    joined = per_facility.join(enrolled_members(members, *more), ["registry_id", "program"])
    return joined.groupBy(*more, "state", "district", "program", "event_type", "year").agg(
        F.sum("events").alias("events"),
        F.sum(F.col("amount").cast("decimal(38,3)")).cast("double").alias("amount"),
        F.sum("rows").alias("rows"))
