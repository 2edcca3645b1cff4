"""Records of single sites: what changed in the registry, each facility's history, sites registered twice, a map grid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.compliance import HISTORY_PROGRAMS, PROGRAMS, RECURRING_QUARTERS, flag_is_yes, noncompliant_quarters
from ..functions.dates import mdy_date
from .components import connected_components
from .events import FEEDS, distinct_rows, effluent_total, exact_sum, penalty_amount
from .facilities import active_registry, facility_programs

CELLS_PER_DEGREE = 4


def registry_changes(today: DataFrame, before: DataFrame, key: str = "registry_id", place: str = "fac_state") -> DataFrame:
    """Facilities that appeared, disappeared or changed between two registry extracts.

    Compares the columns that both have, nulls as equal; ``changed_columns`` names
    the differing ones of a facility that is in both.
    """
    shared = sorted(set(today.columns) & set(before.columns) - {key})
    # A side's marker is null where the join found no partner there.
    both = (today.select(key, F.lit(True).alias("now"), F.struct(*shared).alias("new"))
            .join(before.select(key, F.lit(True).alias("then"), F.struct(*shared).alias("old")), key, "full"))
    differing = F.filter(F.array(*[F.when(~F.col("new")[c].eqNullSafe(F.col("old")[c]), F.lit(c)) for c in shared]), lambda c: c.isNotNull())
    change = F.when(F.col("then").isNull(), "added").when(F.col("now").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return (both.select(key, F.when(F.col("now"), F.col("new")[place]).otherwise(F.col("old")[place]).alias("state"), change.alias("change"),
                        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where("change is not null"))


def _record(rows: DataFrame, program, **values: Column) -> DataFrame:
    """Rows of one feed as columns of a facility's record; what the feed does not tell is null."""
    kinds = {"inspections": "long", "last_inspection": "date", "violations": "long", "cases": "long", "fines": "double", "last_case": "date"}
    return rows.select("registry_id", program.alias("program"), *[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])


def facility_history(registry: DataFrame, inspections: DataFrame, violations: DataFrame, effluent: DataFrame, penalties: DataFrame) -> DataFrame:
    """Inspections, violations, cases and fines of every facility in each program it is enrolled in, zeros included.

    All feeds meet in one aggregate per facility and program, whose first step
    runs before the shuffle. Undated events count, too; water violations are those
    that discharge reports count.
    """
    one, program = F.lit(1), F.col("program")
    parts = [
        _record(distinct_rows(inspections, FEEDS["inspection"]), program, inspections=one, last_inspection=mdy_date("activity_date")),
        _record(distinct_rows(violations, FEEDS["violation"]).where("program != 'CWA'"), program, violations=one),
        _record(distinct_rows(effluent, FEEDS["effluent"]), F.lit("CWA"), violations=effluent_total()),
        _record(distinct_rows(penalties, FEEDS["enforcement"]), program, cases=one, fines=penalty_amount(), last_case=mdy_date("settlement_date")),
    ]
    totals = reduce(DataFrame.unionByName, parts).groupBy("registry_id", "program").agg(
        *[F.sum(c).alias(c) for c in ("inspections", "violations", "cases")], exact_sum("fines").alias("fines"), F.max("last_inspection").alias("last_inspection"), F.max("last_case").alias("last_case"))
    enrolled = facility_programs(registry).where(F.col("enrolled") & (program != "GHG")).select("registry_id", "program")
    zero = lambda name, kind: F.coalesce(F.col(name), F.lit(0).cast(kind)).alias(name)
    return enrolled.join(totals, ["registry_id", "program"], "left").select(
        "registry_id", "program", zero("inspections", "long"), "last_inspection", zero("violations", "long"), zero("cases", "long"), zero("fines", "double"), "last_case")


def linked_facilities(permits: DataFrame) -> DataFrame:
    """Facility ids that share permits, directly or through others, as groups named by their smallest id.

    Each permit links its facilities to the smallest of them, so a permit of many
    facilities gives as many links, not all their pairs.
    """
    pairs = permits.select("pgm_id", "program", "registry_id").distinct()
    links = pairs.join(pairs.groupBy("pgm_id", "program").agg(F.min("registry_id").alias("b")), ["pgm_id", "program"]).select(F.col("registry_id").alias("a"), "b")
    groups = connected_components(links).withColumnRenamed("node", "registry_id")
    named = pairs.select("registry_id").distinct().join(groups, "registry_id", "left").select("registry_id", F.coalesce("component", "registry_id").alias("group_id"))
    return named.join(named.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("registry_id", "group_id", "group_size")


def burden_map(registry: DataFrame, totals: DataFrame, first_year: int, last_year: int, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Facilities, repeat violators, violations, fines and emissions in each cell of a map grid.

    ``totals`` are yearly event totals per facility (see ``facility_event_totals``);
    they count for active facilities enrolled in the event's program. A cell has a
    row if an active facility with coordinates lies in it.
    """
    cell = [F.floor(F.col(c) * per_degree).cast("int").alias(name) for c, name in (("fac_long", "cell_x"), ("fac_lat", "cell_y"))]
    repeats = reduce(Column.__or__, [F.coalesce(noncompliant_quarters(p.history), F.lit(0)) >= RECURRING_QUARTERS for p in HISTORY_PROGRAMS])
    programs = F.filter(F.array(*[F.when(flag_is_yes(p.flag), F.lit(p.code)) for p in PROGRAMS]), lambda p: p.isNotNull())
    sites = active_registry(registry).where("fac_long is not null and fac_lat is not null").select("registry_id", *cell, repeats.alias("repeats"), programs.alias("programs"))
    amount = lambda kind: F.when(F.col("event_type") == kind, F.col("amount"))
    # One row for each facility, whose events are summed over the years before they meet the registry.
    records = (totals.where(F.col("year").between(first_year, last_year)).groupBy("registry_id", "program")
               .agg(F.sum(F.when(F.col("event_type") == "violation", F.col("events"))).alias("violations"), exact_sum(amount("enforcement"), 3).alias("fines"), exact_sum(amount("emission"), 3).alias("emissions"))
               .groupBy("registry_id").agg(F.collect_list(F.struct("program", "violations", "fines", "emissions")).alias("records")))
    zero = F.lit(0).cast("decimal(38,3)")

    def added(name: str, kind: str) -> Column:
        mine = F.filter("records", lambda r: F.array_contains("programs", r["program"]) & r[name].isNotNull())
        return F.coalesce(F.aggregate(mine, F.lit(0).cast(kind), lambda total, r: (total + r[name].cast(kind)).cast(kind)), F.lit(0).cast(kind)).alias(name)

    per_site = sites.join(records, "registry_id", "left").select("cell_x", "cell_y", "repeats", added("violations", "long"), added("fines", "decimal(38,3)"), added("emissions", "decimal(38,3)"))
    return per_site.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("facilities"), F.count_if("repeats").alias("violators"), F.sum("violations").alias("violations"),
        *[F.coalesce(F.sum(c), zero).cast("double").alias(c) for c in ("fines", "emissions")])
