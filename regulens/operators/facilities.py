"""Facility-level operators over the facility registry.

The registry holds one wide row per facility. These operators filter it to the
active, located facilities, unpivot it into one row per program and count
non-compliant quarters. All are narrow transformations: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.compliance import (HISTORY_CHARS, HISTORY_PROGRAMS, PROGRAMS, flag_is_yes,
                                    is_active, noncompliant_quarters)

REGISTRY_ID_PATTERN = r"^[0-9]{12}$"


def active_registry(registry: DataFrame) -> DataFrame:
    """Registry rows of active facilities: flag exactly 'Y' and a stored point."""
    return registry.where(is_active())


def active_facilities(registry: DataFrame) -> DataFrame:
    """Active, located facilities with the sorted list of programs they are enrolled in."""
    enrolled = F.array(*[F.when(flag_is_yes(p.flag), F.lit(p.code)) for p in PROGRAMS])
    return active_registry(registry).select(
        "registry_id",
        F.col("fac_state").alias("state"),
        F.array_sort(F.filter(enrolled, lambda x: x.isNotNull())).alias("programs"),
    )


def _program_struct(p) -> Column:
    return F.struct(
        F.lit(p.code).alias("program"),
        flag_is_yes(p.flag).alias("enrolled"),
        (F.col(p.history) if p.history else F.lit(None).cast("string")).alias("history"),
        (F.col(p.actions) if p.actions else F.lit(None).cast("int")).alias("formal_actions"),
    )


def facility_programs(registry: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per facility and program with enrollment, history and formal actions.

    Rows that are not enrolled are kept: recurring-violator counts look at
    histories of facilities whether or not they are enrolled.
    """
    rows = F.inline(F.array(*[_program_struct(p) for p in PROGRAMS]))
    return registry.select("registry_id", *extra_columns, rows)


def noncompliant_quarters_by_program(registry: DataFrame) -> DataFrame:
    """Enrolled facility and program (CAA, CWA, RCRA) with its count of S/V quarters."""
    codes = [p.code for p in HISTORY_PROGRAMS]
    return (facility_programs(registry)
            .where(F.col("enrolled") & F.col("program").isin(codes))
            .select("registry_id", "program",
                    noncompliant_quarters("history").alias("quarters"),
                    F.length("history").cast("int").alias("history_length")))


def facility_quality_report(registry: DataFrame) -> DataFrame:
    """Per state, how many registry rows carry each defect that affects the summaries."""
    flags = ["fac_active_flag"] + [p.flag for p in PROGRAMS]
    odd_flag = F.lit(False)
    null_flag = F.lit(False)
    for f in flags:
        odd_flag = odd_flag | (F.col(f).isNotNull() & ~F.col(f).isin("Y", "N"))
        null_flag = null_flag | F.col(f).isNull()
    odd_history = F.lit(False)
    bad_char = f"[^{HISTORY_CHARS}]"
    for p in HISTORY_PROGRAMS:
        h = F.col(p.history)
        odd_history = odd_history | (h.isNotNull() & (
            (F.length(h) != p.history_length) | h.rlike(bad_char)))

    def n(cond: Column) -> Column:
        return F.count_if(cond)

    return (registry.groupBy(F.col("fac_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 n(F.col("wkb_geometry").isNull()).alias("no_point"),
                 n(F.col("fac_lat").isNull() | F.col("fac_long").isNull()).alias("no_coords"),
                 n(odd_flag).alias("odd_flag"),
                 n(null_flag).alias("null_flag"),
                 n(odd_history).alias("odd_history"),
                 n(F.col("fac_county").isNull()).alias("no_county")))


def canonical_facilities(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the registry into the canonical facility table and a rejects table.

    Returns ``(facilities, rejected)``. A row whose registry id is not twelve
    digits is rejected with a reason instead of being returned.
    """
    reason = (F.when(F.col("registry_id").isNull(), F.lit("missing registry_id"))
              .when(~F.col("registry_id").rlike(REGISTRY_ID_PATTERN),
                    F.lit("registry_id is not twelve digits")))
    tagged = registry.withColumn("_reason", reason)
    facilities = tagged.where(F.col("_reason").isNull()).select(
        "registry_id",
        F.col("fac_name").alias("name"),
        F.col("fac_state").alias("state"),
        F.col("fac_county").alias("county"),
        F.col("dfr_url").alias("url"),
        F.col("fac_lat").alias("lat"),
        F.col("fac_long").alias("lon"),
        is_active().alias("active"),
        (F.col("fac_lat").isNotNull() & F.col("fac_long").isNotNull()).alias("has_point"),
        F.col("fac_derived_cd113").alias("recorded_cd"),
    )
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        F.col("registry_id"), F.col("fac_state").alias("state"), F.col("_reason").alias("reason"))
    return facilities, rejected
