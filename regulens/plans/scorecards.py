"""Every figure of each region's scorecard, from one pass over the registry and the event feeds.

Facilities are placed in districts once and every feed is scanned once. What is
left after that are tables with a few rows per district, program and year; they
are written, and all sections are derived from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compliance_summaries as cs
from ..operators import legislators as leg
from ..operators import rankings as rk
from ..operators import series as se
from ..operators import trends as tr
from ..operators.regional import district_event_totals
from ..sources.sinks import written
from ..sources.tables import Tables
from .workspace import Workspace

KEY = ["level", "state", "district"]
SUMS = ("events", "rows")


def with_states(rows: DataFrame, keys: list[str], *sums: str) -> DataFrame:
    """District rows and, with an empty district, their sums for each state."""
    totals = [F.sum(F.col(c).cast("decimal(38,3)")).cast(rows.schema[c].dataType).alias(c) for c in sums]
    return rows.select("state", "district", *keys, *sums).unionByName(
        rows.groupBy("state", *keys).agg(*totals).select("state", F.lit("").alias("district"), *keys, *sums))


def _levelled(rows: DataFrame) -> DataFrame:
    """Rows keyed by state and district, with the level that an empty or null district stands for."""
    district = F.coalesce("district", F.lit(""))
    return rows.withColumn("district", district).withColumn("level", F.when(F.col("district") == "", "state").otherwise("district"))


def _section(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    return _levelled(rows).groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def scorecard_sections(tables: Tables, members: DataFrame, totals: DataFrame, counts: DataFrame, regions: DataFrame, focus_year: int = se.FOCUS_YEAR) -> list[DataFrame]:
    """One frame per section, each with a sorted list of figures for every district and state that has any.

    ``totals`` are yearly district totals over all feeds and ``counts`` enrolled
    facilities per district. Only the lists of recurring violators and of the worst
    facilities read ``members``.
    """
    every_count = with_states(counts, ["program"], "facilities")
    every_total = with_states(totals, ["program", "event_type", "year"], "events", "rows", "amount")
    every_region = regions.unionByName(regions.select("state", F.lit("").alias("district")).distinct())
    records = totals.where("event_type != 'emission'")

    rates = se.focus_year_rates(totals, counts, regions, focus_year)
    levels = [rates.where(F.col("level") == level) for level in ("state", "nation")]
    rates = (rates.where("level != 'nation'").join(levels[0].select("state", "program", "event_type", F.col("rate").alias("state_rate")), ["state", "program", "event_type"], "left")
             .join(levels[1].select("program", "event_type", F.col("rate").alias("nation_rate")), ["program", "event_type"], "left"))
    shares = cs.share_of_state(members, regions)
    recurring = cs.recurring_share(members, regions).where("level != 'nation'").join(
        shares.select("state", "district", "program", F.col("in_percent").alias("percent_of_state")), ["state", "district", "program"], "left")
    ranks = rk.state_grades(rk.state_ranks(records, counts, regions, focus_year)).withColumn("district", F.lit(""))
    grades = rk.grades(rk.district_percentiles(records, counts, regions, focus_year), ["state", "district"]).unionByName(ranks)
    worst = cs.worst_facilities(members).where(f"level != 'nation' and position <= {cs.SHOWN_K}").join(
        cs.top_with_overflow(members).groupBy("state", "district", "program").agg(F.max("more_ties").alias("more_ties")), ["state", "district", "program"], "left")
    trends = tr.trend_comparison(records, counts, tables.inflation_rates, focus_year).where("scope != 'nation'")
    trends = trends.withColumn("state", F.split("scope", "-")[0]).withColumn("district", F.coalesce(F.try_element_at(F.split("scope", "-"), F.lit(2)), F.lit("")))
    changes = tr.period_change(tr.change_series(every_total.where("event_type != 'emission'"), tables.inflation_rates), every_region)
    return [
        _section(every_count, "facilities", "program", "facilities"),
        _section(rates, "rates_per_1000", "program", "event_type", "rate", "state_rate", "nation_rate"),
        _section(recurring, "recurring", "program", "violators", "facilities", "percent", "percent_of_state"),
        _section(grades, "grades", "program", "metric", "score", "has_data", "grade"),
        _section(worst, "worst_facilities", "program", "position", "registry_id", "name", "quarters", "actions", "more_ties"),
        _section(se.event_series(totals, focus_year).where("level != 'nation'"), "yearly_events", "program", "event_type", "year", "events", "amount"),
        _section(trends, "trends", "program", "measure", "year", "per_facility"),
        _section(se.yearly_emissions(every_total), "emissions", "year", "amount"),
        _section(tr.real_penalties(every_total, tables.inflation_rates, focus_year), "penalties", "program", "year", "nominal", "real_thousands"),
        _section(changes, "changes", "program", "measure", "earlier", "change", "direction", "much", "verdict"),
        *_people(tables),
    ]


def _people(tables: Tables) -> list[DataFrame]:
    """Who represents a region, and on which committees they sit."""
    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("state", F.substring("seat", 1, 2)).withColumn("district", F.substring("seat", 3, 2))

    committees = leg.legislator_committees(tables.legislator_docs, tables.committee_docs)
    return [_section(placed(leg.legislators(tables.legislator_docs)), "legislators", "name", "party", "since_date", "bioguide_id", "official_url"),
            _section(placed(committees), "committees", "bioguide_id", "committee_name", "subcommittee_name", "rank")]


def region_scorecards(spark: SparkSession, base_dir: str, focus_year: int = se.FOCUS_YEAR) -> DataFrame:
    """One row for each district and state, with every figure of its scorecard in nested lists.

    Sections: facilities, rates per 1000 (beside the state's and the nation's),
    recurring violators, grades, worst facilities, yearly events, trends per
    facility, emissions, penalties in ``focus_year`` dollars, changes between
    periods, legislators and their committees. Water violations are those of
    discharge reports. A section without figures is null.
    """
    ws = Workspace(spark, base_dir)
    members = ws.members.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        regions = written(ws.regions, "regions")
        counts = written(ws.counts, "counts")
        totals = written(district_event_totals(ws.events(with_source=False), members), "totals")
        sections = scorecard_sections(ws.tables, members, totals, counts, regions, focus_year)
        return written(reduce(lambda cards, section: cards.join(section, KEY, "left"), sections), "scorecards")
    finally:
        members.unpersist()
