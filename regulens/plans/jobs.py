"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

Jobs read only the tables and feeds they need, so Catalyst prunes every other
column and file. Parameters (focus year, thresholds, lists) default to the
values the published reports use and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compliance_summaries as cs
from ..operators import facilities as fac
from ..operators import feed_checks as fc
from ..operators import legislators as leg
from ..operators import rankings as rk
from ..operators import regions as rg
from ..operators import representation as rp
from ..operators import responses as rs
from ..operators import series as se
from ..operators import site_records as sr
from ..operators import spatial as sp
from ..operators import targets as tg
from ..operators import trends as tr
from ..operators.events import FEEDS, canonical_events, event_quarantine, facility_event_totals, feed_events
from ..operators.regional import district_event_totals, with_values
from ..sources.tables import LoadedBefore, Tables
from .workspace import RECORD_FEEDS, TREND_FEEDS, Workspace

FOCUS_YEAR = se.FOCUS_YEAR
OUTLIER_THRESHOLD = 12000
PUBLISHED = "2025-03-20"


# Facilities and regions -------------------------------------------------------

def active_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active, located facilities with the programs they are enrolled in."""
    return fac.active_facilities(Tables(spark, base_dir).facility_registry)


def facility_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each facility as one row per program with enrollment, history and formal actions."""
    return fac.facility_programs(Tables(spark, base_dir).facility_registry)


def noncompliant_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-compliant quarters per enrolled facility and program."""
    return fac.noncompliant_quarters_by_program(Tables(spark, base_dir).facility_registry)


def facility_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, registry rows with each defect that affects the summaries."""
    return fac.facility_quality_report(Tables(spark, base_dir).facility_registry)


def ingest_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validated canonical facility table (rejected rows are returned by the store job)."""
    return fac.canonical_facilities(Tables(spark, base_dir).facility_registry)[0]


def district_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """District polygons flattened to one row per ring edge."""
    return sp.district_edges(Tables(spark, base_dir).district_shapes)


def assign_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-polygon assignment of active facilities to the districts of their state."""
    t = Tables(spark, base_dir)
    return sp.assign_districts(t.facility_registry, t.district_shapes)


def district_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box of each district and the mean point of the active facilities inside it."""
    t = Tables(spark, base_dir)
    return sp.district_extent(t.district_shapes, t.facility_registry)


def assign_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active facilities matched exactly to their state's corrected county names."""
    t = Tables(spark, base_dir)
    return rg.assign_counties(t.facility_registry, t.county_names)


def county_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded county names that match no corrected name, with the likely intended one."""
    t = Tables(spark, base_dir)
    return rg.county_mismatches(t.facility_registry, t.county_names)


def county_facility_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active enrolled facilities per county and program, zeros included."""
    t = Tables(spark, base_dir)
    return rg.county_facility_counts(t.facility_registry, t.county_names)


def region_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The region dimension: states, districts and counties."""
    t = Tables(spark, base_dir)
    return rg.region_list(t.district_shapes, t.county_names)


def observed_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """District numbers recorded on facilities of at-large states."""
    t = Tables(spark, base_dir)
    return rg.observed_districts(t.facility_registry, t.district_shapes)


# Facility-count summaries -----------------------------------------------------

def facility_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active enrolled facilities per district and program, zeros included."""
    return Workspace(spark, base_dir).counts


def facility_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility counts at district, state and nation level; higher levels sum districts."""
    counts = Workspace(spark, base_dir).counts
    rolled = (counts.groupingSets([["state", "district", "program"], ["state", "program"], ["program"]],
                                  "state", "district", "program")
              .agg(F.sum("facilities").alias("facilities"), F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "district").when(F.col("gid") == 2, "state").otherwise("nation")
    return rolled.select(level.alias("level"), "state", "district", "program",
                         F.col("facilities").cast("long").alias("facilities"))


def recurring_violators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring violators and enrolled facilities per district and program."""
    ws = Workspace(spark, base_dir)
    return cs.recurring_violators(ws.members, ws.regions)


def recurring_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring violators and their share of enrolled facilities at three levels."""
    ws = Workspace(spark, base_dir)
    return cs.recurring_share(ws.members, ws.regions)


def share_of_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's part of its state's recurring violators."""
    ws = Workspace(spark, base_dir)
    return cs.share_of_state(ws.members, ws.regions)


def noncompliance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolled facilities per district, program and number of non-compliant quarters."""
    return cs.noncompliance_histogram(Workspace(spark, base_dir).members)


def top_violators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty worst enrolled facilities per district and program."""
    return cs.top_violators(Workspace(spark, base_dir).members)


def worst_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities with a bad quarter from the district top lists, at three levels."""
    return cs.worst_facilities(Workspace(spark, base_dir).members)


def top_with_overflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten worst facilities per district and program with the count of unshown ties."""
    return cs.top_with_overflow(Workspace(spark, base_dir).members)


# Yearly event series ----------------------------------------------------------

def yearly_inspections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly inspections per district and program, gaps filled."""
    return se.yearly_counts(Workspace(spark, base_dir).totals(("inspection",)), "inspection")


def yearly_inspections_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly inspections per state and program from its districts' sums, gaps filled per state."""
    out = se.yearly_counts_by_state(Workspace(spark, base_dir).totals(("inspection",)), "inspection")
    return out.withColumnRenamed("events", "inspections")


def yearly_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly CAA and RCRA violations per district and program, gaps filled."""
    return se.yearly_counts(Workspace(spark, base_dir).totals(("violation",)), "violation",
                            se.VIOLATION_PROGRAMS)


def yearly_effluent_violations(spark: SparkSession, base_dir: str,
                               focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Yearly CWA effluent violations per district up to the focus year."""
    return se.yearly_effluent_violations(Workspace(spark, base_dir).totals(("effluent",)), focus_year)


def yearly_enforcements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly enforcement cases and penalty dollars per district and program."""
    return se.yearly_enforcements(Workspace(spark, base_dir).totals(("enforcement",)))


def yearly_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly greenhouse gas emissions per district."""
    return se.yearly_emissions(Workspace(spark, base_dir).totals(("emission",)))


def events_per_facility(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Focus-year inspections and violations per enrolled facility per district."""
    ws = Workspace(spark, base_dir)
    return se.events_per_facility(ws.totals(("inspection", "violation", "effluent")), ws.counts,
                                  focus_year)


def enforcement_per_facility(spark: SparkSession, base_dir: str,
                             focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Three-year enforcement cases and dollars per enrolled facility per district."""
    ws = Workspace(spark, base_dir)
    return se.enforcement_per_facility(ws.totals(("enforcement",)), ws.counts, focus_year)


def event_series(spark: SparkSession, base_dir: str, base_year: int = FOCUS_YEAR) -> DataFrame:
    """Yearly totals at three levels, per program and for all programs."""
    return se.event_series(Workspace(spark, base_dir).totals(RECORD_FEEDS), base_year)


# Rates --------------------------------------------------------------------------

def rate_per_1000(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Focus-year inspections and violations per 1000 facilities at three levels."""
    ws = Workspace(spark, base_dir)
    return se.focus_year_rates(ws.totals(("inspection", "violation")), ws.counts, ws.regions, focus_year)


def county_rate_per_1000(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Focus-year inspections and violations per 1000 facilities for counties, states and the nation.

    The district rate operator over the county scheme: each facility counts in
    the county its recorded county name matches; a state sums its counties.
    """
    t = Tables(spark, base_dir)
    ws = Workspace(spark, base_dir)
    members = rg.county_members(t.facility_registry, t.county_names)
    per_facility = facility_event_totals(ws.events(("inspection", "violation"), with_source=False))
    totals = (per_facility.where(F.col("year") == focus_year)
              .join(members, ["registry_id", "program"])
              .groupBy(F.col("state"), F.col("county").alias("district"), "program", "event_type", "year")
              .agg(F.sum("events").alias("events")))
    counts = (rg.county_facility_counts(t.facility_registry, t.county_names)
              .withColumnRenamed("county", "district"))
    regions = t.county_names.select(F.col("fac_state").alias("state"),
                                    F.col("county").alias("district")).distinct()
    rates = se.focus_year_rates(totals, counts, regions, focus_year)
    level = F.when(F.col("level") == "district", F.lit("county")).otherwise(F.col("level"))
    return rates.select(level.alias("level"), "state", F.col("district").alias("county"), "program",
                        "event_type", "rate")


def level_comparison(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Nation, state and district violation rates per 1000, rounded, side by side."""
    ws = Workspace(spark, base_dir)
    rates = se.focus_year_rates(ws.totals(("violation",)), ws.counts, ws.regions, focus_year,
                                types=(("violation", se.VIOLATION_PROGRAMS),))
    return rates.select("level", "state", "district", "program",
                        F.bround("rate", 0).cast("long").alias("rate"))


def all_region_rates(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Focus-year inspection and violation rates for every state and district, for export."""
    ws = Workspace(spark, base_dir)
    rates = se.focus_year_rates(ws.totals(("inspection", "violation")), ws.counts, ws.regions, focus_year)
    rows = rates.where(F.col("level") != "nation")
    district = F.coalesce(F.col("district"), F.lit(""))
    label = F.when(district == "", F.col("state")).otherwise(F.concat_ws("-", "state", "district"))
    return rows.select("state", district.alias("district"), label.alias("region_label"), "program",
                       "event_type", "rate")


def rate_outliers(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR,
                  threshold: int = OUTLIER_THRESHOLD) -> DataFrame:
    """Per level, the regions whose CWA violation rate per 1000 reaches the threshold."""
    ws = Workspace(spark, base_dir)
    totals = ws.totals(("effluent",))
    viol = (totals.where((F.col("year") == focus_year) & (F.col("program") == "CWA"))
            .select("state", "district", F.col("events").alias("violations")))
    cells = (ws.counts.where(F.col("program") == "CWA")
             .join(viol, ["state", "district"], "left"))
    rolled = (cells.groupingSets([["state", "district"], ["state"]], "state", "district")
              .agg(F.sum(F.coalesce("violations", F.lit(0))).alias("violations"),
                   F.sum("facilities").alias("facilities"), F.grouping("district").alias("g")))
    rate = F.when(F.col("facilities") > 0,
                  F.bround(F.lit(1000.0) * F.col("violations") / F.col("facilities"), 0)).otherwise(0.0)
    code = F.when(F.col("g") == 0, F.concat_ws("-", "state", "district")).otherwise(F.col("state"))
    flagged = rolled.select(F.when(F.col("g") == 0, "district").otherwise("state").alias("level"),
                            code.alias("code"), rate.alias("rate"))
    levels = spark.createDataFrame([("district",), ("state",)], "level string")
    hits = (flagged.where(F.col("rate") >= threshold).groupBy("level")
            .agg(F.array_join(F.array_sort(F.collect_list("code")), ", ").alias("regions"),
                 F.count(F.lit(1)).alias("count")))
    return (levels.join(hits, "level", "left")
            .select("level", F.coalesce("regions", F.lit("")).alias("regions"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine rates per 1000 facilities for every district and state in each year."""
    ws = Workspace(spark, base_dir)
    return rk.rate_matrix(ws.totals(("inspection", "violation", "effluent", "enforcement")),
                          ws.counts, ws.regions)


def five_year_rates(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Five-year mean rates per 1000 facilities for districts and states."""
    ws = Workspace(spark, base_dir)
    return rk.five_year_rates(ws.totals(("inspection", "violation", "effluent", "enforcement")),
                              ws.counts, ws.regions, focus_year)


# Rankings -----------------------------------------------------------------------

def _ranking_totals(ws: Workspace) -> DataFrame:
    return ws.totals(("inspection", "violation", "effluent", "enforcement"))


def state_ranks(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """States ranked on violation rate and violations per inspection and per enforcement."""
    ws = Workspace(spark, base_dir)
    return rk.state_ranks(_ranking_totals(ws), ws.counts, ws.regions, focus_year)


def region_percentiles(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Nationwide percentiles of every district on the three ranking metrics."""
    ws = Workspace(spark, base_dir)
    return rk.district_percentiles(_ranking_totals(ws), ws.counts, ws.regions, focus_year)


def state_grades(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Letter grades of every state on its nine ranks among states."""
    ws = Workspace(spark, base_dir)
    return rk.state_grades(rk.state_ranks(_ranking_totals(ws), ws.counts, ws.regions, focus_year))


def district_grades(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Scores 0-100 and letter grades of every district on the nine percentiles."""
    ws = Workspace(spark, base_dir)
    pct = rk.district_percentiles(_ranking_totals(ws), ws.counts, ws.regions, focus_year)
    return rk.grades(pct, ["state", "district"])


def grade_corrections(spark: SparkSession, base_dir: str, published: str = PUBLISHED, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """District grades that records loaded since the scorecards were ``published`` have changed."""
    ws = Workspace(spark, base_dir)

    def graded(totals: DataFrame) -> DataFrame:
        return rk.grades(rk.district_percentiles(totals, ws.counts, ws.regions, focus_year), ["state", "district"])

    before = canonical_events(LoadedBefore(spark, base_dir, published), TREND_FEEDS, with_source=False)
    return rp.grade_corrections(graded(district_event_totals(before, ws.members)), graded(ws.totals(TREND_FEEDS)))


def county_percentiles(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR,
                       years: int = 5) -> DataFrame:
    """Nationwide percentiles of every county on the three ranking metrics."""
    t = Tables(spark, base_dir)
    ws = Workspace(spark, base_dir)
    members = rg.county_members(t.facility_registry, t.county_names)
    per_facility = facility_event_totals(ws.events(("inspection", "violation", "effluent", "enforcement"),
                                                   with_source=False))
    events = (per_facility.where(F.col("year").between(focus_year - years + 1, focus_year))
              .join(members, ["registry_id", "program"])
              .groupBy("state", "county", "program", "event_type").agg(F.sum("events").alias("events")))
    counts = (rg.county_facility_counts(t.facility_registry, t.county_names)
              .where(F.col("program").isin(list(se.EVENT_PROGRAMS))))
    grid = with_values(counts, "event_type", rk.MATRIX_TYPES)
    wide = (grid.join(events, ["state", "county", "program", "event_type"], "left")
            .select("state", "county", "program", "event_type",
                    F.coalesce("events", F.lit(0)).alias("events"), "facilities"))
    return rk.region_percentiles(rk.ranking_metrics(wide, ["state", "county"], years),
                                 ["state", "county"])


# Money and trends ---------------------------------------------------------------

def inflation_factors(spark: SparkSession, base_dir: str, base_year: int = FOCUS_YEAR) -> DataFrame:
    """Factors turning each year's dollars into base-year dollars."""
    return tr.inflation_factors(Tables(spark, base_dir).inflation_rates, base_year)


def real_penalties(spark: SparkSession, base_dir: str, base_year: int = FOCUS_YEAR) -> DataFrame:
    """Yearly penalty totals per district and program in base-year dollars."""
    ws = Workspace(spark, base_dir)
    return tr.real_penalties(ws.totals(("enforcement",)), ws.tables.inflation_rates, base_year)


def trend_comparison(spark: SparkSession, base_dir: str, target_year: int = FOCUS_YEAR) -> DataFrame:
    """Yearly inspections, violations, cases and fines per current facility, in every scope."""
    ws = Workspace(spark, base_dir)
    return tr.trend_comparison(ws.totals(TREND_FEEDS), ws.counts, ws.tables.inflation_rates, target_year)


def caa_violations_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide trend table: year, 'nation' and one column per registry state of CAA violations."""
    t = Tables(spark, base_dir)
    registry = t.facility_registry.select("registry_id", F.col("fac_state").alias("state"))
    # Violations are counted per facility and year before the registry join,
    # so a facility holding a third of all rows meets the join as one row per year.
    per_facility = (feed_events(t.violation_records, "violation").where(F.col("program") == "CAA")
                    .groupBy("registry_id", "year").agg(F.count(F.lit(1)).alias("n")))
    events = per_facility.join(registry, "registry_id")
    # The state list is a bounded dimension (one value per state) that names the columns.
    states = sorted(r[0] for r in registry.select("state").distinct().collect() if r[0] is not None)
    per_state = (events.groupBy("year").pivot("state", states)
                 .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double")))
    nation = events.groupBy("year").agg(F.sum("n").cast("double").alias("nation"))
    return nation.join(per_state, "year").select("year", "nation", *states)


def trend_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide CAA violation trend table as long (year, variable, value) rows."""
    return tr.trend_long(caa_violations_wide(spark, base_dir))


def yearly_by_administration(spark: SparkSession, base_dir: str) -> DataFrame:
    """National violations and inspections per administration period."""
    t = Tables(spark, base_dir)
    ids = t.facility_registry.select("registry_id")
    parts = [feed_events(t.read(FEEDS[k].table), k) for k in ("inspection", "violation")]
    # Summed per facility first, so the registry semi-join sees one row per facility, type and year.
    per_facility = (parts[0].unionByName(parts[1])
                    .groupBy("registry_id", "event_type", "year").agg(F.sum("n").alias("n")))
    events = per_facility.join(ids, "registry_id", "left_semi")
    yearly = events.groupBy("event_type", "year").agg(F.sum("n").alias("events"))
    return tr.yearly_by_administration(yearly)


def period_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of each district's yearly means between earlier and later periods."""
    ws = Workspace(spark, base_dir)
    return tr.period_change(tr.change_series(ws.totals(TREND_FEEDS), ws.tables.inflation_rates), ws.regions)


# Feeds ---------------------------------------------------------------------------

def _frames(t: Tables, kinds) -> dict:
    return {k: t.read(FEEDS[k].table) for k in kinds}


def ingest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The canonical long event table over all five feeds."""
    return Workspace(spark, base_dir).events()


def event_date_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows whose date gives no year, with the reason."""
    return event_quarantine(Tables(spark, base_dir))


def duplicate_event_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra copies of exactly repeated rows per feed and load date."""
    t = Tables(spark, base_dir)
    out = None
    for name in ("inspection_records", "violation_records", "penalty_records", "effluent_reports",
                 "ghg_reports"):
        d = fc.duplicate_rows(t.read(name), name)
        out = d if out is None else out.unionByName(d)
    return out


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late rows arrive after their event date, per feed and year."""
    return fc.late_records(_frames(Tables(spark, base_dir), fc.DATED_FEEDS))


def facilities_with_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct permits with an event per state, program, type and year."""
    t = Tables(spark, base_dir)
    return fc.facilities_with_events(_frames(t, fc.DATED_FEEDS), t.facility_registry)


def approx_permits_with_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct permits with an inspection per state, program and year."""
    t = Tables(spark, base_dir)
    return fc.approx_permits_with_events(t.inspection_records, t.facility_registry)


def penalty_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of penalty amounts per program and year."""
    return fc.penalty_quantiles(Tables(spark, base_dir).penalty_records)


def attach_registry_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalty permit ids mapped to facilities through the crosswalk, with a status."""
    t = Tables(spark, base_dir)
    return fc.attach_registry_id(t.penalty_records, t.permit_links)


# Legislators ---------------------------------------------------------------------

def load_legislators(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per legislator with seat, tenure start, party and links."""
    return leg.legislators(Tables(spark, base_dir).legislator_docs)


def load_committees(spark: SparkSession, base_dir: str, included=()) -> DataFrame:
    """One row per committee with the report inclusion flag."""
    return leg.committees(Tables(spark, base_dir).committee_docs, included)


def load_subcommittees(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per subcommittee."""
    return leg.subcommittees(Tables(spark, base_dir).committee_docs)


def load_committee_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per committee or subcommittee membership."""
    return leg.committee_members(Tables(spark, base_dir).committee_docs)


def valid_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real districts from the representatives' current seats."""
    return leg.valid_districts(Tables(spark, base_dir).legislator_docs)


def legislator_committees(spark: SparkSession, base_dir: str, district_committees=None) -> DataFrame:
    """Committee and subcommittee memberships of each seat's legislators."""
    t = Tables(spark, base_dir)
    return leg.legislator_committees(t.legislator_docs, t.committee_docs, district_committees)


def tenure_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events in each legislator's district or state since the current tenure began."""
    ws = Workspace(spark, base_dir)
    return rp.tenure_record(ws.tables.legislator_docs, ws.totals(TREND_FEEDS))


def committee_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities and recent events of all districts that a committee's members represent."""
    ws = Workspace(spark, base_dir)
    return rp.committee_scorecard(ws.tables.committee_docs, ws.tables.legislator_docs, ws.totals(TREND_FEEDS), ws.counts, ws.regions)


def redistricted_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities and recent events of each old district by the new districts they are in now."""
    ws = Workspace(spark, base_dir)
    return rp.redistricted_record(ws.members, ws.registry, facility_event_totals(ws.events(TREND_FEEDS, with_source=False)))


# Single sites -------------------------------------------------------------------

def enforcement_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how soon an enforcement case follows a violation, per state, program and year."""
    t = Tables(spark, base_dir)
    return rs.enforcement_response(t.violation_records, t.effluent_reports, t.penalty_records, t.facility_registry)


def penalty_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations in the three years before and after enforcement cases, with and without a fine."""
    t = Tables(spark, base_dir)
    return rs.penalty_effect(t.violation_records, t.effluent_reports, t.penalty_records)


def registry_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities that appeared, disappeared or changed since the previous registry extract."""
    t = Tables(spark, base_dir)
    return sr.registry_changes(t.facility_registry, t.facility_registry_previous)


def facility_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full enforcement record of every facility in each of its programs."""
    t = Tables(spark, base_dir)
    return sr.facility_history(t.facility_registry, t.inspection_records, t.violation_records, t.effluent_reports, t.penalty_records)


def linked_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility ids grouped by the permits they share, so that a site can be counted once."""
    return sr.linked_facilities(Tables(spark, base_dir).permit_links)


def burden_map(spark: SparkSession, base_dir: str, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Facilities, repeat violators and five years of violations, fines and emissions per quarter-degree cell."""
    ws = Workspace(spark, base_dir)
    totals = facility_event_totals(ws.events(("violation", "effluent", "enforcement", "emission"), with_source=False))
    return sr.burden_map(ws.registry, totals, focus_year - 4, focus_year)


def inspection_targets(spark: SparkSession, base_dir: str, year: int = FOCUS_YEAR) -> DataFrame:
    """Facilities by their chance of violating in ``year``, learned from what was known when it began."""
    t = Tables(spark, base_dir)
    known = facility_event_totals(canonical_events(LoadedBefore(spark, base_dir, f"{year}-01-01"), TREND_FEEDS, with_source=False))
    violations = canonical_events(t, ("violation", "effluent"), with_source=False).where(F.col("year") == year)
    outcome = violations.where("n > 0").select("registry_id", "program").distinct()
    return tg.inspection_targets(t.facility_registry, known, outcome, year)
