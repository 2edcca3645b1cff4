"""Whole jobs that write: the summary store, rankings, refreshes, exports and ingests.

Each job computes every region at once and writes its result through
:class:`~regulens.sources.sinks.VersionedStore` or plain Parquet/CSV/JSON
writers, then returns what it wrote, read back from storage. Output folders
are arguments; when none is given the job writes under the session's shared
checkpoint folder.

Shared intermediates (members, facility counts, event totals) are persisted once
per job because several tables reuse them, and unpersisted at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import mdy_year
from ..operators import compliance_summaries as cs
from ..operators import rankings as rk
from ..operators import series as se
from ..operators.events import EVENT_COLUMNS, canonical_events, event_quarantine, facility_event_totals
from ..operators.facilities import canonical_facilities
from ..operators.regional import district_facility_counts, region_event_totals, region_members
from ..operators.regions import assign_counties
from ..operators.spatial import facility_districts, numeric_districts
from ..sources.sinks import VersionedStore, new_path, upsert
from ..sources.tables import SCHEMAS, Tables, table_path
from . import jobs
from .workspace import ALL_FEEDS

SCHEMES = {"district": "Congressional District", "county": "County"}
SUMMARY_TABLES = ("active_facilities", "recurring_violations", "inspections", "violations",
                  "enforcements", "ghg_emissions", "per_fac", "enf_per_fac",
                  "violations_by_facilities", "non_compliants")
RANKING_TABLES = ("rate_matrix", "five_year_rates", "state_ranks", "region_percentiles")


class SchemeFrames:
    """Members, regions, facility counts and event totals of one region scheme."""

    def __init__(self, members: DataFrame, regions: DataFrame, totals: DataFrame):
        self.members = members
        self.regions = regions
        self.counts = district_facility_counts(members, regions).persist(StorageLevel.MEMORY_AND_DISK)
        self.totals = totals

    def release(self):
        self.counts.unpersist()
        self.members.unpersist()


def _schemes(tables: Tables, state: str | None = None) -> tuple[dict[str, SchemeFrames], DataFrame]:
    """The frames of both schemes, and the persisted event totals that they share.

    The events are by far the largest input. They are brought together with the
    members of both schemes in one join, so that they are shuffled and sorted once.
    """
    registry = tables.facility_registry
    shapes = tables.district_shapes
    counties = tables.county_names
    if state is not None:
        registry = registry.where(F.col("fac_state") == state)
        shapes = shapes.where(F.col("state") == state)
        counties = counties.where(F.col("fac_state") == state)
    active = (registry.where((F.col("fac_active_flag") == "Y") & F.col("wkb_geometry").isNotNull())
              .select("registry_id", F.col("fac_state").alias("state"),
                      F.col("fac_long").alias("lon"), F.col("fac_lat").alias("lat")))
    district_places = facility_districts(active, shapes)
    county_places = assign_counties(registry, counties).withColumnRenamed("county", "district")
    events = canonical_events(tables, ALL_FEEDS, with_source=False)
    if state is not None:
        events = events.join(registry.select("registry_id"), "registry_id", "left_semi")
    county_regions = counties.select(F.col("fac_state").alias("state"),
                                     F.col("county").alias("district")).distinct()
    members = {scheme: region_members(registry, places).persist(StorageLevel.MEMORY_AND_DISK)
               for scheme, places in (("district", district_places), ("county", county_places))}
    regions = {"district": numeric_districts(shapes), "county": county_regions}
    both = reduce(DataFrame.unionByName, (m.withColumn("scheme", F.lit(scheme)) for scheme, m in members.items()))
    totals = region_event_totals(facility_event_totals(events), both, "scheme").persist(StorageLevel.MEMORY_AND_DISK)
    return {scheme: SchemeFrames(m, regions[scheme], totals.where(F.col("scheme") == scheme).drop("scheme"))
            for scheme, m in members.items()}, totals


def _keyed(df: DataFrame, scheme: str) -> DataFrame:
    """Prefix the region key (scheme, region_type, state, region) and drop ``district``."""
    rest = [c for c in df.columns if c not in ("state", "district")]
    return df.select(F.lit(scheme).alias("scheme"), F.lit(SCHEMES[scheme]).alias("region_type"),
                     "state", F.col("district").alias("region"), *rest)


def summary_tables(frames: dict[str, SchemeFrames], focus_year: int = se.FOCUS_YEAR) -> dict:
    """The ten fact tables for both schemes."""
    out: dict[str, DataFrame] = {}

    def add(name, df):
        out[name] = df if name not in out else out[name].unionByName(df)

    for scheme, f in frames.items():
        add("active_facilities", _keyed(f.counts, scheme))
        add("recurring_violations", _keyed(cs.recurring_violators(f.members, f.regions), scheme))
        add("inspections", _keyed(se.yearly_counts(f.totals, "inspection"), scheme))
        cwa = (se.yearly_effluent_violations(f.totals, focus_year)
               .select("state", "district", F.lit("CWA").alias("program"), "year",
                       F.col("violations").alias("events")))
        add("violations", _keyed(se.yearly_counts(f.totals, "violation", se.VIOLATION_PROGRAMS)
                                 .unionByName(cwa), scheme))
        add("enforcements", _keyed(se.yearly_enforcements(f.totals), scheme))
        add("ghg_emissions", _keyed(se.yearly_emissions(f.totals), scheme))
        add("per_fac", _keyed(se.events_per_facility(f.totals, f.counts, focus_year), scheme))
        add("enf_per_fac", _keyed(se.enforcement_per_facility(f.totals, f.counts, focus_year), scheme))
        add("violations_by_facilities", _keyed(cs.noncompliance_histogram(f.members), scheme))
        add("non_compliants", _keyed(cs.top_violators(f.members), scheme))
    return out


def build_summaries(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                    focus_year: int = se.FOCUS_YEAR) -> DataFrame:
    """Raw tables to the ten per-region fact tables for districts and counties, as a new version."""
    store = VersionedStore(spark, store_dir or new_path(spark, "summaries"))
    frames, totals = _schemes(Tables(spark, base_dir))
    try:
        store.commit(summary_tables(frames, focus_year), "build_summaries")
    finally:
        for f in frames.values():
            f.release()
        totals.unpersist()
    return store.manifest()


def stored_totals(store: VersionedStore, scheme: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Yearly event totals, facility counts and regions of one scheme from the stored fact tables."""
    def facts(name: str, event_type: str, events: str) -> DataFrame:
        return store.read(name).where(F.col("scheme") == scheme).select(
            "state", F.col("region").alias("district"), "program", F.lit(event_type).alias("event_type"), "year", F.col(events).alias("events"))

    totals = facts("inspections", "inspection", "events").unionByName(facts("violations", "violation", "events")).unionByName(
        facts("enforcements", "enforcement", "cases"))
    counts = store.read("active_facilities").where(F.col("scheme") == scheme).select("state", F.col("region").alias("district"), "program", "facilities")
    return totals, counts, counts.select("state", "district").distinct()


def ranking_tables(store: VersionedStore, focus_year: int = se.FOCUS_YEAR) -> dict[str, DataFrame]:
    """The ranking tables of both schemes from the stored fact tables, up to the focus year."""
    out: dict[str, DataFrame] = {}
    for scheme in SCHEMES:
        facts = stored_totals(store, scheme)
        keyed = {"rate_matrix": rk.rate_matrix(*facts, last_year=focus_year), "five_year_rates": rk.five_year_rates(*facts, focus_year),
                 "region_percentiles": rk.district_percentiles(*facts, focus_year)}
        for name, df in keyed.items():
            df = df.withColumn("scheme", F.lit(scheme))
            out[name] = df if name not in out else out[name].unionByName(df)
    out["state_ranks"] = rk.state_ranks(*stored_totals(store, "district"), focus_year)
    return out


def build_rankings(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                   focus_year: int = se.FOCUS_YEAR) -> DataFrame:
    """Five-year rates, state ranks and district and county percentiles, from a store's fact tables.

    The rankings join the fact tables in a new version of the store. Only a store
    without fact tables has them built from the raw tables first.
    """
    store = VersionedStore(spark, store_dir or new_path(spark, "summaries"))
    if "active_facilities" not in store.tables():
        build_summaries(spark, base_dir, store.root, focus_year)
    store.commit(ranking_tables(store, focus_year), "build_rankings", keep=SUMMARY_TABLES)
    return store.manifest().where(F.col("table").isin(*RANKING_TABLES))


def refresh_state(spark: SparkSession, base_dir: str, store_dir: str, state: str,
                  focus_year: int = se.FOCUS_YEAR) -> int:
    """Recompute one state's summaries; only that state's rows are written.

    A state whose facilities disappeared has no rows in the new version. Ranking
    tables are left out of it, since they compare all states.
    """
    store = VersionedStore(spark, store_dir)
    frames, totals = _schemes(Tables(spark, base_dir), state=state)
    try:
        fresh = summary_tables(frames, focus_year)
        if all(f.members.isEmpty() for f in frames.values()):
            fresh = {name: df.limit(0) for name, df in fresh.items()}
        return store.commit(fresh, f"refresh {state}", state=state)
    finally:
        for f in frames.values():
            f.release()
        totals.unpersist()


def refresh_state_summaries(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                            state: str | None = None) -> DataFrame:
    """Rerun one state's summaries in a store (built first when none is given)."""
    if store_dir is None:
        store_dir = new_path(spark, "summaries")
        build_summaries(spark, base_dir, store_dir)
    if state is None:
        state = (Tables(spark, base_dir).facility_registry
                 .agg(F.min("fac_state").alias("s")).first()["s"])
    refresh_state(spark, base_dir, store_dir, state)
    return VersionedStore(spark, store_dir).manifest()


COUNT_KEYS = ["loaded_on", "state", "program", "year"]


def add_loaded_inspections(store: VersionedStore, inspections: DataFrame, registry: DataFrame) -> DataFrame:
    """Bring the stored inspection counts up to date with the rows loaded since the last run.

    Counts are kept by the day their rows were loaded. Copies of a row share that
    day, so a run reads only rows from the last stored day on and replaces the
    counts of the days it read; running it again changes nothing. Returns the
    inspections per state, program and year.
    """
    stored = store.read("inspection_counts") if "inspection_counts" in store.tables() else None
    last = stored.agg(F.max("loaded_on")).first()[0] if stored else None
    if last:
        inspections = inspections.where(F.col("loaded_at") >= F.lit(last).cast("timestamp_ntz"))
    per_facility = (inspections.select("activity_id", "registry_id", "program", mdy_year("activity_date").alias("year"), F.to_date("loaded_at").alias("loaded_on"))
                    .distinct().where("year is not null").groupBy("registry_id", "program", "year", "loaded_on").agg(F.count("*").alias("n")))
    fresh = (per_facility.join(registry.select("registry_id", F.col("fac_state").alias("state")), "registry_id")
             .groupBy(*COUNT_KEYS).agg(F.sum("n").alias("inspections")))
    store.commit({"inspection_counts": upsert(stored, fresh, COUNT_KEYS) if stored else fresh}, "inspections loaded", partition_by=())
    return store.read("inspection_counts").groupBy("state", "program", "year").agg(F.sum("inspections").alias("inspections"))


def upsert_summary(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Inspections per state, program and year, kept in a store and updated from newly loaded rows.

    A new store first gets what was loaded up to a year before the last load.
    """
    t = Tables(spark, base_dir)
    store = VersionedStore(spark, store_dir or new_path(spark, "counts"))
    if not store.tables():
        cutoff = t.inspection_records.agg(F.date_sub(F.to_date(F.max("loaded_at")), 365)).first()[0]
        add_loaded_inspections(store, t.inspection_records.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), t.facility_registry)
    return add_loaded_inspections(store, t.inspection_records, t.facility_registry)


def export_rates(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 focus_year: int = se.FOCUS_YEAR) -> DataFrame:
    """Write state and district focus-year rates as CSV with a header and as JSON Lines.

    Each region has nine rates: inspections, violations and enforcement for each
    of the three programs. Returns the number of rows of each written table.
    """
    out_dir = out_dir or new_path(spark, "export")
    # The small rate table is written once, so that its pipeline runs once for all files.
    rates = _replaced(spark, "rates", jobs.rate_matrix(spark, base_dir).where(F.col("year") == focus_year), None)
    parts = {"state_rates": rates.where(F.col("level") == "state").drop("level", "district"),
             "district_rates": rates.where(F.col("level") == "district").drop("level")}
    for name, df in parts.items():
        ordered = df.orderBy(*df.columns[:-2]).coalesce(1)
        ordered.write.mode("errorifexists").option("header", True).csv(f"{out_dir}/csv/{name}")
        ordered.write.mode("errorifexists").json(f"{out_dir}/json/{name}")
    csv = (spark.read.option("header", True).csv(f"{out_dir}/csv/*")
           .select(F.regexp_extract(F.col("_metadata.file_path"), r"/csv/([^/]+)/", 1).alias("table"),
                   F.lit("csv").alias("format")))
    js = (spark.read.json(f"{out_dir}/json/*")
          .select(F.regexp_extract(F.col("_metadata.file_path"), r"/json/([^/]+)/", 1).alias("table"),
                  F.lit("json").alias("format")))
    return csv.unionByName(js).groupBy("table", "format").agg(F.count(F.lit(1)).alias("rows"))


# Table name from a file name: the folder or file stem before the part suffix.
TABLE_NAME_PATTERN = r"([A-Za-z][A-Za-z0-9_]*?)(?:[-_]part[-_][0-9].*|[-_][0-9]+)?\.(?:csv|tsv|txt)(?:\.(?:gz|bz2|deflate|snappy|lz4|zst))?$"


def scan_csv_folder(spark: SparkSession, folder: str, pattern: str = TABLE_NAME_PATTERN,
                    sep: str = ",") -> dict[str, DataFrame]:
    """One frame for each table in a folder tree of delimited files, plain or compressed, by table name.

    The table name is the parent folder's name for Spark part files and the
    pattern's first group on the file name otherwise. Files of one table share
    a header; tables keep their own columns. Only file names reach the driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.{csv,tsv,txt}{,.gz,.bz2,.deflate,.snappy,.lz4,.zst}").load(folder).select("path"))
    file_name = F.substring_index("path", "/", -1)
    name = F.when(file_name.startswith("part-"), F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)) \
        .otherwise(F.regexp_extract(file_name, pattern, 1))
    tables = files.groupBy(name.alias("table")).agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return {r.table: spark.read.option("header", True).option("sep", sep).csv(r.paths)
            for r in tables.orderBy("table").collect()}


def csv_folder_scan(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Rows of every table in a folder of exported summaries (exported first when no folder is given).

    Tables differ in their columns, so each row is a JSON ``record`` beside its table's name.
    """
    if folder is None:
        folder = new_path(spark, "export")
        export_rates(spark, base_dir, folder)
        folder = f"{folder}/csv"
    rows = spark.createDataFrame([], "table string, record string")
    for name, df in scan_csv_folder(spark, folder).items():
        rows = rows.union(df.select(F.lit(name), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})))
    return rows


def ingest_facilities(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the registry, write the facility table and its rejects, return the table."""
    out_dir = out_dir or new_path(spark, "facilities")
    facilities, rejected = canonical_facilities(Tables(spark, base_dir).facility_registry)
    store = VersionedStore(spark, out_dir)
    store.commit({"facilities": facilities, "rejected": rejected}, "ingest_facilities", partition_by=())
    return store.read("facilities")


def ingest_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the canonical event table partitioned by year and its quarantine; return the events."""
    out_dir = out_dir or new_path(spark, "events")
    t = Tables(spark, base_dir)
    events = canonical_events(t, ALL_FEEDS)
    store = VersionedStore(spark, out_dir)
    store.commit({"events": events, "quarantine": event_quarantine(t)}, "ingest_events", partition_by=("year",))
    return store.read("events").select(*EVENT_COLUMNS)


def _replaced(spark: SparkSession, name: str, rows: DataFrame, store_dir: str | None) -> DataFrame:
    """``rows`` committed as the current version of table ``name``, and read back."""
    store = VersionedStore(spark, store_dir or new_path(spark, name))
    store.commit({name: rows}, name, partition_by=())
    return store.read(name)


def event_date_quarantine(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Part the event rows by whether their date gives a year: good rows go on to the event table.

    Both tables are written in one commit; returns the rows set aside, with the reason.
    """
    store_dir = store_dir or new_path(spark, "events")
    ingest_events(spark, base_dir, store_dir)
    return VersionedStore(spark, store_dir).read("quarantine")


def load_legislators(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the legislator table, replacing the old one; return it."""
    return _replaced(spark, "legislators", jobs.load_legislators(spark, base_dir), store_dir)


def load_committees(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the committee table, replacing the old one; return it."""
    return _replaced(spark, "committees", jobs.load_committees(spark, base_dir), store_dir)


def all_region_rates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every region's focus-year rates as delimited text and JSON records; return them."""
    out_dir = out_dir or new_path(spark, "region-rates")
    rates = _replaced(spark, "rates", jobs.all_region_rates(spark, base_dir), out_dir)
    version = VersionedStore(spark, out_dir).latest()["path"]
    rates.write.option("header", True).csv(f"{version}/csv")
    rates.write.json(f"{version}/json")
    return rates


def count_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag districts whose facility counts moved much since the previous registry extract."""
    from .quality import count_drift as compare

    t = Tables(spark, base_dir)
    # Columns that the previous extract lacks are read as null; counts need none of them.
    previous = spark.read.schema(SCHEMAS["facility_registry"]).parquet(table_path(base_dir, "facility_registry_previous"))
    return compare(*(_district_counts(x, t.district_shapes) for x in (previous, t.facility_registry)))


def _district_counts(registry: DataFrame, shapes: DataFrame) -> DataFrame:
    active = (registry.where((F.col("fac_active_flag") == "Y") & F.col("wkb_geometry").isNotNull())
              .select("registry_id", F.col("fac_state").alias("state"),
                      F.col("fac_long").alias("lon"), F.col("fac_lat").alias("lat")))
    return district_facility_counts(region_members(registry, facility_districts(active, shapes)),
                                    numeric_districts(shapes))


def facility_count_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current facility counts per region and program for both schemes, keyed like the store."""
    t = Tables(spark, base_dir)
    registry, counties = t.facility_registry, t.county_names
    district = _district_counts(registry, t.district_shapes)
    county_places = assign_counties(registry, counties).withColumnRenamed("county", "district")
    county_regions = counties.select(F.col("fac_state").alias("state"),
                                     F.col("county").alias("district")).distinct()
    county = district_facility_counts(region_members(registry, county_places), county_regions)
    return _keyed(district, "district").unionByName(_keyed(county, "county"))


def snapshot_counts(spark: SparkSession, base_dir: str, store_dir: str) -> int:
    """Keep this run's facility counts as a new snapshot version, for the next run's drift check."""
    return VersionedStore(spark, store_dir).commit(
        {"facility_counts": facility_count_snapshot(spark, base_dir)}, "snapshot")


def drift_since_snapshot(spark: SparkSession, base_dir: str, store_dir: str) -> DataFrame:
    """Compare current facility counts with the last snapshot in ``store_dir`` and flag large moves."""
    from .quality import count_drift
    previous = VersionedStore(spark, store_dir).read("facility_counts").withColumnRenamed("region", "district")
    current = facility_count_snapshot(spark, base_dir).withColumnRenamed("region", "district")
    return count_drift(previous, current, keys=("scheme", "state", "district", "program"))
