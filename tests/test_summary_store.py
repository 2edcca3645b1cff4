"""The stored summaries, their rankings and their updates against the jobs that compute them afresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from regulens.operators.regional import region_event_totals
from regulens.plans import jobs, store
from regulens.sources.sinks import VersionedStore
from regulens.sources.tables import SCHEMAS, Tables

from . import builders


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def summaries(spark, tiny_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    store.build_rankings(spark, tiny_dir, folder)
    return folder


@pytest.mark.parametrize(("table", "job", "values"), [
    ("active_facilities", "facility_counts", ["program", "facilities"]),
    ("recurring_violations", "recurring_violators", ["program", "violators", "facilities"]),
    ("inspections", "yearly_inspections", ["program", "year", "events"]),
    ("enforcements", "yearly_enforcements", ["program", "year", "cases", "amount"]),
    ("ghg_emissions", "yearly_emissions", ["year", "amount"]),
    ("per_fac", "events_per_facility", ["program", "event_type", "per_facility"]),
    ("enf_per_fac", "enforcement_per_facility", ["program", "cases_per_facility", "amount_per_facility"]),
    ("violations_by_facilities", "noncompliance_histogram", ["program", "quarters", "facilities"]),
    ("non_compliants", "top_violators", ["program", "rank", "registry_id", "quarters", "actions"]),
])
def test_fact_tables_hold_what_the_jobs_compute(spark, tiny_dir, summaries, table, job, values):
    stored = VersionedStore(spark, summaries).read(table).where("scheme = 'district'").select("state", "region", *values)
    assert rows(stored) == rows(getattr(jobs, job)(spark, tiny_dir).select("state", "district", *values))


def test_county_facts_and_water_violations(spark, tiny_dir, summaries):
    s = VersionedStore(spark, summaries)
    counties = s.read("active_facilities").where("scheme = 'county'").select("state", "region", "program", "facilities")
    assert rows(counties) == rows(jobs.county_facility_counts(spark, tiny_dir).select("state", "county", "program", "facilities"))
    water = s.read("violations").where("scheme = 'district' and program = 'CWA'").select("state", "region", "year", "events")
    assert rows(water) == rows(jobs.yearly_effluent_violations(spark, tiny_dir).select("state", "district", "year", "violations"))


def test_rankings_from_stored_facts_equal_those_from_raw_tables(spark, tiny_dir, summaries):
    s = VersionedStore(spark, summaries)
    assert rows(s.read("state_ranks")) == rows(jobs.state_ranks(spark, tiny_dir))
    district = lambda name: s.read(name).where("scheme = 'district'").drop("scheme")
    assert rows(district("region_percentiles")) == rows(jobs.region_percentiles(spark, tiny_dir))
    assert rows(district("five_year_rates")) == rows(jobs.five_year_rates(spark, tiny_dir))
    assert rows(district("rate_matrix")) == rows(jobs.rate_matrix(spark, tiny_dir).where("year <= 2024"))
    county = s.read("region_percentiles").where("scheme = 'county'").select("state", "district", "program", "metric", "percentile")
    assert rows(county) == rows(jobs.county_percentiles(spark, tiny_dir).select("state", "county", "program", "metric", "percentile"))


def test_rankings_need_no_raw_tables_once_facts_are_stored(spark, summaries, scratch):
    before = rows(VersionedStore(spark, summaries).read("state_ranks"))
    store.build_rankings(spark, f"{scratch}/no-such-folder", summaries)
    assert rows(VersionedStore(spark, summaries).read("state_ranks")) == before


def test_refresh_writes_one_state_and_clears_an_emptied_one(spark, tiny_dir, summaries, scratch):
    s = VersionedStore(spark, summaries)
    facts = {name: rows(s.read(name)) for name in store.SUMMARY_TABLES}
    state = Tables(spark, tiny_dir).facility_registry.groupBy("fac_state").count().orderBy(F.desc("count")).first()[0]
    store.refresh_state(spark, tiny_dir, summaries, state)
    assert {name: rows(s.read(name)) for name in store.SUMMARY_TABLES} == facts
    assert not set(store.RANKING_TABLES) & set(s.tables())
    written = spark.read.parquet(f"{s.latest()['path']}/active_facilities")
    assert {r.state for r in written.select("state").distinct().collect()} == {state}
    # The same tables, but the state's facilities are gone.
    emptied = f"{scratch}/emptied"
    os.makedirs(emptied)
    for name in os.listdir(tiny_dir):
        if name != "facility_registry.parquet":
            os.symlink(os.path.join(tiny_dir, name), os.path.join(emptied, name))
    spark.read.parquet(f"{tiny_dir}/facility_registry.parquet").where(F.col("fac_state") != state).write.parquet(f"{emptied}/facility_registry.parquet")
    for _ in range(2):
        store.refresh_state(spark, emptied, summaries, state)
        for name in store.SUMMARY_TABLES:
            left = s.read(name)
            place = left.columns.index("state")
            assert rows(left) == [r for r in facts[name] if r[place] != state]
    assert len(s._parts(s.latest(), "inspections")) == 2


def test_counts_are_updated_from_new_rows_only(spark, scratch):
    registry = builders.registry(spark, [{"registry_id": "F1", "fac_state": "AB"}, {"registry_id": "F2", "fac_state": "CD"}])
    day = lambda d, h=0: dt.datetime(2024, 5, d, h)
    row = lambda k, site, date, loaded: (k, site, "CAA", "S", date, None, None, loaded)
    frame = lambda *r: spark.createDataFrame(list(r), SCHEMAS["inspection_records"])
    s = VersionedStore(spark, scratch)
    first = [row(1, "F1", "1/2/2020", day(1)), row(1, "F1", "1/2/2020", day(1)), row(2, "F2", "1/2/2021", day(2, 5)), row(3, "F9", "1/2/2021", day(2))]
    assert rows(store.add_loaded_inspections(s, frame(*first), registry)) == [("AB", "CAA", 2020, 1), ("CD", "CAA", 2021, 1)]
    # One more row of the last load day, earlier in the day; rows of older days are not read again.
    later = [row(2, "F2", "1/2/2021", day(2, 5)), row(4, "F2", "3/2/2021", day(2, 1)), row(5, "F1", "2/30/2020", day(3)), row(6, "F1", "2/3/2020", day(4))]
    for _ in range(2):
        assert rows(store.add_loaded_inspections(s, frame(*later), registry)) == [("AB", "CAA", 2020, 2), ("CD", "CAA", 2021, 2)]


def test_updated_counts_equal_a_full_count(spark, tiny_dir, scratch):
    t = Tables(spark, tiny_dir)
    got = store.upsert_summary(spark, tiny_dir, scratch)
    full = store.add_loaded_inspections(VersionedStore(spark, f"{scratch}/full"), t.inspection_records, t.facility_registry)
    assert rows(got) == rows(full) and rows(store.upsert_summary(spark, tiny_dir, scratch)) == rows(full)


def test_schemes_get_their_event_totals_from_one_pass(spark):
    events = spark.createDataFrame(
        [("F1", "CAA", "inspection", 2020, 3, None, 3), ("F1", "CAA", "enforcement", 2021, 1, 2.5, 1), ("F2", "CAA", "inspection", 2020, 4, None, 4),
         ("F3", "CAA", "inspection", 2020, 9, None, 9)],
        "registry_id string, program string, event_type string, year int, events long, amount double, rows long")
    members = spark.createDataFrame(
        [("district", "AB", "01", "F1", "CAA", True), ("district", "AB", "02", "F1", "CAA", True), ("district", "AB", "01", "F2", "CAA", True),
         ("county", "AB", "01", "F1", "CAA", True), ("county", "AB", "01", "F3", "CAA", False)],
        "scheme string, state string, district string, registry_id string, program string, enrolled boolean")
    assert rows(region_event_totals(events, members, "scheme")) == [
        ("county", "AB", "01", "CAA", "enforcement", 2021, 1, 2.5, 1), ("county", "AB", "01", "CAA", "inspection", 2020, 3, None, 3),
        ("district", "AB", "01", "CAA", "enforcement", 2021, 1, 2.5, 1), ("district", "AB", "01", "CAA", "inspection", 2020, 7, None, 7),
        ("district", "AB", "02", "CAA", "enforcement", 2021, 1, 2.5, 1), ("district", "AB", "02", "CAA", "inspection", 2020, 3, None, 3)]


def test_stored_summaries_join_the_events_once(spark, tiny_dir):
    frames, totals = store._schemes(Tables(spark, tiny_dir))
    try:
        for scheme, f in frames.items():
            assert f.totals.semanticHash() == totals.where(F.col("scheme") == scheme).drop("scheme").semanticHash()
        assert totals.is_cached
    finally:
        for f in frames.values():
            f.release()
        totals.unpersist()
