import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from regulens.operators import feed_checks as fc
from regulens.plans import store
from regulens.sources.sinks import VersionedStore, upsert
from regulens.sources.tables import Tables
from regulens.streaming import event_merge, inspection_counts

from . import builders
from .builders import registry

KEYS = "state string, program string, year int, inspections long"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    old = spark.createDataFrame([("A", "CAA", 2020, 1), ("A", "CAA", 2021, 5)], KEYS)
    new = spark.createDataFrame([("A", "CAA", 2021, 7), ("B", "CWA", 2021, 2)], KEYS)
    once = upsert(old, new, ["state", "program", "year"])
    twice = upsert(once, new, ["state", "program", "year"])
    assert _rows(once) == _rows(twice) == [("A", "CAA", 2020, 1), ("A", "CAA", 2021, 7), ("B", "CWA", 2021, 2)]
    store = VersionedStore(spark, os.path.join(scratch, "store"))
    store.commit({"t": old}, "first", partition_by=())
    store.commit({"t": once}, "second", partition_by=())
    assert store.latest()["version"] == 2
    assert _rows(store.read("t", version=1)) == _rows(old)


def _write_batches(folder, batches, first=0):
    """Write each batch as one Parquet file in ``folder``, as an upstream loader would."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    schema = pa.schema([("activity_id", pa.int64()), ("registry_id", pa.string()), ("program", pa.string()),
                        ("source_id", pa.string()), ("activity_date", pa.string()),
                        ("activity_type", pa.string()), ("lead_agency", pa.string()),
                        ("loaded_at", pa.timestamp("us"))])
    ts0 = dt.datetime(2024, 1, 1)
    for i, rows in enumerate(batches, start=first):
        cols = list(zip(*[(a, r, p, "s", d, None, None, ts0 + dt.timedelta(days=i))
                          for a, r, p, d in rows])) or [[] for _ in schema]
        table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)],
                                     schema=schema)
        pq.write_table(table, os.path.join(folder, f"inspection_records_{i}.parquet"))


def test_stream_counts_late_rows_and_repeats_once_across_restart(spark, scratch):
    reg = registry(spark, [{"registry_id": "000000000001", "fac_state": "AB"},
                           {"registry_id": "000000000002", "fac_state": "CD"}])
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    # Batch 2 repeats activity 1 and brings a row dated 2001 (late); batch 3 repeats activity 5.
    first = [[(1, "000000000001", "CAA", "1/5/2020"), (2, "000000000001", "CAA", "2/5/2020"),
              (3, "000000000002", "CWA", "02/30/2020")],
             [(1, "000000000001", "CAA", "1/5/2020"), (4, "000000000001", "CAA", "3/3/2001"),
              (5, "000000000009", "CAA", "3/3/2001")]]
    _write_batches(src, first)
    store, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    out = inspection_counts.run_inspection_counts(spark, src, reg, store, ckpt, max_files_per_trigger=1)
    assert _rows(out) == [("AB", "CAA", 2001, 1), ("AB", "CAA", 2020, 2)]
    # Restart from the checkpoint after new files arrive.
    _write_batches(src, [[(5, "000000000009", "CAA", "3/3/2001"),
                          (6, "000000000002", "CWA", "12/1/2019"),
                          (2, "000000000001", "CAA", "2/5/2020")]], first=2)
    out = inspection_counts.run_inspection_counts(spark, src, reg, store, ckpt, max_files_per_trigger=1)
    assert _rows(out) == [("AB", "CAA", 2001, 1), ("AB", "CAA", 2020, 2), ("CD", "CWA", 2019, 1)]
    # A new checkpoint starts at batch 0 again; the store must take its batches.
    _write_batches(src, [[(7, "000000000002", "CWA", "12/2/2019")]], first=3)
    out = inspection_counts.run_inspection_counts(spark, src, reg, store, f"{ckpt}-new")
    assert _rows(out) == [("AB", "CAA", 2001, 1), ("AB", "CAA", 2020, 2), ("CD", "CWA", 2019, 2)]


def test_event_merge_any_order_and_repeats(spark, tiny_dir, scratch):
    rows = event_merge.event_rows(Tables(spark, tiny_dir))
    expected = _rows(rows.dropDuplicates(["feed", "event_id"]))
    bounds = [r[0] for r in rows.select(F.expr("percentile_approx(loaded_at, array(0.3, 0.6))")).collect()][0]
    hi = rows.agg(F.max("loaded_at")).first()[0]
    forward = event_merge.merge_in_batches(spark, rows, os.path.join(scratch, "a"), list(bounds) + [hi])
    assert _rows(forward) == expected
    # Rerunning resumes after the last logged batch and changes nothing.
    again = event_merge.merge_in_batches(spark, rows, os.path.join(scratch, "a"), list(bounds) + [hi])
    assert _rows(again) == expected
    # Batches applied in reverse order, the middle one twice, give the same table.
    store = VersionedStore(spark, os.path.join(scratch, "b"))
    lo = rows.agg(F.min("loaded_at")).first()[0]
    cuts = [lo - dt.timedelta(seconds=1)] + list(bounds) + [hi]
    pieces = [rows.where((F.col("loaded_at") > a) & (F.col("loaded_at") <= b)) for a, b in zip(cuts, cuts[1:])]
    for i in (2, 1, 1, 0):
        event_merge.merge_batch(store, pieces[i], f"piece {i}")
    assert _rows(event_merge.stored_events(store)) == expected


def test_approx_permits_within_error(spark, small_dir):
    t = Tables(spark, small_dir)
    approx = fc.approx_permits_with_events(t.inspection_records, t.facility_registry)
    exact = (fc.registry_events({"inspection": t.inspection_records}, t.facility_registry)
             .groupBy("state", "program", "year").agg(F.count_distinct("source_id").alias("exact")))
    joined = exact.join(approx, ["state", "program", "year"], "full").collect()
    assert all(r.exact is not None and r.permits is not None for r in joined)
    good = sum(abs(r.permits - r.exact) <= 0.05 * r.exact for r in joined)
    assert good >= 0.95 * len(joined)


def test_penalty_quantiles_rank_error(spark, small_dir):
    pen = Tables(spark, small_dir).penalty_records
    q = {(r.program, r.year): r for r in fc.penalty_quantiles(pen).collect()}
    rows = (pen.select(*fc.FEEDS["enforcement"].columns).distinct()
            .where(F.col("fed_penalty_amt").isNotNull() | F.col("state_local_penalty_amt").isNotNull())
            .select("program", fc.mdy_year("settlement_date").alias("year"),
                    fc.penalty_amount().alias("amount")).where("year is not null").collect())
    groups = {}
    for r in rows:
        groups.setdefault((r.program, r.year), []).append(r.amount)
    assert set(groups) == set(q)
    for key, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert q[key].cases == n
        for value, p in ((q[key].p50, 0.5), (q[key].p90, 0.9)):
            lo = sum(a < value for a in amounts)
            hi = sum(a <= value for a in amounts)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_snapshot_then_drift_is_quiet_on_the_same_tables(spark, tiny_dir, scratch):
    from regulens.plans import store as st
    folder = os.path.join(scratch, "snap")
    st.snapshot_counts(spark, tiny_dir, folder)
    drift = st.drift_since_snapshot(spark, tiny_dir, folder)
    rows = drift.collect()
    assert rows and not any(r.flagged for r in rows)
    assert {r.scheme for r in rows} == {"district", "county"}


def test_approx_permits_on_odd_rows(spark):
    # One facility holds most rows (repeats, many permits); plus a NULL permit,
    # an unknown facility and dates that give no year. Small counts are exact.
    reg = builders.registry(spark, [{"registry_id": "HOT", "fac_state": "AB"},
                                    {"registry_id": "R2", "fac_state": "CD"}])
    rows = [(i, "HOT", "CAA", f"P{i % 7}", "1/2/2020") for i in range(200)]
    rows += [(900, "HOT", "CAA", None, "1/2/2020"), (901, "R2", "CAA", "Q1", "2/30/2020"),
             (902, "R2", "CAA", "Q1", "2020-01-01"), (903, "R2", "RCRA", "Q2", "12/31/2019"),
             (904, "NOPE", "CAA", "Z", "1/2/2020")]
    ins = builders.inspection_rows(spark, rows + rows[:50])
    got = {(r.state, r.program, r.year): r.permits
           for r in fc.approx_permits_with_events(ins, reg).collect()}
    assert got == {("AB", "CAA", 2020): 7, ("CD", "RCRA", 2019): 1}


def test_stream_counts_alike_from_a_file_and_a_folder(spark, tiny_dir, scratch):
    folder = f"{scratch}/tables"
    for name in ("inspection_records", "facility_registry"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    one, many = (sorted(map(str, inspection_counts.streaming_inspection_counts(spark, d).collect())) for d in (tiny_dir, folder))
    assert one == many and one


def test_unreadable_log_is_no_empty_store(spark, scratch):
    spark.range(1).selectExpr("'x' as version").write.parquet(f"{scratch}/s/_log")
    with pytest.raises(Exception, match="(?s)."):
        VersionedStore(spark, f"{scratch}/s").latest()


def test_second_ingest_replaces_the_first(spark, tiny_dir, scratch):
    first, second = (store.ingest_facilities(spark, tiny_dir, f"{scratch}/f").count() for _ in range(2))
    assert first == second > 0
    assert store.load_committees(spark, tiny_dir, f"{scratch}/c").count() == store.load_committees(spark, tiny_dir, f"{scratch}/c").count()


def test_drift_from_the_previous_extract(spark, tiny_dir):
    rows = store.count_drift(spark, tiny_dir).collect()
    assert rows and all(r.flagged == (r.previous >= 30 and abs(r.current - r.previous) > 0.4 * r.previous) for r in rows)


def test_later_merge_reads_only_new_rows(spark, scratch):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    row = lambda k, when: ("inspection", k, "R", "CAA", "S", "1/2/2020", 2020, when)
    frame = lambda rows: spark.createDataFrame(rows, event_merge.EVENT_SCHEMA)
    event_merge.merge_in_batches(spark, frame([row(1, at[0]), row(2, at[1])]), scratch, [at[1]])
    # Row 9 claims an early load time, so only a run that reads old rows again would find it.
    later = frame([row(9, at[0]), row(2, at[1]), row(3, at[1]), row(4, at[2]), row(4, at[2])])
    table = event_merge.merge_in_batches(spark, later, scratch, [at[2]])
    assert sorted(r.event_id for r in table.collect()) == [1, 2, 3, 4]
    assert event_merge.merged_until(VersionedStore(spark, scratch)) == at[2]


def test_rows_that_come_later_with_the_last_load_time_are_merged(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    row = lambda k: ("inspection", k, "R", "CAA", "S", "1/2/2020", 2020, at)
    for ids in ((1, 2), (1, 2, 3), (3,)):
        table = event_merge.merge_in_batches(spark, spark.createDataFrame([row(k) for k in ids], event_merge.EVENT_SCHEMA), scratch, [at])
    assert sorted(r.event_id for r in table.collect()) == [1, 2, 3]


def test_every_event_row_is_kept_or_set_aside(spark, tiny_dir, scratch):
    aside = store.event_date_quarantine(spark, tiny_dir, f"{scratch}/q")
    assert {r.reason for r in aside.collect()} >= {"missing", "format", "impossible"}
    events = VersionedStore(spark, f"{scratch}/q").read("events")
    t = Tables(spark, tiny_dir)
    rows = t.inspection_records.distinct().count()
    assert events.where("event_type = 'inspection'").count() + aside.where("feed = 'inspection_records'").count() == rows


def test_scanned_tables_keep_their_own_columns(spark, scratch):
    files = {"penalties.csv": "year,amount\n2020,5\n", "state_rates_1.csv": "state,rate\nAB,1.5\n", "state_rates_2.csv": "state,rate\nCD,\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    tables = store.scan_csv_folder(spark, scratch)
    assert {k: sorted(map(tuple, v.collect())) for k, v in tables.items()} == {
        "penalties": [("2020", "5")], "state_rates": [("AB", "1.5"), ("CD", None)]}
    assert {tuple(r) for r in store.csv_folder_scan(spark, "", scratch).collect()} == {
        ("penalties", '{"year":"2020","amount":"5"}'), ("state_rates", '{"state":"AB","rate":"1.5"}'),
        ("state_rates", '{"state":"CD","rate":null}')}


def test_export_has_nine_rates_for_each_region(spark, tiny_dir, scratch):
    counts = {(r.table, r.format): r.rows for r in store.export_rates(spark, tiny_dir, f"{scratch}/out").collect()}
    tables = store.scan_csv_folder(spark, f"{scratch}/out/csv")
    assert set(tables) == {"state_rates", "district_rates"}
    for name, keys in (("state_rates", ["state"]), ("district_rates", ["state", "district"])):
        assert {r["count"] for r in tables[name].groupBy(*keys).count().collect()} == {9}
        assert counts[name, "csv"] == counts[name, "json"] == tables[name].count()


def test_folder_scan_reads_compressed_exports(spark, tmp_path):
    (tmp_path / "rates").mkdir()
    (tmp_path / "rates" / "part-0.csv.gz").write_bytes(gzip.compress(b"a,b\n1,2\n"))
    (tmp_path / "rates" / "part-1.csv").write_text("a,b\n3,4\n")
    (tmp_path / "counts_1.csv.gz").write_bytes(gzip.compress(b"n\n5\n"))
    got = {name: sorted(map(tuple, df.collect())) for name, df in store.scan_csv_folder(spark, str(tmp_path)).items()}
    assert got == {"rates": [("1", "2"), ("3", "4")], "counts": [("5",)]}
