import datetime as dt
import os
import random

from regulens.operators.ordering import numbered
from regulens.plans import jobs
from regulens.plans.check_sql import VIOLATION_ALERTS_SQL
from regulens.sources.tables import SCHEMAS
from regulens.streaming import violation_alerts as va
from pyspark.sql import functions as F

from .compare import compare, duck


def test_alerts_match_sql(spark, small_dir, data_root):
    for folder in (small_dir, os.path.join(data_root, "odd")):
        assert not compare(va.violation_alerts(spark, folder), duck(folder), VIOLATION_ALERTS_SQL)


def _violation(k, site, day, loaded):
    return (k, site, "CAA", "s", day.strftime("%m/%d/%Y"), None, dt.datetime(2024, 1, 1) + dt.timedelta(days=loaded))


def test_alerts_do_not_depend_on_batches_or_order(spark, scratch):
    rng = random.Random(2)
    rows = [_violation(k, f"F{rng.randint(1, 6)}", dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 1500)), rng.randint(0, 90)) for k in range(60)]
    expected = {}
    for site in {r[1] for r in rows}:
        mine = [(dt.datetime.strptime(r[4], "%m/%d/%Y"), r[6]) for r in rows if r[1] == site]
        full = [max(a[1], b[1], c[1]) for a in mine for b in mine for c in mine if a[0] < b[0] < c[0] <= a[0] + dt.timedelta(days=365)]
        if full:
            expected[site] = min(full)
    assert expected
    effluent = spark.createDataFrame([], SCHEMAS["effluent_reports"])
    effluent.write.parquet(f"{scratch}/effluent")
    for run in range(2):
        rng.shuffle(rows)
        source, work = f"{scratch}/in{run}", f"{scratch}/work{run}"
        read = lambda name, folder: spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)
        for part in (rows[:20], rows[20:45], rows[40:] + rows[:5]):  # some rows come twice; each round goes on after a stop
            spark.createDataFrame(part, SCHEMAS["violation_records"]).coalesce(1).write.mode("append").parquet(source)
            got = va.run_alerts(read("violation_records", source), read("effluent_reports", f"{scratch}/effluent"), work)
        assert {r.registry_id: r.alerted_at for r in got.collect()} == expected


def test_targets_are_ranked_and_no_worse_than_the_plain_share(spark, data_root):
    rows = jobs.inspection_targets(spark, os.path.join(data_root, "sf0.1")).collect()
    for program in ("CAA", "CWA", "RCRA"):
        mine = sorted((r for r in rows if r.program == program), key=lambda r: (-r.risk, r.registry_id))
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        share = sum(r.violated for r in mine) / len(mine)
        error = sum((r.risk - r.violated) ** 2 for r in mine) / len(mine)
        assert 0 < share < 1 and error <= 1.05 * share * (1 - share)


def test_numbered_rows_follow_their_group_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "b", "b", "c"]), rng.randint(0, 400)) for _ in range(900)]
    got = numbered(spark.createDataFrame(rows, "g string, x int").repartition(5), F.col("g"), [F.col("x")]).collect()
    groups = {}
    for r in sorted(got, key=lambda r: r.pos):
        groups.setdefault((r.tree, r.g, r.size), []).append((r.pos, r.x))
    assert [g for _, g, _ in sorted(groups, key=lambda k: k[0])] == [None, "a", "b", "c"]
    for (_, g, size), places in groups.items():
        assert places == list(enumerate(sorted(x for h, x in rows if h == g))) and size == len(places)
