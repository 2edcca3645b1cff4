import glob
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from regulens.llm.warc import read_warc, write_warc

from . import corpora

SCHEMA = "page_id long, url string, html string, digest string, first long"


def test_round_trip(spark, scratch):
    rng = random.Random(7)
    long = corpora.prose(rng, 9000) + "é漢" * 9000
    pages = [(1, "http://a.example/ x%20\r\n", long), (2, None, "tiny"), (3, "http://b.example/", long), (4, "http://c.example/é", None), (5, "u", "tiny"),
             (6, "u", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 9), (7, "u", long[:100]), (8, "u", long[:100]), (9, "u", long[:99]), (10, "u", long[:99]), (None, "u", "no id " * 40)]
    table = spark.createDataFrame([(*p, "x", 1) for p in pages + pages[:1]], SCHEMA)
    path = f"{scratch}/archives"
    write_warc(table, path, segment_bytes=5000)
    got = read_warc(spark, path).collect()
    assert len(got) == len(pages) + 1 and all(r.intact for r in got)
    texts = {i: (u, (h or "").encode()) for i, u, h in pages}
    first = {8: 7, 3: 1}
    for r in got:
        url, payload = texts[r.page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first[r.page_id]) if r.page_id in first else ("response", None))
        assert r.payload == (None if r.page_id in first else payload)


def test_broken_archives_are_told(spark, scratch):
    text = corpora.prose(random.Random(1), 3000)
    write_warc(spark.createDataFrame([(1, "u", text, "", 1)], SCHEMA).coalesce(1), f"{scratch}/whole", segment_bytes=4000)
    data = b"".join(gzip.open(f).read() for f in sorted(glob.glob(f"{scratch}/whole/part-*")))
    records = data.split(b"WARC/1.1\r\n")[1:]
    (spark.createDataFrame([("WARC/1.1\r\n" + "WARC/1.1\r\n".join(r.decode() for r in records[:1] + records[2:]),)], "value string")
     .coalesce(1).write.text(f"{scratch}/broken"))
    assert [r.intact for r in read_warc(spark, f"{scratch}/broken").collect()] == [False]


def test_empty_table(spark, scratch):
    write_warc(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_warc(spark, f"{scratch}/none").select(F.col("payload")).count() == 0
