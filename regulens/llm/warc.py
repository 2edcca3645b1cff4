"""Writes web pages as WARC archives and reads archives back.

Payloads that equal an earlier page's are written as revisit records. Bodies use
chunked transfer framing, and records over a size limit are cut into segments: a
first record and numbered continuations that name it as their origin. Reading
joins segments by origin, checks the stated length and undoes the framing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 16 << 10
READ_BYTES = 8 << 20
_END = b"\r\n\r\n"
_PARTS = "segment int, origin string, total long, record_id string, url string, record_type string, refers_to string, digest string, block binary"
_PAGES = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string, intact boolean"


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in _pieces(payload, CHUNK_BYTES)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if its framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        n, at = int(size, 16), line + 2
        if not n:
            return b"".join(out)
        if body[at + n:at + n + 2] != b"\r\n":
            return None
        out.append(body[at:at + n])
        at += n + 2


def _name(page_id, digest: str) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{digest}>"


def _pieces(block: bytes, size: int) -> Iterator[bytes]:
    """Parts of about ``size`` bytes that never cut a UTF-8 character, so that each is text."""
    at = 0
    while at < len(block):
        end = at + size
        while end < len(block) and end > at + 1 and block[end] & 0xC0 == 0x80:
            end -= 1
        yield block[at:end]
        at = end


def page_records(page_id, url, html, digest, first, stamp: str, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, each without its closing blank lines."""
    payload, own = (html or "").encode(), _name(page_id, digest)
    head = [("WARC-Date", stamp), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if first is not None:
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        pieces, kind = [http], "revisit"
        head += [("WARC-Refers-To", _name(first, digest)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    else:
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
        block, kind = http + chunked(payload), "response"
        pieces = list(_pieces(block, segment_bytes))
    for k, piece in enumerate(pieces, 1):
        lines = [("WARC-Type", kind if k == 1 else "continuation"), ("WARC-Record-ID", own if k == 1 else f"{own[:-1]}:{k}>")]
        lines += head if k == 1 else head[:1]
        if k == 1:
            lines.append(("Content-Type", "application/http; msgtype=response"))
        if len(pieces) > 1:
            lines.append(("WARC-Segment-Number", str(k)))
        if k > 1:
            lines.append(("WARC-Segment-Origin-ID", own))
        if k == len(pieces) > 1:
            lines.append(("WARC-Segment-Total-Length", str(sum(map(len, pieces)))))
        lines.append(("Content-Length", str(len(piece))))
        yield "WARC/1.1\r\n".encode() + "".join(f"{a}: {b}\r\n" for a, b in lines).encode() + b"\r\n" + piece


def write_warc(pages: DataFrame, path: str, stamp: str = "2024-01-01T00:00:00Z", segment_bytes: int = 32 << 10,
               least_bytes: int = 100) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped archives under ``path``, a new folder.

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest id holds the payload and the others refer to it. Null html is an
    empty payload. Spaces, percent signs and control characters of a URL are
    percent-encoded.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").withColumn("digest", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256))
    first = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    told = pages.join(first, "digest", "left").withColumn("first", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def records(batches):
        for batch in batches:
            out, size = [], 0
            for row in zip(*(batch.column(x) for x in ("page_id", "url", "html", "digest", "first")), strict=True):
                for record in page_records(*(x.as_py() for x in row), stamp, segment_bytes):
                    out.append(record)
                    size += len(record)
                if size > READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    # The line end of the text writer is the pair of blank lines that closes a record.
    (told.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", _END.decode()).option("compression", "gzip").option("maxRecordsPerFile", 20_000).text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields in lower case and block of every record of an archive, gzipped or not."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, stream.read(int(fields.get("content-length", 0)))


def _part(fields: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(fields[name]) if name in fields else None
    own = fields.get("warc-record-id", "")
    return (number("warc-segment-number"), fields.get("warc-segment-origin-id", own), number("warc-segment-total-length"), own, fields.get("warc-target-uri"),
            fields.get("warc-type"), fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha256:"), block)


def _page_id(name: str | None) -> int | None:
    found = re.match(r"<urn:x-page:(-?\d+):", name or "")
    return int(found[1]) if found else None


def _page(origin, url, kind, refers_to, digest, block: bytes, whole: bool = True) -> tuple:
    """One row of ``read_warc``."""
    head, _, body = block.partition(_END)
    if kind == "revisit":
        stated = re.search(rb"(?im)^Content-Length: *(\d+)", head)
        payload, size, intact = None, int(stated[1]) if stated else None, whole
    else:
        payload = unchunked(body) if re.search(rb"(?im)^Transfer-Encoding: *chunked", head) else body
        size, found = (None, None) if payload is None else (len(payload), hashlib.sha256(payload).hexdigest())
        intact, digest = whole and found is not None and digest in ("", found), found
    return _page_id(origin), None if url is None else unquote(url), kind, _page_id(refers_to), payload, size, digest, intact


def _batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType], sized: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``READ_BYTES`` in the column ``sized``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[sized] or b"") + 200
        if size > READ_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in held], kind) for k, kind in enumerate(kinds)], names)
            held, size = [], 0
    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in held], kind) for k, kind in enumerate(kinds)], names)


def _page_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    return _batches(rows, [x.split()[0] for x in _PAGES.split(", ")], kinds, 4)


def _whole_pages(batches):
    parts = (_part(*x) for batch in batches for content in batch.column("content") for x in parse_records(content.as_py()))
    yield from _page_batches(_page(x[1], *x[4:]) for x in parts if x[0] is None and x[5] in ("response", "revisit"))


def _segments(batches):
    kinds = [pa.int32(), pa.string(), pa.int64(), *[pa.string()] * 5, pa.binary()]
    parts = (_part(*x) for batch in batches for content in batch.column("content") for x in parse_records(content.as_py()))
    yield from _batches((x for x in parts if x[0] is not None), [x.split()[0] for x in _PARTS.split(", ")], kinds, 8)


def _joined_pages(batches):
    def pages():
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                parts = {p["segment"]: p["block"] for p in x["parts"]}
                block = b"".join(parts[k] for k in sorted(parts))
                whole = sorted(parts) == [*range(1, len(parts) + 1)] and len(block) == x["total"]
                for _ in range(max(1, x["copies"])):
                    yield _page(x["origin"], x["url"], x["record_type"] or "response", x["refers_to"], x["digest"] or "", block, whole)
    yield from _page_batches(pages())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives under ``path``: its id, URL, payload, and what was checked.

    ``intact`` is false where segments are missing, lengths or digests differ, or
    the transfer framing is broken. Revisits have the size and digest of the
    payload they refer to, but no payload of their own. Other record types are
    left out.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    first = F.col("segment") == 1
    told = lambda name: F.max(F.when(first, F.col(name))).alias(name)
    joined = (files.mapInArrow(_segments, _PARTS).groupBy("origin")
              .agg(F.collect_set(F.struct("segment", "block")).alias("parts"), F.max("total").alias("total"), F.count_if(first).alias("copies"),
                   *[told(x) for x in ("url", "record_type", "refers_to", "digest")])
              .mapInArrow(_joined_pages, _PAGES))
    return files.mapInArrow(_whole_pages, _PAGES).union(joined)
