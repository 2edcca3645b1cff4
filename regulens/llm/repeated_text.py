"""Removes every stretch of text that occurs more than once in a corpus.

A byte goes if a window of ``length`` bytes over it also starts anywhere else.
Texts are cut into phrases by a rolling hash (``phrases``), so the corpus
becomes a parse over a dictionary of phrases:

1. A phrase that occurs twice has all its windows repeated. This settles nearly
   all repeated text without looking at bytes again.
2. Only phrases that share their trigger with a different phrase stay open: they
   stand where repeated text begins or ends. The suffixes of each trigger's
   different phrases are sorted; those that agree with a neighbour in ``length``
   bytes are repeated windows. Equal windows always share their trigger, so the
   sorted dictionaries together tell what a suffix array of the corpus would.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import written
from .phrases import cut_phrases
from .textbytes import key_runs, mix, prefix_hash, span_hash, text_slices

GRAM = 64
SPAN_BITS = 16


def _cutter(length: int):
    def cut(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch):
                triggers, phrases, starts, lasts = cut_phrases(data, offsets, length, GRAM)
                row = np.searchsorted(offsets, starts, "right") - 1
                at = pa.array(row + first)
                place = ((starts - offsets[row]) << SPAN_BITS) + lasts - starts
                yield pa.RecordBatch.from_arrays([pa.array(triggers.view(np.int64)), pa.array(phrases.view(np.int64)), batch.column("id").take(at), batch.column("mark").take(at), pa.array(place)], ["trigger", "phrase", "id", "mark", "place"])
    return cut


def _windows(table: pa.Table, length: int):
    """Window hashes of each phrase's bytes with their trigger, and the phrase's row."""
    hashes, rows = [], []
    for batch in table.combine_chunks().to_batches():
        trigger = batch.column("key").to_numpy().view(np.uint64)
        for first, data, offsets in text_slices(batch, "bytes"):
            n = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(n)), n)
            at = offsets[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            hashes.append(mix(span_hash(prefix_hash(data), at, at + length) + mix(trigger[first + row])))
            rows.append(first + row)
    return np.concatenate(hashes), np.concatenate(rows)


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix of ``data`` by its first ``length`` bytes; equal ones have equal ranks.

    Ranks by more bytes come from tuples of ranks, as in suffix array construction
    by doubling, with as many ranks in a tuple as 64 bits hold. Suffixes shorter
    than ``length`` are left out.
    """
    if len(data) < length:
        return np.zeros(0, np.int64)
    ranks, width = data.astype(np.uint64), 1
    while width < length:
        if width > 1:
            ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        bits = max(1, int(ranks.max()).bit_length())
        steps = sorted({min(k * width, length - width) for k in range(64 // bits)})
        n = len(ranks) - steps[-1]
        joined = np.zeros(n, np.uint64)
        for step in steps:
            joined = (joined << np.uint64(bits)) | ranks[step:step + n]
        ranks, width = joined, width + steps[-1]
    return np.unique(ranks, return_inverse=True)[1]


def _ranked_windows(table: pa.Table, length: int):
    """Ranks of the windows of each phrase's bytes among those of all phrases, and the phrase's row."""
    phrases = table.column("bytes").to_pylist()
    sizes = np.array([len(x) for x in phrases])
    n = sizes - length + 1
    rows = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(rows)) + (length - 1) * rows
    return suffix_ranks(np.frombuffer(b"".join(phrases), np.uint8), length)[at], rows


def _comparer(length: int):
    """Arrow function: runs of windows that single phrases share with others of their trigger."""
    def compare(batches):
        for table in key_runs(batches, 4000):
            ranks, rows = _ranked_windows(table, length)
            again = (np.bincount(ranks)[ranks] > 1) & table.column("single").to_numpy()[rows]
            step = np.flatnonzero(again)
            fresh = np.ones(len(step), bool)
            fresh[1:] = (np.diff(step) > 1) | (rows[step[1:]] != rows[step[:-1]])
            first = step[fresh]
            last = step[np.append(fresh[1:], True)] if len(step) else first
            begins = np.searchsorted(rows, rows[first])
            start = (table.column("place").to_numpy() >> SPAN_BITS)[rows[first]] + first - begins
            at = pa.array(rows[first])
            out = table.select(["id", "mark"]).take(at).append_column("start", pa.array(start)).append_column("end", pa.array(start + last - first + length))
            yield from out.combine_chunks().to_batches()
    return compare


def _spread(length: int):
    """Arrow function: one row per window of every phrase."""
    def spread(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                table = pa.Table.from_batches([batch.slice(k, 500)])
                hashes, rows = _windows(table, length)
                step = np.arange(len(rows)) - np.searchsorted(rows, rows)
                start = (table.column("place").to_numpy() >> SPAN_BITS)[rows] + step
                out = table.select(["id", "mark", "single"]).take(pa.array(rows)).append_column("window", pa.array(hashes.view(np.int64))).append_column("start", pa.array(start))
                yield from out.combine_chunks().to_batches()
    return spread


def _excerpts(batches):
    """Bytes of the wanted phrases of each text."""
    for batch in batches:
        out = []
        for text, wanted, key, mark in zip(*(batch.column(x) for x in ("text", "wanted", "id", "mark")), strict=True):
            data = text.as_buffer()
            for x in wanted.as_py():
                first = x["place"] >> SPAN_BITS
                end = first + (x["place"] & ((1 << SPAN_BITS) - 1)) + x["length"]
                out.append((x["trigger"], key.as_py(), mark.as_py(), x["place"], x["single"], data[first:end].to_pybytes()))
            if len(out) > 20_000:
                yield _excerpt_batch(out)
                out = []
        yield _excerpt_batch(out)


def _excerpt_batch(rows: list) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(kinds)], ["key", "id", "mark", "place", "single", "bytes"])


def repeated_spans(texts: DataFrame, length: int, crowd: int = 10_000) -> DataFrame:
    """``(id, mark, start, end)`` byte spans that cover all repeated windows of ``texts(id, mark, text)``.

    Spans may overlap. Triggers with more than ``crowd`` different phrases have
    their windows dealt over all tasks instead of meeting in one.
    """
    phrases = texts.mapInArrow(_cutter(length), "trigger long, phrase long, id long, mark int, place long")
    # Written before the join, so that Spark can split a trigger with very many phrases over tasks.
    shared = written(phrases.groupBy("trigger").agg(F.min("phrase").alias("low"), F.max("phrase").alias("high"), F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("trigger", (F.col("low") == F.col("high")).alias("alike")), "triggers")
    known = written(phrases.join(shared, "trigger"), "phrases")
    first = F.shiftright("place", SPAN_BITS)
    end = first + F.col("place").bitwiseAND((1 << SPAN_BITS) - 1) + length
    alike = known.where("alike").select("id", "mark", first.alias("start"), end.alias("end"))

    open_ = known.where("not alike")
    distinct = written(open_.groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "mark", "place")).alias("x")), "dictionary")
    often = open_.join(distinct.where("n > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select("id", "mark", first.alias("start"), end.alias("end"))

    wanted = distinct.select("x.*", "trigger", (F.col("n") == 1).alias("single"))
    crowded = distinct.groupBy("trigger").count().where(F.col("count") > crowd).select("trigger")

    def excerpts(rows):
        lists = rows.groupBy("id", "mark").agg(F.collect_list(F.struct("place", "trigger", "single", F.lit(length).alias("length"))).alias("wanted"))
        return (texts.join(lists, ["id", "mark"]).dropDuplicates(["id", "mark"]).select("id", "mark", "text", "wanted")
                .mapInArrow(_excerpts, "key long, id long, mark int, place long, single boolean, bytes binary"))

    spans = "id long, mark int, start long, end long"
    if crowded.isEmpty():
        return alike.union(often).union(excerpts(wanted).repartition("key").sortWithinPartitions("key").mapInArrow(_comparer(length), spans))
    calm = excerpts(wanted.join(crowded, "trigger", "left_anti")).repartition("key").sortWithinPartitions("key").mapInArrow(_comparer(length), spans)
    windows = excerpts(wanted.join(crowded, "trigger")).mapInArrow(_spread(length), "id long, mark int, single boolean, window long, start long")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    busy = windows.where("single").join(again, "window").select("id", "mark", "start", (F.col("start") + length).alias("end"))
    return alike.union(often).union(calm).union(busy)


def _removed(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _cut_out(batches):
    for batch in batches:
        out = []
        starts, ends = batch.column("starts").to_pylist(), batch.column("ends").to_pylist()
        for k, text in enumerate(batch.column("text")):
            data, gone = memoryview(text.as_buffer()), _removed(list(zip(starts[k] or (), ends[k] or (), strict=True)))
            borders = [0, *[x for span in gone for x in span], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
            out.append((len(data), sum(b - a for a, b in gone), len(gone), hashlib.sha256(kept).hexdigest(), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)]], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200, crowd: int = 10_000) -> DataFrame:
    """Every row's text without the bytes of windows of ``length`` bytes that occur twice or more.

    Windows are judged on the whole input, may overlap and never cross rows.
    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and the ``kept`` bytes, which may cut a character. Null texts
    count as empty. Repeated rows repeat each other's text.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    # Rows without an id are told apart by their text; so are rows that share an id.
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("id"), F.hash(F.col(id_column).isNull(), text).alias("mark"), text.alias("text"))
    spans = repeated_spans(texts, length, crowd).groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    out = texts.join(spans, ["id", "mark"], "left").withColumn("id", F.when((F.col("id") != -1) | (F.col("mark") == F.hash(F.lit(False), "text")), F.col("id")))
    return out.select("id", "text", "starts", "ends").mapInArrow(
        _cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("id", id_column)
