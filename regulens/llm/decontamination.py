"""Finds benchmark questions in documents, also with other numbers, names or units.

Words become a template: numbers, capitalised names and units after a number are
typed placeholders. Template windows of documents and benchmark items are joined
by hash. A match counts only if the placeholders' values repeat in the same
places on both sides, so a name that stands twice in the question must stand
twice in the document. Windows that are mostly placeholders, as in arithmetic and
tables, need their arithmetic signs in the same places, too; those with hardly any
words and signs would match too much and are joined by their literal words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import lowered, mix, prefix_hash, span_hash, text_slices

WINDOW = 13
BLOCK_WINDOWS = 2_000_000
#: Plain words and signs that a window of mostly placeholders needs to be matched with other values.
EVIDENCE = 3
#: An item of fewer words is found only in texts that hold nothing else.
SHORT_ITEM = 3
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "yards", "mile", "miles", "g", "mg", "kg", "lb", "lbs", "pounds", "tons",
         "ml", "l", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent",
         "dollars", "euros", "cents", "degrees", "mph", "kmh", "watts", "volts")
_NUMBER, _NAME, _UNIT = (mix(np.array([k], np.uint64))[0] for k in (11, 12, 13))
_DIGIT, _CAPITAL, _WORD = (np.zeros(256, bool) for _ in range(3))
_DIGIT[48:58] = _CAPITAL[65:91] = True
_SIGN = np.zeros(256, np.uint64)
_SIGN[list(b"+-*/=<>^%")] = mix(np.arange(1, 10, dtype=np.uint64))
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(span_hash(prefix_hash(lowered(data)), starts, ends))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.cumsum([len(x) + 1 for x in UNITS]) - 1
    return np.sort(_word_hashes(data, ends - [len(x) for x in UNITS], ends))


def templates(data: np.ndarray, offsets: np.ndarray, names: bool):
    """Words of texts as hashes, their template with placeholders, each row's first word number, and the signs after each word.

    Words are runs of letters and digits; a point or comma between digits
    belongs to the number. Without ``names`` capitals are read as small letters.
    """
    word = _WORD[data]
    if len(data) > 2:
        word[1:-1] |= ((data[1:-1] == 46) | (data[1:-1] == 44)) & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(word & (np.r_[True, ~word[:-1]] | border[:-1])) if len(data) else np.zeros(0, int)
    ends = np.flatnonzero(word & (np.r_[~word[1:], True] | border[1:])) + 1 if len(data) else starts
    each = _word_hashes(data, starts, ends)
    template = each.copy()
    number = _DIGIT[data[starts]] & _DIGIT[data[ends - 1]]
    unit = np.isin(each, _unit_hashes())
    unit[1:] &= number[:-1]
    unit[:1] = False
    template[number], template[unit] = _NUMBER, _UNIT
    if names:
        template[_CAPITAL[data[starts]]] = _NAME
    signs = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SIGN[data], dtype=np.uint64)])
    return each, template, np.searchsorted(starts, offsets), signs[np.append(starts[1:], len(data))[:len(ends)]] - signs[ends]


def template_windows(data: np.ndarray, offsets: np.ndarray, names: bool, length: int):
    """Hashes of template windows; those of mostly placeholders are hashed with their signs, or literally.

    A unit that opens a window is a plain word, since its number stands outside.
    Returns the window hashes, their rows, first words, all words and their template.
    """
    each, template, firsts, signs = templates(data, offsets, names)
    n = max(0, len(each) - length + 1)
    unit = template[:n] == _UNIT
    hashes = np.full(n, length * 2 + names, np.uint64)
    for k in range(length):
        hashes = mix(hashes + (template[k:k + n] if k else np.where(unit, each[:n], template[:n])))
    plain = np.concatenate([[0], np.cumsum(each == template)])
    row = np.searchsorted(firsts, np.arange(n), "right") - 1
    inside = firsts[row + 1] - np.arange(n) >= length
    words = plain[length:length + n] - plain[:n] + unit
    signed = np.concatenate([[0], np.cumsum(signs > 0)])
    enough = words + signed[length - 1:length - 1 + n] - signed[:n] >= EVIDENCE
    for told, values in ((enough, template), (~enough, each)):
        few = np.flatnonzero(inside & (2 * words < length) & told)
        exact = np.full(len(few), length * 2 + names, np.uint64)
        for k in range(length):
            exact = mix(exact + values[few + k] + (signs[few + k] if k < length - 1 else np.uint64(0)))
        hashes[few] = exact
    at = np.flatnonzero(inside)
    return hashes[at], row[at], at, each, template


def _slots(each, template, first: int, length: int) -> np.ndarray:
    words, kinds = each[first:first + length], template[first:first + length]
    slot = words != kinds
    slot[0] &= kinds[0] != _UNIT
    return words[slot].view(np.int64)


def _finder(length: int, wanted: dict[int, np.ndarray] | None):
    """Arrow function: template windows of each text, all or those whose hashes are ``wanted``.

    Without ``wanted`` a text of fewer words is one window.
    """
    def find(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch):
                rows, hashes, places, slots = [], [], [], []
                total = np.diff(templates(data, offsets, False)[2]) if wanted is None or min(wanted, default=SHORT_ITEM) < SHORT_ITEM else None
                sizes = total if wanted is None else None
                for n in sorted(wanted) if sizes is None else np.unique(np.minimum(sizes[sizes > 0], length)).tolist():
                    for names in (False, True):
                        h, row, at, each, template = template_windows(data, offsets, names, n)
                        keep = np.minimum(sizes[row], length) == n if sizes is not None else wanted[n][np.minimum(np.searchsorted(wanted[n], h), len(wanted[n]) - 1)] == h
                        if sizes is None and n < SHORT_ITEM:
                            keep &= total[row] == n
                        for k in np.flatnonzero(keep):
                            rows.append(first + row[k])
                            hashes.append((int(h[k].astype(np.int64)), n))
                            places.append(int(at[k]))
                            slots.append(_slots(each, template, at[k], n))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), batch.column("mark").take(pa.array(rows, pa.int64())), pa.array([x[0] for x in hashes], pa.int64()),
                                                  pa.array([x[1] for x in hashes], pa.int32()), pa.array(places, pa.int64()), pa.array(slots, pa.list_(pa.int64()))], ["id", "mark", "window", "words", "place", "slots"])
    return find


_FOUND = "id long, mark int, window long, words int, place long, slots array<long>"


def _keyed(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return rows.select(F.col(id_column).cast("long").alias("id"), F.hash(text_column).alias("mark"), F.col(text_column).alias("text"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                      item_text: str = "text", length: int = WINDOW) -> DataFrame:
    """``(id, mark, item_id, windows, verbatim)`` for every document that holds part of a benchmark item.

    A part is a window of ``length`` words, or the whole item if it is shorter.
    ``mark`` is a hash of the document's text; ``verbatim`` says that some window
    has the item's own numbers and names. Windows with more placeholders than words
    are found with other values only if ``EVIDENCE`` words and signs agree. An item of
    one or two words is found only where it is the whole text. Null and empty texts
    match nothing.

    The benchmark's window hashes go to the tasks in blocks of bounded size, with
    one pass over the documents for each; a benchmark is one block unless it has
    millions of windows.
    """
    items = _keyed(benchmark, item_column, item_text).where("text is not null").mapInArrow(_finder(length, None), _FOUND).select(
        F.col("id").alias("item_id"), "window", "words", F.col("slots").alias("item_slots"))
    texts, found = _keyed(docs, id_column, text_column), None
    blocks = max(1, -(-items.count() // BLOCK_WINDOWS))
    for block in range(blocks):
        own = items.where(F.pmod("window", F.lit(blocks)) == block).select("window", "words").distinct().toArrow()
        words, hashes = own.column("words").to_numpy(), own.column("window").to_numpy().view(np.uint64)
        wanted = {int(n): np.sort(hashes[words == n]) for n in np.unique(words)}
        part = texts.mapInArrow(_finder(length, wanted), _FOUND)
        found = part if found is None else found.union(part)
    pattern = lambda x: F.transform(x, lambda v: F.array_position(x, v))
    return (found.join(items, ["window", "words"]).where(pattern(F.col("slots")) == pattern(F.col("item_slots")))
            .groupBy("id", "mark", "item_id").agg(F.countDistinct("place").alias("windows"), F.max(F.col("slots") == F.col("item_slots")).alias("verbatim")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold part of a benchmark item."""
    matches = benchmark_matches(docs, benchmark, id_column, text_column, length=length).select(F.col("id").alias("_id"), F.col("mark").alias("_mark")).distinct()
    return docs.join(matches, F.col(id_column).cast("long").eqNullSafe(F.col("_id")) & (F.hash(text_column) == F.col("_mark")), "left_anti")
