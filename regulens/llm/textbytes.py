"""Byte-level views of text columns for numpy work inside Spark tasks.

A task gets its rows as Arrow batches. ``text_slices`` cuts a batch into runs of
rows of about two megabytes of text, so temporary arrays stay small whatever
the batch holds; a single longer text is one slice of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[name] = have = np.multiply.accumulate(have)
    return have[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``data``; ``span_hash`` turns them into hashes of any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of("up", _BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``: equal spans have equal hashes wherever they stand."""
    return (prefix[end] - prefix[start]) * _powers_of("down", _BASE_INVERSE, len(prefix))[start]


def text_slices(batch: pa.RecordBatch, column: str = "text", max_rows: int = 1 << 20):
    """Yield ``(first_row, data, offsets)`` for runs of rows; null texts count as empty.

    ``data`` holds the UTF-8 bytes of the run and ``offsets`` its row borders.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, n, first + max_rows)
        yield first, whole[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words split at ASCII white space, and each row's first word number."""
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = np.append(_SPACE[data[:-1]], True) if len(data) else True
    gap[offsets] = True  # a word never runs over a row border
    here = ~_SPACE[data]
    starts = np.flatnonzero(here & gap[:-1])
    after = np.append(_SPACE[data[1:]], True) if len(data) else np.zeros(0, bool)
    border = offsets[1:] - 1
    after[border[border >= 0]] = True
    ends = np.flatnonzero(here & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int):
    """Yield per row the sorted distinct hashes of its runs of ``words`` lower-cased words.

    A row with fewer words gives one hash of its whole word sequence; a row
    without words gives none.
    """
    data = _LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    each = mix(span_hash(prefix_hash(data), starts, ends))
    runs = np.zeros(max(0, len(each) - words + 1), np.uint64)
    for k in range(words):
        runs = mix(runs + each[k:k + len(runs)] + np.uint64(k + 1))
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        elif b > a:
            h = np.zeros(1, np.uint64)
            for k in range(a, b):
                h = mix(h + each[k:k + 1] + np.uint64(k - a + 101))
            yield h
        else:
            yield runs[:0]


def key_runs(batches, least_rows: int):
    """Tables of whole keys from sorted batches, of ``least_rows`` rows or more but for the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= least_rows:
            table = pa.Table.from_batches(held).combine_chunks()
            key = table.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()
