"""Cuts texts into phrases at positions chosen by a rolling hash of their bytes.

Equal stretches of text are cut alike wherever they stand, so repeated text
gives repeated phrases. Every window of ``length`` bytes belongs to one phrase:
the one around the smallest ``gram``-byte hash within the window. Two equal
windows therefore always belong to phrases with the same trigger.
"""

from __future__ import annotations

import numpy as np

from .textbytes import mix, prefix_hash, span_hash

_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:])


def cut_phrases(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Phrases of texts whose UTF-8 bytes stand in ``data`` between ``offsets``.

    Returns arrays of the trigger's hash, the hash of the phrase's bytes, and the
    starts of its first and last window. The phrase's bytes reach to the end of
    its last window. Texts under ``length`` bytes have no phrases.
    """
    whole = np.flatnonzero(np.diff(offsets) >= length)
    if not len(whole):
        none = np.zeros(0, np.uint64)
        return none, none, none.astype(np.int64), none.astype(np.int64)
    prefix = prefix_hash(data)
    place = np.arange(len(data) - gram + 1)
    triggers = mix(span_hash(prefix, place, place + gram))
    chosen = _sliding_min((triggers & _HIGH) | place.astype(np.uint64), length - gram + 1) & _LOW
    edge = np.zeros(len(chosen) + 1, np.int8)
    edge[offsets[whole]] += 1
    edge[offsets[whole + 1] - length + 1] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    fresh = inside.copy()
    fresh[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    first = np.flatnonzero(fresh)
    ended = inside.copy()
    ended[:-1] &= fresh[1:] | ~inside[1:]
    last = np.flatnonzero(ended)
    bytes_hash = mix(span_hash(prefix, first, last + length) + (last - first).astype(np.uint64))
    return triggers[chosen[first].astype(np.int64)], bytes_hash, first, last
