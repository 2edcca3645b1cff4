"""Finds e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns with checks find well-formed data. A linear-chain conditional random
field adds what they miss, such as a phone number without its country code. It
labels words by their shape alone (digits, signs, capitals), so it needs only a
small labelled table, whatever the language.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import text_slices, word_spans

KINDS = ("email", "ip", "card", "phone")
SEQUENCE_WORDS = 128
#: So many words beyond each end of a sequence are read with it.
OVERLAP_WORDS = 8
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")  # never fails after a digit, so long runs are read once
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Made-up lines that teach word shapes; marked words are personal data of the named kind.
LABELLED = (
    "write to [email:anna.li @ mail.example.org] before noon", "mail [email:j.doe(at)example.com] for the key", "ask [email:sam_b[at]example.net] about it",
    "his address is [email:kim @example.org] now", "send it to [email:lee.w@ example.com] today", "it went to [email:ops(at)mail.example.net] twice",
    "the clerk is [email:lisa(at)example.org] for now", "words and [email:tom(at)example.com] and more words", "so [email:mira(at)example.net] wrote back", "then [email:desk[at]example.org] again",
    "call [phone:(555) 010-2244] after six", "phone [phone:555-010-7781] or write", "her number is [phone:(555) 010-9310] at work", "ring [phone:(020) 7946-0018] first",
    "fax [phone:555-010-4420] is off", "text [phone:555.010.6632] when there", "reach us at [phone:(030) 2312-5550] daily",
    "the host [ip:10.0.0.12:8080] was down", "log in at [ip:192.168.7.21:22] with care", "from [ip:172.16.4.9/24] to the gate", "a ping to [ip:10.20.30.40:443] failed",
    "card [card:4000_0000_0000_0002] was declined", "paid with [card:5100.0000.0000.0008] in may", "the card [card:3400/000000/00009] is lost", "use [card:4111_1111_1111_1111] to test",
    "the year 2019 was dry and 2020 was wet", "version 2.0 of the license", "it costs 1,250.00 in all", "order 4471 has 12 items", "on 2021-04-17 at 10:45 we met",
    "sections 4.1.2 and 4.1.3 differ", "about 35,000 people live there", "see page 112-118 of volume 3", "under CC BY-NC 4.0 only", "a | b | 10 | 20 | 30",
    "THE END!! OF IT!! ALL!!", "odd### words*** here%%% and&&& there$$$", "he said (as always) that it was late", "part no. 88-1204 fits", "from 9-5 on weekdays",
    "the score was 21:14 at half time", "nothing @ all to see here", "follow @example for news", "lines 1000000 to 2000000 are blank", "isbn 978-0-00-000000-2 is out of print",
    "It rained. Nobody came.", "Good. And then?", "Ouin. Are", "Yes! No. Perhaps.", "Der Hund schläft. Gut.", "El perro duerme. Bien.", "Le chien dort. Bon.", "for, the. Of it, and", "Wait... what?",
    "(see below) all is well", "well-known and long-lived", "e.g. this one, i.e. that one", "Sie kam um 10 Uhr. Er ging.", "a, b, c. D", "U.S. and U.K. agree.",
    "id 123456789 was reused", "id 12345678901234 is a key", "run 20210417104500 is done", "it rose by 3.75% (from 1.2) in a year", "Then They Left. Nobody knew.",
)


# What a span that the field finds must have: its shape alone does not make it personal data.
_SIGNS = (re.compile(r"\S+ ?(?:@|[(\[]at[)\]]) ?\S*\."), re.compile(r"(?:[0-9]+\.){3}[0-9]"), re.compile(r"(?:[0-9][^0-9]?){13}"), re.compile(r"(?:[0-9][^0-9]{0,3}){7}"))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ to the left and right, so that long runs of letters are read once.
    done, at = 0, text.find("@")
    while at >= 0:
        found = _DOMAIN.match(text, at) if at > done and text[at - 1] in _LOCAL else None
        if found:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in _DOTTED.finditer(text):
        parts, start = found[0].split("."), found.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in four):
                yield start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    total = sum(int(x) for x in digits[-1::-2]) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def pattern_spans(text: str) -> list[list[tuple[int, int]]]:
    """Spans of well-formed personal data for each of ``KINDS``, in code points."""
    cards = [m.span() for m in _DIGITS.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return [list(_emails(text)), list(_addresses(text)), cards, phones]


# Word shapes: bytes of each class are counted, and each count has a few steps.
_SHAPE_BYTES = (b"0123456789", b"@", b".", b"-_/", b"()[]", b":+", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_STEPS = ((1, 3, 4, 5, 7, 9, 11, 13, 16), (1,), (1, 2, 3), (1, 2, 3), (1, 2), (1, 2), (1, 3))
_SHAPES = np.cumsum([0, *[len(x) + 1 for x in _STEPS]])
_MEMBER = np.zeros((len(_SHAPE_BYTES), 256), np.int32)
for _k, _bytes in enumerate(_SHAPE_BYTES):
    _MEMBER[_k, list(_bytes)] = 1
_COMBINED = (len(_STEPS[0]) + 1) * 2 * 4 * 4 * 3 * 3


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Feature numbers of every word: one per byte class, and one for most classes together."""
    out = np.empty((len(starts), len(_STEPS) + 1), np.int64)
    together = np.zeros(len(starts), np.int64)
    for k, steps in enumerate(_STEPS):
        sums = np.concatenate([[0], np.cumsum(_MEMBER[k][data], dtype=np.int32)])
        level = np.searchsorted(steps, sums[ends] - sums[starts], "right")
        out[:, k] = _SHAPES[k] + level
        if k < 6:
            together = together * (len(steps) + 1) + level
    out[:, -1] = _SHAPES[-1] + together
    return out


FEATURES = int(_SHAPES[-1]) + _COMBINED
LABELS = len(KINDS) + 1  # 0: no personal data


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class ShapeField:
    """A linear-chain conditional random field: weights of shapes here and next door, and of label pairs."""

    def __init__(self, sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 250, pace: float = 0.3, decay: float = 0.01):
        self.own, self.before, self.after = (np.zeros((FEATURES, LABELS)) for _ in range(3))
        self.moves = np.zeros((LABELS, LABELS))
        tables = (self.own, self.before, self.after, self.moves)
        squares = [np.full(x.shape, 1e-8) for x in tables]
        for _ in range(steps):
            slopes = [-decay * x for x in tables]
            for shapes, labels in sequences:
                wrong, moved = self._errors(shapes, labels)
                for column in shapes.T:
                    np.add.at(slopes[0], column, wrong)
                    np.add.at(slopes[1], column[:-1], wrong[1:])
                    np.add.at(slopes[2], column[1:], wrong[:-1])
                slopes[3] += moved
            for table, slope, square in zip(tables, slopes, squares, strict=True):
                square += slope * slope
                table += pace * slope / np.sqrt(square)

    def scores(self, shapes: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Label scores of words in a row; ``fresh`` marks the first word of each sequence."""
        out = self.own[shapes].sum(1)
        inner = ~fresh[1:, None]
        out[1:] += self.before[shapes[:-1]].sum(1) * inner
        out[:-1] += self.after[shapes[1:]].sum(1) * inner
        return out

    def _errors(self, shapes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """True minus expected labels and label pairs of one sequence."""
        n = len(labels)
        scores = self.scores(shapes, np.arange(n) == 0)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            ahead[t] += _sum_exp(ahead[t - 1][:, None] + self.moves, 0)
        for t in range(n - 2, -1, -1):
            back[t] = _sum_exp(self.moves + scores[t + 1] + back[t + 1], 1)
        total = _sum_exp(ahead[-1], 0)
        pairs = np.exp(ahead[:-1, :, None] + self.moves + (scores + back)[1:, None] - total).sum(0)
        true = np.zeros_like(self.moves)
        np.add.at(true, (labels[:-1], labels[1:]), 1)
        return np.eye(LABELS)[labels] - np.exp(ahead + back - total), true - pairs

    def decode(self, shapes: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Best labels of all sequences at once (Viterbi), one step per word position."""
        labels = np.zeros(len(shapes), np.int8)
        if not len(shapes):
            return labels
        # Words that look alike with their neighbours score alike, so each kind of neighbourhood is scored once.
        scores = self.scores(shapes, fresh)
        first = np.flatnonzero(fresh)
        lengths = np.diff(np.append(first, len(shapes)))
        order = np.argsort(-lengths, kind="stable")
        first, lengths = first[order], lengths[order]
        came = np.zeros(scores.shape, np.int8)
        best = scores[first]
        ends = np.zeros(len(first), np.int8)
        for t in range(1, int(lengths[0]) + 1):
            live = int(np.searchsorted(-lengths, -t, "left"))  # sequences with a word at t
            stop = int(np.searchsorted(-lengths, -t, "right"))
            ends[live:stop] = best[live:stop].argmax(1)
            if live:
                ways = best[:live, :, None] + self.moves
                came[first[:live] + t] = ways.argmax(1)
                best[:live] = ways.max(1) + scores[first[:live] + t]
        label = ends
        for t in range(int(lengths[0]) - 1, -1, -1):
            live = int(np.searchsorted(-lengths, -t, "left"))
            at = first[:live] + t
            labels[at] = label[:live]
            label[:live] = came[at, label[:live]]
        return labels


def _sequences(data: np.ndarray, offsets: np.ndarray):
    """Word borders, shapes, and the first words of lines."""
    starts, ends, firsts = word_spans(data, offsets)
    fresh = np.zeros(len(starts) + 1, bool)
    fresh[firsts] = True
    fresh[np.searchsorted(starts, np.flatnonzero(data == 10))] = True
    return starts, ends, word_shapes(data, starts, ends), fresh[:-1]


def _labels(model: ShapeField, shapes: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Labels of the words of lines, whose first words ``fresh`` marks.

    Lines are cut every ``SEQUENCE_WORDS`` words. Neighbouring sequences overlap,
    and a word has its label from the one where it is further from the edge.
    """
    line = np.flatnonzero(fresh)
    line_end = np.append(line, len(shapes))[1:]
    place = np.arange(len(shapes)) - np.repeat(line, line_end - line)
    start = np.flatnonzero(place % SEQUENCE_WORDS == 0)
    end = np.append(start, len(shapes))[1:]
    own = np.searchsorted(line, start, "right") - 1
    low, high = np.maximum(start - OVERLAP_WORDS, line[own]), np.minimum(end + OVERLAP_WORDS, line_end[own])
    sizes = high - low
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(first - low, sizes)
    opening = np.zeros(len(at), bool)
    opening[first] = True
    return model.decode(shapes[at], opening)[(at >= np.repeat(start, sizes)) & (at < np.repeat(end, sizes))]


def fit_shapes(labelled=LABELLED) -> ShapeField:
    """Learn from lines whose personal data is marked ``[kind:...]``."""
    sequences = []
    for line in labelled:
        text, labels = "", []
        for kind, marked, plain in re.findall(r"\[(email|ip|card|phone):(.*?)\](?= )|([^\[]+|\[)", line):
            text += marked or plain
            labels += [KINDS.index(kind) + 1 if kind else 0] * len((marked or plain).split())
        data = np.frombuffer(text.encode(), np.uint8)
        sequences.append((_sequences(data, np.array([0, len(data)]))[2], np.array(labels)))
    return ShapeField(sequences)


def _added(data: np.ndarray, offsets: np.ndarray, model: ShapeField) -> Iterator[tuple[int, int, int, int]]:
    """``(row, kind, start, end)`` of labelled runs of words, in bytes of the row."""
    starts, ends, shapes, fresh = _sequences(data, offsets)
    labels = _labels(model, shapes, fresh)
    hit = np.flatnonzero(labels)
    if len(hit):
        new = np.append(True, (np.diff(hit) > 1) | (labels[hit[1:]] != labels[hit[:-1]]) | fresh[hit[1:]])
        first, last = hit[new], hit[np.append(new[1:], True)]
        rows = np.searchsorted(offsets, starts[first], "right") - 1
        yield from zip(rows.tolist(), (labels[first] - 1).tolist(), (starts[first] - offsets[rows]).tolist(), (ends[last] - offsets[rows]).tolist(), strict=True)


def _listed(spans: list[list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, own in zip(KINDS, spans, strict=True) for a, b in sorted(own))


def find_personal_data(docs: DataFrame, model: ShapeField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text: counts and spans of each kind.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what patterns find,
    and ``base_sha256`` is the SHA-256 of its list. ``spans`` lists all spans as
    ``kind:start:end`` in code points, by kind and place, with those that the
    field adds where no pattern matched. Null and empty texts have none.
    """
    def find(batches):
        for batch in batches:
            texts, out = batch.column("text"), []
            for first, data, offsets in text_slices(batch):
                added: dict[int, list] = {}
                for row, *span in _added(data, offsets, model):
                    added.setdefault(row, []).append(span)
                for row in range(len(offsets) - 1):
                    text = texts[first + row].as_py() or ""
                    base = pattern_spans(text)
                    every, taken = [list(x) for x in base], sorted(x for own in base for x in own)
                    if row in added:
                        # Code points before each byte, and the furthest end of the pattern spans up to each one.
                        points = np.concatenate([[0], np.cumsum((data[offsets[row]:offsets[row + 1]] & 0xC0) != 0x80)])
                        ends = list(accumulate((y for _, y in taken), max))
                    for kind, start, end in added.get(row, ()):
                        a = int(points[start])
                        found = text[a:int(points[end])].rstrip(".,;!?")
                        before = bisect_left(taken, (a + len(found),))
                        if _SIGNS[kind].search(found) and not (before and ends[before - 1] > a):
                            every[kind].append((a, a + len(found)))
                    out.append((*map(len, base), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(every)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)]],
                                             ["id", *[f"n_{x}" for x in KINDS], "base_sha256", "spans"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(find, "id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string").withColumnRenamed("id", id_column)
