"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit reads
letter trigram frequencies; a text gets the language whose codeword loses least
against all bits together, so single wrong bits are outvoted. The share of the
winner against the other codewords is the score, and low scores are flagged as
ambiguous.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textbytes import text_slices

TRIGRAM_BITS = 12
SLICE_ROWS = 512
UNDETERMINED = "und"
_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[ord("a"):ord("z") + 1] = _FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[128:] = np.arange(128, 256)


def trigram_profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One unit vector per row: square roots of its hashed letter-trigram shares."""
    rows, width = len(offsets) - 1, 1 << TRIGRAM_BITS
    counts = np.zeros((rows, width), np.float32)
    if len(data) > 2:
        c = _FOLDED[data]
        grams = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - TRIGRAM_BITS)
        row = np.repeat(np.arange(rows), np.diff(offsets))
        inside = row[:-2] == row[2:]
        counts = np.bincount(row[:-2][inside] * width + grams[inside], minlength=rows * width).reshape(rows, width).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A matrix of +1 and -1, one row per class: every split of up to five classes, else random splits."""
    if classes < 2:
        return np.ones((classes, 0), np.float32)
    if classes <= 5:
        splits = [(1, *x) for x in product((1, -1), repeat=classes - 1) if -1 in x]
    else:
        draws = np.random.default_rng(seed).choice([1, -1], (classes, 12 * int(np.ceil(np.log2(classes)))))
        splits = [tuple(x) for x in np.unique(draws.T, axis=0) if 1 in x and -1 in x]
    return np.array(splits, np.float32).T


class LanguageModel:
    """Bit classifiers over trigram profiles, with the codewords that decode them."""

    def __init__(self, names: list[str], profiles: np.ndarray, labels: np.ndarray, steps: int = 120):
        self.names, self.codes = names, codewords(len(names))
        targets = self.codes[labels] if len(labels) else np.zeros((0, self.codes.shape[1]), np.float32)
        share = 1 / np.maximum(np.bincount(labels, minlength=len(names)), 1)[labels][:, None] / max(len(names), 1)
        self.weights = np.zeros((profiles.shape[1], self.codes.shape[1]), np.float32)
        self.bias = np.zeros(self.codes.shape[1], np.float32)
        pace, base = np.zeros_like(self.weights), np.zeros_like(self.bias)
        for _ in range(steps if self.codes.shape[1] else 0):
            push = share * targets / (1 + np.exp(np.clip(targets * (profiles @ self.weights + self.bias), -30, 30)))
            pace, base = 0.9 * pace + profiles.T @ push, 0.9 * base + push.sum(0)
            self.weights += 20 * pace - 1e-5 * self.weights
            self.bias += base
        # A bit that is often wrong on the learned rows weighs less in decoding.
        right = (share * (targets * (profiles @ self.weights + self.bias) > 0)).sum(0)
        self.trust = np.maximum(2 * right - 1, 0.05).astype(np.float32)

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest language and its share among all, for each profile."""
        if not self.codes.shape[1]:
            return np.zeros(len(profiles), int), np.ones(len(profiles))
        margins = profiles @ self.weights + self.bias
        losses = np.stack([(self.trust * np.logaddexp(0, -code * margins)).sum(1) for code in self.codes], 1).astype(float)
        shares = np.exp(losses.min(1, keepdims=True) - losses)
        return losses.argmin(1), shares.max(1) / shares.sum(1)


def fit_languages(texts: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from ``texts(id, text, lang)``: about ``per_language`` rows of each language, picked by a hash of the id.

    Rows without a language or text are not used.
    """
    texts = texts.where("lang is not null and text is not null")
    counts = {x["lang"]: x["count"] for x in texts.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 1 << TRIGRAM_BITS), np.float32), np.zeros(0, int))
    limits = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1, per_language / n) * (1 << 30)))])
    chosen = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < limits[F.col("lang")]).select("text", "lang")

    def profile(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch, max_rows=SLICE_ROWS):
                rows = trigram_profiles(data, offsets).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(rows)), pa.array([x.tobytes() for x in rows], pa.binary())], ["lang", "profile"])

    rows = chosen.mapInArrow(profile, "lang string, profile binary").toArrow()
    # Sorted, so that the model does not depend on how rows are spread over tasks.
    known = sorted(zip(rows.column("lang").to_pylist(), rows.column("profile").to_pylist(), strict=True))
    names = sorted({lang for lang, _ in known})
    labels = np.array([names.index(lang) for lang, _ in known], int)
    profiles = np.frombuffer(b"".join(x for _, x in known), np.float16).reshape(-1, 1 << TRIGRAM_BITS).astype(np.float32)
    return LanguageModel(names, profiles, labels)


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text", clear: float = 0.6) -> DataFrame:
    """``(id, lang_pred, score, ambiguous)`` for every row, read from its whole text.

    Null texts and texts without a letter are ``und`` with score 0. So is every
    text if nothing was learned. ``ambiguous`` marks scores under ``clear``.
    """
    def predict(batches):
        for batch in batches:
            names, scores, texts = [], [], batch.column("text")
            for first, data, offsets in text_slices(batch, max_rows=SLICE_ROWS):
                best, share = model.decode(trigram_profiles(data, offsets))
                plain = np.concatenate([[0], np.cumsum((_FOLDED[data] > 32) & (data < 128))])[offsets]
                for k in range(len(best)):
                    letter = plain[k + 1] > plain[k] or any(map(str.isalpha, texts[first + k].as_py() or ""))
                    names.append(model.names[best[k]] if letter and model.names else UNDETERMINED)
                    scores.append(float(share[k]) if letter and model.names else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    known = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return known.mapInArrow(predict, "id long, lang_pred string, score double").select(
        F.col("id").alias(id_column), "lang_pred", "score", (F.col("score") < clear).alias("ambiguous"))


def id_remainder(id_column: str, parts: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``parts``; null without an id."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(parts))
