"""Text quality as a Bradley-Terry ranking over preference pairs.

A good text is preferred to a bad one. The strength of a text is a weighted sum
of features; weights are learned by logistic loss on the feature differences of
pairs. The quantile of strengths at the share of bad texts is the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import mix, prefix_hash, span_hash, text_slices, word_spans

SLICE_ROWS = 8192
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
# Byte classes: each ASCII mark, then digits, capitals, small letters, spaces, line ends, controls, other scripts.
_CLASS = np.full(256, len(_MARKS) + 6)
_CLASS[:32] = len(_MARKS) + 5
_CLASS[_MARKS] = np.arange(len(_MARKS))
for _k, _bytes in enumerate((b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b" \t", b"\r\n")):
    _CLASS[list(_bytes)] = len(_MARKS) + _k
CLASSES = len(_MARKS) + 7
FEATURES = CLASSES + 6


def quality_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of features per text: shares of byte classes, word lengths and repeated words."""
    rows, lengths = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), lengths)
    counts = np.bincount(row * CLASSES + _CLASS[data], minlength=rows * CLASSES).reshape(rows, CLASSES)
    shares = counts / np.maximum(lengths, 1)[:, None]
    starts, ends, firsts = word_spans(data, offsets)
    words, size = np.diff(firsts), ends - starts
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[firsts])
    mean = total(size) / np.maximum(words, 1)
    spread = np.sqrt(np.maximum(total(size * size) / np.maximum(words, 1) - mean ** 2, 0))
    names = mix(span_hash(prefix_hash(data), starts, ends))
    again = []
    for lag in (1, 2, 3):
        same = np.zeros(len(names), bool)
        same[lag:] = names[lag:] == names[:-lag]
        again.append(total(same) / np.maximum(words, 1))
    out = np.column_stack([np.log1p(1000 * shares), np.log1p(words), mean, spread, *[np.log1p(100 * x) for x in again]])
    return np.minimum(out, 50).astype(np.float32)


class QualityModel:
    """Weights of a Bradley-Terry strength and the strength at which texts count as good."""

    def __init__(self, features: np.ndarray, good: np.ndarray, pairs: int = 60_000, steps: int = 400, seed: int = 11):
        self.mean = features.mean(0) if len(features) else np.zeros(FEATURES)
        self.scale = features.std(0) + 0.05 if len(features) else np.ones(FEATURES)
        self.weights = np.zeros(FEATURES)
        x, rng = (features - self.mean) / self.scale, np.random.default_rng(seed)
        better, worse = np.flatnonzero(good), np.flatnonzero(~good)
        if len(better) and len(worse):
            gap = x[rng.choice(better, pairs)] - x[rng.choice(worse, pairs)]
            pace = np.zeros(FEATURES)
            for _ in range(steps):
                pull = gap.T @ (1 / (1 + np.exp(np.clip(gap @ self.weights, -30, 30)))) / pairs
                pace = 0.9 * pace + pull - 1e-3 * self.weights
                self.weights += 0.1 * pace
            self.threshold = float(np.quantile(x @ self.weights, len(worse) / len(good)))
        else:  # nothing to compare: every text gets the one label there is, or counts as good
            self.threshold = 1.0 if len(worse) else -1.0

    def score(self, features: np.ndarray) -> np.ndarray:
        strength = ((features - self.mean) / self.scale) @ self.weights
        return 1 / (1 + np.exp(np.clip(self.threshold - strength, -500, 500)))


def fit_quality(texts: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> QualityModel:
    """Learn from ``texts(id, text)`` and ``labels(id, quality)``; quality 1 is good, 0 bad.

    At most ``sample_rows`` labels are used, those with the smallest hashes of
    their ids. Labels that are null or have no text are left out.
    """
    # Its row limit bounds the broadcast table.
    few = F.broadcast(labels.where("id is not null and quality is not null").select("id", "quality")
                      .orderBy(F.xxhash64("id"), "id", "quality").limit(sample_rows))

    def describe(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch, max_rows=SLICE_ROWS):
                rows = quality_features(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, len(rows)), pa.array([x.tobytes() for x in rows], pa.binary())], ["quality", "features"])

    rows = (texts.select("id", "text").join(few, "id").select("text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(describe, "quality int, features binary").toArrow())
    order = sorted(zip(rows.column("features").to_pylist(), rows.column("quality").to_pylist(), strict=True))
    features = np.frombuffer(b"".join(x for x, _ in order), np.float32).reshape(-1, FEATURES)
    return QualityModel(features, np.array([y == 1 for _, y in order], bool))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with a ``quality_score`` from 0 to 1 for every whole text; null texts count as empty.

    A column of that name is replaced.
    """
    @F.pandas_udf("double")
    def score(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return texts.__class__(np.concatenate([np.zeros(0), *[model.score(quality_features(data, offsets)) for _, data, offsets in text_slices(batch, max_rows=SLICE_ROWS)]]))

    return docs.withColumn("quality_score", score(F.col(text_column)))
