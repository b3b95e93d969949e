"""Quality scores from histogram gradient-boosted trees over document statistics.

The statistics describe the shape of a text (case, symbols, repetition, line
and word lengths) and not its vocabulary, so they carry over between languages.
Trees are grown on binned columns of a bounded labelled sample and kept as flat
arrays, which numpy walks for a whole chunk of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_texts, sample
from .words import words_of

# Training reads at most this many labelled documents, chosen by a hash of the
# doc_id; scoring always covers every document.
TRAINING_ROWS = 40_000
BINS, DEPTH, TREES, RATE = 64, 4, 80, 0.15
STATISTICS = 18  # numbers that describe a document

_CLASSES = np.full(256, 7, np.int64)  # 7: bytes of characters beyond ASCII
for _k, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                             b" \t\r\v\f", b"\n", b".,;:?!'\"()-")):
    _CLASSES[list(_chars)] = _k
_CLASSES[[b for b in range(128) if _CLASSES[b] == 7]] = 6


def _statistics(chunk: pa.RecordBatch) -> dict:
    words = words_of(chunk.column("text"), lower=True)
    count = chunk.num_rows
    row = np.repeat(np.arange(count), np.diff(words.begins))
    kinds = np.bincount(row * 8 + _CLASSES[words.data], minlength=8 * count).reshape(count, 8)
    kinds[:, 3] -= 1  # the space put after each text
    sizes = words.ends - words.starts
    last = words.data[np.maximum(words.ends - 1, 0)] if len(sizes) else words.data[:0]
    odd_end = _CLASSES[last] == 6
    stops = (last == 46) | (last == 63) | (last == 33)
    features = np.zeros((count, STATISTICS), np.float32)
    for i, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
        n = b - a
        if not n:
            continue
        own = words.hashes[a:b]
        _, times = np.unique(own, return_counts=True)
        pairs = np.unique(own[1:] * np.uint64(3) + own[:-1])
        total = max(1, int(kinds[i].sum()))
        features[i] = [np.log1p(n), sizes[a:b].mean(), sizes[a:b].std(), len(times) / n, times.max() / n,
                       (len(pairs) + 1) / n, (own[1:] == own[:-1]).mean() if n > 1 else 0,
                       odd_end[a:b].mean(), stops[a:b].mean(), (sizes[a:b] == 1).mean(),
                       *(kinds[i] / total)]
    return {"doc_id": chunk.column("doc_id"), "features": list(features)}


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` of every whole text; a text without words has zeros."""
    return map_texts(docs.select("doc_id", "text"), lambda: _statistics,
                     "doc_id long, features array<float>")


@dataclass
class Trees:
    """Complete trees of equal depth: inner nodes by level, then leaves, a row for each tree."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            while len(x) and at[0] < len(feature):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - len(feature)] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the log loss.  Without rows of both labels the score is their share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**DEPTH - 1
    trees = Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(y)) < 2:
        return trees
    columns = x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, c], x[:, c]) for c in range(columns)], 1)
    cells = bins + np.arange(columns) * BINS
    total, found = np.full(len(y), base), ([], [], [])
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        at = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, many = 2**level - 1, 2**level
            where = (((at - first) * columns * BINS)[:, None] + cells).ravel()
            g, h = (np.bincount(where, np.repeat(v, columns), many * columns * BINS)
                    .reshape(many, columns, BINS).cumsum(2) for v in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g**2 / (h + 1) + (all_g - g)**2 / (all_h - h + 1) - all_g**2 / (all_h + 1))[:, :, :-1]
            gain[(h[:, :, :-1] < 2) | ((all_h - h)[:, :, :-1] < 2)] = 0
            best = gain.reshape(many, -1).argmax(1)
            c, b = np.divmod(best, BINS - 1)
            useful = gain.reshape(many, -1).max(1) > 1e-6
            feature[first:first + many] = c
            threshold[first:first + many] = np.where(useful, edges[b, c], np.inf)
            at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > threshold[at])
        g, h = (np.bincount(at - inner, v, inner + 1) for v in (slope, curve))
        leaf = RATE * g / (h + 1)
        total = total + leaf[at - inner]
        for kept, new in zip(found, (feature, threshold, leaf)):
            kept.append(new)
    return Trees(base, *map(np.stack, found))


def train(features: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Grow trees on labelled statistics: ``labels`` has ``doc_id`` and ``quality`` 0 or 1.

    Null labels are left out; without any, every document scores one half.  At most ``rows`` rows reach the driver.
    """
    some = sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id", rows)
    known = (features.join(some, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
             .select("features", "quality").toPandas())
    x = np.array(known["features"].tolist(), np.float32).reshape(len(known), STATISTICS)
    return grow(x, known["quality"].to_numpy(np.float64))


def score(features: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id, score``: the probability that each row's document is good, empty texts too."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array(frame["features"].tolist(), np.float32).reshape(len(frame), STATISTICS)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": trees.score(x)})

    return features.select("doc_id", "features").mapInPandas(run, "doc_id long, score double")
