"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import small_batches, stored
from strata.llm.text import SPACED, byte_slices, find_words, text_column

_BYTE_KINDS = {
    "capital": range(0x41, 0x5B),
    "digit": range(0x30, 0x3A),
    "stop": b".,;:?'-",
    "mark": sorted(set(range(0x21, 0x7F)) - {c for c in range(0x7F) if chr(c).isalnum()} - set(b".,;:?'-")),
    "line": b"\n",
}
#: The statistics, in the order of the feature vector.
STATISTICS = (*_BYTE_KINDS, "length", "word_length", "distinct", "repeated", "commonest", "marked")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text.

    Shares (of capitals, digits, sentence marks, other marks, line ends; of
    distinct, immediately repeated, commonest and mark-ended words) enter as
    square roots, lengths as logarithms, which brings them closer to normal.
    """
    out = np.zeros((len(texts), len(STATISTICS)))
    kinds = np.zeros(256, dtype=np.uint8)
    for kind, members in enumerate(_BYTE_KINDS.values(), 1):
        kinds[list(members)] = kind
    for at, data, offsets in byte_slices(texts):
        count, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
        rows = out[at : at + count]
        own = kinds[data]
        places = np.flatnonzero(own)
        text = np.searchsorted(offsets, places, side="right") - 1
        found = np.bincount(text * 6 + own[places], minlength=count * 6).reshape(count, 6)[:, 1:]
        rows[:, : len(_BYTE_KINDS)] = np.sqrt(found / size[:, None])
        words = find_words(data, offsets, SPACED)
        n = np.diff(words.bounds)
        many = np.maximum(n, 1)
        lengths = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        marked = np.concatenate(([0], np.cumsum(own[words.ends - 1] == 4)))
        same = np.concatenate(([0, 0], np.cumsum(words.keys[1:] == words.keys[:-1])))[: len(words.keys) + 1]
        rows[:, 5] = np.log1p(n)
        rows[:, 6] = np.log1p(np.diff(lengths[words.bounds]) / many)
        rows[:, 8] = np.sqrt(np.maximum(same[words.bounds[1:]] - same[np.minimum(words.bounds[:-1] + 1, len(same) - 1)], 0) / many)
        rows[:, 10] = np.sqrt(np.diff(marked[words.bounds]) / many)
        for i in np.flatnonzero(n):
            keys = np.sort(words.keys[words.bounds[i] : words.bounds[i + 1]])
            runs = np.diff(np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))))
            rows[i, 7] = np.log(len(runs)) / np.log(len(keys)) if len(keys) > 1 else 1.0
            rows[i, 9] = np.sqrt(runs.max() / len(keys))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, inverse Cholesky factor of the covariance, log determinant; and the log prior odds."""

    means: np.ndarray
    whitening: np.ndarray
    log_dets: np.ndarray
    odds: float
    temper: float = 4.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 from the difference of the classes' log densities.

        The difference is divided by ``temper``, since statistics of a text
        depend on each other more than a normal law admits.
        """
        logs = [
            -0.5 * (((features - m) @ w.T) ** 2).sum(axis=1) - 0.5 * d
            for m, w, d in zip(self.means, self.whitening, self.log_dets)
        ]
        return 1 / (1 + np.exp(-np.clip((logs[1] - logs[0]) / self.temper + self.odds, -50, 50)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per label: the sums of 1, x and x x' over a partition, as (label, place, value)."""
    size = 1 + len(STATISTICS)
    total = np.zeros((2, size, size))
    for batch in batches:
        x = np.stack(batch.column(0).to_numpy(zero_copy_only=False)) if len(batch) else np.zeros((0, size - 1))
        x = np.hstack([np.ones((len(x), 1)), x])
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for label in (0, 1):
            total[label] += x[labels == label].T @ x[labels == label]
    places = np.arange(total.size)
    yield pa.record_batch({"place": pa.array(places), "value": pa.array(total.ravel())})


def fit_quality(labelled: DataFrame, shrink: float = 0.1) -> QualityModel | None:
    """Fit on ``features`` and ``quality`` (0 or 1); None unless both labels occur at least twice.

    Each class covariance is drawn towards the pooled one by ``shrink``, and
    further the fewer rows the class has. The sums behind it cover all rows.
    """
    rows = labelled.select("features", F.col("quality").cast("int")).where("quality in (0, 1)")
    sums = small_batches(rows).mapInArrow(_moments, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    size = 1 + len(STATISTICS)
    total = np.zeros(2 * size * size)
    for place, value in sums:
        total[place] = value
    total = total.reshape(2, size, size)
    n = total[:, 0, 0]
    if n.min() < 2:
        return None
    means = total[:, 0, 1:] / n[:, None]
    covs = total[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(n / n.sum(), covs, axes=1)
    target = pooled + np.diag(np.maximum(np.diag(pooled), 1e-6) * 0.05)
    whitening, log_dets = [], []
    for count, cov in zip(n, covs):
        weight = max(shrink, (size - 1) / (size - 1 + count))
        factor = np.linalg.cholesky((1 - weight) * cov + weight * target)
        whitening.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whitening), np.array(log_dets), float(np.log(n[1] / n[0])))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = statistics(text_column(batch, "text"))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(STATISTICS)
        features = pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))
        yield pa.record_batch({"doc_id": batch.column(0), "features": features})


def _scored(model: QualityModel | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), len(STATISTICS))
            scores = model.scores(x) if model else np.full(len(batch), 0.5)
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores)})

    return run


def _prepared(docs: DataFrame, labels: DataFrame, training: str) -> tuple[DataFrame, QualityModel | None]:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    featured = stored(small_batches(texts).mapInArrow(_featured, "doc_id long, features array<double>"), "text-statistics")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where("doc_id is not null")
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return featured, fit_quality(featured.where(training).join(known, "doc_id"))


def quality_scores(docs: DataFrame, labels: DataFrame, training: str = "true") -> DataFrame:
    """``doc_id`` and ``score``, the probability (0 to 1) that a document is of good quality.

    Learns from the documents whose id occurs in ``labels`` (``doc_id``,
    ``quality`` 0 or 1) and meets the SQL condition ``training``; then scores
    all. One row per input row; a null text counts as empty. If a document has
    several labels, the highest holds. Without enough labels every score is 0.5.
    Only texts decide a score; other columns are ignored.
    """
    featured, model = _prepared(docs, labels, training)
    return small_batches(featured).mapInArrow(_scored(model), "doc_id long, score double")


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``least`` or more after learning from all labels."""
    _, model = _prepared(docs, labels, "true")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(statistics(text_column(batch, "text")))
            yield batch.filter(pa.array(scores >= least))

    return small_batches(docs).mapInArrow(run, docs.schema) if model else docs
