"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics: lengths, shares of kinds
of characters, and how much its words and lines repeat. Each class has a mean
and a covariance, shrunk towards the pooled variances. A text's score is the
posterior probability of the good class, from the difference of the two
Mahalanobis log densities, solved with the Cholesky factors the model keeps.

Class counts, sums and cross products are summed over all labelled documents by
Spark; the driver sees a few hundred numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.llm.words import blocks, find_words

SHRINKAGE = 0.05
_BLOCK_BYTES = 1 << 20  # statistics need some forty times a block's memory
ACCEPT_FROM = 0.3
_KINDS = 8
_KIND = np.full(256, 6, np.uint8)  # other symbols
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[0x80:] = 1  # parts of characters outside ASCII
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[[ord(c) for c in ".,;:'\"-()?"]] = 4
_KIND[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 5
_KIND[0x0A] = 7
N_FEATURES = _KINDS + 7


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log of a share drawn towards 2 %, so that short texts don't stand out by chance."""
    return np.log((part + 1.0) / (whole + 50.0))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` transformed statistics for each text."""
    words = find_words(texts)
    rows = len(texts)
    text = np.repeat(np.arange(rows), np.diff(words.offsets))
    kinds = np.bincount(text * _KINDS + _KIND[words.data], minlength=rows * _KINDS)
    kinds = kinds.reshape(rows, _KINDS)
    n_bytes, n_words = np.diff(words.offsets), np.diff(words.per_text)

    ids, _ = words.encode()
    owner = np.repeat(np.arange(rows), n_words)
    lengths = (words.ends - words.starts).astype(float)
    mean = np.bincount(owner, lengths, rows) / np.maximum(n_words, 1)
    spread = np.bincount(owner, (lengths - mean[owner]) ** 2, rows) / np.maximum(n_words, 1)
    same = np.zeros(len(ids), bool)
    same[1:] = (ids[1:] == ids[:-1]) & (owner[1:] == owner[:-1])
    again = np.bincount(owner[same], minlength=rows)
    last = words.data[words.ends - 1] if len(ids) else words.data[:0]
    marked = np.bincount(owner[_KIND[last] == 6], minlength=rows)
    pairs = np.sort(owner * (int(ids.max(initial=0)) + 1) + ids)
    new = np.ones(len(pairs), bool)
    new[1:] = np.diff(pairs) != 0
    distinct = np.bincount(owner[new], minlength=rows)  # sorting keeps each text's places
    runs = np.diff(np.append(np.flatnonzero(new), len(pairs)))
    top = np.zeros(rows)
    np.maximum.at(top, owner[new], runs)
    return np.column_stack([
        *(_log_share(kinds[:, k], n_bytes) for k in range(1, _KINDS)),
        np.log1p(n_words),
        np.log((n_words * mean + 50) / (n_words + 10)),
        np.log((n_words * spread + 60) / (n_words + 10)),
        np.log1p(distinct) / np.log(n_words + 2.0),
        _log_share(top, n_words),
        _log_share(again, n_words),
        _log_share(marked, n_words),
        _log_share(kinds[:, 2], n_words),
    ])


@dataclass
class Discriminant:
    """Means, Cholesky factors and log priors of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    priors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        logs = []
        for mean, factor, prior in zip(self.means, self.factors, self.priors):
            scaled = np.linalg.solve(factor, (features - mean).T)
            logs.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (scaled**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and cross products of each class in one partition."""
    width = 1 + N_FEATURES
    total = np.zeros((2, width, width))
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
        rows = np.column_stack([np.ones(len(features)), features])
        good = batch["quality"].to_numpy() == 1
        for label in (0, 1):
            chosen = rows[good == bool(label)]
            total[label] += chosen.T @ chosen
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"]
    )


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=_BLOCK_BYTES):
        rows = pa.array(list(statistics(block["text"])), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([block["doc_id"], rows], ["doc_id", "features"])


def fit_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE
) -> Discriminant:
    """Fit the classes to all of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks.

    A document with several labels counts as good if one of them says so; null
    labels and labels of unknown documents are ignored. A class with too few
    documents falls back to the pooled covariance; without any labels every
    text scores 0.5.
    """
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("quality")
    )
    features = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _features, "doc_id long, features array<double>"
    )
    sums = (
        features.join(marks, "doc_id")
        .select("quality", "features")
        .mapInArrow(_moments, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value"))
        .collect()
    )
    width = 1 + N_FEATURES
    total = np.zeros(2 * width * width)
    for place, value in sums:
        total[place] = value
    total = total.reshape(2, width, width)
    counts = total[:, 0, 0]
    means = total[:, 0, 1:] / np.maximum(counts, 1)[:, None]
    scatter = total[:, 1:, 1:] - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / max(counts.sum(), 1)
    target = np.diag(np.diag(pooled) + 1e-3)
    factors = []
    for n, own in zip(counts, scatter):
        weight = n / (n + N_FEATURES)  # few documents lean on the pooled covariance
        covariance = weight * own / max(n, 1) + (1 - weight) * pooled
        factors.append(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target))
    if not counts.all():
        means[:] = means.sum(axis=0)
        factors = [factors[0], factors[0]]
    return Discriminant(means, np.array(factors), np.log((counts + 1) / (counts.sum() + 2)))


def quality_score(model: Discriminant, text: Column | str) -> Column:
    """The probability, from 0 to 1, that a text is good; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.score(statistics(b["text"])) for b in blocks(iter([rows]), size=_BLOCK_BYTES)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(score, "double")(text)
