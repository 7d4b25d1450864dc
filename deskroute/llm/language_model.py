"""A hidden Markov language model trained on a whole corpus.

Hidden states emit word classes, and a class emits its words by how often the
corpus holds them. A word's class is the checksum of its last three bytes, which
is short words themselves and endings of long ones; so the model is of fixed
size while word counts follow the corpus. Every Baum-Welch pass covers all texts:
each partition sums the expected state changes and emissions of its documents,
Spark adds them up, and the next model is made from the totals, until the texts'
likelihood stops rising. The scaled forward recursion gives a text's exact
likelihood.

Word counts are looked up in two ways. At most ``FREQUENT`` words can each make
up one in ``FREQUENT`` tokens; these are broadcast. Rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.llm.words import Words, blocks, find_words, mix, utf8
from deskroute.session import cut_lineage

STATES = 8
CLASSES = 4096
END = CLASSES  # the class of the end token, which closes every text
LEAST_GAIN = 1e-5
FREQUENT = 1 << 20
SMOOTHING = 0.1
_CLASS_BYTES = 3
_TRAINING_BYTES = 8 << 20  # text whose words advance together
_COUNTED_BYTES = 16 << 20  # text whose words are counted together
_TRAINING = "classes binary, bounds binary"


@dataclass
class Markov:
    """First-state, state-change and class-emission probabilities."""

    first: np.ndarray
    change: np.ndarray
    emit: np.ndarray

    @classmethod
    def start(cls, states: int = STATES) -> Markov:
        """A near-uniform model whose states differ by hash, so that training can part them."""
        drawn = mix(np.arange(1, (CLASSES + 1) * states + 1, dtype=np.uint64)) / 2.0**64
        emit = 0.5 + drawn.reshape(CLASSES + 1, states)
        change = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), change, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int = STATES) -> Markov:
        """The model that expected counts make most likely, lightly smoothed."""
        first, change, emit = np.split(counts[:-1], [states, states + states * states])
        change = change.reshape(states, states) + 0.1
        emit = emit.reshape(CLASSES + 1, states)
        emit = emit + 0.1 * (emit.sum(axis=1, keepdims=True) + 1) / (emit.sum() + CLASSES + 1)
        first = first + 0.1
        return cls(
            first / first.sum(), change / change.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)
        )

    def _advance(self, seen: np.ndarray, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities after each token and its probability given those before, by step."""
        states, scale = np.empty_like(seen), np.empty(seen.shape[1], seen.dtype)
        ahead = np.broadcast_to(self.first[:, None], (len(self.first), max(np.diff(bounds), default=0)))
        for a, b in zip(bounds, bounds[1:]):
            now = seen[:, a:b] * ahead[:, : b - a]
            total = now.sum(axis=0)
            now /= total
            states[:, a:b], scale[a:b] = now, total
            ahead = self.change.T @ now
        return states, scale

    def forward(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each token's probability given those before.

        ``classes`` holds the texts' tokens back to back. All texts advance
        together, longest first, so each step is one small matrix product.
        """
        places, by_step, bounds = _in_steps(classes, offsets)
        emit, back = np.ascontiguousarray(self.emit.T), self.change.T.copy()
        scale, ahead = np.empty(len(by_step)), self.first[:, None]
        for a, b in zip(bounds, bounds[1:]):
            now = emit.take(by_step[a:b], axis=1)
            now *= ahead[:, : b - a]
            now.sum(axis=0, out=scale[a:b])
            now /= scale[a:b]
            ahead = back @ now
        return scale[places]

    def expected_counts(self, by_step: np.ndarray, bounds: list[int]) -> np.ndarray:
        """Expected first states, state changes and emissions of some texts, in one array.

        Takes the texts' classes in steps, as :func:`_in_steps` gives them. The last
        value is the texts' log10 probability by this model.
        """
        seen = np.take(np.ascontiguousarray(self.emit.T), by_step, axis=1)
        shares, scale = self._advance(seen, bounds)
        change = np.zeros(self.change.shape)
        behind = np.ones((len(self.first), bounds[1]), self.emit.dtype)
        # The states' shares become posteriors from the last token backwards.
        for step in range(len(bounds) - 2, 0, -1):
            a, b = bounds[step], bounds[step + 1]
            back, before = behind[:, : b - a], bounds[step - 1]
            after = seen[:, a:b] * back
            after /= scale[a:b]
            change += shares[:, before : before + b - a] @ after.T
            shares[:, a:b] *= back
            behind[:, : b - a] = self.change @ after
        heads = shares[:, : bounds[1]]
        heads *= behind
        emit = np.column_stack([np.bincount(by_step, s, CLASSES + 1) for s in shares])
        likelihood = np.log10(scale).sum(dtype=np.float64)
        return np.concatenate(
            (heads.sum(axis=1), (change * self.change).ravel(), emit.ravel(), [likelihood])
        )


def _in_steps(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """All texts' first tokens, then all second ones, and so on; within a step the longest texts come first.

    Returns each token's place in that order, the classes in it, and where each step starts and ends.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")
    bounds = np.concatenate(([0], np.cumsum(active)))
    step = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    places = bounds[step] + np.repeat(rank, lengths)
    by_step = np.empty_like(classes)
    by_step[places] = classes
    return places, by_step, bounds.tolist()


def _word_classes(words: pa.Array) -> np.ndarray:
    """The class of each word: the checksum of its last bytes, taken once for each ending."""
    data, offsets = utf8(words)
    lengths = np.minimum(np.diff(offsets), _CLASS_BYTES)
    key = lengths.copy()
    for back in range(1, _CLASS_BYTES + 1):
        byte = data[np.maximum(offsets[1:] - back, 0)].astype(np.int64) if len(data) else 0
        key = key * 256 + np.where(lengths >= back, byte, 0)
    endings, place = np.unique(key, return_inverse=True)
    sums = [
        crc32((k & 0xFFFFFF).to_bytes(_CLASS_BYTES, "little")[_CLASS_BYTES - (k >> 24) :]) % CLASSES
        for k in endings.tolist()
    ]
    return np.array(sums, np.int64)[place] if len(sums) else np.empty(0, np.int64)


def _classes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Class numbers with an end after each text, their offsets, word numbers and words."""
    ids, distinct = words.encode()
    offsets = words.per_text + np.arange(len(words.per_text))
    return np.insert(_word_classes(distinct)[ids], words.per_text[1:], END), offsets, ids, distinct


def _longest_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each batch by length, so that few blocks step through very long texts."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        yield batch.take(pa.array(np.argsort(-lengths.astype(np.int64), kind="stable")))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=_COUNTED_BYTES):
        ids, distinct = find_words(block["text"], lower=True).encode()
        yield pa.RecordBatch.from_arrays(
            [distinct.cast(pa.binary()), pa.array(np.bincount(ids, minlength=len(distinct)))],
            ["word", "n"],
        )


def _as_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts, in the order in which training steps through it."""
    for block in blocks(_longest_first(batches), size=_TRAINING_BYTES):
        classes, offsets, _, _ = _classes(find_words(block["text"], lower=True))
        _, by_step, bounds = _in_steps(classes, offsets)
        row = [by_step.astype("<u2").tobytes()], [np.array(bounds, "<i8").tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in row], ["classes", "bounds"])


def _expect(batches: Iterator[pa.RecordBatch], model: Markov) -> Iterator[pa.RecordBatch]:
    """The expected counts of one partition, from probabilities in single precision."""
    model = Markov(*(p.astype(np.float32) for p in (model.first, model.change, model.emit)))
    total = None
    for batch in batches:
        for classes, bounds in zip(batch["classes"], batch["bounds"]):
            by_step = np.frombuffer(classes.as_buffer(), "<u2").astype(np.int64)
            counts = model.expected_counts(by_step, np.frombuffer(bounds.as_buffer(), "<i8").tolist())
            total = counts if total is None else total + counts
    if total is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"]
        )


def _train(texts: DataFrame) -> Markov:
    """Passes over all texts until one raises a token's log10 probability by less than ``LEAST_GAIN``."""
    classes = cut_lineage(texts.select("text").mapInArrow(_as_classes, _TRAINING))
    # Every task sends a whole set of counts, so there are no more tasks than keep the cores busy.
    classes = classes.coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)
    n_tokens = classes.agg(F.sum(F.octet_length("classes")) / 2).first()[0]
    model, before = Markov.start(), -np.inf
    while n_tokens:
        sums = (
            classes.mapInArrow(partial(_expect, model=model), "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        )
        counts = np.zeros(len(sums))
        counts[sums["place"].to_numpy()] = sums["value"].to_numpy()
        model = Markov.from_counts(counts)
        if counts[-1] - before < LEAST_GAIN * n_tokens:
            break
        before = counts[-1]
    return model


_SCORED = "id long, tag int, word binary, n long, rows int, n_tokens long, n_known long, logs double, state_logs double"


def _score(batches, model, frequent, class_logs) -> Iterator[pa.RecordBatch]:
    """One row of sums for each text, and one for each of its rarer words."""
    known, counts = frequent.value
    known = pa.array(known, pa.large_binary())
    for block in blocks(_longest_first(batches), size=_TRAINING_BYTES):
        words = find_words(block["text"], lower=True)
        classes, offsets, ids, distinct = _classes(words)
        scale = model.forward(classes, offsets)
        logs = np.log10(scale) - class_logs[classes]
        state_logs = np.add.reduceat(logs, offsets[:-1])
        place = pc.fill_null(pc.index_in(distinct, known), -1).to_numpy()[ids]
        found = place >= 0
        owner = np.repeat(np.arange(block.num_rows), np.diff(words.per_text))
        count_logs = np.log10(counts + SMOOTHING)
        pairs, n = np.unique(owner[~found] * np.int64(len(distinct)) + ids[~found], return_counts=True)
        own, word = np.divmod(pairs, max(len(distinct), 1))
        rows, rare = block.num_rows, len(pairs)
        # A text's own row joins nothing: no word holds a space.
        keys = pa.array([b" %d" % i for i in block["id"].to_pylist()], pa.large_binary())
        id_, tag = (block[c].to_numpy() for c in ("id", "tag"))
        none = np.zeros(rare)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate((id_, id_[own]))),
                pa.array(np.concatenate((tag, tag[own]))),
                pa.concat_arrays([keys, distinct.take(pa.array(word))]).cast(pa.binary()),
                pa.array(np.concatenate((np.zeros(rows, np.int64), n))),
                pa.array(np.repeat(np.array([1, 0], np.int32), (rows, rare))),
                pa.array(np.concatenate((np.diff(offsets), none.astype(np.int64)))),
                pa.array(np.concatenate((np.bincount(owner[found], minlength=rows), none.astype(np.int64)))),
                pa.array(np.concatenate((np.bincount(owner[found], count_logs[place[found]], rows), none))),
                pa.array(np.concatenate((state_logs, none))),
            ],
            [c.split()[0] for c in _SCORED.split(", ")],
        )


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a hidden Markov model of the texts that ``training`` marks.

    ``docs`` needs ``doc_id`` and ``text``. Words are folded from A-Z; every text
    closes with an end token, so null and empty texts are one token. Returns
    doc_id, n_tokens, n_known (tokens met in training), train_tokens, base_score
    (log10 probability by single word counts with 0.1 added) and score (log10
    probability by the model). Rows equal in doc_id and text give one row.
    Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("tag"), "text",
        training.alias("training"),
    )
    known = rows.where("training")
    model = _train(known)
    words = cut_lineage(
        known.select("text").mapInArrow(_count, "word binary, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_ends = known.count()
    tail = F.when(F.octet_length("word") > _CLASS_BYTES,
                  F.substring("word", -_CLASS_BYTES, _CLASS_BYTES)).otherwise(F.col("word"))
    by_class = words.groupBy((F.crc32(tail) % CLASSES).alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct")
    ).collect()
    n_tokens = sum(r["n"] for r in by_class) + n_ends
    n_distinct = sum(r["distinct"] for r in by_class) + (n_ends > 0)
    whole = np.full(CLASSES + 1, SMOOTHING)
    for r in by_class:
        whole[r["class"]] = r["n"] + SMOOTHING * (r["distinct"] + 1)
    class_logs = np.log10(whole)
    class_logs[END] = 0.0  # its class holds nothing but the end token

    often = words.where(F.col("n") * FREQUENT >= n_tokens).toArrow()
    frequent = spark.sparkContext.broadcast((often["word"].to_pylist(), often["n"].to_numpy()))
    scored = rows.drop("training").mapInArrow(
        partial(_score, model=model, frequent=frequent, class_logs=class_logs), _SCORED
    )
    rarer = words.where(F.col("n") * FREQUENT < n_tokens).withColumnRenamed("n", "count")
    count = F.coalesce("count", F.lit(0))
    sums = (
        scored.join(rarer, "word", "left")
        .groupBy("id", "tag")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("logs") + F.col("n") * F.log10(count + SMOOTHING)).alias("logs"),
            F.sum("state_logs").alias("state_logs"),
        )
    )
    end_log = float(np.log10(n_ends + SMOOTHING))
    whole_log = float(np.log10(n_tokens + SMOOTHING * (n_distinct + 1)))
    each = {c: F.col(c) / F.col("rows") for c in ("n_tokens", "n_known", "logs", "state_logs")}
    return sums.select(
        F.col("id").alias("doc_id"),
        each["n_tokens"].cast("long").alias("n_tokens"),
        (each["n_known"] + int(n_ends > 0)).cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (each["logs"] + end_log - each["n_tokens"] * whole_log).alias("base_score"),
        (each["logs"] + each["state_logs"]).alias("score"),
    )
