"""Words and word sequences of Arrow text columns, as numpy arrays.

A word is a run of characters other than the six ASCII white-space characters.
Null texts count as empty. Every helper works on a whole block of texts at
once; :func:`blocks` bounds how much text a block holds, so memory follows the
block size (or the longest single text) and not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes back to back, and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``size`` bytes of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """The words of a block: ``data[starts[i]:ends[i]]``; text ``d`` owns words
    ``per_text[d]`` to ``per_text[d + 1]`` and the bytes between its ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal for equal words, and the distinct words."""
        offsets = np.zeros(len(self.starts) + 1, np.int64)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        values = self.data[~_GAP[self.data]]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def single_spaced(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The words with one space between neighbours, and where each starts and ends."""
        gap = _GAP[self.data]
        keep = ~gap
        keep[1:] |= ~gap[:-1]
        starts = (np.cumsum(keep) - 1)[self.starts]
        line = np.where(gap, np.uint8(0x20), self.data)[keep].tobytes()
        return line, starts, starts + self.ends - self.starts

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's ``kept`` words joined by one space."""
        gap = _GAP[self.data]
        keep = np.zeros(len(self.data), bool)
        keep[~gap] = np.repeat(kept, self.ends - self.starts)
        before = np.concatenate(([0], np.cumsum(kept)))
        text = np.repeat(np.arange(len(self.per_text) - 1), np.diff(self.per_text))
        later = kept & (before[:-1] > before[self.per_text[:-1]][text])
        keep[self.starts[later] - 1] = True
        data = np.where(gap, np.uint8(0x20), self.data)[keep]
        offsets = np.concatenate(([0], np.cumsum(keep)))[self.offsets]
        return pa.Array.from_buffers(
            pa.large_string(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)],
        ).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        ids, distinct = self.encode()
        return hash_values(distinct)[ids]


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, count=len(values)
    )


def find_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Locate the words of every text; ``lower`` folds A-Z first."""
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    solid = ~_GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~solid[:-1]
    after[:-1] |= ~solid[1:]
    starts = np.flatnonzero(solid & before)
    ends = np.flatnonzero(solid & after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def runs(flags: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of runs of true flags, also cut where ``breaks`` is true."""
    on = np.flatnonzero(flags)
    new = np.ones(len(on), bool)
    new[1:] = np.diff(on) != 1
    if breaks is not None:
        new |= breaks[on]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(on))[: len(heads)] - 1
    return on[heads], on[tails]


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``length`` consecutive word hashes for every place one starts."""
    count = max(len(words) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _MIX + words[i : i + count]
    return mix(total)


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``length``-word shingles.

    A text with fewer words has its whole word sequence as the only shingle; a
    text without words has none.
    """
    hashes = words.hashes()
    full = sequence_hashes(hashes, length)
    for a, b in zip(words.per_text[:-1].tolist(), words.per_text[1:].tolist()):
        if b - a >= length:
            yield np.unique(full[a : b - length + 1])
        else:
            yield sequence_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _renumber(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    pairs = left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def repeated_sequences(
    words: np.ndarray, hashes: np.ndarray, length: int, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which runs of ``length`` words occur at several of ``starts``, and a number for each.

    Returns the places in ``starts`` and numbers that are equal only for equal
    words: hashes rule out most runs, but never decide that two are equal.
    """
    marks = sequence_hashes(hashes, length)[starts]
    ordered = np.sort(marks)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    found = np.flatnonzero(np.isin(marks, again))
    at = starts[found]
    content = words[at]
    for i in range(1, length):
        content = _renumber(content, words[at + i])
    return found, content
