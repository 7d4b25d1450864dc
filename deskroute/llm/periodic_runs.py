"""Runs of words that repeat with a fixed period, and texts with the repeats taken out.

A run is a stretch of words that equals itself shifted by ``period`` words, at
least ``MIN_TIMES`` periods long. Each of its words therefore occurs at least
that often in it, which is what finds the runs:

1. A word that is rarer than that within its stretch of text can be in no run
   there, so it splits the stretch. The pieces are counted afresh and split
   again until nothing changes; pieces too short for a run are dropped. Ordinary
   prose is used up within a few rounds.
2. The stretches that are left are scanned for every lag they have room for. A run
   covers at least three consecutive multiples of its lag, so only
   those places are looked at: a stretch of n words costs about n log n steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskroute.llm.segments import spread
from deskroute.llm.words import blocks, find_words

MIN_TIMES = 4  # periods a run lasts at least
MIN_WORDS = 6
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_PROBES = np.arange(1, 16) / 8  # places within two periods, as parts of one


def surviving_stretches(numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of texts that can still hold a run.

    ``numbers`` are the words of all texts, text ``i`` from ``bounds[i]`` to
    ``bounds[i + 1]``.
    """
    starts, ends = bounds[:-1], bounds[1:]
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        long = ends - starts >= MIN_WORDS
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        lengths = ends - starts
        at = spread(starts, lengths)
        stretch = np.repeat(np.arange(len(starts)), lengths)
        key = pa.array(stretch * (int(numbers.max()) + 1) + numbers[at]).dictionary_encode()
        key = key.indices.to_numpy()
        often = np.bincount(key)[key] >= MIN_TIMES
        whole = np.logical_and.reduceat(often, np.cumsum(lengths) - lengths)
        done.append((starts[whole], ends[whole]))
        # Runs of frequent words within the other stretches go on to the next round.
        on = np.flatnonzero(often & ~whole[stretch])
        new = np.ones(len(on), bool)
        new[1:] = (np.diff(on) != 1) | (np.diff(stretch[on]) != 0)
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(on))[: len(heads)] - 1
        starts, ends = at[on[heads]], at[on[tails]] + 1
    if not done:
        return starts, ends
    return np.concatenate([s for s, _ in done]), np.concatenate([e for _, e in done])


def _same_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays share at their start; looks little further than that."""
    at, size, most = 0, 64, min(len(a), len(b))
    while at < most:
        differ = a[at : min(at + size, most)] != b[at : min(at + size, most)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return most


def periodic_runs(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, one row each, by start and period."""
    starts, ends = surviving_stretches(numbers, bounds)
    order = np.argsort(starts - ends, kind="stable")  # longest first
    starts, lengths = starts[order], (ends - starts)[order]
    words = numbers[spread(starts, lengths)]
    places = np.concatenate(([0], np.cumsum(lengths)))
    reach = np.zeros(len(words), np.int64)  # how far the runs found at a place go
    runs = []
    for lag in range(1, int(lengths.max(initial=0)) // MIN_TIMES + 1):
        least = max(MIN_WORDS, MIN_TIMES * lag)
        end = places[np.searchsorted(-lengths, -least, "right")]
        seen = words[:end:lag]
        same = seen[1:] == seen[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        if not len(found):
            continue
        # Places that lie in a run of a smaller period, three lags long, lead to that run again.
        found = found[reach[found] <= found + 3 * lag]
        for probe in (_PROBES * lag).astype(np.int64):
            found = found[words[found + probe] == words[found + probe + lag]]
        stretch = np.searchsorted(places, found, "right") - 1
        after = 0
        for at, s in zip(found.tolist(), stretch.tolist()):
            if at < after:
                continue
            low, high = int(places[s]), int(places[s + 1])
            right = _same_for(words[at : high - lag], words[at + lag : high])
            if not right:
                continue
            left = _same_for(words[low:at][::-1], words[low + lag : at + lag][::-1])
            after = at + right + 1
            first, last = at - left, at + right + lag
            if last - first >= least and reach[first] < last:
                reach[first:last] = np.maximum(reach[first:last], last)
                runs.append((int(starts[s]) + first - low, last - first, lag))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _collapse_block(texts: pa.Array) -> pa.Array:
    words = find_words(texts)
    numbers, _ = words.encode()
    start, length, period = periodic_runs(numbers.astype(np.int64), words.per_text).T
    depth = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    text = np.searchsorted(words.per_text, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(start - words.per_text[text]), pa.array(length), pa.array(period)], fields=list(_RUN)
    )
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, runs), words.joined(np.cumsum(depth[:-1]) == 0)],
        ["runs", "collapsed_text"],
    )


def _collapse(texts: pa.Array) -> pa.Array:
    rows = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [_collapse_block(b["text"]) for b in blocks(iter([rows]))]
    return pa.concat_arrays(parts or [_collapse_block(texts)])


def collapse_runs(text: str) -> Column:
    """A struct of a text's periodic runs and the text with each run cut to one period.

    ``runs`` lists start (word number, from 0), length and period of each maximal run, by
    start and period; ``collapsed_text`` joins the words that stay by one space.
    Overlapping runs are judged on the text as given. Null, empty and blank texts
    have no runs and an empty collapsed text.
    """
    return F.arrow_udf(
        _collapse, "runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    )(text)
