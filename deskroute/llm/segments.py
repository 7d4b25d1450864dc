"""Tokenisation of texts by way of their distinct segments.

Sub-word tokenizers work inside short stretches of text (a word with the space
before it), and a corpus repeats these all the time. A text is cut where no
token can cross, each distinct segment is encoded once and remembered, and a
text's ids are gathered from its segments' ids.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, repeat

import numpy as np

KEPT_SEGMENTS = 500_000


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every stretch, back to back."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return shift + np.arange(len(shift))


class SegmentEncoder:
    """Encodes blocks of texts; memory is bounded by ``kept`` segments and one block.

    ``cut`` splits a text into segments; ``encode`` turns a list of segments into
    their ids back to back and the number of ids of each.
    """

    def __init__(
        self,
        cut: Callable[[str], list[str]],
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        kept: int = KEPT_SEGMENTS,
    ):
        self.cut, self.encode, self.kept = cut, encode, kept
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids back to back, and the offsets that split them by text."""
        segments = [self.cut(t) for t in texts]
        every = list(chain.from_iterable(segments))
        if len(self.places) > self.kept:
            self._clear()
        place = np.fromiter(map(self.places.get, every, repeat(-1)), np.int64, len(every))
        unknown = np.flatnonzero(place < 0)
        if len(unknown):
            missed = [every[i] for i in unknown.tolist()]
            new = list(dict.fromkeys(missed))
            known = len(self.places)
            added, sizes = self.encode(new)
            self.places.update(zip(new, range(known, known + len(new))))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, added.astype(np.int32)))
            place[unknown] = np.fromiter(map(self.places.get, missed), np.int64, len(missed))
        sizes = self.ends[place + 1] - self.ends[place]
        counts = np.fromiter(map(len, segments), np.int64, len(segments))
        before = np.concatenate(([0], np.cumsum(sizes)))
        offsets = before[np.concatenate(([0], np.cumsum(counts)))]
        return self.ids[spread(self.ends[place], sizes)], offsets
