"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A segment starts as single characters. An agenda holds every adjacent pair whose
joined text is a piece, best score first and leftmost first among equals; the
best pair is merged and its new neighbours join the agenda, until it is empty.
Characters that are no piece fall back to their bytes. Texts are cut where no
piece could reach across, and each distinct segment is encoded once.

Words are short and many, so their agendas are the rows of one matrix, and each
step merges the best pair of every row. Long or odd segments have a heap each.

Newly met segments of every Arrow batch are encoded by the sentencepiece library
too; a difference stops the job.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskroute.llm.segments import SegmentEncoder, spread
from deskroute.llm.words import blocks

SPACE = "▁"  # stands for a space inside pieces
_BREAK = "\n"
# Latin letters, which vocabularies keep apart from all but other letters and spaces.
_LETTERS = "A-Za-z" + "-".join(map(chr, (0xC0, 0xD6))) + "-".join(map(chr, (0xD8, 0x24F)))
_SEGMENT = re.compile(
    f"{SPACE}*[{_LETTERS}]+|{SPACE}*[^{_LETTERS}{SPACE}{_BREAK}]+|{SPACE}+|{_BREAK}"
)
_ACROSS = re.compile(f"[{_LETTERS}][^{_LETTERS}]|[^{_LETTERS}{SPACE}][{_LETTERS}]|[^{SPACE}]{SPACE}|{_BREAK}")
_LONGEST_ROW = 32
_NONE = np.iinfo(np.int32).max


class PieceModel:
    """A BPE model file: its pieces, how they merge, and the library that checks them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            content = file.read()
        self.library = SentencePieceProcessor(model_proto=content)
        proto = sentencepiece_model_pb2.ModelProto.FromString(content)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or (
            rules.remove_extra_whitespaces or not rules.add_dummy_prefix
        ):
            raise ValueError(f"{path} is not a BPE model that leaves texts as they are")
        kinds = proto.SentencePiece
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [0] * 256
        self.surfaces: list[bytes] = []
        for i, piece in enumerate(proto.pieces):
            surface = piece.piece.replace(SPACE, " ").encode()
            if piece.type == kinds.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
            elif piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[3:5], 16)] = i
                surface = bytes([int(piece.piece[3:5], 16)])
            elif piece.type == kinds.CONTROL:
                surface = b""
            elif piece.type == kinds.UNKNOWN:
                surface = proto.trainer_spec.unk_surface.encode()
            else:
                raise ValueError(f"{path} has pieces of a kind that merging alone can't place")
            self.surfaces.append(surface)
        if any(map(_ACROSS.search, self.ids)):
            raise ValueError(f"{path} has pieces that reach across words or lines")
        self._tabulate()
        self.sizes = np.array([len(s) for s in self.surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.surface = np.frombuffer(b"".join(self.surfaces), np.uint8)
        self.encoder = SegmentEncoder(self._cut, self._checked)

    def _tabulate(self) -> None:
        """Sorted keys of all pairs that merge, with the score rank and id of the outcome."""
        by_score = sorted(self.ids, key=lambda p: -self.scores[p])
        rank, last = {}, None
        for place, piece in enumerate(by_score):  # equal scores share a rank
            rank[piece] = rank[last] if last and self.scores[last] == self.scores[piece] else place
            last = piece
        pairs = sorted(
            (self.ids[p[:i]] << 32 | self.ids[p[i:]], rank[p], self.ids[p])
            for p in self.ids
            for i in range(1, len(p))
            if p[:i] in self.ids and p[i:] in self.ids
        )
        self.pairs = np.array(pairs, np.int64).T
        self.single = np.full(0x110000, -1, np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of what each pair of ids merges to; no merge ranks last."""
        keys, ranks, merged = self.pairs
        wanted = left << 32 | right
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[place] == wanted, ranks[place], _NONE), merged[place]

    def _cut(self, text: str) -> list[str]:
        return _SEGMENT.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def merge_rows(self, symbols: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge segments of equal length side by side.

        ``symbols`` has a row of ids for each. Returns batches of (rows, their ids).
        """
        rows, done = np.arange(len(symbols)), []
        agenda, merged = self._pair(symbols[:, :-1], symbols[:, 1:])
        while agenda.size:
            best = agenda.argmin(axis=1)
            each = np.arange(len(rows))
            open_ = agenda[each, best] != _NONE
            done.append((rows[~open_], symbols[~open_]))
            rows, symbols, best = rows[open_], symbols[open_], best[open_]
            agenda, merged, each = agenda[open_], merged[open_], each[: len(rows)]
            symbols[each, best] = merged[each, best]
            width = symbols.shape[1]
            keep = np.arange(width) != (best + 1)[:, None]
            symbols = symbols[keep].reshape(len(rows), width - 1)
            keep = np.arange(width - 1) != best[:, None]
            agenda = agenda[keep].reshape(len(rows), width - 2)
            merged = merged[keep].reshape(len(rows), width - 2)
            for left in (best - 1, best):
                has = np.flatnonzero((left >= 0) & (left < width - 2))
                at = left[has]
                agenda[has, at], merged[has, at] = self._pair(symbols[has, at], symbols[has, at + 1])
        return [*done, (rows, symbols)]

    def encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments back to back, and the number of ids of each."""
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        symbols = self.single[points]
        starts = np.cumsum(lengths) - lengths
        odd = (lengths > _LONGEST_ROW) | (np.minimum.reduceat(symbols, starts) < 0)
        found = []
        for length in np.unique(lengths[~odd]).tolist():
            rows = np.flatnonzero(~odd & (lengths == length))
            table = symbols[starts[rows, None] + np.arange(length)]
            found += [(rows[part], ids) for part, ids in self.merge_rows(table)]
        for row in np.flatnonzero(odd).tolist():
            found.append((np.array([row]), np.array([self.merge(segments[row])])))
        sizes = np.zeros(len(segments), np.int64)
        for rows, ids in found:
            sizes[rows] = ids.shape[1]
        flat = np.empty(int(sizes.sum()), np.int32)
        first = np.cumsum(sizes) - sizes
        for rows, ids in found:
            flat[first[rows, None] + np.arange(ids.shape[1])] = ids
        return flat, sizes

    def merge(self, segment: str) -> list[int]:
        """The ids of one segment, by merging the best adjacent pair while there is one."""
        scores = self.scores
        symbols = list(segment)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [
            (-scores[pair], i, pair)
            for i, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in scores
        ]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right >= end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one side has merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = follower = after[right]
            if follower < end:
                before[follower] = left
                if (new := pair + symbols[follower]) in scores:
                    heappush(agenda, (-scores[new], left, new))
            leader = before[left]
            if leader >= 0 and (new := symbols[leader] + pair) in scores:
                heappush(agenda, (-scores[new], leader, new))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return ids

    def _checked(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments and compare them, set line by line, with the library."""
        ids, sizes = self.encode_segments(segments)
        line = self.bytes[ord(_BREAK)]
        wanted = np.insert(ids, np.cumsum(sizes) - sizes, line)
        text = (_BREAK + _BREAK.join(segments)).replace(SPACE, " ")
        if self.library.encode(text, num_threads=1) != [self.ids[SPACE], *wanted.tolist()]:
            raise ValueError("the sentencepiece library encodes a segment differently")
        return ids, sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of back-to-back ids; the space put before each text is taken off."""
        data = self.surface[spread(self.starts[ids], self.sizes[ids])].tobytes()
        ends = np.concatenate(([0], np.cumsum(self.sizes[ids])))[offsets].tolist()
        return [
            data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:])
        ]


@cache
def load_model(path: str) -> PieceModel:
    """The model at ``path``, read once in each worker process."""
    return PieceModel(path)


def _chunks(column: pa.Array, name: str):
    return blocks(iter([pa.RecordBatch.from_arrays([column], [name])]), name)


def encode_pieces(path: str, text: Column | str) -> Column:
    """A text's ids, as the model file at ``path`` encodes it, without begin or end ids.

    Null and empty texts have no ids.
    """

    def encode(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for block in _chunks(texts, "text"):
            ids, offsets = load_model(path).encoder([t or "" for t in block["text"].to_pylist()])
            parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
        return pa.concat_arrays(parts)

    return F.arrow_udf(encode, "array<int>")(text)


def decode_pieces(path: str, ids: Column | str) -> Column:
    """The text of a list of ids; null and empty lists give an empty text."""

    def decode(lists: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(lists), 1000):
            part = lists.slice(start, 1000)
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = np.concatenate(([0], np.cumsum(counts)))
            texts.append(pa.array(load_model(path).decode(part.flatten().to_numpy(), offsets), pa.string()))
        return pa.concat_arrays(texts or [pa.array([], pa.string())])

    return F.arrow_udf(decode, "string")(ids)
