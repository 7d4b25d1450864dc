"""Packing of similar documents into training sequences along a Hilbert curve.

Every document becomes a hashed vector of its tokens, projected to a few
dimensions. The vector's place on a Hilbert curve through that space is its key:
documents close on the curve use similar tokens. Documents are range-sorted by
key, and each range partition packs its documents one after another, cutting
where a sequence is full. What is left at a partition's end is cut into
sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.llm.words import blocks, mix
from deskroute.session import cut_lineage, shuffle_partitions

LENGTH = 1024
END_ID = 0
_DIMENSIONS, _BITS = 4, 12
_SPECIAL = "<|endoftext|>"
# How texts are split before merging: contractions, words, numbers, marks, white space.
_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Longer white space would exhaust the split pattern's stack, so it is cut out first.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_KEYED = "id long, curve long, doc_tokens long, ids binary"
_PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)


@cache
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranked tokens the file at ``path`` lists, one a line."""
    with open(path, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(
        path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)}
    )


def encode_text(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text. White space of any length is merged as the split pattern would have it.

    All of a gap but its last character stands for itself; the last one may belong
    to the word that follows.
    """
    parts, at = [], 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        parts.append(encoder.encode_to_numpy(text[at : gap.start()], allowed_special="all"))
        parts.append(np.array(encoder._encode_single_piece(text[gap.start() : end]), np.uint32))
        at = end
    parts.append(encoder.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of ``places``, integers of ``bits`` bits.

    Follows Skilling (2004): undo the rotations from the highest bit down, take
    the Gray code, then interleave the bits.
    """
    axes = places.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in axes:
            flip = (axis & bit) != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    fix = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        fix ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= fix
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


@cache
def _projection(size: int) -> np.ndarray:
    """A random direction for each token id, drawn by hash."""
    drawn = mix(np.arange(1, size * _DIMENSIONS + 1, dtype=np.uint64)).astype(np.float64)
    return (drawn / 2.0**63 - 1).astype(np.float32).reshape(size, _DIMENSIONS)


def _curve(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    size = 1 << max(16, int(ids.max()).bit_length())
    vectors = np.add.reduceat(_projection(size)[ids], offsets[:-1], axis=0, dtype=np.float64)
    scaled = np.tanh(4 * vectors / np.diff(offsets)[:, None])
    return hilbert_keys(((scaled + 1) * (2**_BITS - 1) / 2).astype(np.int64), _BITS)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = byte_level_encoder(tokenizer)
    squeeze = zstandard.ZstdCompressor(level=1)
    for block in blocks(batches):
        lists = [np.append(encode_text(encoder, t or ""), END_ID)
                 for t in block["text"].to_pylist()]
        packed = [squeeze.compress(ids.astype("<u4").tobytes()) for ids in lists]
        offsets = np.cumsum([0, *map(len, lists)])
        yield pa.RecordBatch.from_arrays(
            [block["id"], pa.array(_curve(np.concatenate(lists), offsets)), pa.array(np.diff(offsets)),
             pa.array(packed, pa.binary())],
            ["id", "curve", "doc_tokens", "ids"],
        )


def _pieces(waiting: list[tuple], length: int, sequence: int, final: bool) -> tuple[list, int, list]:
    """Cut waiting documents into full sequences; the rest goes back, or is cut at the end.

    A document is (id, ids as bytes, tokens, start), where start tells how many
    of its tokens are placed already.
    """
    left = sum(n - start for _, _, n, start in waiting)
    rows, at, room = [], 0, 0
    while waiting:
        if room == 0:
            if left < length and not final:
                break
            room, at = min(length, 1 << (left.bit_length() - 1)), 0
            sequence += 1
        doc, ids, n, start = waiting[0]
        take = min(room, n - start)
        rows.append((doc, start, take, ids[4 * start : 4 * (start + take)], n, sequence, at))
        at, room, left = at + take, room - take, left - take
        waiting = waiting[1:] if start + take == n else [(doc, ids, n, start + take), *waiting[1:]]
    return rows, sequence, waiting


def _pack(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor().decompress
    waiting: list[tuple] = []
    sequence = None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [c.split()[0] for c in _PIECES.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.binary() if name == "ids" else pa.int64())
             for i, name in enumerate(names)], names)

    for rows in batches:
        for part in range(0, rows.num_rows, 256):
            some = rows.slice(part, 256).to_pydict()
            if sequence is None:
                sequence = (some["part"][0] << 33) - 1
            waiting += [(i, expand(ids), n, 0)
                        for i, ids, n in zip(some["id"], some["ids"], some["doc_tokens"])]
            done, sequence, waiting = _pieces(waiting, length, sequence, final=False)
            yield batch(done)
    if waiting:
        yield batch(_pieces(waiting, length, sequence, final=True)[0])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``length``, a power of two.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level BPE's ranked tokens. A document is its ids and
    one end id, so null and empty texts are one token. Returns one row for each
    piece: doc_id, start (tokens of the document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (the
    piece's place in its sequence). Repeated rows are packed as often as they
    come. Equal texts share a curve key and are then sorted by doc_id, so any
    number of copies spreads over partitions.
    """
    keyed = cut_lineage(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(
            partial(_encode, tokenizer=tokenizer), _KEYED
        )
    )
    order = ["curve", "id", "doc_tokens"]
    return (
        keyed.repartitionByRange(shuffle_partitions(docs.sparkSession), *order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id().cast("long"))
        .mapInArrow(partial(_pack, length=length), _PIECES)
    )
