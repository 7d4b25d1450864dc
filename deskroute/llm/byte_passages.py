"""Removal of byte passages that an earlier document already holds, by suffix arrays.

Every ``window`` bytes of a document are a window. A window is repeated when the
same bytes also start somewhere in a document with a smaller id; all bytes of
repeated windows are removed.

Suffixes are sorted by their first ``window`` bytes. The longest previous factor of a
suffix is what it shares with the nearest suffix of a smaller document before or after it in
that order; its window is repeated if that factor spans the whole window.

One suffix array of a whole corpus would not fit anywhere, so suffixes that can
match are brought together first. The eight bytes of a window with the smallest
hash are its anchor. Consecutive windows mostly share it and travel as one string
to the anchor's bucket, where equal windows are sure to meet. Within a block of
texts, repeats are settled before anything travels: a passage that millions of
documents share goes to its bucket once a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.llm.passages import NO_ID
from deskroute.llm.rows import free_name, with_row_places
from deskroute.llm.segments import spread
from deskroute.llm.words import blocks, lowest, mix, runs, utf8
from deskroute.session import shuffle_partitions

WINDOW = 50
BUCKETS_PER_PARTITION = 8
_ANCHOR = 8  # bytes of an anchor, and of the keys by which suffixes are sorted
_BLOCK_BYTES = 1 << 20  # text whose repeats are settled together
_PACKED_BYTES = 16 << 20  # text whose strings are compressed together
_SLICE = 1 << 15  # windows hashed at a time
_SORTED = 1 << 20  # repeated windows sorted at a time
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes at every place as one number, without a copy."""
    return np.ndarray((max(len(data) - _ANCHOR + 1, 0),), f"{order}u8", data, 0, (1,))


def _window_hashes(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A hash of the window at each of ``starts``, which ascend.

    Hashes of short strings are joined to those of strings up to twice as long.
    """
    found = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _SLICE):
        own = starts[i : i + _SLICE]
        low, size = int(own[0]), _ANCHOR
        hashes = _grams(data[low : int(own[-1]) + window]).copy()
        while size < window:
            step = min(size, window - size)
            hashes = hashes[:-step] * _FACTOR + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
            size += step
        found[i : i + _SLICE] = mix(hashes[own - low])
    return found


def matches_earlier(
    data: np.ndarray, starts: np.ndarray, texts: np.ndarray, ids: np.ndarray, window: int
) -> np.ndarray:
    """Whether the window at each of ``starts`` also starts in a document with a smaller id.

    ``starts`` ascend; ``texts`` are the numbers of their texts, ``ids`` the texts'
    documents. Hashes only rule out windows that occur once; the others are sorted as
    suffixes, by all their bytes. Equal windows have equal hashes, so that many of
    them are sorted in parts, by hash, and memory stays near the hashes' own.
    """
    earlier = np.zeros(len(starts), bool)
    hashes = _window_hashes(data, starts, window)
    ordered = np.sort(hashes.astype("<u8", copy=False).view("<u4")[::2])  # halves are enough to rule out
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    del ordered
    if not len(again):
        return earlier
    # A table by the hashes' last bits lets through what repeats, and little else.
    bits = np.uint64((1 << min(32 * len(again), 2 * len(starts), 2**31).bit_length()) - 1)
    repeated = np.zeros(int(bits) + 1, bool)
    repeated[again & np.uint32(bits)] = True
    del again
    likely = np.empty(len(starts), bool)
    for i in range(0, len(starts), _SLICE):
        likely[i : i + _SLICE] = repeated[hashes[i : i + _SLICE] & bits]
    del repeated
    parts = np.count_nonzero(likely) // _SORTED + 1
    for part in range(parts):
        own = likely if parts == 1 else likely & (hashes % np.uint64(parts) == part)
        found = np.flatnonzero(own)
        if len(found):
            found = found[np.argsort(hashes[found])]
            order, smaller = _after_smaller(data, starts[found], ids[texts[found]], hashes[found], window)
            earlier[found[order]] = smaller
    return earlier


def _after_smaller(
    data: np.ndarray, at: np.ndarray, ids: np.ndarray, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes ``at``, and whether a smaller document shares each one's window.

    ``hashes`` ascend: one suffix of each hash is enough to sort them all.
    """
    heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    sizes = np.diff(np.append(heads, len(at)))
    grams = _grams(data, ">")  # these sort like their bytes
    steps = [*range(0, window - _ANCHOR, _ANCHOR), window - _ANCHOR]
    order = np.lexsort([grams[at[heads] + step].astype(np.uint64) for step in reversed(steps)])
    order = spread(heads[order], sizes[order])
    at = at[order]
    shorter = np.zeros(len(at), bool)  # shares less than a window with the suffix before
    shorter[0] = True
    for step in steps:
        key = grams[at + step]
        shorter[1:] |= key[1:] != key[:-1]
    # Smallest document up to here and from here on, as far as whole windows are shared.
    rank = np.unique(ids[order], return_inverse=True)[1]
    apart = np.cumsum(shorter) * len(at)
    before = np.minimum.accumulate(rank - apart) + apart
    after = np.minimum.accumulate((rank + apart)[::-1])[::-1] - apart
    return order, np.minimum(before, after) < rank


def _pack_places(places: list[np.ndarray], squeeze: zstandard.ZstdCompressor) -> bytes:
    """Columns of longs as differences between rows, equal-valued bytes side by side."""
    rows = np.ascontiguousarray(np.diff(np.asarray(places, np.int64), axis=1, prepend=0).astype("<i8"))
    return squeeze.compress(rows.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack_places(packed: bytes) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    rows = np.ascontiguousarray(flat.T).view("<i8").reshape(4, -1)
    return np.cumsum(rows, axis=1)


def _cut_into_strings(block: pa.RecordBatch, window: int, buckets: int):
    """Repeats settled within a block, and its other windows as strings.

    Both are arrays of document ids, row keys, first bytes and last bytes; the
    strings come with their buckets and bytes.
    """
    data, offsets = utf8(block["text"])
    count = len(data) - window + 1
    if count <= 0:
        return None
    text = np.repeat(np.arange(block.num_rows), np.diff(offsets))
    whole = text[:count] == text[window - 1 :]
    starts = np.flatnonzero(whole)
    ids, keys = block["id"].to_numpy(), block["key"].to_numpy()
    earlier = np.zeros(count, bool)
    earlier[starts] = matches_earlier(data, starts, text[starts], ids, window)

    def placed(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        own = text[first]
        return np.array([ids[own], keys[own], first - offsets[own], last + window - 1 - offsets[own]])

    changed = np.ones(count, bool)
    least = lowest(mix(_grams(data)), window - _ANCHOR + 1)
    changed[1:] = (least[1:] != least[:-1]) | (text[1:count] != text[: count - 1])
    settled = placed(*runs(earlier, changed))
    first, last = runs(whole & ~earlier, changed)
    whole_text = data.tobytes()
    strings = [whole_text[a:b] for a, b in zip(first.tolist(), (last + window).tolist())]
    return settled, placed(first, last), (mix(least[first]) % np.uint64(buckets)).astype(np.int64), strings


def _pack(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        rows = []
        settled = np.concatenate([h[0] for h in held], axis=1)
        if settled.shape[1]:
            rows.append((int(settled[0, 0] % buckets), _pack_places(settled, squeeze), None))
        places, bucket = (np.concatenate([h[i] for h in held], axis=-1) for i in (1, 2))
        strings = [s for h in held for s in h[3]]
        order = np.argsort(bucket, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(order)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                own = order[a:b]
                joined = b"".join([strings[i] for i in own.tolist()])
                rows.append((int(bucket[own[0]]), _pack_places(places[:, own], squeeze), squeeze.compress(joined)))
        kinds = (("bucket", pa.int32()), ("places", pa.binary()), ("strings", pa.binary()))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [n for n, _ in kinds]
        )

    for block in blocks(batches, size=_BLOCK_BYTES):
        cut = _cut_into_strings(block, window, buckets)
        if cut is None:
            continue
        held.append(cut)
        size += sum(map(len, cut[3]))
        if size > 3 * _PACKED_BYTES:  # the strings overlap about threefold
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def _expand(packed: pa.ChunkedArray, size: int) -> np.ndarray:
    """The ``size`` bytes of strings packed by :func:`_pack`."""
    data, end = np.empty(size, np.uint8), 0
    expand = zstandard.ZstdDecompressor().decompress
    for part in packed:
        own = np.frombuffer(expand(part.as_buffer()), np.uint8)
        data[end : end + len(own)] = own
        end += len(own)
    return data


def _settle(table: pa.Table, window: int) -> pa.Table:
    """The bytes of one bucket's windows that a smaller document also holds."""
    settled = [_unpack_places(p) for p in table.filter(pc.is_null(table["strings"]))["places"].to_pylist()]
    rows = table.filter(pc.is_valid(table["strings"]))
    if rows.num_rows:
        places = np.concatenate([_unpack_places(p) for p in rows["places"].to_pylist()], axis=1)
        ids, keys, first, last = places
        sizes = last - first + 1
        data = _expand(rows["strings"], int(sizes.sum()))
        heads = np.cumsum(sizes) - sizes
        counts = sizes - window + 1
        # A bucket may hold many millions of windows: each takes few bytes.
        place = np.int32 if len(data) < 2**31 else np.int64
        starts = np.repeat((heads - np.cumsum(counts) + counts).astype(place), counts)
        starts += np.arange(len(starts), dtype=place)
        string = np.repeat(np.arange(len(ids), dtype=place), counts)
        earlier = matches_earlier(data, starts, string, ids, window)
        new = np.ones(len(starts), bool)
        new[1:] = string[1:] != string[:-1]
        a, b = runs(earlier, new)
        own = string[a]
        shift = first[own] - heads[own]
        settled.append(np.array([ids[own], keys[own], starts[a] + shift, starts[b] + shift + window - 1]))
    columns = np.concatenate(settled, axis=1)
    return pa.table({
        name: pa.array(column.astype(kind))
        for (name, kind), column in zip(
            (("id", np.int64), ("key", np.int64), ("first", np.int32), ("last", np.int32)), columns)
    })


def _cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """The bytes outside ``cuts`` (first and last byte of each), and how many went."""
    parts = []
    rows = pa.RecordBatch.from_arrays([texts, cuts], ["text", "cuts"])
    for block in blocks(iter([rows])):
        data, offsets = utf8(block["text"])
        spans = pc.list_flatten(block["cuts"])
        base = offsets[pc.list_parent_indices(block["cuts"]).to_numpy()]
        depth = np.zeros(len(data) + 1, np.int32)
        np.add.at(depth, base + pc.struct_field(spans, "first").to_numpy(), 1)
        np.add.at(depth, base + pc.struct_field(spans, "last").to_numpy() + 1, -1)
        kept = np.cumsum(depth[:-1]) == 0
        begins = ~kept
        begins[1:] &= kept[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = ~kept[heads]
        left = np.concatenate(([0], np.cumsum(kept)))[offsets]
        n_spans = np.diff(np.searchsorted(np.flatnonzero(begins), offsets))
        remaining = pa.Array.from_buffers(
            pa.large_binary(), block.num_rows,
            [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[kept])],
        ).cast(pa.binary())
        total = np.diff(offsets)
        counts = (total, total - np.diff(left), n_spans)
        parts.append(pa.StructArray.from_arrays(
            [remaining, *(pa.array(c.astype(np.int64)) for c in counts)],
            ["kept_bytes", "n_bytes", "n_removed", "n_spans"]))
    return pa.concat_arrays(parts)


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from each text the bytes whose ``window`` an earlier document also holds.

    ``docs`` needs ``doc_id`` and ``text``; ``window`` is at least eight. Returns
    its columns and, in place of any of the same name, kept_bytes (what stays of
    the text in UTF-8; a cut may split a character), n_bytes, n_removed and n_spans
    (stretches removed). All windows are judged on the texts as given. Null texts
    are empty; texts shorter than a window keep all. Bytes repeated inside one
    document stay, also where several rows share its doc_id. A null doc_id ranks
    after all others.
    """
    if window < _ANCHOR:
        raise ValueError(f"a window holds at least {_ANCHOR} bytes")
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    added = ("kept_bytes", "n_bytes", "n_removed", "n_spans")
    key = free_name(docs)
    rows = with_row_places(docs, key).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.col(key).alias("key"),
    )
    cuts = (
        rows.select("id", "key", F.col("row.text").alias("text"))
        .mapInArrow(partial(_pack, window=window, buckets=buckets), "bucket int, places binary, strings binary")
        .groupBy("bucket")
        .applyInArrow(lambda t: _settle(t, window), "id long, key long, first int, last int")
        .groupBy("id", "key")
        .agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    )
    cut = F.arrow_udf(_cut, "kept_bytes binary, n_bytes long, n_removed long, n_spans long")
    none = F.array().cast("array<struct<first:int,last:int>>")
    return (
        rows.join(cuts, ["id", "key"], "left")
        .select("row", cut("row.text", F.coalesce("cuts", none)).alias("cut"))
        .select("row.*", "cut.*")
    )
