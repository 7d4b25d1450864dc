"""Removal of word passages that an earlier document already holds.

Every run of ``window`` consecutive words of a document is a window. A window is
repeated when the same words also start somewhere in a document with a smaller
id; all words of repeated windows are removed.

Windows are counted by super-k-mers. Inside a window, the word triple with the
smallest hash is its minimiser; consecutive windows mostly share it. Such a run
of windows travels as one packed string to the bucket of its minimiser, so equal
windows always meet there, at about three words of text a window. A bucket sorts
its windows by content and document, and the first of each content owns it.

Within a block of texts, repeats are settled before anything travels: a passage
that millions of documents share goes to its bucket once a block.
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

from deskroute.llm.words import (
    blocks,
    find_words,
    hash_values,
    lowest,
    mix,
    repeated_sequences,
    runs,
    sequence_hashes,
)
from deskroute.session import shuffle_partitions

WINDOW = 13
BUCKETS_PER_PARTITION = 8
NO_ID = 2**63 - 1  # stands for a null document id
_CORE = 3  # words of a minimiser
_BLOCK_BYTES = 1 << 20  # text whose repeats are settled together
_PACKED_BYTES = 24 << 20  # strings that are compressed together
_PACKED = (
    "bucket int, ids array<long>, tags array<int>, first array<int>, last array<int>, words binary"
)
_CUT = "id long, tag int, first int, last int"


def _late(
    numbers: np.ndarray, hashes: np.ndarray, window: int, starts: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Flags, for every word, whether the window that starts there is a smaller document's too.

    ``starts`` are the words where a window starts, ``ids`` every word's document.
    Repeated windows are sorted by content and document; the first of each
    content owns it.
    """
    found, content = repeated_sequences(numbers, hashes, window, starts)
    at = starts[found]
    own = ids[at]
    order = np.lexsort((own, content))
    new = np.ones(len(at), bool)
    new[1:] = np.diff(content[order]) != 0
    owner = own[order][np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
    late = np.zeros(len(numbers), bool)
    late[at[order]] = own[order] > owner
    return late


def _cut_into_strings(block: pa.RecordBatch, window: int, buckets: int):
    """Runs of a block's windows that repeat within it, and of its other windows as strings.

    Both are columns of document ids, tags and places of words; the strings come
    with their buckets. None if the block holds no window.
    """
    core = min(_CORE, window)
    words = find_words(block["text"])
    numbers, distinct = words.encode()
    count = len(numbers) - window + 1
    if count <= 0:
        return None
    text = np.repeat(np.arange(block.num_rows), np.diff(words.per_text))
    whole = text[:count] == text[window - 1 :]
    text = text[:count]
    ids, tags = block["id"].to_numpy(), block["tag"].to_numpy()
    hashes = hash_values(distinct)[numbers]
    late = _late(numbers, hashes, window, np.flatnonzero(whole), ids[text])[:count]
    place = np.arange(count) - words.per_text[text]  # of a window in its text
    a, b = runs(late)
    settled = (ids[text[a]], tags[text[a]], place[a], place[b] + window - 1)

    least = lowest(sequence_hashes(hashes, core), window - core + 1)
    changed = np.ones(count, bool)
    changed[1:] = least[1:] != least[:-1]
    a, b = runs(whole & ~late, changed)
    line, starts, ends = words.single_spaced()
    strings = [line[x:y] for x, y in zip(starts[a].tolist(), ends[b + window - 1].tolist())]
    bucket = (mix(least[a]) % np.uint64(buckets)).astype(np.int32)
    return settled, (ids[text[a]], tags[text[a]], place[a], bucket), strings


def _pack(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Settle repeats within a block and pack its other windows by minimiser."""
    squeeze = zstandard.ZstdCompressor(level=3)
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        rows = []
        ids, tags, first, last = (np.concatenate(c) for c in zip(*(h[0] for h in held)))
        if len(ids):
            rows.append((int(ids[0] % buckets), ids, tags, first, last, None))
        ids, tags, first, bucket = (np.concatenate(c) for c in zip(*(h[1] for h in held)))
        strings = [s for h in held for s in h[2]]
        order = np.argsort(bucket, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(order)]
        for x, y in zip(cuts, cuts[1:]):
            if x < y:
                own = order[x:y]
                joined = b"\n".join([strings[i] for i in own.tolist()])
                rows.append((int(bucket[own[0]]), ids[own], tags[own], first[own], None,
                             squeeze.compress(joined)))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
                 pa.list_(pa.int32()), pa.binary()))],
            ["bucket", "ids", "tags", "first", "last", "words"],
        )

    for block in blocks(batches, size=_BLOCK_BYTES):
        cut = _cut_into_strings(block, window, buckets)
        if cut is None:
            continue
        held.append(cut)
        size += sum(map(len, cut[2]))
        if size > _PACKED_BYTES:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _settle(table: pa.Table, window: int) -> pa.Table:
    """The words of one bucket's windows that a smaller document also holds."""
    settled = table.filter(pc.is_null(table["words"]))
    parts = [[_flat(settled[c]) for c in ("ids", "tags", "first", "last")]]
    packed = table.filter(pc.is_valid(table["words"]))
    if packed.num_rows:
        expand = zstandard.ZstdDecompressor().decompress
        strings = [s for w in packed["words"].to_pylist() for s in expand(w).split(b"\n")]
        words = find_words(pa.array(strings, pa.large_binary()))
        del strings
        ids, tags, first = (_flat(packed[c]) for c in ("ids", "tags", "first"))
        run = np.repeat(np.arange(len(ids)), np.diff(words.per_text))
        numbers, distinct = words.encode()
        starts = np.flatnonzero(run[: len(run) - window + 1] == run[window - 1 :])
        late = _late(numbers, hash_values(distinct)[numbers], window, starts, ids[run])
        a, b = runs(late)
        place = first[run] + np.arange(len(run)) - words.per_text[run]
        parts.append([ids[run[a]], tags[run[a]], place[a], place[b] + window - 1])
    return pa.table({
        name: pa.array(np.concatenate([p[i] for p in parts]), kind)
        for i, (name, kind) in enumerate(
            (("id", pa.int64()), ("tag", pa.int32()), ("first", pa.int32()), ("last", pa.int32())))
    })


def _cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """The words outside ``cuts`` (first and last word of each), joined by one space."""
    parts = []
    rows = pa.RecordBatch.from_arrays([texts, cuts], ["text", "cuts"])
    for block in blocks(iter([rows])):
        words = find_words(block["text"])
        spans = pc.list_flatten(block["cuts"])
        base = words.per_text[pc.list_parent_indices(block["cuts"]).to_numpy()]
        depth = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(depth, base + pc.struct_field(spans, "first").to_numpy(), 1)
        np.add.at(depth, base + pc.struct_field(spans, "last").to_numpy() + 1, -1)
        kept = np.cumsum(depth[:-1]) == 0
        total = np.diff(words.per_text)
        left = np.diff(np.concatenate(([0], np.cumsum(kept)))[words.per_text])
        parts.append(pa.StructArray.from_arrays(
            [words.joined(kept), pa.array(total), pa.array(total - left)],
            ["kept_text", "n_words", "n_removed"]))
    return pa.concat_arrays(parts)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from each text the words whose ``window`` an earlier document also holds.

    ``docs`` needs ``doc_id`` and ``text``. Returns its columns and, in place of
    any of the same name, kept_text (the words that stay, joined by one space),
    n_words and n_removed. All windows are judged on the texts as given. Null and
    blank texts have no words; texts shorter than a window keep all. Passages
    repeated inside one document stay, also where several rows share its doc_id.
    A null doc_id ranks after all others.
    """
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    added = ("kept_text", "n_words", "n_removed")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash("text").alias("tag"),
    )
    cuts = (
        rows.select("id", "tag", F.col("row.text").alias("text"))
        .mapInArrow(partial(_pack, window=window, buckets=buckets), _PACKED)
        .groupBy("bucket")
        .applyInArrow(lambda t: _settle(t, window), _CUT)
        .groupBy("id", "tag")
        .agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    )
    cut = F.arrow_udf(_cut, "kept_text string, n_words long, n_removed long")
    none = F.array().cast("array<struct<first:int,last:int>>")
    return (
        rows.join(cuts, ["id", "tag"], "left")
        .select("row", cut("row.text", F.coalesce("cuts", none)).alias("cut"))
        .select("row.*", "cut.*")
    )
