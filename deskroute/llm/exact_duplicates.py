"""Exact duplicates found by inserting whole texts into Patricia tries.

Texts are dealt to partitions by length and content hash and arrive sorted by
them. A partition inserts each text's full bytes into a compressed radix trie
whose terminal nodes hold the owner (the row with the smallest or largest document
id seen) and the number of rows; texts that begin alike share that part. Since
arrivals are sorted, all texts but the newest are finished; once the trie holds more
than ``SPILL_BYTES``, its subtrees are written out and dropped.

Such tries first run over each block of input rows, so that a text with very
many copies travels once a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.llm.rows import ROW
from deskroute.llm.words import blocks

SPILL_BYTES = 32 << 20
_ENTRY = "n_bytes int, digest binary, text binary, owner long, owner_row long, n long"
Owner = tuple[int | None, int, bytes]  # a row's document id, its key and its text's digest


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings share at their start, by halving what is left to compare."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A trie node: the bytes that lead to it, its children by first byte, its terminal."""

    __slots__ = ("children", "label", "n", "owner")

    def __init__(self, label: bytes, owner: Owner | None = None, n: int = 0):
        self.label, self.owner, self.n = label, owner, n
        self.children: dict[int, Node] = {}


class Trie:
    """A compressed radix trie from byte strings to an owner and a row count."""

    def __init__(self, choose: Callable):
        self.root = Node(b"")
        self.choose = choose

    def insert(self, text: bytes, owner: Owner, n: int = 1) -> bool:
        """Count ``n`` more rows of ``text``; true if it was not there before."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], owner, n)
                return True
            if text.startswith(child.label, at):
                node, at = child, at + len(child.label)
                continue
            shared = shared_length(child.label, text[at : at + len(child.label)])
            fork = Node(child.label[:shared])
            child.label = child.label[shared:]
            fork.children[child.label[0]] = child
            node.children[text[at]] = fork
            node, at = fork, at + shared
        new = node.n == 0
        known = [x for x in (node.owner, owner) if x is not None and x[0] is not None]
        node.owner, node.n = self.choose(known) if known else node.owner or owner, node.n + n
        return new

    def terminals(self) -> Iterator[tuple[bytes, Owner, int]]:
        """Every text with its owner and count, without recursion."""
        stack = [(self.root, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.n:
                yield text, node.owner, node.n
            stack.extend((child, text) for child in node.children.values())


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
        ["n_bytes", "digest", "text", "owner", "owner_row", "n"],
    )


def _own(
    batches: Iterator[pa.RecordBatch], choose: Callable, limit: int, texts: bool
) -> Iterator[pa.RecordBatch]:
    """Insert rows into a trie and write its owners out.

    With ``texts`` the rows are unsorted input: each block has a trie of its own and the
    texts travel on. Without, the owners are final and texts are left out.
    """

    def spill(trie: Trie) -> pa.RecordBatch:
        return _entries([
            (len(text), digest, text if texts else None, owner, row, n)
            for text, (owner, row, digest), n in trie.terminals()
        ])

    trie, held, newest = Trie(choose), 0, None
    for block in blocks(batches):
        columns = (block[c].to_pylist() for c in block.schema.names)
        for size, digest, text, owner, row, n in zip(*columns):
            if held > limit and not texts and newest != (size, digest):
                yield spill(trie)
                trie, held = Trie(choose), 0
            newest = size, digest
            if trie.insert(text, (owner, row, digest), n):
                held += size
        if texts:
            yield spill(trie)
            trie = Trie(choose)
    yield spill(trie)


def exact_duplicates(docs: DataFrame, keep: str = "smallest", key: str | None = None) -> DataFrame:
    """Find rows with identical texts and the one that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty. Returns one row for each input row: doc_id, keep_id
    (the ``smallest`` or ``largest`` doc_id among equal texts), group_size,
    kept, text_sha256 and n_bytes. Rows that repeat the doc_id that stays are
    all marked kept, unless ``key`` names a column of longs that tell the rows
    apart: then one row of each group is kept, and the keys are returned too. A null doc_id stays only if its group
    has no other.
    """
    choose = {"smallest": min, "largest": max}[keep]
    text = F.coalesce("text", F.lit(""))
    row = F.col(key) if key else F.lit(0).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row.alias(ROW), text.alias("text")
    ).select(
        "doc_id", ROW, "text", F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("sha")
    )
    entries = rows.select(
        "n_bytes",
        F.unhex("sha").alias("digest"),
        F.col("text").cast("binary").alias("text"),
        F.col("doc_id").alias("owner"),
        F.col(ROW).alias("owner_row"),
        F.lit(1).cast("long").alias("n"),
    )
    owners = (
        entries.mapInArrow(partial(_own, choose=choose, limit=0, texts=True), _ENTRY)
        .repartition("n_bytes", "digest")
        .sortWithinPartitions("n_bytes", "digest")
        .mapInArrow(partial(_own, choose=choose, limit=SPILL_BYTES, texts=False), _ENTRY)
        .select(
            "n_bytes",
            F.lower(F.hex("digest")).alias("sha"),
            F.col("owner").alias("keep_id"),
            "owner_row",
            F.col("n").alias("group_size"),
        )
    )
    return rows.drop("text").join(owners, ["n_bytes", "sha"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col(ROW) == F.col("owner_row"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
        "n_bytes",
        *([F.col(ROW).alias(key)] if key else []),
    )
