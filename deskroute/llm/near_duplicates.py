"""Near-duplicate documents by MinHash, sequential Bayesian pruning and exact checks.

1. Every document becomes its set of word shingles, sketched as a MinHash
   signature. Documents with equal sets form one class; only one row of a class
   goes on, so thousands of copies cost one entry. Classes are known by the hash
   of their set: document ids may be null or repeated, and link nothing.
2. Signatures are cut into bands. Classes that share a band are candidates;
   classes joined by any chain of candidates form a neighbourhood.
3. A neighbourhood's texts travel once to the task that compares them.
   Signatures are compared a batch of hashes at a time; after each batch,
   candidates whose posterior chance of reaching the threshold has fallen below
   ``miss`` are pruned. Survivors are checked on their full shingle sets, unless
   they are already known to be connected.
4. The confirmed links that connect documents give the components.

A neighbourhood of more than ``block_rows`` classes is cut into blocks, and each
pair of blocks is compared in a task of its own: no group meets in one task and
no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.llm.components import connected_components
from deskroute.llm.rows import ROW, with_row_keys
from deskroute.llm.words import blocks, find_words, mix, shingle_sets
from deskroute.session import cut_lineage

BANDS, ROWS_PER_BAND = 32, 5
HASHES = BANDS * ROWS_PER_BAND
NO_ID = 2**63 - 1  # stands for a null document id while documents are compared
_BATCH = 32  # hashes compared between two prunings
_SKETCH = f"id long, {ROW} long, n_shingles long, node long, bands array<long>"


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
    return seeds[:HASHES] | np.uint64(1), seeds[HASHES:]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` hash functions over a set."""
    scale, shift = _permutations()
    least = np.full(HASHES, 2**32 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = (shingles[i : i + 4096, None] * scale + shift) >> np.uint64(32)
        np.minimum(least, part.min(axis=0), out=least)
    return least.astype(np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    band = mix(np.arange(BANDS, dtype=np.uint64))
    for block in blocks(batches):
        sizes, nodes, bands = [], [], []
        for shingles in shingle_sets(find_words(block["text"], lower=True), words):
            sizes.append(len(shingles))
            nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()))
            folded = band
            for row in signature(shingles).reshape(BANDS, ROWS_PER_BAND).T:
                folded = mix(folded + row)
            bands.append(folded.view(np.int64) if len(shingles) else [])
        yield pa.RecordBatch.from_arrays(
            [block["id"], block[ROW], pa.array(sizes, pa.int64()),
             pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
            ["id", ROW, "n_shingles", "node", "bands"],
        )


@cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """For 1, 2, ... hashes compared: the fewest matches that keep a candidate.

    With a uniform prior the similarity's posterior after m matches in n hashes
    is Beta(m + 1, n - m + 1). A candidate is pruned once the posterior chance
    of a similarity of at least ``threshold`` is below ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    above = grid >= threshold
    fewest = []
    for n in range(1, HASHES + 1):
        m = fewest[-1] if fewest else 0
        while True:
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[above].sum() >= miss * weight.sum():
                break
            m += 1
        fewest.append(m)
    return tuple(fewest)


def _connect(table: pa.Table, words: int, percent: int, miss: float) -> pa.Table:
    """Links that connect the similar documents of one pair of blocks."""
    ids = table["node"].to_numpy()
    sets = [s for b in blocks(iter(table.to_batches()))
            for s in shingle_sets(find_words(b["text"], lower=True), words)]
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    distinct, members = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    fewest = least_matches(percent / 100, miss)
    group = np.arange(len(ids))
    links = []
    for x in range(len(ids) - 1):
        rest = np.flatnonzero(group[x + 1 :] != group[x]) + x + 1
        small, large = np.minimum(sizes[rest], sizes[x]), np.maximum(sizes[rest], sizes[x])
        rest = rest[100 * small >= percent * large]
        matches = np.zeros(len(rest), np.int64)
        for start in range(0, HASHES, _BATCH):
            stop = start + _BATCH
            matches += (signatures[rest, start:stop] == signatures[x, start:stop]).sum(axis=1)
            likely = matches >= fewest[stop - 1]
            rest, matches = rest[likely], matches[likely]
        if not len(rest):
            continue
        marked[members[ends[x] - sizes[x] : ends[x]]] = True
        for y in rest[np.argsort(-matches, kind="stable")].tolist():
            if group[y] == group[x]:
                continue
            shared = int(np.count_nonzero(marked[members[ends[y] - sizes[y] : ends[y]]]))
            if 100 * shared >= percent * int(sizes[x] + sizes[y] - shared):
                links.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
        marked[members[ends[x] - sizes[x] : ends[x]]] = False
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    miss: float = 1e-6,
    block_rows: int = 1024,
    key: str | None = None,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Letters
    A-Z are folded. A text shorter than ``words`` words is one shingle. Returns
    one row for each input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included) and kept (true for one row of
    each group, which has that smallest doc_id), and ``key`` if it names a column of
    longs that tell the rows apart. Null, empty and blank texts have no shingles and are linked with
    nothing. Rows are linked by their texts alone, also where a doc_id is null or
    repeated. A null doc_id ranks after all others and is returned as null.
    """
    keyed = docs if key else with_row_keys(docs)
    texts = keyed.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col(key or ROW).alias(ROW), "text"
    )
    sketched = cut_lineage(texts.mapInArrow(partial(_sketch, words=words), _SKETCH))

    classes = cut_lineage(
        sketched.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("id", ROW)).alias("first"))
    )
    chosen = classes.select("node", f"first.{ROW}")
    banded = cut_lineage(
        sketched.join(chosen.select(ROW), ROW, "left_semi").select("node", F.explode("bands").alias("band"))
    )
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last"))
    candidates = banded.join(shared.where("b < last").drop("last"), "band")
    near = cut_lineage(connected_components(candidates.selectExpr("node AS a", "b")))

    # Blocks of a neighbourhood are drawn by hash, so their sizes are even.
    count = near.groupBy("component").agg(
        F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("n_blocks")
    )
    placed = near.join(count, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    )
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")),
    )
    compared = (
        texts.join(placed.join(chosen, "node"), ROW)
        .select("node", "text", "component", F.explode(pairs).alias("pair"))
        .groupBy("component", "pair")
        .applyInArrow(
            lambda t: _connect(t, words, percent, miss), "a long, b long"
        )
    )
    linked = connected_components(compared).join(classes, "node")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    labels = classes.join(linked.join(least, "component").select("node", "least"), "node", "left").select(
        "node", F.coalesce("least", "first").alias("least")
    )
    result = sketched.drop("bands").join(labels, "node", "left")
    alone = F.col("n_shingles") == 0
    return result.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(F.when(alone, F.col("id")).otherwise(F.col("least.id")), F.lit(NO_ID)).alias("component_id"),
        (alone | (F.col(ROW) == F.col(f"least.{ROW}"))).alias("kept"),
        *([F.col(ROW).alias(key)] if key else []),
    )
