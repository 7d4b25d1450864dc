"""Repeated byte passages on small rows, odd ones included, against plain Python."""

from __future__ import annotations

import random
import tracemalloc
from unittest import mock

import numpy as np
import pytest

from deskroute.llm import byte_passages
from deskroute.llm.byte_passages import remove_repeated_bytes

LONG = " ".join(f"w{i % 97}x{i % 31}" for i in range(9000))
PASSAGE = "Ein Satz über Brücken, der in mehreren Texten wörtlich gleich wiederkehrt, ist einer zu viel. 漢字"
ROWS = [
    (4, LONG), (3, LONG[1000:3000]), (5, LONG[:-1]), (6, None), (7, ""), (8, "short"), (9, "short"),
    (10, "a" * 70_000), (11, "a" * 60), (12, "b" * 51 + PASSAGE), (13, PASSAGE + PASSAGE), (14, "é" + PASSAGE[5:]),
    (2, "x" + PASSAGE[:40]), (15, PASSAGE), (15, PASSAGE + "."), (None, PASSAGE[3:]), (None, "only here, " * 9),
    (None, "only here, " * 9), (16, PASSAGE[:49]), (17, "ab" * 30), (18, "ba" * 30),
]


def _expected(rows, window):
    texts = [((2**63 if i is None else i), (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - window + 1):
            piece = text[at : at + window]
            first[piece] = min(first.get(piece, i), i)
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            if first[text[at : at + window]] < i:
                gone[at : at + window] = b"\1" * window
        spans = sum(1 for at, g in enumerate(gone) if g and not (at and gone[at - 1]))
        out.append((bytes(c for c, g in zip(text, gone) if not g), len(text), sum(gone), spans))
    return sorted(out)


@pytest.mark.parametrize("window", [8, 50])
@pytest.mark.parametrize("stored", [True, False])
def test_bytes_of_earlier_documents_go(spark, tmp_path, window, stored):
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in ROWS], "doc_id long, text string, key int, row_key string")
    if stored:
        docs.repartition(3).write.parquet(f"{tmp_path}/documents")
        docs = spark.read.parquet(f"{tmp_path}/documents")
    cut = remove_repeated_bytes(docs, window)
    assert cut.columns == [*docs.columns, "kept_bytes", "n_bytes", "n_removed", "n_spans"]
    found = [(bytes(r["kept_bytes"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in cut.collect()]
    assert sorted(found) == _expected(ROWS, window)
    assert remove_repeated_bytes(docs.where("false"), window).count() == 0


def test_random_texts_over_few_letters(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(40), "".join(draw.choices("ab c", (9, 1, 1, 1), k=draw.randrange(300)))) for _ in range(150)]
    cut = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 20)
    found = [(bytes(r["kept_bytes"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in cut.collect()]
    assert sorted(found) == _expected(rows, 20)


def test_windows_shorter_than_an_anchor_are_refused(spark):
    with pytest.raises(ValueError):
        remove_repeated_bytes(spark.createDataFrame([(1, "a")], "doc_id long, text string"), 7)


def test_memory_stays_near_the_windows_own_size():
    """A frequent anchor gathers many windows in one task, here half of them repeated."""
    draw = np.random.default_rng(5)
    data = draw.integers(97, 123, 40_000 * 72, np.uint8).reshape(-1, 72)
    data[::2] = data[draw.integers(0, 40_000, 20_000)]
    starts = (np.arange(40_000)[:, None] * 72 + np.arange(23)).ravel().astype(np.int32)
    texts = np.repeat(np.arange(40_000, dtype=np.int32), 23)
    firsts = {}
    for i, text in enumerate(map(bytes, data)):
        firsts.setdefault(text, i)
    tracemalloc.start()
    with mock.patch.object(byte_passages, "_SORTED", 1 << 14):
        earlier = byte_passages.matches_earlier(data.ravel(), starts, texts, np.arange(40_000), 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = [firsts[bytes(text)] < i for i, text in enumerate(data)]
    assert earlier.reshape(-1, 23).all(axis=1).tolist() == expected
    assert earlier.reshape(-1, 23).any(axis=1).tolist() == expected
    assert peak < 40 * len(starts)
