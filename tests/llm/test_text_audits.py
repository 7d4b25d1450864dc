"""Periodic runs, text counts and the filter audit on small rows against plain Python."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskroute.llm.filter_audit import COPY, audit_filters
from deskroute.llm.periodic_runs import collapse_runs, periodic_runs
from deskroute.llm.text_counts import text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t ", "one", "A b\x0bA", "É 漢字 $5 #\r\nÉ", "a" * 100_000, "no " * 5000, "x y z " * 4 + "x", "# % & * |",
    "The\xa0Cat \x00 B", "no " * 5000, "ab ba " * 3, " ".join(f"w{i % 150} v{i % 7}" for i in range(3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", None, "de")[i % 3], "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, runs string, n_words int")


def plain_runs(words):
    """Every maximal repetition of at least four periods and six words, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_texts_equal_a_plain_search():
    draw = random.Random(7)
    texts = []
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(60))]
        unit = [draw.randrange(4) for _ in range(draw.randrange(1, 9))]
        texts.append(words + unit * draw.randrange(9) + words[::-1])
    bounds = np.cumsum([0, *map(len, texts)])
    found = periodic_runs(np.concatenate(texts).astype(np.int64), bounds)
    want = [(a + s, n, p) for a, t in zip(bounds.tolist(), texts) for s, n, p in plain_runs(t)]
    assert [tuple(r) for r in found.tolist()] == want and len(want) > 300


def test_repeats_are_cut_to_one_period(docs):
    rows = docs.select("doc_id", collapse_runs("text").alias("f")).select("doc_id", "f.*").collect()
    for doc_id, runs, text in rows:
        words = WORD.findall(TEXTS[doc_id] or "")
        assert [tuple(r) for r in runs] == plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert docs.where("false").select(collapse_runs("text")).count() == 0


def test_counts_of_whole_texts(docs):
    for doc_id, *counts in docs.select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*").collect():
        text = TEXTS[doc_id] or ""
        words = WORD.findall(text)
        capitals, symbols = (len(re.findall(p, text)) for p in ("[A-Z]", "[#$%&*|]"))
        assert counts == [len(words), len(set(words)), capitals, symbols, len(text)]
    assert docs.where("false").select(text_counts("text")).count() == 0


def test_audit_equals_running_every_order(spark, docs):
    labels = [(3, 1, 0), (7, 0, 1), (11, 1, 1), (11, 1, 1), (None, 1, 1), (99, 1, 1), (8, None, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    filters = {"S": F.length("text") < 10, "N": F.col("text").contains("no"), "C": COPY}
    found = audit_filters(docs, labels, F.col("lang"), filters).collect()
    good, toxic, seen, rows = {3, 11}, {7, 11}, set(), []
    for i, text in enumerate(TEXTS):
        fails = set()
        if text is not None and len(text) < 10:
            fails.add("S")
        if "no" in (text or ""):
            fails.add("N")
        if (text or "") in seen:
            fails.add("C")
        seen.add(text or "")
        rows.append((("en", "", "de")[i % 3], fails, i))
    want = {}
    for part in ("en", "", "de"):
        own, total = [r for r in rows if r[0] == part], dict.fromkeys("SNC", 0)
        for order in itertools.permutations("SNC"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                total[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in own) - len(gone),
                    sum(r[1] == {name} for r in own), sum(r[2] in good for r in gone), sum(r[2] in toxic for r in gone),
                ]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(total[order[step - 1]])
    assert {tuple(r[:3]): list(r[3:]) for r in found} == want
    assert audit_filters(docs.where("false"), labels, F.col("lang"), filters).count() == 0


def test_one_row_of_repeated_rows_is_no_copy(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, None), (3, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = audit_filters(table, none, F.lit("all"), {"E": COPY}).first()
    assert (row["kept"], row["removed"]) == (2, 3)
