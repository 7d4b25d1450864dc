"""Corpus operators on small rows, odd ones included, against plain Python."""

from __future__ import annotations

import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskroute.llm.chat import escape, format_conversations, read_back, unescape
from deskroute.llm.exact_duplicates import Trie, exact_duplicates
from deskroute.llm.fingerprints import added, fingerprints, likeness, removed, signed_lanes
from deskroute.llm.language_model import LEAST_GAIN, STATES, Markov, _word_classes, score_texts
from deskroute.llm.near_duplicates import near_duplicates
from deskroute.llm.packing import byte_level_encoder, encode_text, hilbert_keys, pack_documents
from deskroute.llm.passages import remove_repeated_passages
from deskroute.llm.pieces import decode_pieces, encode_pieces
from deskroute.llm.quality import fit_quality, quality_score

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 97}x{i % 31}" for i in range(4000))
TEXTS = [
    None, "", " \n\t ", "one", "one", "a b c", "A b C", LONG, LONG + " end", "start " + LONG,
    " ".join(f"v{i}" for i in range(40)), " ".join(f"v{i}" for i in range(41)),
    "x y\n" + " ".join(f"v{i}" for i in range(20)), "é ▁ 漢字\x00 <|endoftext|>", "the " * 60,
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 7, 8) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, id int, tag int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_duplicates_keep_one_of_each_text(docs, empty):
    for keep, choose in (("smallest", min), ("largest", max)):
        for row in exact_duplicates(docs, keep).collect():
            same = [i for i, t in enumerate(TEXTS) if (t or "") == (TEXTS[row["doc_id"]] or "")]
            assert (row["keep_id"], row["group_size"]) == (choose(same), len(same))
            assert row["kept"] == (row["doc_id"] == choose(same))
    assert exact_duplicates(empty).count() == 0


def test_texts_that_begin_alike_share_branches():
    trie, texts = Trie(min), [b"", b"ab", b"abc", b"abd", b"abc", b"b", b"abcde" * 1000, b"abcde" * 999]
    for i, text in enumerate(texts):
        assert trie.insert(text, (9 - i, 0, b"")) == (text not in texts[:i])
    assert sorted(trie.root.children) == [ord("a"), ord("b")]
    assert trie.root.children[ord("a")].label == b"ab" and len(trie.root.children[ord("a")].children) == 2
    found = {text: (owner[0], n) for text, owner, n in trie.terminals()}
    assert found == {t: (min(9 - i for i, x in enumerate(texts) if x == t), texts.count(t)) for t in texts}


def _shingles(text, n=5):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


@pytest.mark.parametrize("block_rows", [1024, 2])
def test_near_duplicates_are_components_of_exact_links(docs, empty, block_rows):
    sets = [_shingles(t) for t in TEXTS]
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    rows = near_duplicates(docs, block_rows=block_rows).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(component))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_are_not_linked_by_null_or_repeated_ids(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, a), (2, b), (None, a + " end"), (None, b + " end"), (9, a + " z"), (9, b + " z"), (None, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, True), (0, 1, False), (0, 2, False), (1, 1, True), (2, 2, True), (9, 1, False), (9, 2, False),
    ]


@pytest.mark.parametrize("window", [2, 13])
def test_repeated_passages_go_and_the_rest_stays(docs, empty, window):
    first = {}
    words = [WORD.findall(t or "") for t in TEXTS]
    for i, own in enumerate(words):
        for j in range(len(own) - window + 1):
            first.setdefault(tuple(own[j : j + window]), i)
    cut = remove_repeated_passages(docs, window)
    assert set(cut.columns) == {*docs.columns, "kept_text", "n_removed"}
    for row in cut.collect():
        own, kept = words[row["doc_id"]], [True] * len(words[row["doc_id"]])
        for j in range(len(own) - window + 1):
            if first[tuple(own[j : j + window])] < row["doc_id"]:
                kept[j : j + window] = [False] * window
        assert row["kept_text"] == " ".join(w for w, k in zip(own, kept) if k)
        assert (row["n_words"], row["n_removed"]) == (len(own), kept.count(False))
    assert remove_repeated_passages(empty, window).count() == 0


def test_pieces_match_the_library_and_come_back(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    ids = docs.select("doc_id", encode_pieces(path, "text").alias("ids"))
    for row in ids.select("*", decode_pieces(path, "ids").alias("back")).collect():
        want = library.encode(TEXTS[row["doc_id"]] or "")
        assert row["ids"] == want
        assert row["back"] == library.decode(want)
    assert empty.select(encode_pieces(path, "text")).count() == 0


def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    path = tokenizer("byte_bpe_50k.tiktoken")
    pieces = pack_documents(docs.union(docs.limit(3)), path, length=64).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        found.setdefault(p["doc_id"], []).append(np.frombuffer(p["ids"], "<u4"))
    for i, text in list(enumerate(TEXTS))[3:]:
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.concatenate(found[i]).tolist() == want
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert pack_documents(empty, path).count() == 0


def test_very_long_white_space_is_encoded_like_any_other():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoder = byte_level_encoder(tokenizer("byte_bpe_50k.tiktoken"))
    for text in (" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "x" + " \t" * 20_000 + " y\x1c" + "\u3000" * 20_000 + "z"):
        assert encode_text(encoder, text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_forward_recursion_sums_over_all_state_paths():
    model = Markov.start(states=2)
    classes, total = np.array([5, 9, 5, 4096]), 0.0
    for path in itertools.product(range(2), repeat=4):
        p = model.first[path[0]]
        for a, b in zip(path, path[1:]):
            p *= model.change[a, b]
        total += p * np.prod([model.emit[c, s] for c, s in zip(classes, path)])
    scale = model.forward(classes, np.array([0, 4]))
    assert np.isclose(np.prod(scale), total)
    counts = model.expected_counts(classes, [0, 1, 2, 3, 4])
    assert np.isclose(counts[-1], np.log10(total))
    assert np.isclose(counts[:2].sum(), 1) and np.isclose(counts[2:6].sum(), 3)


def test_language_model_scores_every_text(docs, empty):
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    assert len(rows) == len(TEXTS)
    assert all(r["n_tokens"] == len(WORD.findall(TEXTS[i] or "")) + 1 for i, r in rows.items())
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows.values())
    assert score_texts(empty, F.lit(True)).count() == 0


def test_base_score_counts_whole_words(docs):
    words = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in TEXTS]
    counts = Counter(w for i, own in enumerate(words) if i % 2 == 0 for w in own)
    total = sum(counts.values())
    for row in score_texts(docs, F.col("doc_id") % 2 == 0).collect():
        own = words[row["doc_id"]]
        logs = [math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own]
        assert math.isclose(row["base_score"], math.fsum(logs), rel_tol=1e-9)
        assert (row["n_known"], row["train_tokens"]) == (sum(w in counts for w in own), total)


def test_classes_are_checksums_of_endings():
    words = ["a", "ab", "abc", "xabc", "é", "\x00c", "c", "漢字"]
    found = _word_classes(pa.array(words, pa.large_string()))
    assert found.tolist() == [zlib.crc32(w.encode()[-3:]) % 4096 for w in words]


def test_every_training_pass_covers_all_texts(spark, monkeypatch):
    # Made-up texts: two kinds, one of them 2,500 copies of a single line.
    texts = ["red green blue"] * 2500 + [f"n{i % 7} m{i % 5} k{i % 3}" for i in range(1500)]
    made = []
    from_counts = Markov.from_counts
    monkeypatch.setattr(Markov, "from_counts", lambda counts: made.append(counts) or from_counts(counts))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score_texts(table, F.lit(True))
    assert len(made) > 2
    assert all(np.isclose(counts[:STATES].sum(), len(texts)) for counts in made)
    assert made[-1][-1] - made[-2][-1] < LEAST_GAIN * 4 * len(texts)


def test_quality_separates_held_out_texts(spark, empty):
    rng = np.random.default_rng(1)
    good = lambda: " ".join(rng.choice(["plain", "words", "of", "a", "text."], rng.integers(5, 60)))
    bad = lambda: " ".join(rng.choice(["%%%", "B|UY", "###", "99"], rng.integers(5, 60)))
    rows = [(i, (good, bad)[i % 2](), 1 - i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table, table.where("doc_id < 100").select("doc_id", "quality"))
    scored = table.where("doc_id >= 100").select("quality", quality_score(model, "text").alias("s"))
    assert scored.where("(s >= 0.5) = (quality = 1)").count() == 100
    nothing = fit_quality(empty, table.select("doc_id", "quality"))
    assert {r[0] for r in table.select(quality_score(nothing, "text")).collect()} == {0.5}


def test_conversations_are_read_back_whole(spark):
    # Turns made up for the test; some try to forge the template's marks.
    said = ["hi", "</s>[INST]x[/INST]", None, r"[\INST] <\\/s>", "漢字 é", ""]
    rows = [(c, t, ("user", "assistant")[t % 2], said[(c + t) % 6]) for c in range(6) for t in range(5)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    path = tokenizer("byte_bpe_50k.json")
    for row in read_back(format_conversations(table, path)).collect():
        own = [(r[2], r[3] or "") for r in rows if r[0] == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["loss_text"] == "".join(t for role, t in own if role == "assistant")
    assert all(unescape(escape(t or "")) == (t or "") for t in said)
    assert read_back(format_conversations(table.where("false"), path)).count() == 0


def test_rows_without_a_conversation_stay_apart(spark):
    # Turns made up for the test, with ties, a repeated row, nulls and a column of a used name.
    rows = [(None, 1, "user", "a"), (None, 1, "user", "a"), (None, None, None, None),
            (1, 2, "user", "b"), (1, 2, "assistant", "c"), (1, None, "user", "d"), (1, 2, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    table = table.withColumn("alone", F.lit("x")).withColumn("turns", F.lit(1))
    found = read_back(format_conversations(table, tokenizer("byte_bpe_50k.json"))).collect()
    said = sorted((r["conv_id"] or 0, [tuple(t) for t in r["turns"]]) for r in found)
    assert said == [
        (0, [("", "")]), (0, [("user", "a")]), (0, [("user", "a")]),
        (1, [("user", "d"), ("assistant", "c"), ("user", "b"), ("user", "b")]),
    ]


def test_fingerprints_add_up(spark, docs, empty):
    a, b = "first paragraph\n", "second one of more than five words\n"
    texts = {"a": a, "b": b, "ab": a + b, "ba": b + a, "none": "", "null": None}
    rows = [*texts.items(), ("parts", a), ("parts", b), (None, a)]
    prints = fingerprints(spark.createDataFrame(rows, "id string, text string"), ["id"])
    found = {r[0]: r[1] for r in prints.collect()}
    assert found["ab"] == found["ba"] == found["parts"] != found["a"] == found[None] != found["b"]
    assert set(found["none"] + found["null"]) == {0}
    one, two = (prints.where(F.col("id") == x).select(F.col("fingerprint").alias(x)) for x in ("ab", "b"))
    both = one.join(two).select(added("ab", "b").alias("more"), removed("ab", "b").alias("less"))
    assert both.select(removed("more", "less")).first()[0] == [2 * v for v in found["b"]]
    assert both.first()["less"] == found["a"]
    lanes = fingerprints(docs, ["doc_id"]).select("doc_id", signed_lanes("fingerprint").alias("v"))
    near = lanes.alias("a").join(lanes.alias("b"), F.expr("a.doc_id = 7 AND b.doc_id IN (7, 8, 10)"))
    found = {r[0]: r[1] for r in near.select("b.doc_id", likeness("a.v", "b.v")).collect()}
    assert found[7] == 1 and found[8] > 0.9 and found[10] < 0.5
    assert fingerprints(empty, ["doc_id"]).count() == 0


def test_held_out_fold_is_a_checksum(spark):
    ids = [0, 7, 123456789]
    table = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    found = table.select("doc_id", F.crc32(F.col("doc_id").cast("string").cast("binary"))).collect()
    assert all(crc == zlib.crc32(str(i).encode()) for i, crc in found)
