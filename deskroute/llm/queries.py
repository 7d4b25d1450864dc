"""The corpus queries: each applies one operator to the whole tables of a folder.

A query takes ``(spark, tables_dir)`` and returns digests of what its operator
made, so that results can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.llm.byte_passages import remove_repeated_bytes
from deskroute.llm.exact_duplicates import exact_duplicates
from deskroute.llm.filter_audit import COPY, audit_filters
from deskroute.llm.language_model import score_texts
from deskroute.llm.near_duplicates import near_duplicates
from deskroute.llm.packing import pack_documents
from deskroute.llm.passages import remove_repeated_passages
from deskroute.llm.periodic_runs import collapse_runs
from deskroute.llm.pieces import decode_pieces, encode_pieces
from deskroute.llm.quality import ACCEPT_FROM, fit_quality, quality_score
from deskroute.llm.text_counts import text_counts


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, by the checksum of its id; 0 is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without 13-word windows of earlier documents."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without 50-byte strings of earlier documents."""
    cut = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts, of which the newest row stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four folds in five."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(_fold(5) != 0))
    return docs.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), quality_score(model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, similar ones side by side."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded to sentence pieces and decoded again."""
    path = tokenizer_path("piece_bpe_32k.model")
    ids = read_table(spark, tables_dir, "documents").select(
        "doc_id", encode_pieces(path, "text").alias("ids")
    )
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(path, "ids"), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text by a model learnt from nine folds in ten."""
    scores = score_texts(read_table(spark, tables_dir, "documents"), training=_fold(10) != 0)
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), *scores.columns[1:])


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs, its longest one, and what stays without the repeats."""
    found = docs.select("doc_id", collapse_runs("text").alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    best = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    )
    found = found.withColumn("best", best)
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, in all 120 orders.

    A drops texts under 100 words, B those in which less than 80 % of the words
    are distinct, C those with over 10 % capitals, D those with a symbol of
    ``#$%&*|`` and E copies of a smaller doc_id's text.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    docs = docs.withColumn("counts", text_counts("text"))
    counts = {c: F.col(f"counts.{c}") for c in ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars")}
    filters = {
        "A": counts["n_words"] < 100,
        "B": 100 * counts["n_distinct"] < 80 * counts["n_words"],
        "C": 100 * counts["n_capitals"] > 10 * counts["n_chars"],
        "D": counts["n_symbols"] > 0,
        "E": COPY,
    }
    return audit_filters(docs, labels, F.col("lang"), filters)
