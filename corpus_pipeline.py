"""From raw documents to training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents its
predecessor kept. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.llm.exact_duplicates import exact_duplicates
from deskroute.llm.near_duplicates import near_duplicates
from deskroute.llm.packing import pack_documents
from deskroute.llm.passages import remove_repeated_passages
from deskroute.llm.quality import ACCEPT_FROM, fit_quality, quality_score
from deskroute.llm.rows import free_name, with_row_keys
from deskroute.session import shared_root

PASSAGE_WORDS = 50


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, learnt from ``labels``, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_score(model, "text") >= ACCEPT_FROM)


def _kept(docs: DataFrame, find_groups: Callable[..., DataFrame], **options) -> DataFrame:
    """The rows of ``docs`` that ``find_groups`` keeps: one of each group, whatever their ids."""
    row = free_name(docs)
    rows = with_row_keys(docs, row)
    dropped = find_groups(rows, key=row, **options).where(~F.col("kept"))
    dropped = dropped.select(F.col(row).alias("dropped_row"), F.col("doc_id").alias("dropped_id"))
    same = (rows[row] == F.col("dropped_row")) & rows["doc_id"].eqNullSafe(F.col("dropped_id"))
    return rows.join(dropped, same, "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the newest of identical texts."""
    return _kept(docs, exact_duplicates, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _kept(docs, near_duplicates)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_WORDS`` or more words that an earlier document holds.

    Texts without such a passage stay as they are, white space included.
    """
    cut = remove_repeated_passages(docs, window=PASSAGE_WORDS)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of tokens, similar documents side by side."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("passage dedup", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    folder = f"{shared_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
