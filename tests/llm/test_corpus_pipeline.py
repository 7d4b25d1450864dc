"""The stages that drop copies, on rows whose ids are null or repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_copies, drop_near_copies

A, B, C = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
ROWS = [(5, A), (5, B), (7, A), (7, A), (None, C), (None, C), (8, None)]


@pytest.mark.parametrize("stage", [drop_copies, drop_near_copies])
@pytest.mark.parametrize("stored", [True, False])
def test_one_row_of_each_text_stays(spark, tmp_path, stage, stored):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("row_key", F.lit("a text"))
    if stored:
        docs.repartition(3).write.parquet(f"{tmp_path}/documents")
        docs = spark.read.parquet(f"{tmp_path}/documents")
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    newest = 7 if stage is drop_copies else 5
    assert {r["row_key"] for r in kept.collect()} == {"a text"}
    assert sorted(map(tuple, kept.drop("row_key").collect()), key=str) == sorted(
        [(newest, A), (5, B), (None, C), (8, None)], key=str
    )
