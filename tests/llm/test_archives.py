"""Archives are read back record by record, and damage in a replica's files is located."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from deskroute.llm.archives import locate_damage, merkle_trees, read_records, warc_record, write_archives

# Pages made up for the test: one holds a record's header, one is long, one id comes twice.
PAGES = [(i, "http://host/a\r\nb", f"page {i}" * (i % 50)) for i in range(400)] + [
    (400, None, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"), (401, "", None), (402, "", "é" * 1_500_000),
    (None, None, ""), (7, "", "again"),
]


@pytest.fixture(scope="module")
def archive(spark):
    folder = tempfile.mkdtemp(prefix="archives-") + "/original"
    pages = spark.createDataFrame(PAGES, "id long, url string, html string").coalesce(1)
    write_archives(pages.select(warc_record(F.col("id"), F.col("url"), F.col("html"), "2025-01-01T00:00:00Z")), folder)
    return f"{folder}/{next(n for n in os.listdir(folder) if n.endswith('.gz') and n.startswith('part'))}"


def _damage(spark, archive, data: bytes):
    """What an audit finds in a replica of ``archive`` that holds ``data``."""
    folder = tempfile.mkdtemp(prefix="replica-")
    with open(f"{folder}/{os.path.basename(archive)}", "wb") as out:
        out.write(data)
    found = locate_damage(merkle_trees(spark, os.path.dirname(archive)), merkle_trees(spark, folder))
    return sorted((r["record_id"] or 0, r["damage"], r["records"]) for r in found.collect())


def test_records_come_back_with_their_offsets(archive):
    whole = gzip.open(archive).read()
    found = list(read_records(archive))
    assert [i for _, i, _ in found] == [i for i, *_ in PAGES]
    assert b"".join(data for *_, data in found) == whole
    for (at, _, data), (_, _, html) in zip(found, PAGES):
        assert whole[at : at + len(data)] == data
        assert data.endswith(b"\r\n\r\n" + (html or "").encode() + b"\r\n\r\n")


def test_changed_lost_and_shifted_records_are_located(spark, archive):
    records = {n: data for n, (_, _, data) in enumerate(read_records(archive))}
    assert _damage(spark, archive, gzip.compress(b"".join(records.values()))) == []
    changed = records | {77: records[77].replace(b"page 77", b"pAge 77", 1)}
    assert _damage(spark, archive, gzip.compress(b"".join(changed.values()))) == [(77, "changed", 1)]
    lost = b"".join(data for n, data in records.items() if n != 395)
    after = (396, "moved", len(PAGES) - 396)
    assert _damage(spark, archive, gzip.compress(lost)) == [(395, "missing", 1), after]
    # A record that lost bytes no longer has its stated length; the next ones are still found.
    shorter = records | {395: records[395].replace(b"page 395", b"395", 1)}
    found = _damage(spark, archive, gzip.compress(b"".join(shorter.values())))
    assert found == [(395, "changed", 1), after]


def test_a_truncated_archive_lacks_its_last_records(spark, archive):
    with open(archive, "rb") as file:
        data = file.read()
    found = _damage(spark, archive, data[: len(data) // 2])
    assert {(7, "missing", 1), (0, "missing", 1)} <= set(found)
    assert "moved" not in {damage for _, damage, _ in found}
    assert len(_damage(spark, archive, b"")) == len(PAGES)


def test_no_pages_give_no_damage(spark):
    folder = tempfile.mkdtemp(prefix="archives-") + "/none"
    write_archives(spark.createDataFrame([], "record string"), folder)
    assert locate_damage(merkle_trees(spark, folder), merkle_trees(spark, folder)).count() == 0
