"""WARC archives whose replicas are compared by Merkle trees.

Archives are compressed files in a shared folder. Each is read as a stream that
gives every record's own offset; records are hashed, and their hashes combined by
ranges of the archive's bytes: 64 KiB, then sixteen times as much at each level, up
to one root. Two replicas are compared from the roots down, and only below ranges
that differ, so an audit of sound replicas looks at their roots.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskroute.session import cut_lineage

ARCHIVE_RECORDS = 4096
LEVELS = 6  # the top range covers 64 GiB
_RANGE_BITS, _FANOUT_BITS = 16, 4
_END = b"\r\n\r\n"
_NEXT = _END + b"WARC/1.1\r\n"
_HEAD = re.compile(rb"WARC/1\.1\r\n(?:[^\r\n]+\r\n)*?Content-Length: (\d+)\r\n(?:[^\r\n]+\r\n)*\r\n\Z")
_ID = re.compile(rb"\r\nWARC-Record-ID: <urn:page:(-?\d+)>\r\n")
_CHUNK = 1 << 20


def warc_record(record_id: Column, url: Column, html: Column, date: str) -> Column:
    """A page as a WARC 1.1 resource record, without the empty lines that end it.

    Nulls count as empty. Line breaks in an address are percent-encoded, as they
    would end its header.
    """
    body = F.coalesce(html, F.lit(""))
    address = F.coalesce(url, F.lit(""))
    for char, code in (("\r", "%0D"), ("\n", "%0A")):
        address = F.replace(address, F.lit(char), F.lit(code))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        address,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
        body,
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records, a single column of :func:`warc_record`, to a new ``folder``.

    An archive holds up to ``ARCHIVE_RECORDS`` records as they come, so nothing is shuffled.
    """
    writer = records.write.option("lineSep", _END.decode()).option("compression", "gzip")
    writer.option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def open_file(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a Spark path, and the path within it."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def read_records(path: str) -> Iterator[tuple[int, int | None, bytes]]:
    """Offset in the uncompressed archive, id and bytes of every record.

    A record whose header or length is wrong reaches up to the next record's header.
    An archive that is cut off or can't be decompressed further ends there.
    """
    system, inside = open_file(path)
    with system.open_input_stream(inside, compression=None) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        held, at, offset, more = b"", 0, 0, True

        def fill() -> bool:
            nonlocal held, at, more
            try:
                chunk = stream.read1(_CHUNK) if path.endswith(".gz") else stream.read(_CHUNK)
            except (EOFError, OSError, zlib.error):
                chunk = b""
            held, at, more = held[at:] + chunk, 0, bool(chunk)
            return more

        def find(what: bytes) -> int:
            """Bytes from the record's start to ``what``, or -1."""
            seen = 0
            while (place := held.find(what, at + seen)) < 0:
                seen = max(0, len(held) - at - len(what))
                if not fill():
                    return -1
            return place - at

        while at < len(held) or (more and fill()):
            blank = find(_END)
            head = held[at : at + blank + 4] if blank >= 0 else b""
            length = _HEAD.match(head)
            size = len(head) + int(length[1]) + 4 if length else 0
            while len(held) - at < size and fill():
                pass
            if not size or held[at + size - 4 : at + size] != _END:
                following = find(_NEXT)
                size = following + 4 if following >= 0 else len(held) - at
            name = _ID.search(head)
            yield offset, int(name[1]) if name else None, held[at : at + size]
            at, offset = at + size, offset + size


_NODES = pa.schema([
    ("archive", pa.string()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string()),
    ("size", pa.int64()), ("record_id", pa.int64()),
])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            # The task's number and the file's in it; the rest differs between writes.
            archive = re.sub(r"^part-(\d+)-.*?(-c\d+)?\..*$", r"\1\2", path.rsplit("/", 1)[1])
            nodes = [(0, at, sha256(data).hexdigest(), len(data), i) for at, i, data in read_records(path)]
            level = [node[1:3] for node in nodes]
            for number in range(1, LEVELS + 1):
                bits = _RANGE_BITS if number == 1 else _FANOUT_BITS
                level = [
                    (place, sha256("".join(f"{at}:{digest};" for at, digest in below).encode()).hexdigest())
                    for place, below in groupby(level, lambda node: node[0] >> bits)
                ]
                nodes += [(number, *node, None, None) for node in level]
            columns = list(zip(*nodes)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(([archive] * len(nodes), *columns), _NODES)], schema=_NODES
            )


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` of every archive in ``folder``; their contents aren't read."""
    return spark.read.format("binaryFile").load(folder).select("path")


def merkle_trees(spark: SparkSession, folder: str) -> DataFrame:
    """The tree over each archive in ``folder``: archive, level, place, digest, size and record_id.

    Level 0 holds the records, by offset; above, a place is an offset divided by the
    level's range. One task reads an archive as a stream and keeps only its hashes.
    """
    return cut_lineage(
        archive_files(spark, folder).mapInArrow(
            _trees, "archive string, level int, place long, digest string, size long, record_id long"
        )
    )


def locate_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica's trees differ from the original's.

    Returns archive, record_id, offset and size (in the replica where the original has
    no such record), replica_offset, records and damage: ``changed``, ``missing`` from
    the replica, or ``unexpected`` in it, one record a row; or ``moved``. What follows a
    lost record is whole, but lies at other offsets: all records that moved by the same
    distance make one row, with the first one's id and offsets, their number and their
    total size. Records of one id in an archive are told apart by their order. Equal
    trees, and empty ones, give no rows.
    """
    both = original.withColumn("copy", F.lit(False)).union(replica.withColumn("copy", F.lit(True)))
    differing = None
    for level in range(LEVELS, -1, -1):
        nodes = both.where(F.col("level") == level)
        if differing is not None:
            bits = _RANGE_BITS if level == 0 else _FANOUT_BITS
            above = differing.select("archive", F.col("place").alias("range"))
            # Ranges come once, so an inner join keeps each node once; a semi join would be
            # repeated for either copy, at every level.
            nodes = nodes.withColumn("range", F.shiftright("place", bits)).join(above, ["archive", "range"])
        if level:
            sides = nodes.groupBy("archive", "place").agg(
                F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")
            )
            differing = sides.where((F.col("n") == 1) | (F.col("low") != F.col("high")))
    same_id = Window.partitionBy("archive", "record_id", "copy").orderBy("place")
    record = F.struct(F.col("place").alias("offset"), "size", "digest")
    pairs = (
        nodes.withColumn("n", F.row_number().over(same_id))
        .groupBy("archive", "record_id", "n")
        .agg(F.max(F.when(~F.col("copy"), record)).alias("a"), F.max(F.when(F.col("copy"), record)).alias("b"))
    )
    damage = (
        F.when(F.col("b").isNull(), "missing")
        .when(F.col("a").isNull(), "unexpected")
        .when(F.col("a.digest") != F.col("b.digest"), "changed")
        .when(F.col("a.offset") != F.col("b.offset"), "moved")
    )
    offset = F.coalesce("a.offset", "b.offset")
    found = pairs.select(
        "archive", damage.alias("damage"), F.coalesce("a.size", "b.size").alias("size"),
        F.struct(offset.alias("offset"), "record_id", F.col("b.offset").alias("replica_offset")).alias("first"),
        F.when(damage == "moved", F.col("b.offset") - F.col("a.offset")).otherwise(offset).alias("together"),
    ).where(F.col("damage").isNotNull())
    rows = found.groupBy("archive", "damage", "together").agg(
        F.min("first").alias("first"), F.sum("size").alias("size"), F.count("*").alias("records")
    )
    return rows.select(
        "archive", "first.record_id", "first.offset", "size", "first.replica_offset", "records", "damage"
    )
