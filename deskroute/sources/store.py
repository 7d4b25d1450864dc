"""Versioned and append-only desk tables on any Hadoop-compatible file system.

A published **version** is written in full to its own folder and only then
made visible by a small commit marker, written under a temporary name and
renamed into ``_commits``. Readers list the markers and read the newest, so
they see the previous version until the new one is complete, and no write
ever lands in a folder that is being read. Markers are named
``<sequence>-<run id>``; publishing a run id that is already committed does
nothing, so a rerun of the same job leaves one identical version.

An **append-only** table is a set of committed batch folders: each batch is
written once to a new folder and never rewritten, and a replayed batch id is
skipped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class DeskStore:
    spark: SparkSession
    root: str

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _markers(self, table: str) -> list[str]:
        folder = f"{self.root}/{table}/_commits"
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(self._path(folder))]
        return sorted(n for n in names if not n.startswith("."))

    def _write_marker(self, table: str, name: str, content: str) -> None:
        folder = f"{self.root}/{table}/_commits"
        fs = self._fs(folder)
        fs.mkdirs(self._path(folder))
        tmp = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        out.write(bytearray(content.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, self._path(f"{folder}/{name}")):
            fs.delete(tmp, False)
            raise RuntimeError(f"could not commit {table} {name}")

    def _read_marker(self, table: str, name: str) -> str:
        path = f"{self.root}/{table}/_commits/{name}"
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        reader = self.spark._jvm.java.io.BufferedReader(
            self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        try:
            return reader.readLine()
        finally:
            reader.close()

    @staticmethod
    def _run_of(marker: str) -> str:
        return marker.split("-", 1)[1]

    # -- versioned tables ------------------------------------------------------
    def committed_runs(self, table: str) -> list[str]:
        return [self._run_of(m) for m in self._markers(table)]

    def publish(self, table: str, df: DataFrame, run_id: str, partition_by=None) -> str:
        """Write ``df`` as a new version of ``table`` unless ``run_id`` is committed."""
        markers = self._markers(table)
        for marker in markers:
            if self._run_of(marker) == run_id:
                return self._read_marker(table, marker)
        data = f"{self.root}/{table}/data/{run_id}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data)
        sequence = int(markers[-1].split("-", 1)[0]) + 1 if markers else 1
        self._write_marker(table, f"{sequence:012d}-{run_id}", data)
        return data

    def latest_path(self, table: str) -> str | None:
        markers = self._markers(table)
        return self._read_marker(table, markers[-1]) if markers else None

    def read_latest(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.latest_path(table)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    # -- append-only tables ----------------------------------------------------
    def append(self, table: str, df: DataFrame, batch_id: str) -> bool:
        """Write ``df`` as batch ``batch_id``; a committed batch is never rewritten."""
        if batch_id in self.committed_runs(table):
            return False
        self.publish(table, df, batch_id)
        return True

    def read_run(self, table: str, run_id: str, schema: T.StructType | str) -> DataFrame:
        """The rows one committed run or batch wrote to ``table``."""
        for marker in self._markers(table):
            if self._run_of(marker) == run_id:
                return self.spark.read.schema(schema).parquet(self._read_marker(table, marker))
        raise KeyError(f"{table} has no committed run {run_id}")

    def read_all(
        self, table: str, schema: T.StructType, without: str | None = None
    ) -> DataFrame:
        """Union of every committed batch but ``without`` (empty when there is none)."""
        markers = [m for m in self._markers(table) if self._run_of(m) != without]
        paths = [self._read_marker(table, m) for m in markers]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
