"""Tables that streams add to batch by batch and that merge when they are read.

A batch writes only its own keys' partial results, into hash buckets.  Readers
merge the partial results of each key.  A bucket that gathers several pieces of
one size has them merged into one, so a row is rewritten a few times at most and
a read opens few files, however many batches there were.

    <root>/rows/<batch>-<attempt>/bucket=<n>      what a batch added
    <root>/merged/<batch>-<attempt>/bucket=<n>    pieces merged after a batch
    <root>/pieces/<batch>.json                    the pieces that make up the table then

A batch counts once its list of pieces is written, and only once: a batch that
runs again after a failure starts from the pieces before it in new folders.
Nothing is ever overwritten or deleted, so readers keep what they have open.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES_TO_MERGE = 4


class Piece(NamedTuple):
    folder: str
    bucket: int
    level: int


@dataclass(frozen=True)
class MergedTable:
    """A table with one row for each key.

    ``schema`` declares the key columns and the merged ones; ``merge`` gives the
    aggregate that combines partial results of each merged column, such as min, max
    or sum.
    """

    root: str
    schema: str
    merge: dict[str, Callable[[str], Column]]
    buckets: int = 64

    def _key(self, rows: DataFrame) -> list[str]:
        return [name for name in rows.columns if name not in self.merge and name != "bucket"]

    def _combine(self, rows: DataFrame, *also: str) -> DataFrame:
        return rows.groupBy(*also, *self._key(rows)).agg(*[how(name).alias(name) for name, how in self.merge.items()])

    def _pieces(self, spark: SparkSession, below: int | None = None) -> list[Piece]:
        folder = _Folder(spark, f"{self.root}/pieces")
        versions = [int(name.removesuffix(".json")) for name in folder.names() if name.endswith(".json")]
        newest = max((v for v in versions if below is None or v < below), default=None)
        return [Piece(*piece) for piece in json.loads(folder.read(f"{newest}.json"))] if newest is not None else []

    def _read(self, spark: SparkSession, pieces: list[Piece]) -> DataFrame:
        if not pieces:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{piece.folder}/bucket={piece.bucket}" for piece in pieces]
        return spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, folder: str) -> None:
        """Merge rows and write them by bucket; a large bucket spans several tasks."""
        place = F.xxhash64(*self._key(rows))
        rows = self._combine(rows.withColumn("bucket", F.pmod(place, F.lit(self.buckets)).cast("int")), "bucket")
        (rows.repartitionByRange("bucket", place).write.partitionBy("bucket")
         .parquet(f"{self.root}/{folder}"))

    def add(self, rows: DataFrame, version: int) -> None:
        """Add a batch of partial results; only the buckets of its keys change."""
        spark, listed = rows.sparkSession, f"{version}.json"
        if listed in _Folder(spark, f"{self.root}/pieces").names():
            return
        pieces, old = self._pieces(spark, below=version), []
        attempt = f"{version}-{uuid.uuid4().hex[:12]}"
        self._write(rows, f"rows/{attempt}")
        written = _Folder(spark, f"{self.root}/rows/{attempt}").names()
        for bucket in [int(name.removeprefix("bucket=")) for name in written if name.startswith("bucket=")]:
            pieces.append(Piece(f"rows/{attempt}", bucket, 0))
            own, level = [piece for piece in pieces if piece.bucket == bucket], 0
            while sum(piece.level == level for piece in own) + (level > 0) >= PIECES_TO_MERGE:
                level += 1  # the pieces of all lower levels become one of this level
            merged = [piece for piece in own if piece.level < level]
            if merged:
                old += merged
                pieces = [piece for piece in pieces if piece not in merged] + [Piece(f"merged/{attempt}", bucket, level)]
        if old:
            self._write(self._read(spark, old), f"merged/{attempt}")
        _Folder(spark, f"{self.root}/pieces").write(listed, json.dumps(pieces))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after the last complete batch, one row for each key."""
        return self._combine(self._read(spark, self._pieces(spark)))


class _Folder:
    """Names and small texts in a folder of any file system that Spark knows."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.path = self.jvm.org.apache.hadoop.fs.Path(path)
        self.files = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.path, name)

    def names(self) -> list[str]:
        found = self.files.listStatus(self.path) if self.files.exists(self.path) else []
        return [status.getPath().getName() for status in found]

    def read(self, name: str) -> str:
        stream = self.files.open(self._file(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write a text under another name first, so that readers never see half of it."""
        written = self._file(f".{name}-{uuid.uuid4().hex[:12]}")
        stream = self.files.create(written)
        stream.write(text.encode())
        stream.close()
        self.files.rename(written, self._file(name))
