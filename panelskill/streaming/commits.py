"""Batch-numbered commits for stored tables written from micro-batches.

A stored table is a folder of data folders plus a ``_commits`` folder holding
one small marker per committed batch, naming the data folder it wrote.  A
batch first writes its data to a fresh folder, then its marker; a replayed
batch whose marker exists does nothing.  Readers only read folders named by
markers.  Two shapes are offered: a log of appended deltas (``read_all``) and
a table replaced by each batch (``read_latest``).  Files are reached through
Hadoop's FileSystem, so the same code works on local disks, HDFS or object
stores.

A log of deltas stays quick to read by merging: every ``MERGE_AFTER`` folders
of one level are rewritten as one of the next level, so the folders to read
grow with the logarithm of the batches, and so does the number of times a row
is rewritten.  Merged rows lie in order of their bucket or month, and a batch
that asks for a few of these skips the rest by the files' statistics.  Folders
that a merged one replaces stay for readers that still use them;
:meth:`CommitLog.superseded` lists them for removal.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_AFTER = 8
BUCKET, BUCKETS = "_bucket", 1024


def bucket_of(key: str) -> Column:
    """The bucket of a row, by which merged rows are ordered."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def in_buckets_of(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The rows of ``stored`` in the buckets that the keys of ``rows`` fall in, at most ``BUCKETS`` of them."""
    touched = [row[0] for row in rows.select(bucket_of(key)).distinct().collect()]
    return stored.where(F.col(BUCKET).isin(touched))


def ordered_by(rows: DataFrame, column: str) -> DataFrame:
    return rows.repartitionByRange(column).sortWithinPartitions(column)


class Part(NamedTuple):
    """A committed data folder: the batches it holds, and how often their rows were merged."""

    first: int
    last: int
    level: int
    name: str

    @classmethod
    def of(cls, name: str) -> Part:
        numbers = [int(part) for part in name.split("-")[:-1]]
        return cls(numbers[0], numbers[0], 0, name) if len(numbers) == 1 else cls(*numbers, name)


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)

    def _markers(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._path(f"{self.root}/_commits/{pattern}"))
        return sorted(st.getPath().getName() for st in (found or []))

    def committed(self, batch_id: int) -> bool:
        return bool(self._markers(f"{batch_id:020d}-*"))

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is already committed.

        The marker's name carries the data folder's tag, so readers need only
        a listing of the markers.
        """
        if self.committed(batch_id):
            return False
        name = f"{batch_id:020d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/data/{name}")
        self._fs.create(self._path(f"{self.root}/_commits/{name}"), False).close()
        return True

    def _parts(self) -> tuple[list[Part], list[Part]]:
        """The folders that hold every batch once, in order, and those that merged ones replace."""
        used, replaced = [], []
        # The widest folder that starts with a batch comes first; ranges nest.
        for part in sorted(map(Part.of, self._markers("*-*")), key=lambda part: (part.first, -part.last, -part.level, part.name)):
            (replaced if used and part.first <= used[-1].last else used).append(part)
        return used, replaced

    def _folders(self) -> list[str]:
        return [f"{self.root}/data/{part.name}" for part in self._parts()[0]]

    def superseded(self) -> list[str]:
        """Data folders that readers starting now don't use."""
        return [f"{self.root}/data/{part.name}" for part in self._parts()[1]]

    def merge(self, schema, arrange: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the last folders as one once there are ``MERGE_AFTER`` of one level.

        ``arrange`` orders the rows and may reduce them to fewer that say the
        same.  A merge that fails leaves the log as it was.
        """
        while True:
            used, _ = self._parts()
            run = [part for part in used if part.level == used[-1].level]
            if len(run) < MERGE_AFTER:
                return
            rows = self.spark.read.schema(schema).parquet(*(f"{self.root}/data/{part.name}" for part in run))
            name = f"{run[0].first:020d}-{run[-1].last:020d}-{run[0].level + 1:02d}-{uuid.uuid4().hex[:12]}"
            arrange(rows).write.parquet(f"{self.root}/data/{name}")
            self._fs.create(self._path(f"{self.root}/_commits/{name}"), False).close()

    def read_all(self, schema) -> DataFrame:
        """Union of every committed batch (an append-only table)."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_latest(self, schema) -> DataFrame:
        """The table as written by the last committed batch (a replaced table)."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folders[-1])
