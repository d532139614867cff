"""A keyed table that merges can change in part, stored as Parquet.

Rows lie in buckets by a hash of their key.  A merge writes new files only for
the buckets it touches, and then a new version of the table's list of files; the
buckets it leaves alone are neither read nor written.  A merge that is stopped
leaves files that no list names, so readers see all of a merge or nothing.

A table may have several parts with the same key, changed together.  One merge
at a time may run on a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.sources.tables import finished_write, folder_names

# Rows of one bucket are read and written whole when one of them changes.
BUCKETS = 64


class Files(NamedTuple):
    """The files that one merge wrote for one bucket of one part."""

    part: str
    bucket: int
    folder: str
    buckets: int


class BucketTable:
    """The table under ``root``, keyed by the columns ``keys``, as it is now.

    ``buckets`` counts only when the table is new; a stored table keeps its number.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.root, self.keys = spark, root, keys
        self.version, self.files = -1, []
        versions = [int(name[2:]) for name in folder_names(spark, root) if name.startswith("v=")]
        for version in sorted(versions, reverse=True):
            if listed := finished_write(spark, f"{root}/v={version}"):
                self.version = version
                self.files = [Files(**row.asDict()) for row in spark.read.parquet(listed).collect()]
                break
        self.buckets = self.files[0].buckets if self.files else buckets

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that ``rows`` belong to."""
        return {row.bucket for row in self.with_bucket(rows).select("bucket").distinct().collect()}

    def read(self, part: str, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The rows of a part, of some buckets or all; None where nothing is stored."""
        wanted = set(range(self.buckets) if buckets is None else buckets)
        return self.read_files(f for f in self.files if f.part == part and f.bucket in wanted)

    def read_files(self, files: Iterable[Files]) -> DataFrame | None:
        paths = [f"{self.root}/{f.part}/{f.folder}/bucket={f.bucket}" for f in files]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, part: str, rows: DataFrame) -> list[Files]:
        """Write ``rows`` by bucket.  They belong to the table once ``commit`` lists them."""
        folder = uuid.uuid4().hex
        path = f"{self.root}/{part}/{folder}"
        # Rebalancing gathers a bucket in one file, but splits one that is large.
        placed = self.with_bucket(rows).hint("rebalance", F.col("bucket"))
        placed.write.partitionBy("bucket").parquet(path)
        names = [name for name in folder_names(self.spark, path) if name.startswith("bucket=")]
        return [Files(part, int(name.removeprefix("bucket=")), folder, self.buckets) for name in names]

    def commit(self, replaced: list[Files], added: Iterable[Files] = ()) -> None:
        """Make a new version: ``replaced`` stands in for its buckets' earlier files, ``added`` joins them."""
        gone = {(f.part, f.bucket) for f in replaced}
        self.files = [f for f in self.files if (f.part, f.bucket) not in gone] + [*replaced, *added]
        self.version += 1
        listed = self.spark.createDataFrame(self.files, "part string, bucket int, folder string, buckets int")
        listed.coalesce(1).write.parquet(f"{self.root}/v={self.version}/{uuid.uuid4().hex}")
