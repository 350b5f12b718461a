"""Tables that a stream changes a little at a time, without writing them anew.

Each micro-batch adds one version that holds the changed rows only, dealt into buckets by key. A reader merges the
versions: of each key the newest row counts. It reads just the buckets that its keys fall into. After every so many
versions one with all current rows is written, and readers start from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.operators.upsert import latest_per_key
from cinelake.session import join_path

FULL = "full"


class ChangeTable:
    """A table at ``root`` with one row per ``keys``, the first by ``order``; by default that of the newest version.

    Versions are named by the batch that wrote them. Attempts of a batch never overwrite each other, and only finished
    ones are read, so a batch that runs again after a crash leaves the table as if it had run once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], order: Sequence[Column] = (),
                 buckets: int = 64, full_after: int = 20):
        self.spark, self.root, self.schema, self.keys = spark, root, schema, list(keys)
        self.order = [*order, F.desc("v")]
        self.buckets, self.full_after = buckets, full_after

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int").alias("bucket")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        return [row.bucket for row in rows.select(self.bucket()).distinct().collect()]

    def _versions(self, before: int) -> list[str]:
        """Finished versions of batches before ``before``, from the newest full one on."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(path(self.root))] if fs.exists(path(self.root)) else []
        done = sorted(name for name in names if name.startswith("v=") and self._batch(name) < before
                      and fs.exists(path(join_path(self.root, name, "_SUCCESS"))))
        full = max((name for name in done if name.endswith(FULL)), default=None)
        return done if full is None else [full, *(name for name in done if self._batch(name) > self._batch(full))]

    @staticmethod
    def _batch(name: str) -> int:
        return int(name.removeprefix("v=").split("-")[0])

    def read(self, before: int, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows as batches before ``before`` left them, from all or some ``buckets``."""
        versions = self._versions(before)
        schema = StructType([*self.schema.fields]).add("v", "string").add("bucket", "integer")
        if versions:
            paths = [join_path(self.root, name) for name in versions]
            rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        else:
            rows = self.spark.createDataFrame([], schema)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(list(buckets)))
        if len(versions) == 1:
            return rows.select(self.schema.fieldNames())
        return latest_per_key(rows, self.keys, self.order).select(self.schema.fieldNames())

    def write(self, changes: DataFrame, batch: int) -> None:
        """Add the rows that ``batch`` changed; of each key the first by ``order`` counts."""
        self._add(changes, batch, "")
        if sum(not name.endswith(FULL) for name in self._versions(batch + 1)) >= self.full_after:
            self._add(self.read(batch + 1), batch, f"-{FULL}")

    def _add(self, rows: DataFrame, batch: int, kind: str) -> None:
        # Rows of a bucket meet in one task, so a version has one file for each bucket it touches.
        laid = rows.select(*self.schema.fieldNames(), self.bucket()).repartition("bucket")
        laid = latest_per_key(laid, ["bucket", *self.keys], self.order[:-1] or [F.col("bucket")])
        laid.write.partitionBy("bucket").parquet(join_path(self.root, f"v={batch:015d}-{uuid.uuid4().hex[:8]}{kind}"))
