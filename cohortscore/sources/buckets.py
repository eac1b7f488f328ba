"""A table that streams keep current, in buckets by key.

A micro-batch reads and rewrites only the buckets that hold its keys. Each batch
writes its buckets to a folder of its own, then a new index that says for every
bucket which batch wrote it last. The newest complete index is the table. A batch
that is replayed after a stop starts from the index before it and writes the same
folders again, so no row counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .versions import VersionedTable

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class BucketedTable:
    """``buckets`` stays the same as long as the table lives; more of them make each smaller."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self.index = VersionedTable(spark, f"{self.root}/index")

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def places(self, before: int | None = None) -> dict[int, int]:
        """The batch that last wrote each bucket; at most ``buckets`` entries."""
        index = self.index.latest(before)
        return {} if index is None else {r.bucket: r.batch for r in index.collect()}

    def _read(self, places: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.root}/batch={batch}/bucket={bucket}" for bucket, batch in sorted(places.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All rows, or None before the first."""
        return self._read(self.places())

    def upsert(self, rows: DataFrame, batch: int, merge: Merge) -> DataFrame | None:
        """Merge a batch into the buckets of its keys and return these buckets as written.

        ``merge`` gets the rows that these buckets hold so far, or None, and the new
        ones. It returns what they hold from now on and loses no key.
        """
        rows = rows.persist()
        try:
            touched = {r[0] for r in rows.select(self._bucket()).distinct().collect()}
            places = self.places(before=batch)
            merged = merge(self._read({b: v for b, v in places.items() if b in touched}), rows)
            # Ranges of the key within a bucket: a crowded bucket is written by several tasks.
            (merged.withColumn("bucket", self._bucket()).repartitionByRange("bucket", self.key)
             .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/batch={batch}"))
        finally:
            rows.unpersist()
        written = dict.fromkeys(touched, batch)
        self.index.write(self.spark.createDataFrame(sorted({**places, **written}.items()), "bucket int, batch long")
                         .coalesce(1), batch)
        return self._read(written)
