"""A versioned table for idempotent micro-batch upserts.

Each micro-batch ``k`` reads the newest complete version older than ``k``,
merges its rows, and overwrites version ``k``. Replaying batch ``k`` after a
failure therefore rewrites the same version from the same input, which is
what makes ``foreachBatch`` upserts exactly-once together with the stream's
checkpoint. Versions live in shared storage and are listed through Hadoop's
FileSystem API, so any cluster filesystem works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Complete versions (those with a ``_SUCCESS`` marker), ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def next_path(self) -> str:
        """The folder of a new version, behind all others, those that were never completed included."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        names = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
        return self.path(1 + max([int(n[2:]) for n in names if n.startswith("v=")], default=-1))

    def latest_path(self) -> str | None:
        """The folder of the newest complete version."""
        found = self.versions()
        return self.path(found[-1]) if found else None

    def latest(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(self.path(vs[-1]))

    def read_all(self) -> DataFrame | None:
        """All complete versions together, for tables whose versions add rows."""
        paths = [self.path(v) for v in self.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
