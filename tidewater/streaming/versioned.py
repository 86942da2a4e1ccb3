"""Per-key totals kept as a versioned table, for ``foreachBatch`` jobs.

Micro-batch ``b`` reads the totals written by the latest earlier batch and
writes its new totals as version ``b``.  A replayed batch reads the same
earlier version and overwrites its own, so replays change nothing.  After
writing version ``b`` the job drops versions it wrote itself that are two or
more batches old; the version before ``b`` is always kept for a replay.

Everything stays in Spark: the per-batch work is a grouped count, a join
with the previous totals and a write, with no per-key Python.

A :class:`KeyedTable` writes only the rows of keys that a micro-batch changed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^version=(\d+)$")


class VersionedTable:
    """A folder of ``version=<b>`` tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: set[int] = set()

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        fs, path = self._fs()
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def at(self, version: int) -> DataFrame:
        """One version, with its number as ``_version``."""
        rows = self.spark.read.schema(self.schema).parquet(self.path(version))
        return rows.withColumn("_version", F.lit(version).cast("long"))

    def read_before(self, batch_id: int) -> DataFrame:
        """The latest complete version older than ``batch_id`` (empty if none)."""
        older = [v for v in self.versions() if v < batch_id]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/version={older[-1]}")

    def put(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, in place of an earlier attempt."""
        df.write.mode("overwrite").parquet(self.path(version))
        self._written.add(version)

    def drop_before(self, version: int) -> None:
        """Delete older versions, of those that this job wrote itself."""
        fs, _ = self._fs()
        for old in sorted(v for v in self._written if v < version):
            fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(old)), True)
            self._written.discard(old)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.put(df, batch_id)
        self.drop_before(batch_id - 1)


class KeyedTable:
    """A table with one row for each key, kept as a log of changes.

    Micro-batch ``b`` writes the new rows of the keys that it changed to
    ``changes/version=<b>``, so its cost doesn't grow with the number of keys.
    Reading takes each key's row from the latest version, or, if ``newest`` names
    columns, the row with the greatest values there.  Then micro-batches needn't
    know earlier rows, and may come in any order.

    After every ``merge_every`` versions all rows are written once more to
    ``merged/version=<b>``, so a read never goes through more changes than that.
    A replayed batch replaces what it wrote and reads only what came before it.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, key: str,
        newest: Sequence[str] = (), merge_every: int = 20,
    ):
        self.schema, self.key, self.newest, self.merge_every = schema, key, list(newest), merge_every
        self.changes = VersionedTable(spark, f"{root}/changes", schema)
        self.merged = VersionedTable(spark, f"{root}/merged", schema)

    def read_before(self, batch_id: int) -> DataFrame:
        """Each key's row as of all versions older than ``batch_id``."""
        return self._rows(self._merged_before(batch_id), batch_id)

    def _merged_before(self, batch_id: int) -> int:
        return max((v for v in self.merged.versions() if v < batch_id), default=-1)

    def _rows(self, merged: int, batch_id: int) -> DataFrame:
        """Each key's row as of a merged version and the changes between it and ``batch_id``."""
        later = [v for v in self.changes.versions() if merged < v < batch_id]
        parts = [self.merged.at(merged)] if merged >= 0 else []
        parts += [self.changes.at(v) for v in later]
        if len(parts) == 1:
            return parts[0].drop("_version")
        if not parts:
            return self.changes.read_before(0)
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.union(part)
        order = F.struct(*(self.newest or ["_version"]))
        row = F.max_by(F.struct(*self.schema.names), order).alias("row")
        return rows.groupBy(self.key).agg(row).select("row.*")

    def read(self) -> DataFrame:
        """Each key's row as of all versions."""
        return self.read_before(1 << 62)

    def write(self, changed: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Write the new rows of changed keys as version ``batch_id``.

        Rows for which ``keep`` doesn't hold go when versions are merged next.
        """
        self.changes.put(changed.select(*self.schema.names), batch_id)
        before = self._merged_before(batch_id)
        # A replay of this micro-batch needs the last merge and what came after it.
        self.merged.drop_before(before)
        self.changes.drop_before(before + 1)
        if sum(before < v <= batch_id for v in self.changes.versions()) >= self.merge_every:
            rows = self._rows(before, batch_id + 1)
            self.merged.put(rows if keep is None else rows.filter(keep), batch_id)
