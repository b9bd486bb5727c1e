"""Keyed tables on plain Parquet: upsert by key without rewriting files.

Spark's Parquet writer can only append or overwrite, while the streaming
jobs need "insert or replace by key" and a replay of a micro-batch must not
change the result.  A keyed table therefore only ever adds folders:

``<path>/kv_version=<n>/[<partition>=<value>/]part-*.parquet``

Every write is one new version folder, numbered by its start time.  It counts
from the moment that Spark marks it as finished, as a whole; a write that
fails or still runs is never read.  A reader sees, for each key, the row of
the newest version (or, when the table names ``winner`` columns, the row with
the largest winner value, then the newest version).  Replaying a batch adds
the same rows again, which the merge absorbs, so nothing is ever deleted or
overwritten in place.

:meth:`KeyedTable.compact` is the job that keeps reads short: it merges the
partitions that older versions have written to into
``<path>/kv_merged=<n>/``, where ``n`` is the newest version that it may hold.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

VERSION = "kv_version"
MERGED = "kv_merged"
# Written as true, it removes the row of that key until a newer one is written.
REMOVED = "kv_removed"
# A write must finish within this time; older versions can be merged.
WRITE_LIMIT_S = 600

_clock_lock = threading.Lock()
_last_version = [0]


def _next_version() -> int:
    """Strictly increasing write number (microseconds since the epoch)."""
    with _clock_lock:
        v = max(time.time_ns() // 1000, _last_version[0] + 1)
        _last_version[0] = v
        return v


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without looking into its subfolders; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []


def finished_writes(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the folders ``<kind>=<number>`` that Spark has finished writing, newest first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), reverse=True)


@dataclass
class KeyedTable:
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    partition_by: str | None = None
    winner: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    # -- writing -----------------------------------------------------------

    def write(self, df: DataFrame, replace_partitions: list[str] | None = None) -> int:
        """Add ``df`` as a new version; returns the version number.

        ``df`` must hold at most one row per key.  With ``replace_partitions``
        the rows replace everything stored under those partition values,
        including values for which ``df`` has no row.  Rows in which an
        optional column ``kv_removed`` is true remove their key.
        """
        version, started = _next_version(), time.monotonic()
        removed = F.col(REMOVED) if REMOVED in df.columns else F.lit(False)
        rows = df.select(*self.columns, removed.alias(REMOVED))
        if replace_partitions is not None:
            if not self.partition_by:
                raise ValueError("replace_partitions needs a partitioned table")
            part = F.col(self.partition_by)
            named = part.isin([p for p in replace_partitions if p is not None])
            stored = self.read(df.sparkSession, where=named | part.isNull() if None in replace_partitions else named)
            new = rows.select(*[F.col(k).alias(f"new_{k}") for k in self.keys])
            same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in self.keys]
            rows = rows.unionByName(stored.join(new, same, "left_anti").withColumn(REMOVED, F.lit(True)))
        # a folder of its own, so that writers at the same time do not share temporary files
        self._save(rows, f"{VERSION}={version}")
        if time.monotonic() - started > WRITE_LIMIT_S:
            raise TimeoutError(f"a write took over {WRITE_LIMIT_S} s and may have missed a merge; write again")
        return version

    def _save(self, rows: DataFrame, folder: str) -> None:
        parts = [self.partition_by] if self.partition_by else []
        rows.write.partitionBy(*parts).parquet(f"{self.path}/{folder}")

    # -- reading -----------------------------------------------------------

    def _folders(self, spark: SparkSession) -> tuple[list[str], list[int]]:
        """Folders of merged rows, and the finished versions that came after the last merge."""
        merges = finished_writes(spark, self.path, MERGED)
        versions = [v for v in finished_writes(spark, self.path, VERSION) if not merges or v > merges[0]]
        if not self.partition_by:
            return [f"{MERGED}={m}" for m in merges[:1]], versions
        newest: dict[str, str] = {}  # a merge writes whole partitions, so the newest one of each counts
        for m in merges:
            for name in folder_names(spark, f"{self.path}/{MERGED}={m}"):
                if "=" in name:
                    newest.setdefault(name, f"{MERGED}={m}/{name}")
        return sorted(newest.values()), versions

    def _open(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(REMOVED, T.BooleanType()),
                               T.StructField(VERSION, T.LongType())])
        if not folders:
            return spark.createDataFrame([], schema)
        return (spark.read.schema(schema).option("basePath", self.path)
                .parquet(*[f"{self.path}/{f}" for f in folders]).select(*schema.names))

    def _versions(self, spark: SparkSession, versions: list[int]) -> DataFrame:
        return self._open(spark, [f"{VERSION}={v}" for v in versions])

    def read(self, spark: SparkSession, where: Column | None = None, must_exist: bool = False,
             keys_where: Column | None = None) -> DataFrame:
        """The current rows, one per key.

        ``where`` should only test the partition column, and ``keys_where``
        only key columns; both are applied before the merge, so that other
        partitions and keys are not read.  A table that was never written is
        empty, or an error if it ``must_exist``.
        """
        merged, versions = self._folders(spark)
        if must_exist and not merged and not versions:
            raise FileNotFoundError(f"no table at {self.path}")
        raw = self._open(spark, merged).unionByName(self._versions(spark, versions))
        for condition in (where, keys_where):
            if condition is not None:
                raw = raw.where(condition)
        return self._merge(raw).where(~F.coalesce(REMOVED, F.lit(False))).select(*self.columns)

    def _merge(self, raw: DataFrame) -> DataFrame:
        """The winning row per key, with its version."""
        order = F.struct(*[F.col(c) for c in self.winner], F.col(VERSION))
        return (raw.groupBy(*self.keys).agg(F.max_by(F.struct(*self.columns, REMOVED, VERSION), order).alias("kv_row"))
                .select("kv_row.*"))

    def compact(self, spark: SparkSession, settled_s: float = WRITE_LIMIT_S) -> int:
        """Merge the versions that are ``settled_s`` old; returns how many were merged.

        Only partitions with new rows are merged again.  Writers may go on
        meanwhile, as what they write is newer.  One merge runs at a time.
        Merged version folders are not read again, except by readers that
        started earlier, and may be deleted.
        """
        newest = _next_version() - int(settled_s * 1e6)
        merged, versions = self._folders(spark)
        settled = [v for v in versions if v <= newest]
        if not settled:
            return 0
        fresh = self._versions(spark, settled)
        raw, order = self._open(spark, merged).unionByName(fresh), list(self.keys)
        if self.partition_by:
            part = F.col(self.partition_by)
            touched = [r[0] for r in fresh.select(part).distinct().collect()]
            raw = raw.where(part.isin([p for p in touched if p is not None]) | (part.isNull() & F.lit(None in touched)))
            order = [self.partition_by, *order]
        # removals stay, as rows with an older winner value may still arrive;
        # sorted by key, so that a lookup of some keys reads few pages
        self._save(self._merge(raw).repartitionByRange(*order).sortWithinPartitions(*order), f"{MERGED}={newest}")
        return len(settled)


def scan_day(spark: SparkSession, table: KeyedTable, day: str) -> DataFrame:
    """Current rows of one day of a table partitioned by day; other days are not read."""
    if not table.partition_by:
        raise ValueError("scan_day needs a table partitioned by day")
    return table.read(spark, where=F.col(table.partition_by) == F.lit(day))
