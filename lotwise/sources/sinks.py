"""Sinks: CSV files, append-only tables, insert-if-absent and update-mode writes to versioned Parquet tables.

A stored table is a folder of versions. Appends add part folders to the current version; update-mode writes produce a
new version folder, so a version that is being read is never overwritten. Writes are keyed, so repeating one adds or
changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

# Texts keep their outer white space and line breaks on the way to a CSV file and back.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, partitions: int | None = None, null_value: str | None = None) -> str:
    """Write ``df`` as CSV with a header, UTF-8, replacing ``path``; returns ``path``.

    Empty text is written as ``""``; nulls as nothing, or as ``null_value`` when given, so that reading the file back
    with the same ``null_value`` tells the two apart.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("overwrite").options(**_CSV)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str, null_value: str | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its schema.

    Without ``null_value`` an empty field reads as null, quoted or not; with it, only that text is null.
    """
    reader = spark.read.options(**_CSV, multiLine=True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.schema(schema).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file from elsewhere as text columns, named by its header without outer white space; empty fields are null."""
    rows = spark.read.options(**_CSV, multiLine=True).csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c.strip()) for c in rows.columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    p, fs = _fs_path(spark, path)
    fs.create(p, True).close()


def child_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``; none when it does not exist."""
    p, fs = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


@contextmanager
def open_folders(spark: SparkSession, most: int = 200) -> Iterator[None]:
    """Within it, a task that writes a folder for each value of some columns keeps a file open in up to ``most`` of them.

    Spark otherwise sorts a task's rows by those columns first, and a large task spills them all. The open files hold encoded rows, which
    take about as much memory as the task writes. Rows for further folders are still sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order``; ``order`` must make the choice unique."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def reject_missing(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows a table accepts and rows it refuses for a null in ``columns``."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


class VersionedTable:
    """A Parquet table kept as numbered versions under ``root``, optionally starting from a read-only base table.

    Version ``v`` is the folder ``root/v=<v>``: its part folders, plus the base table when the version was started
    from it (marker ``_BASE``). A version counts once its ``_COMMITTED`` marker exists. Appends add a part to the current
    version, which counts once Spark has marked it as written; :meth:`replace` writes a new version, so a version that is
    being read is never overwritten. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path
        self.schema = schema

    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, folder: str) -> list[str]:
        p, fs = self._path(folder)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def _mark(self, path: str) -> None:
        p, fs = self._path(path)
        fs.create(p, True).close()

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        names = [n for n in self._children(self.root) if n.startswith("v=")]
        found = sorted(int(n[2:]) for n in names)
        return [v for v in found if self._exists(f"{self.root}/v={v}/_COMMITTED")]

    def current(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def _base(self) -> DataFrame:
        if self.base_path is not None:
            return self.spark.read.parquet(self.base_path)
        if self.schema is None:
            raise ValueError("a table without a base needs a schema")
        return self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The rows of the current version (the base table alone before the first write)."""
        v = self.current()
        if v is None:
            return self._base()
        folder = f"{self.root}/v={v}"
        base = self._base()
        parts = [f"{folder}/{n}" for n in self._children(folder) if n.startswith("part=") and self._exists(f"{folder}/{n}/_SUCCESS")]
        stored = self.spark.read.schema(base.schema).parquet(*parts) if parts else base.limit(0)
        return base.unionByName(stored) if self._exists(f"{folder}/_BASE") else stored

    def has_part(self, part: str) -> bool:
        """Whether part ``part`` of the current version was written completely."""
        v = self.current()
        return v is not None and self._exists(f"{self.root}/v={v}/part={part}/_SUCCESS")

    def append(self, rows: DataFrame, part: str | None = None) -> bool:
        """Add ``rows`` to the current version as a part of their own.

        With a name, ``part``, the same rows can be sent again: a part that was written completely is not written a second
        time, and False is returned. So a name must stand for the rows themselves, not for where they come from.
        """
        if part is not None and self.has_part(part):
            return False
        part = part or uuid.uuid4().hex
        v = self.current()
        if v is None:
            v = 0
            if self.base_path is not None:
                self._mark(f"{self.root}/v=0/_BASE")
            self._mark(f"{self.root}/v=0/_COMMITTED")
        rows.write.mode("overwrite").parquet(f"{self.root}/v={v}/part={part}")
        return True

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` as a new version holding exactly them; returns its number."""
        names = [n for n in self._children(self.root) if n.startswith("v=")]
        v = max([int(n[2:]) for n in names], default=-1) + 1
        rows.write.mode("overwrite").parquet(f"{self.root}/v={v}/part=0")
        self._mark(f"{self.root}/v={v}/_COMMITTED")
        return v


def insert_if_absent(table: VersionedTable, rows: DataFrame, key: str, not_null: list[str]) -> DataFrame:
    """Append the rows whose ``key`` the table lacks; stored rows win and refused rows are returned.

    Rows with a null in ``not_null`` are refused first. Within ``rows`` the key must already be unique. Writing the
    same rows again adds nothing, because they are then present.
    """
    ok, refused = reject_missing(rows, not_null)
    stored = table.read()
    fresh = ok.join(stored.select(key), key, "left_anti")
    fresh = fresh.select(*[(F.col(c) if c in fresh.columns else F.lit(None)).cast(t).alias(c) for c, t in stored.dtypes])
    table.append(fresh)
    return refused
