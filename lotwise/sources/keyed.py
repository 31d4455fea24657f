"""A stored table of unique ids that is updated in part: a write touches only the ranges of ids whose rows it changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import stored
from lotwise.sources import sinks

RANGE_ROWS = 500_000  # rows that a range of ids has on average when the table is first written
MANIFEST = "bucket BIGINT, folder STRING, width BIGINT"


class KeyedTable:
    """A Parquet table under ``root`` with one row per integer ``key``, starting from the read-only table ``base``.

    Rows lie in buckets, each for a range of ``width`` ids, so a bucket never has more rows than that, and ads of one time, whose
    ids are close, share a few buckets. A version is a manifest: the folder that holds each bucket's rows. A write puts down the
    buckets it changes in a new folder and then a manifest that takes all others from where they are. Folders are never
    rewritten, and a version counts once its manifest is complete, so a write that failed leaves the table as it was. One
    writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, key: str, range_rows: int = RANGE_ROWS):
        self.spark, self.root, self.base, self.key, self.range_rows = spark, root.rstrip("/"), base, key, range_rows

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        found = sorted(int(n[2:]) for n in sinks.child_dirs(self.spark, f"{self.root}/manifests") if n.startswith("v="))
        return [v for v in found if sinks.path_exists(self.spark, f"{self.root}/manifests/v={v}/_SUCCESS")]

    def manifest(self) -> dict[int, tuple[str, int]]:
        """The folder and width of each bucket; one entry a bucket, empty before the first write."""
        if not (done := self.versions()):
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifests/v={done[-1]}").collect()
        return {r["bucket"]: (r["folder"], r["width"]) for r in rows}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.base.limit(0)
        return self.spark.read.schema(self.base.schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The rows of the newest version; ``base`` before the first write."""
        buckets = self.manifest()
        return self._rows([folder for folder, _ in buckets.values()]) if buckets else self.base

    def _width(self) -> int:
        n, low, high = self.base.agg(F.count("*"), F.min(self.key), F.max(self.key)).first()
        return max(1, (high - low + 1) * self.range_rows // n) if n else self.range_rows

    def upsert(self, rows: DataFrame, not_null: list[str], keep: list[str]) -> DataFrame:
        """Put ``rows`` in place of the stored rows with their keys, and add those with new keys.

        Keys are unique in ``rows``. Stored columns in ``keep``, such as a dealer cost, stay for updated keys and are null for new ones.
        Rows with a null in ``not_null`` are refused and returned. Rows that equal the stored ones change nothing, so a
        repeated write makes no new version.
        """
        accepted, refused = sinks.reject_missing(rows, not_null)
        buckets = self.manifest()
        width = next((w for _, w in buckets.values()), None) or self._width()
        own = [(c, t) for c, t in self.base.dtypes if c not in keep]
        new = accepted.select(*[F.col(c).cast(t).alias(c) for c, t in own])
        old = self.read().select(F.col(self.key), F.struct(*[c for c, _ in own]).alias("_own"), F.struct(*keep).alias("_kept") if keep else F.lit(None).alias("_kept"))
        differs = ~F.struct(*[c for c, _ in own]).eqNullSafe(F.col("_own"))
        bucket = F.floor(F.col(self.key) / F.lit(width)).alias("bucket")
        columns = [F.col(f"_kept.{c}").alias(c) if c in keep else F.col(c) for c in self.base.columns]
        changed = stored(new.join(old, self.key, "left").where(differs).select(bucket, *columns), "changed_rows")
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        if not touched:
            return refused
        before = self._rows([buckets[b][0] for b in touched if b in buckets]) if buckets else self.base
        merged = before.join(changed.select(self.key), self.key, "left_anti").select(bucket, *self.base.columns).unionByName(changed)
        folder = f"rows/{uuid.uuid4().hex}"
        with sinks.open_folders(self.spark):
            merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        written = [int(n[7:]) for n in sinks.child_dirs(self.spark, f"{self.root}/{folder}") if n.startswith("bucket=")]
        now = {b: f for b, (f, _) in buckets.items()} | {b: f"{folder}/bucket={b}" for b in written}
        version = max(self.versions(), default=-1) + 1
        table = self.spark.createDataFrame([(b, f, width) for b, f in now.items()], MANIFEST)
        table.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifests/v={version}")
        return refused
