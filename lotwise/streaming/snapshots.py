"""The listing state maintained continuously as crawl snapshots land.

Each micro-batch of snapshot rows is first staged in a folder for each run, under its batch id (rewritten, never duplicated, if
the batch is replayed after a restart), so that later batches read the runs they need and no others. Then the states are brought up to date from the oldest complete run that got rows or was not
applied yet: the replay starts from the state before that run, and each run's state is written under its ``as_of``. So a
run's rows count whenever they arrive, however late and in however many pieces, and runs apply in ``as_of`` order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import lifecycle as lc
from lotwise.schemas import LISTING_COLUMNS, LISTING_NAMES
from lotwise.sources import sinks

SNAPSHOT_SCHEMA = (
    "run_id BIGINT, as_of TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, pos BIGINT, body_type STRING, listing_id STRING, "
    "title STRING, price STRING, color STRING, year STRING, mileage STRING, fuel STRING, engine STRING, "
    "transmission STRING, city STRING, last_updated STRING"
)
STAMP = "%Y%m%dT%H%M%S%f"


class StateStore:
    """The folders of one stream: staged rows, per-run states and the progress markers."""

    def __init__(self, spark: SparkSession, out_dir: str, master: DataFrame):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.master = master

    def staged_runs(self) -> list[int]:
        """The runs that have rows, by the names of their folders."""
        return [int(n[7:]) for n in sinks.child_dirs(self.spark, f"{self.out_dir}/staged") if n.startswith("run_id=") and n[7:].isdigit()]

    def staged(self, run_ids: list[int]) -> DataFrame:
        """The staged rows of these runs, which must have some; no other run's folder is opened."""
        folder = f"{self.out_dir}/staged"
        found = self.spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", folder).parquet(*[f"{folder}/run_id={i}" for i in run_ids])
        return found.drop("batch")

    def stage(self, batch: DataFrame, batch_id: int) -> set[int]:
        """Add a batch's rows to their runs and return the ids of those. The same batch again replaces its own rows only."""
        rows = batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with sinks.open_folders(batch.sparkSession):
            rows.partitionBy("run_id", "batch").parquet(f"{self.out_dir}/staged")
        return {r["run_id"] for r in batch.select("run_id").distinct().collect()}  # one row per crawl

    def _marks(self) -> list[dt.datetime]:
        marks = sinks.child_dirs(self.spark, f"{self.out_dir}/progress")
        return sorted(dt.datetime.strptime(m[6:], STAMP) for m in marks if m.startswith("as_of="))

    def applied(self) -> dt.datetime | None:
        """``as_of`` of the newest applied run, or None while the state is the starting one."""
        return max(self._marks(), default=None)

    def state(self, before: dt.datetime | None = None) -> DataFrame:
        """The newest state, or the one that a run at ``before`` starts from."""
        marks = [m for m in self._marks() if before is None or m < before]
        if not marks:
            return self.master.select(*[F.col(n).cast(t).alias(n) for n, t in LISTING_COLUMNS])
        return self.spark.read.parquet(f"{self.out_dir}/state/as_of={marks[-1].strftime(STAMP)}").select(*LISTING_NAMES)

    def apply(self, runs: DataFrame, landed: set[int] = frozenset()) -> list[int]:
        """Apply the complete runs from the oldest one that is new or in ``landed``; returns the ids of those applied."""
        marks = set(self._marks())
        known = lc.complete_runs(runs.where(F.col("run_id").isin(self.staged_runs()))).orderBy("k").collect()  # one row per crawl
        first = next((r["k"] for r in known if r["as_of"] not in marks or r["run_id"] in landed), None)
        if first is None:
            return []
        chosen = known[first - 1 :]
        ids = [r["run_id"] for r in chosen]
        todo = runs.where(F.col("run_id").isin(ids))
        history = lc.replay_history(self.state(before=chosen[0]["as_of"]), todo, self.staged(ids))
        states = history.where(F.col("status").isin("new", "present")).select(
            F.date_format("as_of", "yyyyMMdd'T'HHmmssSSSSSS").alias("as_of"), *LISTING_NAMES
        )
        with sinks.open_folders(states.sparkSession):
            states.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(
                f"{self.out_dir}/state"
            )
        for r in chosen:
            stamp = r["as_of"].strftime(STAMP)
            if not sinks.path_exists(self.spark, f"{self.out_dir}/state/as_of={stamp}"):
                # A run whose rows all lack a readable id leaves an empty state.
                self.master.select(*LISTING_NAMES).limit(0).write.mode("overwrite").parquet(f"{self.out_dir}/state/as_of={stamp}")
            sinks.touch(self.spark, f"{self.out_dir}/progress/as_of={stamp}/_DONE")
        return ids


def _on_batch(store: StateStore, runs: DataFrame):
    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(runs, store.stage(batch, batch_id))

    return apply


def stream_state(
    spark: SparkSession, source: str, runs: DataFrame, master: DataFrame, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Take every snapshot file not yet processed, apply the complete runs, and return the newest state."""
    store = StateStore(spark, out_dir, master)
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(source).writeStream.foreachBatch(_on_batch(store, runs))
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    store.apply(runs)  # runs whose rows came before their outcome
    return store.state()
