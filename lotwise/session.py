"""Session helpers: where jobs keep their outputs, and a session builder for command-line use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random child folder; keep job outputs beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    It is the session's ``spark.checkpoint.dir``. A local session without one gets a fresh folder of its own, which is
    safe because every executor of a local session runs on this machine. A cluster session must name the folder.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="lotwise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one run of ``job`` under the shared root; a new one per call unless ``fresh`` is false."""
    base = f"{shared_root(spark)}/lotwise/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, written to a new folder of ``job`` and read from there, so that later steps outlive its executors."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the session has cores.

    Iterative learners and per-row Python parsing run one task per input partition, and a small table stored as one
    file would be handled by one core; a large table already has enough partitions and is left as it is, unshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        # A micro-batch of one new file is one partition; its rows are spread the same way.
        return df.repartition(cores)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` with its rows dealt out evenly over at least as many partitions as the session has cores.

    A file is read in pieces of equal size, but all rows of a row group come with one piece. So a table of many partitions can have its rows
    in few of them, and a step that computes much for each row, or reads the rows often, would wait for those.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))


def build_session(app: str = "lotwise", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC clock, Arrow transfer for pandas functions."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
