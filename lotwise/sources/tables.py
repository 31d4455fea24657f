"""Readers for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``name`` in ``data_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path a file stream can watch for table ``name``: its folder, or a glob naming its one file.

    File streams list a folder for new files; a table stored as a single file is watched through a glob that matches
    only that file, so the same job runs on a landing folder and on a stored table.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    head, tail = path.rsplit("/", 1)
    return f"{head}/{tail[:-1]}[{tail[-1]}]"
