"""Streaming jobs over a data folder: each watches a stored table as a file stream, processes what has landed and
returns the table it maintains. Outputs and checkpoints live in ``out_dir`` (by default a fresh folder under the
session's shared root); running a job again with the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.session import job_dir
from lotwise.sources.tables import read_table, stream_source
from lotwise.streaming import fuel, pages, snapshots


def listing_page_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ads of every stored result page, extracted by a checkpointed stream into an append-only table."""
    root = out_dir or job_dir(spark, "listing_page_stream")
    return pages.stream_ads(spark, stream_source(spark, data_dir, "listing_pages"), root)


def fuel_price_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fuel price table, seeded from the archive and kept current from the stream of fuel pages."""
    root = out_dir or job_dir(spark, "fuel_price_stream")
    archive = read_table(spark, data_dir, "fuel_archive")
    return fuel.stream_fuel_prices(spark, stream_source(spark, data_dir, "site_pages"), archive, root)


def snapshot_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The listing state after the newest complete run, maintained by a checkpointed stream of snapshots."""
    root = out_dir or job_dir(spark, "snapshot_stream_ingest")
    return snapshots.stream_state(
        spark,
        stream_source(spark, data_dir, "listing_snapshots"),
        read_table(spark, data_dir, "crawl_runs"),
        read_table(spark, data_dir, "master_state"),
        root,
    )
