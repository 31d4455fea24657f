"""Ads extracted continuously from result pages as they are stored.

The stream reads new page files, parses them with the same per-page extraction as the batch job and appends the ads
to a Parquet table through the file sink. The sink's commit log and the query checkpoint make the output exactly-once:
after a stop, a restart with the same checkpoint processes only files it has not committed, and a batch that was
running when the query stopped is rewritten, never duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import pages

PAGE_SCHEMA = "page_id BIGINT, url STRING, body_type STRING, fetched_at TIMESTAMP_NTZ, html STRING"


def run_ad_stream(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None, available_now: bool = True
):
    """Start the stream from ``source`` into ``out_dir/ads``; returns the running query.

    ``available_now`` processes what is there and stops; otherwise the query keeps watching ``source``.
    """
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    ads = pages.listing_ads(reader.parquet(source))
    writer = ads.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(f"{out_dir}/ads")


def stream_ads(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Process every page file not yet committed, then return the whole ads table."""
    run_ad_stream(spark, source, out_dir, max_files).awaitTermination()
    return spark.read.schema(pages.AD_SCHEMA).parquet(f"{out_dir}/ads")
