"""The fuel price table kept current as fuel pages arrive.

The archive is cleaned and stored first. Each micro-batch of pages then adds one archive row
per page carrying the price table and inserts the effective dates the table lacks, the earliest page of a date winning.
Existing dates are kept, so a batch replayed after a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import feeds, pages
from lotwise.sources import sinks

FUEL_SCHEMA = "effective_date TIMESTAMP_NTZ, premier_euro_5 DOUBLE, hi_cetane_diesel_euro_5 DOUBLE"
SITE_PAGE_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING"


def price_table(spark: SparkSession, out_dir: str) -> sinks.VersionedTable:
    return sinks.VersionedTable(spark, f"{out_dir}/fuel_prices", schema=FUEL_SCHEMA)


def _first_per_date(rows: DataFrame, order: list[str]) -> DataFrame:
    accepted, _ = sinks.reject_missing(rows, ["effective_date"])
    return sinks.first_per_key(accepted, ["effective_date"], order).select(
        *[c.split()[0] for c in FUEL_SCHEMA.split(", ")]
    )


def seed_from_archive(spark: SparkSession, archive: DataFrame, out_dir: str) -> None:
    """Store the archive's first row of each effective date, once."""
    ordered = archive.withColumn("_seq", F.monotonically_increasing_id())
    cleaned = ordered.select("_seq", feeds.effective_date("effective_date").alias("effective_date"),
                             "premier_euro_5", "hi_cetane_diesel_euro_5")
    sinks.insert_if_absent(price_table(spark, out_dir), _first_per_date(cleaned, ["_seq"]), "effective_date",
                           not_null=["effective_date"])


def _apply_batch(out_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = pages.price_tables(batch)
        rows = feeds.archive_rows_from_prices(tables, pages.fuel_prices(tables))
        sinks.write_csv(rows.orderBy("fetched_at", "page_id").drop("page_id", "fetched_at"),
                        f"{out_dir}/fuel_archive/batch={batch_id}")
        cleaned = rows.select("fetched_at", "page_id", feeds.effective_date("effective_date").alias("effective_date"),
                              "premier_euro_5", "hi_cetane_diesel_euro_5")
        sinks.insert_if_absent(price_table(spark, out_dir), _first_per_date(cleaned, ["fetched_at", "page_id"]),
                               "effective_date", not_null=["effective_date"])

    return apply


def stream_fuel_prices(
    spark: SparkSession, source: str, archive: DataFrame, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Seed from the archive, take every page file not yet processed, and return the price table."""
    seed_from_archive(spark, archive, out_dir)
    reader = spark.readStream.schema(SITE_PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(source).writeStream.foreachBatch(_apply_batch(out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return price_table(spark, out_dir).read()
