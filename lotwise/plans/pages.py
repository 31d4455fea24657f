"""Jobs over stored HTML pages: ads of result pages, paging links, category and dataset links, a day's staged crawl.

Each job is a function of ``(spark, data_dir)`` returning a lazy DataFrame, except where a job must refuse its input
or write a file, which needs an action. Page parsing is per page in ``mapInPandas``; everything after it is DataFrame
work, so the jobs scale with the number of pages, not with one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import pages
from lotwise.session import job_dir
from lotwise.sources import sinks
from lotwise.sources.tables import read_table

STAGE_COLUMNS = [c for c in pages.AD_COLUMNS if c not in ("page_id", "pos")]
STAGE_SCHEMA = ", ".join(f"{c} STRING" for c in STAGE_COLUMNS)
# How a staged file writes a null field, so that an empty scraped field ('') stays empty when read back.
NULL_TEXT = "\\N"


class EmptyStage(RuntimeError):
    """A crawl day whose pages hold no ads; staging it would erase a day of listings."""


def result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages")


def listing_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve text fields per ad of every stored result page."""
    return pages.listing_ads(result_pages(spark, data_dir))


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each result page's absolute link to the following page."""
    return pages.next_page_links(result_pages(spark, data_dir))


def category_links(spark: SparkSession, data_dir: str, prefix: str = "sedan") -> DataFrame:
    """Category links of the index pages whose title starts with ``prefix``."""
    return pages.category_links(site_pages(spark, data_dir), prefix)


def csv_resource_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV download link of each dataset page."""
    return pages.csv_resource_links(site_pages(spark, data_dir))


def fuel_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two tracked fuel prices of each fuel-price page."""
    return pages.fuel_prices(pages.price_tables(site_pages(spark, data_dir))).select(
        "page_id", "fetched_at", "fuel", "price_rs_per_ltr"
    )


def stage_pages(spark: SparkSession, day_pages: DataFrame, out_path: str) -> DataFrame:
    """Stage one crawl day: first ad per category and listing, written as CSV and read back from it.

    An empty stage is refused before anything is written: the check stops at the first page with an ad, so it parses
    few pages. Reading the CSV back gives the staged rows exactly as the daily state step will read them, and cuts the
    lineage back to the pages.
    """
    day_pages = day_pages.select("page_id", "body_type", "fetched_at", "html")
    ads = pages.listing_ads(day_pages)
    if ads.isEmpty():
        raise EmptyStage(f"no ads in the pages to stage at {out_path}")
    staged = pages.first_ads_per_listing(ads, day_pages).select(*STAGE_COLUMNS)
    sinks.write_csv(staged, out_path, null_value=NULL_TEXT)
    return sinks.read_csv(spark, out_path, STAGE_SCHEMA, null_value=NULL_TEXT)


def page_snapshot_stage(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 3, 9), out_dir: str | None = None
) -> DataFrame:
    """The staged snapshot of the result pages fetched on ``day``."""
    root = out_dir or job_dir(spark, "page_snapshot_stage")
    start = F.lit(day.isoformat()).cast("timestamp_ntz")
    end = F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    fetched = result_pages(spark, data_dir).where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
    return stage_pages(spark, fetched, f"{root}/stage/day={day.isoformat()}")
