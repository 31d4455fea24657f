"""Stored pages to rows: listing ads, links and fuel-price tables.

Only the per-page parsing runs in Python, on Arrow batches; it is embarrassingly parallel over
pages. Selection, de-duplication and ordering are DataFrame operations on the extracted rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import remove_literals, strip_ws
from lotwise.session import spread
from lotwise.sources import html

AD_SCHEMA = (
    "page_id BIGINT, pos INT, body_type STRING, listing_id STRING, title STRING, price STRING, color STRING, "
    "year STRING, mileage STRING, fuel STRING, engine STRING, transmission STRING, city STRING, last_updated STRING"
)
AD_COLUMNS = [c.split()[0] for c in AD_SCHEMA.split(", ")]
AD_ARROW = pa.schema([(c, {"page_id": pa.int64(), "pos": pa.int32()}.get(c, pa.string())) for c in AD_COLUMNS])
ROWS_AT_ONCE = 500
LINK_SCHEMA = (
    "page_id BIGINT, pos INT, href STRING, url STRING, title STRING, rel STRING, in_browse BOOLEAN, in_resource BOOLEAN"
)
TABLE_SCHEMA = "page_id BIGINT, fetched_at TIMESTAMP_NTZ, has_table BOOLEAN, rows ARRAY<ARRAY<STRING>>"

# The two fuel products the price feed tracks, as the page writes them.
TRACKED_FUELS = ["PREMIER EURO 5", "HI-CETANE DIESEL EURO 5"]


def _ads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ads of each page, put out every few hundred, so that memory does not follow the number of pages in a batch."""
    for batch in batches:
        rows = []
        for page_id, body_type, doc in zip(*(batch.column(c) for c in ("page_id", "body_type", "html"))):
            of_page = {"page_id": page_id.as_py(), "body_type": body_type.as_py()}
            rows += [of_page | ad for ad in html.listing_ads(doc.as_py())]
            if len(rows) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows, AD_ARROW)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, AD_ARROW)


def listing_ads(pages: DataFrame) -> DataFrame:
    """One row of twelve text fields per ad of each stored result page, keyed by ``(page_id, pos)``."""
    return spread(pages.select("page_id", "body_type", "html")).mapInArrow(_ads, AD_SCHEMA)


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split()[0] for c in LINK_SCHEMA.split(", ")]
    for pdf in batches:
        rows = []
        for page_id, url, doc in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            for a in html.anchors(doc, url):
                rows.append({"page_id": page_id, **a})
        yield pd.DataFrame(rows, columns=cols)


def page_links(pages: DataFrame) -> DataFrame:
    """Every link of every page with its absolute url and context flags."""
    return spread(pages.select("page_id", "url", "html")).mapInPandas(_links, LINK_SCHEMA)


def next_page_links(pages: DataFrame) -> DataFrame:
    """Each page's first ``a[rel=next]`` link, made absolute; pages without one are absent."""
    links = page_links(pages).where(F.array_contains(F.split(F.lower(F.col("rel")), r"\s+"), "next") & F.col("url").isNotNull())
    return links.groupBy("page_id").agg(F.min_by("url", "pos").alias("next_url"))


def category_links(pages: DataFrame, prefix: str = "sedan") -> DataFrame:
    """Body-type category links of index pages whose title, lower-cased, starts with ``prefix``."""
    links = page_links(pages)
    return links.where(
        F.col("in_browse") & F.col("title").isNotNull() & F.lower(F.col("title")).startswith(prefix.lower()) & F.col("url").isNotNull()
    ).select("page_id", F.col("title").alias("body_type"), "url").distinct()


def csv_resource_links(pages: DataFrame) -> DataFrame:
    """Each dataset page's first download link whose path ends in '.csv', made absolute."""
    links = page_links(pages).where(F.col("in_resource") & F.col("href").endswith(".csv"))
    return links.groupBy("page_id").agg(F.min_by("url", "pos").alias("csv_url"))


def _tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, fetched_at, doc in zip(pdf["page_id"], pdf["fetched_at"], pdf["html"]):
            rows = html.price_table(doc)
            out.append({"page_id": page_id, "fetched_at": fetched_at, "has_table": rows is not None, "rows": rows or []})
        yield pd.DataFrame(out, columns=["page_id", "fetched_at", "has_table", "rows"])


def price_tables(pages: DataFrame) -> DataFrame:
    """Per page: whether it carries the fuel-price table, and the table's rows of cell texts."""
    return spread(pages.select("page_id", "fetched_at", "html")).mapInPandas(_tables, TABLE_SCHEMA)


def fuel_prices(tables: DataFrame, fuels: list[str] = TRACKED_FUELS) -> DataFrame:
    """Long fuel prices: per page and tracked product, the price of the last row naming it.

    The product is the first cell, stripped, compared exactly; the price is the second cell without 'Rs.' and
    '/Ltr', read as a number (unreadable is null). Rows with fewer than two cells are skipped.
    """
    rows = tables.select("page_id", "fetched_at", F.posexplode("rows").alias("row_idx", "cells")).where(F.size("cells") >= 2)
    rows = rows.select(
        "page_id", "fetched_at", "row_idx",
        strip_ws(F.col("cells")[0]).alias("fuel"),
        remove_literals(F.col("cells")[1], "Rs.", "/Ltr").alias("price_text"),
    ).where(F.col("fuel").isin(*fuels))
    price = F.when(F.col("price_text").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), F.col("price_text").try_cast("double"))
    return rows.groupBy("page_id", "fetched_at", "fuel").agg(
        F.max_by(price, F.col("row_idx")).alias("price_rs_per_ltr")
    )


def first_ads_per_listing(ads: DataFrame, pages: DataFrame) -> DataFrame:
    """One ad per (body_type, listing_id): the first by the page's ``fetched_at``, then ``page_id``, then ``pos``."""
    timed = ads.join(pages.select("page_id", "fetched_at"), "page_id")
    key = F.struct("fetched_at", "page_id", "pos")
    fields = [c for c in AD_COLUMNS if c not in ("page_id", "pos", "body_type", "listing_id")]
    first = timed.groupBy("body_type", "listing_id").agg(F.min_by(F.struct(*fields), key).alias("a"))
    return first.select("body_type", "listing_id", *[F.col(f"a.{c}").alias(c) for c in fields])
