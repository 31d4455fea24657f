"""Listing states kept from result pages, crawls handed over as CSV files, and markdowns by past sales."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.operators import lifecycle as lc
from lotwise.operators import pages
from lotwise.plans import lifecycle as jobs
from lotwise.schemas import LISTING_COLUMNS, LISTING_NAMES, ddl
from lotwise.sources import sinks


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_category_states_equal_one_diff_after_another(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    runs = spark.read.parquet(f"{data}/category_runs.parquet")
    stored = spark.read.parquet(f"{data}/category_pages.parquet")
    half = f"{scratch}/data"
    stored.write.parquet(f"{half}/category_pages.parquet")
    runs.where("as_of < timestamp_ntz'2025-03-31'").write.parquet(f"{half}/category_runs.parquet")
    jobs.listing_page_ingest(spark, half, f"{scratch}/out").count()
    got = jobs.listing_page_ingest(spark, data, f"{scratch}/out").cache()
    again = jobs.listing_page_ingest(spark, data, f"{scratch}/out")
    assert _same(got, again) and _same(got, jobs.listing_page_ingest(spark, data))

    kind = runs.groupBy("body_type").count().orderBy("count", "body_type").first()["body_type"]
    of_kind = stored.where(F.col("body_type") == kind)
    ads = pages.listing_ads(of_kind).join(of_kind.select("page_id", "run_id", "fetched_at"), "page_id")
    ads = ads.withColumn("pos", F.struct("fetched_at", "page_id", "pos")).cache()
    state = spark.createDataFrame([], ddl(LISTING_COLUMNS))
    for run in runs.where((F.col("body_type") == kind) & (F.col("outcome") == "complete")).orderBy("as_of").collect():
        at, raw = jobs.ntz_literal(run["as_of"]), ads.where(F.col("run_id") == run["run_id"])
        if not raw.isEmpty():
            seen = lc.clean_snapshot(lc.first_per_listing(raw.withColumn("as_of", at), keys=("as_of",)))
            rows = lc.next_state(lc.snapshot_diff(state, seen, at)).collect()
            state = spark.createDataFrame(rows, ddl(LISTING_COLUMNS))
    assert state.count() > 0 and _same(got.where(F.col("body_type") == kind).select(*LISTING_NAMES), state)


def test_csv_files_without_a_state_or_without_ids(spark, scratch):
    # Made-up crawl with odd texts and a repeated listing.
    names = "listing_id, title, price, color, year, mileage, fuel, engine, transmission, city, last_updated, body_type"
    texts = [("1", ' a, "b"\nc ', "PKR 5"), ("1", "again", "PKR 6"), ("2", "", None)]
    rows = [(*t, "", "2019", "", "", "", "", "", "Updated 2 hours ago", "Sedan") for t in texts]
    crawl = spark.createDataFrame(rows, ", ".join(f"{n} STRING" for n in names.split(", "))).coalesce(1)
    sinks.write_csv(crawl.withColumnRenamed("title", " title "), f"{scratch}/crawl")
    at = dt.datetime(2025, 3, 3, 6)
    got = {r["listing_id"]: r for r in jobs.diff_csv_files(spark, f"{scratch}/crawl", f"{scratch}/none", at).collect()}
    assert {k: (r["status"], r["title"], r["price"]) for k, r in got.items()} == {
        1: ("new", ' a, "b"\nc ', 5.0), 2: ("new", None, None)}
    sinks.write_csv(crawl.drop("listing_id"), f"{scratch}/keyless")
    for path in ("keyless", "missing"):
        with pytest.raises(lc.SnapshotRefused):
            jobs.diff_csv_files(spark, f"{scratch}/{path}", f"{scratch}/none", at)


def test_markdowns_by_past_sales(spark, data_root):
    data = f"{data_root}/sf0.001"
    got = jobs.sold_markdown_plan(spark, data).toPandas()
    sold = jobs.history(spark, data).where("status = 'sold'").select(*LISTING_NAMES).toPandas().dropna()
    sold = sold[sold.price > 100_000]
    share = ((sold.listing_id + 42) % 2**31 * 2654435761 % 2**32) / 2**32
    cost, want = sold.price * (0.85 + 0.10 * share), {}
    for title, rows in sold.groupby("title"):
        steps = []
        for m in (0, 3, 6, 9, 12, 15):
            price = rows.price * (1 - m / 100)
            days = (rows.time_to_sell * (1 - m / 100) ** 2).mean()
            if days <= 30:
                steps.append((((price - cost[rows.index]) / price * 100).mean(), -m, days))
        if steps:
            want[title] = (len(rows), -max(steps)[1], max(steps)[2], max(steps)[0])
    assert want and set(got.title) == set(want)
    for r in got.itertuples(index=False):
        assert tuple(r)[1:] == pytest.approx(want[r.title])
