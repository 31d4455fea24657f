"""What happens on later runs and on odd input: sinks, replays, cells, pages, clusters and models."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.operators import forecast, segments
from lotwise.operators import lifecycle as lc
from lotwise.plans import models
from lotwise.sources import html, sinks


def test_a_second_batch_adds_exactly_its_unseen_keys(spark, scratch):
    table = sinks.VersionedTable(spark, f"{scratch}/t", schema="id INT, v STRING")
    rows = lambda *ids: spark.createDataFrame([(i, f"v{i}") for i in ids], "id INT, v STRING")
    for batch, total in (((1, 2), 2), ((2, 3), 3), ((2, 3), 3), ((4, None), 4)):
        sinks.insert_if_absent(table, rows(*batch), "id", not_null=["id"])
        assert table.read().count() == total


def test_csv_keeps_spaces_line_breaks_and_quotes(spark, scratch):
    texts = [" outer ", "a\nb", 'say "hi", then', "\ttab"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    back = sinks.read_csv(spark, sinks.write_csv(df, f"{scratch}/c"), "i INT, t STRING").orderBy("i")
    assert [r["t"] for r in back.collect()] == texts


def test_a_complete_run_without_rows_sells_nothing(spark, data_root):
    data = f"{data_root}/sf0.001"
    runs, snapshots, master = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("crawl_runs", "listing_snapshots", "master_state"))
    runs = runs.where("outcome = 'complete'").orderBy("as_of").limit(3)
    middle = runs.orderBy("as_of").collect()[1]["run_id"]
    with_rows = snapshots.where(F.col("run_id") != middle)
    got = lc.replay_history(master, runs, with_rows)
    want = lc.replay_history(master, runs.where(F.col("run_id") != middle), with_rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_deep_pages_and_malformed_links_are_read():
    deep = "<div>" * 5000 + '<a href="http://[bad">x</a><a href="/ok">y</a>' + "</div>" * 5000
    assert [a["url"] for a in html.anchors(deep, "http://site.example/p")] == [None, "http://site.example/ok"]
    assert html.parse(deep).text() == "xy"


def test_prices_count_in_full_on_request(spark):
    texts = ["PKR 28.5 lacs", "PKR 0.95 crore", "PKR 1.2 Lakh", "PKR 2,850,000", "Call", None]
    at = dt.datetime(2025, 3, 1)
    rows = [(i, i, at, str(i), t) for i, t in enumerate(texts)]
    snapshots = spark.createDataFrame(rows, "run_id INT, pos INT, as_of TIMESTAMP_NTZ, listing_id STRING, price STRING")
    got = {r["listing_id"]: r["price"] for r in lc.full_prices(snapshots).collect()}
    assert got == {0: 2_850_000, 1: 9_500_000, 2: 120_000, 3: 2_850_000}


def test_price_changes_and_repair(spark):
    prices = [(1, "28 lacs"), (1, "PKR 2,800,000"), (1, "Call"), (1, "27 lacs"), (2, "0.5 lacs"), (2, "3 lacs")]
    rows = [(i, i, dt.datetime(2025, 3, 1 + i), str(k), t) for i, (k, t) in enumerate(prices)]
    found = lc.full_prices(spark.createDataFrame(rows, "run_id INT, pos INT, as_of TIMESTAMP_NTZ, listing_id STRING, price STRING"))
    changes = [(r["listing_id"], r["run_id"], r["old_price"], r["new_price"]) for r in lc.price_changes(found).orderBy("run_id").collect()]
    assert changes == [(1, 3, 2_800_000, 2_700_000), (2, 5, 50_000, 300_000)]
    stored = spark.createDataFrame([(1, 28.0), (2, float("nan")), (3, 5.0), (4, 2e6)], "listing_id BIGINT, price DOUBLE")
    repaired = {r["listing_id"]: r["price"] for r in lc.repair_prices(stored, found).collect()}
    assert repaired == {1: 2_800_000, 2: 300_000, 3: 5.0, 4: 2e6}


def test_clusters_of_chosen_features_are_whole_and_few_features_refused(spark):
    rows = [(i, 1e6 + 1000 * i, "abc"[i % 3]) for i in range(90)]
    frame = spark.createDataFrame(rows, "listing_id BIGINT, price DOUBLE, city STRING")
    points, names = segments.chosen_features(frame, ["price", "city"])
    assert names == ["price_z", "city_0", "city_1"]
    got = segments.assign_clusters(points, names, k=5).toPandas()
    x = got[names].to_numpy()
    centres = np.array([x[got.cluster == c].mean(0) for c in range(5)])
    nearest = ((x[:, None] - centres) ** 2).sum(-1)
    assert (nearest[np.arange(90), got.cluster] <= nearest.min(1) + 1e-9).all()
    with pytest.raises(ValueError, match="two features"):
        segments.chosen_features(frame, ["price"])


def test_changed_listings_lead_to_another_model(spark, data_root, scratch):
    listings = spark.read.parquet(f"{data_root}/sf0.001/car_listings.parquet")
    listings.write.parquet(f"{scratch}/car_listings.parquet")
    before = models._model_home(spark, scratch)
    assert models._model_home(spark, f"{data_root}/sf0.001") == before
    listings.withColumn("price", F.col("price") + 1).write.mode("overwrite").parquet(f"{scratch}/car_listings.parquet")
    assert models._model_home(spark, scratch) != before


@pytest.mark.parametrize("weeks", [8, 30, 120])
def test_forecasts_follow_a_line_within_the_band(weeks):
    rng, inside = np.random.default_rng(weeks), []
    for _ in range(20):
        y = 100 + 2 * np.arange(weeks) + rng.normal(0, 3, weeks)
        ahead = np.arange(weeks, weeks + 12)
        _, low, high = forecast.fit_and_forecast(np.arange(weeks) * 7.0, y, ahead * 7.0)
        inside.append(((low[-12:] <= 100 + 2 * ahead) & (100 + 2 * ahead <= high[-12:])).mean())
    assert np.mean(inside) > 0.8
