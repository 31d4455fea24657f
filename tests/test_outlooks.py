"""Live prices, selling times, pump prices, tested forecasts and stale stock, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import mean, median

import pytest

from lotwise.operators import forecast, lifecycle, market
from lotwise.plans import forecasts, models
from lotwise.plans import lifecycle as listings
from lotwise.plans.market import weekly_market_series
from lotwise.sources.tables import read_table


def test_price_against_others_leaves_the_own_price_out(spark):
    prices = {"A": [1e6, 2e6, 6e6], "B": [5e5], "C": [3e5, 3e5, 3e5, 9e5, 4e5, 9e5], "": [2e5, 3e5], None: [2e5, 3e5], "D": [2e5, 5.0, None]}
    rows = [(i, t, p) for i, (t, p) in enumerate((t, p) for t, many in prices.items() for p in many)]
    got = market.price_against_others(spark.createDataFrame(rows, "listing_id bigint, title string, price double")).collect()
    kept = [r for r in rows if r[1] and (r[2] or 0) > 100_000]
    assert sorted(r.listing_id for r in got) == [r[0] for r in kept]
    for row in got:
        others = [p for i, t, p in kept if t == row.title and i != row.listing_id]
        assert (row.comparables, row.market_price) == (len(others), median(others) if others else None)


def test_unsold_share_counts_ads_not_yet_sold(spark):
    ads = spark.createDataFrame([("A", 2, True), ("A", 3, False), ("A", 5, True), ("B", 1, False)], "title string, day int, sold boolean")
    got = sorted(map(tuple, lifecycle.unsold_shares(ads).collect()))
    assert got == [("A", 2, 3, 1, pytest.approx(2 / 3)), ("A", 5, 1, 1, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_selling_time_curve_equals_a_walk_through_the_history(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    history = listings.history(spark, data_dir).orderBy("k").collect()
    now, begun, ads = max(r.as_of for r in history), {}, defaultdict(list)
    for row in history:
        if row.status == "new":
            begun[row.listing_id] = row
        elif row.status == "sold" and row.listing_id in begun:
            start = begun.pop(row.listing_id)
            ads[start.title].append(((row.as_of - start.date_posted).days, True))
    for start in begun.values():
        ads[start.title].append(((now - start.date_posted).days, False))
    want = {}
    for title, seen in ads.items():
        left = 1.0
        for day in sorted({d for d, sold in seen if sold}) if title is not None else []:
            at_risk, sold = sum(d >= day for d, _ in seen), seen.count((day, True))
            left *= 1 - sold / at_risk
            want[title, day] = (at_risk, sold, pytest.approx(left))
    got = listings.selling_time_curve(spark, data_dir).collect()
    assert len(got) == len(want) > 0
    assert {(r.title, r.day): (r.at_risk, r.sold, r.unsold_share) for r in got} == want


def test_backtest_sees_nothing_of_the_held_out_weeks(spark):
    start = dt.date(2024, 1, 1)
    series = lambda late: spark.createDataFrame(
        [(start + dt.timedelta(7 * w), c, late if w >= n - 12 else 50.0 + w) for c, n in (("A", 40), ("B", 19)) for w in range(n)],
        "week date, city string, avg_price double",
    )
    first, second = (forecast.backtest(series(late), ["avg_price"]).orderBy("week").collect() for late in (5.0, 900.0))
    assert [r.week for r in first] == [start + dt.timedelta(7 * w) for w in range(28, 40)]
    assert {(r.city, r.actual, r.last_value) for r in first} == {("A", 5.0, 77.0)}
    assert [tuple(r)[5:] for r in first] == [tuple(r)[5:] for r in second]
    assert all(abs(r.yhat - 78 - i) < 1 for i, r in enumerate(first))


def test_forecast_backtest_writes_errors_of_every_city(spark, sf001, scratch):
    got = forecasts.forecast_backtest(spark, sf001, scratch).toPandas()
    weeks = weekly_market_series(spark, sf001).toPandas()
    cities = {c: set(g["week"].sort_values().tail(12)) for c, g in weeks.groupby("city") if len(g) >= 20}
    assert set(zip(got["city"], got["metric"], got["week"])) == {(c, m, w) for c, held in cities.items() for m in ("listings", "avg_price") for w in held}
    assert (got["yhat_lower"] <= got["yhat"]).all() and (got["yhat"] <= got["yhat_upper"]).all()
    errors = spark.read.parquet(f"{scratch}/errors").toPandas().set_index(["city", "metric"])
    for key, g in got.groupby(["city", "metric"]):
        assert errors.loc[key, "forecast_error"] == pytest.approx((g["actual"] - g["yhat"]).abs().mean())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unsold_listings_all_have_a_prediction(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = models.unsold_listing_outlook(spark, data_dir).collect()
    live = {r.listing_id: r for r in listings.live_listings(spark, data_dir).collect()}
    assert sorted(r.listing_id for r in got) == sorted(live)
    low, high = models.model_rows(spark, data_dir).selectExpr("min(label)", "max(label)").first()
    same = defaultdict(set)
    for r in got:
        assert low <= r.predicted_days <= high
        assert r.overdue == (None if r.days_listed is None else r.days_listed > r.predicted_days)
        row = live[r.listing_id]
        same[row.price, row.engine, row.mileage, row.year, row.city, row.transmission].add(r.predicted_days)
    assert all(len(v) == 1 for v in same.values())
