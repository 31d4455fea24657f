"""Weekly forecasts: exact keys, ordered bands, the straight-line law and the forecast dates."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from lotwise.operators import forecast
from lotwise.plans import forecasts as jobs
from lotwise.plans import market
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_dates_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(jobs.forecast_dates(spark, data_dir), duck(jobs.FORECAST_DATES_SQL, data_dir), ["city", "step"])


@pytest.mark.parametrize("job,series,metrics,min_weeks", [
    (jobs.weekly_forecast, market.weekly_market_series, ["listings", "avg_price"], 8),
    (jobs.weekly_price_forecast, market.weekly_price_series, ["avg_price"], 10),
])
def test_forecast_keys_and_bands(spark, data_root, job, series, metrics, min_weeks):
    data_dir = f"{data_root}/sf0.01"
    got = job(spark, data_dir).toPandas()
    weeks = series(spark, data_dir).toPandas()
    expected = set()
    for city, g in weeks.groupby("city"):
        if len(g) < min_weeks:
            continue
        last = max(g["week"])
        days = list(g["week"]) + [last + dt.timedelta(days=7 * k) for k in range(1, 13)]
        expected |= {(city, m, d) for m in metrics for d in days}
    keys = set(zip(got["city"], got["metric"], got["ds"]))
    assert len(keys) == len(got) and keys == expected
    assert (got["yhat_lower"] <= got["yhat"]).all() and (got["yhat"] <= got["yhat_upper"]).all()
    assert all(d.weekday() == 0 for d in got["ds"])


def test_straight_line_plus_noise_is_followed(spark):
    rng = np.random.default_rng(3)
    start = dt.date(2023, 1, 2)
    rows = []
    for city, slope in [("Line", 2.0), ("Flat", 0.0)]:
        for w in range(130):
            rows.append((start + dt.timedelta(days=7 * w), city, 100.0 + slope * w + rng.normal(0, 3.0)))
    series = spark.createDataFrame(rows, "week date, city string, avg_price double")
    got = forecast.weekly_forecast(series, ["avg_price"], min_weeks=8).toPandas()
    for city, slope in [("Line", 2.0), ("Flat", 0.0)]:
        g = got[got["city"] == city].sort_values("ds").tail(12)
        weeks = np.array([(d - start).days / 7 for d in g["ds"]])
        line = 100.0 + slope * weeks
        assert (g["yhat_lower"].to_numpy() <= line).all() and (line <= g["yhat_upper"].to_numpy()).all()
        assert np.abs(g["yhat"].to_numpy() - line).max() < 10
