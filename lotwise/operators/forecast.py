"""Weekly forecasts per city: an additive trend-plus-seasonality model fitted to each series with ``applyInPandas``.

The series are weekly aggregates made by Spark, so a group holds one city's weeks (a few hundred rows at most, however
large the listing table grows) and the groups fit in parallel. The model is the familiar decomposable one:

* a piecewise-linear trend with 25 possible changepoints in the first 80% of the history, their rate changes
  drawn to zero by a Laplace prior (scale 0.05), fitted as a maximum a posteriori estimate by reweighted least squares;
* yearly seasonality as a Fourier series of order 10, whose prior keeps it near zero until the history speaks for it;
* an 80% interval from the residual noise plus, for future weeks, the variance of the coefficients and of trend changes of
  the size and number that the history showed.

Values are on the series' own scale; y is divided by its largest magnitude while fitting.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_SCHEMA = "city STRING, metric STRING, ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"
BACKTEST_SCHEMA = (
    "city STRING, metric STRING, week DATE, actual DOUBLE, last_value DOUBLE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"
)
BACKTEST_COLUMNS = [c.split()[0] for c in BACKTEST_SCHEMA.split(", ")]
HORIZON_WEEKS = 12
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 0.03
YEARLY_ORDER = 10
YEAR_DAYS = 365.25


def _fourier(days: np.ndarray, order: int) -> np.ndarray:
    x = 2.0 * np.pi * np.outer(days / YEAR_DAYS, np.arange(1, order + 1))
    return np.hstack([np.sin(x), np.cos(x)])


def fit_and_forecast(days: np.ndarray, y: np.ndarray, future_days: np.ndarray):
    """Fit the model to ``y`` observed at ``days`` and return (yhat, lower, upper) for history then future days."""
    n = len(y)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    t0, span = days[0], float(days[-1] - days[0]) or 1.0
    t = (days - t0) / span
    tf = (future_days - t0) / span
    cps = np.linspace(0, CHANGEPOINT_RANGE, CHANGEPOINTS + 1)[1:]

    def design(tt, dd):
        cols = [np.ones_like(tt), tt] + [np.maximum(tt - c, 0.0) for c in cps]
        return np.hstack([np.column_stack(cols), _fourier(dd, YEARLY_ORDER)])

    X = design(t, days)
    p = X.shape[1]
    cp_idx = np.arange(2, 2 + len(cps))
    season_idx = np.arange(2 + len(cps), p)
    # The straight line through the series is where the fit begins.
    beta = np.zeros(p)
    beta[:2] = np.linalg.lstsq(X[:, :2], ys, rcond=None)[0]
    beta[cp_idx] = CHANGEPOINT_SCALE
    sigma = max(float(np.std(ys - X[:, :2] @ beta[:2])), 1e-3)
    for _ in range(20):
        prior = np.zeros(p)
        prior[:2] = 1.0 / 25.0
        # A Laplace prior |delta| / b, as a quadratic bound around the current estimate.
        prior[cp_idx] = 1.0 / (CHANGEPOINT_SCALE * np.maximum(np.abs(beta[cp_idx]), 1e-6))
        # The k-th harmonic is expected to be a k-th as large, so a short history is not bent by fast ones.
        prior[season_idx] = (np.tile(np.arange(1, YEARLY_ORDER + 1), 2) / SEASONALITY_SCALE) ** 2
        A = X.T @ X / sigma**2 + np.diag(prior)
        new = np.linalg.solve(A, X.T @ ys / sigma**2)
        # Noise from the residuals, less the degrees of freedom the penalised fit used.
        used = float(np.trace(np.linalg.solve(A, X.T @ X / sigma**2)))
        rss = float(np.sum((ys - X @ new) ** 2))
        sigma = max(float(np.sqrt(rss / max(n - used, 1.0))), 1e-3)
        if np.allclose(new, beta, rtol=1e-6, atol=1e-9):
            beta = new
            break
        beta = new
    fitted = X @ beta
    ahead = design(tf, future_days)
    future = ahead @ beta
    # What the fit leaves open about its own coefficients; much for a short history, little for a long one.
    unsure = np.einsum("ij,ij->i", ahead, np.linalg.solve(A, ahead.T).T)
    z = 1.2815515655446004  # the 90th percentile of the standard normal, for an 80% band
    # Changes of mean size b come at the history's rate and bend the trend from then on. One at time u moves the value at
    # time h by its size times h - u, so together they add rate * 2 b^2 * h^3 / 3 to the variance.
    size = float(np.mean(np.abs(beta[cp_idx])))
    spread = np.sqrt(sigma**2 + unsure + len(cps) * 2 * size**2 * (tf - 1.0) ** 3 / 3)
    yhat = np.concatenate([fitted, future]) * scale
    lower = np.concatenate([fitted - z * sigma, future - z * spread]) * scale
    upper = np.concatenate([fitted + z * sigma, future + z * spread]) * scale
    return yhat, np.minimum(lower, yhat), np.maximum(upper, yhat)


def _forecast_groups(min_weeks: int, horizon: int, shift_days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        if len(pdf) < min_weeks:
            return pd.DataFrame(columns=["city", "metric", "ds", "yhat", "yhat_lower", "yhat_upper"])
        ds = pd.to_datetime(pdf["ds"]).to_numpy()
        days = (ds - ds[0]) / np.timedelta64(1, "D")
        future_ds = ds[-1] + (np.arange(1, horizon + 1) * 7 + shift_days) * np.timedelta64(1, "D")
        future_days = (future_ds - ds[0]) / np.timedelta64(1, "D")
        yhat, lo, hi = fit_and_forecast(days.astype(float), pdf["y"].to_numpy(dtype=float), future_days.astype(float))
        all_ds = np.concatenate([ds, future_ds])
        return pd.DataFrame({
            "city": pdf["city"].iloc[0], "metric": pdf["metric"].iloc[0],
            "ds": pd.to_datetime(all_ds).date, "yhat": yhat, "yhat_lower": lo, "yhat_upper": hi,
        })

    return run


def long_series(series: DataFrame, metrics: list[str]) -> DataFrame:
    """``(city, metric, ds, y)``: one row per week, city and metric of a weekly series."""
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("y")) for m in metrics]))
    return series.select("city", F.col("week").alias("ds"), pairs.alias("p")).select(
        "city", "p.metric", "ds", "p.y"
    )


def weekly_forecast(series: DataFrame, metrics: list[str], min_weeks: int, horizon: int = HORIZON_WEEKS, shift_days: int = 0) -> DataFrame:
    """History fit and ``horizon`` future weeks per city and metric, for cities with at least ``min_weeks`` weeks.

    Future weeks are dated by their Mondays, or ``shift_days`` off them.
    """
    long = long_series(series, metrics).where(F.col("y").isNotNull())
    return long.groupBy("city", "metric").applyInPandas(_forecast_groups(min_weeks, horizon, shift_days), FORECAST_SCHEMA)


def backtest(series: DataFrame, metrics: list[str], min_weeks: int = 20, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Each city's last ``horizon`` weekly values beside their forecasts from the weeks before.

    ``last_value``, the value of the last week before them, is the forecast to beat. Cities with fewer than ``min_weeks``
    weeks are left out.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        if len(pdf) < max(min_weeks, horizon + 2):
            return pd.DataFrame(columns=BACKTEST_COLUMNS)
        ds, y = pd.to_datetime(pdf["ds"]).to_numpy(), pdf["y"].to_numpy(dtype=float)
        days = ((ds - ds[0]) / np.timedelta64(1, "D")).astype(float)
        bands = fit_and_forecast(days[:-horizon], y[:-horizon], days[-horizon:])
        held = pdf.tail(horizon)
        values = [held["city"], held["metric"], held["ds"], held["y"], y[-horizon - 1], *[b[-horizon:] for b in bands]]
        return pd.DataFrame(dict(zip(BACKTEST_COLUMNS, values)))

    long = long_series(series, metrics).where(F.col("y").isNotNull())
    return long.groupBy("city", "metric").applyInPandas(run, BACKTEST_SCHEMA)


def forecast_errors(tested: DataFrame) -> DataFrame:
    """Per city and metric: mean absolute error of the forecast and of the last value, and the share of weeks in the band."""
    inside = F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return tested.groupBy("city", "metric").agg(
        F.avg(F.abs(F.col("actual") - F.col("yhat"))).alias("forecast_error"),
        F.avg(F.abs(F.col("actual") - F.col("last_value"))).alias("last_value_error"),
        F.avg(inside.cast("double")).alias("share_in_band"),
    )


def outlook(series: DataFrame, metrics: list[str], min_weeks: int, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """The ``horizon`` weekly forecasts after the history, each dated by its week's Sunday and numbered from 1."""
    last = series.groupBy("city").agg(F.max("week").alias("last"))
    fitted = weekly_forecast(series, metrics, min_weeks, horizon, shift_days=-1)
    ahead = fitted.join(last, "city").where(F.col("ds") > F.col("last"))
    step = ((F.datediff("ds", "last") - 6) / 7 + 1).cast("int").alias("step")
    return ahead.select("city", "metric", step, "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_dates(series: DataFrame, min_weeks: int, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """``(city, step, ds)``: the ``horizon`` Mondays after each eligible city's last observed week."""
    last = series.groupBy("city").agg(F.count(F.lit(1)).alias("n"), F.max("week").alias("last"))
    steps = last.where(F.col("n") >= min_weeks).select("city", "last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select("city", F.col("step").cast("int"), F.date_add("last", F.col("step") * 7).alias("ds"))
