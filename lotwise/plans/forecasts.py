"""Forecast jobs: twelve weeks ahead per city from the weekly market series, with 80% bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import forecast
from lotwise.plans.market import weekly_market_series, weekly_price_series
from lotwise.session import job_dir


def weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing counts and mean prices per city, fitted over the history and forecast twelve weeks ahead."""
    return forecast.weekly_forecast(weekly_market_series(spark, data_dir), ["listings", "avg_price"], min_weeks=8)


def weekly_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per city without the junk-price floor, for cities with at least ten weeks."""
    return forecast.weekly_forecast(weekly_price_series(spark, data_dir), ["avg_price"], min_weeks=10)


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next twelve weekly listing counts and mean prices per city, dated by Sundays."""
    return forecast.outlook(weekly_market_series(spark, data_dir), ["listings", "avg_price"], min_weeks=8)


def forecast_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of each city's last twelve weeks from the weeks before, beside what was observed.

    The weeks are written to ``weeks`` under ``out_dir`` and their errors per city and metric to ``errors``.
    """
    root = out_dir or job_dir(spark, "forecast_backtest")
    tested = forecast.backtest(weekly_market_series(spark, data_dir), ["listings", "avg_price"])
    tested.write.mode("overwrite").parquet(f"{root}/weeks")
    written = spark.read.parquet(f"{root}/weeks")
    forecast.forecast_errors(written).write.mode("overwrite").parquet(f"{root}/errors")
    return written


def forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve forecast Mondays after each city's last observed week."""
    return forecast.forecast_dates(weekly_market_series(spark, data_dir), min_weeks=8)


FORECAST_DATES_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week, city FROM car_listings
  WHERE price > 100000 AND NOT isnan(price) AND date_posted IS NOT NULL AND city IS NOT NULL),
s AS (SELECT city, count(DISTINCT week) AS n, max(week) AS last FROM r GROUP BY city)
SELECT city, CAST(k AS INTEGER) AS step, CAST(last + INTERVAL (7 * k) DAY AS DATE) AS ds
FROM s, range(1, 13) t(k) WHERE n >= 8
"""
