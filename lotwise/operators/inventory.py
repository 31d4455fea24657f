"""Inventory planning: a straight-line monthly demand forecast per city and model, stock scores and picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import month_start, nan_to_null, round_half_even


def demand_forecast(listings: DataFrame, min_months: int = 2, horizon: int = 1) -> DataFrame:
    """Next month's listing count per (city, model) from a least-squares line over its observed months.

    Months without listings are skipped, so x is the 0-based position of each observed month. The fit needs only
    exact integer sums per pair: with n months, ``Sy = sum(y)`` and ``Sxy = sum(x*y)``, the prediction at
    ``x = n + horizon - 1`` is ``Sy/n + b*(x - (n-1)/2)`` with ``b = 12*(Sxy - (n-1)*Sy/2) / (n*(n^2-1))``; it is floored
    at 0. The mean days to sell is carried through the monthly aggregate as an exact sum and count.
    """
    monthly = (
        listings.where(F.col("date_posted").isNotNull() & F.col("title").isNotNull() & F.col("city").isNotNull())
        .groupBy("city", "title", month_start("date_posted").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("y"),
            F.sum(nan_to_null("time_to_sell").cast("decimal(27,9)")).alias("days_sum"),
            F.count(nan_to_null("time_to_sell")).alias("days_n"),
        )
    )
    x = F.row_number().over(Window.partitionBy("city", "title").orderBy("month")) - 1
    pairs = (
        monthly.withColumn("x", x)
        .groupBy("city", "title")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("y").alias("sy"),
            F.sum(F.col("x") * F.col("y")).alias("sxy"),
            F.sum("days_sum").alias("days_sum"),
            F.sum("days_n").alias("days_n"),
        )
        .where(F.col("n") >= min_months)
    )
    n, sy, sxy = F.col("n").cast("double"), F.col("sy").cast("double"), F.col("sxy").cast("double")
    slope = F.lit(12.0) * (sxy - (n - 1) * sy / 2) / (n * (n * n - 1))
    at = n + F.lit(float(horizon - 1))
    predicted = sy / n + slope * (at - (n - 1) / 2)
    if horizon == 1:
        # The same value from integers only, so equal inputs give bit-equal forecasts.
        predicted = (F.lit(6) * F.col("sxy") - F.lit(2) * (F.col("n") - 1) * F.col("sy")).cast("double") / (
            F.col("n") * (F.col("n") - 1)
        ).cast("double")
    mean_days = (F.col("days_sum") / F.col("days_n")).cast("double")
    return pairs.select(
        "city",
        F.col("title").alias("model"),
        F.greatest(predicted, F.lit(0.0)).alias("forecasted_demand"),
        round_half_even(F.when(F.col("days_n") > 0, mean_days), 1).alias("avg_time_to_sell"),
    )


def stock_scores(forecast: DataFrame, demand_weight: float = 0.6, turnover_weight: float = 0.4) -> DataFrame:
    """Demand, turnover and stock scores per (city, model), against maxima over all cities.

    The maxima are scalar subqueries, computed once. A zero maximum or a missing input gives a null score.
    """
    max_demand = forecast.agg(F.max("forecasted_demand")).scalar()
    max_days = forecast.agg(F.max("avg_time_to_sell")).scalar()
    demand = F.try_divide(F.col("forecasted_demand"), max_demand)
    turnover = F.lit(1.0) - F.try_divide(F.col("avg_time_to_sell"), max_days)
    return forecast.select(
        "city",
        "model",
        "forecasted_demand",
        "avg_time_to_sell",
        demand.alias("demand_score"),
        turnover.alias("turnover_score"),
        round_half_even(F.lit(demand_weight) * demand + F.lit(turnover_weight) * turnover, 3).alias("stock_score"),
    )


def inventory_picks(scores: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-scoring models per city; null scores last, ties to the model that sorts first."""
    order = Window.partitionBy("city").orderBy(F.col("stock_score").desc_nulls_last(), F.col("model").asc())
    return (
        scores.withColumn("pick", F.row_number().over(order))
        .where(F.col("pick") <= k)
        .select("city", "pick", "model", "forecasted_demand", "avg_time_to_sell", "stock_score")
    )
