"""Markdown what-ifs: per-listing scenarios, the best scenario per model, and per-model markdown curves.

Scenarios are a literal array exploded per row, so the scenario grid never shuffles. Best rows per group are
``max_by`` aggregates, which combine partially before the exchange, so a very popular model does not land whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import key_hash, nan_to_null
from lotwise.operators.market import PRICE_FLOOR, above_floor

MARKDOWNS = (0.0, 0.05, 0.10, 0.15, 0.20)
TARGET_DAYS = 30.0


def with_cost_basis(listings: DataFrame, low: float = 0.85, high: float = 0.95, salt: int = 7) -> DataFrame:
    """Add a default dealer cost of ``price * U[low, high)`` per listing when the table has no cost column."""
    if "cost_basis" in listings.columns:
        return listings
    u = key_hash("listing_id", salt).cast("double") / F.lit(float(1 << 32))
    return listings.withColumn("cost_basis", F.col("price") * (F.lit(low) + F.lit(high - low) * u))


def _steps(markdowns: tuple[float, ...], scale: float = 1.0):
    # The squared decay factor is computed here in double precision, once per step.
    return F.array(
        *[
            F.struct(F.lit(float(m)).alias("m"), F.lit(1 - m / scale).alias("keep"), F.lit((1 - m / scale) ** 2).alias("decay"))
            for m in markdowns
        ]
    )


def markdown_scenarios(listings: DataFrame, markdowns: tuple[float, ...] = MARKDOWNS, floor: float = PRICE_FLOOR) -> DataFrame:
    """Per listing and markdown: discounted price, faster sale, profit and margin as a fraction of price."""
    listings = with_cost_basis(listings)
    rows = listings.where(
        nan_to_null("price").isNotNull() & nan_to_null("time_to_sell").isNotNull() & above_floor("price", floor)
    ).select("listing_id", "title", "price", "time_to_sell", nan_to_null("cost_basis").alias("cost_basis"), F.explode(_steps(markdowns)).alias("s"))
    new_price = F.col("price") * F.col("s.keep")
    profit = new_price - F.col("cost_basis")
    margin = F.when(F.col("cost_basis").isNull(), F.lit(None)).when(new_price <= 0, F.lit(0.0)).otherwise(profit / new_price)
    return rows.select(
        "listing_id",
        "title",
        F.col("price").alias("original_price"),
        F.col("s.m").alias("markdown"),
        new_price.alias("new_price"),
        (F.col("time_to_sell") * F.col("s.decay")).alias("simulated_sell_time"),
        profit.alias("profit"),
        margin.cast("double").alias("margin"),
    )


def best_markdown(scenarios: DataFrame, target_days: float = TARGET_DAYS) -> DataFrame:
    """Per title, the scenario with the highest margin among those selling within ``target_days``.

    Ties go to the smaller listing id, then the smaller markdown. Titles without such a scenario are absent.
    """
    cols = scenarios.columns
    ok = scenarios.where(
        (F.col("simulated_sell_time") <= target_days) & F.col("margin").isNotNull() & F.col("title").isNotNull()
    )
    best = ok.groupBy("title").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("margin"), -F.col("listing_id"), -F.col("markdown"))).alias("b")
    )
    return best.select(*[F.col(f"b.{c}").alias(c) for c in cols])


def markdown_curve(
    listings: DataFrame, max_markdown: float = 15.0, steps: int = 6, floor: float = PRICE_FLOOR
) -> DataFrame:
    """Per title and evenly spaced markdown (percent): mean simulated days to sell and mean margin in percent.

    Only complete rows (no null or NaN anywhere) above the price floor count.
    """
    return counted_curve(listings, max_markdown, steps, floor).drop("sales")


def counted_curve(
    listings: DataFrame, max_markdown: float = 15.0, steps: int = 6, floor: float = PRICE_FLOOR
) -> DataFrame:
    """:func:`markdown_curve` with ``sales``, the number of rows behind each mean."""
    listings = with_cost_basis(listings)
    complete = F.lit(True)
    for name, kind in listings.dtypes:
        c = nan_to_null(name) if kind in ("double", "float") else F.col(name)
        complete = complete & c.isNotNull()
    grid = tuple(max_markdown * i / (steps - 1) for i in range(steps))
    rows = listings.where(complete & above_floor("price", floor)).select(
        "title", "price", "time_to_sell", "cost_basis", F.explode(_steps(grid, 100.0)).alias("s")
    )
    new_price = F.col("price") * F.col("s.keep")
    return rows.groupBy("title", F.col("s.m").alias("markdown")).agg(
        F.avg(F.col("time_to_sell") * F.col("s.decay")).alias("avg_sell_time"),
        F.avg((new_price - F.col("cost_basis")) / new_price * F.lit(100.0)).alias("avg_margin"),
        F.count(F.lit(1)).alias("sales"),
    )


def markdown_recommendation(curve: DataFrame, target_days: float = TARGET_DAYS, min_margin: float | None = None) -> DataFrame:
    """Per title, the curve step with the highest mean margin whose mean days to sell meet ``target_days``.

    Ties go to the smaller markdown; titles with no qualifying step are absent. A positive margin is required only
    when ``min_margin`` is given.
    """
    cols = curve.columns
    ok = curve.where(F.col("avg_sell_time") <= target_days)
    if min_margin is not None:
        ok = ok.where(F.col("avg_margin") >= min_margin)
    best = ok.groupBy("title").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("avg_margin"), -F.col("markdown"))).alias("b")
    )
    return best.select(*[F.col(f"b.{c}").alias(c) for c in cols])
