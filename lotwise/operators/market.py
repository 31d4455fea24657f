"""Market analyses over the stored listing table: fast movers, trends, price sensitivity and coverage.

Every analysis is one lazy plan: scan, partial aggregate, exchange, final aggregate and, where a ranking is needed, a
window over the already aggregated groups. Nothing is collected except the one scalar count that picks the price
sensitivity segmentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import exact_mean, key_hash, month_start, nan_to_null, normalise_city, round_half_even, week_start

# Listings priced at or below this are unit-word junk ('28.5 lacs' read as 28.5).
PRICE_FLOOR = 100_000


def above_floor(price: str = "price", floor: float = PRICE_FLOOR):
    """Strict price floor that treats NaN as missing."""
    return nan_to_null(price) > F.lit(floor)


def filled_days(max_days: int, salt: int = 0, column: str = "time_to_sell", key: str = "listing_id"):
    """Days to sell, with a missing value replaced by a stable pseudo-random whole number in 0..max_days."""
    fill = F.pmod(key_hash(key, salt), F.lit(max_days + 1)).cast("double")
    return F.coalesce(nan_to_null(column), fill)


def fast_movers(
    listings: DataFrame,
    top_n: int = 3,
    min_listings: int = 1,
    by_city: bool = False,
    fill: bool = True,
) -> DataFrame:
    """The models that sold fastest in each month of posting, ranked densely by mean days to sell.

    Rows need a posting time and a title; missing days to sell are filled from 0..60 by listing id. Groups below
    ``min_listings`` are dropped before ranking, and ties share a rank, so a month can return more than ``top_n``.
    With ``by_city`` the city, normalised, is part of the group and of the ranking partition.
    """
    days = filled_days(60) if fill else nan_to_null("time_to_sell")
    rows = listings.where(F.col("date_posted").isNotNull() & F.col("title").isNotNull()).select(
        *([normalise_city("city").alias("city")] if by_city else []),
        month_start("date_posted").alias("month"),
        F.col("title").alias("model_trim"),
        days.alias("days"),
    )
    part = (["city"] if by_city else []) + ["month"]
    groups = (
        rows.groupBy(*part, "model_trim")
        .agg(exact_mean("days").alias("avg_time_to_sell"), F.count(F.lit(1)).alias("listings"))
        .where(F.col("listings") >= min_listings)
    )
    ranked = groups.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*part).orderBy(F.col("avg_time_to_sell").asc_nulls_last()))
    )
    return ranked.where(F.col("rank") <= top_n).select(*part, "model_trim", "avg_time_to_sell", "listings", "rank")


def city_names(listings: DataFrame) -> DataFrame:
    """Each distinct stored city, null included, with its normalised name."""
    return listings.select("city").distinct().select("city", normalise_city("city").alias("city_norm"))


def fastest_titles_trend(listings: DataFrame, n: int = 5) -> DataFrame:
    """Monthly mean days to sell of the ``n`` titles with the smallest mean of monthly means (no fill)."""
    monthly = (
        listings.where(F.col("date_posted").isNotNull() & F.col("title").isNotNull())
        .groupBy(month_start("date_posted").alias("month"), "title")
        .agg(exact_mean(nan_to_null("time_to_sell")).alias("time_to_sell"))
        .where(F.col("time_to_sell") > 0)
    )
    fastest = (
        monthly.groupBy("title")
        .agg(exact_mean("time_to_sell").alias("mean_of_means"))
        .orderBy(F.col("mean_of_means").asc(), F.col("title").asc())
        .limit(n)
        .select("title")
    )
    # At most n titles: a bounded broadcast.
    return monthly.join(F.broadcast(fastest), "title", "left_semi").select("month", "title", "time_to_sell")


def _segment_count(listings: DataFrame, key: str, min_rows: int) -> int:
    return (
        listings.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_rows)
        .count()
    )


def price_sensitivity(
    listings: DataFrame,
    changes: tuple[float, ...] = (-0.05, 0.0, 0.05),
    min_rows: int = 2,
    min_segments: int = 3,
    fill: bool = True,
) -> DataFrame:
    """Predicted days to sell per segment after a price change, from a least-squares fit of days on price.

    Segments are titles with at least ``min_rows`` priced rows; with fewer than ``min_segments`` such titles the
    segments are fuels instead (engine sizes without a fuel column). Segments whose prices are all equal are skipped.
    The prediction at ``mean_price * (1 + p)`` equals ``mean_days + slope * mean_price * p``, rounded to 2 places.
    """
    priced = listings.where(nan_to_null("price").isNotNull()).select(
        *[c for c in ("title", "fuel", "engine") if c in listings.columns],
        F.col("price"),
        (filled_days(50) if fill else nan_to_null("time_to_sell")).alias("days"),
    )
    segment_by = "title"
    if _segment_count(priced, "title", min_rows) < min_segments:
        segment_by = "fuel" if "fuel" in listings.columns else "engine"
    fits = (
        priced.where(F.col(segment_by).isNotNull() & F.col("days").isNotNull())
        .groupBy(F.col(segment_by).cast("string").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.regr_slope("days", "price").alias("slope"),
            F.avg("price").alias("mean_price"),
            F.avg("days").alias("mean_days"),
        )
        .where((F.col("n") >= min_rows) & (F.col("min_price") < F.col("max_price")))
    )
    steps = F.array(*[F.struct(F.lit(_percent_label(p)).alias("label"), F.lit(float(p)).alias("p")) for p in changes])
    return fits.select(
        F.lit(segment_by).alias("segment_by"), "segment", "slope", "mean_price", "mean_days", F.explode(steps).alias("s")
    ).select(
        "segment_by",
        "segment",
        F.col("s.label").alias("price_change"),
        round_half_even(F.col("mean_days") + F.col("slope") * F.col("mean_price") * F.col("s.p"), 2).alias(
            "predicted_days_to_sell"
        ),
    )


def _percent_label(p: float) -> str:
    return f"{round(p * 100):d}%"


def sensitivity_matrix(sensitivity: DataFrame, labels: tuple[str, ...] = ("-5%", "0%", "5%")) -> DataFrame:
    """The price sensitivity as a matrix: one row per segment, one column per price change."""
    return sensitivity.groupBy("segment").pivot("price_change", list(labels)).agg(F.first("predicted_days_to_sell"))


def largest_segments(listings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles with the most priced listings; ties go to the title that sorts first."""
    return (
        listings.where(nan_to_null("price").isNotNull() & F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("listings"))
        .orderBy(F.col("listings").desc(), F.col("title").asc())
        .limit(n)
    )


def days_by_title(listings: DataFrame, n: int = 30, floor: float = PRICE_FLOOR) -> DataFrame:
    """Mean days to sell per title for valid prices, limited to the first ``n`` titles alphabetically."""
    return (
        listings.where(
            F.col("title").isNotNull() & above_floor("price", floor) & nan_to_null("time_to_sell").isNotNull()
        )
        .groupBy("title")
        .agg(exact_mean("time_to_sell").alias("time_to_sell"))
        .orderBy("title")
        .limit(n)
    )


def popular_pairs(listings: DataFrame, min_count: int = 3) -> DataFrame:
    """City and title pairs, as stored, with at least ``min_count`` listings."""
    return (
        listings.where(F.col("city").isNotNull() & F.col("title").isNotNull())
        .groupBy("city", "title")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
    )


def distinct_titles(listings: DataFrame) -> DataFrame:
    """Each distinct non-null title, compared exactly."""
    return listings.where(F.col("title").isNotNull()).select("title").distinct()


def coverage_counts(listings: DataFrame, min_listings: int = 1, pair_support: int = 5, min_rows: int = 2) -> DataFrame:
    """One row of group counts before and after each analysis's support filter.

    The three groupings are aggregated separately, tagged and unioned, and one global aggregate counts them, so no
    join is needed.
    """
    dated = F.col("date_posted").isNotNull() & F.col("title").isNotNull()
    fm = (
        listings.where(dated)
        .groupBy(month_start("date_posted").alias("a"), F.col("title").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("fm").alias("kind"), "n")
    )
    pairs = (
        listings.where(dated & F.col("city").isNotNull())
        .groupBy("city", "title")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("pair").alias("kind"), "n")
    )
    segs = (
        listings.where(nan_to_null("price").isNotNull() & F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("seg").alias("kind"), "n")
    )
    k, n = F.col("kind"), F.col("n")
    return fm.unionByName(pairs).unionByName(segs).agg(
        F.count_if(k == "fm").alias("fm_groups"),
        F.count_if((k == "fm") & (n >= min_listings)).alias("fm_groups_kept"),
        F.count_if(k == "pair").alias("pairs"),
        F.count_if((k == "pair") & (n >= pair_support)).alias("pairs_5_plus"),
        F.count_if((k == "pair") & (n < pair_support)).alias("pairs_under_5"),
        F.count_if(k == "seg").alias("title_segments"),
        F.count_if((k == "seg") & (n >= min_rows)).alias("eligible_segments"),
    )


def weekly_market_series(listings: DataFrame, floor: float | None = PRICE_FLOOR) -> DataFrame:
    """Listings and mean price per Monday-started week and city; weeks without rows are absent."""
    cond = F.col("date_posted").isNotNull() & F.col("city").isNotNull() & nan_to_null("price").isNotNull()
    if floor is not None:
        cond = cond & above_floor("price", floor)
    return (
        listings.where(cond)
        .groupBy(week_start("date_posted").alias("week"), "city")
        .agg(F.count(F.lit(1)).alias("listings"), exact_mean("price").alias("avg_price"))
    )


def weekly_price_series(listings: DataFrame) -> DataFrame:
    """Mean price per week and city with no price floor, as the seasonal dashboard view uses it."""
    return weekly_market_series(listings, floor=None).select("week", "city", "avg_price")


def price_against_others(ads: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """Each ad's price beside the median price of the other ads with its title, which name model and year.

    Ads without a title or a price above ``floor`` are left out. The median follows from the counts of each title's distinct
    prices: without one ad of a price, every rank from that ad's on moves up by one. So no ad meets the others one by one.
    """
    kept = ads.where((F.col("title") != "") & above_floor("price", floor))
    title = Window.partitionBy("title")
    prices = kept.groupBy("title", "price").agg(F.count("*").alias("ads")).select(
        "title",
        "price",
        F.sum("ads").over(title.orderBy("price")).alias("rank"),  # of the last ad with this price
        (F.sum("ads").over(title) - 1).alias("comparables"),
    )
    low = F.expr("(comparables + 1) div 2")  # rank of the middle price, or the lower of two
    for step in range(3):
        prices = prices.withColumn(f"at_{step}", F.min(F.when(F.col("rank") >= low + step, F.col("price"))).over(title))
    lower = F.when(low < F.col("rank"), F.col("at_0")).otherwise(F.col("at_1"))
    upper = F.when(low + 1 < F.col("rank"), F.col("at_1")).otherwise(F.col("at_2"))
    median = F.when(F.col("comparables") % 2 == 1, lower).otherwise((lower + upper) / 2)
    market_price = F.when(F.col("comparables") > 0, median)
    priced = prices.select("title", "price", "comparables", market_price.alias("market_price"))
    return kept.join(priced, ["title", "price"]).select(
        "listing_id", "title", "price", "comparables", "market_price", (F.col("price") / F.col("market_price") - 1).alias("difference")
    )


def fuel_market(listings: DataFrame, fuel_prices: DataFrame) -> DataFrame:
    """Listings, their share and days to sell per month and fuel type, with the mean pump prices in force when they were posted.

    A pump price holds from its effective date until the next one. Listings are summed up per day before they meet the
    prices, so the window that carries prices forward runs over calendar days only, however many listings there are.
    """
    pumps = {"petrol_price": "premier_euro_5", "diesel_price": "hi_cetane_diesel_euro_5"}
    posted = listings.where("date_posted is not null and fuel is not null")
    days_to_sell = nan_to_null("time_to_sell")
    daily = posted.groupBy(F.to_date("date_posted").alias("day"), "fuel").agg(
        F.count("*").alias("n"), F.sum(days_to_sell).alias("days"), F.count(days_to_sell).alias("sold")
    )
    changes = fuel_prices.select(F.to_date("effective_date").alias("day"), *[nan_to_null(c).alias(p) for p, c in pumps.items()])
    calendar = daily.select("day").distinct().unionByName(changes, allowMissingColumns=True)
    calendar = calendar.groupBy("day").agg(*[F.max(p).alias(p) for p in pumps])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = calendar.select("day", *[F.last(p, ignorenulls=True).over(so_far).alias(p) for p in pumps])
    monthly = daily.join(in_force, "day").groupBy(month_start("day").alias("month"), "fuel").agg(
        F.sum("n").alias("listings"),
        F.try_divide(F.sum("days"), F.sum("sold")).alias("avg_time_to_sell"),
        *[F.try_divide(F.sum(F.col(p) * F.col("n")), F.sum(F.when(F.col(p).isNotNull(), F.col("n")))).alias(p) for p in pumps],
    )
    share = F.col("listings") / F.sum("listings").over(Window.partitionBy("month"))
    return monthly.select("month", "fuel", "listings", share.alias("share"), "avg_time_to_sell", *pumps)
