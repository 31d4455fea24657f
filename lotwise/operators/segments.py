"""Market segmentation: standardised features, cluster profiles and example listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import nan_to_null
from lotwise.operators.kmeans import assign_clusters as assign_clusters  # callers find the whole segmentation here
from lotwise.operators.market import PRICE_FLOOR

CLUSTER_COLUMNS = ["price", "engine", "transmission", "city", "time_to_sell", "fuel"]
# Segment names by cluster number, clusters being numbered by ascending mean price.
CLUSTER_LABELS = ["Budget Hatchbacks", "Hybrid Sedans", "Premium SUVs", "Midrange Sedans", "Compact Imports"]


def complete_rows(listings: DataFrame, columns: list[str], floor: float | None = PRICE_FLOOR) -> DataFrame:
    """Rows with every one of ``columns`` present (NaN counts as missing), priced above ``floor`` when given."""
    kinds = dict(listings.dtypes)
    cond = F.lit(True)
    for c in columns:
        v = nan_to_null(c) if kinds[c] in ("double", "float") else F.col(c)
        cond = cond & v.isNotNull()
    if floor is not None:
        cond = cond & (F.col("price") > F.lit(floor))
    return listings.where(cond)


def standardise(rows: DataFrame, features: list[str], suffix: str = "_z") -> DataFrame:
    """Add ``<feature>_z = (x - mean) / population deviation`` for each feature.

    The means and deviations are one aggregate row, collected and applied as literals, so the scaling is a narrow
    projection with no join.
    """
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    return rows.select(
        "*", *[((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])).alias(f"{c}{suffix}") for c in features]
    )


def chosen_features(rows: DataFrame, features: list[str], few: int = 10) -> tuple[DataFrame, list[str]]:
    """``rows`` with the columns that k-means takes for ``features``, two or more, and the names of those columns.

    Numbers are standardised. A text of at most ``few`` values gives a 0/1 column for each of them but the first in code-point
    order; one of more values stays as it is, which k-means reads as the same indicators.
    """
    if len(set(features)) < 2:
        raise ValueError("choose at least two features")
    kinds = dict(rows.dtypes)
    numbers = [f for f in features if kinds[f] != "string"]
    out, names = (standardise(rows, numbers) if numbers else rows), [f"{f}_z" for f in numbers]
    for f in features:
        if f in numbers:
            continue
        values = sorted(r[0] for r in rows.select(f).distinct().limit(few + 1).collect())
        if len(values) > few:
            names.append(f)
            continue
        out = out.withColumns({f"{f}_{i}": (F.col(f) == v).cast("double") for i, v in enumerate(values[1:])})
        names += [f"{f}_{i}" for i in range(len(values) - 1)]
    return out, names


def most_frequent(rows: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Per ``group``, the most frequent non-null ``value``; ties go to the smallest value.

    Counting is a partial aggregate per (group, value), so a hot group is combined before the shuffle.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).count()
    best = counts.groupBy(group).agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(value).alias("v"))).alias("b"))
    return best.select(group, F.col("b.v").alias(alias))


def cluster_profile(members: DataFrame, labels: list[str] = CLUSTER_LABELS) -> DataFrame:
    """Per cluster: size, rounded mean price, engine and days to sell, top fuel and city, and the segment name."""
    stats = members.groupBy("cluster").agg(
        F.count("title").alias("count"),
        F.round(F.avg("price")).cast("bigint").alias("avg_price"),
        F.round(F.avg("engine"), 1).alias("avg_engine"),
        F.round(F.avg("time_to_sell"), 1).alias("avg_time_to_sell"),
    )
    name = F.get(F.array(*[F.lit(x) for x in labels]), F.col("cluster"))
    out = stats.join(most_frequent(members, "cluster", "fuel", "top_fuel"), "cluster", "left").join(
        most_frequent(members, "cluster", "city", "top_city"), "cluster", "left"
    )
    return out.select(
        "cluster", name.alias("cluster_label"), "count", "avg_price", "avg_engine", "avg_time_to_sell", "top_fuel", "top_city"
    ).orderBy("avg_price")


def plain_profile(members: DataFrame) -> DataFrame:
    """Per cluster: size, plain mean price, engine and days to sell, and the most frequent fuel."""
    stats = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("price").alias("avg_price"),
        F.avg("engine").alias("avg_engine"),
        F.avg("time_to_sell").alias("avg_time_to_sell"),
    )
    return stats.join(most_frequent(members, "cluster", "fuel", "top_fuel"), "cluster", "left").select(
        "cluster", "count", "avg_price", "avg_engine", "avg_time_to_sell", "top_fuel"
    ).orderBy("cluster")


def sample_rows(rows: DataFrame, n: int = 5, key: str = "listing_id", seed: int = 42) -> DataFrame:
    """``n`` rows with the smallest hashes of their unique key: the same input gives the same rows in any layout.

    A distributed top-n: each task keeps its n smallest hashes, so nothing but n rows per task moves.
    """
    return rows.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(n)
