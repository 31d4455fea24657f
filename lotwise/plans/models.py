"""Model jobs: market segments by k-means and the days-to-sell forest with the markdown optimiser built on it.

Training saves the whole pipeline (feature encoding and forest) under the session's shared root; scoring jobs load
the newest saved model of the same data and train one first when none exists.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import forest, pricing, segments
from lotwise.operators.kmeans import assign_clusters
from lotwise.plans.lifecycle import live_listings
from lotwise.plans.market import listings
from lotwise.session import job_dir
from lotwise.sources import sinks

CLUSTER_FEATURES = ["price", "engine"]


def clusterable(spark: SparkSession, data_dir: str, floor: float | None = segments.PRICE_FLOOR) -> DataFrame:
    return segments.complete_rows(listings(spark, data_dir), segments.CLUSTER_COLUMNS, floor)


def _points(spark: SparkSession, data_dir: str, floor: float | None) -> DataFrame:
    return segments.standardise(clusterable(spark, data_dir, floor), CLUSTER_FEATURES)


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and engine size standardised over the clusterable listings."""
    return _points(spark, data_dir, segments.PRICE_FLOOR).select("listing_id", "price_z", "engine_z")


CLUSTER_FEATURES_SQL = """
WITH r AS (
  SELECT listing_id, price, engine FROM car_listings
  WHERE price > 100000 AND NOT isnan(price) AND engine IS NOT NULL AND NOT isnan(engine) AND transmission IS NOT NULL
    AND city IS NOT NULL AND time_to_sell IS NOT NULL AND NOT isnan(time_to_sell) AND fuel IS NOT NULL)
SELECT listing_id, (price - avg(price) OVER ()) / stddev_pop(price) OVER () AS price_z,
       (engine - avg(engine) OVER ()) / stddev_pop(engine) OVER () AS engine_z
FROM r
"""


def _clusters(spark: SparkSession, data_dir: str, floor: float | None, seed: int) -> DataFrame:
    points = _points(spark, data_dir, floor)
    return assign_clusters(points, ["price_z", "engine_z"], k=5, seed=seed, order_by="price")


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five market clusters of the clusterable listings, numbered by ascending mean price."""
    return _clusters(spark, data_dir, segments.PRICE_FLOOR, seed=42).select("listing_id", "cluster")


def feature_choice_clusters(
    spark: SparkSession, data_dir: str, features: tuple[str, ...] = ("price", "engine", "city", "transmission")
) -> DataFrame:
    """Five market clusters by a free choice of features, texts such as the city included."""
    points, names = segments.chosen_features(clusterable(spark, data_dir), list(features))
    return assign_clusters(points, names).select("listing_id", "cluster")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, means, top fuel and city, and a name for each of the five clusters."""
    return segments.cluster_profile(_clusters(spark, data_dir, segments.PRICE_FLOOR, seed=42))


def dashboard_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters over all complete rows, no price floor, with plain means and the top fuel."""
    return segments.plain_profile(_clusters(spark, data_dir, None, seed=0))


def sample_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five example listings of the clusterable rows, the same five for the same data."""
    rows = clusterable(spark, data_dir).select(
        "listing_id", "title", "price", "engine", "fuel", "transmission", "city", "time_to_sell"
    )
    return segments.sample_rows(rows, 5)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.model_rows(listings(spark, data_dir))


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature arrays and labels of the days-to-sell model."""
    rows = model_rows(spark, data_dir)
    return forest.feature_table(forest.fit_features(rows), rows)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians of price, engine, mileage and year over the model rows, as used to fill missing values."""
    return forest.medians(forest.fit_features(model_rows(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train or test part of each model row, by a hash of its listing id."""
    return model_rows(spark, data_dir).select("listing_id", forest.split_of().alias("split"))


TRAIN_TEST_SPLIT_SQL = """
SELECT listing_id,
       CASE WHEN ((((listing_id + 42) % 2147483648 + 2147483648) % 2147483648) * 2654435761) % 4294967296 % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM car_listings
WHERE price > 100000 AND NOT isnan(price) AND engine IS NOT NULL AND NOT isnan(engine) AND mileage IS NOT NULL
  AND NOT isnan(mileage) AND year IS NOT NULL AND city IS NOT NULL AND transmission IS NOT NULL
  AND time_to_sell IS NOT NULL AND NOT isnan(time_to_sell)
"""


def _model_home(spark: SparkSession, data_dir: str) -> str:
    """Where the model of this data is kept. The name is a checksum of the model rows, so changed rows get a new model."""
    rows = model_rows(spark, data_dir)
    content = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    digest = hashlib.sha1(repr(tuple(content)).encode()).hexdigest()[:16]
    return f"{job_dir(spark, 'days_to_sell_forest', fresh=False)}/{digest}"


def save_model(spark: SparkSession, model: PipelineModel, home: str) -> str:
    """Save ``model`` as a new version under ``home``; the version counts once its marker is written."""
    path = f"{home}/v={time.time_ns()}"
    model.write().overwrite().save(path)
    sinks.touch(spark, f"{path}/_COMMITTED")
    return path


def latest_model(spark: SparkSession, home: str) -> PipelineModel | None:
    versions = [v for v in sinks.child_dirs(spark, home) if v.startswith("v=")]
    done = [v for v in versions if sinks.path_exists(spark, f"{home}/{v}/_COMMITTED")]
    if not done:
        return None
    return PipelineModel.load(f"{home}/{max(done, key=lambda v: int(v[2:]))}")


def train(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """Fit the days-to-sell pipeline on the model rows of ``data_dir`` and save it; returns it and its folder."""
    model = forest.fit_forest(model_rows(spark, data_dir))
    return model, save_model(spark, model, _model_home(spark, data_dir))


def trained_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest saved model for ``data_dir``, trained now when there is none."""
    model = latest_model(spark, _model_home(spark, data_dir))
    return model if model is not None else train(spark, data_dir)[0]


def forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest; report train and test row counts and the hold-out R²."""
    model, path = train(spark, data_dir)
    return forest.score(PipelineModel.load(path), model_rows(spark, data_dir))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted days to sell of the hold-out listings with the saved forest."""
    rows = model_rows(spark, data_dir).where(forest.split_of() == "test")
    return forest.predictions(trained_model(spark, data_dir), rows)


def unsold_listing_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live listing's predicted days to sell, by the saved forest, against the days it has been listed."""
    return forest.unsold_outlook(trained_model(spark, data_dir), live_listings(spark, data_dir))


def model_markdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and markdown of 0 to 15 percent: the forest's mean days to sell and the mean margin on cost."""
    rows = forest.model_rows(listings(spark, data_dir), floor=None)
    return forest.markdown_curve(trained_model(spark, data_dir), rows)


def model_markdown_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the markdown with the best margin whose predicted mean days to sell meet the target."""
    best = pricing.markdown_recommendation(model_markdown_curve(spark, data_dir))
    return best.withColumn("days", F.col("avg_sell_time").cast("int"))
