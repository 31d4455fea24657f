"""Segments and the days-to-sell forest: SQL where the result is fixed, brute-force checks where it is open."""

from __future__ import annotations

import numpy as np
import pytest

from lotwise.operators import segments
from lotwise.operators.kmeans import assign_clusters
from lotwise.plans import models as jobs
from tests.compare import assert_same, duck

CLUSTERABLE_SQL = """
SELECT * FROM car_listings
WHERE price > 100000 AND NOT isnan(price) AND engine IS NOT NULL AND NOT isnan(engine) AND transmission IS NOT NULL
  AND city IS NOT NULL AND time_to_sell IS NOT NULL AND NOT isnan(time_to_sell) AND fuel IS NOT NULL
"""

REGRESSION_FEATURES_SQL = """
WITH r AS (
  SELECT * FROM car_listings
  WHERE price > 100000 AND NOT isnan(price) AND engine IS NOT NULL AND NOT isnan(engine) AND mileage IS NOT NULL
    AND NOT isnan(mileage) AND year IS NOT NULL AND city IS NOT NULL AND transmission IS NOT NULL
    AND time_to_sell IS NOT NULL AND NOT isnan(time_to_sell)),
c AS (SELECT list(city ORDER BY city) AS cities FROM (SELECT DISTINCT city FROM r)),
t AS (SELECT list(transmission ORDER BY transmission) AS kinds FROM (SELECT DISTINCT transmission FROM r))
SELECT listing_id,
       [price, engine, mileage, CAST(year AS DOUBLE)]
         || list_transform(c.cities, lambda x: CASE WHEN x = r.city THEN 1.0 ELSE 0.0 END)
         || list_transform(t.kinds, lambda x: CASE WHEN x = r.transmission THEN 1.0 ELSE 0.0 END) AS features,
       time_to_sell AS label
FROM r, c, t
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_stated_results(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(jobs.cluster_features(spark, data_dir), duck(jobs.CLUSTER_FEATURES_SQL, data_dir), ["listing_id"], rel=1e-9)
    assert_same(jobs.train_test_split(spark, data_dir), duck(jobs.TRAIN_TEST_SPLIT_SQL, data_dir), ["listing_id"])
    assert_same(jobs.regression_features(spark, data_dir), duck(REGRESSION_FEATURES_SQL, data_dir), ["listing_id"])


def _lloyd(points: np.ndarray, start: np.ndarray, rounds: int = 300) -> float:
    centres = start.copy()
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = np.array([points[a == j].mean(0) if (a == j).any() else centres[j] for j in range(len(centres))])
        if np.allclose(new, centres):
            break
        centres = new
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    return float(d.min(1).sum())


def _check_partition(points: np.ndarray, labels: np.ndarray, k: int, prices: np.ndarray) -> float:
    assert set(labels) == set(range(k)), "a cluster is empty"
    centres = np.array([points[labels == j].mean(0) for j in range(k)])
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    nearest = d.argmin(1)
    assert (nearest == labels).all(), "a point is not in its nearest centroid's cluster"
    mean_price = [prices[labels == j].mean() for j in range(k)]
    assert mean_price == sorted(mean_price), "clusters are not numbered by mean price"
    return float(d[np.arange(len(points)), labels].sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_is_converged_and_near_the_best_of_ten_starts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.kmeans_clusters(spark, data_dir).join(
        jobs.cluster_features(spark, data_dir), "listing_id").join(
        jobs.listings(spark, data_dir).select("listing_id", "price"), "listing_id").toPandas()
    pts = got[["price_z", "engine_z"]].to_numpy()
    wcss = _check_partition(pts, got["cluster"].to_numpy(), 5, got["price"].to_numpy())
    rng = np.random.default_rng(7)
    best = min(_lloyd(pts, pts[rng.choice(len(pts), 5, replace=False)]) for _ in range(10))
    assert wcss <= 1.05 * best


def test_a_free_choice_of_features(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = jobs.feature_choice_clusters(spark, data_dir).join(jobs.cluster_features(spark, data_dir), "listing_id").join(
        jobs.listings(spark, data_dir).select("listing_id", "price", "city", "transmission"), "listing_id").toPandas()
    indicators = [(got[c] == v).to_numpy(float) for c in ("city", "transmission") for v in sorted(set(got[c]))[1:]]
    points = np.column_stack([got["price_z"], got["engine_z"], *indicators])
    cost = _check_partition(points, got["cluster"].to_numpy(), 5, got["price"].to_numpy())
    rng = np.random.default_rng(7)
    assert cost <= 1.05 * min(_lloyd(points, points[rng.choice(len(points), 5, replace=False)], 60) for _ in range(10))


def test_a_text_with_very_many_values(spark):
    """Three groups that differ in their numbers; every second row has a name of its own."""
    rows = spark.range(200_000).selectExpr("id as listing_id", "cast(id % 3 as double) * 50 as price", "if(id % 2 = 0, concat('n', id), 'b') as city")
    found = assign_clusters(rows, ["price", "city"], k=3, starts=2)
    assert {tuple(r) for r in found.select("price", "cluster").distinct().collect()} == {(0.0, 0), (50.0, 1), (100.0, 2)}
    with pytest.raises(ValueError):
        assign_clusters(rows.where("listing_id < 2"), ["price", "city"], k=3)
    with pytest.raises(ValueError):
        segments.chosen_features(rows, ["city"])


def test_profiles_follow_from_the_assignment(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    members = jobs.listings(spark, data_dir).join(jobs.kmeans_clusters(spark, data_dir), "listing_id").toPandas()
    prof = jobs.cluster_profile(spark, data_dir).toPandas()
    assert list(prof["cluster"]) == [0, 1, 2, 3, 4]
    assert list(prof["avg_price"]) == sorted(prof["avg_price"])
    for row in prof.itertuples():
        m = members[members["cluster"] == row.cluster]
        assert row.count == m["title"].notna().sum()
        assert row.avg_price == round(m["price"].mean())
        assert abs(row.avg_engine - m["engine"].mean()) <= 0.05 + 1e-9
        counts = m["city"].value_counts()
        assert row.top_city == min(counts[counts == counts.max()].index)
    dash = jobs.dashboard_cluster_profile(spark, data_dir).toPandas()
    assert len(dash) == 5 and dash["count"].sum() == len(duck(
        "SELECT * FROM car_listings WHERE price IS NOT NULL AND NOT isnan(price) AND engine IS NOT NULL AND "
        "NOT isnan(engine) AND city IS NOT NULL AND transmission IS NOT NULL AND fuel IS NOT NULL AND "
        "time_to_sell IS NOT NULL AND NOT isnan(time_to_sell)", data_dir))
    assert list(dash["avg_price"]) == sorted(dash["avg_price"])


def test_samples_are_stable_and_whole(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    one = jobs.sample_listings(spark, data_dir).toPandas()
    rows = jobs.clusterable(spark, data_dir).repartition(7).orderBy("price")
    two = segments.sample_rows(rows.select(*one.columns), 5).toPandas()
    assert sorted(one["listing_id"]) == sorted(two["listing_id"]) and one["listing_id"].nunique() == 5
    stored = duck(CLUSTERABLE_SQL, data_dir).set_index("listing_id")
    for r in one.itertuples():
        assert stored.loc[r.listing_id, "title"] == r.title and stored.loc[r.listing_id, "price"] == r.price


def test_medians_are_within_the_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    feats = np.array([f for f in jobs.regression_features(spark, data_dir).toPandas()["features"]])
    med = jobs.feature_medians(spark, data_dir).first()
    n = len(feats)
    for j, name in enumerate(["price", "engine", "mileage", "year"]):
        col = np.sort(feats[:, j])
        v = med[f"median_{name}"]
        lo, hi = np.searchsorted(col, v, "left"), np.searchsorted(col, v, "right")
        assert hi > lo, f"{name} median is not a value of the column"
        assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n


def test_model_markdown_curve_and_recommendation(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    curve = jobs.model_markdown_curve(spark, data_dir).toPandas()
    assert set(curve["markdown"]) == {0, 5, 10, 15}
    assert (curve["avg_sell_time"] >= 0).all()
    margins = duck(
        """SELECT title, m AS markdown, avg((price * (1 - m / 100.0) - 1000000) / 1000000 * 100) AS avg_margin
        FROM car_listings, (VALUES (0), (5), (10), (15)) t(m)
        WHERE price IS NOT NULL AND NOT isnan(price) AND engine IS NOT NULL AND NOT isnan(engine)
          AND mileage IS NOT NULL AND NOT isnan(mileage) AND year IS NOT NULL AND city IS NOT NULL
          AND transmission IS NOT NULL AND time_to_sell IS NOT NULL AND NOT isnan(time_to_sell)
        GROUP BY title, m""", data_dir)
    assert len(margins) == len(curve)
    got = {(r.title, r.markdown): r.avg_margin for r in curve.itertuples()}
    for r in margins.itertuples():
        assert got[(r.title, r.markdown)] == pytest.approx(r.avg_margin, rel=1e-9, abs=1e-9)
    rec = jobs.model_markdown_recommendation(spark, data_dir).toPandas()
    for r in rec.itertuples():
        same = curve["title"].isna() if r.title is None else curve["title"] == r.title
        steps = curve[same & (curve["avg_sell_time"] <= 30)]
        best = steps.sort_values(["avg_margin", "markdown"], ascending=[False, True]).iloc[0]
        assert (best["markdown"], best["avg_margin"]) == (r.markdown, r.avg_margin)
        assert r.days == int(r.avg_sell_time)
