"""Market analyses against reference SQL on the test tables, plus hand-made cases for ties and fallbacks."""

from __future__ import annotations

import datetime as dt

import pytest

from lotwise.operators import market
from lotwise.plans import market as jobs
from tests.compare import assert_same, duck

CASES = [
    ("fast_movers", jobs.fast_movers, jobs.FAST_MOVERS_SQL, ["month", "model_trim"], None),
    ("fast_movers_by_city", jobs.fast_movers_by_city, jobs.FAST_MOVERS_BY_CITY_SQL, ["city", "month", "model_trim"], None),
    ("city_normalise", jobs.city_normalise, jobs.CITY_NORMALISE_SQL, ["city"], None),
    ("fastest_titles_trend", jobs.fastest_titles_trend, jobs.FASTEST_TITLES_TREND_SQL, ["month", "title"], None),
    ("price_sensitivity", jobs.price_sensitivity, jobs.PRICE_SENSITIVITY_SQL, ["segment", "price_change"],
     [("predicted_days_to_sell", 0.01)]),
    ("sensitivity_matrix", jobs.sensitivity_matrix, jobs.SENSITIVITY_MATRIX_SQL, ["segment"],
     [("-5%", 0.01), ("0%", 0.01), ("5%", 0.01)]),
    ("largest_segments", jobs.largest_segments, jobs.LARGEST_SEGMENTS_SQL, ["title"], None),
    ("days_by_title", jobs.days_by_title, jobs.DAYS_BY_TITLE_SQL, ["title"], None),
    ("popular_pairs", jobs.popular_pairs, jobs.POPULAR_PAIRS_SQL, ["city", "title"], None),
    ("distinct_titles", jobs.distinct_titles, jobs.DISTINCT_TITLES_SQL, ["title"], None),
    ("coverage_counts", jobs.coverage_counts, jobs.COVERAGE_COUNTS_SQL, [], None),
    ("weekly_market_series", jobs.weekly_market_series, jobs.WEEKLY_MARKET_SERIES_SQL, ["week", "city"], None),
    ("weekly_price_series", jobs.weekly_price_series, jobs.WEEKLY_PRICE_SERIES_SQL, ["week", "city"], None),
    ("demand_forecast", jobs.demand_forecast, jobs.DEMAND_FORECAST_SQL, ["city", "model"], [("avg_time_to_sell", 0.1)]),
    ("stock_scores", jobs.stock_scores, jobs.STOCK_SCORES_SQL, ["city", "model"],
     [("avg_time_to_sell", 0.1), ("stock_score", 0.001), ("turnover_score", 0.001)]),
    ("inventory_picks", jobs.inventory_picks, jobs.INVENTORY_PICKS_SQL, ["city", "pick"],
     [("avg_time_to_sell", 0.1), ("stock_score", 0.001)]),
    ("markdown_scenarios", jobs.markdown_scenarios, jobs.MARKDOWN_SCENARIOS_SQL, ["listing_id", "markdown"], None),
    ("best_markdown", jobs.best_markdown, jobs.BEST_MARKDOWN_SQL, ["title"], None),
    ("markdown_curve", jobs.markdown_curve, jobs.MARKDOWN_CURVE_SQL, ["title", "markdown"], None),
    ("markdown_recommendation", jobs.markdown_recommendation, jobs.MARKDOWN_RECOMMENDATION_SQL, ["title"], None),
]


@pytest.mark.parametrize("name,job,sql,keys,exempt", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, keys, exempt):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(sql, data_dir), keys, exempt=exempt)


LISTING_DDL = (
    "listing_id bigint, title string, price double, fuel string, engine double, city string, "
    "date_posted timestamp_ntz, time_to_sell double"
)


def _rows(spark, rows):
    return spark.createDataFrame(rows, LISTING_DDL)


def test_fast_movers_ties_share_a_rank(spark):
    day = dt.datetime(2025, 5, 6)
    rows = [(i, t, 1e6, "Petrol", 1300.0, "Lahore", day, d) for i, (t, d) in enumerate(
        [("A", 5.0), ("B", 5.0), ("C", 7.0), ("D", 9.0)])]
    got = market.fast_movers(_rows(spark, rows), top_n=2).orderBy("model_trim").collect()
    assert [(r.model_trim, r.rank) for r in got] == [("A", 1), ("B", 1), ("C", 2)]


def test_city_names_title_case_letter_runs(spark):
    # Made-up city spellings covering hyphens, dots, tabs, accents and null.
    df = spark.createDataFrame([("wah-kalan",), ("d.s.nagar",), (" ZARABAD\t",), ("nūrpur",), (None,), (" lahore ",)], "city string")
    got = dict(market.city_names(df).collect())
    assert got == {"wah-kalan": "Wah-Kalan", "d.s.nagar": "D.S.Nagar", " ZARABAD\t": "Zarabad", "nūrpur": "Nūrpur",
                   None: "Unknown", " lahore ": "Lahore"}


def test_price_sensitivity_golden_and_fallback(spark):
    day = dt.datetime(2025, 5, 6)
    rows = [(1, "A", 1e6, "Petrol", 1300.0, "X", day, 10.0), (2, "A", 2e6, "Petrol", 1300.0, "X", day, 20.0),
            (3, "A", 3e6, "Petrol", 1300.0, "X", day, 30.0)]
    got = market.price_sensitivity(_rows(spark, rows)).collect()
    # One eligible title only: the segments become fuels.
    assert {r.segment_by for r in got} == {"fuel"}
    assert sorted((r.price_change, r.predicted_days_to_sell) for r in got) == [("-5%", 19.0), ("0%", 20.0), ("5%", 21.0)]
    more = rows + [(4, "B", 1e6, "Diesel", 1.0, "X", day, 1.0), (5, "B", 2e6, "Diesel", 1.0, "X", day, 2.0),
                   (6, "C", 1e6, "Diesel", 1.0, "X", day, 3.0), (7, "C", 1e6, "Diesel", 1.0, "X", day, 3.0)]
    got = market.price_sensitivity(_rows(spark, more)).collect()
    assert {r.segment_by for r in got} == {"title"}
    # C has one distinct price and is skipped after the eligibility count.
    assert {r.segment for r in got} == {"A", "B"}
