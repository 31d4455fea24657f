"""Market analysis jobs over the stored listing table of a data folder.

Each job is a function of ``(spark, data_dir)`` returning a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their names, as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import inventory, market, pricing
from lotwise.session import job_dir
from lotwise.sources.sinks import write_csv
from lotwise.sources.tables import read_table

# The hash that fills missing days to sell, in SQL: ((id mod 2^31) * 2654435761) mod 2^32.
_HASH = "((((listing_id % 2147483648) + 2147483648) % 2147483648) * 2654435761) % 4294967296"
_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
# City names: strip white space, then upper-case the first letter of every run of letters and lower-case the rest.
_CITY = (
    "coalesce(array_to_string(list_transform(regexp_extract_all("
    "regexp_replace({c}, '^[\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x{{85}}]+|[\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x{{85}}]+$', '', 'g'), "
    "'(\\p{{L}}+|\\P{{L}}+)'), "
    "lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''), 'Unknown')"
)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def fast_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three models by mean days to sell in each month of posting."""
    return market.fast_movers(listings(spark, data_dir))


FAST_MOVERS_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', date_posted) AS DATE) AS month, title AS model_trim,
         coalesce({_NN.format(c='time_to_sell')}, CAST(({_HASH}) % 61 AS DOUBLE)) AS days
  FROM car_listings WHERE date_posted IS NOT NULL AND title IS NOT NULL),
g AS (SELECT month, model_trim, avg(days) AS avg_time_to_sell, count(*) AS listings FROM r GROUP BY month, model_trim),
k AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY avg_time_to_sell) AS INTEGER) AS rank FROM g)
SELECT month, model_trim, avg_time_to_sell, listings, rank FROM k WHERE rank <= 3
"""


def fast_movers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three models per normalised city and month of posting."""
    return market.fast_movers(listings(spark, data_dir), by_city=True)


FAST_MOVERS_BY_CITY_SQL = f"""
WITH r AS (
  SELECT {_CITY.format(c='city')} AS city, CAST(date_trunc('month', date_posted) AS DATE) AS month, title AS model_trim,
         coalesce({_NN.format(c='time_to_sell')}, CAST(({_HASH}) % 61 AS DOUBLE)) AS days
  FROM car_listings WHERE date_posted IS NOT NULL AND title IS NOT NULL),
g AS (SELECT city, month, model_trim, avg(days) AS avg_time_to_sell, count(*) AS listings FROM r
      GROUP BY city, month, model_trim),
k AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY city, month ORDER BY avg_time_to_sell) AS INTEGER) AS rank FROM g)
SELECT city, month, model_trim, avg_time_to_sell, listings, rank FROM k WHERE rank <= 3
"""


def city_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored city name with its normalised form."""
    return market.city_names(listings(spark, data_dir))


CITY_NORMALISE_SQL = f"""
SELECT city, {_CITY.format(c='city')} AS city_norm FROM (SELECT DISTINCT city FROM car_listings)
"""


def fastest_titles_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean days to sell of the five fastest models on average."""
    return market.fastest_titles_trend(listings(spark, data_dir))


FASTEST_TITLES_TREND_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', date_posted) AS DATE) AS month, title, avg({_NN.format(c='time_to_sell')}) AS time_to_sell
  FROM car_listings WHERE date_posted IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2),
m2 AS (SELECT * FROM m WHERE time_to_sell > 0),
t AS (SELECT title FROM m2 GROUP BY title ORDER BY avg(time_to_sell), title LIMIT 5)
SELECT month, title, time_to_sell FROM m2 WHERE title IN (SELECT title FROM t)
"""


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted days to sell per model after a 5% price cut or rise."""
    return market.price_sensitivity(listings(spark, data_dir))


# Written for the usual case of at least three eligible titles; the fuel fallback is checked by unit tests.
PRICE_SENSITIVITY_SQL = f"""
WITH r AS (
  SELECT title AS segment, price, coalesce({_NN.format(c='time_to_sell')}, CAST(({_HASH}) % 51 AS DOUBLE)) AS days
  FROM car_listings WHERE price IS NOT NULL AND NOT isnan(price) AND title IS NOT NULL),
f AS (SELECT segment, regr_slope(days, price) AS b, avg(price) AS mp, avg(days) AS md FROM r
      GROUP BY segment HAVING count(*) >= 2 AND min(price) < max(price)),
p AS (SELECT * FROM (VALUES ('-5%', -0.05), ('0%', 0.0), ('5%', 0.05)) AS v(price_change, p))
SELECT 'title' AS segment_by, segment, price_change, round(md + b * mp * p, 2) AS predicted_days_to_sell FROM f, p
"""


def sensitivity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price sensitivity as one row per model with a column per price change."""
    return market.sensitivity_matrix(market.price_sensitivity(listings(spark, data_dir)))


SENSITIVITY_MATRIX_SQL = f"""
SELECT segment,
       max(predicted_days_to_sell) FILTER (price_change = '-5%') AS "-5%",
       max(predicted_days_to_sell) FILTER (price_change = '0%') AS "0%",
       max(predicted_days_to_sell) FILTER (price_change = '5%') AS "5%"
FROM ({PRICE_SENSITIVITY_SQL}) GROUP BY segment
"""


def largest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten models with the most priced listings."""
    return market.largest_segments(listings(spark, data_dir))


LARGEST_SEGMENTS_SQL = """
SELECT title, count(*) AS listings FROM car_listings
WHERE price IS NOT NULL AND NOT isnan(price) AND title IS NOT NULL
GROUP BY title ORDER BY listings DESC, title LIMIT 10
"""


def days_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days to sell of the first thirty models alphabetically, valid prices only."""
    return market.days_by_title(listings(spark, data_dir))


DAYS_BY_TITLE_SQL = """
SELECT title, avg(time_to_sell) AS time_to_sell FROM car_listings
WHERE title IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 100000
  AND time_to_sell IS NOT NULL AND NOT isnan(time_to_sell)
GROUP BY title ORDER BY title LIMIT 30
"""


def popular_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and model pairs with at least three stored listings."""
    return market.popular_pairs(listings(spark, data_dir))


POPULAR_PAIRS_SQL = """
SELECT city, title, count(*) AS count FROM car_listings
WHERE city IS NOT NULL AND title IS NOT NULL GROUP BY city, title HAVING count(*) >= 3
"""


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stored model titles."""
    return market.distinct_titles(listings(spark, data_dir))


DISTINCT_TITLES_SQL = "SELECT DISTINCT title FROM car_listings WHERE title IS NOT NULL"


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counts before and after each analysis's support filter."""
    return market.coverage_counts(listings(spark, data_dir))


COVERAGE_COUNTS_SQL = """
WITH fm AS (SELECT count(*) AS n FROM car_listings WHERE date_posted IS NOT NULL AND title IS NOT NULL
            GROUP BY date_trunc('month', date_posted), title),
pr AS (SELECT count(*) AS n FROM car_listings
       WHERE date_posted IS NOT NULL AND title IS NOT NULL AND city IS NOT NULL GROUP BY city, title),
sg AS (SELECT count(*) AS n FROM car_listings WHERE price IS NOT NULL AND NOT isnan(price) AND title IS NOT NULL
       GROUP BY title)
SELECT (SELECT count(*) FROM fm) AS fm_groups, (SELECT count(*) FROM fm WHERE n >= 1) AS fm_groups_kept,
       (SELECT count(*) FROM pr) AS pairs, (SELECT count(*) FROM pr WHERE n >= 5) AS pairs_5_plus,
       (SELECT count(*) FROM pr WHERE n < 5) AS pairs_under_5,
       (SELECT count(*) FROM sg) AS title_segments, (SELECT count(*) FROM sg WHERE n >= 2) AS eligible_segments
"""


def weekly_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly listing counts and mean prices per city, above the junk-price floor."""
    return market.weekly_market_series(listings(spark, data_dir))


WEEKLY_MARKET_SERIES_SQL = """
SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week, city, count(*) AS listings, avg(price) AS avg_price
FROM car_listings
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 100000 AND date_posted IS NOT NULL AND city IS NOT NULL
GROUP BY 1, 2
"""


def weekly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean price per city with no price floor."""
    return market.weekly_price_series(listings(spark, data_dir))


WEEKLY_PRICE_SERIES_SQL = """
SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week, city, avg(price) AS avg_price
FROM car_listings WHERE price IS NOT NULL AND NOT isnan(price) AND date_posted IS NOT NULL AND city IS NOT NULL
GROUP BY 1, 2
"""


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's listing count per city and model from a straight-line fit."""
    return inventory.demand_forecast(listings(spark, data_dir))


DEMAND_FORECAST_SQL = """
WITH m AS (
  SELECT city, title, date_trunc('month', date_posted) AS month, count(*) AS y,
         sum(CASE WHEN isnan(time_to_sell) THEN NULL ELSE time_to_sell END) AS ds,
         count(CASE WHEN isnan(time_to_sell) THEN NULL ELSE time_to_sell END) AS dn
  FROM car_listings WHERE date_posted IS NOT NULL AND title IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2, 3),
x AS (SELECT *, row_number() OVER (PARTITION BY city, title ORDER BY month) - 1 AS x FROM m),
p AS (SELECT city, title, count(*) AS n, sum(y) AS sy, sum(x * y) AS sxy, sum(ds) AS ds, sum(dn) AS dn
      FROM x GROUP BY city, title HAVING count(*) >= 2)
SELECT city, title AS model,
       greatest(CAST(6 * sxy - 2 * (n - 1) * sy AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE), 0.0) AS forecasted_demand,
       CASE WHEN dn > 0 THEN round_even(ds / dn, 1) END AS avg_time_to_sell
FROM p
"""


def stock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand, turnover and stock scores of every city and model."""
    return inventory.stock_scores(inventory.demand_forecast(listings(spark, data_dir)))


STOCK_SCORES_SQL = f"""
WITH f AS ({DEMAND_FORECAST_SQL}),
s AS (SELECT *, forecasted_demand / nullif((SELECT max(forecasted_demand) FROM f), 0) AS demand_score,
             1 - avg_time_to_sell / nullif((SELECT max(avg_time_to_sell) FROM f), 0) AS turnover_score FROM f)
SELECT city, model, forecasted_demand, avg_time_to_sell, demand_score, turnover_score,
       round_even(0.6 * demand_score + 0.4 * turnover_score, 3) AS stock_score FROM s
"""


def inventory_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five models to stock in each city."""
    return inventory.inventory_picks(stock_scores(spark, data_dir))


INVENTORY_PICKS_SQL = f"""
WITH s AS ({STOCK_SCORES_SQL}),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY stock_score DESC NULLS LAST, model) AS INTEGER) AS pick
      FROM s)
SELECT city, pick, model, forecasted_demand, avg_time_to_sell, stock_score FROM k WHERE pick <= 5
"""


def markdown_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five markdown scenarios per listing with profit and margin against the dealer's cost."""
    return pricing.markdown_scenarios(listings(spark, data_dir))


MARKDOWN_SCENARIOS_SQL = """
WITH r AS (SELECT listing_id, title, price, time_to_sell, CASE WHEN isnan(cost_basis) THEN NULL ELSE cost_basis END AS cost
           FROM car_listings
           WHERE price IS NOT NULL AND NOT isnan(price) AND time_to_sell IS NOT NULL AND NOT isnan(time_to_sell)
             AND price > 100000),
m AS (SELECT * FROM (VALUES (0.0), (0.05), (0.10), (0.15), (0.20)) AS v(m))
SELECT listing_id, title, price AS original_price, CAST(m AS DOUBLE) AS markdown,
       price * (1 - CAST(m AS DOUBLE)) AS new_price,
       time_to_sell * ((1 - CAST(m AS DOUBLE)) * (1 - CAST(m AS DOUBLE))) AS simulated_sell_time,
       price * (1 - CAST(m AS DOUBLE)) - cost AS profit,
       CASE WHEN cost IS NULL THEN NULL WHEN price * (1 - CAST(m AS DOUBLE)) <= 0 THEN 0.0
            ELSE (price * (1 - CAST(m AS DOUBLE)) - cost) / (price * (1 - CAST(m AS DOUBLE))) END AS margin
FROM r, m
"""

def best_markdown(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The best-margin markdown per model that sells within thirty days, also saved as CSV."""
    best = pricing.best_markdown(pricing.markdown_scenarios(listings(spark, data_dir)))
    write_csv(best, f"{out_dir or job_dir(spark, 'best_markdown')}/best_markdown")
    return best


BEST_MARKDOWN_SQL = f"""
WITH s AS ({MARKDOWN_SCENARIOS_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY margin DESC, listing_id, markdown) AS rn
      FROM s WHERE simulated_sell_time <= 30 AND margin IS NOT NULL AND title IS NOT NULL)
SELECT listing_id, title, original_price, markdown, new_price, simulated_sell_time, profit, margin FROM k WHERE rn = 1
"""


def markdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days to sell and margin per model for markdowns of 0 to 15 percent in six steps."""
    return pricing.markdown_curve(listings(spark, data_dir))


MARKDOWN_CURVE_SQL = """
WITH r AS (SELECT title, price, time_to_sell, cost_basis FROM car_listings
           WHERE listing_id IS NOT NULL AND title IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
             AND mileage IS NOT NULL AND NOT isnan(mileage) AND fuel IS NOT NULL AND engine IS NOT NULL
             AND NOT isnan(engine) AND transmission IS NOT NULL AND city IS NOT NULL AND last_updated IS NOT NULL
             AND year IS NOT NULL AND date_posted IS NOT NULL AND status IS NOT NULL AND time_to_sell IS NOT NULL
             AND NOT isnan(time_to_sell) AND cost_basis IS NOT NULL AND NOT isnan(cost_basis) AND price > 100000),
m AS (SELECT * FROM (VALUES (0.0), (3.0), (6.0), (9.0), (12.0), (15.0)) AS v(m))
SELECT title, CAST(m AS DOUBLE) AS markdown,
       avg(time_to_sell * ((1 - CAST(m AS DOUBLE) / 100) * (1 - CAST(m AS DOUBLE) / 100))) AS avg_sell_time,
       avg((price * (1 - CAST(m AS DOUBLE) / 100) - cost_basis) / (price * (1 - CAST(m AS DOUBLE) / 100)) * 100)
         AS avg_margin
FROM r, m GROUP BY title, m
"""


def markdown_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The markdown step per model with the best mean margin that sells within thirty days on average."""
    return pricing.markdown_recommendation(pricing.markdown_curve(listings(spark, data_dir)))


MARKDOWN_RECOMMENDATION_SQL = f"""
WITH c AS ({MARKDOWN_CURVE_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY avg_margin DESC, markdown) AS rn
      FROM c WHERE avg_sell_time <= 30)
SELECT title, markdown, avg_sell_time, avg_margin FROM k WHERE rn = 1
"""
