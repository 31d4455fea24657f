"""Used-car marketplace analytics on Spark.

The package turns stored crawl snapshots, result pages and side feeds (fuel prices, production reports, vehicle
registrations) into typed tables, tracks listings across daily snapshots to infer sales, and computes market
analyses (fast movers, price sensitivity, inventory picks, segments, forecasts and markdowns) as DataFrame plans.

Layout:

- ``functions``: column expressions (text parsing, hashing, calendar buckets, rounding).
- ``sources``: table readers, HTML and cell-grid extraction, CSV and table sinks.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs over a folder of tables, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
