"""A keyed table is updated in part."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lotwise.sources import sinks
from lotwise.sources.keyed import KeyedTable

SCHEMA = "id bigint, price double, cost double"


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/rows") for f in names if f.endswith(".parquet")}


def test_a_write_leaves_other_ranges_alone(spark, scratch):
    base = {i: (i, float(i), 1.0) for i in range(-50, 1000)}
    table = KeyedTable(spark, f"{scratch}/t", spark.createDataFrame([*base.values()], SCHEMA), "id", range_rows=100)
    write = lambda rows: table.upsert(spark.createDataFrame(rows, "id bigint, price double"), not_null=["price"], keep=["cost"])
    content = lambda: {r.id: tuple(r) for r in table.read().collect()}
    assert content() == base
    refused = write([(7, 70.0), (8, None), (2000, 1.0)])
    assert [r.id for r in refused.collect()] == [8]
    base |= {7: (7, 70.0, 1.0), 2000: (2000, 1.0, None)}
    assert content() == base
    first, places = files(f"{scratch}/t"), table.manifest()
    write([(7, 70.0), (-3, -3.0), (2000, 1.0)])  # equal to what is stored
    assert (len(table.versions()), files(f"{scratch}/t")) == (1, first)
    write([(7, 71.0), (2001, 2.0)])
    base |= {7: (7, 71.0, 1.0), 2001: (2001, 2.0, None)}
    assert content() == base
    now = table.manifest()
    assert {b for b in now if now[b] != places.get(b)} == {0, 20} and len(now) == len(places) == 12
    assert {f: t for f, t in files(f"{scratch}/t").items() if f in first} == first


def test_an_empty_table_grows(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", spark.createDataFrame([], SCHEMA), "id")
    table.upsert(spark.createDataFrame([], "id bigint, price double"), not_null=[], keep=["cost"])
    assert table.read().count() == 0
    table.upsert(spark.createDataFrame([(1, 2.0)], "id bigint, price double"), not_null=[], keep=["cost"])
    assert [tuple(r) for r in table.read().collect()] == [(1, 2.0, None)]


def test_folders_are_written_without_sorting_the_rows_first(spark, scratch):
    spark.sql(f"CREATE TABLE by_run (id BIGINT, run BIGINT) USING parquet PARTITIONED BY (run) LOCATION '{scratch}/by_run'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO by_run SELECT id, id % 3 AS run FROM range(9)").first()[0]
    try:
        assert "Sort" in plan()
        with sinks.open_folders(spark):
            assert "Sort" not in plan()
        assert "Sort" in plan()
    finally:
        spark.sql("DROP TABLE by_run")
    rows = spark.range(300).select("id", (F.col("id") % 3).alias("run")).coalesce(1)
    with sinks.open_folders(spark, most=2):  # the third folder's rows are sorted after all
        rows.write.partitionBy("run").parquet(f"{scratch}/rows")
    found = spark.read.parquet(f"{scratch}/rows")
    assert sorted(tuple(r) for r in found.select("id", "run").collect()) == [(i, i % 3) for i in range(300)]
