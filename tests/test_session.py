from __future__ import annotations

from pyspark.sql import functions as F

from lotwise.session import dealt_out


def test_rows_of_one_row_group_are_dealt_out_over_all_cores(spark, scratch):
    spark.range(200_000).coalesce(1).write.parquet(f"{scratch}/rows")
    most = lambda df: df.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]
    size, cores = "spark.sql.files.maxPartitionBytes", spark.sparkContext.defaultParallelism
    before = spark.conf.get(size)
    spark.conf.set(size, 10_000)
    try:
        rows = spark.read.parquet(f"{scratch}/rows")
        assert rows.rdd.getNumPartitions() >= cores and most(rows) == 200_000  # many pieces, all but one of them empty
        assert most(dealt_out(rows)) <= 200_000 / cores * 1.1
    finally:
        spark.conf.set(size, before)
