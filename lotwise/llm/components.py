"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import shared_root


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, where it outlives its executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def connected(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component: columns ``node`` and ``root``.

    ``links`` has two bigint columns, ``a`` and ``b``, in any order and with repeats. Nodes without links to others do
    not appear. Each round points the larger neighbours of a node at its smallest neighbour, then the smaller ones, until
    every component is a star around its smallest node; the number of rounds grows with the logarithm of its diameter.
    """
    stars = settle(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    )
    state = None
    while True:
        # Adding up the hashes of all rows tells whether a round changed any.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return stars
        state = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        outer = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        outer = outer.distinct()
        least = outer.groupBy("node").agg(F.min("root").alias("least"))
        inner = outer.join(least, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root"),
        )
        stars = settle(inner.distinct())
