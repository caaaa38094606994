"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlab.session import new_job_dir


def _attach_to_lowest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each neighbour to the lowest id that its node is linked with."""
    low = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id that links lead to) of every id in ``links`` (two
    long columns, a and b) other than the smallest ones themselves.

    Each round hooks all neighbours of an id to the lowest of them, first the higher
    ones, then the lower ones; the number of rounds grows with the logarithm of the
    longest chain. Links with a null or between an id and itself say nothing.
    """
    spark, folder = links.sparkSession, new_job_dir(links.sparkSession, "components")
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, step = None, 0
    while True:
        current.write.parquet(f"{folder}/{step}")
        stars = spark.read.parquet(f"{folder}/{step}")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state, step = now, step + 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = _attach_to_lowest(both, both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = _attach_to_lowest(higher, higher)
        current = (lower.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                   .unionByName(lower.select("a", F.col("low").alias("b"))).distinct())
