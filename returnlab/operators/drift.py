"""How far the lines to score have moved away from the lines that a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stats import ks_two_sample, melt

#: Values that differ less are equal: sums in another order end in other digits.
DIGITS = 6

COLUMNS = "feature string, level string, n_history long, n_batch long, history_share double, batch_share double, distance double"


def numeric_drift(both: DataFrame, features: list[str], side: str) -> DataFrame:
    """One row per feature: the largest distance between both sides' distribution functions.

    ``side`` is 0 for history and 1 for the batch. A feature without values has a row too.
    """
    long = melt(both, features, [side]).withColumn("value", F.round("value", DIGITS))
    every = both.sparkSession.createDataFrame([(f,) for f in features], "measure string")
    none = F.lit(None).cast("double")
    return F.broadcast(every).join(ks_two_sample(long, side), "measure", "left").select(
        F.col("measure").alias("feature"), F.lit(None).cast("string").alias("level"),
        F.coalesce("n0", F.lit(0)).alias("n_history"), F.coalesce("n1", F.lit(0)).alias("n_batch"),
        none.alias("history_share"), none.alias("batch_share"), F.col("d").alias("distance"))


def level_drift(both: DataFrame, features: list[str], side: str) -> DataFrame:
    """One row per feature and level found on either side: its share of the lines on each side."""
    long = both.select(side, F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features))).alias("x"))
    per = (long.select(side, "x.*").where("level is not null").groupBy("feature", "level")
           .agg(F.count_if(F.col(side) == 0).alias("_history"), F.count_if(F.col(side) == 1).alias("_batch")))
    # One row per feature.
    totals = per.groupBy("feature").agg(F.sum("_history").alias("n_history"), F.sum("_batch").alias("n_batch"))
    shares = per.join(F.broadcast(totals), "feature").withColumns({
        "history_share": F.try_divide("_history", "n_history"), "batch_share": F.try_divide("_batch", "n_batch")})
    return shares.withColumn("distance", F.abs(F.col("history_share") - F.col("batch_share")))


def feature_drift(history: DataFrame, batch: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Both kinds of features of two tables of lines that have the same columns; nulls are left out per feature."""
    one = [F.col(c).cast("double").alias(c) for c in numeric] + [F.col(c).cast("string").alias(c) for c in categorical]
    both = history.select(F.lit(0).alias("_side"), *one).unionByName(batch.select(F.lit(1).alias("_side"), *one))
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return numeric_drift(both, numeric, "_side").select(*names).unionByName(level_drift(both, categorical, "_side").select(*names))
