"""Cleaning: colour families, sentinel values to null, and per-line derived dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates as D
from .joins import attach_small

# Text the shop writes when the customer gave no salutation.
SALUTATION_MISSING = "not reported"


def recode_colors(lines: DataFrame, lookup: DataFrame, col: str = "color") -> DataFrame:
    """Replace each raw colour by its family from the lookup.

    The match is exact (case and spaces matter). A matched row whose family is
    missing gives null; a colour the lookup lacks passes through unchanged.
    The lookup is a fixed table of a few dozen rows, so it is broadcast.
    """
    lk = lookup.select(F.col("raw_color").alias("_raw"), F.col("family").alias("_family"),
                       F.lit(True).alias("_matched"))
    joined = attach_small(lines, lk, lines[col] == lk["_raw"], how="left")
    return joined.withColumn(
        col, F.when(F.col("_matched"), F.col("_family")).otherwise(F.col(col))
    ).drop("_raw", "_family", "_matched")


def null_sentinels(df: DataFrame, sentinels: dict[str, list[str]]) -> DataFrame:
    """Turn placeholder texts into nulls, e.g. ``{"salutation": ["not reported"]}``."""
    return df.withColumns({c: F.when(~F.col(c).isin(v), F.col(c)) for c, v in sentinels.items()})


def clean_lines(typed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cleaned lines: colour families, missing salutation, delivery time and ages.

    Works on history and batch lines alike; undelivered lines stay.
    """
    df = recode_colors(typed, lookup)
    df = null_sentinels(df, {"salutation": [SALUTATION_MISSING]})
    od, dd = F.col("order_date"), F.col("delivery_date")
    return df.withColumns({
        "time_to_deliver": D.time_to_deliver(od, dd),
        "account_age": D.account_age(od, F.col("creation_date")),
        "customer_age": D.customer_age(od, F.col("date_of_birth")),
    })


def delivered(df: DataFrame) -> DataFrame:
    """Lines with a delivery date; undelivered lines never enter profiles or models."""
    return df.filter(F.col("delivery_date").isNotNull())


def undelivered(df: DataFrame) -> DataFrame:
    return df.filter(F.col("delivery_date").isNull())


def complete_cases(df: DataFrame, cols: list[str], invert: bool = False) -> DataFrame:
    """Rows with no null in ``cols`` (or, inverted, those with at least one)."""
    if invert:
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        return df.filter(cond)
    return df.dropna(subset=cols)
