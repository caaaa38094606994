"""Size expressions: risk flags and the size class of the shop's free-text sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sizes with a high return rate, and the text of items sold without a size.
HIGH_RISK_SIZES = ["40", "41", "42"]
LOW_RISK_SIZE = "unsized"

# Numeric size ranges: trouser codes above 2900, children's sizes 50 to 188,
# shoe and dress sizes 1 to 20. Everything else is "other".
PANT_ABOVE = 2900
CHILD_RANGE = (50, 188)
SHOE_DRESS_RANGE = (1, 20)

SIZE_CLASSES = ["letter", "pant", "child", "shoe_dress", "other"]


def size_high_risk(size: Column) -> Column:
    return F.coalesce(size.isin(HIGH_RISK_SIZES), F.lit(False)).cast("int")


def size_low_risk(size: Column) -> Column:
    return F.coalesce(size == F.lit(LOW_RISK_SIZE), F.lit(False)).cast("int")


def size_class(size: Column) -> Column:
    """``letter`` when the size starts with a letter; numeric classes by value; else ``other``.

    Only digits with an optional decimal part count as a number, so ``10+``,
    ``75B`` and ``38/40`` are ``other``. A null size has no class.
    """
    numeric = size.rlike(r"^[0-9]+(\.[0-9]+)?$")
    v = size.try_cast("double")
    return (
        F.when(size.isNull(), F.lit(None).cast("string"))
        .when(size.rlike(r"^[A-Za-z]"), F.lit("letter"))
        .when(numeric & (v > PANT_ABOVE), F.lit("pant"))
        .when(numeric & v.between(*CHILD_RANGE), F.lit("child"))
        .when(numeric & v.between(*SHOE_DRESS_RANGE), F.lit("shoe_dress"))
        .otherwise(F.lit("other"))
    )


def class_indicator(cls: Column, name: str) -> Column:
    return F.coalesce(cls == F.lit(name), F.lit(False)).cast("int")
