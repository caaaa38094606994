"""The model table: one row per delivered line with every feature the models use."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .clean import delivered
from .features import (with_basket_features, with_calendar_flags, with_price_deviation,
                       with_size_features)
from .profiles import risk_profiles, with_profiles

FEATURE_LINE_COLUMNS = [
    "order_item_id", "customer_id", "item_id", "manufacturer_id", "order_date", "color",
    "salutation", "state", "size", "price", "return_shipment", "time_to_deliver",
    "account_age", "customer_age", "size_high_risk", "size_low_risk", "size_class",
    "letter_size", "pants", "child_size", "shoe_dress", "holiday_flag", "birthday_flag",
    "num_items_in_order", "num_item_id", "order_id", "dif_from_mean_price", "num_cust_orders",
    "num_cust_returns", "cust_risk_flag", "num_item_orders", "num_item_returns", "item_risk_flag",
    "num_manuf_orders", "num_manuf_returns", "manuf_risk_flag",
]

# The twelve numeric measures the statistical reports describe and test.
MEASURES = [
    "price", "time_to_deliver", "account_age", "customer_age", "num_items_in_order",
    "num_item_id", "dif_from_mean_price", "num_cust_orders", "num_cust_returns",
    "num_item_orders", "num_item_returns", "num_manuf_returns",
]
# 0/1 flags tested against the label.
FLAGS = ["holiday_flag", "birthday_flag", "size_high_risk", "size_low_risk", "letter_size",
         "pants", "child_size", "shoe_dress", "cust_risk_flag"]

# Predictor sets of the return models.
FINAL = [
    "color", "time_to_deliver", "salutation", "account_age", "holiday_flag", "letter_size",
    "child_size", "shoe_dress", "size_high_risk", "size_low_risk", "dif_from_mean_price", "price",
    "num_items_in_order", "num_cust_orders", "num_cust_returns", "cust_risk_flag",
    "num_item_returns", "num_item_orders", "num_manuf_orders",
]
SCREEN = FINAL + ["state", "birthday_flag", "pants", "item_risk_flag", "num_manuf_returns",
                  "manuf_risk_flag", "customer_age"]
FULL = SCREEN[:-1]
TRIAL = [c for c in SCREEN if c not in ("size_high_risk", "size_low_risk", "num_items_in_order")]
FOREST8 = ["num_cust_returns", "num_item_returns", "num_manuf_returns", "dif_from_mean_price",
           "price", "num_cust_orders", "time_to_deliver", "letter_size"]
SVM9 = ["color", "time_to_deliver", "account_age", "customer_age", "holiday_flag", "birthday_flag",
        "num_items_in_order", "manuf_risk_flag", "item_risk_flag"]
NUMERIC17 = [c for c in FINAL if c not in ("color", "salutation")]
CATEGORICAL = {"color", "salutation", "state"}


def line_features(lines: DataFrame) -> DataFrame:
    """Row-level, basket and price features of (delivered) lines; no label needed."""
    # Prices first: their small side is broadcast, so the lines are shuffled once, by order.
    df = with_basket_features(with_price_deviation(lines))
    return with_calendar_flags(with_size_features(df))


def feature_lines(clean: DataFrame) -> DataFrame:
    """Delivered lines with all features; risk profiles over the same lines.

    Nothing is imputed: nulls stay null. The profiles include each line's own
    label, so this table suits description and screening; the return model
    re-learns profiles on training lines only.
    """
    d = delivered(clean)
    df = line_features(d)
    df = with_profiles(df, risk_profiles(d), "left")
    return df.select(*FEATURE_LINE_COLUMNS)


def with_split(lines: DataFrame, fraction: float = 0.7) -> DataFrame:
    """'train' for orders numbered up to floor(fraction x the largest order number), else 'test'."""
    top = lines.agg(F.max("order_id").alias("m")).first()["m"] or 0
    cut = math.floor(Decimal(str(fraction)) * top)
    return lines.withColumn("split", F.when(F.col("order_id") <= cut, "train").otherwise("test"))
