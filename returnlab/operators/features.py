"""Per-line features: size, calendar, basket, order number, price deviation, indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates as D
from ..functions import sizes as S
from .joins import ENTITY_ROWS, broadcast_if_small

SIZE_FEATURE_COLUMNS = ["size_high_risk", "size_low_risk", "size_class", "size_letter",
                        "letter_size", "pants", "child_size", "shoe_dress"]
CALENDAR_COLUMNS = ["holiday_flag", "birthday_flag"]
BASKET_COLUMNS = ["num_items_in_order", "num_item_id", "order_id"]

#: Orders of a day that one task numbers at most.
CUSTOMERS_PER_BLOCK = 1_000_000

# Salutation indicators; "Mrs" is the baseline level.
SALUTATION_LEVELS = ["Mr", "Family", "Company"]


def with_size_features(df: DataFrame) -> DataFrame:
    size = F.col("size")
    cls = S.size_class(size)
    return df.withColumn("size_class", cls).withColumns({
        "size_high_risk": S.size_high_risk(size),
        "size_low_risk": S.size_low_risk(size),
        "size_letter": F.when(F.col("size_class") == "letter", F.upper(size)),
        "letter_size": S.class_indicator(F.col("size_class"), "letter"),
        "pants": S.class_indicator(F.col("size_class"), "pant"),
        "child_size": S.class_indicator(F.col("size_class"), "child"),
        "shoe_dress": S.class_indicator(F.col("size_class"), "shoe_dress"),
    })


def with_calendar_flags(df: DataFrame) -> DataFrame:
    od = F.col("order_date")
    return df.withColumns({
        "holiday_flag": D.holiday_flag(od),
        "birthday_flag": D.birthday_flag(od, F.col("date_of_birth")),
    })


def order_ids(lines: DataFrame) -> DataFrame:
    """Number the orders (customer, day) 1..n by order date, then customer id.

    Days are few (one row each), so their offsets come from a small window.
    A customer has one order a day, so a day's orders from a block of
    consecutive customer ids are at most as many as the block has ids; each
    block is numbered by itself, behind the blocks before it.
    """
    # Missing ids come first, as they do in the order of the orders.
    block = F.coalesce(F.expr(f"customer_id div {CUSTOMERS_PER_BLOCK}"), F.lit(-2**63))
    orders = lines.select("order_date", "customer_id").distinct().withColumn("_block", block)
    per_block = orders.groupBy("order_date", "_block").agg(F.count("*").alias("_n"))
    per_day = per_block.groupBy("order_date").agg(F.sum("_n").alias("_n"))
    # One row per calendar day: bounded by the length of the history.
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("order_date", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_day_offset"))
    earlier = Window.partitionBy("order_date").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(offsets, "order_date")
    position = F.row_number().over(Window.partitionBy("order_date", "_block").orderBy("customer_id"))
    return (orders.withColumn("_position", position).join(before, ["order_date", "_block"])
            .select("order_date", "customer_id",
                    (F.col("_day_offset") + F.col("_before") + F.col("_position")).cast("long").alias("order_id")))


def with_basket_counts(lines: DataFrame, counted: Column | None = None) -> DataFrame:
    """Lines per order (customer, day) and per (order, item). Where ``counted`` is given, other
    lines count nowhere and get nulls.

    Both windows share the (customer, day) partitioning: the three-key window
    is satisfied by the two-key hash partitioning, so there is one shuffle.
    A day of the reseller's orders is one basket, far below a third of the
    data, since its orders spread over the days.
    """
    order = Window.partitionBy("customer_id", "order_date")
    same_item = Window.partitionBy("customer_id", "order_date", "item_id")
    number = lambda w: F.count("*").over(w) if counted is None else F.when(counted, F.count_if(counted).over(w))
    df = lines.withColumn("num_items_in_order", number(order))
    return df.withColumn("num_item_id", number(same_item))


def with_basket_features(lines: DataFrame) -> DataFrame:
    """Basket counts and the order number; the order-number join reuses the (customer, day) partitioning."""
    return with_basket_counts(lines).join(order_ids(lines), ["customer_id", "order_date"], "left")


def item_mean_prices(lines: DataFrame) -> DataFrame:
    return lines.groupBy("item_id").agg(F.avg("price").alias("item_mean_price"))


def with_price_deviation(lines: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """price minus the item's mean price (the lines' own means unless given).

    The mean is an aggregate joined back, not a window over the item, so a
    hot item's lines are combined map-side and never land in one task.
    """
    m = item_mean_prices(lines) if means is None else means
    return (lines.join(broadcast_if_small(m, ENTITY_ROWS), "item_id", "left")
            .withColumn("dif_from_mean_price", F.col("price") - F.col("item_mean_price")))


def color_levels(lookup: DataFrame) -> list[str]:
    """Distinct colour families of the lookup, sorted (a handful of values)."""
    rows = lookup.filter(F.col("family").isNotNull()).select("family").distinct().collect()
    return sorted(r["family"] for r in rows)


def indicator_name(prefix: str, level: str) -> str:
    return f"{prefix}_{level.replace(' ', '_').lower()}"


def with_indicators(df: DataFrame, col: str, levels: list[str], prefix: str) -> DataFrame:
    """A 0/1 column per level; null or unmatched values give 0 everywhere."""
    return df.withColumns({
        indicator_name(prefix, lv): F.coalesce(F.col(col) == F.lit(lv), F.lit(False)).cast("int")
        for lv in levels
    })


def with_salutation_and_color_indicators(df: DataFrame, lookup: DataFrame) -> tuple[DataFrame, list[str]]:
    fam = color_levels(lookup)[1:]  # the alphabetically first family is the baseline
    out = with_indicators(df, "salutation", SALUTATION_LEVELS, "sal")
    out = with_indicators(out, "color", fam, "color")
    cols = [indicator_name("sal", s) for s in SALUTATION_LEVELS] + [indicator_name("color", f) for f in fam]
    return out, cols
