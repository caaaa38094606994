"""What was known of a key before a day, and what came after it.

All functions first reduce the lines to one row per key and day. A key then has at most as
many rows as the calendar has days, however many lines a reseller or a popular item has,
so ordering them by day is cheap and no task holds a key's lines. Lines of one day never
count for each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_keys_null_safe

DAY = "order_date"


def _by_day(*keys: str):
    return Window.partitionBy(*keys).orderBy(F.unix_date(DAY))


def _earlier(*keys: str):
    return _by_day(*keys).rangeBetween(Window.unboundedPreceding, -1)


def earlier_record(lines: DataFrame, key: str, n: str, rate: str, label: str = "return_shipment") -> DataFrame:
    """``lines`` with the number and the return rate of the same key's lines of earlier days."""
    daily = lines.groupBy(key, DAY).agg(F.count("*").alias("_n"), F.sum(label).alias("_returned"))
    before = daily.select(key, DAY, F.coalesce(F.sum("_n").over(_earlier(key)), F.lit(0)).alias(n),
                          (F.sum("_returned").over(_earlier(key)) / F.sum("_n").over(_earlier(key))).alias(rate))
    return join_keys_null_safe(lines, before, [key, DAY], "left")


def with_usual_value(daily: DataFrame, keys: list[str], value: str, n: str, usual: str) -> DataFrame:
    """Add the value that a key had most often on earlier days; ties go to the value first in byte order.

    ``daily`` has one row per key, value and day with its number of lines ``n``. Counts only grow,
    so the highest count that any value has reached so far belongs to the most frequent one.
    """
    so_far = daily.withColumn("_so_far", F.sum(n).over(_by_day(*keys, value).rowsBetween(Window.unboundedPreceding, 0)))
    best = F.min(F.struct(-F.col("_so_far"), F.col(value).alias("value"))).over(_earlier(*keys))
    return so_far.withColumn(usual, best["value"]).drop("_so_far")


def later_lows(lines: DataFrame, key: str, value: str, days: int) -> DataFrame:
    """Per key and day: ``later``, the lowest ``value`` of each of the next ``days`` days with a line (day, low)."""
    daily = lines.groupBy(key, DAY).agg(F.min(value).alias("low"))
    window = _by_day(key).rangeBetween(1, days)
    return daily.select(key, DAY, F.collect_list(F.struct(F.col(DAY).alias("day"), "low")).over(window).alias("later"))


def recent_sum(column: str, key: str, rows: int) -> Column:
    """Sum over a key's latest ``rows`` rows by day, the present one included."""
    return F.sum(column).over(_by_day(key).rowsBetween(1 - rows, 0))
