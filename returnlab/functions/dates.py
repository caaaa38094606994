"""Date expressions: parsing, day differences, ages and calendar flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year in the account and customer ages is 7 * 52.25 = 365.75 days.
WEEKS_PER_YEAR = 52.25
# The busy season: 25 November to 30 December, as month * 100 + day.
HOLIDAY_START, HOLIDAY_END = 1125, 1230
# A birthday window opens 30 days before the birth date and closes 5 days after.
BIRTHDAY_BEFORE, BIRTHDAY_AFTER = 30, 5


def parse_date(c: Column | str, fmt: str) -> Column:
    """Text to date; ``?``, empty or malformed text gives null instead of an error."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, fmt)


def time_to_deliver(order: Column, delivery: Column) -> Column:
    """Days from order to delivery; null when negative or a date is missing."""
    d = F.datediff(delivery, order)
    return F.when(d >= 0, d)


def account_age(order: Column, created: Column) -> Column:
    """Account age in 365.75-day years, rounded to one decimal (half away from zero)."""
    return F.round(F.datediff(order, created) / F.lit(7.0) / F.lit(WEEKS_PER_YEAR), 1)


def customer_age(order: Column, born: Column, lo: int = 0, hi: int = 100) -> Column:
    """Whole 365.75-day years from birth to order; null outside ``lo..hi``."""
    age = F.floor(F.datediff(order, born) / F.lit(7.0) / F.lit(WEEKS_PER_YEAR)).cast("int")
    return F.when(age.between(lo, hi), age)


def month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def holiday_flag(order: Column, start: int = HOLIDAY_START, end: int = HOLIDAY_END) -> Column:
    return month_day(order).between(start, end).cast("int")


def birthday_flag(order: Column, born: Column, before: int = BIRTHDAY_BEFORE,
                  after: int = BIRTHDAY_AFTER) -> Column:
    """1 when the order falls from ``before`` days ahead of the birthday to ``after`` days past it.

    Both window ends are taken from the birth date itself; when the window
    wraps over New Year (``lo > hi``) either end suffices. Null birth gives null.
    """
    lo = month_day(F.date_sub(born, before))
    hi = month_day(F.date_add(born, after))
    md = month_day(order)
    inside = F.when(lo <= hi, (md >= lo) & (md <= hi)).otherwise((md >= lo) | (md <= hi))
    return F.when(born.isNotNull(), inside.cast("int"))
