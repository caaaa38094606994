"""Running totals in a global order, without sending a group to one task.

ROC and lift curves, empirical distribution functions, K-S statistics, mid
ranks, trimmed means and order numbers all need "how many rows come before
this value". A window ordered over a whole group would put that group in a
single task. Instead:

1. the input is pre-aggregated to one row per (group, value) with counts;
2. each value gets an ordered bucket from approximate quantile boundaries of
   its group (derived from the value, so equal values share a bucket);
3. bucket totals (a small table) give each bucket's offset;
4. a window inside each (group, bucket) adds the running sum within it.

The result is exact; only the bucket sizes are approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_keys_null_safe

#: Distinct values of a group that one bucket is meant to hold.
VALUES_PER_BUCKET = 20_000

#: Quantiles looked up per group; as many of them become boundaries as its number of values asks for.
QUANTILES = 1000


def running_totals(df: DataFrame, by: list[str], order_col: str, sum_cols: list[str],
                   descending: bool = False, inclusive: bool = True,
                   per_bucket: int = VALUES_PER_BUCKET) -> DataFrame:
    """Add ``cum_<c>`` (running total of ``c`` up to and including each row's
    value, ties included) and ``total_<c>`` (group total) for each ``c``.

    ``df`` should hold one row per (group, value); rows sharing a value get
    the same running total. With ``inclusive=False`` the running total stops
    before the value (rows strictly earlier).
    """
    key = F.col(order_col).cast("double")
    key = -key if descending else key
    probs = [i / QUANTILES for i in range(1, QUANTILES)]
    with_key = df.withColumn("_rk", key)
    every = F.greatest(F.lit(1), F.floor(F.lit(QUANTILES * per_bucket) / F.greatest(F.lit(1), "_n")))
    bounds = with_key.groupBy(*by).agg(F.percentile_approx("_rk", probs, 10 * QUANTILES).alias("_q"), F.count("*").alias("_n")).select(
        *by, F.filter("_q", lambda x, i: (i + 1) % every == 0).alias("_bounds"))
    if by:
        # One row per group; adaptive execution broadcasts it once measured.
        b = join_keys_null_safe(with_key, bounds, by, "left")
    else:
        b = with_key.withColumn("_bounds", F.array(*map(F.lit, bounds.first()["_bounds"] or [])).cast("array<double>"))
    b = b.withColumn("_bucket", F.size(F.filter("_bounds", lambda x: x < F.col("_rk")))).drop("_bounds")

    btot = b.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    btot = btot.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_bt_{c}").over(whole).alias(f"total_{c}") for c in sum_cols],
    )
    j = join_keys_null_safe(b, btot, [*by, "_bucket"])
    inner = Window.partitionBy(*by, "_bucket").orderBy("_rk")
    if inclusive:
        frame = inner.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        cum = {f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(frame) for c in sum_cols}
    else:
        frame = inner.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        cum = {f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(frame) - F.sum(c).over(
            Window.partitionBy(*by, "_bucket", "_rk")) for c in sum_cols}
    out = j.withColumns(cum)
    return out.drop("_rk", "_bucket", *[f"_off_{c}" for c in sum_cols])


def quantile(q: float, value: str = "value", count: str = "c") -> Column:
    """Aggregate over a group of ``running_totals`` of ``count``: the value at share ``q``, between two values in proportion.

    Only the two values on either side are looked for, so no task holds a group's values.
    """
    at = (F.col(f"total_{count}") - 1) * F.lit(q)
    low, high = (F.min(F.when(F.col(f"cum_{count}") > k, F.col(value))) for k in (F.floor(at), F.ceil(at)))
    return low + F.max(at - F.floor(at)) * (high - low)


def value_counts(df: DataFrame, by: list[str], value: Column | str, counts: dict[str, Column]) -> DataFrame:
    """One row per (group, value) with the given count expressions."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*by, v.alias("value")).agg(*[e.alias(n) for n, e in counts.items()])
