"""Data-quality audits: key checks, dependency and consistency violations, missing values.

Each audit is one or two aggregations over the lines; the outputs are small
report tables (one row per column, per offending key or per pattern).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import (binom_p_udf, cp_high_udf, cp_low_udf, nan_to_null, t_p_udf)
from .joins import scalars


def key_check(raw: DataFrame, key: str = "order_item_id") -> tuple[DataFrame, DataFrame]:
    """(one-row summary, offending ids with their row counts) for a line key."""
    per = raw.groupBy(key).agg(F.count("*").alias("n_rows"))
    summary = per.agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count("*").cast("long").alias("n_distinct_ids"),
        F.min(key).cast("long").alias("min_id"),
        F.max(key).cast("long").alias("max_id"),
        F.count_if(F.col("n_rows") > 1).cast("long").alias("n_repeated_ids"),
    ).withColumn("n_extra_rows", F.col("n_rows") - F.col("n_distinct_ids")).withColumns({
        "is_unique": (F.col("n_extra_rows") == 0).cast("int"),
        "is_dense": F.coalesce(F.col("max_id") - F.col("min_id") + 1 == F.col("n_distinct_ids"),
                               F.lit(False)).cast("int"),
    })
    offenders = per.filter(F.col("n_rows") > 1)
    return summary, offenders


def dependency_violations(lines: DataFrame, key: str = "item_id", dependent: str = "manufacturer_id",
                          label: str = "return_shipment") -> DataFrame:
    """Keys with more than one distinct ``dependent`` value, with all their lines' return rate."""
    per_pair = lines.groupBy(key, dependent).agg(F.count("*").alias("_n"), F.sum(label).alias("_r"))
    return (per_pair.groupBy(key)
            .agg(F.count(dependent).alias("n_manufacturers"), F.sum("_n").alias("n_lines"),
                 F.sum("_r").cast("long").alias("n_returned"))
            .filter(F.col("n_manufacturers") > 1)
            .withColumn("return_rate", F.col("n_returned") / F.col("n_lines")))


def attribute_consistency(lines: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per (key, attribute): distinct non-null values, lines and null lines; keep varying or all-null."""
    long = lines.select(key, F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attrs
    ])).alias("_a")).select(key, "_a.attribute", "_a.value")
    per_value = long.groupBy(key, "attribute", "value").agg(F.count("*").alias("_n"))
    per = per_value.groupBy(key, "attribute").agg(
        F.count("value").alias("n_values"), F.sum("_n").alias("n_lines"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("n_null_lines"))
    status = (F.when(F.col("n_values") > 1, F.lit("varies"))
              .when(F.col("n_null_lines") == F.col("n_lines"), F.lit("all_null")))
    return (per.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(key, "attribute", "status", "n_values", "n_lines", "n_null_lines"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows where it is null, and all rows."""
    cols = df.columns
    one = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_null"),
                 F.col("_rows").cast("long").alias("n_rows")) for c in cols
    ])).alias("r")).select("r.*")


def missing_patterns(df: DataFrame, cols: list[str]) -> DataFrame:
    flags = {f"miss_{c}": F.col(c).isNull().cast("int") for c in cols}
    out = df.select(*[e.alias(n) for n, e in flags.items()]).groupBy(*flags).agg(
        F.count("*").alias("n_lines"))
    return out.withColumn("n_missing", reduce(lambda a, b: a + b, [F.col(n) for n in flags]).cast("int"))


def level_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols
    ])).alias("_a")).select("_a.*")
    return long.filter(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count("*").alias("n_lines"))


def column_profile(df: DataFrame, numeric: list[str], dates: list[str], text: list[str]) -> DataFrame:
    """Missing count, min, quartiles, mean, max (numbers and dates as day numbers); levels for text.

    Quantiles come from counts per distinct value (``percentile`` with a
    frequency), so each column's state is one count per distinct value.
    """
    num_cols = [(c, "number", F.col(c).cast("double")) for c in numeric] + \
               [(c, "date", F.unix_date(F.col(c)).cast("double")) for c in dates]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("kind"), e.alias("v")) for c, k, e in num_cols
    ])).alias("_a")).select("_a.*")
    per_value = long.groupBy("column_name", "kind", "v").agg(F.count("*").alias("_n"))
    qs = [0.25, 0.5, 0.75]
    nums = per_value.groupBy("column_name", "kind").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("n_null"),
        F.min("v").alias("min"),
        F.percentile(F.col("v"), qs, F.col("_n")).alias("_q"),
        (F.sum(F.col("v") * F.col("_n")) / F.sum(F.when(F.col("v").isNotNull(), F.col("_n")))).alias("mean"),
        F.max("v").alias("max"),
    ).select("column_name", "kind", "n_null", "min", F.col("_q")[0].alias("q1"),
             F.col("_q")[1].alias("median"), "mean", F.col("_q")[2].alias("q3"), "max",
             F.lit(None).cast("long").alias("n_levels"))
    tlong = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in text
    ])).alias("_a")).select("_a.*")
    per_level = tlong.groupBy("column_name", "level").agg(F.count("*").alias("_n"))
    texts = per_level.groupBy("column_name").agg(
        F.sum(F.when(F.col("level").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("n_null"),
        F.count("level").cast("long").alias("n_levels"),
    ).select("column_name", F.lit("text").alias("kind"), "n_null",
             *[F.lit(None).cast("double").alias(c) for c in ("min", "q1", "median", "mean", "q3", "max")],
             "n_levels")
    return nums.unionByName(texts)


def missingness_bias(lines: DataFrame, segments: dict[str, object], label: str = "return_shipment") -> DataFrame:
    """Per segment: lines, returns and rate, with an exact binomial test against the
    overall rate and a Welch test against all lines (segment included).

    ``segments`` maps a name to a boolean Column. One pass of conditional sums;
    the tests then run on one row per segment.
    """
    y = F.col(label).cast("double")
    aggs = [F.count(label).alias("_n_all"), F.sum(y).alias("_s_all"), F.var_samp(y).alias("_v_all")]
    for name, cond in segments.items():
        aggs += [F.count_if(cond).alias(f"{name}__n"), F.sum(F.when(cond, y)).alias(f"{name}__s"),
                 F.var_samp(F.when(cond, y)).alias(f"{name}__v")]
    one = scalars(lines.agg(*aggs))
    rows = []
    n_all, s_all, v_all = one["_n_all"], one["_s_all"], one["_v_all"]
    for name in segments:
        n = one[f"{name}__n"] or 0
        if n == 0:
            continue
        rows.append((name, int(n), int(one[f"{name}__s"] or 0), one[f"{name}__v"], int(n_all),
                     float(s_all), v_all))
    spark = lines.sparkSession
    df = spark.createDataFrame(rows, "segment string, n_lines long, n_returned long, v_s double, "
                                     "n_a long, s_a double, v_a double")
    p0 = F.col("s_a") / F.col("n_a")
    a = F.col("v_s") / F.col("n_lines")
    b = F.col("v_a") / F.col("n_a")
    se = F.sqrt(a + b)
    t = F.when(se > 0, (F.col("n_returned") / F.col("n_lines") - p0) / se)
    dfree = F.when((F.col("n_lines") > 1) & (se > 0), (a + b) * (a + b) / (
        a * a / (F.col("n_lines") - 1) + b * b / (F.col("n_a") - 1)))
    return df.select(
        "segment", "n_lines", "n_returned",
        (F.col("n_returned") / F.col("n_lines")).alias("rate"),
        nan_to_null(binom_p_udf("n_returned", "n_lines", p0)).alias("binom_p"),
        nan_to_null(cp_low_udf("n_returned", "n_lines")).alias("ci_low"),
        nan_to_null(cp_high_udf("n_returned", "n_lines")).alias("ci_high"),
        t.alias("welch_t"), dfree.alias("welch_df"),
    ).withColumn("welch_p", nan_to_null(t_p_udf("welch_t", "welch_df")))
