"""Jobs over order lines: ingest, cleaning, row and basket features, profiles.

Every function takes ``(spark, data_dir)`` and returns a DataFrame whose
columns are the job's published output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.clean import delivered
from ..operators.features import (SIZE_FEATURE_COLUMNS, item_mean_prices, order_ids,
                                  with_basket_features, with_calendar_flags,
                                  with_salutation_and_color_indicators, with_size_features)
from ..functions.dates import customer_age
from ..operators.impute import impute_chained, patch_imputed
from ..operators.joins import combine_profiles, scalars
from ..operators.model_table import FEATURE_LINE_COLUMNS, line_features, with_split
from ..operators.profiles import (attach_training_profiles, cold_start_defaults,
                                  customer_return_profile, customer_size_modes,
                                  duplicate_item_returns as dup_returns,
                                  entity_rates, item_price_profile as price_profile,
                                  returns_by_item_price as item_price_returns,
                                  risk_cutoffs as cutoffs, risk_profiles as profiles,
                                  with_profiles)
from ..operators.sampling import hashed_sample, imputation_pool_ids
from ..session import apply_runtime_conf, new_job_dir
from ..sources.ingest import (HISTORY_COLUMNS, color_lookup, distinct_rows, ingest_batch_to,
                              ingest_history_to)
from ..sources.tables import read_table
from .common import (CLEAN_LINES_CTE, DELIVERED_CTE, SIZE_CLASS_SQL, batch_lines, delivered_history,
                     history_features, history_lines)

CLEAN_COLUMNS = HISTORY_COLUMNS + ["time_to_deliver", "account_age", "customer_age"]


def ingest_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and validate the raw history; write typed rows and quarantine; return the typed table."""
    apply_runtime_conf(spark)
    report = ingest_history_to(spark, data_dir, new_job_dir(spark, "ingest_order_history"))
    return spark.read.parquet(report.typed_path)


def ingest_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the batch of new lines, keep each line's first delivery, write and return it."""
    apply_runtime_conf(spark)
    report = ingest_batch_to(spark, data_dir, new_job_dir(spark, "ingest_order_batch"))
    return spark.read.parquet(report.typed_path)


def load_color_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return color_lookup(spark, data_dir)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_lines(spark, data_dir).select(*CLEAN_COLUMNS)


def size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_size_features(history_lines(spark, data_dir))
    return df.select("order_item_id", *SIZE_FEATURE_COLUMNS)


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar_flags(history_lines(spark, data_dir)).select(
        "order_item_id", "holiday_flag", "birthday_flag")


def indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df, cols = with_salutation_and_color_indicators(history_lines(spark, data_dir),
                                                    color_lookup(spark, data_dir))
    return df.select("order_item_id", *cols)


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_basket_features(delivered_history(spark, data_dir)).select(
        "order_item_id", "num_items_in_order", "num_item_id", "order_id")


def duplicate_item_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return dup_returns(delivered_history(spark, data_dir))


def customer_size_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_size_modes(with_size_features(delivered_history(spark, data_dir)))


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(delivered_history(spark, data_dir))


def risk_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cutoffs(entity_rates(delivered_history(spark, data_dir)))


def combine_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    d = delivered_history(spark, data_dir)
    ret = customer_return_profile(profiles(d))
    modes = customer_size_modes(with_size_features(d))
    return combine_profiles([ret, modes], ["customer_id"]).select(
        "customer_id", "n_lines", "return_rate", "risk_flag", "size_mode", "sz_letter_mode",
        "sz_pant_mode", "sz_child_mode", "sz_shoe_dress_mode", "sz_other_mode")


def return_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    d = delivered_history(spark, data_dir)
    parts = [
        d.groupBy(F.col(dim).cast("string").alias("level"))
        .agg(F.count("*").alias("n_lines"), F.avg("return_shipment").alias("return_rate"))
        .select(F.lit(dim).alias("dimension"), "level", "n_lines", "return_rate")
        for dim in ("salutation", "state")
    ]
    return parts[0].unionByName(parts[1])


def residual_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = with_size_features(delivered_history(spark, data_dir))
    return (d.filter(F.col("size_class") == "other").groupBy("size")
            .agg(F.count("*").alias("n_lines")))


def item_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_profile(delivered_history(spark, data_dir))


def returns_by_item_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_price_returns(delivered_history(spark, data_dir))


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price minus item mean; history and batch lines each use their own item means."""
    parts = []
    for source, lines in (("history", delivered_history(spark, data_dir)),
                          ("batch", delivered(batch_lines(spark, data_dir)))):
        m = item_mean_prices(lines)
        parts.append(lines.join(m, "item_id", "left").select(
            F.lit(source).alias("source"), "order_item_id", "item_mean_price",
            (F.col("price") - F.col("item_mean_price")).alias("dif_from_mean_price")))
    return parts[0].unionByName(parts[1])


def cold_start_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = delivered_history(spark, data_dir)
    return cold_start_defaults(d, profiles(d))


def attach_training_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = delivered_history(spark, data_dir)
    p = profiles(d)
    out = attach_training_profiles(batch_lines(spark, data_dir), p, cold_start_defaults(d, p))
    return out.select("order_item_id", "num_cust_orders", "num_cust_returns", "cust_risk_flag",
                      "num_item_orders", "num_item_returns", "item_risk_flag", "num_manuf_orders",
                      "num_manuf_returns", "manuf_risk_flag")


def feature_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deterministic model table, as the model and report jobs save and read it."""
    return history_features(spark, data_dir).select(*FEATURE_LINE_COLUMNS)


def split_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = delivered_history(spark, data_dir)
    ids = order_ids(lines)
    with_ids = lines.select("order_item_id", "customer_id", "order_date").join(
        ids, ["customer_id", "order_date"])
    return with_split(with_ids).select("order_item_id", "order_id", "split")


def sample_lines(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    lines = history_lines(spark, data_dir)
    return hashed_sample(lines, n, seed, "order_item_id").select(
        "order_item_id", "customer_id", "item_id", "price", "return_shipment")


def imputation_pool(spark: SparkSession, data_dir: str, size: int = 100000, seed: int = 42) -> DataFrame:
    return imputation_pool_ids(history_lines(spark, data_dir), ["color", "salutation", "date_of_birth"],
                               size, seed)


def top_risk_items(spark: SparkSession, data_dir: str, k: int = 10, min_support: int = 50) -> DataFrame:
    """Ten riskiest and ten safest items with enough lines; a top-k report."""
    items = (profiles(delivered_history(spark, data_dir))
             .filter((F.col("entity") == "item") & (F.col("n_lines") >= min_support))
             .select(F.col("entity_id").alias("item_id"), "n_lines", "return_rate"))
    top = items.orderBy(F.desc("return_rate"), F.desc("n_lines"), "item_id").limit(k)
    bottom = items.orderBy("return_rate", F.desc("n_lines"), "item_id").limit(k)
    out = []
    for side, df, order in (("top", top, [F.desc("return_rate"), F.desc("n_lines"), "item_id"]),
                            ("bottom", bottom, ["return_rate", F.desc("n_lines"), "item_id"])):
        # At most k rows per side: a single small window is fine here.
        w = Window.partitionBy(F.lit(side)).orderBy(*order)
        out.append(df.select(F.lit(side).alias("side"), "item_id",
                             F.row_number().over(w).cast("int").alias("rank"), "n_lines", "return_rate"))
    return out[0].unionByName(out[1])


def manufacturer_risk_slice(spark: SparkSession, data_dir: str, min_support: int = 50,
                            q: float = 0.75) -> DataFrame:
    """Which manufacturers are high-risk for returns among delivered lines."""
    apply_runtime_conf(spark)
    d = distinct_rows(read_table(spark, data_dir, "order_history"))
    d = d.filter(F.try_to_date(F.col("delivery_date"), "yyyy-MM-dd").isNotNull())
    per = d.groupBy("manufacturer_id").agg(F.count("*").alias("n_lines"),
                                           F.avg("return_shipment").alias("return_rate"))
    cut = per.filter(F.col("n_lines") >= min_support).agg(F.percentile("return_rate", q).alias("cutoff"))
    cutoff = cut.first()["cutoff"]
    return per.select(
        "manufacturer_id", "n_lines", "return_rate", F.lit(cutoff).cast("double").alias("cutoff"),
        F.coalesce((F.col("n_lines") >= min_support) & (F.col("return_rate") >= F.lit(cutoff)),
                   F.lit(False)).cast("int").alias("high_risk"))


def impute_missing_attributes(spark: SparkSession, data_dir: str, rounds: int = 5, seed: int = 42) -> DataFrame:
    """Colour, salutation and birth date of every line, missing ones filled by chained imputation."""
    lines = history_lines(spark, data_dir)
    imputed = impute_chained(lines, rounds=rounds, seed=seed)
    patched = patch_imputed(lines.select("order_item_id", "color", "salutation", "date_of_birth"), imputed)
    return patched.select("order_item_id", "color", "salutation", "date_of_birth")


def build_feature_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The wide model table: imputed attributes, row, basket, size-mode, risk and price features,
    order ids, and cold-start defaults where a value is still missing. Saved, then returned."""
    lines = history_lines(spark, data_dir)
    imputed = impute_chained(lines, seed=seed)
    full = patch_imputed(lines, imputed).withColumn(
        "customer_age", customer_age(F.col("order_date"), F.col("date_of_birth")))
    d = delivered(full)
    feats = line_features(d)
    prof = profiles(d)
    feats = with_profiles(feats, prof, "left")
    modes = customer_size_modes(with_size_features(d))
    feats = feats.join(modes, "customer_id", "left")
    defaults = scalars(cold_start_defaults(d, prof))
    # A mean delivery time has decimals, which a column of whole days would cut off.
    feats = feats.withColumn("time_to_deliver", F.col("time_to_deliver").cast("double"))
    feats = feats.fillna({k: v for k, v in defaults.items() if v is not None})
    path = new_job_dir(spark, "build_feature_table")
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- SQL statements of the results

MANUFACTURER_RISK_SLICE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_history
               WHERE try_strptime(delivery_date, '%Y-%m-%d') IS NOT NULL),
per AS (SELECT manufacturer_id, count(*) AS n_lines, avg(return_shipment) AS return_rate
        FROM lines GROUP BY manufacturer_id),
cut AS (SELECT quantile_cont(return_rate, 0.75) AS cutoff FROM per WHERE n_lines >= 50)
SELECT manufacturer_id, n_lines, return_rate, cutoff,
       CASE WHEN n_lines >= 50 AND return_rate >= cutoff THEN 1 ELSE 0 END AS high_risk
FROM per, cut"""

LOAD_COLOR_LOOKUP_SQL = """
SELECT raw_color, CASE WHEN family = 'NA' THEN NULL ELSE family END AS family FROM color_map"""

CLEAN_ORDER_LINES_SQL = "WITH " + CLEAN_LINES_CTE + "\nSELECT * FROM clean"

SIZE_FEATURES_SQL = "WITH " + CLEAN_LINES_CTE + f""",
c AS (SELECT order_item_id, size, {SIZE_CLASS_SQL} AS size_class FROM clean)
SELECT order_item_id,
       CASE WHEN size IN ('40', '41', '42') THEN 1 ELSE 0 END AS size_high_risk,
       CASE WHEN size = 'unsized' THEN 1 ELSE 0 END AS size_low_risk,
       size_class,
       CASE WHEN size_class = 'letter' THEN upper(size) END AS size_letter,
       CASE WHEN size_class = 'letter' THEN 1 ELSE 0 END AS letter_size,
       CASE WHEN size_class = 'pant' THEN 1 ELSE 0 END AS pants,
       CASE WHEN size_class = 'child' THEN 1 ELSE 0 END AS child_size,
       CASE WHEN size_class = 'shoe_dress' THEN 1 ELSE 0 END AS shoe_dress
FROM c"""

CALENDAR_FLAGS_SQL = "WITH " + CLEAN_LINES_CTE + """,
c AS (SELECT order_item_id, month(order_date) * 100 + day(order_date) AS md, date_of_birth,
             month(date_of_birth - INTERVAL 30 DAY) * 100 + day(date_of_birth - INTERVAL 30 DAY) AS lo,
             month(date_of_birth + INTERVAL 5 DAY) * 100 + day(date_of_birth + INTERVAL 5 DAY) AS hi
      FROM clean)
SELECT order_item_id,
       CASE WHEN md BETWEEN 1125 AND 1230 THEN 1 ELSE 0 END AS holiday_flag,
       CASE WHEN date_of_birth IS NULL THEN NULL
            WHEN lo <= hi THEN CASE WHEN md >= lo AND md <= hi THEN 1 ELSE 0 END
            ELSE CASE WHEN md >= lo OR md <= hi THEN 1 ELSE 0 END END AS birthday_flag
FROM c"""

BASKET_FEATURES_SQL = "WITH " + DELIVERED_CTE + """,
orders AS (SELECT order_date, customer_id,
                  row_number() OVER (ORDER BY order_date, customer_id) AS order_id
           FROM (SELECT DISTINCT order_date, customer_id FROM delivered))
SELECT d.order_item_id,
       count(*) OVER (PARTITION BY d.customer_id, d.order_date) AS num_items_in_order,
       count(*) OVER (PARTITION BY d.customer_id, d.order_date, d.item_id) AS num_item_id,
       o.order_id
FROM delivered d JOIN orders o USING (order_date, customer_id)"""

SPLIT_BY_ORDER_SQL = "WITH " + DELIVERED_CTE + """,
orders AS (SELECT order_date, customer_id,
                  row_number() OVER (ORDER BY order_date, customer_id) AS order_id
           FROM (SELECT DISTINCT order_date, customer_id FROM delivered)),
top AS (SELECT max(order_id) AS n FROM orders)
SELECT d.order_item_id, o.order_id,
       CASE WHEN o.order_id <= floor(0.7 * top.n) THEN 'train' ELSE 'test' END AS split
FROM delivered d JOIN orders o USING (order_date, customer_id), top"""

DUPLICATE_ITEM_RETURNS_SQL = "WITH " + DELIVERED_CTE + """,
g AS (SELECT customer_id, order_date, item_id, count(*) AS k, sum(return_shipment) AS returned
      FROM delivered GROUP BY ALL)
SELECT k AS num_item_id, count(*) AS n_groups, median(returned) AS median_returned,
       avg(returned) AS mean_returned
FROM g GROUP BY k"""

CUSTOMER_SIZE_MODES_SQL = "WITH " + DELIVERED_CTE + f""",
s AS (SELECT customer_id, upper(size) AS s, {SIZE_CLASS_SQL} AS size_class FROM delivered WHERE size IS NOT NULL),
per AS (SELECT customer_id, size_class, s, count(*) AS n FROM s GROUP BY ALL
        UNION ALL
        SELECT customer_id, '__all__' AS size_class, s, count(*) AS n FROM s GROUP BY customer_id, s),
best AS (SELECT customer_id, size_class, arg_min(s, (-n, s)) AS mode FROM per GROUP BY ALL),
customers AS (SELECT DISTINCT customer_id FROM delivered)
SELECT c.customer_id,
       max(CASE WHEN size_class = '__all__' THEN mode END) AS size_mode,
       max(CASE WHEN size_class = 'letter' THEN mode END) AS sz_letter_mode,
       max(CASE WHEN size_class = 'pant' THEN mode END) AS sz_pant_mode,
       max(CASE WHEN size_class = 'child' THEN mode END) AS sz_child_mode,
       max(CASE WHEN size_class = 'shoe_dress' THEN mode END) AS sz_shoe_dress_mode,
       max(CASE WHEN size_class = 'other' THEN mode END) AS sz_other_mode
FROM customers c LEFT JOIN best b USING (customer_id) GROUP BY c.customer_id"""

RETURN_RATE_BY_SEGMENT_SQL = "WITH " + DELIVERED_CTE + """
SELECT 'salutation' AS dimension, salutation AS level, count(*) AS n_lines, avg(return_shipment) AS return_rate
FROM delivered GROUP BY salutation
UNION ALL
SELECT 'state', state, count(*), avg(return_shipment) FROM delivered GROUP BY state"""

RESIDUAL_SIZES_SQL = "WITH " + DELIVERED_CTE + f"""
SELECT size, count(*) AS n_lines FROM delivered WHERE ({SIZE_CLASS_SQL}) = 'other' GROUP BY size"""

ITEM_PRICE_PROFILE_SQL = "WITH " + DELIVERED_CTE + """
SELECT item_id, quantile_cont(price, 0.0) AS price_q0, quantile_cont(price, 0.25) AS price_q25,
       quantile_cont(price, 0.5) AS price_q50, quantile_cont(price, 0.75) AS price_q75,
       quantile_cont(price, 1.0) AS price_q100, avg(price) AS price_mean
FROM delivered GROUP BY item_id"""

RETURNS_BY_ITEM_PRICE_SQL = "WITH " + DELIVERED_CTE + """
SELECT item_id, price, count(*) AS n_lines, avg(return_shipment) AS return_rate
FROM delivered GROUP BY item_id, price"""

_RATES_CTE = DELIVERED_CTE + """,
rates AS (
  SELECT 'manufacturer' AS entity, manufacturer_id AS entity_id, count(*) AS n_lines,
         avg(return_shipment) AS return_rate FROM delivered GROUP BY manufacturer_id
  UNION ALL SELECT 'item', item_id, count(*), avg(return_shipment) FROM delivered GROUP BY item_id
  UNION ALL SELECT 'customer', customer_id, count(*), avg(return_shipment) FROM delivered GROUP BY customer_id),
kinds AS (SELECT * FROM (VALUES ('manufacturer'), ('item'), ('customer')) k(entity)),
cut AS (SELECT k.entity, count(r.entity_id) AS n_supported, quantile_cont(r.return_rate, 0.75) AS cutoff
        FROM kinds k LEFT JOIN rates r ON r.entity = k.entity AND r.n_lines >= 50 GROUP BY k.entity),
profiles AS (
  SELECT r.entity, r.entity_id, r.n_lines, r.return_rate,
         CASE WHEN r.n_lines >= 50 AND r.return_rate >= c.cutoff THEN 1 ELSE 0 END AS risk_flag
  FROM rates r LEFT JOIN cut c USING (entity))"""

RISK_PROFILES_SQL = "WITH " + _RATES_CTE + "\nSELECT * FROM profiles"

RISK_CUTOFFS_SQL = "WITH " + _RATES_CTE + "\nSELECT entity, n_supported, cutoff FROM cut"

COLD_START_DEFAULTS_SQL = "WITH " + _RATES_CTE + """
SELECT (SELECT avg(time_to_deliver) FROM delivered) AS time_to_deliver,
       sum(CASE WHEN entity = 'customer' THEN n_lines * n_lines END)
         / sum(CASE WHEN entity = 'customer' THEN n_lines END) AS num_cust_orders,
       sum(CASE WHEN entity = 'customer' THEN n_lines * return_rate END)
         / sum(CASE WHEN entity = 'customer' THEN n_lines END) AS num_cust_returns,
       sum(CASE WHEN entity = 'item' THEN n_lines * n_lines END)
         / sum(CASE WHEN entity = 'item' THEN n_lines END) AS num_item_orders,
       sum(CASE WHEN entity = 'item' THEN n_lines * return_rate END)
         / sum(CASE WHEN entity = 'item' THEN n_lines END) AS num_item_returns,
       sum(CASE WHEN entity = 'manufacturer' THEN n_lines * n_lines END)
         / sum(CASE WHEN entity = 'manufacturer' THEN n_lines END) AS num_manuf_orders,
       sum(CASE WHEN entity = 'manufacturer' THEN n_lines * return_rate END)
         / sum(CASE WHEN entity = 'manufacturer' THEN n_lines END) AS num_manuf_returns
FROM profiles"""

TOP_RISK_ITEMS_SQL = "WITH " + _RATES_CTE + """,
items AS (SELECT entity_id AS item_id, n_lines, return_rate FROM profiles WHERE entity = 'item' AND n_lines >= 50),
ranked AS (
  SELECT 'top' AS side, item_id, row_number() OVER (ORDER BY return_rate DESC, n_lines DESC, item_id) AS rank,
         n_lines, return_rate FROM items
  UNION ALL
  SELECT 'bottom', item_id, row_number() OVER (ORDER BY return_rate, n_lines DESC, item_id), n_lines, return_rate
  FROM items)
SELECT side, item_id, CAST(rank AS INTEGER) AS rank, n_lines, return_rate FROM ranked WHERE rank <= 10"""
