"""Jobs that follow customers, items and manufacturers through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import with_size_features
from ..operators.joins import join_keys_null_safe
from ..operators.profiles import entity_profile, risk_profiles
from ..operators.timeline import DAY, earlier_record, later_lows, recent_sum, with_usual_value
from ..session import new_job_dir
from ..sources.sinks import write_report
from .common import DELIVERED_CTE, SIZE_CLASS_SQL, delivered_history

LABEL = "return_shipment"


def point_in_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's customer, item and manufacturer record as it stood before the order day, free of later labels."""
    lines = delivered_history(spark, data_dir).select("order_item_id", "customer_id", "item_id", "manufacturer_id", DAY, LABEL)
    for name in ("cust", "item", "manuf"):
        key = {"cust": "customer_id", "item": "item_id", "manuf": "manufacturer_id"}[name]
        lines = earlier_record(lines, key, f"prior_{name}_lines", f"prior_{name}_rate")
    return lines.select("order_item_id", *(f"prior_{e}_{c}" for e in ("cust", "item", "manuf") for c in ("lines", "rate")))


def usual_size_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are lines outside a customer's usual size of the same kind returned more often than lines in it?"""
    sized = with_size_features(delivered_history(spark, data_dir)).where("size is not null")
    keys = ["customer_id", "size_class"]
    daily = sized.groupBy(*keys, F.upper("size").alias("size"), DAY).agg(F.count("*").alias("n"), F.sum(LABEL).alias("returned"))
    relation = F.when(F.col("usual").isNull(), "first").when(F.col("usual") == F.col("size"), "usual").otherwise("other")
    return (with_usual_value(daily, keys, "size", "n", "usual").groupBy("size_class", relation.alias("relation"))
            .agg(F.sum("n").alias("n_lines"), F.sum("returned").alias("n_returned"))
            .withColumn("return_rate", F.col("n_returned") / F.col("n_lines")))


def price_drop_flags(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Lines whose item sold for less within ``days`` days after the purchase. Line count and return
    rate with and without a price drop are written beside the flags as a report."""
    lines = delivered_history(spark, data_dir).select("order_item_id", "item_id", DAY, "price", LABEL)
    joined = join_keys_null_safe(lines, later_lows(lines, "item_id", "price", days), ["item_id", DAY], "left")
    below = F.array_min(F.transform(F.filter("later", lambda s: s["low"] < F.col("price")), lambda s: s["day"]))
    flags = joined.select("order_item_id", LABEL, F.array_min(F.transform("later", lambda s: s["low"])).alias("lowest_later_price"),
                          below.isNotNull().cast("int").alias("price_drop"), F.datediff(below, DAY).alias("days_to_drop"))
    path = new_job_dir(spark, "price_drop_flags")
    flags.write.parquet(f"{path}/flags")
    saved = spark.read.parquet(f"{path}/flags")
    write_report({"returns_by_price_drop": saved.groupBy("price_drop").agg(F.count("*").alias("n_lines"), F.avg(LABEL).alias("return_rate"))}, path)
    return saved.drop(LABEL)


def customer_return_trend(spark: SparkSession, data_dir: str, orders: int = 5) -> DataFrame:
    """Each customer's return rate over the latest ``orders`` orders, order by order, against the overall rate."""
    lines = delivered_history(spark, data_dir)
    per_order = lines.groupBy("customer_id", DAY).agg(F.count("*").alias("_n"), F.sum(LABEL).alias("_returned"), F.lit(1).alias("_one"))
    recent = per_order.select("customer_id", DAY, recent_sum("_one", "customer_id", orders).cast("int").alias("n_orders"),
                              recent_sum("_n", "customer_id", orders).alias("n_lines"),
                              recent_sum("_returned", "customer_id", orders).alias("n_returned"))
    overall = entity_profile(risk_profiles(lines), "customer")
    rate = F.col("n_returned") / F.col("n_lines")
    return recent.join(overall, "customer_id").select(
        "customer_id", DAY, "n_orders", "n_lines", "n_returned", rate.alias("return_rate"),
        (rate - F.col("num_cust_returns")).alias("change"), "cust_risk_flag")


def manufacturer_daily_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a manufacturer's return rate lies more than two standard errors off its usual rate."""
    daily = delivered_history(spark, data_dir).groupBy("manufacturer_id", DAY).agg(F.count("*").alias("n"), F.sum(LABEL).alias("r"))
    total = daily.groupBy("manufacturer_id").agg(F.sum("n").alias("all"), F.sum("r").alias("returned"))
    usual = F.col("returned") / F.col("all")
    # The comparison is made in whole numbers, so a day on the limit is never flagged by rounding.
    n, r, big_n, big_r = (F.col(c).cast("decimal(38,0)") for c in ("n", "r", "all", "returned"))
    off = r * big_n - big_r * n
    shifted = off * off > 4 * n * big_r * (big_n - big_r)
    return daily.join(total, "manufacturer_id").select(
        "manufacturer_id", DAY, F.col("n").alias("n_lines"), (F.col("r") / F.col("n")).alias("return_rate"), usual.alias("usual_rate"),
        (2 * F.sqrt(usual * (1 - usual) / F.col("n"))).alias("margin"),
        F.when(shifted, F.signum(off.cast("double"))).otherwise(0).cast("int").alias("shift"))


# ---------------------------------------------------------------- SQL statements of the results

def _earlier_sql(name: str, key: str) -> str:
    same = f"FROM delivered e WHERE e.{key} = d.{key} AND e.order_date < d.order_date"
    return f"(SELECT count(*) {same}) AS prior_{name}_lines, (SELECT avg(return_shipment) {same}) AS prior_{name}_rate"


POINT_IN_TIME_PROFILES_SQL = "WITH " + DELIVERED_CTE + f"""
SELECT order_item_id, {_earlier_sql("cust", "customer_id")}, {_earlier_sql("item", "item_id")},
       {_earlier_sql("manuf", "manufacturer_id")}
FROM delivered d"""

USUAL_SIZE_RETURNS_SQL = "WITH " + DELIVERED_CTE + f""",
s AS (SELECT order_item_id, customer_id, order_date, return_shipment, upper(size) AS s, {SIZE_CLASS_SQL} AS size_class
      FROM delivered WHERE size IS NOT NULL),
earlier AS (SELECT a.order_item_id, b.s, count(*) AS n
            FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.size_class = b.size_class AND b.order_date < a.order_date
            GROUP BY ALL),
usual AS (SELECT order_item_id, arg_min(s, (-n, s)) AS usual FROM earlier GROUP BY order_item_id)
SELECT size_class, CASE WHEN usual IS NULL THEN 'first' WHEN usual = s THEN 'usual' ELSE 'other' END AS relation,
       count(*) AS n_lines, sum(return_shipment) AS n_returned, avg(return_shipment) AS return_rate
FROM s LEFT JOIN usual USING (order_item_id) GROUP BY ALL"""

PRICE_DROP_FLAGS_SQL = "WITH " + DELIVERED_CTE + """
SELECT d.order_item_id, min(l.price) AS lowest_later_price, max(CASE WHEN l.price < d.price THEN 1 ELSE 0 END) AS price_drop,
       min(CASE WHEN l.price < d.price THEN datediff('day', d.order_date, l.order_date) END) AS days_to_drop
FROM delivered d LEFT JOIN delivered l
  ON l.item_id = d.item_id AND datediff('day', d.order_date, l.order_date) BETWEEN 1 AND 14
GROUP BY d.order_item_id"""

CUSTOMER_RETURN_TREND_SQL = "WITH " + DELIVERED_CTE + """,
o AS (SELECT customer_id, order_date, count(*) AS n, sum(return_shipment) AS r,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS k
      FROM delivered GROUP BY customer_id, order_date),
c AS (SELECT customer_id, count(*) AS n, avg(return_shipment) AS rate FROM delivered GROUP BY customer_id),
cut AS (SELECT quantile_cont(rate, 0.75) AS cutoff FROM c WHERE n >= 50)
SELECT o.customer_id, o.order_date, count(*) AS n_orders, sum(p.n) AS n_lines, sum(p.r) AS n_returned,
       sum(p.r) / sum(p.n) AS return_rate, sum(p.r) / sum(p.n) - any_value(c.rate) AS change,
       max(CASE WHEN c.n >= 50 AND c.rate >= cutoff THEN 1 ELSE 0 END) AS cust_risk_flag
FROM o JOIN o p ON p.customer_id = o.customer_id AND p.k BETWEEN o.k - 4 AND o.k
JOIN c ON c.customer_id = o.customer_id, cut
GROUP BY o.customer_id, o.order_date"""

MANUFACTURER_DAILY_RATE_SHIFT_SQL = "WITH " + DELIVERED_CTE + """,
t AS (SELECT manufacturer_id, count(*)::HUGEINT AS bn, sum(return_shipment)::HUGEINT AS br FROM delivered GROUP BY 1),
d AS (SELECT manufacturer_id, order_date, count(*)::HUGEINT AS n, sum(return_shipment)::HUGEINT AS r FROM delivered GROUP BY ALL)
SELECT manufacturer_id, order_date, n AS n_lines, r / n AS return_rate, br / bn AS usual_rate,
       2 * sqrt(br / bn * (1 - br / bn) / n) AS margin,
       CASE WHEN (r * bn - br * n) * (r * bn - br * n) > 4 * n * br * (bn - br) THEN sign(r * bn - br * n) ELSE 0 END AS shift
FROM d JOIN t USING (manufacturer_id)"""
