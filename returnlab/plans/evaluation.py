"""Evaluation jobs: how well does a score separate returned from kept lines, per split.

The reference score here is the customer's return rate (``num_cust_returns``);
the same functions score any model's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as E
from ..session import apply_runtime_conf
from ..sources.ingest import typed_history
from .common import DELIVERED_CTE, delivered_history, split_features

SCORE, LABEL = "num_cust_returns", "return_shipment"


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_points(split_features(spark, data_dir), SCORE, LABEL, ["split"]).select(
        "split", "threshold", "fpr", "tpr")


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.auc(split_features(spark, data_dir), SCORE, LABEL, ["split"])


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = E.roc_points(split_features(spark, data_dir), SCORE, LABEL, ["split"])
    return pts.filter(F.col("threshold").isNotNull()).select(
        "split", "threshold", "rpp", F.try_divide(F.col("tpr"), F.col("rpp")).alias("lift"))


def confusion_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion(split_features(spark, data_dir), SCORE, LABEL, ["split"]).select(
        "split", "tp", "fp", "fn", "tn", "accuracy", "acc_low", "acc_high", "nir", "acc_p", "kappa",
        "mcnemar_p", "sensitivity", "specificity", "ppv", "npv", "prevalence", "detection_rate",
        "detection_prevalence", "balanced_accuracy")


def class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    f = split_features(spark, data_dir)
    f = f.withColumns({
        "_a": F.when(F.col("num_cust_returns").isNotNull(), E.predicted_class("num_cust_returns", 0.5)),
        "_b": F.when(F.col("num_item_returns").isNotNull(), E.predicted_class("num_item_returns", 0.5)),
    })
    return E.class_agreement(f, "_a", "_b", ["split"])


def best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.best_cutoff(split_features(spark, data_dir), SCORE, LABEL, ["split"])


def rmse_r_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rmse_r2(split_features(spark, data_dir), SCORE, LABEL, ["split"])


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_auc(split_features(spark, data_dir), SCORE, LABEL, ["split"])


def approx_item_price_quantiles(spark: SparkSession, data_dir: str, small: int = 100,
                                accuracy: int = 10000) -> DataFrame:
    """Per-item price quartiles from one sketch pass (``percentile_approx``, rank error
    below 1 / ``accuracy``), with an exact interpolated pass over the items
    under ``small`` lines only."""
    qs = [0.25, 0.5, 0.75]
    d = delivered_history(spark, data_dir)
    agg = d.groupBy("item_id").agg(F.count("*").alias("n"),
                                   F.percentile_approx("price", qs, accuracy).alias("_a"))
    small_items = agg.filter(F.col("n") < small).select("item_id")
    exact = (d.join(small_items, "item_id", "left_semi").groupBy("item_id")
             .agg(F.percentile("price", qs).alias("_e")))
    j = agg.join(exact, "item_id", "left")
    pick = F.when(F.col("n") < small, F.col("_e")).otherwise(F.col("_a"))
    return j.select("item_id", "n", *[pick[i].alias(f"price_q{int(q * 100)}") for i, q in enumerate(qs)])


def approx_orders_per_day(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct ordering customers per day and state with HyperLogLog sketches.

    One sketch per (day, state) from one scan; the day's total is the union
    of its state sketches, so a customer seen in two states counts once.
    Small counts are exact (the sketch keeps exact coupons below its
    threshold); larger ones carry about 1 % relative error at ``lg_k`` 14.
    """
    apply_runtime_conf(spark)
    lines = typed_history(spark, data_dir)
    per_state = lines.groupBy("order_date", "state").agg(
        F.count("*").alias("n_lines"), F.hll_sketch_agg("customer_id", lg_k).alias("_sk"))
    per_day = per_state.groupBy("order_date").agg(
        F.sum("n_lines").alias("n_lines"), F.hll_union_agg("_sk", True).alias("_sk"))
    a = per_state.select("order_date", "state", "n_lines", F.hll_sketch_estimate("_sk").alias("n_customers"))
    b = per_day.select("order_date", F.lit("ALL").alias("state"), "n_lines",
                       F.hll_sketch_estimate("_sk").alias("n_customers"))
    return a.unionByName(b).select("order_date", "state", F.col("n_lines").cast("long"),
                                   F.col("n_customers").cast("long"))


# ---------------------------------------------------------------- SQL statements of the results
# The score is the customer's return rate over delivered lines; the split is the
# chronological 70 % of orders.

_SCORED_CTE = DELIVERED_CTE + """,
orders AS (SELECT order_date, customer_id, row_number() OVER (ORDER BY order_date, customer_id) AS order_id
           FROM (SELECT DISTINCT order_date, customer_id FROM delivered)),
top AS (SELECT max(order_id) AS n FROM orders),
cust AS (SELECT customer_id, avg(return_shipment) AS score FROM delivered GROUP BY customer_id),
scored AS (
  SELECT CASE WHEN o.order_id <= floor(0.7 * top.n) THEN 'train' ELSE 'test' END AS split,
         c.score, d.return_shipment AS label
  FROM delivered d JOIN orders o USING (order_date, customer_id) JOIN cust c USING (customer_id), top)"""

AUC_BY_SEGMENT_SQL = "WITH " + _SCORED_CTE + """,
per AS (SELECT split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM scored GROUP BY split, score),
cum AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY split ORDER BY score DESC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above
        FROM per)
SELECT split, sum(pos + neg) AS n, sum(pos) AS n_pos,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (pos_above + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY split"""

ROC_CURVE_SQL = "WITH " + _SCORED_CTE + """,
per AS (SELECT split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM scored GROUP BY split, score),
tot AS (SELECT split, sum(pos) AS p, sum(neg) AS n FROM per GROUP BY split HAVING sum(pos) > 0 AND sum(neg) > 0),
pts AS (SELECT per.split, score AS threshold,
               sum(neg) OVER (PARTITION BY per.split ORDER BY score DESC) / tot.n AS fpr,
               sum(pos) OVER (PARTITION BY per.split ORDER BY score DESC) / tot.p AS tpr
        FROM per JOIN tot USING (split))
SELECT * FROM pts
UNION ALL SELECT split, NULL, 0.0, 0.0 FROM tot"""

RMSE_R_SQUARED_SQL = "WITH " + _SCORED_CTE + """
SELECT split, count(*) AS n, sqrt(avg((label - score) * (label - score))) AS rmse,
       CASE WHEN var_pop(label) > 0
            THEN 1 - sum((label - score) * (label - score)) / (var_pop(label) * count(*)) END AS r2_sse,
       CASE WHEN var_pop(label) > 0 AND var_pop(score) > 0 THEN power(corr(label, score), 2) END AS r2_cor
FROM scored GROUP BY split"""

BEST_CUTOFF_SQL = "WITH " + _SCORED_CTE + """,
cuts AS (SELECT (400 + range) / 1000.0 AS cutoff FROM range(0, 201)),
acc AS (SELECT split, cutoff,
               count(*) FILTER (WHERE NOT score > cutoff AND label = 0) AS tp,
               count(*) FILTER (WHERE NOT score > cutoff AND label = 1) AS fp,
               count(*) FILTER (WHERE score > cutoff AND label = 0) AS fn,
               count(*) FILTER (WHERE score > cutoff AND label = 1) AS tn
        FROM scored CROSS JOIN cuts GROUP BY split, cutoff)
SELECT split, arg_min(cutoff, (-(tp + tn) / (tp + fp + fn + tn), cutoff)) AS cutoff,
       max((tp + tn) / (tp + fp + fn + tn)) AS accuracy,
       arg_min(tp, (-(tp + tn) / (tp + fp + fn + tn), cutoff)) AS tp,
       arg_min(fp, (-(tp + tn) / (tp + fp + fn + tn), cutoff)) AS fp,
       arg_min(fn, (-(tp + tn) / (tp + fp + fn + tn), cutoff)) AS fn,
       arg_min(tn, (-(tp + tn) / (tp + fp + fn + tn), cutoff)) AS tn
FROM acc GROUP BY split"""
