"""Audit jobs: is the history what it claims to be, and does its missing data matter?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..session import apply_runtime_conf, new_job_dir
from ..sources.ingest import history_once
from ..sources.sinks import write_report
from ..sources.tables import read_table
from .common import CLEAN_LINES_CTE, HISTORY_TYPED_CTE, history_lines
from .lines import CLEAN_COLUMNS

PATTERN_COLUMNS = ["delivery_date", "color", "salutation", "date_of_birth", "time_to_deliver",
                   "customer_age"]
CUSTOMER_ATTRIBUTES = ["salutation", "state", "date_of_birth", "creation_date"]


def check_order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the line id unique and gap-free? Offending ids are written beside the summary."""
    apply_runtime_conf(spark)
    summary, offenders = Q.key_check(read_table(spark, data_dir, "order_history"))
    out = new_job_dir(spark, "check_order_key")
    offenders.write.mode("overwrite").parquet(f"{out}/offending_ids")
    return summary.select("n_rows", "n_distinct_ids", "min_id", "max_id", "n_repeated_ids",
                          "n_extra_rows", "is_unique", "is_dense")


def item_manufacturer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dependency_violations(history_lines(spark, data_dir)).select(
        "item_id", "n_manufacturers", "n_lines", "n_returned", "return_rate")


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return Q.attribute_consistency(history_once(spark, data_dir), "customer_id", CUSTOMER_ATTRIBUTES)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_counts(history_lines(spark, data_dir).select(*CLEAN_COLUMNS))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_patterns(history_lines(spark, data_dir), PATTERN_COLUMNS)


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.level_frequencies(history_lines(spark, data_dir),
                               ["size", "color", "salutation", "state", "manufacturer_id"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.column_profile(
        history_lines(spark, data_dir),
        numeric=["price", "time_to_deliver", "account_age", "customer_age"],
        dates=["order_date", "delivery_date", "date_of_birth", "creation_date"],
        text=["size", "color", "salutation", "state"])


def missingness_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = history_lines(spark, data_dir)
    conflicts = Q.dependency_violations(lines).select(
        "item_id", F.lit(True).alias("_several"))
    flagged = lines.join(conflicts, "item_id", "left")
    segments = {
        "no_delivery_date": F.col("delivery_date").isNull(),
        "no_date_of_birth": F.col("date_of_birth").isNull(),
        "no_color": F.col("color").isNull(),
        "no_salutation": F.col("salutation").isNull(),
        "several_manufacturers": F.coalesce(F.col("_several"), F.lit(False)),
    }
    return Q.missingness_bias(flagged, segments)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every audit, write each as a report table, and return the index of tables."""
    tables = {
        "check_order_key": check_order_key(spark, data_dir),
        "item_manufacturer_conflicts": item_manufacturer_conflicts(spark, data_dir),
        "customer_attribute_conflicts": customer_attribute_conflicts(spark, data_dir),
        "null_counts": null_counts(spark, data_dir),
        "missing_patterns": missing_patterns(spark, data_dir),
        "missingness_bias": missingness_bias(spark, data_dir),
    }
    out = new_job_dir(spark, "data_quality_report")
    paths = write_report(tables, out)
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, path string, n_rows long")


# ---------------------------------------------------------------- SQL statements of the results

CHECK_ORDER_KEY_SQL = """
WITH per AS (SELECT order_item_id, count(*) AS n FROM order_history GROUP BY order_item_id)
SELECT sum(n) AS n_rows, count(*) AS n_distinct_ids, min(order_item_id) AS min_id, max(order_item_id) AS max_id,
       count(*) FILTER (WHERE n > 1) AS n_repeated_ids, sum(n) - count(*) AS n_extra_rows,
       CASE WHEN sum(n) = count(*) THEN 1 ELSE 0 END AS is_unique,
       CASE WHEN max(order_item_id) - min(order_item_id) + 1 = count(*) THEN 1 ELSE 0 END AS is_dense
FROM per"""

ITEM_MANUFACTURER_CONFLICTS_SQL = "WITH " + HISTORY_TYPED_CTE + """
SELECT item_id, count(DISTINCT manufacturer_id) AS n_manufacturers, count(*) AS n_lines,
       sum(return_shipment) AS n_returned, sum(return_shipment) / count(*) AS return_rate
FROM history_typed GROUP BY item_id HAVING count(DISTINCT manufacturer_id) > 1"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = "WITH " + HISTORY_TYPED_CTE + """,
long AS (
  SELECT customer_id, 'salutation' AS attribute, salutation AS value FROM history_typed
  UNION ALL SELECT customer_id, 'state', state FROM history_typed
  UNION ALL SELECT customer_id, 'date_of_birth', CAST(date_of_birth AS VARCHAR) FROM history_typed
  UNION ALL SELECT customer_id, 'creation_date', CAST(creation_date AS VARCHAR) FROM history_typed),
per AS (SELECT customer_id, attribute, count(DISTINCT value) AS n_values, count(*) AS n_lines,
               count(*) FILTER (WHERE value IS NULL) AS n_null_lines
        FROM long GROUP BY customer_id, attribute)
SELECT customer_id, attribute,
       CASE WHEN n_values > 1 THEN 'varies' ELSE 'all_null' END AS status, n_values, n_lines, n_null_lines
FROM per WHERE n_values > 1 OR n_null_lines = n_lines"""

NULL_COUNTS_SQL = "WITH " + CLEAN_LINES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n_rows FROM clean"
    for c in CLEAN_COLUMNS)

MISSING_PATTERNS_SQL = "WITH " + CLEAN_LINES_CTE + """,
f AS (SELECT """ + ", ".join(f"CAST({c} IS NULL AS INTEGER) AS miss_{c}" for c in PATTERN_COLUMNS) + """ FROM clean)
SELECT """ + ", ".join(f"miss_{c}" for c in PATTERN_COLUMNS) + """, count(*) AS n_lines,
       CAST(""" + " + ".join(f"miss_{c}" for c in PATTERN_COLUMNS) + """ AS INTEGER) AS n_missing
FROM f GROUP BY ALL"""

LEVEL_FREQUENCIES_SQL = "WITH " + CLEAN_LINES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS n_lines FROM clean "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in ["size", "color", "salutation", "state", "manufacturer_id"])
