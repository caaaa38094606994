"""Loaders shared by the jobs: typed, cleaned and featured lines of a data folder.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the shop's
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators.clean import clean_lines, delivered
from ..operators.model_table import feature_lines, with_split
from ..session import apply_runtime_conf, new_job_dir
from ..sources.ingest import batch_once, color_lookup, history_once
from ..sources.tables import table_version

_SHARED: dict = {}


def shared(spark: SparkSession, data_dir: str, name: str, build: Callable):
    """What ``build`` returns, made once per session for as long as the folder's tables stay as they are."""
    key = (spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir), name)
    if key not in _SHARED:
        _SHARED[key] = build()
    return _SHARED[key]


def _saved_lines(spark: SparkSession, data_dir: str, name: str, typed: Callable) -> DataFrame:
    """Cleaned lines, typed and freed from repeats by the first job of the session that needs them."""
    def build() -> str:
        path = new_job_dir(spark, name)
        clean_lines(typed(spark, data_dir), color_lookup(spark, data_dir)).write.parquet(path)
        return path

    apply_runtime_conf(spark)
    return spark.read.parquet(shared(spark, data_dir, name, build))


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned history lines, delivered or not."""
    return _saved_lines(spark, data_dir, "history_lines", history_once)


def delivered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered(history_lines(spark, data_dir))


def batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned batch lines (no label), delivered or not."""
    return _saved_lines(spark, data_dir, "batch_lines", batch_once)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table. It is written by the first job that needs it; all later ones of the
    session, and every pass of a fit or test, read the saved rows."""
    def build() -> str:
        path = new_job_dir(spark, "feature_table")
        feature_lines(history_lines(spark, data_dir)).write.parquet(path)
        return path

    apply_runtime_conf(spark)
    return spark.read.parquet(shared(spark, data_dir, "feature_table", build))


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature lines with their chronological train/test split."""
    return with_split(history_features(spark, data_dir))


# SQL (DuckDB dialect, tables registered as views under their names) stating
# the typed and cleaned lines; the statements of individual jobs build on it.
_HISTORY_COLUMN_ORDER = ("order_date, delivery_date, item_id, size, color, manufacturer_id, price, customer_id, "
                         "salutation, date_of_birth, state, creation_date, return_shipment")
HISTORY_TYPED_CTE = f"""
history_rows AS (
  SELECT order_item_id,
         CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
         CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE) AS delivery_date,
         item_id, size, color, manufacturer_id, price, customer_id, salutation,
         CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) AS date_of_birth,
         state,
         CAST(try_strptime(creation_date, '%Y-%m-%d') AS DATE) AS creation_date,
         return_shipment
  FROM order_history),
history_typed AS (
  SELECT DISTINCT ON (order_item_id) * FROM history_rows
  WHERE order_date IS NOT NULL AND return_shipment IN (0, 1)
  ORDER BY order_item_id, {", ".join(c + " NULLS FIRST" for c in _HISTORY_COLUMN_ORDER.split(", "))})"""

CLEAN_LINES_CTE = HISTORY_TYPED_CTE + """,
clean AS (
  SELECT t.order_item_id, t.order_date, t.delivery_date, t.item_id, t.size,
         CASE WHEN m.raw_color IS NOT NULL THEN (CASE WHEN m.family = 'NA' THEN NULL ELSE m.family END)
              ELSE t.color END AS color,
         t.manufacturer_id, t.price, t.customer_id,
         CASE WHEN t.salutation = 'not reported' THEN NULL ELSE t.salutation END AS salutation,
         t.date_of_birth, t.state, t.creation_date, t.return_shipment,
         CAST(CASE WHEN datediff('day', t.order_date, t.delivery_date) >= 0
                   THEN datediff('day', t.order_date, t.delivery_date) END AS INTEGER) AS time_to_deliver,
         round(datediff('day', t.creation_date, t.order_date) / 7 / 52.25, 1) AS account_age,
         CAST(CASE WHEN floor(datediff('day', t.date_of_birth, t.order_date) / 7 / 52.25) BETWEEN 0 AND 100
                   THEN floor(datediff('day', t.date_of_birth, t.order_date) / 7 / 52.25) END AS INTEGER)
           AS customer_age
  FROM history_typed t LEFT JOIN color_map m ON t.color = m.raw_color)"""

DELIVERED_CTE = CLEAN_LINES_CTE + """,
delivered AS (SELECT * FROM clean WHERE delivery_date IS NOT NULL)"""

SIZE_CLASS_SQL = """CASE WHEN size IS NULL THEN NULL
     WHEN regexp_matches(size, '^[A-Za-z]') THEN 'letter'
     WHEN regexp_matches(size, '^[0-9]+(\\.[0-9]+)?$') AND TRY_CAST(size AS DOUBLE) > 2900 THEN 'pant'
     WHEN regexp_matches(size, '^[0-9]+(\\.[0-9]+)?$') AND TRY_CAST(size AS DOUBLE) BETWEEN 50 AND 188 THEN 'child'
     WHEN regexp_matches(size, '^[0-9]+(\\.[0-9]+)?$') AND TRY_CAST(size AS DOUBLE) BETWEEN 1 AND 20 THEN 'shoe_dress'
     ELSE 'other' END"""
