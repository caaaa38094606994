"""Ingest: type the raw exports, validate, quarantine, and keep one row per line.

``typed_history`` / ``typed_batch`` are lazy DataFrames that later jobs build
on; ``ingest_history_to`` / ``ingest_batch_to`` additionally write the typed
table, the quarantined rows and a small report below a folder.

Deduplication is one ``groupBy(order_item_id)`` per table: partial aggregation
folds exact copies map-side and the shuffle is keyed by the line id, which is
evenly spread even when one customer or item is hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..operators.joins import ENTITY_ROWS, broadcast_if_small
from ..session import new_job_dir
from .tables import BATCH_DATE_FORMAT, HISTORY_DATE_FORMAT, read_table

LINE_COLUMNS = [
    "order_item_id", "order_date", "delivery_date", "item_id", "size", "color",
    "manufacturer_id", "price", "customer_id", "salutation", "date_of_birth",
    "state", "creation_date",
]
DATE_COLUMNS = ["order_date", "delivery_date", "date_of_birth", "creation_date"]
HISTORY_COLUMNS = LINE_COLUMNS + ["return_shipment"]
BATCH_COLUMNS = LINE_COLUMNS + ["received_at"]


def _typed(raw: DataFrame, fmt: str, extra: list[str]) -> DataFrame:
    """Typed columns, and the row as it was read in ``_raw``."""
    cols = [F.struct(*raw.columns).alias("_raw")]
    for c in LINE_COLUMNS + extra:
        cols.append(parse_date(c, fmt).alias(c) if c in DATE_COLUMNS else F.col(c))
    return raw.select(*cols)


def _history_rule(order_date: Column, label: Column) -> Column:
    """Name of the first validation rule a history row breaks, or null."""
    return (F.when(order_date.isNull(), F.lit("order_date_unparseable"))
            .when(label.isNull() | ~label.isin(0, 1), F.lit("return_shipment_not_0_or_1")))


def _with_rule_history(raw: DataFrame) -> DataFrame:
    typed = _typed(raw, HISTORY_DATE_FORMAT, ["return_shipment"])
    return typed.withColumn(
        "_rule", _history_rule(F.col("order_date"), F.col("return_shipment")))


def _parted(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that keep all rules, the others as they were read with the rule they broke)."""
    return (checked.filter(F.col("_rule").isNull()).drop("_rule", "_raw"),
            checked.filter(F.col("_rule").isNotNull()).select("_raw.*", "_rule"))


def _one_per_id(df: DataFrame, columns: list[str], first_by: list[str] | None = None) -> DataFrame:
    """One row per order_item_id: the least row in ``first_by + columns`` order, nulls first.

    Also returns ``_n_rows`` (copies of the id) and ``_n_variants`` (1 when all
    copies are equal, 2 when they differ).
    """
    first_by = first_by or []
    order = first_by + [c for c in columns if c != "order_item_id" and c not in first_by]
    row = F.struct(*[F.col(c) for c in order])
    agg = (df.groupBy("order_item_id")
           .agg(F.min(row).alias("_first"), F.max(row).alias("_last"), F.count("*").alias("_n_rows")))
    return agg.select(
        "order_item_id", *[F.col(f"_first.{c}").alias(c) for c in order],
        "_n_rows", F.when(F.col("_first") == F.col("_last"), 1).otherwise(2).alias("_n_variants"),
    ).select(*columns, "_n_rows", "_n_variants")


def repeats_apart(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose order_item_id occurs once, rows of repeated ids). Only the ids are shuffled.

    ``rows`` is read three times, first for its ids alone.
    """
    path = new_job_dir(rows.sparkSession, "repeated_lines")
    (rows.groupBy(F.col("order_item_id").alias("_repeated")).count().where("count > 1")
     .select("_repeated").write.parquet(path))
    repeated = rows.sparkSession.read.parquet(path)
    again, side = rows["order_item_id"].eqNullSafe(repeated["_repeated"]), broadcast_if_small(repeated, ENTITY_ROWS)
    return rows.join(side, again, "left_anti"), rows.join(side, again, "left_semi")


def without_repeats(passing: DataFrame, columns: list[str], first_by: list[str] | None = None) -> DataFrame:
    """The rows that ``_one_per_id`` chooses. Only rows of repeated ids are shuffled and compared."""
    single, again = repeats_apart(passing)
    return single.select(*columns).unionByName(_one_per_id(again, columns, first_by).select(*columns))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Every different row once. Rows that are equal share their order_item_id, so only those of repeated ids are compared."""
    single, again = repeats_apart(rows)
    return single.unionByName(again.dropDuplicates())


def typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated history lines, one row per order_item_id.

    Dates are ISO text; anything else (``?``, empty, garbage) becomes null.
    A row passes when its order date parses and its label is 0 or 1. Copies
    of a line id collapse to one row (the least, should copies ever differ).
    """
    return history_frames(read_table(spark, data_dir, "order_history"))[0]


def history_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``typed_history``, for a table that is about to be saved."""
    passing, _ = _parted(_with_rule_history(read_table(spark, data_dir, "order_history")))
    return without_repeats(passing, HISTORY_COLUMNS)


def history_frames(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed lines, quarantined rows with their rule, per-id copy counts)."""
    checked = _with_rule_history(raw)
    passing, quarantine = _parted(checked)
    one = _one_per_id(passing, HISTORY_COLUMNS)
    return one.select(*HISTORY_COLUMNS), quarantine, one


def _with_rule_batch(raw: DataFrame) -> DataFrame:
    return _typed(raw, BATCH_DATE_FORMAT, ["received_at"]).withColumn(
        "_rule", F.when(F.col("order_date").isNull(), F.lit("order_date_unparseable")))


def batch_frames(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    passing, quarantine = _parted(_with_rule_batch(raw))
    # The first delivery of a line wins; exact copies at the same instant collapse.
    one = _one_per_id(passing, BATCH_COLUMNS, first_by=["received_at"])
    return one.select(*BATCH_COLUMNS), quarantine, one


def typed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed batch lines, one per order_item_id: the earliest received copy."""
    return batch_frames(read_table(spark, data_dir, "order_batch"))[0]


def batch_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``typed_batch``, for a table that is about to be saved."""
    passing, _ = _parted(_with_rule_batch(read_table(spark, data_dir, "order_batch")))
    return without_repeats(passing, BATCH_COLUMNS, first_by=["received_at"])


def color_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour lookup with the text ``NA`` turned into a missing family."""
    cm = read_table(spark, data_dir, "color_map")
    return cm.select("raw_color", F.when(F.col("family") == "NA", F.lit(None))
                     .otherwise(F.col("family")).alias("family"))


@dataclass
class IngestReport:
    typed_path: str
    quarantine_path: str
    n_rows_read: int
    n_quarantined: int
    n_lines: int
    n_repeats_dropped: int
    n_conflicting_ids: int

    def as_dict(self) -> dict:
        return dict(self.__dict__)


def _write_ingest(spark: SparkSession, typed: DataFrame, quarantine: DataFrame, per_id: DataFrame,
                  out_dir: str, columns: list[str]) -> IngestReport:
    typed_path, q_path = f"{out_dir}/typed", f"{out_dir}/quarantine"
    # Keep the per-id copy counts with the typed rows so one write yields both
    # the table and the repeat statistics.
    per_id.write.mode("overwrite").parquet(f"{out_dir}/_with_counts")
    stats_src = spark.read.parquet(f"{out_dir}/_with_counts")
    stats_src.select(*columns).write.mode("overwrite").parquet(typed_path)
    quarantine.write.mode("overwrite").parquet(q_path)
    s = stats_src.agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum("_n_rows"), F.lit(0)).alias("n_rows"),
        F.count_if(F.col("_n_variants") > 1).alias("n_conflicts"),
    ).first()
    n_q = spark.read.parquet(q_path).count()
    # Typed rows are unique by construction; verify rather than assume.
    dup = spark.read.parquet(typed_path).groupBy("order_item_id").count().filter("count > 1").limit(1).count()
    if dup:
        raise AssertionError("typed table has a repeated order_item_id")
    report = IngestReport(typed_path, q_path, int(s["n_rows"]) + n_q, n_q, int(s["n_lines"]),
                          int(s["n_rows"]) - int(s["n_lines"]), int(s["n_conflicts"]))
    spark.createDataFrame([report.as_dict()], ", ".join(f"{k} {'string' if isinstance(v, str) else 'long'}" for k, v in report.as_dict().items())
                          ).coalesce(1).write.mode("overwrite").json(f"{out_dir}/report")
    return report


def ingest_history_to(spark: SparkSession, data_dir: str, out_dir: str) -> IngestReport:
    """Type and validate the history, writing ``typed/``, ``quarantine/`` and ``report/`` below ``out_dir``."""
    typed, quarantine, per_id = history_frames(read_table(spark, data_dir, "order_history"))
    return _write_ingest(spark, typed, quarantine, per_id, out_dir, HISTORY_COLUMNS)


def ingest_batch_to(spark: SparkSession, data_dir: str, out_dir: str) -> IngestReport:
    """Type the batch file, drop re-deliveries and write ``typed/``, ``quarantine/`` and ``report/``."""
    typed, quarantine, per_id = batch_frames(read_table(spark, data_dir, "order_batch"))
    return _write_ingest(spark, typed, quarantine, per_id, out_dir, BATCH_COLUMNS)
