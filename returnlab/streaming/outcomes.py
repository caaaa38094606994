"""Keep the daily return rate of scored lines current as outcome reports stream in.

Reports are joined to the batch lines (reports for unknown lines are counted
aside). A stateful operator keyed by line id (``applyInPandasWithState``)
holds each line's winning report (latest ``reported_at``, a return winning
ties) and emits a change only when the winner's label changes: +1 line the
first time, and a +1/-1 shift between kept and returned on a correction. A
``foreachBatch`` sink adds those changes to the per-day table and writes a
new version keyed by micro-batch id, so a replayed micro-batch rewrites the
same version and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from ..sources.tables import OUTCOME_SCHEMA

DELTA_SCHEMA = "order_date date, d_lines long, d_returned long"
STATE_SCHEMA = "reported_at timestamp, return_shipment int, order_date date"
DAILY_SCHEMA = "order_date date, n_lines long, n_returned long"


def _utc(t) -> pd.Timestamp:
    t = pd.Timestamp(t)
    return t.tz_convert("UTC").tz_localize(None) if t.tz is not None else t


def _winner_changes(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    reports = pd.concat(list(batches), ignore_index=True)
    if reports.empty:
        return
    reports = reports.sort_values(["reported_at", "return_shipment"])
    best = reports.iloc[-1]
    best_at, best_ret, day = _utc(best["reported_at"]), int(best["return_shipment"]), best["order_date"]
    if state.exists:
        old_at, old_ret, old_day = state.get
        old_at = _utc(old_at)
        if (old_at, old_ret) >= (best_at, best_ret):
            return
        state.update((best_at.to_pydatetime(), best_ret, old_day))
        if best_ret != old_ret:
            yield pd.DataFrame({"order_date": [old_day], "d_lines": [0], "d_returned": [best_ret - old_ret]})
        return
    state.update((best_at.to_pydatetime(), best_ret, day))
    yield pd.DataFrame({"order_date": [day], "d_lines": [1], "d_returned": [best_ret]})


def _latest_version(spark: SparkSession, table: str, before: int) -> DataFrame | None:
    try:
        t = spark.read.parquet(table)
    except AnalysisException:
        return None
    prev = t.filter(F.col("v") < before).agg(F.max("v")).first()[0]
    return None if prev is None else t.filter(F.col("v") == prev).drop("v")


def _apply_changes(spark: SparkSession, changes: DataFrame, batch_id: int, daily: str) -> None:
    delta = changes.groupBy("order_date").agg(F.sum("d_lines").alias("d_lines"),
                                              F.sum("d_returned").alias("d_returned"))
    prev = _latest_version(spark, daily, batch_id)
    if prev is None:
        prev = spark.createDataFrame([], DAILY_SCHEMA)
    merged = (prev.join(delta, "order_date", "full")
              .select("order_date",
                      (F.coalesce("n_lines", F.lit(0)) + F.coalesce("d_lines", F.lit(0))).cast("long").alias("n_lines"),
                      (F.coalesce("n_returned", F.lit(0)) + F.coalesce("d_returned", F.lit(0))).cast("long")
                      .alias("n_returned")))
    merged.write.mode("overwrite").parquet(f"{daily}/v={batch_id}")


def run_outcome_stream(spark: SparkSession, source_dir: str, file_glob: str, batch_lines: DataFrame,
                       daily: str, orphans: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process the outcome reports available now into the per-day table, then stop."""
    reader = spark.readStream.schema(OUTCOME_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = reader.parquet(source_dir)
    lines = batch_lines.select("order_item_id", "order_date")
    known = reports.join(lines, "order_item_id", "inner")
    unknown = reports.join(lines, "order_item_id", "left_anti")
    changes = known.groupBy("order_item_id").applyInPandasWithState(
        _winner_changes, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    q1 = (changes.writeStream.foreachBatch(lambda df, i: _apply_changes(spark, df, i, f"{daily}"))
          .option("checkpointLocation", f"{checkpoint}/changes").trigger(availableNow=True).start())
    q2 = (unknown.writeStream.foreachBatch(
        lambda df, i: df.agg(F.count("*").alias("orphan_reports")).write.mode("overwrite")
        .parquet(f"{orphans}/batch_id={i}"))
        .option("checkpointLocation", f"{checkpoint}/orphans").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()


def daily_table(spark: SparkSession, daily: str) -> DataFrame:
    latest = _latest_version(spark, daily, 1 << 62)
    if latest is None:
        latest = spark.createDataFrame([], DAILY_SCHEMA)
    return latest.filter(F.col("n_lines") > 0).select(
        "order_date", "n_lines", "n_returned", (F.col("n_returned") / F.col("n_lines")).alias("return_rate"))
