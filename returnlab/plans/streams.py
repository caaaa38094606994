"""Streaming jobs: score the batch export as it arrives; keep the daily return rate current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import apply_runtime_conf, new_job_dir
from ..sources.ingest import color_lookup, typed_batch
from ..streaming.outcomes import daily_table, run_outcome_stream
from ..streaming.scoring import run_scoring_stream, scored_lines
from .models import _full_model_path


def stream_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch file through the saved return model; one scored row per line id."""
    apply_runtime_conf(spark)
    model_path = _full_model_path(spark, data_dir)
    out = new_job_dir(spark, "stream_score_orders")
    run_scoring_stream(spark, data_dir, "order_batch.parquet", model_path, color_lookup(spark, data_dir),
                       f"{out}/sink", f"{out}/checkpoint", f"{out}/quarantine")
    return scored_lines(spark, f"{out}/sink")


def stream_outcome_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the outcome reports into the per-day return rate of batch lines."""
    apply_runtime_conf(spark)
    out = new_job_dir(spark, "stream_outcome_daily_rate")
    run_outcome_stream(spark, data_dir, "batch_outcomes.parquet", typed_batch(spark, data_dir),
                       f"{out}/daily", f"{out}/orphans", f"{out}/checkpoint")
    return daily_table(spark, f"{out}/daily")
