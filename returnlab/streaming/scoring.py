"""Score new order lines as they arrive, each line once, surviving stops and restarts.

Structured Streaming reads the batch export as a file stream; each
micro-batch is parsed and validated like the batch ingest, unparseable rows
go to a quarantine folder, a line id already scored by an earlier
micro-batch is skipped, and the remaining lines are scored with the saved
return model. Progress lives in the checkpoint folder; every micro-batch
writes its own sink folder (``batch_id=N``) in overwrite mode, so a replayed
micro-batch rewrites exactly what it wrote before: the sink is idempotent.

The stream never holds the whole batch, so the price deviation uses the
history's item means stored with the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.clean import clean_lines
from ..operators.return_model import ReturnModel
from ..sources.ingest import batch_frames
from ..sources.tables import BATCH_SCHEMA

SINK_SCHEMA = "order_item_id long, probability double, received_at timestamp"


def _scored_ids(spark: SparkSession, sink: str, before: int) -> DataFrame | None:
    try:
        done = spark.read.parquet(sink)
    except AnalysisException:
        return None
    return done.filter(F.col("batch_id") < before).select("order_item_id")


def score_micro_batch(spark: SparkSession, raw: DataFrame, batch_id: int, model: ReturnModel,
                      lookup: DataFrame, sink: str, quarantine: str) -> None:
    typed, bad, _ = batch_frames(raw)
    bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    seen = _scored_ids(spark, sink, batch_id)
    new = typed if seen is None else typed.join(seen, "order_item_id", "left_anti")
    lines = clean_lines(new, lookup)
    scored = model.score(lines, own_item_means=False)
    out = scored.join(new.select("order_item_id", "received_at"), "order_item_id")
    out.select("order_item_id", "probability", "received_at").write.mode("overwrite").parquet(
        f"{sink}/batch_id={batch_id}")


def run_scoring_stream(spark: SparkSession, source_dir: str, file_glob: str, model_path: str,
                       lookup: DataFrame, sink: str, checkpoint: str, quarantine: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, then stop; call again later to continue."""
    model = ReturnModel.load(spark, model_path)
    reader = spark.readStream.schema(BATCH_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    q = (stream.writeStream
         .foreachBatch(lambda df, i: score_micro_batch(spark, df, i, model, lookup, sink, quarantine))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def scored_lines(spark: SparkSession, sink: str) -> DataFrame:
    try:
        return spark.read.parquet(sink).select("order_item_id", "probability", "received_at")
    except AnalysisException:
        return spark.createDataFrame([], SINK_SCHEMA)
