"""Taking documents out of a table by id, and joins that common keys don't slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlab.operators.joins import broadcast_if_small
from returnlab.session import new_job_dir

#: Keys with more than this part of all rows are broadcast, so there are fewer of them than this.
COMMON_KEYS = 10_000


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` that have a key in ``keys``, with its columns. ``keys`` has one row for each key
    and says in ``times`` how many of ``rows`` have it.

    Rows of a common key stay where they are, as such keys are few and can be broadcast; all
    others are shuffled by key. Both tables are read twice, so they should be saved ones.
    """
    total = keys.agg(F.sum("times")).first()[0] or 0
    common = F.col("times") > total / COMMON_KEYS
    few = F.broadcast(keys.where(common))
    return rows.join(few, on).unionByName(rows.join(few, on, "left_anti").join(keys.where(~common), on))


def _one_of_equal_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id and text. Only rows that repeat a doc_id are moved."""
    path = new_job_dir(docs.sparkSession, "repeated_ids")
    docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("__repeated_id")).write.parquet(path)
    repeated = docs.sparkSession.read.parquet(path)
    if repeated.isEmpty():
        return docs
    again, side = docs["doc_id"] == repeated["__repeated_id"], broadcast_if_small(repeated)
    return docs.join(side, again, "left_anti").unionByName(docs.join(side, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_chosen(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without the ids for which no row of ``decisions``
    (doc_id, kept) says to keep them. Rows without an id stay, and nothing is said about them.
    Of rows that are equal in doc_id and text, one stays."""
    path = new_job_dir(docs.sparkSession, "dropped")
    (decisions.where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
     .where("not kept").select(F.col("doc_id").alias("__dropped_id")).write.parquet(path))
    dropped = docs.sparkSession.read.parquet(path)
    return _one_of_equal_rows(docs.join(broadcast_if_small(dropped), docs["doc_id"] == dropped["__dropped_id"], "left_anti"))
