"""Exact document deduplication by content-defined chunk recipes.

Each text is cut where its own content says so (a rolling hash over the last 32
bytes has its top bits clear), so equal stretches give equal chunks wherever they
stand. A chunk is known by a 64-bit address; chunks that share an address are
verified by their SHA-256 digests, and an address that stands for two contents is
replaced by those digests. Documents are equal when their ordered lists of chunk
identifiers are equal: only those short lists are shuffled and compared, the texts
themselves are read once and never moved.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlab.llm.arrow_text import give_back_memory
from returnlab.llm.selection import keep_chosen
from returnlab.session import new_job_dir

#: A boundary has this many leading zero bits: chunks of 4 KB on average.
CHUNK_BITS = 12

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_WHITE = re.compile(rb"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")


def one_space(text: bytes) -> bytes:
    """The text with every run of ASCII white space as one space."""
    return _WHITE.sub(b" ", text)


def chunks(text: bytes, bits: int = CHUNK_BITS) -> list[bytes]:
    """Cut a text behind every position whose last 32 bytes hash to ``bits`` leading zeros."""
    rolled = _GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    ends = np.flatnonzero(rolled >> np.uint32(32 - bits) == 0) + 1
    bounds = [0, *(e for e in ends.tolist() if e < len(text)), len(text)]
    return [text[a:b] for a, b in zip(bounds[:-1], bounds[1:]) if b > a]


def recipes(docs: DataFrame, address: Callable[[bytes], int] = xxhash.xxh3_64_intdigest) -> DataFrame:
    """doc_id, the text's digest and, chunk by chunk, addresses and digests. Null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [one_space(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
                cut = [chunks(t) for t in texts]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0), "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
                    "addresses": pa.array([[address(c) - 2**63 for c in cs] for cs in cut], pa.list_(pa.int64())),
                    "digests": pa.array([[hashlib.sha256(c).digest() for c in cs] for cs in cut], pa.list_(pa.binary())),
                })
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, text_sha256 string, addresses array<long>, digests array<binary>")


def duplicate_groups(docs: DataFrame, address: Callable[[bytes], int] = xxhash.xxh3_64_intdigest) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (the smallest doc_id with the same
    text, white space aside), group_size, kept and text_sha256.

    Null and empty texts are equal to each other. Rows that repeat a doc_id count
    separately in group_size and share the decision. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_job_dir(spark, "chunk_recipes")
    recipes(docs, address).write.parquet(path)
    read = spark.read.parquet(path)

    used = read.select("doc_id", F.explode(F.arrays_zip("addresses", "digests")).alias("c")).select(
        "doc_id", F.col("c.addresses").alias("address"), F.col("c.digests").alias("digest"))
    ambiguous = (used.groupBy("address").agg(F.min("digest").alias("a"), F.max("digest").alias("b"))
                 .where("a <> b").select("address"))
    affected = used.join(ambiguous, "address", "left_semi").select("doc_id").distinct().withColumn("by_digest", F.lit(True))
    named = read.join(affected, "doc_id", "left").select(
        "doc_id", "text_sha256",
        F.when(F.col("by_digest"), F.concat(F.lit("d"), F.array_join(F.transform("digests", F.hex), ",")))
        .otherwise(F.array_join(F.transform("addresses", lambda x: x.cast("string")), ",")).alias("recipe"))
    # An ambiguous address anywhere in a list makes all documents with that list use digests, so equal texts still agree.
    groups = named.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns."""
    return keep_chosen(docs, duplicate_groups(docs).select("doc_id", "kept"))
