"""Links between documents whose sets of word shingles overlap, by multiple global orders.

Two sets with a Jaccard similarity of at least t differ in few shingles, so under any
order of all shingles they must share one among the first few of each. Three orders are
used. The first, by hash, costs one pass: a document with too many shingles among its
early ones that no other document has cannot have a partner, which settles most
documents. For those left, shingles are ordered from rare to common, ties by hash in the
second order and by another hash in the third; only pairs that share an early shingle in
both are verified on their whole sets. Documents with equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlab.llm.arrow_text import SPACE, give_back_memory, list_column, mix, text_bytes, word_hashes
from returnlab.llm.components import components
from returnlab.llm.selection import keep_chosen
from returnlab.operators.joins import broadcast_if_small
from returnlab.session import new_job_dir

WORDS = 5

#: Similarity of linked documents, in percent.
PERCENT = 80

#: Part of all hashes that the first order looks at. It changes the work, not the links.
EARLY = 0.3


def shingle_sets(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(ascending 64-bit hashes of each row's distinct shingles, n + 1 offsets). A row
    with fewer words is one shingle, a row without any is empty."""
    data, offsets = text_bytes(column)
    row, h = word_hashes(data, offsets, ~SPACE)
    n = len(offsets) - 1
    per_row = np.bincount(row, minlength=n)
    first = np.r_[0, np.cumsum(per_row)]
    size = np.minimum(per_row, words)[row]  # words in the shingle that begins here
    start = np.arange(len(h)) + size <= first[row + 1]
    s = size.astype(np.uint64)
    for k in range(words):
        inside = k < size
        s = np.where(inside, mix(s ^ np.roll(h, -k)), s)
    s, row = s[start], row[start]
    order = np.lexsort((s, row))
    s, row = s[order], row[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (row[1:] != row[:-1])
    return s[new], np.r_[0, np.cumsum(np.bincount(row[new], minlength=n))]


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _sets(docs: DataFrame, words: int, early: float) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set and its hashes below the share ``early``."""
    top = np.uint64(min(int(early * 2**64), 2**64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                s, o = shingle_sets(part.column(1), words)
                sums = [np.r_[np.uint64(0), np.cumsum(mix(s ^ np.uint64(seed)))] for seed in (0x1234567, 0x89ABCDEF)]
                row = np.repeat(np.arange(part.num_rows), np.diff(o))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(o)), *(pa.array(_signed(c[o[1:]] - c[o[:-1]])) for c in sums),
                     list_column(_signed(s[s < top]), np.bincount(row[s < top], minlength=part.num_rows), pa.int64()).cast(pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "shingles"])
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, shingles array<long>")


def _allowed(n: str, percent: int) -> F.Column:
    """How many shingles of a set of n a partner may lack."""
    return F.floor(F.col(n) * (100 - percent) / 100)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b"))


def linked_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, early: float = EARLY) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to, its own
    included) of every row of ``docs``. The linked pairs themselves are not given: two
    documents that others already connect are not compared.

    Words are split at ASCII white space, with A-Z in lower case. Documents without words or
    text have no shingles and no links. Documents that repeat a text, or a doc_id, are linked.
    """
    spark, folder = docs.sparkSession, new_job_dir(docs.sparkSession, "shingle_sets")
    _sets(docs, words, early).write.parquet(f"{folder}/early")
    early_sets = spark.read.parquet(f"{folder}/early")

    # First order: settle documents with too many early shingles of their own.
    alone = (early_sets.select("doc_id", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
             .groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")))
    known = early_sets.select("doc_id", "n_shingles", "set_a", "set_b")
    open_sets = (known.where("n_shingles > 0").join(alone, "doc_id", "left")
                 .where(F.coalesce("own", F.lit(0)) <= _allowed("n_shingles", percent))
                 .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")))
    open_sets.write.parquet(f"{folder}/open")
    open_ids = spark.read.parquet(f"{folder}/open").select(F.col("id").alias("doc_id"))
    chosen = docs.select("doc_id", "text").join(broadcast_if_small(open_ids), "doc_id", "left_semi")
    _sets(chosen, words, 1.0).select(F.col("doc_id").alias("id"), "shingles").dropDuplicates(["id"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # Second and third order: from rare to common, ties by two different hashes.
    single = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1")
    shared = (single.join(common, "shingle").groupBy("id", "n")
              .agg(F.collect_list(F.struct("seen", "shingle")).alias("shared"))
              .withColumn("room", (_allowed("n", percent) + 1 - (F.col("n") - F.size("shared"))).cast("int")).where("room > 0"))
    first = lambda order: F.slice(F.array_sort(order), 1, F.col("room"))
    other = F.transform("shared", lambda s: F.struct(s["seen"].alias("seen"), F.xxhash64(s["shingle"]).alias("by"), s["shingle"].alias("shingle")))
    shared.select("id", "n", (F.col("n") - F.size("shared")).alias("own"), F.transform(first(F.col("shared")), lambda s: s["shingle"]).alias("second"),
                  F.transform(first(other), lambda s: s["shingle"]).alias("third")).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    second = prefixes.select("id", "n", F.explode("second").alias("shingle"))

    # Groups of many similar documents: compare each with one of its group first ...
    links = None
    for k, lowest in enumerate((F.col("id"), F.xxhash64("id"))):
        centre = second.groupBy("shingle").agg(F.min_by("id", lowest).alias("a"))
        pairs = second.join(centre, "shingle").where("a <> id").select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
        _verified(pairs, sets, percent).write.parquet(f"{folder}/links{k}")
        found = spark.read.parquet(f"{folder}/links{k}")
        links = found if links is None else links.unionByName(found)
    reached = components(links)

    # ... and then, in both orders, only the pairs that are not connected yet.
    def candidates(order: str) -> DataFrame:
        early = (prefixes.select("id", "n", "own", F.posexplode(order).alias("at", "shingle")).join(reached, "id", "left")
                 .select("id", "n", "shingle", (F.col("n") - F.col("own") - F.col("at")).alias("left"), F.coalesce("component", "id").alias("group")))
        x, y = early.alias("x"), early.alias("y")
        # Behind the first shingle that a pair shares, enough must be left of both sets.
        near = F.least("x.left", "y.left") * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent
        return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.group") != F.col("y.group")) & near)
                .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())

    rest = _verified(candidates("second").join(candidates("third"), ["a", "b"], "left_semi"), sets, percent)
    groups = components(links.unionByName(rest))

    # Documents with equal sets share the component of the one that was compared.
    same = known.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    named = same.join(groups, "id", "left").where("copies > 1 or component is not null").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return known.join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group of linked documents keeps the one with the smallest id."""
    return keep_chosen(docs, linked_documents(docs).select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
