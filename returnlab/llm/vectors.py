"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into balanced binary codes. The codes are cut
into short parts, one per table, and vectors of the same label that agree in a part meet
in that table's bucket, where their original vectors are compared by cosine. Vectors
of different lengths have rotations and buckets of their own. Part
length follows the number of vectors, so buckets keep their size, and the number of
tables follows from the wanted recall. Crowded buckets are split into blocks, each
pair of which is a group of its own; equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlab.llm.components import components
from returnlab.operators.joins import broadcast_if_small
from returnlab.session import new_job_dir

MIN_COSINE = 0.93

#: Expected share of linked pairs that meet in a bucket, for pairs just at the limit.
RECALL = 0.98

#: Vectors that the rotations are learned from; every vector is indexed.
FIT_ROWS = 10_000
#: Wanted vectors per bucket, and per block of a crowded one.
BUCKET_ROWS = 100
BLOCK_ROWS = 2048


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_rotation(x: np.ndarray, seed: int, rounds: int = 50) -> np.ndarray:
    """Iterative quantisation: turn principal axes until the signs along them lose least. All
    planes between signs pass through the origin, so how often two vectors differ depends
    on the angle between them alone."""
    _, axes = np.linalg.eigh(x.T @ x)
    flat = x @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1], x.shape[1])))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return axes @ turn


def table_plan(n: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """(bits per table, number of tables) for n vectors."""
    bits = min(30, max(4, round(math.log2(max(1, n) / BUCKET_ROWS))))
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, from sorted batches."""
    kept: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        k = np.stack([batch.column(c).to_numpy() for c in keys], axis=1)
        cuts = [0, *(np.flatnonzero((k[1:] != k[:-1]).any(1)) + 1).tolist(), len(k)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if last is not None and tuple(k[a]) != last:
                yield pa.concat_tables(kept)
                kept = []
            last = tuple(k[a])
            kept.append(pa.Table.from_batches([batch.slice(a, b - a)]))
    if kept:
        yield pa.concat_tables(kept)


def _compare(group: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, linked vectors of each that no earlier table shows, lowest id each is connected with)."""
    n, table = group.num_rows, group["table"][0].as_py()
    ids, copies, block = group["id"].to_numpy(), group["copies"].to_numpy(), group["block"].to_numpy()
    x = unit(group["embedding"].combine_chunks().flatten().to_numpy().reshape(n, -1))
    codes = group["codes"].combine_chunks().flatten().to_numpy().reshape(n, -1)[:, :table]
    across = block.min() != block.max() or group["other"][0].as_py() != block[0]
    links, left, right = np.zeros(n, np.int64), [], []
    for a in range(0, n, 256):
        i, j = np.nonzero(x[a:a + 256] @ x.T >= min_cosine)
        i += a
        keep = (i != j) & ((block[i] != block[j]) if across else True)
        i, j = i[keep], j[keep]
        first = ~(codes[i] == codes[j]).any(1)
        links += np.bincount(i[first], copies[j[first]], n).astype(np.int64)
        left.append(i)
        right.append(j)
    i, j = np.concatenate(left), np.concatenate(right)
    low = ids.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        if (new == low).all():
            return ids, links, low
        low = new


def linked_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links (other vectors of the same label found with at least this cosine),
    component_id (smallest vec_id that links lead to, its own included) and kept of every row.

    ``rows`` has vec_id, label and embedding. A vector links with nothing when its label
    is null, or when it is null, empty or zero or has a null or non-finite component. Only
    vectors of equal length are linked. Rows that repeat a vector are linked with each other.
    """
    spark, folder = rows.sparkSession, new_job_dir(rows.sparkSession, "vector_links")
    value = F.col("embedding")
    sound = (F.col("label").isNotNull() & (F.size(value) > 0)
             & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0))
    sound_rows = rows.select("vec_id", "label", "embedding").where(F.coalesce(sound, F.lit(False)))
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    distinct = sound_rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    turns = {}
    for width, n in distinct.groupBy(F.size(value).alias("width")).count().orderBy("width").collect():
        rows_of_width = distinct.where(F.size(value) == width).orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS)
        sample = unit(np.array([r["embedding"] for r in rows_of_width.select("embedding").collect()]))
        bits, tables = table_plan(n, min_cosine)
        turn = np.concatenate([learn_rotation(sample, k) for k in range(math.ceil(bits * tables / width))], axis=1)[:, :bits * tables]
        turns[width] = turn, tables, bits
    if not turns:
        return alone.withColumn("kept", F.lit(True))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(4).to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                turn, tables, bits = turns[int(width)]
                x = unit(part.column(3).flatten().to_numpy().reshape(part.num_rows, -1))
                signs = (x @ turn >= 0).reshape(len(x), tables, bits)
                codes = signs @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32()))], [*part.schema.names, "codes"])

    kind = dict(distinct.dtypes)
    coded = distinct.select("id", "copies", F.xxhash64("label").alias("label"), "embedding", F.size(value).alias("width")).mapInArrow(
        code, f"id long, copies long, label long, embedding {kind['embedding']}, width int, codes array<int>")
    placed = coded.select("*", F.posexplode("codes").alias("table", "code"))
    bucket = ["label", "width", "table", "code"]
    crowded = (placed.groupBy(*bucket).count().where(F.col("count") > BLOCK_ROWS)
               .select(*bucket, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    spread = (placed.join(broadcast_if_small(crowded), bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    keys = [*bucket, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            if group.num_rows > 1:
                ids, links, low = _compare(group, min_cosine)
                found = (links > 0) | (low != ids)
                yield pa.RecordBatch.from_pydict({"id": ids[found], "links": links[found], "low": low[found]})

    spread.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, links long, low long").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    per_vector = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
                  .where("links is not null or copies > 1")
                  .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = sound_rows.join(per_vector, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (alone.unionByName(linked).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
