"""Ranked lexical search for a set of items over all documents, turned round.

The items are few and the documents many, so the inverted index is built over the
items' terms and sent to the tasks, and the documents stream through it: every document
is counted once, its counts are looked up in the index, and each task keeps a heap of the
best documents of each item. The heaps are merged at the end, so what is shuffled depends
on the number of items and tasks, not on the documents. Items beyond the size that one
index may have are searched in further passes.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlab.session import new_job_dir

#: Documents returned for each item.
TOP = 10

#: Bytes of terms in the index of one pass.
INDEX_BYTES = 8 << 20

#: Scores held at once, as documents times items, and bytes of a text whose terms are counted at once.
_CELLS = 1 << 20
_PART = 1 << 20

#: Terms are runs of letters, digits and non-ASCII characters; A-Z count as a-z, all else as a gap.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    text, counts, at = text.translate(_TERM_BYTES), Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + _PART)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


@dataclass
class Index:
    """Postings of some items: the items holding term t are ``holders[starts[t]:starts[t + 1]]``."""
    items: list
    terms: list[bytes]
    starts: np.ndarray
    holders: np.ndarray

    @staticmethod
    def of(rows: list) -> "Index":
        items = sorted({r["item_id"] for r in rows}, key=lambda i: (i is not None, i))
        place = {item: k for k, item in enumerate(items)}
        postings = sorted((bytes(r["term"]), place[r["item_id"]]) for r in rows)
        terms = sorted({t for t, _ in postings})
        number = {t: k for k, t in enumerate(terms)}
        sizes = np.bincount([number[t] for t, _ in postings], minlength=len(terms))
        return Index(items, terms, np.r_[0, np.cumsum(sizes)], np.array([k for _, k in postings], np.int64))


def _item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [list(term_counts(t or b"")) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, terms array<binary>")
    return found.select("item_id", F.explode("terms").alias("term")).distinct()


def _counted(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Each document with a term at all: its number of terms, and how often it has those of the index."""
    known = docs.sparkSession.sparkContext.broadcast({t: k for k, t in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                counts = term_counts(text.as_py() or b"")
                own = [(number[t], n) for t, n in counts.items() if t in number]
                sizes.append(counts.total())
                found.append([k for k, _ in own])
                times.append([n for _, n in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0")


class _Heaps:
    """The best documents of each item so far: highest score first, then smallest id."""

    def __init__(self, items: int, top: int):
        self.top, self.heaps = top, [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)  # scores below this change nothing

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each id and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        order = np.lexsort((ids[row], -scores[row, item], item))
        row, item = row[order], item[order]
        first = np.searchsorted(item, item, "left")
        best = np.arange(len(item)) - first < self.top
        for r, i in zip(row[best].tolist(), item[best].tolist()):
            heap, entry = self.heaps[i], (int(scores[r, i]), -int(ids[r]))
            if len(heap) < self.top:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.top:
                self.least[i] = heap[0][0]


def _scores(batch: pa.RecordBatch, index: Index, weight: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Score of every document of the batch for every item."""
    lists = batch.column(2)
    row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
    term, times = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
    gain = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[row]))
    holders = index.starts[term + 1] - index.starts[term]
    each = np.repeat(np.arange(len(term)), holders)
    within = np.arange(len(each)) - np.repeat(np.cumsum(holders) - holders, holders)
    scores = np.zeros((batch.num_rows, len(index.items)), np.int64)
    np.add.at(scores, (row[each], index.holders[index.starts[term[each]] + within]), gain[each])
    return scores


def _streamed(docs: DataFrame, index: Index, item_type: str, top: int) -> DataFrame:
    """item_id, doc_id and score of the best documents that each task saw."""
    spark = docs.sparkSession
    path = new_job_dir(spark, "term_counts")
    _counted(docs, index.terms).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    seen = np.zeros(len(index.terms), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        seen[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in seen.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((index, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weight = shared.value
        heaps, step = _Heaps(len(index.items), top), max(1, _CELLS // len(index.items))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                # A document of average length has the norm 100. Python's integers don't overflow.
                norm = np.array([10 + 90 * n * n_docs // n_terms for n in part.column(1).to_pylist()], np.int64)
                heaps.add(part.column(0).to_numpy(), _scores(part, index, weight, norm))
        found = [(index.items[i], -doc, score) for i, heap in enumerate(heaps.heaps) for score, doc in heap]
        yield pa.RecordBatch.from_pylist([{"item_id": i, "doc_id": d, "score": s} for i, d, s in found], schema)

    schema = pa.schema([("item_id", pa.int64() if item_type == "bigint" else pa.string()), ("doc_id", pa.int64()), ("score", pa.int64())])
    return counted.where("doc_id is not null").mapInArrow(run, f"item_id {item_type}, doc_id long, score long")


def _best(found: DataFrame, top: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text):
    item_id, rank (from 1), doc_id and score, best first, equal scores by doc_id.

    A term found in few documents weighs more; repeats of a term count less and less, and
    less in long documents. Only scores above 0 count, so an item may have fewer documents,
    and one without terms has none. Null texts have no terms. Rows of ``items`` with one
    item_id (or with none) are one item. Rows that repeat a doc_id are documents of their
    own; those without one count in the statistics but are never returned. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    path = new_job_dir(spark, "item_terms")
    _item_terms(items.withColumn("item_id", F.col("item_id").cast("long" if items.schema["item_id"].dataType.typeName() in (
        "long", "integer", "short", "byte") else "string"))).write.parquet(path)
    terms = spark.read.parquet(path)
    size = terms.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    passes = math.ceil(size / index_bytes)
    own_pass, item_type = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes))), dict(terms.dtypes)["item_id"]
    indexes = (Index.of(terms.where(own_pass == k).collect()) for k in range(passes))
    found = [_streamed(docs, index, item_type, top) for index in indexes if index.items]
    if not found:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    # Heaps are merged in groups first, as there is one for each task.
    some = _best(reduce(DataFrame.unionByName, found).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), top, "item_id", "part")
    return _best(some, top, "item_id").select("item_id", "rank", "doc_id", "score")
