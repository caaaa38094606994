"""Removal of long byte strings that occur more than once, by sorted suffixes.

A string of 200 bytes is looked up by one suffix in it: the one that begins with the
smallest hash of 32 bytes, wherever the string stands. Only such suffixes are indexed,
about one in 70. Suffixes whose beginning occurs nowhere else are done at once, and so
are those whose whole surroundings occur twice. The others are range-partitioned by
their leading bytes with sampled splitters and sorted; within a run of equal beginnings
all strings of 200 bytes are compared: hashes find the candidates, their bytes decide. A
beginning with very many suffixes is split into blocks, and strings that stay single in
their block are compared across blocks by 128 bits of hashes.

A row is known by its doc_id and its text, so rows that repeat a doc_id keep their own spans.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlab.llm.arrow_text import give_back_memory, mix, text_bytes
from returnlab.llm.selection import join_counted
from returnlab.operators.joins import BROADCAST_ROWS, broadcast_if_small
from returnlab.session import new_job_dir

#: Length of the strings that may occur only once, and of the beginnings that suffixes are found by.
REPEAT_BYTES = 200
LEAD_BYTES = 32

#: Suffixes with one beginning that are compared at once, and how many are gathered when beginnings are rare.
BLOCK_ROWS = 2000
RUN_ROWS = 2000

#: Type of the column that tells rows apart.
_ROW = "struct<doc_id: long, text: long>"

_STEP = 0x9E3779B97F4A7C15
_VALUES, _OTHER_VALUES = np.random.default_rng(11).integers(1, 2**63, (2, 256), dtype=np.uint64)

#: Bytes hashed at once. A worker keeps its memory for later jobs, so this stays small.
_PART = 1 << 18


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ups = np.full(n + 1, _STEP, np.uint64)
    downs = np.full(n + 1, pow(_STEP, -1, 2**64), np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


class Hashes:
    """64-bit hashes of any stretches of some bytes."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _VALUES):
        ups, self.downs = _powers(1 << max(12, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * ups[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.downs[start])

    def every(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return self.of(slice(0, n), slice(length, length + n))


def _sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    span, low = 1, a
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    n = len(a) - width + 1
    return np.minimum(low[:n], low[width - span:width - span + n])


def _suffixes(data: np.ndarray, offsets: np.ndarray, size: int, lead: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, start, place, end, hash of the beginning, hash of the surroundings) of indexed
    suffixes: the strings looked up by the suffix at ``place`` fill the row from start to end."""
    for a in range(0, len(data), _PART):
        low, high = max(0, a - 2 * size), min(len(data), a + _PART + 2 * size)
        part = data[low:high]
        if len(part) < size:
            continue
        hashes = Hashes(part)
        order = hashes.every(lead) >> np.uint64(24) << np.uint64(24) | np.arange(len(part) - lead + 1, dtype=np.uint64)
        starts = np.arange(low, high - size + 1)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, low, high)))[:len(starts)]
        whole = starts + size <= offsets[row + 1]
        chosen = _sliding_min(order, size - lead + 1)[whole] & np.uint64((1 << 24) - 1)
        found, first, n = np.unique(chosen.astype(np.int64), return_index=True, return_counts=True)
        own = (found + low >= a) & (found + low < a + _PART)
        found, left, n = found[own], np.flatnonzero(whole)[first[own]], n[own]
        right = left + n - 1 + size
        row = np.searchsorted(offsets, found + low, "right") - 1
        around = mix(hashes.of(left, right) ^ (found - left).astype(np.uint64))
        move = low - offsets[row]
        yield row, left + move, found + move, right + move, hashes.of(found, found + lead), around


def _index(docs: DataFrame, size: int, lead: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, at, end, begin, around in _suffixes(*text_bytes(batch.column(1)), size, lead):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, (start, at, end, begin.view(np.int64), around.view(np.int64)))],
                                                 ["row", "start", "at", "end", "lead", "around"])
        give_back_memory()

    return docs.select("row", "text").mapInArrow(run, f"row {_ROW}, start long, at long, end long, lead long, around long")


def _surroundings(docs: DataFrame) -> DataFrame:
    """For each place of ``docs.places``: the suffix, and what stands before it, of the strings looked up there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (text, places) in enumerate(zip(batch.column(1), batch.column(2).to_pylist())):
                text = text.as_buffer().to_pybytes()
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column(0).take(pa.array([k] * len(places), pa.int32())), "start": [p["start"] for p in places], "single": [p["single"] for p in places], "block": [p["block"] for p in places],
                    "before": [text[p["start"]:p["at"]] for p in places], "suffix": [text[p["at"]:p["end"]] for p in places]})

    return docs.select("row", "text", "places").mapInArrow(run, f"row {_ROW}, start long, single boolean, block long, before binary, suffix binary")


def _equal(data: np.ndarray, x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """Whether the strings of ``size`` bytes at x and y are equal, for ascending x. Where both follow the pair
    before, one more byte tells; only if a byte differs somewhere is every pair compared in full."""
    def whole(k: np.ndarray) -> np.ndarray:
        parts = [(data[x[p, None] + np.arange(size)] == data[y[p, None] + np.arange(size)]).all(1) for p in np.split(k, range(4096, len(k), 4096))]
        return np.concatenate(parts)

    same = data[x + size - 1] == data[y + size - 1]
    first = np.flatnonzero(np.r_[True, (np.diff(x) != 1) | (np.diff(y) != 1)])
    same[first] = whole(first)
    return same if same.all() else whole(np.arange(len(x)))


def _compare(rows: pa.Table, size: int) -> Iterator[pa.RecordBatch]:
    """Strings of ``size`` bytes that occur twice among these rows; and of rows in blocks,
    one of each distinct string, to be compared with other blocks."""
    import pyarrow.compute as pc

    data, offsets = text_bytes(pc.binary_join_element_wise(rows["before"], rows["suffix"], b"").combine_chunks().cast(pa.large_binary()))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(np.arange(len(data)) + size <= offsets[row + 1])
    if not len(at):
        return
    row, h = row[at], Hashes(data).every(size)[at]
    order = np.argsort(h, kind="stable")
    same = np.diff(h[order]) == 0
    pairs = np.flatnonzero(same)
    if len(pairs):
        pairs = pairs[np.argsort(order[pairs])]
        same[pairs] = _equal(data, at[order[pairs]], at[order[pairs + 1]], size)
    again = np.zeros(len(at), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    first = np.ones(len(at), bool)
    first[order[1:]] = ~same
    single = rows["single"].combine_chunks().to_numpy(zero_copy_only=False)[row]
    place = rows["start"].to_numpy()[row] + at - offsets[row]
    ids = rows["row"].combine_chunks()

    def batch(k: np.ndarray, ends: np.ndarray, *string: np.ndarray) -> pa.RecordBatch:
        hashes = [pa.array(s.view(np.int64)) for s in string] or [pa.nulls(len(k), pa.int64())] * 2
        return pa.RecordBatch.from_arrays([ids.take(pa.array(row[k])), pa.array(place[k]), pa.array(ends), pa.array(single[k]), *hashes],
                                          ["row", "start", "end", "single", "string", "other"])

    k = np.flatnonzero(again & single)
    if len(k):
        new = np.r_[True, (np.diff(k) != 1) | (np.diff(row[k]) != 0)]
        last = np.r_[np.flatnonzero(new)[1:] - 1, len(k) - 1]
        yield batch(k[new], place[k[last]] + size)
    k = np.flatnonzero(first & (rows["block"].to_numpy()[row] >= 0))
    if len(k):
        yield batch(k, place[k] + size, h[k], Hashes(data, _OTHER_VALUES).every(size)[at[k]])


def _sorted_runs(batches: Iterator[pa.RecordBatch], lead: int) -> Iterator[pa.Table]:
    """Consecutive sorted rows, about ``RUN_ROWS`` at once, never parting equal beginnings of one block."""
    import pyarrow.compute as pc

    kept, n = [], 0
    for batch in batches:
        for a in range(0, batch.num_rows, RUN_ROWS):
            kept.append(pa.Table.from_batches([batch.slice(a, RUN_ROWS)]))
            n += kept[-1].num_rows
            if n < RUN_ROWS:
                continue
            rows = pa.concat_tables(kept).combine_chunks()
            begin = pc.binary_slice(rows["suffix"], 0, lead)
            last = pc.and_(pc.equal(begin, begin[-1]), pc.equal(rows["block"], rows["block"][-1]))
            cut = pc.index(last, True).as_py()
            if cut:
                yield rows.slice(0, cut)
            kept, n = [rows.slice(cut)], n - cut
    if n:
        yield pa.concat_tables(kept).combine_chunks()


def _merge(spans: DataFrame) -> DataFrame:
    """row and its spans in order, overlapping and touching ones as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(1)
            row, flat = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten()
            start, end = (flat.field(k).to_numpy() for k in (0, 1))
            # With its row's number in front, a span begins anew when it lies behind all before it.
            shift = row * (int(end.max()) + 1)
            first = np.flatnonzero(np.r_[True, (start + shift)[1:] > np.maximum.accumulate(end + shift)[:-1]])
            merged = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(np.maximum.reduceat(end, first))], ["start", "end"])
            offsets = np.r_[0, np.cumsum(np.bincount(row[first], minlength=len(lists)))].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), merged)], ["row", "spans"])
        give_back_memory()

    return (spans.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
            .mapInArrow(run, f"row {_ROW}, spans array<struct<start: long, end: long>>"))


def _with_rows(docs: DataFrame) -> DataFrame:
    """row and text of every row of ``docs``."""
    return docs.select(_row(docs).alias("row"), docs["text"])


def _row(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("text"))


def repeated_spans(docs: DataFrame, size: int = REPEAT_BYTES, lead: int = LEAD_BYTES, block: int = BLOCK_ROWS) -> DataFrame:
    """row (doc_id and a hash of the text) and spans (start, end; in bytes of the UTF-8 text, in order) of all bytes that
    lie in a string of ``size`` bytes which begins at two places or more, in one document or in several.

    Documents without such bytes, null texts and texts shorter than ``size`` are not in the
    result. Every row counts as a document: a text that occurs in two rows repeats as a whole,
    also when both have the same doc_id.
    """
    spark, folder = docs.sparkSession, new_job_dir(docs.sparkSession, "suffixes")
    docs = _with_rows(docs)
    _index(docs, size, lead).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    (index.groupBy("lead").agg(F.count(F.lit(1)).alias("times"), F.min("around").alias("a"), F.max("around").alias("b"))
     .where("times > 1").select("lead", "times", (F.col("a") != F.col("b")).alias("mixed")).write.parquet(f"{folder}/leads"))
    join_counted(index, spark.read.parquet(f"{folder}/leads"), ["lead"]).write.parquet(f"{folder}/seen")
    seen = spark.read.parquet(f"{folder}/seen").drop("times")
    mixed = seen.where("mixed")
    kinds = mixed.groupBy("lead", "around").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "start", "at", "end")).alias("place"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")

    whole = seen.where("not mixed").select("row", "start", "end").unionByName(
        join_counted(mixed, kinds.where("times > 1").select("lead", "around", "times"), ["lead", "around"]).select("row", "start", "end"))

    crowded = kinds.groupBy("lead").count().where(F.col("count") > block).select("lead", F.ceil(F.col("count") / block).alias("blocks"))
    places = (kinds.join(broadcast_if_small(crowded), "lead", "left")
              .select("place.row", F.struct("place.start", "place.at", "place.end", (F.col("times") == 1).alias("single"),
                                            F.coalesce(F.pmod("around", "blocks"), F.lit(-1)).alias("block")).alias("place"))
              .groupBy("row").agg(F.collect_list("place").alias("places")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sorted_runs(batches, lead):
            yield from _compare(rows, size)
        give_back_memory()

    begin = F.substring("suffix", 1, lead)
    (_surroundings(docs.join(places, "row")).repartitionByRange(begin, "block").sortWithinPartitions(begin, "block", "suffix")
     .mapInArrow(compare, f"row {_ROW}, start long, end long, single boolean, string long, other long").write.parquet(f"{folder}/strings"))
    strings = spark.read.parquet(f"{folder}/strings")
    across = (strings.where("string is not null").groupBy("string", "other").agg(F.collect_list(F.struct("row", "start", "end", "single")).alias("at"))
              .where(F.size("at") > 1).select(F.inline("at")).where("single").select("row", "start", "end"))
    found = whole.unionByName(strings.where("string is null").select("row", "start", "end")).unionByName(across)
    _merge(found).write.parquet(f"{folder}/spans")
    return spark.read.parquet(f"{folder}/spans")


def _cut(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the spans of each row behind its own columns; broadcast if they are few."""
    rows, n = spans.agg(F.count(F.lit(1)), F.sum(F.size("spans"))).first()
    spans = spans.select(F.col("row").alias("__row"), F.col("spans").alias("__spans"))
    small = rows <= BROADCAST_ROWS and (n or 0) <= 4 * BROADCAST_ROWS
    return docs.join(F.broadcast(spans) if small else spans, _row(docs) == spans["__row"], "left").drop("__row")


def _rest(text: bytes, spans: list[dict] | None) -> bytes:
    at, rest = 0, []
    for s in spans or []:
        rest.append(text[at:s["start"]])
        at = s["end"]
    return b"".join([*rest, text[at:]])


def remaining_bytes(docs: DataFrame, size: int = REPEAT_BYTES, lead: int = LEAD_BYTES) -> DataFrame:
    """doc_id, n_bytes, the removed spans and the bytes that remain of every row of ``docs``; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            spans = [own or [] for own in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(spans, batch.schema.field(2).type),
                 pa.array([_rest(t, s) for t, s in zip(texts, spans)], pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return _cut(docs.select("doc_id", "text"), repeated_spans(docs, size, lead)).mapInArrow(
        run, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def remove_repeats(docs: DataFrame, size: int = REPEAT_BYTES, lead: int = LEAD_BYTES) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text`` and all other columns as they are. A
    character that is cut in half goes too; null texts stay null."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index("text")
        for whole in batches:
            for a in range(0, whole.num_rows, 500):
                batch = whole.slice(a, 500)
                texts = [None if t is None else _rest(t, s).decode("utf-8", "ignore") for t, s in zip(
                    batch.column(at).cast(pa.binary()).to_pylist(), batch.column(len(columns)).to_pylist())]
                yield batch.select(list(range(len(columns)))).set_column(at, "text", pa.array(texts, pa.string()))
        give_back_memory()

    return _cut(docs, repeated_spans(docs, size, lead)).mapInArrow(run, docs.schema)
