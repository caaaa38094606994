"""Toxicity scores from a linear classifier over character n-grams.

An n-gram's weight starts from its naive Bayes log-count ratio: how much more often
texts labelled toxic hold it than the others. Logistic regression then weighs the
n-grams, each scaled by its ratio. Ratios are counted over all labelled texts; the
regression is fitted on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlab.llm.arrow_text import LOWER, blocks, text_bytes
from returnlab.session import new_job_dir

LENGTHS = (3, 4, 5)
BUCKET_BITS = 20
#: Bytes of text hashed at once; small enough for the processor's cache.
BLOCK_BYTES = 1 << 18

#: The classifier uses every n-gram with at least this chi-squared value, which one in a thousand reaches by chance.
MIN_CHI2 = 10.8
#: Labelled texts that the regression is fitted on; ratios and the choice of n-grams use all of them.
FIT_ROWS = 20_000
#: Texts that one step of the regression handles at once.
FIT_PART = 500

_HASH = np.uint64(0x9E3779B97F4A7C15)
_FOLD = LOWER.copy()
_FOLD[[b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)]] = 32


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(row, buckets of all its n-grams of ``LENGTHS`` bytes, repeats included), row by row.
    A row longer than a block comes in several parts."""
    for a, b in blocks(data, offsets, BLOCK_BYTES):
        part = _FOLD[data[a:b + max(LENGTHS)]].astype(np.uint64)
        code, buckets = part, []
        for i in range(1, max(LENGTHS)):
            code = code[:-1] << np.uint64(8) | part[i:]
            if i + 1 in LENGTHS:
                buckets.append((((code + np.uint64(i + 1)) * _HASH) >> np.uint64(64 - BUCKET_BITS)).view(np.int64))
        for row in range(int(np.searchsorted(offsets, a, "right")) - 1, int(np.searchsorted(offsets, b, "left"))):
            start, end = max(0, int(offsets[row]) - a), int(offsets[row + 1]) - a
            yield row, np.concatenate([found[start:max(start, min(b - a, end - n + 1))] for n, found in zip(LENGTHS, buckets)])


def _whole_rows(parts: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of one row joined, so that each row comes once."""
    for row, same in groupby(parts, key=lambda part: part[0]):
        first, *more = (buckets for _, buckets in same)
        yield row, np.unique(np.concatenate([first, *(np.unique(m) for m in more)])) if more else first


def _features(column: pa.Array | pa.ChunkedArray, place: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Of every row in order, which of ``n`` features it holds; ``place`` has each bucket's feature, n for none."""
    done, there = 0, np.zeros(n + 1, bool)
    for row, buckets in ngram_buckets(*text_bytes(column)):
        while done < row:
            yield np.flatnonzero(there[:n])
            there[:] = False
            done += 1
        there[place[buckets]] = True
    for _ in range(done, len(column)):
        yield np.flatnonzero(there[:n])
        there[:] = False


@dataclass
class Classifier:
    """Weights by bucket, 0 for n-grams that are not used, and the log-odds without any."""

    weights: np.ndarray
    bias: float


def _count(labelled: DataFrame) -> DataFrame:
    """Texts that hold each n-gram bucket, toxic and not; bucket -1 has the totals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int32)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(int)
            n[:, -1] += np.bincount(toxic, minlength=2).astype(np.int32)
            for row, buckets in _whole_rows(ngram_buckets(*text_bytes(batch.column(0)))):
                n[toxic[row]][buckets] += 1  # counts a repeated bucket once
        there = np.flatnonzero(n.any(0))
        names = np.where(there == 1 << BUCKET_BITS, -1, there)
        yield pa.RecordBatch.from_pydict({"bucket": names.astype(np.int32), "toxic": n[1, there], "other": n[0, there]})

    return (labelled.select("text", "toxic").mapInArrow(run, "bucket int, toxic int, other int")
            .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _fit(sets: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, steps: int = 30, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on presence times ratio, by Newton steps along conjugate
    directions. Texts are gone through in parts, so that only the sets take memory."""
    parts = [(a, np.concatenate(sets[a:a + FIT_PART]), np.array([len(s) for s in sets[a:a + FIT_PART]])) for a in range(0, len(sets), FIT_PART)]
    sets.clear()

    def times(w: np.ndarray) -> np.ndarray:
        value = ratio * w
        sums = []
        for _, col, n in parts:
            total, end = np.r_[0.0, np.cumsum(value.take(col.astype(np.int64)))], np.cumsum(n)
            sums.append(total[end] - total[end - n])
        return np.concatenate(sums)

    def back(r: np.ndarray) -> np.ndarray:
        return ratio * sum(np.bincount(col, np.repeat(r[a:a + len(n)], n), len(ratio)) for a, col, n in parts)

    w, b = np.zeros(len(ratio)), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    start = 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(times(w) + b, -30, 30)))
        g, gb, h = back(p - toxic) + penalty * w, (p - toxic).sum(), p * (1 - p) + 1e-6
        curve = lambda d, db: (back(h * (times(d) + db)) + penalty * d, (h * (times(d) + db)).sum())
        own, own_b = ratio * back(h) + penalty, h.sum()  # curvature along each weight; steps are measured by it
        d, db, r, rb = np.zeros_like(w), 0.0, -g, -gb
        q, qb = r / own, rb / own_b
        size = r @ q + rb * qb
        start = start or size
        if size <= 1e-4 * start:  # the slope is a hundredth of the first one
            break
        enough = size / 100
        for _ in range(25):
            if size <= enough:
                break
            c, cb = curve(q, qb)
            step = size / (q @ c + qb * cb)
            d, db, r, rb = d + step * q, db + step * qb, r - step * c, rb - step * cb
            size, old = r @ (r / own) + rb * rb / own_b, size
            q, qb = r / own + size / old * q, rb / own_b + size / old * qb
        w, b = w + d, b + db
    return w, b


def learn(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Classifier:
    """A classifier from rows with ``doc_id``, ``text`` and ``toxic`` (1 or 0). Rows with a null
    label or text teach nothing; without both classes every text gets the same score."""
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", "toxic")
    path = new_job_dir(labelled.sparkSession, "ngram_counts")
    _count(labelled).write.parquet(path)
    counts = labelled.sparkSession.read.parquet(path)
    total = counts.where("bucket = -1").first()
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if total is None or not total["toxic"] or not total["other"]:
        return Classifier(weights, 0.0 if total is None else float(np.log((total["toxic"] + 1) / (total["other"] + 1))))
    t, o = float(total["toxic"]), float(total["other"])
    a, b = F.col("toxic"), F.col("other")
    chi2 = (t + o) * F.pow(a * (o - b) - b * (t - a), 2) / ((a + b) * (t + o - a - b) * t * o)
    chosen = (counts.where((F.col("bucket") >= 0) & (a + b < t + o)).withColumn("chi2", chi2).where(F.col("chi2") >= MIN_CHI2)
              .select("bucket", "toxic", "other").orderBy("bucket").toArrow())
    if not chosen.num_rows:
        return Classifier(weights, float(np.log(t / o)))
    buckets, with_toxic, with_other = (c.to_numpy() for c in chosen.columns)
    ratio = np.log((with_toxic + 1) / (t + 2)) - np.log((with_other + 1) / (o + 2))
    place = np.full(1 << BUCKET_BITS, len(buckets), np.int32)
    place[buckets] = np.arange(len(buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [found.astype(np.uint32).tobytes() for found in _features(batch.column(1), place, len(buckets))]
            yield pa.RecordBatch.from_arrays([batch.column(2).cast(pa.int32()), pa.array(own, pa.binary())],
                                             ["toxic", "features"])

    # The rows with the smallest hashes are the sample; only their texts are read again.
    by_hash = F.xxhash64("doc_id")
    last = labelled.select(by_hash.alias("h")).orderBy("h").limit(fit_rows).agg(F.max("h")).first()[0]
    sample = labelled.where(by_hash <= last).mapInArrow(run, "toxic int, features binary").limit(fit_rows).toLocalIterator()
    sets, toxic = [], []
    for row in sample:
        sets.append(np.frombuffer(row["features"], np.uint32))
        toxic.append(row["toxic"])
    w, bias = _fit(sets, np.array(toxic, float), ratio)
    weights[buckets] = w * ratio
    return Classifier(weights, bias)


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row of ``docs``, from
    the whole text alone. Null and empty texts get the score of a text without any used n-gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(model.weights)
        weights = model.weights[used].astype(np.float64)
        place = np.full(1 << BUCKET_BITS, len(used), np.int32)
        place[used] = np.arange(len(used))
        for batch in batches:
            odds = np.array([weights[found].sum() for found in _features(batch.column(1), place, len(used))], float) + model.bias
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
