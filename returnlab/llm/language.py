"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranked list of its most frequent n-grams (1 to 3 letters,
word borders included) over all labelled texts. A document is ranked the same way and
goes to the language whose profile is the least out of place: the sum, over the
document's n-grams, of how far each stands from its rank in the profile, an n-gram
that the profile lacks counting as the full profile length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlab.llm.arrow_text import give_back_memory

PROFILE_SIZE = 400
UNKNOWN = "und"

#: Characters handled at once, and n-grams gathered before they are counted.
PART_CHARS = 1 << 19


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def between_words(text: str) -> Iterator[str]:
    """The text in parts of about ``PART_CHARS`` characters that end with a word."""
    at = 0
    while at < len(text):
        end = at + PART_CHARS
        while end < len(text) and text[end - 1].isalpha() and text[end].isalpha():
            end += 1
        yield text[at:end]
        at = end


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of 1 to 3 characters of the lower-cased letters, where
    anything between two words counts as one space. No letter, no n-gram."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    c = np.r_[np.uint64(32), np.where(letter, chars, 32)[keep].astype(np.uint64), np.uint64(32)]
    if not letter.any():
        return np.zeros(0, np.uint64)
    two = c[:-1] << np.uint64(21) | c[1:]
    three = two[:-1] << np.uint64(21) | c[2:]
    return np.concatenate([c[c != 32], two[(c[:-1] != 32) | (c[1:] != 32)], three])


def count(codes: list[np.ndarray], weights: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, ascending, and how often each occurs."""
    if weights is None:
        return np.unique(np.concatenate(codes), return_counts=True)
    found, at = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(at, np.concatenate(weights)).astype(np.int64)


def ranked(text: str, size: int) -> np.ndarray:
    """The document's most frequent n-grams, most frequent first, ties by code."""
    parts = [count([ngrams(part)]) for part in between_words(text)]
    if not parts:
        return np.zeros(0, np.uint64)
    codes, n = parts[0] if len(parts) == 1 else count([p[0] for p in parts], [p[1] for p in parts])
    return codes[np.argsort(-n, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's ranked profile, from every row's ``text`` and ``lang``; null
    texts and languages teach nothing. The result is ``size`` numbers per language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def settle(lang: str) -> None:
            new = count(waiting.pop(lang))
            known[lang] = new if lang not in known else count([known[lang][0], new[0]], [known[lang][1], new[1]])

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                for part in between_words(text):
                    waiting.setdefault(lang, []).append(ngrams(part))
                    if sum(map(len, waiting[lang][-64:])) > PART_CHARS or len(waiting[lang]) >= 64:
                        settle(lang)
        for lang in list(waiting):
            settle(lang)
        for lang, (codes, n) in known.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "ngram": codes.astype(np.int64), "n": n})
        known.clear()
        give_back_memory()

    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = (labelled.where("text is not null and lang is not null").select("text", "lang")
           .mapInArrow(run, "lang string, ngram long, n long")
           .groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return profiles


class Identifier:
    """Finds the language of single texts from learned profiles."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.langs, self.size = sorted(profiles), size
        self.codes = np.unique(np.array([c for lang in self.langs for c in profiles[lang]], np.uint64))
        self.ranks = np.full((len(self.codes) + 1, len(self.langs)), -1, np.int32)  # the last row: n-grams of no profile
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.codes, np.array(profiles[lang], np.uint64)), k] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        own = ranked(text or "", self.size)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        at[self.codes[at] != own] = len(self.codes)
        there = self.ranks[at]
        far = np.where(there < 0, self.size, np.abs(there - np.arange(len(own))[:, None])).sum(0)
        best = int(np.argmin(far))
        return self.langs[best], float(1 - far[best] / (self.size * len(own)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs``, from the whole text alone.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no letter, and when no
    profile was learned; ties go to the language that comes first in the alphabet. ``score`` is 1 for a document
    whose n-grams stand exactly as in the profile and 0 when it shares none with it.
    """
    known = Identifier(profiles, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def drop_unknown(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a language: null texts, texts without
    letters and texts that share no n-gram with any profile go."""
    known, at = Identifier(profiles, size), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known.predict(t.as_py())[1] > 0 for t in batch.column(at)], pa.bool_()))
        give_back_memory()

    return docs.mapInArrow(run, docs.schema)
