"""Text quality by base limits and a decision list learned from labelled documents.

Every text is counted once. From the counts of labelled documents, sequential covering
learns an ordered list of rules that reject: a rule grows test by test, each a threshold
on one measure, as long as it gets purer; it is then cut back on labelled documents that
it was not grown on, and the documents that it takes are set aside before the next rule.
The list becomes one conditional expression, so all documents are judged by Spark alone
and every rejection can be traced to a readable rule.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlab.llm.arrow_text import give_back_memory
from returnlab.llm.selection import keep_chosen
from returnlab.session import new_job_dir

#: A text needs this many words, and at most this share of them, in percent, in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED = 50

#: Labelled documents that rules are learned from at most. They are chosen by a hash of their ids.
LABELLED_ROWS = 50_000

#: A rule must be right this often on documents that it was not grown on, and take this many of them.
PRECISION = 0.95
SUPPORT = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_digits", "n_marks")

#: What rules may test, from the counts of a text. A measure without a value, as in an empty text, meets no test.
MEASURES = {
    "words": "n_words", "words_per_line": "try_divide(n_words, n_lines)", "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)", "marks_per_word": "try_divide(n_marks, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)", "digits": "try_divide(n_digits, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)", "repeated_words": "try_divide(n_repeat_words, n_words)", "distinct_words": "try_divide(n_distinct, n_words)",
}

_SPACE = b" \t\n\v\f\r"
_INNER = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character behind its first
_PART = 1 << 20


def _repeated_words(words: np.ndarray) -> int:
    """How many of these numbered words lie in a window of three that occurs twice or more."""
    if len(words) < 4:
        return 0
    width = int(words.max()) + 1
    pairs = np.unique(words[:-1] * width + words[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * width + words[2:], return_inverse=True, return_counts=True)
    again, inside = times[window] > 1, np.zeros(len(words), bool)
    for k in range(3):
        inside[k:len(words) - 2 + k] |= again
    return int(inside.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a UTF-8 text."""
    number = defaultdict(itertools.count().__next__)
    words, at = [np.zeros(0, np.int64)], 0
    while at < len(text):
        end = min(len(text), at + _PART)
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        words.append(np.fromiter(map(number.__getitem__, text[at:end].split()), np.int64))
        at = end
    words = np.concatenate(words)
    n_lines, lines = 0, set()
    for line in text.split(b"\n"):
        if line.strip():
            n_lines += 1
            lines.add(line)
    have = lambda some: len(text) - len(text.translate(None, some))
    return (len(words), len(text) - have(_SPACE + _INNER), have(b"#*$%&|<>"), n_lines - len(lines), _repeated_words(words), n_lines,
            len(number), have(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), have(b"0123456789"), have(b".,;:!?"))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the ``COUNTS`` of every row's whole text; a null text is empty.

    Words are parted by ASCII white space; lines count when they have a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(text.as_py() or b"") for text in batch.column(1).cast(pa.binary())]
            columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *COUNTS])
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}")


@dataclass(frozen=True)
class Test:
    measure: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<='} {self.value!r}"

    def column(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return F.coalesce(measure >= self.value if self.above else measure <= self.value, F.lit(False))

    def meets(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.measure] >= self.value if self.above else values[self.measure] <= self.value


Rule = tuple[Test, ...]


def _information(right: np.ndarray | int, wrong: np.ndarray | int) -> np.ndarray:
    return np.log2(np.maximum(right, 1e-9) / np.maximum(right + wrong, 1e-9))


def _best_test(values: dict[str, np.ndarray], poor: np.ndarray) -> Test | None:
    """The test that gains most: poor documents that stay, times how much purer they get."""
    best, found, base = 1e-9, None, _information(poor.sum(), (~poor).sum())
    for measure, x in values.items():
        there = ~np.isnan(x)
        order = np.argsort(x[there], kind="stable")
        x, y = x[there][order], poor[there][order]
        for above in (False, True):
            v, p = (x[::-1], y[::-1]) if above else (x, y)
            right, ends = np.cumsum(p), np.flatnonzero(np.r_[v[1:] != v[:-1], True]) if len(v) else np.zeros(0, np.int64)
            right = right[ends]
            gain = right * (_information(right, ends + 1 - right) - base)
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                # Half way to the next value, so that the rule doesn't hang on one document.
                value = v[ends[k]] if k + 1 == len(ends) else (v[ends[k]] + v[ends[k + 1]]) / 2
                best, found = float(gain[k]), Test(measure, above, float(value))
    return found


def _grow(values: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    tests: list[Test] = []
    while not poor.all() and (test := _best_test(values, poor)):
        met = test.meets(values)
        if met.all():
            break
        values, poor = {m: x[met] for m, x in values.items()}, poor[met]
        tests.append(test)
    return tuple(tests)


def _prune(rule: Rule, values: dict[str, np.ndarray], poor: np.ndarray, precision: float, support: int) -> Rule | None:
    """The beginning of a rule that is worth most on documents that it was not grown on, if it is precise enough there."""
    best, kept, met = 0.0, None, np.ones(len(poor), bool)
    for k, test in enumerate(rule):
        met &= test.meets(values)
        right, wrong = int((met & poor).sum()), int((met & ~poor).sum())
        if right >= support and right >= precision * (right + wrong) and right - wrong > best:
            best, kept = right - wrong, rule[:k + 1]
    return kept


def cover(values: dict[str, np.ndarray], poor: np.ndarray, precision: float = PRECISION, support: int = SUPPORT) -> list[Rule]:
    """Rules for the poor documents, in order, until none passes. Every third document is kept for pruning."""
    rules, held = [], np.arange(len(poor)) % 3 == 2
    while poor.any():
        grow = _grow({m: x[~held] for m, x in values.items()}, poor[~held])
        rule = _prune(grow, {m: x[held] for m, x in values.items()}, poor[held], precision, support)
        if rule is None:
            break
        rules.append(rule)
        left = ~np.logical_and.reduce([t.meets(values) for t in rule])
        values, poor, held = {m: x[left] for m, x in values.items()}, poor[left], held[left]
    return rules


def fails_base() -> Column:
    """Whether a text has too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def learn_rules(counts: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> list[Rule]:
    """Rules that reject, from the counts of the documents that ``labels`` (doc_id, quality: 0 poor, 1 good) covers.

    Documents that fail the base limits need no rule and aren't learned from. At most ``most`` labelled documents are used; other labels, null ones and labels of
    unknown documents are passed over. Without labels of both kinds there are no rules.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(order, "doc_id", "quality").limit(most)
    rows = (counts.where(~fails_base()).join(F.broadcast(chosen), "doc_id")
            .select(F.col("quality") == 0, order, *(F.expr(x).cast("double").alias(m) for m, x in MEASURES.items())).toPandas())
    rows = rows.sort_values(list(rows.columns[1:]), kind="stable")
    return cover({m: rows[m].to_numpy(float) for m in MEASURES}, rows.iloc[:, 0].to_numpy(bool))


def rejecting_rule(rules: list[Rule]) -> Column:
    """The first rule that a document meets, as text; null if there is none."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        met = F.lit(True)
        for test in rule:
            met = met & test.column()
        found = found.when(met, F.lit(" and ".join(map(str, rule))))
    return found


def judge(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``counts`` with base_failed, rule (the first one that rejects the text, else null) and kept."""
    return (counts.withColumn("base_failed", fails_base()).withColumn("rule", rejecting_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def text_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the ``COUNTS`` of its text, base_failed, rule and kept.

    The rules are learned from ``labels``. Null and empty texts have no words and fail. Rows
    that repeat a doc_id are judged by their own texts. Other columns are ignored.
    """
    path = new_job_dir(docs.sparkSession, "text_counts")
    text_counts(docs).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    return judge(counts, learn_rules(counts, labels))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts are kept, with all their columns."""
    return keep_chosen(docs, text_quality(docs, labels).select("doc_id", "kept"))
