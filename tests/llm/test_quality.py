import random
import re
from collections import Counter

import numpy as np

from returnlab.llm import quality
from returnlab.llm.queries import document_quality, documents as read, held_out
from tests.llm.rows import documents


def plain_counts(text):
    """The published counts, word by word."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + i for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for i in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def counted(frame):
    return {r["doc_id"]: tuple(r[c] for c in quality.COUNTS[:5]) for r in frame.collect()}


def test_counts_match_counting_word_by_word(spark):
    pick = random.Random(8)
    texts = [None, "", " \n\t\n", "a", "a a a", "a a a a", "é ü x <b>", "one\ntwo\n\none\ntwo \r\none", "x y\v" * 400_000]
    texts += ["".join(pick.choices(["a ", "b ", "c\n", "É# ", "dd|\f"], k=pick.randrange(80))) for _ in range(100)]
    assert counted(quality.text_counts(documents(spark, texts))) == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_rules_find_conjunctions_and_leave_noise_alone():
    draw = np.random.default_rng(1)
    values = {"words": draw.random(6000), "digits": draw.random(6000), "marks": draw.random(6000)}
    poor = ((values["words"] > 0.7) & (values["digits"] < 0.4)) | (values["marks"] > 0.9)
    rules = quality.cover(values, poor)
    found = np.logical_or.reduce([np.logical_and.reduce([t.meets(values) for t in r]) for r in rules])
    assert (found == poor).mean() > 0.98 and max(map(len, rules)) >= 2
    assert quality.cover(values, draw.random(6000) < 0.3) == []
    assert quality.cover(values, np.zeros(6000, bool)) == []


def test_rules_hold_on_documents_not_learned_from(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.text_quality(read(spark, folder), labels.where(~held_out())).join(labels.where(held_out()), "doc_id")
    rows = [(r["kept"], r["quality"]) for r in judged.where("not base_failed and quality is not null").collect()]
    assert sum(kept == (good == 1) for kept, good in rows) >= 0.95 * len(rows) and len(rows) > 40


def test_every_row_is_judged(spark, small_dir):
    rows = {r["doc_id"]: r for r in document_quality(spark, small_dir).collect()}
    texts = {r["doc_id"]: r["text"] for r in read(spark, small_dir).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        n, *_, repeated = plain = plain_counts(texts[i])
        assert tuple(r[c] for c in quality.COUNTS[:5]) == plain
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n) and not (r["base_failed"] and r["kept"])


def test_odd_labels_and_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [good, "short", None])
    labels = spark.createDataFrame([(0, None), (0, 1), (99, 0), (None, 0)], "doc_id long, quality int")
    assert [r["doc_id"] for r in quality.drop_poor(docs, labels).collect()] == [0]
    assert quality.drop_poor(docs, labels.limit(0)).columns == docs.columns
    twice = spark.createDataFrame([(1, good), (1, "short")], "doc_id long, text string")
    assert sorted(r["kept"] for r in quality.text_quality(twice, labels).collect()) == [False, True]
    assert quality.text_quality(docs.limit(0), labels).count() == 0


def test_empty_texts_meet_no_test_on_shares(spark):
    counts = quality.text_counts(documents(spark, [None, " \n", "a b"]))
    for measure in quality.MEASURES:
        rule = (quality.Test(measure, True, 0.0),)
        rules = {r["doc_id"]: r["rule"] for r in quality.judge(counts, [rule]).collect()}
        met = measure == "words"
        assert (rules[0] is not None, rules[1] is not None, rules[2] is not None) == (met, met, True)
