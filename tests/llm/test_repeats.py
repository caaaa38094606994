import os
import random
from collections import Counter

import pytest

from returnlab.llm import repeats
from returnlab.llm.queries import documents as read
from tests.llm.rows import documents


def by_hand(texts, size):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    found = []
    for t in texts:
        spans = []
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + size
                else:
                    spans.append([i, i + size])
        found.append((len(t), spans, b"".join(t[a:b] for a, b in zip([0] + [s[1] for s in spans], [s[0] for s in spans] + [len(t)]))))
    return found


def check(spark, texts, **sizes):
    rows = {r["doc_id"]: (r["n_bytes"], [[s["start"], s["end"]] for s in r["spans"]], bytes(r["kept"]))
            for r in repeats.remaining_bytes(documents(spark, texts), **sizes).collect()}
    assert [rows[i] for i in range(len(texts))] == by_hand(texts, sizes.get("size", repeats.REPEAT_BYTES))


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(9)
    word = lambda: pick.choice(["é", "ab", "the", "xyz", "q"]) + str(pick.randrange(50))
    passages = [" ".join(word() for _ in range(pick.randrange(4, 40))) for _ in range(12)]
    texts = [None, "", "short", "a" * 3000, "ab " * 50, passages[0], passages[0]]
    return texts + [" ".join(pick.choice(passages) if pick.random() < 0.3 else word() for _ in range(pick.randrange(60))) for _ in range(150)]


def test_removed_bytes_match_a_plain_search(spark, made_up):
    check(spark, made_up, size=40, lead=8)


def test_crowded_beginnings_are_compared_across_blocks(spark, made_up, monkeypatch):
    original = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda docs, size, lead: original(docs, size, lead, block=3))
    check(spark, made_up, size=40, lead=8)


def test_texts_longer_than_a_part(spark, made_up, monkeypatch):
    index = repeats._suffixes
    import numpy as np
    data, offsets = repeats.text_bytes(__import__("pyarrow").array([" ".join(t or "" for t in made_up), "x"]))
    whole = {tuple(map(int, r)) for part in index(data, offsets, 40, 8) for r in np.stack([p.astype(np.uint64) for p in part], 1)}
    monkeypatch.setattr(repeats, "_PART", 500)
    assert whole == {tuple(map(int, r)) for part in index(data, offsets, 40, 8) for r in np.stack([p.astype(np.uint64) for p in part], 1)}


def test_a_table(spark, small_dir):
    check(spark, [r["text"] for r in read(spark, small_dir).orderBy("doc_id").collect()])


def test_remove_keeps_all_columns(spark):
    docs = documents(spark, ["é" * 150 + "a", "b" + "é" * 150, None, "c"])
    rows = repeats.remove_repeats(docs).orderBy("doc_id")
    assert rows.columns == docs.columns and [r["text"] for r in rows.collect()] == ["a", "b", None, "c"]
    assert repeats.remaining_bytes(documents(spark, [])).count() == 0


def test_rows_that_repeat_an_id_keep_their_own_spans(spark):
    docs = spark.createDataFrame([(1, "a" * 50 + "shared" * 10), (1, "shared" * 10), (None, "b" + "shared" * 10), (2, "own " * 12)], "doc_id long, text string")
    rest = repeats.remaining_bytes(docs, size=40, lead=8)
    assert sorted(bytes(r["kept"]) for r in rest.collect()) == sorted(x[2] for x in by_hand([r["text"] for r in docs.collect()], 40))


def test_equal_hashes_of_different_bytes_remove_nothing(spark, made_up, monkeypatch):
    every = repeats.Hashes.every
    monkeypatch.setattr(repeats.Hashes, "every", lambda self, length: every(self, length) & 7)
    import pyarrow as pa
    rows = pa.table({"row": [{"doc_id": i, "text": 0} for i in range(40)], "start": [0] * 40, "single": [True] * 40, "block": [-1] * 40,
                     "before": [b""] * 40, "suffix": [(t or "").encode() for t in made_up[-40:]]})
    for batch in repeats._compare(rows, 60):
        for r in batch.to_pylist():
            found = rows["suffix"][r["row"]["doc_id"]].as_py()[r["start"]:r["end"]]
            assert sum(s.as_py().count(found[:60]) for s in rows["suffix"]) > 1
