import math
import os
import random
import re
from collections import Counter

from returnlab.llm import search
from returnlab.llm.queries import ranked_documents
from tests.llm.rows import documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=10):
    """Score every document for every item, one after another."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    total, df = sum(n for _, _, n in counts), Counter(t for _, c, _ in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c, n in counts:
            m = 10 + 90 * n * len(counts) // total
            s = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in set(terms(text)) if c[t])
            if s > 0 and i is not None:
                scored.append((-s, i))
        rows += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


def found(frame):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in frame.collect())


def test_ranks_match_scoring_every_document(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "x_y", "A-b", "ab", "7"]
    texts = [None, "", " .,-", "x", "x " * 400_000] + [" ".join(pick.choices(words, k=pick.choice([3, 30, 300]))) for _ in range(150)]
    texts += [texts[-1]] * 30  # equal scores
    items = [(k, " ".join(pick.choices(words, k=12))) for k in range(15)] + [(20, None), (21, "nowhere"), (22, "X")]
    got = search.search(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert found(got) == plain_search(list(enumerate(texts)), items)


def test_items_beyond_one_index_are_searched_too(spark):
    texts, items = ["a b c", "b c d", "c d e", "e"], [(k, t) for k, t in enumerate("abcde")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    assert found(search.search(documents(spark, texts), frame, index_bytes=2)) == plain_search(list(enumerate(texts)), items)


def test_repeated_and_missing_ids(spark):
    docs = [(1, "a b"), (1, "a b"), (None, "a"), (2, "a c c"), (3, "d")]
    items = spark.createDataFrame([(5, "a"), (5, "c"), (None, "b")], "item_id long, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in search.search(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()]
    assert sorted(got, key=str) == [(5, 1, 2), (5, 2, 1), (5, 3, 1), (None, 1, 1), (None, 2, 1)]


def test_empty_tables(spark):
    none, some = documents(spark, []), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(none, some).count() == 0
    assert search.search(documents(spark, ["a"]), some.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert search.search(documents(spark, ["a"]), some.limit(0)).count() == 0


def test_search_of_a_table(spark, small_dir):
    rows = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).collect()]
    assert found(ranked_documents(spark, small_dir)) == plain_search(rows("documents", "doc_id"), rows("benchmark", "item_id"))
