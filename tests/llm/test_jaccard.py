import os
import random

import pyarrow as pa

from returnlab.llm import jaccard
from returnlab.llm.components import components
from returnlab.llm.queries import documents as read
from tests.llm.rows import documents


def plain_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def plain_components(texts):
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and y and top(i) != top(j) and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [(len(s), top(i)) for i, s in enumerate(sets)]


def check(spark, texts):
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.linked_documents(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_components(texts)


def test_links_match_all_pairs_of_made_up_texts(spark):
    pick = random.Random(5)
    shared = [f"s{i}" for i in range(40)]
    texts = [None, "", " \n", "one", "ONE", "a b c d", "a b c d e", "A  b c\td e", "a b c d e f"]
    for group in range(12):
        base = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([12, 60, 200]))]
        for _ in range(pick.choice([1, 2, 12])):
            words = list(base)
            for _ in range(pick.randrange(1 + len(words) // 25)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
            texts.append(" ".join(words + shared * pick.randrange(2)))
    texts.append("long " * 300_000)
    check(spark, texts)


def test_links_match_all_pairs_of_a_table(spark, small_dir):
    check(spark, [r["text"] for r in read(spark, small_dir).orderBy("doc_id").collect()])


def test_drop_keeps_one_of_each_group(spark):
    docs = documents(spark, ["a b c", "a b c", "d", None, ""])
    assert sorted(r["doc_id"] for r in jaccard.drop_similar(docs).collect()) == [0, 2, 3, 4]
    assert jaccard.drop_similar(docs).columns == docs.columns
    assert jaccard.linked_documents(documents(spark, [])).count() == 0


def test_shingles_do_not_cross_rows():
    s, o = jaccard.shingle_sets(pa.array(["a b c d e f", "a b c d e", None, "f"]))
    assert (o == [0, 2, 3, 3, 4]).all() and s[2] in s[:2]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(5, 139), (7, 7), (None, 1)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 5 for i in range(100, 140)}
