import re

from returnlab.llm.licenses import NOTICES, PHRASES, WORD, scan_licenses
from tests.llm.rows import documents


def by_hand(text):
    words = re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(places), min((p for p, _ in places), default=None), max((p for p, _ in places), default=None),
            ",".join(sorted({label for _, label in places})))


TEXTS = ["", None, "CC BY", "cc-by cc by, all rights reserved. All Rights\nReserved", "by cc", "general public general public license",
         "Licensed under CC BY-NC 4.0", "ÀCC BY éà cc by", "all rights", "rights reserved all", "x " * 3000 + "cc by", "cc by cc by cc by"]


def test_phrases_match_a_plain_search(spark):
    rows = {r["doc_id"]: r for r in scan_licenses(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == by_hand(text), text
        assert 0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""}


def test_notice_is_found_with_a_word_put_in(spark):
    notice = "a b licensed under the Apache License, official version 2.0 c"
    rows = scan_licenses(documents(spark, [notice, "licensed under the sun"])).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["apache-2.0", ""]
    assert rows[0]["score"] >= 0.8 and rows[1]["score"] == 0


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_every_notice_is_found_with_an_inner_word_changed(spark):
    texts, labels = [], []
    for notice, needed, label in NOTICES:
        words = notice.split()
        at = list(zip(words, words[1:])).index(tuple(needed.split()))
        for k in range(1, len(words) - 1, max(1, len(words) // 6)):
            if k not in (at, at + 1) and len(words) > 6:
                texts.append(" ".join(["so", *words[:k], "changed", *words[k + 1:], "then"]))
                labels.append(label)
    texts += ["Licensed under an Apache License, Version 2.0", "licensed under the sun license", "permission is granted free of charge"]
    labels += ["apache-2.0", "", ""]
    rows = {r["doc_id"]: set(r["labels"].split(",")) for r in scan_licenses(documents(spark, texts)).collect()}
    assert [t for i, (t, label) in enumerate(zip(texts, labels)) if label not in rows[i]] == []


def test_long_texts_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "word " * 1_000_000 + "cc by"), (2, "cc by"), (2, "cc by cc by")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert (rows[1]["n_words"], rows[1]["first_word"]) == (1_000_002, 1_000_000) and rows[2]["first_word"] == 0
