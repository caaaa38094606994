import os

import numpy as np
import pyarrow as pa

from returnlab.llm import queries, toxicity
from returnlab.llm.arrow_text import text_bytes
from tests.llm.rows import documents


def test_held_out_accuracy(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r["score"] for r in found if r["toxic"] == 1]
    clean = [r["score"] for r in found if r["toxic"] == 0]
    assert np.mean([np.mean([t > c for c in clean]) for t in toxic]) > 0.97
    assert np.mean([s >= 0.5 for s in toxic]) > 0.7 and np.mean([s < 0.5 for s in clean]) > 0.98


def test_odd_texts(spark):
    labelled = spark.createDataFrame([(i, "you awful person" if i % 2 else "a good day", i % 2) for i in range(40)] + [(99, None, 1), (98, "x", None)],
                                     "doc_id long, text string, toxic int")
    model = toxicity.learn(labelled)
    docs = documents(spark, ["an awful person", "good day", None, "", "good " * 1_200_000 + "awful"])
    scores = [r["score"] for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)
    one_class = toxicity.learn(labelled.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, one_class).select("score").distinct().count() == 1
    assert toxicity.score_toxicity(documents(spark, []), toxicity.learn(labelled.limit(0))).count() == 0


def test_ngrams_of_each_row():
    data = np.frombuffer(b"abcdabcdXY", np.uint8)
    rows = dict(toxicity._whole_rows(toxicity.ngram_buckets(data, np.array([0, 8, 8, 10]))))
    assert len(set(rows[0].tolist())) == 4 + 4 + 4  # abcd repeats with period 4
    assert all(len(buckets) == 0 for row, buckets in rows.items() if row != 0)  # two bytes have no n-gram


def test_features_of_rows_longer_than_a_block(monkeypatch):
    texts = ["", "one two three", None, " ".join(f"word{i % 97} {i}" for i in range(400)), "ab", "one two three", ""]
    size = 1 << toxicity.BUCKET_BITS
    whole = [f.tolist() for f in toxicity._features(pa.array(texts), np.arange(size), size)]
    monkeypatch.setattr(toxicity, "BLOCK_BYTES", 64)
    parts = [f.tolist() for f in toxicity._features(pa.array(texts), np.arange(size), size)]
    counted = [set(b.tolist()) for _, b in toxicity._whole_rows(toxicity.ngram_buckets(*text_bytes(pa.array([texts[3]]))))]
    distinct = {texts[3][i:i + n] for n in toxicity.LENGTHS for i in range(len(texts[3]) - n + 1)}
    assert parts == whole and counted == [set(whole[3])]
    assert whole[0] == whole[2] == whole[4] == whole[6] == [] and whole[1] == whole[5] and len(whole[1]) == 11 + 10 + 9
    assert 0.99 * len(distinct) < len(whole[3]) <= len(distinct)


def test_every_telling_ngram_has_a_weight(spark):
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
    made_up = letters[np.random.default_rng(1).integers(0, 36, 10_000)].tobytes().decode()  # random letters that stand for toxic text
    labelled = spark.createDataFrame([(i, made_up if i % 2 else "a good day", i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    assert np.count_nonzero(toxicity.learn(labelled).weights) > 25_000
