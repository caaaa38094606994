import numpy as np

import corpus_pipeline
from returnlab.llm.queries import documents as read
from tests.llm.rows import SCHEMA


def test_stages_keep_clean_documents_and_columns(spark, small_dir):
    passage = " ".join(f"shared{i}" for i in range(60))
    own = lambda name: "".join(f"{name}{i} " for i in range(60))
    first = [("the cat sat on the mat with a dog " + " ".join(f"word{i}" for i in range(40)), "en"), ("12 34 !!", None), (None, None), ("", None)]
    near = " ".join(f"near{i}" for i in range(200))
    more = [(first[0][0].replace(" ", "  "), "en"), (near, "en"), (near + " end", "en"), 
            (own("a") + passage, "en"), (own("b") + passage, "en")]
    docs = spark.createDataFrame([(i, t, lang, None, None) for i, (t, lang) in enumerate(first + more)], SCHEMA)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.dtypes == [tuple(c.split()) if "long" not in c else (c.split()[0], "bigint") for c in SCHEMA.split(", ")]
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert [sorted(x) for x in left] == [[0, 4, 5, 6, 7, 8], [0, 5, 6, 7, 8], [0, 5, 7, 8], [0, 5, 7, 8]]
    assert (left[3][0], left[3][5]) == (first[0][0], near)
    # Both texts have "59 " before the passage, so that goes with it.
    assert all(left[3][k].strip() == own(name)[:-3] and "shared" not in left[3][k] for k, name in ((7, "a"), (8, "b")))


def test_run_packs_a_table(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert {r["doc_id"] for r in pieces} <= {r["doc_id"] for r in read(spark, small_dir).select("doc_id").collect()}
    assert pieces and all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in pieces)


def test_empty_documents(spark, small_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0


def test_equal_rows_keep_one_text(spark, small_dir):
    text = "the cat sat on the mat with a dog " + " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "en", None, None)] * 3 + [(2, text + " more", "en", None, None)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
    assert [(r["doc_id"], r["text"]) for r in docs.collect()] == [(1, text)]
