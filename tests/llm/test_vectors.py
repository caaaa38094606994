import os

import numpy as np
import pytest

from returnlab.llm import vectors


def by_hand(ids, x, labels, low=0.93):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= low) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = ids.copy()
    for _ in ids:
        new = np.minimum(component, np.where(linked, component, ids.max()).min(1))
        if (new == component).all():
            break
        component = new
    return linked.sum(1), component


def test_recall_against_all_pairs(spark, small_dir):
    table = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.1", "embeddings.parquet"))
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect() if r["embedding"] is not None and r["label"] is not None]
    pick = np.random.default_rng(4)  # near copies of every second vector are added, down to the limit of similarity
    for i, v, label in rows[::2]:
        noise = pick.normal(size=len(v))
        noise *= np.linalg.norm(v) / np.linalg.norm(noise) * pick.uniform(0.02, 0.39)
        rows.append((10**6 + i, [float(x) for x in np.float32(np.array(v) + noise)], label))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    ids = np.array([r[0] for r in rows])
    n, component = by_hand(ids, np.array([r[1] for r in rows], float), np.array([r[2] for r in rows]))
    found = {r["vec_id"]: r for r in vectors.linked_vectors(table).collect()}
    links = np.array([found[i]["n_links"] for i in ids])
    assert len(found) == table.count() and (links <= n).all()
    assert links.sum() >= 0.95 * n.sum() > 0
    assert np.mean([found[i]["component_id"] == c for i, c in zip(ids, component)]) > 0.98


def test_crowded_buckets_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    pick = np.random.default_rng(2)
    base = pick.normal(size=8)
    near = [(i, [float(v) for v in base + 0.01 * pick.normal(size=8)], 1) for i in range(80)]
    copies = [(100 + i, near[0][1], 1) for i in range(5)]
    odd = [(200, None, 1), (201, [], 1), (202, [0.0] * 8, 1), (203, [None] + [1.0] * 7, 1), (204, [float("nan")] * 8, 1),
           (205, [float("inf")] * 8, 1), (206, near[0][1], None), (207, near[0][1], 2), (208, [1.0], 1)]
    rows = spark.createDataFrame(near + copies + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as n_links", "'x' as id")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.linked_vectors(rows).collect()}
    assert len(found) == 94
    assert all(found[i] == (84, 0, i == 0) for i in [*range(80), *range(100, 105)])
    assert all(found[i] == (0, i, True) for i in range(200, 209))


def test_vectors_of_every_length_are_linked(spark):
    pick = np.random.default_rng(5)
    rows = []
    for first, width, n in ((0, 8, 40), (100, 5, 20), (200, 1, 3)):
        base = pick.uniform(1, 2, size=width)
        rows += [(first + i, [float(v) for v in base + 0.01 * pick.normal(size=width)], 1) for i in range(n)]
        rows.append((first + 50, rows[-1][1], 1))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
             vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {i: ({0: 40, 100: 20, 200: 3}[i // 100 * 100], i // 100 * 100) for i, _, _ in rows}


def test_empty_table(spark):
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_rotation_is_orthogonal():
    x = np.random.default_rng(1).normal(size=(200, 6))
    turn = vectors.learn_rotation(x, 0)
    assert turn.T @ turn == pytest.approx(np.eye(6), abs=1e-9)
