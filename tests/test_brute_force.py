"""Operators without an SQL statement of their result, checked against brute-force numpy
versions on small rows built here (ties, nulls, a constant column and an empty class included)."""

import datetime as dt
import math

import numpy as np
import pytest

from returnlab.operators import evaluate


def _ks_brute(x0, x1):
    pts = sorted(set(x0) | set(x1))
    a0, a1 = np.array(x0), np.array(x1)
    return max(abs((a0 <= p).mean() - (a1 <= p).mean()) for p in pts)


def _auc_brute(s, y):
    pos = [a for a, b in zip(s, y) if b == 1]
    neg = [a for a, b in zip(s, y) if b == 0]
    tot = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return tot / (len(pos) * len(neg))


def test_auc_exact_and_approx(spark):
    rng = np.random.default_rng(2)
    rows = []
    for g in ("a", "b"):
        for _ in range(400):
            y = int(rng.random() < 0.45)
            s = float(round(min(max(rng.normal(0.5 + 0.15 * y, 0.2), 0.0), 1.0), 2))
            rows.append((g, s, y))
    rows.append(("a", None, 1))
    df = spark.createDataFrame(rows, "g string, score double, label int")
    exact = {r["g"]: r["auc"] for r in evaluate.auc(df.dropna(), "score", "label", ["g"]).collect()}
    approx = {r["g"]: r["auc"] for r in evaluate.approx_auc(df, "score", "label", ["g"]).collect()}
    for g in ("a", "b"):
        s = [r[1] for r in rows if r[0] == g and r[1] is not None]
        y = [r[2] for r in rows if r[0] == g and r[1] is not None]
        want = _auc_brute(s, y)
        assert exact[g] == pytest.approx(want, abs=1e-12)
        # Scores on a 0.01 grid are far coarser than the bins, so no bin mixes two scores.
        assert approx[g] == pytest.approx(want, abs=1e-9)


def _midranks(v):
    v = np.asarray(v, dtype=float)
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i: j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks
