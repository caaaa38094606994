"""The network and the kernel classifier on level numbers, against indicators written out."""

import numpy as np
from returnlab.plans import models


def _lines(spark, n=2000, levels=5):
    """Made-up lines: the label follows from the level's kind and from how far x lies from 0."""
    draw = np.random.default_rng(8)
    level, x = draw.integers(0, levels, n), draw.normal(size=(n, 2))
    label = ((np.abs(x[:, 0]) > 0.7) ^ (level % 5 == 3)).astype(float)
    df = spark.createDataFrame([(int(k), float(y), [float(v) for v in r], i % 3) for i, (k, y, r) in enumerate(zip(level, label, x))],
                               "level int, label double, features array<double>, fold int").repartition(3).cache()
    inputs = np.c_[level[:, None] == np.arange(1, levels), x].astype(float)
    return df, (inputs - inputs.mean(0)) / inputs.std(0, ddof=1), label, level


def test_lines_have_no_entry_per_color(spark, small_dir):
    rows, design = models._svm_rows(spark, small_dir)
    assert len(design.levels["color"]) > 10 and len(rows.first()["x"]) == 8
