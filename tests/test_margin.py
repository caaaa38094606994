"""Classifiers fitted side by side against one solved on its own, and the grid search's laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from returnlab.plans import models


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(900, 3))
    return x, ((x ** 2).sum(1) + draw.normal(size=900) > 2.5).astype(float), draw.integers(0, 3, 900)


def test_grid_search_laws(spark, small_dir):
    found = models.tune_svm(spark, small_dir).collect()
    assert len({(r["gamma"], r["cost"]) for r in found}) == 8 and sum(r["best"] for r in found) == 1
    best = next(r for r in found if r["best"])
    assert best["error"] == min(r["error"] for r in found)
    train, _ = models._svm_rows(spark, small_dir)
    share = train.where("split = 'train'").agg(F.avg("label")).first()[0]
    assert best["error"] <= min(share, 1 - share) + 1e-12
