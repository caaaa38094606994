"""Statistics of columns that do not vary, and other edges of the analysis functions."""

import math

import numpy as np

from returnlab.operators import evaluate


def test_r_squared_of_a_constant_score_is_null(spark):
    rows = spark.createDataFrame([("t", 0.5, 0), ("t", 0.5, 1)], "split string, score double, label int")
    found = evaluate.rmse_r2(rows, "score", "label", ["split"]).first()
    assert (found["rmse"], found["r2_sse"], found["r2_cor"]) == (0.5, 0.0, None)
