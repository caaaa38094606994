"""Logistic fits and design rows with a category that has many levels."""

import numpy as np
from pyspark.sql import functions as F

from returnlab.operators.design import learn_design, with_level_numbers
from returnlab.plans import models


def _lines(spark, n=3000, colors=12):
    """Made-up lines: (color, price, age, label); no line to learn from has the first colour."""
    rng = np.random.default_rng(3)
    color, price, age = rng.integers(0, colors, n), rng.normal(50, 9, n), rng.integers(0, 80, n)
    eta = 0.3 * (color % 4) - 0.02 * price + 0.01 * age
    label = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(f"c{c:04}", float(p), int(a), float(a) * 2, int(y), bool(c)) for c, p, a, y in zip(color, price, age, label)]
    return spark.createDataFrame(rows, "color string, price double, age int, twice double, label int, train boolean").repartition(3)


def test_rows_stay_short_with_many_levels(spark):
    lines = _lines(spark, colors=900)
    design = learn_design(lines, ["color", "price"], {"color"})
    row = with_level_numbers(lines, design, ["color"]).where("color = 'c0007'").first()
    assert len(row["features"]) == 1 and design.levels["color"][row["level"]] == "c0007"


def test_design_matrix_has_no_expression_per_color(spark, small_dir):
    matrix = models.design_matrix(spark, small_dir)
    row = matrix.first()
    assert len(row["features"]) == len(row["terms"])
    assert row["terms"][1] not in matrix._jdf.queryExecution().optimizedPlan().toString()
    colors = [t for t in row["terms"] if t.startswith("color=")]
    sums = matrix.select(F.aggregate(F.slice("features", 1, len(colors)), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert {r["s"] for r in sums.distinct().collect()} <= {0.0, 1.0}


def test_criteria_of_training_lines_are_those_of_the_fit(spark, small_dir):
    criteria = {r["split"]: r for r in models.information_criteria(spark, small_dir).collect()}
    fit = models.logistic_coefficients(spark, small_dir).first()
    assert criteria["train"]["n"] == fit["n"] and abs(criteria["train"]["aic"] - fit["aic"]) < 1e-6 * fit["aic"]
    # Colours are looked up by number, not spelt out in an expression of their own.
    rows, _ = models._design_rows(spark, small_dir)
    assert rows.columns == ["order_item_id", "split", "label", "level", "features"] and len(rows.first()["features"]) < 25
