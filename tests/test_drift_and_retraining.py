"""Distances between history and batch, and the choice between the current and a retrained model."""

import numpy as np
import pytest

from returnlab.operators.drift import feature_drift
from returnlab.plans import models
from returnlab.plans.common import delivered_history


def test_drift_equals_a_plain_count(spark):
    rng = np.random.default_rng(5)
    sides = []
    for n, shift in ((70, 0.0), (40, 0.6)):
        x = [None if rng.random() < 0.2 else float(round(v, 1)) for v in rng.normal(shift, 1, n)]
        sides.append([(a, None, None if rng.random() < 0.1 else str(rng.choice(["red", "Red", "blue"]))) for a in x])
    # A difference in late digits only is no distance.
    sides[0].append((9.1000000001, None, "green")), sides[1].append((9.1, None, None))
    history, batch = (spark.createDataFrame(rows, "x double, empty double, color string") for rows in sides)
    found = {(r["feature"], r["level"]): r for r in feature_drift(history, batch, ["x", "empty"], ["color"]).collect()}
    a, b = (np.array([round(r[0], 6) for r in rows if r[0] is not None]) for rows in sides)
    row = found.pop(("x", None))
    assert row["distance"] == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in [*a, *b]))
    assert (row["n_history"], row["n_batch"], row["history_share"]) == (len(a), len(b), None)
    assert tuple(found.pop(("empty", None)))[2:] == (0, 0, None, None, None)
    colors = [[r[2] for r in rows if r[2] is not None] for rows in sides]
    assert found.keys() == {("color", c) for c in {*colors[0], *colors[1]}}
    for (_, level), r in found.items():
        shares = [c.count(level) / len(c) for c in colors]
        assert tuple(r)[2:] == pytest.approx((len(colors[0]), len(colors[1]), *shares, abs(shares[0] - shares[1])))


def test_drift_without_a_batch_is_unknown(spark):
    lines = spark.createDataFrame([(1.0, "red"), (2.0, None)], "x double, color string")
    rows = feature_drift(lines, lines.where("false"), ["x"], ["color"]).orderBy("feature").collect()
    assert [tuple(r) for r in rows] == [("color", "red", 1, 0, 1.0, None, None), ("x", None, 2, 0, None, None, None)]


def test_batch_drift_covers_every_predictor(spark, small_dir):
    rows = models.batch_feature_drift(spark, small_dir).collect()
    assert {r["feature"] for r in rows} == set(models.FINAL) and len({(r["feature"], r["level"]) for r in rows}) == len(rows)
    for feature in ("color", "salutation"):
        own = [r for r in rows if r["feature"] == feature]
        assert sum(r["history_share"] for r in own) == pytest.approx(1) == sum(r["batch_share"] for r in own)


def test_the_better_model_is_saved_for_the_next_scoring(spark, small_dir):
    before = models.chosen_model(spark, small_dir)
    rows = {r["model"]: r for r in models.retrain_with_outcomes(spark, small_dir).collect()}
    current, retrained = rows["current"], rows["retrained"]
    assert current["chosen"] + retrained["chosen"] == 1 and retrained["chosen"] == int(retrained["auc"] > current["auc"])
    assert current["n_train"] == delivered_history(spark, small_dir).count() < retrained["n_train"]
    assert current["n_test"] == retrained["n_test"] > 0
    path = models.chosen_model(spark, small_dir)
    assert path != before
    scored = models.score_order_batch(spark, small_dir, path)
    assert scored.count() == models.score_order_batch(spark, small_dir).count()
