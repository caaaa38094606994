"""The fit on standardised predictors reads saved rows."""

from returnlab.plans import models


def test_passes_read_saved_rows(spark, small_dir, monkeypatch):
    seen = []

    def fit(rows, terms):
        seen.append((len(rows.inputFiles()), rows.columns, rows.where("size(features) <> %d" % len(terms)).count()))
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Project" not in plan
        return real(rows, terms)

    real = models.fit_logistic
    monkeypatch.setattr(models, "fit_logistic", fit)
    found = [r["term"] for r in models.standardized_logistic(spark, small_dir).collect()]
    assert seen[0][0] > 0 and seen[0][1:] == (["label", "features"], 0)
    assert found[:2] == ["intercept", "z_time_to_deliver"] and found[-3:] == ["sal_mr", "sal_family", "sal_company"]
