"""The month-by-month backtest: its laws, and its fits against the single logistic fit."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnlab.operators import backtest as B
from returnlab.operators.design import Design
from returnlab.operators.profiles import risk_profiles
from returnlab.plans import models
from returnlab.plans.common import delivered_history

MONTHS = [dt.date(2021, m, 1) for m in range(3, 13)] + [dt.date(2022, m, 1) for m in (1, 2)]
DESIGN = Design(["num_cust_returns", "cust_risk_flag", "num_item_orders", "dif_from_mean_price", "time_to_deliver"])


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return delivered_history(spark, small_dir).cache()


def test_months_follow_each_other(spark, small_dir):
    rows = models.rolling_backtest(spark, small_dir).orderBy("month").collect()
    assert [r["month"] for r in rows] == MONTHS[1:]
    assert all(b["n_train"] == a["n_train"] + a["n_test"] for a, b in zip(rows, rows[1:]))
    assert np.average([r["auc"] for r in rows], weights=[r["n_test"] for r in rows]) > 0.52


def test_later_labels_change_nothing(lines):
    month = MONTHS[6]
    seen = lambda df: df.where(F.col("fit") <= month).groupBy("fit", "test").agg(*(F.sum(F.round(F.col("features")[k], 6)) for k in range(5))).orderBy("fit", "test").collect()
    flipped = lines.withColumn("return_shipment", F.when(F.col("order_date") >= F.lit(month), 1 - F.col("return_shipment")).otherwise(F.col("return_shipment")))
    assert np.allclose([r[2:] for r in seen(B.monthly_rows(lines, MONTHS, DESIGN))], [r[2:] for r in seen(B.monthly_rows(flipped, MONTHS, DESIGN))])


def test_profiles_are_those_of_the_months_before(lines):
    month = MONTHS[4]
    known = {r["entity_id"]: r for r in risk_profiles(lines.where(F.col("order_date") < F.lit(month))).where("entity = 'customer'").collect()}
    own = lines.withColumn("month", F.trunc("order_date", "month"))
    found, defaults = B._profiles(own, MONTHS, "customer")
    rows = found.where(F.col("fit") == F.lit(month)).collect()
    assert {r["customer_id"]: (r["num_cust_orders"], round(r["num_cust_returns"], 9), r["cust_risk_flag"]) for r in rows} == {
        i: (r["n_lines"], round(r["return_rate"], 9), r["risk_flag"]) for i, r in known.items()}
    total = sum(r["n_lines"] for r in known.values())
    mean = defaults.where(F.col("fit") == F.lit(month)).first()["_num_cust_orders"]
    assert mean == pytest.approx(sum(r["n_lines"] ** 2 for r in known.values()) / total)


def test_lines_are_stored_once_for_all_months(lines):
    rows = B.monthly_rows(lines, MONTHS, DESIGN)
    saved = {f.rsplit("/", 1)[0] for f in rows.inputFiles() if "/lines/" in f}
    assert len(saved) == 1 and lines.sparkSession.read.parquet(*saved).count() == lines.count() < rows.count()
    # Reading the rows for the months joins only a few constants and shuffles nothing.
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
