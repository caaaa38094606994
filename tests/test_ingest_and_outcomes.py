"""Ingest reports and quarantine, the lasting outcome table, and the shared feature table."""

import datetime as dt
import json

import pytest
from returnlab.plans import common, evaluation, lines
from returnlab.sources.ingest import ingest_batch_to, ingest_history_to
from returnlab.sources.tables import BATCH_SCHEMA, HISTORY_SCHEMA, OUTCOME_SCHEMA

LINE = ("2021-05-01", "2021-05-04", 7, "M", "red", 3, 9.5, 1, "Mr", "?", "here", "2020-01-01")


def test_history_report_counts_repeats_and_quarantine_keeps_the_source_text(spark, tmp_path):
    rows = [(1, *LINE, 1), (1, *LINE, 1), (1, *LINE, 1), (2, *LINE, 0), (3, "soon", *LINE[1:], 0), (4, *LINE, 7)]
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(f"{tmp_path}/order_history.parquet")
    report = ingest_history_to(spark, str(tmp_path), f"{tmp_path}/out")
    written = json.loads(spark.read.text(report.typed_path.replace("typed", "report")).first()[0])
    assert written == report.as_dict() and written["n_repeats_dropped"] == 2 and written["n_lines"] == 2 and written["n_quarantined"] == 2
    kept = {r["order_item_id"]: (r["order_date"], r["date_of_birth"], r["_rule"]) for r in spark.read.parquet(report.quarantine_path).collect()}
    assert kept == {3: ("soon", "?", "order_date_unparseable"), 4: ("2021-05-01", "?", "return_shipment_not_0_or_1")}


def test_batch_report_counts_redeliveries(spark, tmp_path):
    line, at = ("5/1/2022", *LINE[1:]), dt.datetime(2022, 5, 1)
    rows = [(1, *line, at), (1, *line, at + dt.timedelta(days=1)), (2, "31/31/2022", *line[1:], at)]
    spark.createDataFrame(rows, BATCH_SCHEMA).write.parquet(f"{tmp_path}/order_batch.parquet")
    report = ingest_batch_to(spark, str(tmp_path), f"{tmp_path}/out")
    assert (report.n_repeats_dropped, report.n_quarantined, report.n_lines) == (1, 1, 1)


def reports(spark, *rows):
    return spark.createDataFrame([(i, y, dt.datetime(2022, 5, day)) for i, y, day in rows], OUTCOME_SCHEMA)


def test_jobs_of_a_session_share_the_feature_table(spark, small_dir, monkeypatch):
    evaluation.auc_by_segment(spark, small_dir).collect()
    monkeypatch.setattr(common, "feature_lines", lambda clean: pytest.fail("the feature table was derived again"))
    assert evaluation.roc_curve(spark, small_dir).count() > 0


def test_missing_delivery_times_take_the_mean_with_its_decimals(spark, small_dir):
    filled = lines.build_feature_table(spark, small_dir)
    missing = lines.clean_order_lines(spark, small_dir).where("time_to_deliver is null and delivery_date is not null").select("order_item_id")
    values = {r[0] for r in filled.join(missing, "order_item_id").select("time_to_deliver").distinct().collect()}
    assert len(values) == 1 and values.pop() % 1 > 0
