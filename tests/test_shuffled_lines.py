"""Order lines are moved between tasks once, and only where they must be."""

import datetime as dt
import re

from pyspark.sql import functions as F

from returnlab.operators import features
from returnlab.operators.model_table import feature_lines
from returnlab.plans.audit import item_manufacturer_conflicts
from returnlab.plans.common import history_lines
from returnlab.sources import ingest


def test_feature_table_shuffles_whole_lines_once(spark, small_dir, capsys):
    feature_lines(history_lines(spark, small_dir)).explain("formatted")
    steps = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", capsys.readouterr().out)
    assert steps and sum("size#" in columns for columns in steps) == 1


def test_item_conflicts_are_counted_without_shuffling_lines(spark, small_dir, capsys):
    item_manufacturer_conflicts(spark, small_dir).explain("formatted")
    steps = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", capsys.readouterr().out)
    assert steps and not any("order_item_id#" in columns for columns in steps)


def test_only_repeated_ids_are_compared(spark):
    # Made-up lines: 2 comes twice and differs, the missing id comes twice.
    rows = spark.createDataFrame([(1, "b"), (2, "d"), (2, "c"), (3, None), (None, "y"), (None, "x")], "order_item_id long, v string")
    found = ingest.without_repeats(rows, ["order_item_id", "v"]).collect()
    assert sorted(map(tuple, found), key=str) == [(1, "b"), (2, "c"), (3, None), (None, "x")]


def test_distinct_rows_compare_only_repeated_ids(spark):
    # Made-up lines: 2 comes three times with two different rows, the missing id twice with equal ones.
    rows = spark.createDataFrame([(1, "b"), (2, "d"), (2, "c"), (2, "d"), (3, "b"), (None, "y"), (None, "y")], "order_item_id long, v string")
    single, again = ingest.repeats_apart(rows)
    assert sorted(map(tuple, single.collect())) == [(1, "b"), (3, "b")] and again.count() == 5
    assert sorted(map(tuple, ingest.distinct_rows(rows).collect()), key=str) == [(1, "b"), (2, "c"), (2, "d"), (3, "b"), (None, "y")]


def test_orders_are_numbered_across_blocks_of_customers(spark, monkeypatch):
    monkeypatch.setattr(features, "CUSTOMERS_PER_BLOCK", 3)
    pairs = [(dt.date(2021, 3, 1 + c % 2), c) for c in range(-7, 20, 2)] + [(dt.date(2021, 3, 1), c) for c in range(0, 20, 3)]
    lines = spark.createDataFrame(pairs * 2, "order_date date, customer_id long")
    got = features.order_ids(lines).orderBy("order_id").collect()
    assert [tuple(r) for r in got] == [(*pair, i + 1) for i, pair in enumerate(sorted(set(pairs)))]


def test_lines_that_are_not_counted_get_no_basket(spark):
    day = dt.date(2021, 3, 1)
    lines = spark.createDataFrame([(1, day, 5, True), (1, day, 5, True), (1, day, 6, True), (1, day, 5, False)],
                                  "customer_id long, order_date date, item_id long, sent boolean")
    got = features.with_basket_counts(lines, F.col("sent")).select("item_id", "sent", "num_items_in_order", "num_item_id").collect()
    assert sorted(map(tuple, got), key=str) == [(5, False, None, None), (5, True, 3, 2), (5, True, 3, 2), (6, True, 3, 1)]
