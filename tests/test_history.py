"""Records through time: each job against SQL that looks every line's past or future up, and small cases by hand."""

import pytest

from returnlab.operators.timeline import earlier_record, later_lows, with_usual_value
from returnlab.plans import history
from returnlab.sources.tables import HISTORY_SCHEMA
from tests.compare import rows_equal

CASES = [
    (history.point_in_time_profiles, history.POINT_IN_TIME_PROFILES_SQL),
    (history.usual_size_returns, history.USUAL_SIZE_RETURNS_SQL),
    (history.price_drop_flags, history.PRICE_DROP_FLAGS_SQL),
    (history.customer_return_trend, history.CUSTOMER_RETURN_TREND_SQL),
    (history.manufacturer_daily_rate_shift, history.MANUFACTURER_DAILY_RATE_SHIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    ok, why = rows_equal(job(spark, d), d, sql)
    assert ok, why


@pytest.fixture
def shop(spark, tmp_path):
    """Write an order history with these lines: (customer, day, item, size, price, returned)."""
    def write(*lines) -> str:
        rows = [(i, day, "2021-12-31", item, size, "red", 1, float(price), customer, "Mr", "?", "here", "2020-01-01", returned)
                for i, (customer, day, item, size, price, returned) in enumerate(lines)]
        spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(f"{tmp_path}/order_history.parquet")
        spark.createDataFrame([("red", "red")], "raw_color string, family string").write.parquet(f"{tmp_path}/color_map.parquet")
        return str(tmp_path)
    return write


def values(frame, *columns):
    return [tuple(r[c] for c in columns) for r in frame.orderBy("order_item_id").collect()]


def test_record_before_a_day(spark, shop):
    d = shop((1, "2021-05-01", 1, "M", 5, 1), (1, "2021-05-01", 2, "M", 5, 0), (1, "2021-05-03", 3, "M", 5, 1))
    found = history.point_in_time_profiles(spark, d)
    assert values(found, "prior_cust_lines", "prior_cust_rate") == [(0, None), (0, None), (2, 0.5)]
    assert values(found, "prior_item_lines", "prior_manuf_rate") == [(0, None), (0, None), (0, 0.5)]


def test_usual_size_so_far(spark, shop):
    d = shop((1, "2021-05-01", 1, "M", 5, 0), (1, "2021-05-02", 1, "m", 5, 1), (1, "2021-05-02", 1, "L", 5, 0), (1, "2021-05-03", 1, "L", 5, 1))
    found = {(r["size_class"], r["relation"]): (r["n_lines"], r["n_returned"]) for r in history.usual_size_returns(spark, d).collect()}
    assert found == {("letter", "first"): (1, 0), ("letter", "usual"): (1, 1), ("letter", "other"): (2, 1)}


def test_price_drops_and_their_report(spark, shop, monkeypatch, tmp_path):
    d = shop((1, "2021-05-01", 1, "M", 50, 1), (2, "2021-05-05", 1, "M", 60, 0), (3, "2021-05-16", 1, "M", 40, 0), (3, "2021-05-16", 2, "M", 9, 0))
    monkeypatch.setattr(history, "new_job_dir", lambda spark, name: f"{tmp_path}/out")
    found = history.price_drop_flags(spark, d)
    assert values(found, "lowest_later_price", "price_drop", "days_to_drop") == [(60.0, 0, None), (40.0, 1, 11), (None, 0, None), (None, 0, None)]
    report = spark.read.parquet(f"{tmp_path}/out/returns_by_price_drop").collect()
    assert {r["price_drop"]: (r["n_lines"], r["return_rate"]) for r in report} == {0: (3, 1 / 3), 1: (1, 0.0)}


def test_rate_over_recent_orders(spark, shop):
    lines = [(1, "2021-05-01", 1, "M", 5, 1), (1, "2021-05-01", 1, "M", 5, 0), (1, "2021-05-04", 1, "M", 5, 0), *[(1, "2021-06-01", 1, "M", 5, 1)] * 3]
    found = history.customer_return_trend(spark, shop(*lines)).orderBy("order_date").collect()
    assert [(r["n_orders"], r["return_rate"]) for r in found] == [(1, 1 / 2), (2, 1 / 3), (3, 4 / 6)]
    assert [round(r["change"], 12) for r in found] == [round(x, 12) for x in (-1 / 6, -1 / 3, 0)]


def test_a_day_on_the_limit_is_usual(spark, shop):
    day = lambda month, n, r: [(1, f"2021-{month:02d}-01", 1, "M", 5, int(k < r)) for k in range(n)]
    found = history.manufacturer_daily_rate_shift(spark, shop(*day(1, 4, 4), *day(2, 5, 5), *day(3, 91, 41))).collect()
    assert {r["n_lines"]: r["shift"] for r in found} == {4: 0, 5: 1, 91: 0}


def test_one_very_common_key(spark):
    lines = spark.range(200_000).selectExpr("1 as item_id", "date_add(date'2021-01-01', int(id % 50)) as order_date", "1.0 + id % 7 as price",
                                            "int(id % 2) as return_shipment", "string(id % 3) as size")
    last = earlier_record(lines, "item_id", "n", "rate").where("order_date = '2021-02-19'").distinct()
    assert last.select("n").distinct().collect() == [(196_000,)]
    assert later_lows(lines, "item_id", "price", 14).agg({"later": "count"}).first()[0] == 50
    daily = lines.groupBy("item_id", "size", "order_date").count()
    assert with_usual_value(daily, ["item_id"], "size", "count", "usual").where("usual is null").select("order_date").distinct().count() == 1
