import datetime as dt

import pytest
from pyspark.sql import functions as F

from restock.operators import forecast
from restock.plans import jobs


def test_recent_units_cover_the_seven_days_before(spark):
    day = dt.date(2025, 3, 10)
    # Made-up daily sales: an unknown quantity and an undated group count nothing.
    rows = [("a", day, 3), ("a", day + dt.timedelta(2), 4), ("b", day, None), ("a", None, 9)]
    recent = forecast.recent_units(spark.createDataFrame(rows, "product_id string, day date, units long"))
    got = {(r["product_id"], (r["day"] - day).days): r["recent_units"] for r in recent.collect()}
    assert {k: v for k, v in got.items() if k[0] == "a"} == {
        ("a", 1): 3, ("a", 2): 3, **{("a", n): 7 for n in range(3, 8)}, ("a", 8): 4, ("a", 9): 4}
    assert got["b", 1] is None


def test_weekday_forest_finds_a_weekly_rhythm(spark):
    # Made-up fact: ten products that sell 9 units on Mondays and none on other days.
    start = dt.date(2025, 3, 3)
    rows = [(start + dt.timedelta(d), f"p{p}", "n", "c", 1, 9 if d % 7 == 0 else 0, 20, 5, 50)
            for d in range(70) for p in range(10)]
    fact = spark.createDataFrame(rows, "day date, product_id string, product_name string, category string, "
                                       "unit_price int, units long, views long, cart_adds long, popularity int")
    recent = forecast.recent_units(fact)
    full = forecast.with_calendar_features(fact, recent, ["product_id", "day"]).checkpoint()
    found = forecast.weekday_forecast(full, recent, trees=10, max_depth=5)
    by_weekday = dict(found.groupBy(F.weekday("day")).agg(F.avg("demand")).collect())
    assert by_weekday.pop(0) >= 8 and max(by_weekday.values()) <= 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekday_forecast_has_the_rows_of_the_baseline(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    keys = ["day", *forecast.PRODUCT_KEYS]
    found, baseline = jobs.demand_forecast_weekday(spark, raw), jobs.baseline_mean_forecast(spark, raw)
    assert found.select(keys).exceptAll(baseline.select(keys)).count() == 0
    assert found.count() == baseline.count()
    assert found.where("demand < 0 OR target_stock != ceil(1.5 * demand)").count() == 0


def test_accuracy_by_category_counts_products_once_per_category(spark):
    # Made-up fact: product a is listed in two categories, b sold nothing in the held-out week.
    early, late = dt.date(2025, 3, 1), dt.date(2025, 3, 20)
    fact = spark.createDataFrame([(early, "a", "x"), (early, "a", "x"), (early, "a", "y"), (early, "b", "y"),
                                  (early, "b", "z"), (late, "c", "x")], "day date, product_id string, category string")
    tested = spark.createDataFrame([("a", 10, 4, 6), ("b", 2, 0, 2)],
                                   "product_id string, predicted_units long, actual_units long, abs_error long")
    assert sorted(map(tuple, forecast.accuracy_by_category(fact, tested).collect())) == [
        ("x", 1, 10, 4, 6, 1.5), ("y", 2, 12, 4, 8, 2.0), ("z", 1, 2, 0, 2, None)]
