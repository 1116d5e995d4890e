import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from restock.operators import forecast
from restock.plans import jobs


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return jobs.fact(spark, f"{data_dir}/sf0.001", sorted_=False).cache()


@pytest.fixture(scope="module")
def odd_fact(spark, data_dir):
    return jobs.fact(spark, f"{data_dir}/odd", sorted_=False).cache()


def test_forecast_laws_on_odd_rows(spark, odd_fact):
    test_forecast_laws(spark, odd_fact)


def test_forecast_laws(spark, fact):
    fc = forecast.demand_forecast(fact, trees=10, max_depth=5).cache()
    products = fact.select(*forecast.PRODUCT_KEYS).distinct().count()
    assert fc.count() == 7 * products
    per = fc.groupBy(*forecast.PRODUCT_KEYS).count().where("count != 7").count()
    assert per == 0
    lo, hi = fact.agg(F.min("units"), F.max("units")).first()
    d_lo, d_hi = fc.agg(F.min("demand"), F.max("demand")).first()
    assert max(0, math.ceil(lo)) <= d_lo and d_hi <= math.ceil(hi)
    assert fc.where("target_stock != ceil(1.5 * demand)").count() == 0
    last = fact.agg(F.max("day")).first()[0]
    assert {r[0] for r in fc.select(F.datediff("day", F.lit(last))).distinct().collect()} == set(range(1, 8))


def test_r2_at_most_one(fact):
    row = forecast.demand_model_fit(fact, trees=10, max_depth=5).first()
    assert row["training_rows"] == fact.count()
    assert row["r2"] is None or row["r2"] <= 1.0


def test_forest_learns_a_planted_signal(spark):
    # Made-up training rows: units are exactly the number of cart adds.
    rows = [(i % 40, i % 40, 50, i % 40) for i in range(800)]
    fact = spark.createDataFrame(rows, "views long, cart_adds long, popularity int, units long")
    assert forecast.demand_model_fit(fact, trees=20, max_depth=8).first()["r2"] > 0.95


def test_backtest_laws(spark, fact):
    bt = forecast.demand_backtest(fact, trees=10, max_depth=5).collect()
    assert bt
    for r in bt:
        assert r["abs_error"] == abs(r["predicted_units"] - r["actual_units"])
        assert r["predicted_units"] >= 0 and r["actual_units"] >= 0


def test_r2_undefined_for_constant_label(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "label double, prediction double")
    assert forecast.r2_score(scored).first()["r2"] is None


def test_forecast_run_needs_a_stored_fact(spark, scratch):
    from pyspark.errors import AnalysisException

    from restock.plans.forecasting import run_forecast

    with pytest.raises(AnalysisException):
        run_forecast(spark, f"{scratch}/no-fact", f"{scratch}/forecast")


def test_forecast_run_replaces_the_stored_forecast(spark, fact, scratch):
    from restock.plans.forecasting import run_forecast

    fact.write.parquet(f"{scratch}/fact")
    first = run_forecast(spark, f"{scratch}/fact", f"{scratch}/forecast", trees=5, max_depth=4).count()
    again = run_forecast(spark, f"{scratch}/fact", f"{scratch}/forecast", trees=5, max_depth=4).count()
    assert first == again == 7 * fact.select(*forecast.PRODUCT_KEYS).distinct().count()


def test_forest_does_not_depend_on_the_files_it_reads(spark, data_dir):
    fact = jobs.fact(spark, f"{data_dir}/sf0.001", sorted_=False).checkpoint()
    layouts = [fact.coalesce(1), fact.repartition(7), fact.orderBy("revenue")]
    trees = [forecast.fit_demand_model(f, trees=5).stages[-1].toDebugString.split("\n", 1)[1] for f in layouts]
    assert trees[0] == trees[1] == trees[2]


def test_backtest_holds_out_the_last_week(spark):
    # Made-up fact of one product over ten days; the last seven are held out.
    days = [(dt.date(2025, 3, d), "p", "n", "c", 1, 10 * d) for d in range(1, 11)]
    fact = spark.createDataFrame(days, "day date, product_id string, product_name string, category string, "
                                       "unit_price int, units long")
    seen = []

    def forecaster(train):
        seen.extend(r[0].day for r in train.select("day").collect())
        return forecast.baseline_mean_forecast(train)

    tested = forecast.backtest(fact, forecaster).collect()
    assert sorted(seen) == [1, 2, 3]
    assert list(map(tuple, tested)) == [("p", 7 * 20, 490, 350)]


def test_larger_facts_are_trained_in_more_tasks(spark, fact, monkeypatch):
    def tasks():
        return forecast.deal_rows(fact).select(F.spark_partition_id()).distinct().count()

    small = tasks()
    monkeypatch.setattr(forecast, "ROWS_PER_TRAINING_PARTITION", fact.count() // 64)
    assert small <= forecast.LEAST_TRAINING_PARTITIONS < tasks()
