"""The fact's join semantics on a small hand-computed input (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from restock.operators import clean, facts, forecast, quality, reports
from tests.conftest import write_feeds
from restock.sources import read_feeds

CATALOG = [("A", " éTAGÈRE HAUTE ", "X", "10.00"), ("B", "lamp", "Y", "5.00"), ("C", "MUG", "X", "2.50")]
SALES = [
    ("o1", "2024-01-01T10:00:00", "A", 2, "20.00"),
    ("o2", "2024-01-01T23:59:00", "A", 1, "10.00"),
    ("o3", "2024-01-03T09:00:00", "A", 1, "10.00"),
    ("o4", "2024-01-02T09:00:00", "A", 1, ""),
    ("o5", "2024-01-02T09:00:00", "A", 1, "0.004"),
    ("o6", "2024-01-01T09:00:00", "B", 1, "-5.00"),
    ("o7", "2024-01-01T09:00:00", "Z", 1, "7.00"),
]
CLICKS = [
    ("s1", "2024-01-01T08:00:00", "visite produit", "u1", "A", dt.datetime(2024, 1, 1, 8, 0, 1)),
    ("s1", "2024-01-01T08:01:00", "visite produit", "u1", "A", dt.datetime(2024, 1, 1, 8, 1, 1)),
    ("s1", "2024-01-01T08:02:00", "ajout au panier", "u1", "A", dt.datetime(2024, 1, 1, 8, 2, 1)),
    ("s2", "2024-01-02T08:00:00", "visite produit", "u2", "A", dt.datetime(2024, 1, 2, 8, 0, 1)),
    ("s3", "2024-01-01T08:00:00", "visite produit", "u3", "B", dt.datetime(2024, 1, 1, 8, 0, 1)),
    ("s4", "2024-01-02T08:00:00", "avis client", "u3", "B", dt.datetime(2024, 1, 2, 8, 0, 1)),
]
TRENDS = [("k", 70, "1704067200", "X"), ("k", 40, "2024-01-02", "Y")]

D = dt.date
EXPECTED = [
    (D(2024, 1, 3), "A", "Étagère haute", "X", Decimal("10.00"), 1, Decimal("10.00"), 0, 0, 50),
    (D(2024, 1, 2), "B", "Lamp", "Y", Decimal("5.00"), 0, Decimal("0.00"), 0, 0, 40),
    (D(2024, 1, 1), "A", "Étagère haute", "X", Decimal("10.00"), 3, Decimal("30.00"), 2, 1, 70),
    (D(2024, 1, 1), "B", "Lamp", "Y", Decimal("5.00"), 0, Decimal("0.00"), 1, 0, 50),
]


def build(spark, folder, **overrides):
    tables = dict(product_catalog=CATALOG, sales_history=SALES, click_log=CLICKS, trend_feed=TRENDS)
    tables.update(overrides)
    feeds = read_feeds(spark, write_feeds(spark, folder, **tables))
    parts = (clean.clean_catalog(feeds["product_catalog"]), clean.clean_sales(feeds["sales_history"]),
             clean.clean_clicks(feeds["click_log"]), clean.clean_trends(feeds["trend_feed"]))
    return feeds, parts


def test_fact_rows_and_order(spark, scratch):
    _, parts = build(spark, scratch)
    got = [tuple(r) for r in facts.daily_demand_fact(*parts).collect()]
    assert got == EXPECTED


def test_cleaning_and_gate_counts(spark, scratch):
    feeds, parts = build(spark, scratch)
    assert parts[1].count() == 4
    report = quality.quality_gate(clean.typed_sales(feeds["sales_history"])).first()
    assert (report["null_amounts"], report["non_positive_amounts"], report["passed"]) == (1, 2, False)
    with pytest.raises(quality.QualityGateError, match="1 NULL amounts, 2 non-positive"):
        quality.checked_quality_gate(clean.typed_sales(feeds["sales_history"]))
    assert quality.checked_quality_gate(parts[1]).first()["passed"]


def test_kpis_and_profiles(spark, scratch):
    _, parts = build(spark, scratch)
    fact = facts.daily_demand_fact(*parts)
    k = reports.dashboard_kpis(fact).first()
    assert (k["revenue"], k["units"], k["views"]) == (Decimal("40.00"), 4, 3)
    assert k["cart_rate"] == pytest.approx(100 / 3)
    prof = {r[0]: tuple(r[1:]) for r in forecast.product_profiles(fact).collect()}
    assert prof == {"A": (1.0, 0.5, 60.0), "B": (0.5, 0.0, 45.0)}
    grid = forecast.forecast_grid(fact)
    days = sorted({r["day"] for r in grid.collect()})
    assert grid.count() == 14 and days[0] == D(2024, 1, 4) and days[-1] == D(2024, 1, 10)


def test_duplicate_trend_multiplies_rows(spark, scratch):
    _, parts = build(spark, scratch, trend_feed=TRENDS + [("k2", 80, "2024-01-01", "X")])
    rows = [tuple(r) for r in facts.daily_demand_fact(*parts).collect()]
    a_day1 = [r for r in rows if r[0] == D(2024, 1, 1) and r[1] == "A"]
    assert sorted(r[-1] for r in a_day1) == [70, 80]


def test_undated_sale_repeats_on_click_days(spark, scratch):
    _, parts = build(spark, scratch, sales_history=SALES + [("o8", None, "A", 5, "50.00")])
    rows = [tuple(r) for r in facts.daily_demand_fact(*parts).collect()]
    undated = [r for r in rows if r[1] == "A" and r[5] == 5]
    assert sorted(r[0] for r in undated) == [D(2024, 1, 1), D(2024, 1, 2)]
    assert {r[6] for r in undated} == {Decimal("50.00")}


def test_fallback_profile_replaces_all_three(spark):
    fact = spark.createDataFrame([("A", 1, None, 70)], "product_id string, views long, cart_adds long, popularity int")
    assert tuple(forecast.product_profiles(fact).first()) == ("A", 20.0, 5.0, 50.0)


def test_round_per_day_then_sum(spark):
    rows = [(D(2024, 1, d), "A", "n", "X", Decimal("1.00"), 3, 5) for d in range(1, 8)]
    fc = spark.createDataFrame(rows, "day date, product_id string, product_name string, category string, "
                                     "unit_price decimal(10,2), demand long, target_stock long")
    r = reports.supplier_orders(fc).first()
    assert (r["total_demand"], r["total_target_stock"]) == (21, 35)


def test_activity_is_sorted_once(spark, capsys):
    day_sales = spark.createDataFrame([], "day date, product_id string, units long, revenue decimal(20,2)")
    day_clicks = spark.createDataFrame([], "day date, product_id string, views long, cart_adds long")
    facts.product_day_activity(day_sales.repartition(2), day_clicks.repartition(2)).explain()
    assert capsys.readouterr().out.count("Sort [product_id") == 1
