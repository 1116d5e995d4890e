"""The fact and the sessions agree with their DuckDB statements on generated odd inputs.

All rows are made up for the test: few products and days so that keys collide,
NULL times, unknown product ids, repeated catalog ids and trend readings.
"""

import datetime as dt

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from restock.operators import clean, clicks, facts
from restock.sources import read_feeds
from tests.conftest import rows_of, write_feeds

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
PRODUCTS = ["P1", "P2", "P3", "P4"]
CATEGORIES = ["X", "Y"]


def stamp(day, minute):
    return None if day is None else (dt.datetime(2024, 1, 1) + dt.timedelta(days=day, minutes=minute)).isoformat()


catalog_rows = st.lists(st.tuples(st.sampled_from(PRODUCTS), st.sampled_from(["a", "B b", None]),
                                  st.sampled_from(CATEGORIES), st.sampled_from(["1.00", "2.5", None])),
                        min_size=1, max_size=6)
sales_rows = st.lists(st.tuples(st.integers(0, 999), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 1439),
                                st.sampled_from(PRODUCTS + ["Z9"]), st.one_of(st.none(), st.integers(1, 5)),
                                st.sampled_from(["10.00", "0.004", "-1.00", "", None, "3.33"])), max_size=25)
click_rows = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 1439),
                                st.sampled_from(["visite produit", "ajout au panier", "avis client", "Visite produit"]),
                                st.sampled_from(["u1", "u2", None]), st.sampled_from(PRODUCTS + [None])), max_size=30)
trend_rows = st.lists(st.tuples(st.sampled_from(CATEGORIES), st.integers(0, 3),
                                st.one_of(st.none(), st.integers(0, 100)), st.booleans()), max_size=8)


def feeds(spark, folder, cat, sal, clk, tr):
    sales = [(f"o{i}", stamp(d, m), p, q, a) for (i, d, m, p, q, a) in sal]
    clicks_ = [(f"s{s}", stamp(d, m), a, u, p, dt.datetime(2024, 2, 1)) for (s, d, m, a, u, p) in clk]
    trends = [("k", pop, str(int((dt.datetime(2024, 1, 1) + dt.timedelta(days=d)).timestamp())) if epoch
               else (dt.date(2024, 1, 1) + dt.timedelta(days=d)).isoformat(), c) for (c, d, pop, epoch) in tr]
    return write_feeds(spark, folder, product_catalog=cat, sales_history=sales, click_log=clicks_, trend_feed=trends)


def oracle(folder, sql):
    con = duckdb.connect()
    for t in ("product_catalog", "sales_history", "trend_feed", "click_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet/*.parquet'")
    return rows_of(con.execute(sql).fetchall())


@SETTINGS
@given(catalog_rows, sales_rows, click_rows, trend_rows)
def test_fact_on_generated_feeds(spark, tmp_path_factory, cat, sal, clk, tr):
    folder = str(tmp_path_factory.mktemp("feeds"))
    f = read_feeds(spark, feeds(spark, folder, cat, sal, clk, tr))
    got = facts.daily_demand_fact(clean.clean_catalog(f["product_catalog"]), clean.clean_sales(f["sales_history"]),
                                  clean.clean_clicks(f["click_log"]), clean.clean_trends(f["trend_feed"]))
    assert rows_of(got.collect()) == oracle(folder, facts.DAILY_DEMAND_FACT_SQL)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 2)),
                          st.sampled_from([0, 10, 29, 30, 31, 60, 61, 95, 600, 1400]),
                          st.sampled_from(["u1", "u2", None])), max_size=30))
def test_sessions_on_generated_events(spark, tmp_path_factory, events):
    folder = str(tmp_path_factory.mktemp("clicks"))
    rows = [(f"s{s}", stamp(d, m), "visite produit", u, "P1", dt.datetime(2024, 2, 1)) for (s, d, m, u) in events]
    write_feeds(spark, folder, click_log=rows, product_catalog=[], sales_history=[], trend_feed=[])
    got = clicks.inactivity_sessions(read_feeds(spark, folder)["click_log"], fragment_seconds=900)
    assert rows_of(got.collect()) == oracle(folder, clicks.INACTIVITY_SESSIONS_SQL)
