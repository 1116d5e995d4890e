"""Approximate queries stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from restock.operators import clicks
from restock.plans import jobs
from tests.conftest import duck


def test_approx_daily_active_users(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    approx = {r["day"]: (r["events"], r["approx_active_users"])
              for r in jobs.approx_daily_active_users(spark, raw).collect()}
    exact = {r["day"]: (r["events"], r["active_users"]) for r in jobs.daily_active_users(spark, raw).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d][1] - exact[d][1]) / max(exact[d][1], 1) for d in exact]
    assert all(approx[d][0] == exact[d][0] for d in exact)
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_product_unique_viewers(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    approx = {r["product_id"]: (r["views"], r["approx_viewers"])
              for r in jobs.approx_product_unique_viewers(spark, raw).collect()}
    exact = {r["product_id"]: (r["views"], r["viewers"]) for r in jobs.product_unique_viewers(spark, raw).collect()}
    assert approx.keys() == exact.keys()
    for p, (views, viewers) in exact.items():
        assert approx[p][0] == views
        assert abs(approx[p][1] - viewers) <= 0.10 * viewers


def test_order_amount_quantiles_rank_error(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    con = duck(raw)
    from restock.operators.clean import CLEAN_SALES_SQL

    for r in jobs.order_amount_quantiles(spark, raw).collect():
        amounts = [a for (a,) in con.execute(
            f"SELECT amount FROM ({CLEAN_SALES_SQL}) WHERE sold_at IS NOT NULL "
            f"AND CAST(date_trunc('month', sold_at) AS DATE) = ? ORDER BY amount", [r["month"]]).fetchall()]
        n = len(amounts)
        assert r["sales"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    views = (spark.read.parquet(f"{raw}/click_log.parquet")
             .where((F.col("action") == "visite produit") & F.col("product_id").isNotNull()))
    total = views.count()
    counts = {r[0]: r[1] for r in views.groupBy("product_id").count().collect()}
    got = {r[0]: r[1] for r in jobs.heavy_hitter_products(spark, raw).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[p] >= 0.009 * total and abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_an_empty_user_id_counts_as_a_viewer(spark):
    raw = spark.createDataFrame([("visite produit", "P1", ""), ("visite produit", "P1", ""), ("visite produit", "P2", None)],
                                "action string, product_id string, user_id string")
    got = {r["product_id"]: r["approx_viewers"] for r in clicks.approx_product_unique_viewers(raw).collect()}
    assert got == {"P1": 1, "P2": 0}
