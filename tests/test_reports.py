"""Reports without a single DuckDB statement: the pivot and the dashboard refresh."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from restock.operators import facts, forecast, reports
from restock.plans import jobs
from restock.plans.dashboard import dashboard_reports
from restock.plans.nightly import run_pipeline, table_paths
from restock.sources import write_parquet
from tests.conftest import duck


def test_pivot_equals_revenue_per_category_and_day(spark, data_dir):
    raw = f"{data_dir}/odd"
    pivot = jobs.category_revenue_pivot(spark, raw)
    got = {}
    for r in pivot.collect():
        for cat in pivot.columns[1:]:
            if r[cat] is not None:
                got[(r["day"], cat)] = r[cat]
    want = {(d, c): v for d, c, v in duck(raw).execute(
        f"SELECT day, category, sum(revenue) FROM ({facts.DAILY_DEMAND_FACT_SQL}) "
        "WHERE category IS NOT NULL GROUP BY 1, 2").fetchall()}
    categories = sorted({c for _, c in want})
    names = dict(zip(categories, reports.column_names(categories, ("day",))))
    assert got == {(d, names[c]): v for (d, c), v in want.items()}
    assert pivot.columns[1:] == list(names.values())


def test_dashboard_reports_round_trip(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.001"
    fact = run_pipeline(spark, raw, scratch)
    forecast_path = f"{scratch}/forecast"
    write_parquet(forecast.baseline_mean_forecast(fact), forecast_path)
    stored_fc = spark.read.parquet(forecast_path)
    category = stored_fc.select("category").first()[0]
    built = dashboard_reports(spark, table_paths(scratch)["fact"], forecast_path, category)
    assert [tuple(r) for r in built["supplier_orders"].collect()] == \
        [tuple(r) for r in reports.supplier_orders(stored_fc, category).collect()]
    assert [tuple(r) for r in built["forecast_by_day"].collect()] == \
        [tuple(r) for r in reports.forecast_by_day(stored_fc, category).collect()]
    kpis = built["dashboard_kpis"].first()
    assert kpis["revenue"] == sum((r["revenue"] for r in fact.collect()), Decimal("0.00"))


def test_dashboard_with_missing_forecast_is_empty(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.001"
    run_pipeline(spark, raw, scratch)
    built = dashboard_reports(spark, table_paths(scratch)["fact"], f"{scratch}/no-forecast")
    assert built["forecast_categories"].count() == 0 and built["supplier_orders"].count() == 0
    assert built["revenue_by_day"].count() > 0


def test_dashboard_refresh_job_lists_every_report(spark, data_dir):
    rows = jobs.dashboard_refresh(spark, f"{data_dir}/sf0.001").collect()
    names = {r["report"] for r in rows}
    assert names == {"dashboard_kpis", "revenue_by_day", "revenue_by_category", "forecast_categories",
                     "forecast_by_day", "supplier_orders"}
    kpi = json.loads(next(r["row"] for r in rows if r["report"] == "dashboard_kpis"))
    assert set(kpi) == {"revenue", "units", "views", "cart_rate"}


def test_pivot_keeps_spellings_apart_and_can_be_stored(spark, data_dir, scratch):
    jobs.category_revenue_pivot(spark, f"{data_dir}/sf0.01").write.parquet(f"{scratch}/pivot")
    stored = spark.read.parquet(f"{scratch}/pivot")
    fact = jobs.fact(spark, f"{data_dir}/sf0.01", sorted_=False).where("category IS NOT NULL AND day IS NOT NULL")
    names = [c for c in stored.columns if c != "day"]
    assert len(names) == fact.select("category").distinct().count()
    total = stored.agg(*[F.sum(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(names)]).first()
    assert sum(v or 0 for v in total) == fact.agg(F.sum("revenue")).first()[0]


def test_column_names_differ_in_more_than_case():
    assert reports.column_names(["A", "a", "a (2)", "Day"], ("day",)) == ["A", "a (2)", "a (2) (2)", "Day (2)"]
