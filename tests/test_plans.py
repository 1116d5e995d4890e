"""Physical plans stay JVM-side, scan each input once and avoid pairing rows."""

from restock.operators import reports
from restock.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark, data_dir):
    text = plan_text(jobs.daily_demand_fact(spark, f"{data_dir}/sf0.01"))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    for feed in ("sales_history", "click_log", "product_catalog", "trend_feed"):
        assert text.count(f"{feed}.parquet") == 1, feed


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    fact = jobs.fact(spark, f"{data_dir}/sf0.01", sorted_=False)
    text = plan_text(reports.top_products_by_revenue(fact))
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark, data_dir):
    text = plan_text(jobs.daily_clicks(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<clicked_at:string,action:string,product_id:string>" in text


SLOW = {"demand_forecast", "demand_model_fit", "demand_backtest", "dashboard_refresh", "nightly_demand_build"}


def test_no_job_pairs_rows_or_runs_python(spark, data_dir):
    import inspect

    raw = f"{data_dir}/sf0.001"
    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if not n.startswith("_") and f.__module__ == jobs.__name__ and n not in SLOW | {"fact", "stored_fact"}]
    assert len(names) > 50
    for name in names:
        text = plan_text(getattr(jobs, name)(spark, raw))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)
