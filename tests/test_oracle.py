"""Every query with a DuckDB statement returns exactly the statement's rows."""

import pytest

from restock.operators import audits, clean, clicks, facts, forecast, inventory, planning, profile, quality, reports, sales
from restock.plans import jobs
from tests.conftest import duck, rows_of

FC = forecast.forecast_sql(facts.DAILY_DEMAND_FACT_SQL)
ON_BASELINE = reports.forecast_report_sql(FC["baseline_mean_forecast"])

CASES = {
    "clean_catalog": clean.CLEAN_CATALOG_SQL,
    "clean_sales": clean.CLEAN_SALES_SQL,
    "clean_trends": clean.CLEAN_TRENDS_SQL,
    "clean_clicks": clean.CLEAN_CLICKS_SQL,
    "bad_amount_quarantine": clean.BAD_AMOUNT_QUARANTINE_SQL,
    "trend_collection_day": clean.TREND_COLLECTION_DAY_SQL,
    "sales_quality_gate": quality.SALES_QUALITY_GATE_SQL,
    "raw_sales_quality_report": quality.RAW_SALES_QUALITY_REPORT_SQL,
    "daily_sales": facts.DAILY_SALES_SQL,
    "daily_clicks": facts.DAILY_CLICKS_SQL,
    "daily_demand_fact": facts.DAILY_DEMAND_FACT_SQL,
    "dropped_click_days": audits.DROPPED_CLICK_DAYS_SQL,
    "products_without_forecast": audits.PRODUCTS_WITHOUT_FORECAST_SQL,
    "fact_sales_reconciliation": audits.FACT_SALES_RECONCILIATION_SQL,
    "trend_coverage": audits.TREND_COVERAGE_SQL,
    "unknown_product_sales": audits.UNKNOWN_PRODUCT_SALES_SQL,
    "catalog_duplicate_ids": audits.CATALOG_DUPLICATE_IDS_SQL,
    "trend_duplicate_keys": audits.TREND_DUPLICATE_KEYS_SQL,
    "category_trend_match": audits.CATEGORY_TREND_MATCH_SQL,
    "amount_price_mismatch": audits.AMOUNT_PRICE_MISMATCH_SQL,
    "product_first_activity": audits.PRODUCT_FIRST_ACTIVITY_SQL,
    "units_anomaly_days": audits.UNITS_ANOMALY_DAYS_SQL,
    "popularity_units_correlation": audits.POPULARITY_UNITS_CORRELATION_SQL,
    "product_conversion_funnel": audits.PRODUCT_CONVERSION_FUNNEL_SQL,
    "rolling_7day_units": audits.ROLLING_7DAY_UNITS_SQL,
    "week_over_week_category_revenue": audits.WEEK_OVER_WEEK_CATEGORY_REVENUE_SQL,
    "trend_popularity_7day_avg": audits.TREND_POPULARITY_7DAY_AVG_SQL,
    "dashboard_kpis": reports.DASHBOARD_KPIS_SQL,
    "revenue_by_day": reports.REVENUE_BY_DAY_SQL,
    "revenue_by_category": reports.REVENUE_BY_CATEGORY_SQL,
    "daily_revenue_running_total": reports.DAILY_REVENUE_RUNNING_TOTAL_SQL,
    "top_products_by_revenue": reports.TOP_PRODUCTS_BY_REVENUE_SQL,
    "cart_rate_by_category_day": reports.CART_RATE_BY_CATEGORY_DAY_SQL,
    "product_profiles": FC["product_profiles"],
    "forecast_grid": FC["forecast_grid"],
    "forecast_feature_jitter": FC["forecast_feature_jitter"],
    "baseline_mean_forecast": FC["baseline_mean_forecast"],
    "baseline_backtest": FC["baseline_backtest"],
    "category_daily_units": reports.CATEGORY_DAILY_UNITS_SQL,
    "weekday_demand_profile": reports.WEEKDAY_DEMAND_PROFILE_SQL,
    "forecast_by_day": ON_BASELINE["forecast_by_day"],
    "supplier_orders": ON_BASELINE["supplier_orders"],
    "forecast_categories": ON_BASELINE["forecast_categories"],
    "supplier_orders_rollup": ON_BASELINE["supplier_orders_rollup"],
    "abc_xyz_classes": inventory.ABC_XYZ_CLASSES_SQL,
    "replenishment_orders": inventory.REPLENISHMENT_ORDERS_SQL,
    "stockout_lost_sales": inventory.STOCKOUT_LOST_SALES_SQL,
    "sales_dedup": sales.SALES_DEDUP_SQL,
    "click_dedup": clicks.CLICK_DEDUP_SQL,
    "session_summary": clicks.SESSION_SUMMARY_SQL,
    "inactivity_sessions": clicks.INACTIVITY_SESSIONS_SQL,
    "hourly_click_profile": clicks.HOURLY_CLICK_PROFILE_SQL,
    "daily_active_users": clicks.DAILY_ACTIVE_USERS_SQL,
    "product_unique_viewers": clicks.PRODUCT_UNIQUE_VIEWERS_SQL,
    "heavy_hitter_products": clicks.HEAVY_HITTER_PRODUCTS_SQL,
    "co_viewed_products": clicks.CO_VIEWED_PRODUCTS_SQL,
    "session_cart_rate_by_day": clicks.SESSION_CART_RATE_BY_DAY_SQL,
    "late_click_report": clicks.LATE_CLICK_REPORT_SQL,
    "stock_count_reconciliation": inventory.STOCK_COUNT_RECONCILIATION_SQL,
    "stock_alerts": planning.STOCK_ALERTS_SQL,
    "safety_margin_backtest": planning.SAFETY_MARGIN_BACKTEST_SQL,
    "demand_training_table": planning.DEMAND_TRAINING_TABLE_SQL,
    "raw_feed_profile": profile.RAW_FEED_PROFILE_SQL,
    "abandoned_carts": clicks.ABANDONED_CARTS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_statement(spark, raw_dir, name):
    got = rows_of(getattr(jobs, name)(spark, raw_dir).collect())
    want = rows_of(duck(raw_dir).execute(CASES[name]).fetchall())
    assert got == want


def test_fact_is_sorted(spark, data_dir):
    days = [(r["day"], r["product_id"]) for r in jobs.daily_demand_fact(spark, f"{data_dir}/odd").collect()]
    assert days == sorted(days, key=lambda k: (-k[0].toordinal(), k[1]))
