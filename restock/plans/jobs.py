"""Named jobs over a folder of raw feeds.

Each job takes a ``SparkSession`` and the folder holding the four raw feeds
(``product_catalog``, ``sales_history``, ``trend_feed`` and ``click_log`` as
Parquet) and returns its result as a ``DataFrame``. Jobs whose purpose is a
stored table replace it in ``out_dir``, or write it into a fresh run folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``) when none is
given, and return the stored copy. Jobs that train
the demand model first store the fact there, since fitting scans it several
times and a stored table survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.config import run_dir
from restock.operators import audits, clean, clicks, facts, forecast, inventory, planning, profile, quality, reports, sales
from restock.plans.dashboard import as_long_table, dashboard_reports
from restock.plans.forecasting import run_forecast
from restock.plans.nightly import run_pipeline, table_paths
from restock.sources import audit_row_count, read_feed, read_feeds, replace_table, scan_parquet, write_parquet

# Depth of the demand forest in the named jobs. On held-out days depth 8 is as
# accurate as 10 (and 6), while deeper trees cost more passes over the fact.
FOREST_DEPTH = 8


def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_feed(spark, raw_dir, name)


def _catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean.clean_catalog(_raw(spark, raw_dir, "product_catalog"))


def _sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean.clean_sales(_raw(spark, raw_dir, "sales_history"))


def _trends(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean.clean_trends(_raw(spark, raw_dir, "trend_feed"))


def _clicks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean.clean_clicks(_raw(spark, raw_dir, "click_log"))


def fact(spark: SparkSession, raw_dir: str, sorted_: bool = True, trend_flag: bool = False) -> DataFrame:
    """The demand fact computed from the raw feeds (sorted unless ``sorted_`` is false)."""
    parts = (_catalog(spark, raw_dir), _sales(spark, raw_dir), _clicks(spark, raw_dir), _trends(spark, raw_dir))
    if sorted_ and not trend_flag:
        return facts.daily_demand_fact(*parts)
    return facts.unsorted_fact(*parts, trend_flag=trend_flag)


def stored_fact(spark: SparkSession, raw_dir: str, job: str) -> DataFrame:
    """The fact written to a fresh run folder of ``job`` and read back.

    Jobs that read the fact more than once use it, so the fact (three shuffles
    over the raw feeds) is computed once and later reads are pruned columnar
    scans; it also cuts the lineage.
    """
    path = f"{run_dir(spark, job)}/fact"
    write_parquet(fact(spark, raw_dir, sorted_=False), path)
    return spark.read.parquet(path)


def _stored(spark: SparkSession, df: DataFrame, job: str, table: str, out_dir: str | None = None) -> DataFrame:
    return replace_table(df, f"{out_dir or run_dir(spark, job)}/{table}")


# Cleaning, gate and fact.

def clean_catalog(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean catalog (sentence-cased names, decimal prices), stored as the new catalog table."""
    return _stored(spark, _catalog(spark, raw_dir), "clean_catalog", "catalog", out_dir)


def clean_sales(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid sale lines (typed, amount above 0 after rounding), stored as the new sales table."""
    return _stored(spark, _sales(spark, raw_dir), "clean_sales", "sales", out_dir)


def clean_trends(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trend readings with the collection field resolved to a day, stored as the new trends table."""
    return _stored(spark, _trends(spark, raw_dir), "clean_trends", "trends", out_dir)


def clean_clicks(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed click events, every row kept, stored as the new clicks table."""
    return _stored(spark, _clicks(spark, raw_dir), "clean_clicks", "clicks", out_dir)


def bad_amount_quarantine(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw sale lines that cleaning rejects, with the reason, stored as their own table."""
    rejected = clean.bad_amount_quarantine(_raw(spark, raw_dir, "sales_history"))
    return _stored(spark, rejected, "bad_amount_quarantine", "rejected_sales", out_dir)


def trend_collection_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each trend reading's collection field, its form (epoch or ISO) and the day it means."""
    return clean.trend_collection_day(_raw(spark, raw_dir, "trend_feed"))


def sales_quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate report on the clean sales; raises when NULL or non-positive amounts remain."""
    return quality.checked_quality_gate(_sales(spark, raw_dir))


def raw_sales_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate counts on typed but unfiltered sales, so problems in the extract are visible."""
    return quality.raw_sales_quality_report(clean.typed_sales(_raw(spark, raw_dir, "sales_history")))


def daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units and revenue per day and product from the valid sales."""
    return facts.daily_sales(_sales(spark, raw_dir))


def daily_clicks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Views and cart adds per day and product from the click log."""
    return facts.daily_clicks(_clicks(spark, raw_dir))


def daily_demand_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The day x product demand fact, sorted by day descending and product id."""
    return fact(spark, raw_dir)


def nightly_demand_build(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nightly full refresh; returns the fact as written."""
    return run_pipeline(spark, raw_dir, out_dir or run_dir(spark, "nightly_demand_build"))


def fact_row_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count of the written fact, read back from storage."""
    path = f"{run_dir(spark, 'fact_row_audit')}/fact"
    write_parquet(fact(spark, raw_dir), path)
    return audit_row_count(spark, path)


# Audits of the fact and its inputs.

def dropped_click_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Click days the fact loses because the product sold on other days only."""
    return audits.dropped_click_days(_catalog(spark, raw_dir), _sales(spark, raw_dir), _clicks(spark, raw_dir))


def products_without_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalog ids with no fact row, which therefore get no forecast."""
    activity = facts.product_day_activity(facts.daily_sales(_sales(spark, raw_dir)),
                                          facts.daily_clicks(_clicks(spark, raw_dir)))
    return audits.products_without_forecast(_catalog(spark, raw_dir), activity)


def fact_sales_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact totals against the valid sales of catalog products, and the gap."""
    return audits.fact_sales_reconciliation(_catalog(spark, raw_dir), _sales(spark, raw_dir),
                                            fact(spark, raw_dir, sorted_=False))


def trend_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category, fact rows and those whose popularity fell back to the default."""
    return audits.trend_coverage(fact(spark, raw_dir, trend_flag=True))


def unknown_product_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid sales of ids missing from the catalog, totalled per id."""
    return audits.unknown_product_sales(_raw(spark, raw_dir, "product_catalog"), _sales(spark, raw_dir))


def catalog_duplicate_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalog ids listed more than once, with their number of distinct versions."""
    return audits.catalog_duplicate_ids(_raw(spark, raw_dir, "product_catalog"))


def trend_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category-days with more than one trend reading."""
    return audits.trend_duplicate_keys(_trends(spark, raw_dir))


def category_trend_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which catalog category spellings find trend readings."""
    return audits.category_trend_match(_raw(spark, raw_dir, "product_catalog"), _raw(spark, raw_dir, "trend_feed"))


def amount_price_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid sale lines whose amount differs from quantity x catalog price."""
    return audits.amount_price_mismatch(_catalog(spark, raw_dir), _sales(spark, raw_dir))


def product_first_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last sale day and first view day of every catalog product."""
    return audits.product_first_activity(_raw(spark, raw_dir, "product_catalog"), _sales(spark, raw_dir),
                                         _clicks(spark, raw_dir))


def units_anomaly_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact days whose units exceed the product's mean by more than three deviations."""
    return audits.units_anomaly_days(stored_fact(spark, raw_dir, "units_anomaly_days"))


def popularity_units_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category, the correlation of trend popularity and daily units."""
    return audits.popularity_units_correlation(fact(spark, raw_dir, sorted_=False))


def product_conversion_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product, views, cart adds, units and conversion rates over the fact."""
    return audits.product_conversion_funnel(fact(spark, raw_dir, sorted_=False))


def rolling_7day_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing seven-day units per product and fact day."""
    return audits.rolling_7day_units(fact(spark, raw_dir, sorted_=False))


def week_over_week_category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly revenue per category against the previous week."""
    return audits.week_over_week_category_revenue(fact(spark, raw_dir, sorted_=False))


def trend_popularity_7day_avg(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing seven-day mean popularity per category and reading day."""
    return audits.trend_popularity_7day_avg(_trends(spark, raw_dir))


# History reports.

def dashboard_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline revenue, units, views and cart-add rate over the fact."""
    return reports.dashboard_kpis(fact(spark, raw_dir, sorted_=False))


def revenue_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per fact day."""
    return reports.revenue_by_day(fact(spark, raw_dir, sorted_=False))


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per category and its share of the total."""
    return reports.revenue_by_category(fact(spark, raw_dir, sorted_=False))


def daily_revenue_running_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per fact day with the running total."""
    return reports.daily_revenue_running_total(fact(spark, raw_dir, sorted_=False))


def category_revenue_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue with one column per category."""
    return reports.category_revenue_pivot(stored_fact(spark, raw_dir, "category_revenue_pivot"))


def top_products_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten highest-revenue products of each category."""
    return reports.top_products_by_revenue(fact(spark, raw_dir, sorted_=False))


def category_daily_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units, revenue and selling products per category and day."""
    return reports.category_daily_units(fact(spark, raw_dir, sorted_=False))


def weekday_demand_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units per category and ISO weekday, and the mean per fact row."""
    return reports.weekday_demand_profile(fact(spark, raw_dir, sorted_=False))


def cart_rate_by_category_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Views, cart adds and the cart-add rate per category and day."""
    return reports.cart_rate_by_category_day(fact(spark, raw_dir, sorted_=False))


# Forecast and forecast reports. The reports run on the deterministic baseline
# forecast so their figures are reproducible; they accept any forecast table.

def product_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean features per product used to score the forecast, with the fallback."""
    return forecast.product_profiles(fact(spark, raw_dir, sorted_=False))


def forecast_grid(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every fact product crossed with the seven days after the last fact day."""
    return forecast.forecast_grid(stored_fact(spark, raw_dir, "forecast_grid"))


def forecast_feature_jitter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The forecast's scoring inputs: product means scaled by deterministic factors."""
    f = stored_fact(spark, raw_dir, "forecast_feature_jitter")
    return forecast.jitter_features(forecast.forecast_grid(f), forecast.product_profiles(f))


def baseline_mean_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deterministic forecast: mean daily units rounded up, with target stock."""
    return forecast.baseline_mean_forecast(stored_fact(spark, raw_dir, "baseline_mean_forecast"))


def demand_forecast(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Random-forest forecast of demand and target stock, stored as the new forecast table."""
    out = out_dir or run_dir(spark, "demand_forecast")
    write_parquet(fact(spark, raw_dir, sorted_=False), f"{out}/fact")
    return run_forecast(spark, f"{out}/fact", f"{out}/forecast", max_depth=FOREST_DEPTH)


def demand_model_fit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows used and R² of the demand forest on its training rows."""
    return forecast.demand_model_fit(stored_fact(spark, raw_dir, "demand_model_fit"), max_depth=FOREST_DEPTH)


def demand_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The forest forecast of the last seven fact days against what sold."""
    return forecast.demand_backtest(stored_fact(spark, raw_dir, "demand_backtest"), max_depth=FOREST_DEPTH)


def forecast_accuracy_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where the demand forest is weakest: its backtest error per category."""
    f = stored_fact(spark, raw_dir, "forecast_accuracy_by_category")
    return forecast.accuracy_by_category(f, forecast.demand_backtest(f, max_depth=FOREST_DEPTH))


def demand_forecast_weekday(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast by a forest that knows weekdays and recent sales, stored as the new forecast table.

    Its error on the last seven fact days is stored beside it (``accuracy``), next to that of the mean-demand baseline.
    """
    out = out_dir or run_dir(spark, "demand_forecast_weekday")
    recent = replace_table(forecast.recent_units(daily_sales(spark, raw_dir)), f"{out}/recent_units")
    rows = forecast.with_calendar_features(fact(spark, raw_dir, sorted_=False), recent, ["product_id", "day"])
    f = replace_table(rows, f"{out}/fact")

    def forecaster(train: DataFrame) -> DataFrame:
        return forecast.weekday_forecast(train, recent, max_depth=FOREST_DEPTH)

    tested = {"weekday forest": forecast.backtest(f, forecaster), "mean demand": forecast.baseline_backtest(f)}
    write_parquet(forecast.total_error(tested), f"{out}/accuracy")
    return replace_table(forecaster(f), f"{out}/forecast")


def baseline_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The baseline forecast of the last seven fact days against what sold."""
    return forecast.baseline_backtest(stored_fact(spark, raw_dir, "baseline_backtest"))


def forecast_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast units per future day (on the baseline forecast)."""
    return reports.forecast_by_day(baseline_mean_forecast(spark, raw_dir))


def supplier_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seven-day demand and target stock per product (on the baseline forecast)."""
    return reports.supplier_orders(baseline_mean_forecast(spark, raw_dir))


def forecast_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categories offered by the forecast's category selector (on the baseline forecast)."""
    return reports.forecast_categories(baseline_mean_forecast(spark, raw_dir))


def supplier_orders_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order totals per product, per category and overall (on the baseline forecast)."""
    return reports.supplier_orders_rollup(baseline_mean_forecast(spark, raw_dir))


def dashboard_refresh(spark: SparkSession, raw_dir: str, category: str | None = None) -> DataFrame:
    """Nightly build, model forecast, then every dashboard report, as one long table."""
    out = run_dir(spark, "dashboard_refresh")
    run_pipeline(spark, raw_dir, out)
    forecast_path = f"{out}/forecast"
    run_forecast(spark, table_paths(out)["fact"], forecast_path, max_depth=FOREST_DEPTH)
    return as_long_table(dashboard_reports(spark, table_paths(out)["fact"], forecast_path, category))


# Stock policy. These jobs also read ``stock_on_hand`` and ``supplier_lead_time`` from the raw folder.

def abc_xyz_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products classed by revenue share and by the steadiness of their weekly sales."""
    totals = _stored(spark, inventory.product_week_totals(_sales(spark, raw_dir)), "abc_xyz_classes", "totals")
    return inventory.abc_xyz_classes(totals)


def replenishment_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What to order from which supplier now, on the baseline forecast."""
    return inventory.replenishment_orders(baseline_mean_forecast(spark, raw_dir),
                                          scan_parquet(spark, f"{raw_dir}/stock_on_hand.parquet"),
                                          scan_parquet(spark, f"{raw_dir}/supplier_lead_time.parquet"))


def stockout_lost_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales missed per product on the days that it was out of stock."""
    return inventory.stockout_lost_sales(scan_parquet(spark, f"{raw_dir}/stock_on_hand.parquet"),
                                         daily_sales(spark, raw_dir))


def stock_count_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Goods received and goods lost per product, from warehouse counts and the sales between them."""
    return inventory.stock_count_reconciliation(scan_parquet(spark, f"{raw_dir}/stock_on_hand.parquet"), _sales(spark, raw_dir))


def stock_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products that run out before an order placed now can arrive, on the baseline forecast."""
    expected = _stored(spark, baseline_mean_forecast(spark, raw_dir), "stock_alerts", "forecast")
    orders = inventory.replenishment_orders(expected, scan_parquet(spark, f"{raw_dir}/stock_on_hand.parquet"),
                                            scan_parquet(spark, f"{raw_dir}/supplier_lead_time.parquet"))
    return planning.stock_alerts(expected, orders)


def safety_margin_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often each safety margin would have covered the sales of past weeks."""
    return planning.safety_margin_backtest(stored_fact(spark, raw_dir, "safety_margin_backtest"), daily_sales(spark, raw_dir))


def demand_training_table(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """What was known of every product on every day and what it sold next, stored as the new training table."""
    table = planning.demand_training_table(_raw(spark, raw_dir, "product_catalog"), _sales(spark, raw_dir),
                                           _raw(spark, raw_dir, "click_log"),
                                           scan_parquet(spark, f"{raw_dir}/stock_on_hand.parquet"))
    return _stored(spark, table, "demand_training_table", "training", out_dir)


# Sales and clickstream analytics.

def raw_feed_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fitting type of every text column of the raw feeds, and its values by form."""
    return profile.raw_feed_profile(read_feeds(spark, raw_dir))


def abandoned_carts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products still lying in users' carts."""
    return clicks.abandoned_carts(_raw(spark, raw_dir, "click_log"))


def pseudonymous_clicks(spark: SparkSession, raw_dir: str, key: str = "demo-key", out_dir: str | None = None) -> DataFrame:
    """Clean clicks for analysts with user ids replaced by keyed pseudonyms, stored as their own table.

    The key is a secret: pass your own, and keep it to get the same pseudonyms in later runs.
    """
    hidden = _clicks(spark, raw_dir).withColumn("user_id", clicks.pseudonym(F.col("user_id"), key))
    return _stored(spark, hidden, "pseudonymous_clicks", "pseudonymous_clicks", out_dir)


def sales_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw sales extract without re-delivered repeats."""
    return sales.sales_dedup(_raw(spark, raw_dir, "sales_history"))


def order_amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per month."""
    return sales.order_amount_quantiles(_sales(spark, raw_dir))


def click_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw click log without collector retries."""
    return clicks.click_dedup(_raw(spark, raw_dir, "click_log"))


def session_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One summary per browsing session."""
    return clicks.session_summary(_raw(spark, raw_dir, "click_log"))


def inactivity_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """User sessions rebuilt from event times with a thirty-minute inactivity gap."""
    return clicks.inactivity_sessions(_raw(spark, raw_dir, "click_log"))


def hourly_click_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events per hour of day and action label."""
    return clicks.hourly_click_profile(_raw(spark, raw_dir, "click_log"))


def daily_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact distinct active users and events per day."""
    return clicks.daily_active_users(_raw(spark, raw_dir, "click_log"))


def approx_daily_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct active users per day, with exact event counts."""
    return clicks.approx_daily_active_users(_raw(spark, raw_dir, "click_log"))


def product_unique_viewers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact distinct viewers and views per product."""
    return clicks.product_unique_viewers(_raw(spark, raw_dir, "click_log"))


def approx_product_unique_viewers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct viewers per product, with exact view counts."""
    return clicks.approx_product_unique_viewers(_raw(spark, raw_dir, "click_log"))


def heavy_hitter_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products drawing at least one percent of all product views."""
    return clicks.heavy_hitter_products(_raw(spark, raw_dir, "click_log"))


def co_viewed_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs viewed together in at least five sessions."""
    return clicks.co_viewed_products(_raw(spark, raw_dir, "click_log"))


def session_cart_rate_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of sessions with a cart add, per day of session start."""
    return clicks.session_cart_rate_by_day(_raw(spark, raw_dir, "click_log"))


def late_click_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """On-time and late events per day; late events are stored as a side table."""
    raw = _raw(spark, raw_dir, "click_log")
    write_parquet(clicks.late_clicks(raw), f"{run_dir(spark, 'late_click_report')}/late_clicks")
    return clicks.late_click_report(raw)
