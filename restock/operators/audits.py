"""Audits that explain the fact: what it drops, multiplies or defaults, and how demand moves.

All are aggregates or equi-joins on ids. Per-product statistics are computed
once per product and joined back, so a product's fact rows are never gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.config import VIEW_ACTION
from restock.functions import event_day
from restock.operators.clean import CLEAN_CATALOG_SQL, CLEAN_CLICKS_SQL, CLEAN_SALES_SQL, CLEAN_TRENDS_SQL
from restock.operators.facts import (
    DAILY_CLICKS_SQL,
    DAILY_DEMAND_FACT_SQL,
    DAILY_SALES_SQL,
    FACT_ROWS_SQL,
    daily_clicks,
    daily_sales,
)


def dropped_click_days(catalog: DataFrame, sales: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click days the fact loses: the catalog product sold on other (dated) days but not that one.

    Products with any undated valid sale keep every click day, so they are excluded.
    Sale and click groups are shuffled once by product, as for the fact, and
    window flags pick the click groups that no sale covers.
    """
    sale_rows = daily_sales(sales).select("product_id", "day", F.lit(True).alias("is_sale"),
                                          F.lit(None).cast("long").alias("views"),
                                          F.lit(None).cast("long").alias("cart_adds"))
    click_rows = (daily_clicks(clicks).where(F.col("day").isNotNull() & F.col("product_id").isNotNull())
                  .select("product_id", "day", F.lit(False).alias("is_sale"), "views", "cart_adds"))
    is_sale, day = F.col("is_sale"), F.col("day")
    by_product = Window.partitionBy("product_id")
    by_day = Window.partitionBy("product_id", "day")
    flagged = (sale_rows.unionByName(click_rows).repartition("product_id")
               .select("*", F.max(is_sale & day.isNotNull()).over(by_product).alias("dated"),
                       F.max(is_sale & day.isNull()).over(by_product).alias("undated"),
                       F.max(is_sale).over(by_day).alias("sold_that_day")))
    dropped = flagged.where(~is_sale & F.col("dated") & ~F.col("undated") & ~F.col("sold_that_day"))
    return (dropped.join(catalog.select("product_id"), "product_id", "left_semi")
            .select("product_id", "day", "views", "cart_adds"))


def products_without_forecast(catalog: DataFrame, activity: DataFrame) -> DataFrame:
    """Catalog ids with no fact row, so no forecast, with their number of catalog rows.

    ``activity`` is the fact's per-product activity (any frame with the fact's product ids).
    """
    return (catalog.groupBy("product_id").agg(F.count(F.lit(1)).alias("catalog_rows"))
            .join(activity.select("product_id"), "product_id", "left_anti"))


def fact_sales_reconciliation(catalog: DataFrame, sales: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing fact totals with the valid sales of catalog products.

    A non-zero gap exposes duplicated catalog ids or trend readings and undated sales.
    """
    per_product = sales.groupBy("product_id").agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
    known = per_product.join(catalog.select("product_id"), "product_id", "left_semi")
    # One aggregate per side, each read once as a struct-valued scalar subquery.
    sold = known.agg(F.struct(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(30,2)")).alias("revenue"),
                              F.coalesce(F.sum("quantity"), F.lit(0).cast("long")).alias("units"))).scalar()
    built = fact.agg(F.struct(F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(30,2)")).alias("revenue"),
                              F.coalesce(F.sum("units"), F.lit(0).cast("long")).alias("units"))).scalar()
    spark = sales.sparkSession
    return spark.range(1).select(
        sold["revenue"].cast("decimal(20,2)").alias("sales_revenue"), sold["units"].cast("long").alias("sales_units"),
        built["revenue"].cast("decimal(30,2)").alias("fact_revenue"), built["units"].cast("long").alias("fact_units"),
        (built["revenue"] - sold["revenue"]).cast("decimal(31,2)").alias("revenue_gap"))


def trend_coverage(fact_with_trend_flag: DataFrame) -> DataFrame:
    """Per fact category (NULL included): fact rows and those whose popularity is the default.

    Takes the fact rows with the boolean ``defaulted`` column that
    ``restock.operators.facts.unsorted_fact(..., trend_flag=True)`` adds.
    """
    return (fact_with_trend_flag.groupBy("category")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("defaulted")).alias("defaulted_rows")))


def unknown_product_sales(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Valid sales of ids missing from the catalog, totalled per id."""
    per_product = (sales.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("sale_rows"),
                        F.coalesce(F.sum("quantity"), F.lit(0).cast("long")).alias("units"),
                        F.sum("amount").alias("revenue")))
    return per_product.join(catalog.select("product_id"), "product_id", "left_anti")


def catalog_duplicate_ids(raw_catalog: DataFrame) -> DataFrame:
    """Catalog ids in two or more rows, with how many distinct raw versions (NULL is a value) they have."""
    version = F.struct("product_name", "category", "price")
    return (raw_catalog.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("catalog_rows"), F.count_distinct(version).alias("versions"))
            .where(F.col("catalog_rows") >= 2))


def trend_duplicate_keys(trends: DataFrame) -> DataFrame:
    """Category-days read more than once, with the number of distinct non-NULL popularity values."""
    return (trends.groupBy("category", "day")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("popularity").alias("popularity_values"))
            .where(F.col("readings") >= 2))


def category_trend_match(raw_catalog: DataFrame, raw_trends: DataFrame) -> DataFrame:
    """Per catalog category spelling: catalog rows, trend rows of exactly that spelling, and a match flag."""
    cats = raw_catalog.groupBy("category").agg(F.count(F.lit(1)).alias("catalog_rows"))
    trend_rows = raw_trends.groupBy("category").agg(F.count(F.lit(1)).alias("trend_rows"))
    return (cats.join(trend_rows, "category", "left")
            .select("category", "catalog_rows", F.coalesce("trend_rows", F.lit(0).cast("long")).alias("trend_rows"))
            .withColumn("matched", F.col("trend_rows") > 0))


def amount_price_mismatch(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Valid sale lines whose amount differs from quantity x catalog unit price, one row per catalog match."""
    prices = catalog.where(F.col("unit_price").isNotNull()).select("product_id", "unit_price")
    lines = sales.where(F.col("quantity").isNotNull()).select("order_id", "product_id", "quantity", "amount")
    expected = (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)")
    return (lines.join(prices, "product_id", "inner")
            .select("order_id", "product_id", "quantity", "amount", "unit_price", expected.alias("expected_amount"))
            .where(F.col("amount") != F.col("expected_amount")))


def product_first_activity(catalog: DataFrame, sales: DataFrame, clicks: DataFrame) -> DataFrame:
    """First and last sale day and first view day of every catalog product id."""
    sale_days = (sales.where(F.col("sold_at").isNotNull()).groupBy("product_id")
                 .agg(F.min(event_day("sold_at")).alias("first_sale_day"),
                      F.max(event_day("sold_at")).alias("last_sale_day")))
    view_days = (clicks.where((F.col("action") == VIEW_ACTION) & F.col("clicked_at").isNotNull())
                 .groupBy("product_id").agg(F.min(event_day("clicked_at")).alias("first_view_day")))
    return (catalog.select("product_id").distinct()
            .join(sale_days, "product_id", "left").join(view_days, "product_id", "left")
            .select("product_id", "first_sale_day", "last_sale_day", "first_view_day"))


def units_anomaly_days(fact: DataFrame, min_rows: int = 14, sigmas: int = 3) -> DataFrame:
    """Fact rows whose units exceed the product's mean by more than ``sigmas`` population deviations.

    Only products with at least ``min_rows`` fact rows qualify. The test
    ``u > mean + k sd`` is evaluated exactly on integer sums, as
    ``n u - S > 0`` and ``(n u - S)^2 > k^2 (n Q - S^2)`` with ``S`` the sum and
    ``Q`` the sum of squares, so rows on the boundary are never misjudged by
    rounding; the reported mean and deviation are doubles.
    """
    units = F.col("units").cast("decimal(38,0)")
    stats = (fact.groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(units).alias("s"), F.sum(units * units).alias("q"),
                  F.avg("units").alias("mean_units"), F.stddev_pop("units").alias("std_units"))
             .where(F.col("n") >= min_rows))
    excess = F.col("n") * F.col("units") - F.col("s")
    spread = F.col("n") * F.col("q") - F.col("s") * F.col("s")
    return (fact.select("product_id", "day", "units").join(stats, "product_id", "inner")
            .where((excess > 0) & (excess * excess > F.lit(sigmas * sigmas) * spread))
            .select("product_id", "day", "units", "mean_units", "std_units"))


def popularity_units_correlation(fact: DataFrame) -> DataFrame:
    """Per category, fact rows and the Pearson correlation of popularity and units.

    Computed from exact integer sums; NULL with fewer than 2 rows or when either
    column is constant, and clamped to [-1, 1] against rounding.
    """
    x = F.col("popularity").cast("decimal(38,0)")
    y = F.col("units").cast("decimal(38,0)")
    sums = (fact.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                 F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy")))
    n = F.col("fact_rows")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    r = cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    defined = (n >= 2) & (vx > 0) & (vy > 0)
    return sums.select("category", "fact_rows",
                       F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def product_conversion_funnel(fact: DataFrame) -> DataFrame:
    """Per product: views, cart adds and units over the fact, with cart-add and units-per-view rates."""
    sums = fact.groupBy("product_id").agg(F.sum("views").alias("views"), F.sum("cart_adds").alias("cart_adds"),
                                          F.sum("units").alias("units"))
    views = F.col("views")
    return sums.select("product_id", "views", "cart_adds", "units",
                       F.when(views != 0, 100.0 * F.col("cart_adds") / views).alias("cart_rate"),
                       F.when(views != 0, 100.0 * F.col("units") / views).alias("units_per_100_views"))


def rolling_7day_units(fact: DataFrame, days: int = 7) -> DataFrame:
    """Per product and fact day, the units of that product over the trailing ``days`` calendar days."""
    daily = fact.groupBy("product_id", "day").agg(F.sum("units").alias("units"))
    trailing = (Window.partitionBy("product_id").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("product_id", "day", F.sum("units").over(trailing).alias("units_7d"))


def week_over_week_category_revenue(fact: DataFrame) -> DataFrame:
    """Weekly (Monday-start) revenue per category, the previous week's revenue and the change in percent."""
    weekly = (fact.where(F.col("category").isNotNull())
              .groupBy("category", F.date_trunc("week", "day").cast("date").alias("week_start"))
              .agg(F.sum("revenue").alias("revenue")))
    previous = (Window.partitionBy("category").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7))
    with_prev = weekly.withColumn("prev_revenue", F.max("revenue").over(previous))
    prev = F.col("prev_revenue")
    change = F.when(prev.isNotNull() & (prev != 0),
                    100.0 * (F.col("revenue") - prev).cast("double") / prev.cast("double"))
    return with_prev.select("category", "week_start", "revenue", "prev_revenue", change.alias("change_pct"))


def trend_popularity_7day_avg(trends: DataFrame, days: int = 7) -> DataFrame:
    """Per category and reading day, the mean non-NULL popularity and readings over the trailing week."""
    daily = (trends.groupBy("category", "day")
             .agg(F.sum("popularity").alias("pop_sum"), F.count("popularity").alias("pop_n"),
                  F.count(F.lit(1)).alias("n")))
    trailing = (Window.partitionBy("category").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), Window.currentRow))
    pop_n = F.sum("pop_n").over(trailing)
    return daily.select("category", "day",
                        F.when(pop_n > 0, F.sum("pop_sum").over(trailing).cast("double") / pop_n)
                        .alias("avg_popularity"),
                        F.sum("n").over(trailing).alias("readings"))


_FACT = f"({DAILY_DEMAND_FACT_SQL})"

DROPPED_CLICK_DAYS_SQL = f"""
WITH ds AS ({DAILY_SALES_SQL}), dc AS ({DAILY_CLICKS_SQL})
SELECT c.product_id, c.day, c.views, c.cart_adds FROM dc c
WHERE c.day IS NOT NULL AND c.product_id IS NOT NULL
  AND c.product_id IN (SELECT product_id FROM ({CLEAN_CATALOG_SQL}))
  AND EXISTS (SELECT 1 FROM ds WHERE ds.product_id = c.product_id AND ds.day IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM ds WHERE ds.product_id = c.product_id AND ds.day IS NULL)
  AND NOT EXISTS (SELECT 1 FROM ds WHERE ds.product_id = c.product_id AND ds.day = c.day)
"""

PRODUCTS_WITHOUT_FORECAST_SQL = f"""
SELECT product_id, count(*) AS catalog_rows FROM ({CLEAN_CATALOG_SQL})
WHERE product_id NOT IN (SELECT product_id FROM {_FACT}) GROUP BY product_id
"""

FACT_SALES_RECONCILIATION_SQL = f"""
WITH s AS (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS r, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS u
           FROM ({CLEAN_SALES_SQL}) WHERE product_id IN (SELECT product_id FROM ({CLEAN_CATALOG_SQL}))),
     f AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(30,2)) AS r, CAST(coalesce(sum(units), 0) AS BIGINT) AS u
           FROM {_FACT})
SELECT s.r AS sales_revenue, s.u AS sales_units, f.r AS fact_revenue, f.u AS fact_units,
       CAST(f.r - s.r AS DECIMAL(31,2)) AS revenue_gap
FROM s, f
"""

TREND_COVERAGE_SQL = f"""
SELECT category, count(*) AS fact_rows, count(*) FILTER (WHERE trend_popularity IS NULL) AS defaulted_rows
FROM ({FACT_ROWS_SQL}) GROUP BY category
"""

UNKNOWN_PRODUCT_SALES_SQL = f"""
SELECT product_id, count(*) AS sale_rows, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM ({CLEAN_SALES_SQL}) WHERE product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY product_id
"""

CATALOG_DUPLICATE_IDS_SQL = """
SELECT product_id, count(*) AS catalog_rows,
       count(DISTINCT (coalesce(product_name, chr(0)), coalesce(category, chr(0)), coalesce(price, chr(0)))) AS versions
FROM product_catalog GROUP BY product_id HAVING count(*) >= 2
"""

TREND_DUPLICATE_KEYS_SQL = f"""
SELECT category, day, count(*) AS readings, count(DISTINCT popularity) AS popularity_values
FROM ({CLEAN_TRENDS_SQL}) GROUP BY category, day HAVING count(*) >= 2
"""

CATEGORY_TREND_MATCH_SQL = """
SELECT c.category, c.n AS catalog_rows, coalesce(t.n, 0) AS trend_rows, coalesce(t.n, 0) > 0 AS matched
FROM (SELECT category, count(*) AS n FROM product_catalog GROUP BY category) c
LEFT JOIN (SELECT category, count(*) AS n FROM trend_feed GROUP BY category) t ON c.category = t.category
"""

AMOUNT_PRICE_MISMATCH_SQL = f"""
SELECT s.order_id, s.product_id, s.quantity, s.amount, c.unit_price,
       CAST(s.quantity * c.unit_price AS DECIMAL(21,2)) AS expected_amount
FROM ({CLEAN_SALES_SQL}) s JOIN ({CLEAN_CATALOG_SQL}) c ON s.product_id = c.product_id
WHERE c.unit_price IS NOT NULL AND s.quantity IS NOT NULL AND s.amount <> s.quantity * c.unit_price
"""

PRODUCT_FIRST_ACTIVITY_SQL = f"""
SELECT p.product_id, s.f AS first_sale_day, s.l AS last_sale_day, v.f AS first_view_day
FROM (SELECT DISTINCT product_id FROM product_catalog) p
LEFT JOIN (SELECT product_id, min(CAST(sold_at AS DATE)) AS f, max(CAST(sold_at AS DATE)) AS l
           FROM ({CLEAN_SALES_SQL}) GROUP BY product_id) s ON p.product_id = s.product_id
LEFT JOIN (SELECT product_id, min(CAST(clicked_at AS DATE)) AS f FROM ({CLEAN_CLICKS_SQL})
           WHERE action = 'visite produit' GROUP BY product_id) v ON p.product_id = v.product_id
"""

UNITS_ANOMALY_DAYS_SQL = f"""
WITH f AS {_FACT},
     s AS (SELECT product_id, count(*) AS n, CAST(sum(units) AS HUGEINT) AS s,
                  CAST(sum(CAST(units AS HUGEINT) * units) AS HUGEINT) AS q,
                  avg(units) AS m, stddev_pop(units) AS sd
           FROM f GROUP BY product_id HAVING count(*) >= 14)
SELECT f.product_id, f.day, f.units, s.m AS mean_units, s.sd AS std_units
FROM f JOIN s ON f.product_id = s.product_id
WHERE s.n * f.units - s.s > 0 AND (s.n * f.units - s.s) * (s.n * f.units - s.s) > 9 * (s.n * s.q - s.s * s.s)
"""

POPULARITY_UNITS_CORRELATION_SQL = f"""
SELECT category, count(*) AS fact_rows,
       CASE WHEN count(*) >= 2 AND stddev_pop(popularity) > 0 AND stddev_pop(units) > 0
            THEN greatest(-1.0, least(1.0, corr(popularity, units))) END AS correlation
FROM {_FACT} WHERE category IS NOT NULL GROUP BY category
"""

PRODUCT_CONVERSION_FUNNEL_SQL = f"""
SELECT product_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CAST(sum(units) AS BIGINT) AS units,
       CASE WHEN sum(views) > 0 THEN 100.0 * sum(cart_adds) / sum(views) END AS cart_rate,
       CASE WHEN sum(views) > 0 THEN 100.0 * sum(units) / sum(views) END AS units_per_100_views
FROM {_FACT} GROUP BY product_id
"""

ROLLING_7DAY_UNITS_SQL = f"""
SELECT product_id, day,
       CAST(sum(u) OVER (PARTITION BY product_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d
FROM (SELECT product_id, day, sum(units) AS u FROM {_FACT} GROUP BY product_id, day)
"""

WEEK_OVER_WEEK_CATEGORY_REVENUE_SQL = f"""
WITH w AS (SELECT category, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue
           FROM {_FACT} WHERE category IS NOT NULL GROUP BY ALL)
SELECT w.category, w.week_start, w.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN 100.0 * CAST(w.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS change_pct
FROM w LEFT JOIN w p ON p.category = w.category AND p.week_start = w.week_start - INTERVAL 7 DAYS
"""

TREND_POPULARITY_7DAY_AVG_SQL = f"""
WITH d AS (SELECT category, day, sum(popularity) AS s, count(popularity) AS np, count(*) AS n
           FROM ({CLEAN_TRENDS_SQL}) GROUP BY category, day)
SELECT category, day,
       CASE WHEN sum(np) OVER w > 0 THEN CAST(sum(s) OVER w AS DOUBLE) / sum(np) OVER w END AS avg_popularity,
       CAST(sum(n) OVER w AS BIGINT) AS readings
FROM d WINDOW w AS (PARTITION BY category ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
