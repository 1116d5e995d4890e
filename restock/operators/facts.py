"""Silver to gold: the day x product demand fact.

The fact is **not** a full outer join of sales and clicks. Per catalog row
(repeated catalog rows each count) it holds:

* one row per day with valid dated sales, carrying that day's clicks if any;
* when the product also has valid sales with no time, one extra row per click
  day carrying those undated totals;
* for a product with no valid sale at all, one row per click day.

Click-only days of a product that sold on other days are lost, and unknown
product ids never reach the fact. Each row then takes every trend reading of
its category and day (duplicates multiply rows); without one, popularity is 50.

Plan shape: sales and clicks are first reduced to one row per (day, product)
with partial (map-side) aggregation, so a hot product costs one row per day
after the first shuffle. The non-equi "same day, or any day when undated" match
is resolved without any join: the daily groups are shuffled once by product
and window flags pick the rows, so no step pairs sale days with click days. The
catalog and the trend readings are attached last; the planner broadcasts them
only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.config import CART_ACTION, DEFAULT_POPULARITY, VIEW_ACTION
from restock.functions import event_day, fill_count, fill_popularity, fill_revenue
from restock.operators.clean import CLEAN_CATALOG_SQL, CLEAN_CLICKS_SQL, CLEAN_SALES_SQL, CLEAN_TRENDS_SQL

FACT_COLUMNS = ("day", "product_id", "product_name", "category", "unit_price", "units", "revenue", "views",
                "cart_adds", "popularity")


def daily_sales(sales: DataFrame) -> DataFrame:
    """Units and revenue per (calendar day of sale, product_id); a NULL sale time forms a NULL day."""
    return (sales.groupBy(event_day("sold_at").alias("day"), "product_id")
            .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue")))


def daily_clicks(clicks: DataFrame, view: str = VIEW_ACTION, cart: str = CART_ACTION) -> DataFrame:
    """Exact-label view and cart-add counts per (calendar day of click, product_id).

    Groups with only other actions still appear, with 0 and 0.
    """
    return (clicks.groupBy(event_day("clicked_at").alias("day"), "product_id")
            .agg(F.count_if(F.col("action") == view).alias("views"),
                 F.count_if(F.col("action") == cart).alias("cart_adds")))


def product_day_activity(day_sales: DataFrame, day_clicks: DataFrame) -> DataFrame:
    """The fact's rows per product id, before the catalog and trends are attached.

    Sale groups and click groups are unioned and shuffled once by product_id
    (click groups without a day or product never yield a row). Per product, window flags tell whether it sold at
    all and carry its undated totals; per (product, day) they carry the day's
    clicks. Each input row then yields at most one fact row, so the whole step is a
    filter over one shuffle, and each input is scanned once.

    Columns: product_id, day, units, revenue, views, cart_adds (measures filled with 0).
    """
    sale_rows = day_sales.select(
        "product_id", "day", "units", "revenue",
        F.lit(None).cast("long").alias("views"), F.lit(None).cast("long").alias("cart_adds"),
        F.lit(True).alias("is_sale"))
    # Click groups without a day or product never give a row; they are dropped
    # by the final filter rather than before the shuffle, so that no predicate
    # is pushed into the scan and the click time is parsed once per event.
    click_rows = day_clicks.select("product_id", "day",
                                   F.lit(None).cast("long").alias("units"),
                                   F.lit(None).cast("decimal(20,2)").alias("revenue"),
                                   "views", "cart_adds", F.lit(False).alias("is_sale"))
    is_sale, day = F.col("is_sale"), F.col("day")
    undated = is_sale & day.isNull()
    by_product = Window.partitionBy("product_id")
    by_day = Window.partitionBy("product_id", "day")
    # Days come first: rows sorted by product and day are in order for the products too, so one sort serves both windows.
    flagged = (sale_rows.unionByName(click_rows)
               .repartition("product_id")
               .select("*",
                       F.max(F.when(~is_sale, F.col("views"))).over(by_day).alias("day_views"),
                       F.max(F.when(~is_sale, F.col("cart_adds"))).over(by_day).alias("day_cart_adds"))
               .select("*",
                       F.max(is_sale).over(by_product).alias("sold"),
                       F.max(undated).over(by_product).alias("has_undated"),
                       F.max(F.when(undated, F.col("units"))).over(by_product).alias("undated_units"),
                       F.max(F.when(undated, F.col("revenue"))).over(by_product).alias("undated_revenue")))
    dated_sale = is_sale & day.isNotNull()
    usable_click = ~is_sale & day.isNotNull() & F.col("product_id").isNotNull()
    keep = dated_sale | (usable_click & (F.col("has_undated") | ~F.col("sold")))
    return flagged.where(keep).select(
        "product_id", "day",
        fill_count(F.when(dated_sale, F.col("units")).otherwise(F.col("undated_units"))).alias("units"),
        fill_revenue(F.when(dated_sale, F.col("revenue")).otherwise(F.col("undated_revenue"))).alias("revenue"),
        fill_count(F.when(dated_sale, F.col("day_views")).otherwise(F.col("views"))).alias("views"),
        fill_count(F.when(dated_sale, F.col("day_cart_adds")).otherwise(F.col("cart_adds"))).alias("cart_adds"))


def attach_catalog(catalog: DataFrame, activity: DataFrame) -> DataFrame:
    """Catalog rows joined to their activity rows; products without activity drop out."""
    return catalog.join(activity, "product_id", "inner")


def attach_trends(rows: DataFrame, trends: DataFrame, default: int = DEFAULT_POPULARITY,
                  trend_flag: bool = False) -> DataFrame:
    """Every trend reading of the row's category and day (duplicates multiply rows); else ``default``.

    With ``trend_flag`` a boolean ``defaulted`` column tells which rows took the default.
    """
    readings = trends.select("category", "day", F.col("popularity").alias("trend_popularity"))
    joined = rows.join(readings, ["category", "day"], "left")
    if trend_flag:
        joined = joined.withColumn("defaulted", F.col("trend_popularity").isNull())
    return joined.withColumn("popularity", fill_popularity("trend_popularity", default)).drop("trend_popularity")


def sort_fact(fact: DataFrame) -> DataFrame:
    """Day descending, then product id ascending."""
    return fact.orderBy(F.col("day").desc(), F.col("product_id").asc_nulls_last())


def unsorted_fact(catalog: DataFrame, sales: DataFrame, clicks: DataFrame, trends: DataFrame,
                  trend_flag: bool = False) -> DataFrame:
    """The fact's rows in no particular order, for consumers that aggregate it further.

    With ``trend_flag`` the rows also carry ``defaulted`` (popularity fell back to the default).
    """
    activity = product_day_activity(daily_sales(sales), daily_clicks(clicks))
    rows = attach_trends(attach_catalog(catalog, activity), trends, trend_flag=trend_flag)
    return rows.select(*FACT_COLUMNS, *(["defaulted"] if trend_flag else []))


def daily_demand_fact(catalog: DataFrame, sales: DataFrame, clicks: DataFrame, trends: DataFrame) -> DataFrame:
    """The day x product demand fact from clean catalog, valid sales, clicks and trends, sorted."""
    return sort_fact(unsorted_fact(catalog, sales, clicks, trends))


DAILY_SALES_SQL_TEMPLATE = """
SELECT CAST(sold_at AS DATE) AS day, product_id,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM ({sales}) GROUP BY 1, 2
"""

DAILY_CLICKS_SQL_TEMPLATE = """
SELECT CAST(clicked_at AS DATE) AS day, product_id,
       count(*) FILTER (WHERE action = 'visite produit') AS views,
       count(*) FILTER (WHERE action = 'ajout au panier') AS cart_adds
FROM ({clicks}) GROUP BY 1, 2
"""

# The fact's rows as the union of their three kinds, then catalog and trends (raw trend popularity kept).
DAILY_DEMAND_FACT_SQL_TEMPLATE = """
WITH ds AS ({daily_sales}),
     dc AS (SELECT * FROM ({daily_clicks}) WHERE day IS NOT NULL AND product_id IS NOT NULL),
     act AS (
       SELECT s.product_id, s.day, s.units, s.revenue, c.views, c.cart_adds
       FROM ds s LEFT JOIN dc c ON s.product_id = c.product_id AND s.day = c.day
       WHERE s.day IS NOT NULL
       UNION ALL
       SELECT s.product_id, c.day, s.units, s.revenue, c.views, c.cart_adds
       FROM ds s JOIN dc c ON s.product_id = c.product_id
       WHERE s.day IS NULL
       UNION ALL
       SELECT c.product_id, c.day, NULL, NULL, c.views, c.cart_adds
       FROM dc c WHERE c.product_id NOT IN (SELECT product_id FROM ds)
     )
SELECT a.day, p.product_id, p.product_name, p.category, p.unit_price,
       CAST(coalesce(a.units, 0) AS BIGINT) AS units,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(a.views, 0) AS BIGINT) AS views,
       CAST(coalesce(a.cart_adds, 0) AS BIGINT) AS cart_adds,
       t.popularity AS trend_popularity
FROM ({catalog}) p
JOIN act a ON p.product_id = a.product_id
LEFT JOIN ({trends}) t ON t.category = p.category AND t.day = a.day
"""

DAILY_SALES_SQL = DAILY_SALES_SQL_TEMPLATE.format(sales=CLEAN_SALES_SQL)
DAILY_CLICKS_SQL = DAILY_CLICKS_SQL_TEMPLATE.format(clicks=CLEAN_CLICKS_SQL)
FACT_ROWS_SQL = DAILY_DEMAND_FACT_SQL_TEMPLATE.format(
    daily_sales=DAILY_SALES_SQL, daily_clicks=DAILY_CLICKS_SQL, catalog=CLEAN_CATALOG_SQL, trends=CLEAN_TRENDS_SQL)
DAILY_DEMAND_FACT_SQL = f"""
SELECT day, product_id, product_name, category, unit_price, units, revenue, views, cart_adds,
       CAST(coalesce(trend_popularity, 50) AS INTEGER) AS popularity
FROM ({FACT_ROWS_SQL})
ORDER BY day DESC, product_id
"""
