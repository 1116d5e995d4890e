"""Reports over the demand fact and the forecast, as the dashboard shows them.

Each report is a small aggregate of the fact or forecast. Totals that a report
divides by are scalar subqueries over the report's own aggregate (Spark reuses
its shuffle), never a join that pairs rows. Report keys that are NULL are left out, as the dashboard drops them,
while headline totals still count those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.operators.facts import DAILY_DEMAND_FACT_SQL

ORDER_KEYS = ("product_id", "product_name", "category", "unit_price")


def _rate(numerator: Column, denominator: Column, scale: float = 100.0) -> Column:
    """``scale x numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, F.lit(scale) * numerator.cast("double") / denominator.cast("double"))


def filter_category(df: DataFrame, category: str | None = None) -> DataFrame:
    """Rows of one category (exact match), or all rows when ``category`` is None."""
    return df if category is None else df.where(F.col("category") == F.lit(category))


def kpi_totals(fact: DataFrame) -> DataFrame:
    """One row: total revenue, units and views over the whole fact, each 0 when empty."""
    return fact.agg(F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(30,2)")).alias("revenue"),
                    F.coalesce(F.sum("units"), F.lit(0).cast("long")).alias("units"),
                    F.coalesce(F.sum("views"), F.lit(0).cast("long")).alias("views"),
                    F.coalesce(F.sum("cart_adds"), F.lit(0).cast("long")).alias("cart_adds"))


def cart_rate(cart_adds: Column | str = "cart_adds", views: Column | str = "views") -> Column:
    """100 x cart adds / views as a double, 0 without views. A ratio of sums, not capped at 100."""
    c = F.col(cart_adds) if isinstance(cart_adds, str) else cart_adds
    v = F.col(views) if isinstance(views, str) else views
    return F.coalesce(_rate(c, v), F.lit(0.0))


def dashboard_kpis(fact: DataFrame) -> DataFrame:
    """Headline figures: revenue, units, views and the cart-add rate over the whole fact."""
    return kpi_totals(fact).select("revenue", "units", "views", cart_rate().alias("cart_rate"))


def revenue_by_day(fact: DataFrame) -> DataFrame:
    """Revenue per fact day, days ascending, without gap filling."""
    return (fact.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.sum("revenue").alias("revenue")).orderBy("day"))


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue per non-NULL category and its share of the categorised total (NULL when that is 0)."""
    per_category = (fact.where(F.col("category").isNotNull()).groupBy("category")
                    .agg(F.sum("revenue").alias("revenue")))
    # The total is a scalar subquery over the same aggregate; Spark reuses its
    # shuffle, so the fact is read once and no single task sees every category.
    total = per_category.agg(F.sum("revenue")).scalar()
    return (per_category.select("category", "revenue", _rate(F.col("revenue"), total, 1.0).alias("share"))
            .orderBy("category"))


def daily_revenue_running_total(fact: DataFrame) -> DataFrame:
    """Revenue per fact day and the cumulative revenue up to and including that day.

    The running sum sees one row per calendar day, so its single ordered window
    stays small however large the fact grows.
    """
    daily = fact.where(F.col("day").isNotNull()).groupBy("day").agg(F.sum("revenue").alias("revenue"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "revenue", F.sum("revenue").over(upto).alias("cumulative_revenue")).orderBy("day")


def column_names(values: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """A distinct column name for each value; those equal but for case to an earlier one are numbered from 2."""
    used, names = {t.lower() for t in taken}, []
    for value in values:
        name, n = value, 1
        while name.lower() in used:
            n += 1
            name = f"{value} ({n})"
        used.add(name.lower())
        names.append(name)
    return names


def category_revenue_pivot(fact: DataFrame) -> DataFrame:
    """Daily revenue with one column per category (exact spelling), for spreadsheet export.

    Days without revenue in a category hold NULL. Spellings that differ only in
    case keep columns of their own, numbered so that the table can be stored.
    Reads the fact twice, so pass a stored one.
    """
    known = fact.where(F.col("category").isNotNull() & F.col("day").isNotNull())
    categories = [r[0] for r in known.select("category").distinct().orderBy("category").collect()]
    revenue = [F.sum(F.when(F.col("category") == c, F.col("revenue"))).alias(name)
               for c, name in zip(categories, column_names(categories, ("day",)))]
    return (known.groupBy("day").agg(*revenue) if revenue else known.select("day").distinct()).orderBy("day")


def top_products_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products per category, ranked 1.. without ties (product id breaks ties).

    The rank filter lets the optimizer keep only the top ``k`` per category in each
    task before the shuffle, so a large category never lands whole in one task.
    """
    per_product = (fact.where(F.col("category").isNotNull()).groupBy("category", "product_id")
                   .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))
    ranked = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "revenue", "units"))


def cart_rate_by_category_day(fact: DataFrame) -> DataFrame:
    """Views, cart adds and the cart-add rate (NULL without views) per category and day."""
    return (fact.where(F.col("category").isNotNull()).groupBy("category", "day")
            .agg(F.sum("views").alias("views"), F.sum("cart_adds").alias("cart_adds"))
            .withColumn("cart_rate", _rate(F.col("cart_adds"), F.col("views"))))


def category_daily_units(fact: DataFrame) -> DataFrame:
    """Per non-NULL category and day: units, revenue and the number of products that sold units."""
    return (fact.where(F.col("category").isNotNull()).groupBy("category", "day")
            .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                 F.count_distinct(F.when(F.col("units") > 0, F.col("product_id"))).alias("selling_products")))


def weekday_demand_profile(fact: DataFrame) -> DataFrame:
    """Per non-NULL category and ISO weekday (1 = Monday): fact rows, units and mean units per row.

    Shows the weekly rhythm of demand that a flat seven-day forecast ignores.
    """
    return (fact.where(F.col("category").isNotNull() & F.col("day").isNotNull())
            .groupBy("category", (F.weekday("day") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("units").alias("units"),
                 F.avg("units").alias("mean_units")))


def forecast_by_day(forecast: DataFrame, category: str | None = None) -> DataFrame:
    """Forecast units per future day, for all products or one category."""
    return (filter_category(forecast, category).where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.sum("demand").alias("demand")).orderBy("day"))


def supplier_orders(forecast: DataFrame, category: str | None = None) -> DataFrame:
    """Seven-day demand and target stock per product, for all products or one category.

    Target stock is the sum of daily rounded values, never recomputed from total demand.
    """
    complete = filter_category(forecast, category)
    for k in ORDER_KEYS:
        complete = complete.where(F.col(k).isNotNull())
    return (complete.groupBy(*ORDER_KEYS)
            .agg(F.sum("demand").alias("total_demand"), F.sum("target_stock").alias("total_target_stock"))
            .orderBy(*ORDER_KEYS))


def forecast_categories(forecast: DataFrame) -> DataFrame:
    """Distinct non-NULL categories of the forecast, sorted."""
    return forecast.where(F.col("category").isNotNull()).select("category").distinct().orderBy("category")


def supplier_orders_rollup(forecast: DataFrame) -> DataFrame:
    """Order totals per product within category, per category and overall, in one pass."""
    levels = (forecast.rollup("category", "product_id")
              .agg(F.sum("demand").alias("total_demand"), F.sum("target_stock").alias("total_target_stock"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("product")).when(F.col("gid") == 1, F.lit("category"))
             .otherwise(F.lit("total")))
    keep = (F.col("gid") != 0) | (F.col("category").isNotNull() & F.col("product_id").isNotNull())
    return levels.where(keep).select(level.alias("level"), "category", "product_id", "total_demand",
                                     "total_target_stock")


def distinct_categories(forecast: DataFrame) -> DataFrame:
    """Alias of ``forecast_categories`` under the selector's name."""
    return forecast_categories(forecast)


_FACT = f"({DAILY_DEMAND_FACT_SQL})"

DASHBOARD_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(30,2)) AS revenue,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CASE WHEN coalesce(sum(views), 0) > 0 THEN 100.0 * sum(cart_adds) / sum(views) ELSE 0.0 END AS cart_rate
FROM {_FACT}
"""

REVENUE_BY_DAY_SQL = f"""
SELECT day, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue FROM {_FACT} GROUP BY day ORDER BY day
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / nullif(CAST((SELECT sum(revenue) FROM {_FACT} WHERE category IS NOT NULL) AS DOUBLE), 0) AS share
FROM {_FACT} WHERE category IS NOT NULL GROUP BY category ORDER BY category
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT day, revenue, CAST(sum(revenue) OVER (ORDER BY day) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (SELECT day, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue FROM {_FACT} GROUP BY day) ORDER BY day
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue, units FROM (
  SELECT category, product_id, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue, CAST(sum(units) AS BIGINT) AS units,
         row_number() OVER (PARTITION BY category ORDER BY sum(revenue) DESC, product_id) AS rank
  FROM {_FACT} WHERE category IS NOT NULL GROUP BY category, product_id)
WHERE rank <= 10
"""

CATEGORY_DAILY_UNITS_SQL = f"""
SELECT category, day, CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue,
       count(DISTINCT CASE WHEN units > 0 THEN product_id END) AS selling_products
FROM {_FACT} WHERE category IS NOT NULL GROUP BY category, day
"""

WEEKDAY_DEMAND_PROFILE_SQL = f"""
SELECT category, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS fact_rows, CAST(sum(units) AS BIGINT) AS units,
       avg(units) AS mean_units
FROM {_FACT} WHERE category IS NOT NULL GROUP BY 1, 2
"""

CART_RATE_BY_CATEGORY_DAY_SQL = f"""
SELECT category, day, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CASE WHEN sum(views) > 0 THEN 100.0 * sum(cart_adds) / sum(views) END AS cart_rate
FROM {_FACT} WHERE category IS NOT NULL GROUP BY category, day
"""


def forecast_report_sql(forecast_sql: str) -> dict[str, str]:
    """DuckDB statements of the forecast reports over the forecast given as SQL (all categories)."""
    f = f"({forecast_sql})"
    return {
        "forecast_by_day": f"SELECT day, CAST(sum(demand) AS BIGINT) AS demand FROM {f} GROUP BY day ORDER BY day",
        "supplier_orders": f"""
            SELECT product_id, product_name, category, unit_price,
                   CAST(sum(demand) AS BIGINT) AS total_demand, CAST(sum(target_stock) AS BIGINT) AS total_target_stock
            FROM {f} WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
                       AND unit_price IS NOT NULL
            GROUP BY ALL ORDER BY ALL""",
        "forecast_categories": f"SELECT DISTINCT category FROM {f} WHERE category IS NOT NULL ORDER BY category",
        "supplier_orders_rollup": f"""
            SELECT 'product' AS level, category, product_id, CAST(sum(demand) AS BIGINT) AS total_demand,
                   CAST(sum(target_stock) AS BIGINT) AS total_target_stock
            FROM {f} WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY category, product_id
            UNION ALL
            SELECT 'category', category, NULL, CAST(sum(demand) AS BIGINT), CAST(sum(target_stock) AS BIGINT)
            FROM {f} GROUP BY category
            UNION ALL
            SELECT 'total', NULL, NULL, CAST(sum(demand) AS BIGINT), CAST(sum(target_stock) AS BIGINT) FROM {f}""",
    }
