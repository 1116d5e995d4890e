"""Planning ahead: alerts before products run out, past tests of the safety margin, and a table to train on.

Sums over moving windows of days are running totals of changes: a sale adds its units on the day it enters a
window and takes them off on the day it leaves. Changes are added up per product and day before any window
sees them, so a best-seller costs one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.config import CART_ACTION, HORIZON_DAYS, VIEW_ACTION
from restock.functions import event_day, strict_timestamp
from restock.operators.clean import CLEAN_CATALOG_SQL, CLEAN_SALES_SQL
from restock.operators.clicks import click_dedup
from restock.operators.facts import DAILY_DEMAND_FACT_SQL, DAILY_SALES_SQL
from restock.operators.forecast import forecast_sql
from restock.operators.inventory import REPLENISHMENT_ORDERS_SQL

# Safety margins that the backtest compares, in percent of the expected demand.
MARGINS = (100, 125, 150, 175, 200)

# The training table is built in as many tasks as the catalog asks for; each holds all days of its products.
LEAST_TABLE_PARTITIONS = 32
PRODUCTS_PER_TABLE_PARTITION = 5_000


def stock_alerts(forecast: DataFrame, orders: DataFrame) -> DataFrame:
    """Products that run out before goods ordered now can be sold, with the day they do.

    ``orders`` are the replenishment orders made from ``forecast``, whose daily demand is taken to go on.
    ``missing_units`` is the demand that cannot be met until the goods arrive.
    """
    demand = (forecast.groupBy("product_id").agg(F.max("demand").alias("daily_demand"), F.min("day").alias("tomorrow"))
              .where("daily_demand > 0"))
    return (orders.join(demand, "product_id").withColumn("stock", F.greatest("on_hand", F.lit(0)))
            .withColumn("covered_days", F.expr("stock div daily_demand")).where("covered_days < lead_days")
            .select("product_id", "supplier_id", "lead_days", "on_hand", "daily_demand",
                    F.date_add("tomorrow", F.col("covered_days").cast("int")).alias("run_out_day"),
                    (F.col("daily_demand") * F.col("lead_days") - F.col("stock")).alias("missing_units")))


def safety_margin_backtest(fact: DataFrame, day_sales: DataFrame, margins: tuple[int, ...] = MARGINS) -> DataFrame:
    """How often each safety margin would have covered a past week's sales, and at what surplus.

    Every product is tested on every full week (Monday to Sunday) of the fact that starts after its first fact
    day. Its expected demand is the mean of the fact rows before that week, rounded up. There is one row per
    margin, with zeros when there is no week to test.
    """
    week = F.date_trunc("week", F.col("day").cast("timestamp_ntz")).cast("date")
    per_week = fact.groupBy("product_id", week.alias("week")).agg(F.sum("units").alias("units"), F.count("*").alias("n"))
    last_day = fact.agg(F.max("day")).scalar()
    weeks = fact.select(week.alias("week")).where(F.date_add("week", 6) <= last_day).agg(F.collect_set("week")).scalar()
    sold = (day_sales.where(F.col("day").isNotNull()).groupBy("product_id", week.alias("week"))
            .agg(F.sum("units").alias("sold")))
    tested = fact.select("product_id").distinct().select("product_id", F.explode(weeks).alias("week"), F.lit(True).alias("tested"))
    rows = (per_week.unionByName(sold, allowMissingColumns=True).unionByName(tested, allowMissingColumns=True)
            .groupBy("product_id", "week")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "n", "sold")), F.max("tested").alias("tested")))
    before = Window.partitionBy("product_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    cases = (rows.select("tested", "sold", F.sum("units").over(before).alias("total"), F.sum("n").over(before).alias("days"))
             .where("tested AND days > 0")
             .select("sold", F.expr("if(total > 0, (total + days - 1) div days, 0L)").alias("demand")))

    def result(margin: int) -> Column:
        over = F.col("sold") - HORIZON_DAYS * F.expr(f"(demand * {margin} + 99) div 100")
        missing, surplus = (F.coalesce(F.sum(F.greatest(x, F.lit(0))), F.lit(0)) for x in (over, -over))
        return F.struct((F.lit(margin) / 100).cast("decimal(3,2)").alias("margin"), F.count("*").alias("cases"),
                        F.count_if(over <= 0).alias("covered_cases"), missing.alias("missing_units"),
                        surplus.alias("surplus_units"))

    return cases.agg(F.array(*map(result, margins)).alias("results")).select(F.inline("results"))


def _changes(rows: DataFrame, *steps: tuple[Column, str, Column]) -> DataFrame:
    """One row (product_id, day, name, change) per step of every row; ``steps`` are (day, name, change)."""
    parts = [F.struct(day.alias("day"), F.lit(name).alias("name"), change.cast("long").alias("change")) for day, name, change in steps]
    return rows.select("product_id", F.inline(F.array(*parts)))


def demand_training_table(catalog: DataFrame, sales: DataFrame, raw_clicks: DataFrame, stock: DataFrame) -> DataFrame:
    """What was known about each product at the end of each day, and what it sold in the next seven days.

    There is a row for every catalog product and every day on which anything was sold. Clicks count from the day
    that they had both happened and arrived, so the features hold nothing learned later. ``units_next_7d`` is NULL
    while those seven days are not over.
    """
    day = F.col("at")
    sold = (sales.where(F.col("sold_at").isNotNull()).dropDuplicates(["order_id"])
            .groupBy("product_id", event_day("sold_at").alias("at")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    units = F.col("units")
    changes = _changes(sold, *((F.date_add(day, shift), name, change) for name, enters, leaves in (
        ("units_7d", 0, 7), ("units_28d", 0, 28), ("units_next_7d", -7, 0)) for shift, change in ((enters, units), (leaves, -units))))
    clicked = event_day(strict_timestamp("clicked_at", what="click time", separators="T"))
    seen = (click_dedup(raw_clicks).where(F.col("action").isin(VIEW_ACTION, CART_ACTION) & F.col("received_at").isNotNull())
            .select("product_id", clicked.alias("at"), event_day("received_at").alias("arrived"),
                    F.when(F.col("action") == VIEW_ACTION, "views_7d").otherwise("cart_adds_7d").alias("name"))
            .where("at IS NOT NULL AND arrived < date_add(at, 7)")
            .groupBy("product_id", "at", F.greatest("at", "arrived").alias("known"), "name").agg(F.count("*").alias("n")))
    steps = F.array(*(F.struct(d.alias("day"), "name", n.alias("change")) for d, n in (
        (F.col("known"), F.col("n")), (F.date_add(day, 7), -F.col("n")))))
    counts = (stock.where(F.col("on_hand").isNotNull()).groupBy("product_id", event_day("counted_at").alias("day"))
              .agg(F.max_by("on_hand", "counted_at").alias("on_hand")))
    days = sold.agg(F.collect_set("at")).scalar()
    grid = catalog.select("product_id").distinct().select("product_id", F.explode(days).alias("day"), F.lit(True).alias("wanted"))
    rows = (changes.unionByName(seen.select("product_id", F.inline(steps)))
            .unionByName(counts, allowMissingColumns=True).unionByName(grid, allowMissingColumns=True))
    # Days and windows are both worked out where a product's rows lie; small inputs that grow by the day are spread first.
    parts = max(LEAST_TABLE_PARTITIONS, -(-catalog.count() // PRODUCTS_PER_TABLE_PARTITION))
    rows = rows.repartition(parts, "product_id")
    names = ("units_7d", "units_28d", "views_7d", "cart_adds_7d", "units_next_7d")
    daily = rows.groupBy("product_id", "day").agg(
        *(F.sum(F.when(F.col("name") == n, F.col("change")).otherwise(0)).alias(n) for n in names),
        F.max("on_hand").alias("on_hand"), F.max("wanted").alias("wanted"))
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = daily.select("product_id", "day", "wanted", *(F.sum(n).over(so_far).alias(n) for n in names),
                         F.last("on_hand", ignorenulls=True).over(so_far).alias("on_hand"))
    over = F.date_add("day", 7) <= sold.agg(F.max("at")).scalar()
    return known.where("wanted").select("product_id", "day", *names[:4], "on_hand",
                                        F.when(over, F.col("units_next_7d")).alias("units_next_7d"))


_BASELINE_SQL = forecast_sql(DAILY_DEMAND_FACT_SQL)["baseline_mean_forecast"]

STOCK_ALERTS_SQL = f"""
WITH o AS ({REPLENISHMENT_ORDERS_SQL}),
d AS (SELECT DISTINCT product_id, demand FROM ({_BASELINE_SQL}) WHERE demand > 0),
l AS (SELECT max(day) AS last_day FROM ({DAILY_DEMAND_FACT_SQL}))
SELECT o.product_id, supplier_id, lead_days, on_hand, demand AS daily_demand,
       CAST(last_day + CAST(greatest(on_hand, 0) // demand + 1 AS INTEGER) AS DATE) AS run_out_day,
       demand * lead_days - greatest(on_hand, 0) AS missing_units
FROM o JOIN d ON o.product_id = d.product_id, l
WHERE greatest(on_hand, 0) // demand < lead_days
"""

SAFETY_MARGIN_BACKTEST_SQL = f"""
WITH f AS ({DAILY_DEMAND_FACT_SQL}),
w AS (SELECT DISTINCT date_trunc('week', day)::DATE AS week FROM f
      WHERE date_trunc('week', day)::DATE + 6 <= (SELECT max(day) FROM f)),
c AS (SELECT f.product_id, w.week, greatest(0, ceil(sum(f.units)::HUGEINT / count(*)))::BIGINT AS demand
      FROM f JOIN w ON f.day < w.week GROUP BY ALL),
s AS (SELECT c.*, coalesce(sum(d.units), 0)::BIGINT AS sold FROM c
      LEFT JOIN ({DAILY_SALES_SQL}) d ON d.product_id = c.product_id AND d.day BETWEEN c.week AND c.week + 6 GROUP BY ALL),
m AS (SELECT unnest([100, 125, 150, 175, 200]) AS pct),
t AS (SELECT pct, sold, 7 * ((demand * pct + 99) // 100) AS target FROM m LEFT JOIN s ON true)
SELECT (pct / 100)::DECIMAL(3,2) AS margin, count(sold) AS cases, count(*) FILTER (sold <= target) AS covered_cases,
       coalesce(sum(greatest(0, sold - target)), 0)::BIGINT AS missing_units,
       coalesce(sum(greatest(0, target - sold)), 0)::BIGINT AS surplus_units
FROM t GROUP BY pct
"""

DEMAND_TRAINING_TABLE_SQL = f"""
WITH s AS (SELECT DISTINCT order_id, product_id, sold_at::DATE AS d, coalesce(quantity, 0) AS q FROM ({CLEAN_SALES_SQL})
           WHERE sold_at IS NOT NULL),
ds AS (SELECT product_id, d, sum(q) AS q FROM s GROUP BY ALL),
c AS (SELECT product_id, CAST(clicked_at AS TIMESTAMP)::DATE AS d, received_at::DATE AS r, action, count(*) AS n
      FROM (SELECT DISTINCT * FROM click_log) WHERE clicked_at IS NOT NULL GROUP BY ALL),
g AS (SELECT * FROM (SELECT DISTINCT product_id FROM ({CLEAN_CATALOG_SQL})), (SELECT DISTINCT d AS day FROM s)),
u AS (SELECT g.product_id, g.day, sum(q) FILTER (d BETWEEN day - 6 AND day) AS u7, sum(q) FILTER (d BETWEEN day - 27 AND day) AS u28,
             sum(q) FILTER (d BETWEEN day + 1 AND day + 7) AS nxt
      FROM g LEFT JOIN ds ON ds.product_id = g.product_id GROUP BY ALL),
v AS (SELECT g.product_id, g.day, sum(n) FILTER (action = 'visite produit') AS views, sum(n) FILTER (action = 'ajout au panier') AS carts
      FROM g JOIN c ON c.product_id = g.product_id AND d BETWEEN day - 6 AND day AND r <= day GROUP BY ALL),
h AS (SELECT g.product_id, g.day, arg_max(on_hand, counted_at) AS on_hand
      FROM g JOIN stock_on_hand k ON k.product_id = g.product_id AND counted_at::DATE <= day AND on_hand IS NOT NULL GROUP BY ALL)
SELECT u.product_id, u.day, coalesce(u7, 0)::BIGINT AS units_7d, coalesce(u28, 0)::BIGINT AS units_28d,
       coalesce(views, 0)::BIGINT AS views_7d, coalesce(carts, 0)::BIGINT AS cart_adds_7d, on_hand,
       CASE WHEN u.day + 7 <= (SELECT max(d) FROM s) THEN coalesce(nxt, 0)::BIGINT END AS units_next_7d
FROM u LEFT JOIN v USING (product_id, day) LEFT JOIN h USING (product_id, day)
"""
