"""Stock policy: product classes, replenishment orders and sales lost to empty shelves.

All counts and feeds are reduced to one row per product (or product and day)
with partial aggregation before they are joined, so neither repeated rows nor
a best-seller reach a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.config import HORIZON_DAYS
from restock.functions import event_day
from restock.operators.clean import CLEAN_SALES_SQL
from restock.operators.facts import DAILY_DEMAND_FACT_SQL, DAILY_SALES_SQL
from restock.operators.forecast import forecast_sql

# Revenue shares, in percent, below which a product is in class A or B.
A_SHARE, B_SHARE = 80, 95


def product_week_totals(sales: DataFrame) -> DataFrame:
    """Revenue, weekly units and their squares per product, in blocks by descending revenue.

    Undated sales are left out. ``block`` numbers consecutive ranges of the ranking. The ranges
    are drawn from a sample, so store the result before ``abc_xyz_classes`` reads it.
    """
    week = F.date_trunc("week", event_day("sold_at").cast("timestamp_ntz")).cast("date").alias("week")
    weekly = (sales.where(F.col("sold_at").isNotNull()).groupBy("product_id", week)
              .agg(F.sum("amount").alias("revenue"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    units = F.col("units").cast("decimal(19,0)")
    return (weekly.groupBy("product_id")
            .agg(F.sum("revenue").cast("decimal(30,2)").alias("revenue"), F.sum(units).alias("units"),
                 F.sum((units * units).cast("decimal(38,0)")).alias("squares"),
                 F.min("week").alias("first_week"), F.max("week").alias("last_week"))
            .repartitionByRange(F.col("revenue").desc(), F.col("product_id").asc())
            .withColumn("block", F.spark_partition_id()))


def abc_xyz_classes(totals: DataFrame) -> DataFrame:
    """Classes by revenue share (A, B, C) and by steadiness of weekly sales (X, Y, Z).

    ``totals`` is the stored result of ``product_week_totals``. Revenue above a product is the sum of the
    blocks before its own plus a running sum within the block, so no task ranks all products. Class
    limits are compared in whole numbers, never on the rounded ratios.
    """
    blocks = totals.groupBy("block").agg(F.sum("revenue").alias("in_block"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", F.coalesce(F.sum("in_block").over(before), F.lit(0)).alias("before_block"))
    higher = (Window.partitionBy("block").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    span = totals.agg((F.date_diff(F.max("last_week"), F.min("first_week")) / 7 + 1).cast("int")).scalar()
    ranked = (totals.withColumn("in_block", F.coalesce(F.sum("revenue").over(higher), F.lit(0)))
              .join(starts, "block")
              .select("product_id", "revenue", "units", "squares", span.alias("weeks"),
                      (F.col("before_block") + F.col("in_block")).cast("decimal(34,2)").alias("above"),
                      totals.agg(F.sum("revenue").cast("decimal(34,2)")).scalar().alias("total")))
    above, total, units = F.col("above"), F.col("total"), F.col("units")
    # Variance x weeks^2, so that cv = sqrt(spread) / units.
    spread = (F.col("weeks") * F.col("squares") - units * units).cast("decimal(38,0)")
    steady = F.when(units > 0, spread)
    return ranked.select(
        "product_id", "revenue", (above.cast("double") / total.cast("double")).alias("share_above"),
        F.when(above * 100 < total * A_SHARE, "A").when(above * 100 < total * B_SHARE, "B").otherwise("C").alias("abc"),
        (F.sqrt(steady.cast("double")) / units.cast("double")).alias("weekly_cv"),
        F.when(steady * 4 <= units * units, "X").when(steady <= units * units, "Y").otherwise("Z").alias("xyz"))


def first_supplier(lead_times: DataFrame) -> DataFrame:
    """The fastest supplier per product; unknown lead times come last, ties go to the smallest supplier id."""
    speed = F.struct(F.col("lead_days").isNull(), "lead_days", "supplier_id")
    return (lead_times.groupBy("product_id")
            .agg(F.min_by(F.struct("supplier_id", "lead_days"), speed).alias("first"))
            .select("product_id", "first.supplier_id", "first.lead_days"))


def replenishment_orders(forecast: DataFrame, stock: DataFrame, lead_times: DataFrame,
                         horizon: int = HORIZON_DAYS) -> DataFrame:
    """Units to order per forecast product: target stock over the delivery time, less what is on hand.

    Versions of one product (name, category, price) share a forecast and count once. A product without a known
    lead time is ordered for the forecast's ``horizon``; one never counted has no stock.
    """
    week = (forecast.groupBy("product_id", "day").agg(F.max("target_stock").alias("target"))
            .groupBy("product_id").agg(F.sum("target").alias("week_target")))
    on_hand = (stock.where(F.col("on_hand").isNotNull()).groupBy("product_id")
               .agg(F.max_by("on_hand", "counted_at").alias("on_hand")))
    joined = (week.join(first_supplier(lead_times), "product_id", "left").join(on_hand, "product_id", "left")
              .select("product_id", "supplier_id", F.coalesce("lead_days", F.lit(horizon)).alias("lead_days"),
                      "week_target", F.coalesce("on_hand", F.lit(0)).alias("on_hand"))
              .withColumn("target_stock", F.expr(f"(week_target * lead_days + {horizon - 1}) div {horizon}")))
    return joined.select("product_id", "supplier_id", "lead_days", "target_stock", "on_hand",
                         F.greatest(F.lit(0), F.col("target_stock") - F.col("on_hand")).alias("order_units"))


def stockout_lost_sales(stock: DataFrame, day_sales: DataFrame) -> DataFrame:
    """Expected against actual units and revenue on the days that a product was out of stock.

    A day's stock is its last known count; days without one are left out. What a product sells on an average
    in-stock day is expected on its stockout days too.
    """
    days = (stock.where(F.col("on_hand").isNotNull()).groupBy("product_id", event_day("counted_at").alias("day"))
            .agg(F.max_by("on_hand", "counted_at").alias("on_hand")))
    out = F.col("on_hand") <= 0
    per_product = (days.join(day_sales, ["product_id", "day"], "left").groupBy("product_id")
                   .agg(F.count_if(out).alias("stockout_days"), F.count_if(~out).alias("in_stock_days"),
                        *[F.coalesce(F.sum(F.when(side, F.col(measure))), F.lit(0)).alias(f"{name}_{measure}")
                          for name, side in (("sold", out), ("usual", ~out)) for measure in ("units", "revenue")])
                   .where("stockout_days > 0"))
    usual_days = F.nullif("in_stock_days", F.lit(0))
    expected = [(F.col("stockout_days") * F.col(f"usual_{m}").cast("double") / usual_days).alias(f"expected_{m}")
                for m in ("units", "revenue")]
    return per_product.select("product_id", "stockout_days", "in_stock_days", "sold_units",
                              F.col("sold_revenue").cast("decimal(30,2)").alias("sold_revenue"), *expected)


ABC_XYZ_CLASSES_SQL = f"""
WITH w AS (
  SELECT product_id, date_trunc('week', sold_at)::DATE AS week, sum(amount) AS revenue, coalesce(sum(quantity), 0) AS u
  FROM ({CLEAN_SALES_SQL}) WHERE sold_at IS NOT NULL GROUP BY 1, 2),
n AS (SELECT (max(week) - min(week)) // 7 + 1 AS weeks FROM w),
p AS (SELECT product_id, sum(revenue) AS revenue, sum(u)::HUGEINT AS s, sum(u * u)::HUGEINT AS q FROM w GROUP BY 1),
r AS (
  SELECT *, sum(revenue) OVER () AS total, weeks * q - s * s AS spread,
         coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM p, n)
SELECT product_id, revenue::DECIMAL(30,2) AS revenue, above::DOUBLE / total::DOUBLE AS share_above,
       CASE WHEN above * 100 < total * 80 THEN 'A' WHEN above * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc,
       CASE WHEN s > 0 THEN sqrt(spread::DOUBLE) / s END AS weekly_cv,
       CASE WHEN s > 0 AND 4 * spread <= s * s THEN 'X' WHEN s > 0 AND spread <= s * s THEN 'Y' ELSE 'Z' END AS xyz
FROM r
"""

REPLENISHMENT_ORDERS_SQL = f"""
WITH f AS (
  SELECT product_id, sum(target_stock) AS week_target
  FROM (SELECT DISTINCT product_id, day, target_stock
        FROM ({forecast_sql(DAILY_DEMAND_FACT_SQL)["baseline_mean_forecast"]})) GROUP BY 1),
s AS (
  SELECT * FROM supplier_lead_time
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY lead_days NULLS LAST, supplier_id) = 1),
h AS (
  SELECT * FROM stock_on_hand WHERE on_hand IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY counted_at DESC) = 1),
t AS (
  SELECT f.product_id, s.supplier_id, coalesce(s.lead_days, 7) AS lead_days, coalesce(h.on_hand, 0) AS on_hand,
         CAST((week_target * coalesce(s.lead_days, 7) + 6) // 7 AS BIGINT) AS target_stock
  FROM f LEFT JOIN s ON f.product_id = s.product_id LEFT JOIN h ON f.product_id = h.product_id)
SELECT product_id, supplier_id, lead_days, target_stock, on_hand, greatest(0, target_stock - on_hand) AS order_units
FROM t
"""

STOCKOUT_LOST_SALES_SQL = f"""
WITH d AS (
  SELECT product_id, counted_at::DATE AS day, arg_max(on_hand, counted_at) <= 0 AS is_out
  FROM stock_on_hand WHERE on_hand IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT d.product_id, count(*) FILTER (is_out) AS stockout_days, count(*) FILTER (NOT is_out) AS in_stock_days,
         coalesce(sum(units) FILTER (is_out), 0) AS sold_units, coalesce(sum(revenue) FILTER (is_out), 0) AS sold_revenue,
         coalesce(sum(units) FILTER (NOT is_out), 0) AS u, coalesce(sum(revenue) FILTER (NOT is_out), 0) AS r
  FROM d LEFT JOIN ({DAILY_SALES_SQL}) s ON d.product_id = s.product_id AND d.day = s.day GROUP BY 1)
SELECT product_id, stockout_days, in_stock_days, CAST(sold_units AS BIGINT) AS sold_units,
       CAST(sold_revenue AS DECIMAL(30,2)) AS sold_revenue,
       stockout_days * u::DOUBLE / nullif(in_stock_days, 0) AS expected_units,
       stockout_days * r::DOUBLE / nullif(in_stock_days, 0) AS expected_revenue
FROM p WHERE stockout_days > 0
"""


def stock_count_reconciliation(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product with at least two counts, what it must have received and what went missing between them.

    Between two counts, stock that rose beyond what sales explain was received, and stock that fell further was lost.
    Sales are summed per product and second first, so a best seller's rows are bounded by time, not by its orders.
    """
    sold = (sales.where(F.col("sold_at").isNotNull()).dropDuplicates(["order_id"])
            .groupBy("product_id", F.col("sold_at").alias("at")).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units")))
    counts = stock.where(F.col("on_hand").isNotNull()).select("product_id", F.col("counted_at").alias("at"), "on_hand").distinct()
    in_time = Window.partitionBy("product_id").orderBy("at")
    so_far = F.coalesce(F.sum("units").over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    counted = (counts.unionByName(sold, allowMissingColumns=True).withColumn("sold", so_far).where(F.col("on_hand").isNotNull())
               .withColumn("units", F.col("sold") - F.lag("sold").over(in_time))
               .withColumn("change", F.col("on_hand") - F.lag("on_hand").over(in_time) + F.col("units")))
    return (counted.groupBy("product_id")
            .agg(F.min_by("on_hand", "at").alias("first_on_hand"), F.max_by("on_hand", "at").alias("last_on_hand"),
                 F.sum("units").alias("sold_units"), F.sum(F.greatest("change", F.lit(0))).alias("received_units"),
                 F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("lost_units"), F.count("*").alias("n"))
            .where("n > 1").select("product_id", "first_on_hand", "last_on_hand", "sold_units",
                                   "received_units", "lost_units"))


STOCK_COUNT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT DISTINCT order_id, product_id, sold_at, coalesce(quantity, 0) AS quantity FROM ({CLEAN_SALES_SQL})
           WHERE sold_at IS NOT NULL),
c AS (SELECT DISTINCT product_id, counted_at, on_hand FROM stock_on_hand WHERE on_hand IS NOT NULL),
p AS (SELECT *, lead(counted_at) OVER w AS next_at, lead(on_hand) OVER w AS next_on_hand FROM c
      WINDOW w AS (PARTITION BY product_id ORDER BY counted_at)),
d AS (SELECT p.product_id, p.counted_at, p.on_hand, p.next_on_hand, coalesce(sum(s.quantity), 0) AS sold
      FROM p LEFT JOIN s ON s.product_id = p.product_id AND s.sold_at > p.counted_at AND s.sold_at <= p.next_at
      WHERE p.next_at IS NOT NULL GROUP BY ALL)
SELECT product_id, min_by(on_hand, counted_at) AS first_on_hand, max_by(next_on_hand, counted_at) AS last_on_hand,
       CAST(sum(sold) AS BIGINT) AS sold_units,
       CAST(sum(greatest(next_on_hand - on_hand + sold, 0)) AS BIGINT) AS received_units,
       CAST(sum(greatest(on_hand - next_on_hand - sold, 0)) AS BIGINT) AS lost_units
FROM d GROUP BY product_id
"""
