"""Sales-extract analytics: re-delivery removal and amount distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.clean import CLEAN_SALES_SQL

SALES_COLUMNS = ("order_id", "sold_at", "product_id", "quantity", "amount")


def sales_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw sale line (all five columns, NULL equal to NULL), values unchanged."""
    return raw.select(*SALES_COLUMNS).distinct()


def order_amount_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month of sale: exact sale count and approximate 50th, 90th and 99th amount percentiles.

    ``percentile_approx`` keeps a bounded sketch per month, so a rank error of
    ``1 / accuracy`` of the month's rows holds whatever the data size.
    """
    dated = sales.where(F.col("sold_at").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_month = (dated.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("sales"), q.alias("q")))
    return per_month.select("month", "sales", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                            F.col("q")[2].alias("p99"))


SALES_DEDUP_SQL = "SELECT DISTINCT order_id, sold_at, product_id, quantity, amount FROM sales_history"

# Exact percentiles (lower rank) for comparison with the approximate ones within their rank tolerance.
ORDER_AMOUNT_QUANTILES_EXACT_SQL = f"""
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, count(*) AS sales,
       quantile_disc(amount, 0.5) AS p50, quantile_disc(amount, 0.9) AS p90, quantile_disc(amount, 0.99) AS p99
FROM ({CLEAN_SALES_SQL}) WHERE sold_at IS NOT NULL GROUP BY 1
"""
