"""Bronze to silver: type the four raw feeds.

Cleaning never deduplicates: repeated rows and repeated keys pass through,
because the fact's semantics depend on them. Ids, categories and action labels
are not trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions import (
    collection_form,
    lenient_amount,
    mixed_date,
    sentence_case,
    strict_decimal,
    strict_timestamp,
)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Catalog rows with a sentence-cased name and a decimal(10,2) unit price.

    A price that is set but not a number fitting decimal(10,2) fails the job.
    """
    return raw.select(
        "product_id",
        sentence_case("product_name").alias("product_name"),
        "category",
        strict_decimal("price", what="price").alias("unit_price"),
    )


def typed_sales(raw: DataFrame) -> DataFrame:
    """Sales with typed fields and the amount read leniently; no row is dropped."""
    return raw.select(
        "order_id",
        strict_timestamp("sold_at", what="sale time").alias("sold_at"),
        "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        lenient_amount("amount").alias("amount"),
    )


def valid_amounts(df: DataFrame, col: str = "amount") -> DataFrame:
    """Rows whose amount parsed and is above 0 after rounding to cents."""
    return df.where(F.col(col) > 0)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed sales lines whose amount is a valid positive number of cents; repeats kept."""
    return valid_amounts(typed_sales(raw))


def rejection_reason(amount_text: Column | str = "amount") -> Column:
    """Why cleaning drops a sale line: ``'unreadable'``, ``'not_positive'`` or NULL when kept."""
    amount = lenient_amount(amount_text)
    return F.when(amount.isNull(), F.lit("unreadable")).when(amount <= 0, F.lit("not_positive"))


def bad_amount_quarantine(raw: DataFrame) -> DataFrame:
    """Raw sale lines that ``clean_sales`` drops, unchanged, with the reason for rejection.

    Together with ``clean_sales`` these are exactly the raw rows.
    """
    return (raw.withColumn("reason", rejection_reason("amount"))
            .where(F.col("reason").isNotNull())
            .select("order_id", "sold_at", "product_id", "quantity", "amount", "reason"))


def clean_trends(raw: DataFrame) -> DataFrame:
    """Trend readings with the mixed epoch/ISO collection field resolved to a day."""
    return raw.select("keyword", F.col("popularity").cast("int").alias("popularity"), "category",
                      mixed_date("collected").alias("day"))


def trend_collection_day(raw: DataFrame) -> DataFrame:
    """Each trend reading's raw collection field, which form it had, and the day it resolves to."""
    return raw.select("collected", "category", collection_form("collected").alias("form"),
                      mixed_date("collected").alias("day"))


def clean_clicks(raw: DataFrame) -> DataFrame:
    """Typed click events: every row and every action kept, arrival time dropped."""
    return raw.select("session_id",
                      strict_timestamp("clicked_at", what="click time", separators="T").alias("clicked_at"),
                      "action", "user_id", "product_id")


# DuckDB statements over the raw tables, stating what each cleaning job returns.
CLEAN_CATALOG_SQL = """
SELECT product_id,
       upper(left(trim(product_name, ' '), 1)) || lower(substr(trim(product_name, ' '), 2)) AS product_name,
       category,
       CAST(trim(price, ' ') AS DECIMAL(10,2)) AS unit_price
FROM product_catalog
"""

_AMOUNT_SQL = r"""
CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
     THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(10,2)) END
"""

TYPED_SALES_SQL = f"""
SELECT order_id, CAST(sold_at AS TIMESTAMP) AS sold_at, product_id, quantity, {_AMOUNT_SQL} AS amount
FROM sales_history
"""

CLEAN_SALES_SQL = f"SELECT * FROM ({TYPED_SALES_SQL}) WHERE amount > 0"

BAD_AMOUNT_QUARANTINE_SQL = f"""
SELECT order_id, sold_at, product_id, quantity, amount,
       CASE WHEN parsed IS NULL THEN 'unreadable' ELSE 'not_positive' END AS reason
FROM (SELECT *, {_AMOUNT_SQL} AS parsed FROM sales_history)
WHERE parsed IS NULL OR parsed <= 0
"""

_TREND_DAY_SQL = """
CASE WHEN regexp_full_match(collected, '[+-]?[0-9]+')
     THEN DATE '1970-01-01' + CAST(floor(CAST(collected AS BIGINT) / 86400.0) AS INTEGER)
     ELSE CAST(collected AS DATE) END
"""

CLEAN_TRENDS_SQL = f"SELECT keyword, popularity, category, {_TREND_DAY_SQL} AS day FROM trend_feed"

TREND_COLLECTION_DAY_SQL = f"""
SELECT collected, category,
       CASE WHEN regexp_full_match(collected, '[+-]?[0-9]+') THEN 'epoch' ELSE 'iso' END AS form,
       {_TREND_DAY_SQL} AS day
FROM trend_feed
"""

CLEAN_CLICKS_SQL = """
SELECT session_id, CAST(clicked_at AS TIMESTAMP) AS clicked_at, action, user_id, product_id FROM click_log
"""
