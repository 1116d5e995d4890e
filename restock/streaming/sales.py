"""Streaming sales cleaning with a rejected-rows side table and daily units and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import clean, facts
from restock.streaming.batches import add_to_totals, feed_stream, read_or_empty, run_until_caught_up, write_batch


def run_daily_sales(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int | None = None) -> None:
    """Clean new raw sales files, divert rejected lines and keep units and revenue per (day, product) current.

    The table at ``state_dir``/totals is up to date after every batch. Back-filled
    rows with old times add to their own day.
    """
    root = state_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_to_totals(facts.daily_sales(clean.clean_sales(batch)), batch_id, root, ["day", "product_id"])
        write_batch(clean.bad_amount_quarantine(batch), f"{root}/rejected", batch_id)

    run_until_caught_up(feed_stream(spark, landing_dir, "sales_history", files_per_batch), handle,
                        f"{root}/checkpoint")


def daily_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Units and revenue per (day of sale, product) over every batch processed so far."""
    schema = "day date, product_id string, units long, revenue decimal(20,2)"
    table = read_or_empty(spark, f"{state_dir.rstrip('/')}/totals", schema)
    return table.select("day", "product_id", "units", table["revenue"].cast("decimal(20,2)").alias("revenue"))


def rejected_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Raw sales lines rejected by cleaning, with the reason, over every batch processed so far."""
    schema = ("order_id string, sold_at string, product_id string, quantity int, amount string, reason string")
    return read_or_empty(spark, f"{state_dir.rstrip('/')}/rejected", schema).drop("batch_id")
