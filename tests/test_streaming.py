"""Streaming jobs over files landing in two waves equal the batch jobs over the whole table."""

import datetime as dt

from pyspark.sql import functions as F

from restock.operators import clean, clicks, facts
from restock.sources import read_feed
from restock.streaming import (
    daily_sales_table,
    rejected_sales_table,
    run_daily_sales,
)
from tests.conftest import rows_of


def land_in_two_waves(raw, landing, order, run, between=None):
    first = raw.where(order)
    second = raw.where(~order)
    first.write.parquet(f"{landing}/1")
    run()
    if between:
        between()
    second.write.parquet(f"{landing}/2")
    run()


def test_sales_stream(spark, data_dir, scratch):
    raw = read_feed(spark, f"{data_dir}/odd", "sales_history")
    landing = f"{scratch}/landing"
    early = F.col("order_id") < F.lit("CMD_000000008000")

    def check_totals_so_far():
        table = spark.read.parquet(f"{scratch}/sales/totals").drop("month")
        assert rows_of(table.collect()) == rows_of(facts.daily_sales(clean.clean_sales(raw.where(early))).collect())

    land_in_two_waves(raw, landing, early, lambda: run_daily_sales(spark, landing, f"{scratch}/sales"), check_totals_so_far)
    assert rows_of(daily_sales_table(spark, f"{scratch}/sales").collect()) == \
        rows_of(facts.daily_sales(clean.clean_sales(raw)).collect())
    assert rows_of(rejected_sales_table(spark, f"{scratch}/sales").collect()) == \
        rows_of(clean.bad_amount_quarantine(raw).collect())


def land_small_files(spark, landing, files=5):
    """Made-up clicks of one user, one file each; the last repeats the first."""
    from restock.sources.schemas import RAW_SCHEMAS

    for n in range(files):
        at = dt.datetime(2025, 3, 1, 10, n % (files - 1))
        row = ("s", at.isoformat(), "visite produit", "u", "p", at)
        spark.createDataFrame([row], RAW_SCHEMAS["click_log"]).coalesce(1).write.parquet(f"{landing}/{n}")


def test_small_sales_files_are_totalled_in_one_batch(spark, scratch):
    from restock.sources.schemas import RAW_SCHEMAS

    for n in range(3):  # made-up sales, one file each
        row = (f"o{n}", "2025-03-01 10:00:00", "p", 2, "5.00")
        spark.createDataFrame([row], RAW_SCHEMAS["sales_history"]).coalesce(1).write.parquet(f"{scratch}/landing/{n}")
    run_daily_sales(spark, f"{scratch}/landing", f"{scratch}/state")
    assert [r["units"] for r in daily_sales_table(spark, f"{scratch}/state").collect()] == [6]
    assert spark.read.parquet(f"{scratch}/state/versions").select("batch_id").distinct().count() == 1


def test_each_sales_batch_stores_only_its_own_sums(spark, scratch):
    from restock.sources.schemas import RAW_SCHEMAS

    for n in range(3):  # made-up sales of one product and day, one file each
        row = (f"o{n}", "2025-03-01 10:00:00", "p", n + 1, "5.00")
        spark.createDataFrame([row], RAW_SCHEMAS["sales_history"]).coalesce(1).write.parquet(f"{scratch}/landing/{n}")
    run_daily_sales(spark, f"{scratch}/landing", f"{scratch}/state", files_per_batch=1)
    assert sorted(r["units"] for r in spark.read.parquet(f"{scratch}/state/versions").collect()) == [1, 2, 3]
    assert [(r["units"], str(r["revenue"])) for r in daily_sales_table(spark, f"{scratch}/state").collect()] == [(6, "15.00")]
