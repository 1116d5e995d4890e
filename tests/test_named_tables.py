"""Named tables change together, and only when the whole run succeeds."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from restock.operators import clean, facts
from restock.plans.nightly import refresh_named_tables
from restock.sources import read_feeds
from restock.sources.named import TableRefresh
from restock.sources.schemas import RAW_SCHEMAS
from tests.conftest import rows_of

TABLES = ("clean_catalog", "clean_sales", "clean_trends", "clean_clicks", "daily_demand_fact")


@pytest.fixture
def database():
    return f"shop_{uuid.uuid4().hex}"


def test_failed_refresh_changes_no_table(spark, data_dir, scratch, database):
    feeds = read_feeds(spark, f"{data_dir}/sf0.001")
    refresh_named_tables(spark, feeds, database, scratch)
    before = {t: rows_of(spark.table(f"{database}.{t}").collect()) for t in TABLES}
    full = facts.unsorted_fact(clean.clean_catalog(feeds["product_catalog"]), clean.clean_sales(feeds["sales_history"]),
                               clean.clean_clicks(feeds["click_log"]), clean.clean_trends(feeds["trend_feed"]))
    assert before["daily_demand_fact"] == rows_of(full.collect())
    # A made-up sale whose time cannot be read.
    bad = spark.createDataFrame([("CMD_1", "unknown", "PROD_000000001", 1, "1.00")], RAW_SCHEMAS["sales_history"])
    once = {name: rows.distinct() for name, rows in feeds.items()}
    with pytest.raises(PySparkException):
        refresh_named_tables(spark, once | {"sales_history": once["sales_history"].unionByName(bad)}, database, scratch)
    assert {t: rows_of(spark.table(f"{database}.{t}").collect()) for t in TABLES} == before
    refresh_named_tables(spark, once, database, scratch)
    assert spark.table(f"{database}.clean_clicks").count() == once["click_log"].count() < len(before["clean_clicks"])
    assert {t.name for t in spark.catalog.listTables(database) if not t.isTemporary} == set(TABLES)


def test_unreadable_sales_stop_a_refresh_before_clicks_are_written(spark, data_dir, scratch, database):
    feeds = read_feeds(spark, f"{data_dir}/sf0.001")
    # A made-up sale whose time cannot be read.
    bad = spark.createDataFrame([("CMD_1", "unknown", "PROD_000000001", 1, "1.00")], RAW_SCHEMAS["sales_history"])
    with pytest.raises(PySparkException):
        refresh_named_tables(spark, feeds | {"sales_history": bad}, database, scratch)
    assert not list(Path(scratch).glob("*/clean_clicks"))
    refresh_named_tables(spark, feeds, database, scratch)
    files = list(Path(scratch).glob("*/clean_clicks/part-*"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_readers_see_the_previous_tables_until_the_end(spark, scratch, database):
    with TableRefresh(spark, database, scratch) as tables:
        tables.write("numbers", spark.range(3))
        tables.write("letters", spark.createDataFrame([("a",)], "letter string"))
    with TableRefresh(spark, database, scratch) as tables:
        assert tables.write("numbers", spark.range(5)).count() == 5
        assert spark.table(f"{database}.numbers").count() == 3
    assert spark.table(f"{database}.numbers").count() == 5
    with pytest.raises(ValueError, match="letters"), TableRefresh(spark, database, scratch) as tables:
        tables.write("numbers", spark.range(7))
        tables.write("letters", spark.range(7))  # other columns: neither table changes
    assert spark.table(f"{database}.numbers").count() == 5 and spark.table(f"{database}.letters").first()[0] == "a"
