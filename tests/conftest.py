import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = ("product_catalog", "sales_history", "trend_feed", "click_log", "stock_on_hand", "supplier_lead_time")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("restock-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="restock-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="restock-run-")


def duck(raw_dir):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{raw_dir}/{t}.parquet'")
    return con


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_of(records):
    return sorted((tuple(norm_value(x) for x in r) for r in records), key=repr)


def write_feeds(spark, folder, **tables):
    """Write made-up raw feeds, given as lists of tuples, with the raw schemas."""
    from restock.sources.schemas import RAW_SCHEMAS

    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder
