"""Working tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from restock.config import run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def texts_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, jobs send at most ``rows`` rows at a time to a Python worker."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    This cuts lineage, survives lost executors and tells the planner how large
    the table is, so that it broadcasts it only while it is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``; all columns stay."""
    return docs.join(stored(ids.select(id_col).distinct(), "left_out_ids"), id_col, "left_anti").select(docs.columns)
