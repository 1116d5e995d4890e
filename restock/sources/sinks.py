"""Writers: full-refresh tables and exported results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return the stored table.

    Later stages scan the stored copy rather than re-parsing raw files, which
    also cuts the lineage at this point.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Export a result, replacing the previous export."""
    df.write.mode("overwrite").parquet(path)


def audit_row_count(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``rows``: the count of rows stored at ``path``, read back from the files."""
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
