"""The forecast run: stored fact -> demand forest -> stored forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import forecast
from restock.sources import scan_parquet, write_parquet
from restock.sources.schemas import FACT_SCHEMA


def run_forecast(spark: SparkSession, fact_path: str, forecast_path: str, **forest) -> DataFrame:
    """Train on the stored fact, forecast the next seven days and replace the stored forecast.

    A missing fact fails the run before anything is written. ``forest`` passes
    settings such as ``max_depth`` to the model. Returns the forecast as stored.
    """
    fact = scan_parquet(spark, fact_path, FACT_SCHEMA, missing="error")
    write_parquet(forecast.demand_forecast(fact, **forest), forecast_path)
    return spark.read.parquet(forecast_path)
