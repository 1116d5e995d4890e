"""Dashboard refresh: every history and forecast report from the stored fact and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import reports
from restock.sources import scan_parquet
from restock.sources.schemas import FACT_SCHEMA, FORECAST_SCHEMA


def dashboard_reports(spark: SparkSession, fact_path: str, forecast_path: str,
                      category: str | None = None) -> dict[str, DataFrame]:
    """Load the fact and the forecast (a missing one reads as empty) and build every report.

    ``category`` narrows the forecast reports to one category; None means all.
    """
    fact = scan_parquet(spark, fact_path, FACT_SCHEMA, missing="empty")
    forecast = scan_parquet(spark, forecast_path, FORECAST_SCHEMA, missing="empty")
    return {
        "dashboard_kpis": reports.dashboard_kpis(fact),
        "revenue_by_day": reports.revenue_by_day(fact),
        "revenue_by_category": reports.revenue_by_category(fact),
        "forecast_categories": reports.forecast_categories(forecast),
        "forecast_by_day": reports.forecast_by_day(forecast, category),
        "supplier_orders": reports.supplier_orders(forecast, category),
    }


def as_long_table(named: dict[str, DataFrame]) -> DataFrame:
    """All reports in one frame: the report name, the row's position in it and the row as JSON."""
    frames = []
    for name, df in named.items():
        frames.append(df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row")))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
