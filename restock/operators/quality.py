"""Data-quality checks on sale amounts and the blocking gate built from them.

Both counts come from one aggregation, so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(ValueError):
    """Raised when the sales quality gate finds NULL or non-positive amounts."""


def count_nulls(col: str = "amount") -> Column:
    """Aggregate: rows whose ``col`` is NULL."""
    return F.count_if(F.col(col).isNull())


def count_non_positive(col: str = "amount") -> Column:
    """Aggregate: rows whose ``col`` is at most 0 (zero counts, NULL does not)."""
    return F.count_if(F.col(col) <= 0)


def quality_gate(sales: DataFrame, col: str = "amount") -> DataFrame:
    """One-row gate report: ``null_amounts``, ``non_positive_amounts`` and ``passed``.

    An empty table passes.
    """
    counts = sales.agg(count_nulls(col).alias("null_amounts"),
                       count_non_positive(col).alias("non_positive_amounts"))
    return counts.withColumn("passed", (F.col("null_amounts") == 0) & (F.col("non_positive_amounts") == 0))


def raw_sales_quality_report(typed: DataFrame, col: str = "amount") -> DataFrame:
    """Gate counts on typed but unfiltered sales, with the number of rows checked."""
    counts = typed.agg(F.count(F.lit(1)).alias("total_rows"),
                       count_nulls(col).alias("null_amounts"),
                       count_non_positive(col).alias("non_positive_amounts"))
    return counts.withColumn("passed", (F.col("null_amounts") == 0) & (F.col("non_positive_amounts") == 0))


def enforce_gate(report: DataFrame) -> DataFrame:
    """Run the gate report and raise ``QualityGateError`` naming both counts if it failed.

    Returns the report unchanged when the gate passes. Only the one report row
    reaches the driver.
    """
    row = report.first()
    if row is not None and not row["passed"]:
        raise QualityGateError(
            f"sales quality gate failed: {row['null_amounts']} NULL amounts, "
            f"{row['non_positive_amounts']} non-positive amounts")
    return report


def checked_quality_gate(sales: DataFrame, col: str = "amount") -> DataFrame:
    """``quality_gate`` that raises when the gate fails."""
    return enforce_gate(quality_gate(sales, col))


SALES_QUALITY_GATE_SQL_TEMPLATE = """
SELECT count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE amount <= 0) AS non_positive_amounts,
       count(*) FILTER (WHERE amount IS NULL OR amount <= 0) = 0 AS passed
FROM ({sales})
"""

RAW_SALES_QUALITY_REPORT_SQL_TEMPLATE = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE amount <= 0) AS non_positive_amounts,
       count(*) FILTER (WHERE amount IS NULL OR amount <= 0) = 0 AS passed
FROM ({sales})
"""


def _sales_sql() -> tuple[str, str]:
    from restock.operators.clean import CLEAN_SALES_SQL, TYPED_SALES_SQL
    return CLEAN_SALES_SQL, TYPED_SALES_SQL


SALES_QUALITY_GATE_SQL = SALES_QUALITY_GATE_SQL_TEMPLATE.format(sales=_sales_sql()[0])
RAW_SALES_QUALITY_REPORT_SQL = RAW_SALES_QUALITY_REPORT_SQL_TEMPLATE.format(sales=_sales_sql()[1])
