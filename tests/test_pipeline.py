import pytest
from pyspark.errors import AnalysisException

from restock.operators import clean, facts
from restock.operators.quality import QualityGateError
from restock.plans import jobs
from restock.plans.nightly import run_pipeline, table_paths
from tests.conftest import duck, rows_of


def test_nightly_build_writes_the_fact(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.001"
    got = rows_of(run_pipeline(spark, raw, scratch).collect())
    assert got == rows_of(duck(raw).execute(facts.DAILY_DEMAND_FACT_SQL).fetchall())
    for name, path in table_paths(scratch).items():
        assert spark.read.parquet(path).count() > 0, name
    again = rows_of(run_pipeline(spark, raw, scratch).collect())
    assert again == got


def test_missing_input_leaves_previous_fact(spark, data_dir, scratch, tmp_path):
    raw = f"{data_dir}/sf0.001"
    run_pipeline(spark, raw, scratch)
    before = rows_of(spark.read.parquet(table_paths(scratch)["fact"]).collect())
    partial = tmp_path / "raw"
    partial.mkdir()
    for feed in ("product_catalog", "sales_history", "trend_feed"):
        (partial / f"{feed}.parquet").symlink_to(f"{raw}/{feed}.parquet")
    with pytest.raises(AnalysisException):
        run_pipeline(spark, str(partial), scratch)
    assert rows_of(spark.read.parquet(table_paths(scratch)["fact"]).collect()) == before


def test_failed_gate_leaves_previous_fact(spark, data_dir, scratch, monkeypatch):
    raw = f"{data_dir}/sf0.001"
    run_pipeline(spark, raw, scratch)
    before = rows_of(spark.read.parquet(table_paths(scratch)["fact"]).collect())
    # Cleaning that lets bad amounts through, so that the gate has something to find.
    monkeypatch.setattr(clean, "clean_sales", clean.typed_sales)
    with pytest.raises(QualityGateError):
        run_pipeline(spark, raw, scratch)
    assert rows_of(spark.read.parquet(table_paths(scratch)["fact"]).collect()) == before


def test_runs_into_one_folder_leave_one_copy(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.001"
    rows = jobs.clean_sales(spark, raw, out_dir=scratch).count()
    assert jobs.clean_sales(spark, raw, out_dir=scratch).count() == rows
    assert spark.read.parquet(f"{scratch}/sales").count() == rows > 0
