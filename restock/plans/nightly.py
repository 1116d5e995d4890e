"""The nightly full refresh: raw feeds -> clean tables -> quality gate -> fact."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from restock.operators import clean, facts, quality
from restock.sources import audit_row_count, read_feeds, replace_table, write_parquet
from restock.sources.exports import read_export_feeds
from restock.sources.named import TableRefresh

log = logging.getLogger(__name__)

CLEAN_TABLES = ("catalog", "sales", "trends", "clicks")


def table_paths(out_dir: str) -> dict[str, str]:
    """Where the build keeps each output under ``out_dir``."""
    root = out_dir.rstrip("/")
    paths = {name: f"{root}/clean/{name}" for name in CLEAN_TABLES}
    paths["fact"] = f"{root}/fact"
    return paths


def _store_cleaned(feeds: dict[str, DataFrame], store: Callable[[str, DataFrame], DataFrame]) -> list[DataFrame]:
    """Clean the four feeds and store them with ``store``; the stored tables come in the order of ``CLEAN_TABLES``.

    Sales come first: when they cannot be cleaned, the run fails before the far larger click log is read and
    written for nothing. The other writes are independent jobs; submitting them together lets the scheduler fill
    the cluster instead of running one small job at a time.
    """
    stored = {"sales": store("sales", clean.clean_sales(feeds["sales_history"]))}
    others = {
        "catalog": clean.clean_catalog(feeds["product_catalog"]),
        "trends": clean.clean_trends(feeds["trend_feed"]),
        "clicks": clean.clean_clicks(feeds["click_log"]),
    }
    with ThreadPoolExecutor(max_workers=len(others)) as pool:
        stored |= zip(others, pool.map(store, others, others.values()))
    return [stored[name] for name in CLEAN_TABLES]


def run_pipeline(spark: SparkSession, raw_dir: str, out_dir: str, layout: str = "parquet") -> DataFrame:
    """Rebuild everything from the raw feeds in ``raw_dir`` and return the fact as written.

    ``layout`` is ``"parquet"`` for one Parquet dataset per feed, or ``"export"``
    for the shop's CSV and JSON export files (see ``restock.sources.exports``).

    All four feeds are resolved before anything is written, so a missing input
    stops the run with every previous output intact. The four clean tables are
    replaced and re-read, so later stages never re-parse raw text. The gate runs
    on the stored clean sales; if it fails the run raises ``QualityGateError``
    and the previous fact stays as it was. The written fact is read back and its
    row count logged.
    """
    if layout not in ("parquet", "export"):
        raise ValueError("layout must be 'parquet' or 'export'")
    feeds = read_feeds(spark, raw_dir) if layout == "parquet" else read_export_feeds(spark, raw_dir)
    paths = table_paths(out_dir)
    catalog, sales, trends, clicks = _store_cleaned(feeds, lambda name, df: replace_table(df, paths[name]))
    quality.checked_quality_gate(sales)
    write_parquet(facts.daily_demand_fact(catalog, sales, clicks, trends), paths["fact"])
    rows = audit_row_count(spark, paths["fact"]).first()["rows"]
    log.info("fact written to %s with %d rows", paths["fact"], rows)
    return spark.read.parquet(paths["fact"])


def refresh_named_tables(spark: SparkSession, feeds: dict[str, DataFrame], database: str, root: str) -> DataFrame:
    """Rebuild ``clean_catalog``, ``clean_sales``, ``clean_trends``, ``clean_clicks`` and ``daily_demand_fact`` by name.

    Readers of ``database`` see all five new versions or, after a run that failed
    at any stage, all five previous ones. Files go to fresh folders under ``root``.
    """
    with TableRefresh(spark, database, root) as tables:
        catalog, sales, trends, clicks = _store_cleaned(feeds, lambda name, df: tables.write(f"clean_{name}", df))
        quality.checked_quality_gate(sales)
        tables.write("daily_demand_fact", facts.daily_demand_fact(catalog, sales, clicks, trends))
    return spark.table(f"`{database}`.daily_demand_fact")
