"""Readers for the four raw feeds and writers for clean tables and outputs."""

from restock.sources.readers import (
    FEEDS,
    read_feed,
    read_feeds,
    scan_csv,
    scan_json,
    scan_parquet,
)
from restock.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from restock.sources.sinks import audit_row_count, replace_table, write_parquet

__all__ = [
    "CLEAN_SCHEMAS",
    "FEEDS",
    "RAW_SCHEMAS",
    "audit_row_count",
    "read_feed",
    "read_feeds",
    "replace_table",
    "scan_csv",
    "scan_json",
    "scan_parquet",
    "write_parquet",
]
