"""Readers for raw feeds and stored tables.

Readers select columns by name, so a file whose columns come in another order
is still read correctly. Readers resolve
their paths when the DataFrame is created, so a missing input fails before any
job writes anything.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from restock.sources.schemas import RAW_SCHEMAS

FEEDS = tuple(RAW_SCHEMAS)


def _by_name(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _bind(raw: DataFrame, schema: StructType | None, header_names: dict[str, str] | None) -> DataFrame:
    """Columns of ``raw`` under our names: those of ``schema``, or all that the files hold when it is None."""
    names = header_names or {}
    if schema is None:
        ours = {header: name for name, header in names.items()}
        return raw.toDF(*[ours.get(c, c) for c in raw.columns])
    return raw.select(*[raw[f"`{names.get(f.name, f.name)}`"].cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             header_names: dict[str, str] | None = None, multi_line: bool = True, infer_types: bool = False) -> DataFrame:
    """Headed UTF-8 CSV, a file or a folder of files with equal headers, bound to ``schema`` by header name.

    ``header_names`` maps a column to its header when they differ (headers may hold spaces and accents). An empty
    field is NULL. Without a schema every column is text, or with ``infer_types`` the narrowest type that all of its
    values have, which costs another pass over the files and may change with them. With ``multi_line`` quoted values may hold line breaks and
    each file is read by one task; turn it off to split large files without such values.
    """
    raw = spark.read.csv(path, header=True, inferSchema=infer_types and schema is None, enforceSchema=False, escape='"',
                         encoding="UTF-8", multiLine=multi_line)
    filled = raw.select(*[F.nullif(raw[f"`{c}`"], F.lit("")).alias(c) if kind == "string" else raw[f"`{c}`"]
                          for c, kind in raw.dtypes])
    return _bind(filled, schema, header_names)


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None,
              header_names: dict[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """JSON records (a top-level array per file when ``multi_line``) bound to ``schema`` by field name.

    Fields holding either numbers or strings are read as text, so a mixed-type field never becomes a corrupt
    record. Without a schema the fields are those found in the files, all text. Malformed files fail the read.
    """
    reader = spark.read.options(multiLine=multi_line, mode="FAILFAST", primitivesAsString=True)
    if schema is not None:
        names = header_names or {}
        reader = reader.schema(StructType([StructField(names.get(f.name, f.name), f.dataType) for f in schema.fields]))
    return _bind(reader.json(path), schema, header_names)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 missing: str = "error") -> DataFrame:
    """Parquet dataset, optionally bound to ``schema`` by name.

    ``missing="error"`` raises when the path does not exist; ``missing="empty"``
    returns an empty frame of ``schema`` instead, for reports that show nothing
    rather than fail.
    """
    if missing not in ("error", "empty"):
        raise ValueError("missing must be 'error' or 'empty'")
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if missing == "empty" and schema is not None and "PATH_NOT_FOUND" in str(exc.getCondition() or exc):
            return spark.createDataFrame([], schema)
        raise
    return _by_name(df, schema) if schema is not None else df


def read_feed(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw feed (``<raw_dir>/<name>.parquet``) with its declared text schema."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[f.name for f in schema.fields])


def read_feeds(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All four raw feeds; fails on the first missing one before anything is written."""
    return {name: read_feed(spark, raw_dir, name) for name in FEEDS}
