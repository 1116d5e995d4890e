"""The shop's own export layout: headed CSV for catalog and sales, JSON arrays for trends and clicks.

Each feed is one file or a folder of files. A JSON array, or a CSV file whose
values may hold line breaks, is read by one task, so large feeds need many files.
Files may be compressed (``.gz``).

Headers are in French and hold spaces and accents; they are bound to our
column names by name, never by position. Every field is read as text (a JSON
field may hold a number on some rows and a string on others) and then given
the raw feed's declared types, so the cleaning jobs see exactly the columns
they see for Parquet feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from restock.functions import strict_cast
from restock.sources.readers import scan_csv, scan_json
from restock.sources.schemas import RAW_SCHEMAS

# Header of each field in the export files, per feed, keyed by our column name.
EXPORT_HEADERS = {
    "product_catalog": {"product_id": "Produit ID", "product_name": "Nom du produit", "category": "Catégorie",
                        "price": "Prix"},
    "sales_history": {"order_id": "Identifiant Commande", "sold_at": "Date de vente", "product_id": "Produit ID",
                      "quantity": "Quantité vendue", "amount": "Montant de la vente"},
    "trend_feed": {"keyword": "Mot-clé ou tendance", "popularity": "Indice de popularité",
                   "collected": "Date de collecte", "category": "cat_associee"},
    "click_log": {"session_id": "Session ID", "clicked_at": "Date/Heure de clic", "action": "Page visitée / Action",
                  "user_id": "Utilisateur", "product_id": "prod_concerne"},
}

# Default file name of each feed in an export folder.
EXPORT_FILES = {
    "product_catalog": "catalogue_produits.csv",
    "sales_history": "historique_ventes.csv",
    "trend_feed": "tendances_externes.json",
    "click_log": "clickstream.json",
}


def _text_schema(feed: str) -> StructType:
    names = EXPORT_HEADERS[feed]
    return StructType([StructField(f.name, StringType(), True) for f in RAW_SCHEMAS[feed].fields if f.name in names])


def _typed(df: DataFrame, feed: str) -> DataFrame:
    """Give text fields the raw feed's types; a malformed number fails the job. Absent fields are NULL."""
    cols = []
    for f in RAW_SCHEMAS[feed].fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(strict_cast(f.name, f.dataType.simpleString(), f.name).alias(f.name))
    return df.select(*cols)


def read_export_feed(spark: SparkSession, export_dir: str, feed: str, file_name: str | None = None) -> DataFrame:
    """One feed of an export folder, with the raw feed's columns and types."""
    path = f"{export_dir.rstrip('/')}/{file_name or EXPORT_FILES[feed]}"
    schema = _text_schema(feed)
    if path.endswith(".csv"):
        df = scan_csv(spark, path, schema, EXPORT_HEADERS[feed])
    else:
        df = scan_json(spark, path, schema, EXPORT_HEADERS[feed])
    return _typed(df, feed)


def read_export_feeds(spark: SparkSession, export_dir: str,
                      files: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All four feeds of an export folder; fails on the first missing file before anything is written."""
    names = {**EXPORT_FILES, **(files or {})}
    return {feed: read_export_feed(spark, export_dir, feed, names[feed]) for feed in EXPORT_FILES}
