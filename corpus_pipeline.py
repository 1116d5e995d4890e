"""Cleaning and packing a corpus: each stage reads what the one before it kept.

``run`` writes every stage's result to the cluster's shared folder and hands the
stored table to the next one, so a lost executor costs one stage at most. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.decontamination import find_contained_items
from restock.llm.language_id import identify_languages, learn_profiles
from restock.llm.packing import pack_batches
from restock.llm.pii import redact_personal_data
from restock.llm.simhash import near_duplicates
from restock.llm.tables import stored, texts_per_batch, without_ids

#: Rows are whole texts, so fewer go to a Python worker at a time than Spark's default of 10,000.
TEXTS_PER_BATCH = 1_000
#: Documents less like every profile than this are in no known language. Of 317,692 labelled documents the lowest scores
#: 0.308; passages in Polish, Italian, Finnish and Turkish score up to 0.273 and random letters up to 0.258.
LEAST_LANGUAGE_SCORE = 0.28
#: Texts with fewer distinct n-grams, about 50 letters, are too short to be judged by their score.
LEAST_NGRAMS = 100


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language: null, without a letter, or scored below ``LEAST_LANGUAGE_SCORE``.

    Texts with fewer than ``LEAST_NGRAMS`` distinct n-grams stay whatever their
    score. Without any labelled document no language is known and all stay.
    """
    with texts_per_batch(spark, TEXTS_PER_BATCH):
        profiles = stored(learn_profiles(docs), "language_profiles")
        if profiles.isEmpty():
            return docs
        low = (F.col("score") < LEAST_LANGUAGE_SCORE) & (F.col("n_grams") >= LEAST_NGRAMS)
        return without_ids(docs, identify_languages(docs, profiles).where(low | (F.col("n_grams") == 0)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    with texts_per_batch(spark, TEXTS_PER_BATCH):
        return without_ids(docs, near_duplicates(docs, shingle_words=3, max_bits=2).where("doc_id != component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_ids(docs, find_contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; every document stays, ``n_chars`` follows the new text."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batches of similar length for a byte-level model."""
    return pack_batches(docs, F.octet_length("text"))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus made from the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
